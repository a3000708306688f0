"""Run streaming jobs with exactly-once semantics."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from placemill.operators.dedupe import union_all
from placemill.plans.run import Run
from placemill.sources.files import (
    FileVersion,
    Folder,
    list_file_versions,
    file_versions_to_df,
)
from placemill.sources.scratch import materialize
from placemill.sources.store import Batch, Store
from placemill.sources.tables import Table
from placemill.streaming.inbox import Inbox
from placemill.streaming.state import create_stateful_session

# A backfill commits at least this many micro-batches, and at least one per MAX_BATCH_BYTES of input.
DEFAULT_MICRO_BATCHES = 3
MAX_BATCH_BYTES = 64 * 1024**3


def _identity(run: Run, rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamJob:
    """A job that aggregates incoming rows into keyed state and writes the changes to its tables.

    ``sources`` maps each source table to a function that selects the rows and columns the job needs.
    ``changes`` applies a stateful transformation to the union of the streams, and must ignore
    duplicate rows. ``write`` receives each resulting micro-batch: the changed keys, or all keys if
    ``output_mode`` is 'complete'. The micro-batch is materialized first unless ``reads_once`` is set.
    ``in_backfill`` may filter the stream against the full stored table during a backfill.
    """

    name: str
    sources: dict[Table, Callable[[DataFrame], DataFrame]]
    changes: Callable[[Run, DataFrame], DataFrame]
    write: Callable[[Run, Batch, DataFrame], None]
    output_mode: str = "update"
    reads_once: bool = False
    in_backfill: Callable[[Run, DataFrame], DataFrame] = _identity

    def start(self, run: Run, inbox: Inbox, **trigger: object) -> StreamingQuery:
        """Stream from the inbox with the given Spark ``trigger``; by default, stop once caught up."""
        for table in self.sources:
            if not inbox.folder.exists(table.file_name):
                inbox.folder.create(table.file_name)
        inboxes = dict.fromkeys(self.sources, inbox)
        return self._follow(
            run, inboxes, deliveries=1, screen=_identity, trigger=trigger
        )

    def backfill(
        self, spark: SparkSession, data_dir: str, out_dir: str | None, deliveries: int
    ) -> Store:
        """Stream the input tables through the job in place, in micro-batches sized by bytes.

        An interrupted backfill resumes from its checkpoint, and a rerun processes new rows
        regardless of their ids. ``start`` with the same output folder continues from its state.
        """
        run, inboxes = Run(spark, data_dir, out_dir), {}
        for table in self.sources:
            files = list_file_versions(spark, run.given_paths(table))
            has_enough_files = len(files) >= deliveries
            self._copy_undeliverable(run, table, files, has_enough_files, deliveries)
            inboxes[table] = (
                Inbox(
                    spark,
                    data_dir,
                    _batch_bytes(sum(file.size for file in files), deliveries),
                )
                if has_enough_files
                else Inbox(spark, self._folder(run) / "nothing")
            )
        self._follow(
            run, inboxes, deliveries, self.in_backfill, trigger={}
        ).awaitTermination()
        return run.store

    def _folder(self, run: Run) -> Folder:
        """Return the state folder, stored with the output because neither is usable on its own."""
        return Folder(run.spark, run.store.folder / f"_streams/{self.name}")

    def _copy_undeliverable(
        self,
        run: Run,
        table: Table,
        files: list[FileVersion],
        has_enough_files: bool,
        deliveries: int,
    ) -> None:
        """Stage preprocessed copies of files that Spark's file source cannot stream directly.

        The file source cannot split a file across micro-batches. It also tracks files by path, so
        it would miss the rows of an overwritten file.
        """
        folder, manifest, seen = self._folder(run), f"files/{table.name}", set()
        if folder.exists(f"{manifest}/_SUCCESS"):
            seen = set(
                map(
                    FileVersion._make,
                    run.spark.read.parquet(folder / manifest).collect(),
                )
            )
        new_files = set(files) - seen
        seen_paths = {file.path for file in seen}
        if paths := [
            file.path
            for file in new_files
            if file.path in seen_paths or not has_enough_files
        ]:
            rows = run.given(table).filter(col("_metadata.file_path").isin(paths))
            rows = self.sources[table](rows)
            writer = rows.write.option(
                "maxRecordsPerFile", -(-rows.count() // deliveries)
            )
            writer.parquet(folder / f"copies/{table.file_name}", mode="append")
        if new_files:
            file_versions_to_df(run.spark, new_files).write.parquet(
                folder / manifest, mode="append"
            )

    def _follow(
        self,
        run: Run,
        inboxes: dict[Table, Inbox],
        deliveries: int,
        screen: Callable[[Run, DataFrame], DataFrame],
        trigger: dict,
    ) -> StreamingQuery:
        folder = self._folder(run)
        run_paths = (run.inputs.path, run.store.folder.path)
        stateful_run = Run(create_stateful_session(run.spark, folder), *run_paths)
        streams = []
        for table, preprocess in self.sources.items():
            source_df = preprocess(inboxes[table].stream(table, stateful_run.spark))
            batch_bytes = _batch_bytes(
                folder.size(f"copies/{table.file_name}"), deliveries
            )
            staging_inbox = Inbox(stateful_run.spark, folder / "copies", batch_bytes)
            streams += [
                source_df,
                staging_inbox.stream(Table(table.name, source_df.schema.toDDL())),
            ]

        def process_batch(changes: DataFrame, epoch_id: int) -> None:
            # A new Run re-lists the input folders, so it picks up files added since the last batch.
            self._commit(Run(run.spark, *run_paths), changes, f"{self.name}_{epoch_id}")

        return (
            self.changes(stateful_run, screen(stateful_run, union_all(streams)))
            .writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", folder / "checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def _commit(self, run: Run, changes: DataFrame, label: str) -> None:
        if label in run.store.labels():
            # This replayed micro-batch is already committed, but must still run to update the state.
            changes.write.format("noop").mode("append").save()
            return
        if not self.reads_once:
            # This also moves the data out of the streaming session, where AQE is disabled.
            changes = materialize(changes, "changes", run.spark)
        with run.store.batch(label) as batch:
            self.write(run, batch, changes)


def materialize_static_side(run: Run, rows: DataFrame, name: str) -> DataFrame:
    """Materialize the static side of a stream-static join, which Spark recomputes per micro-batch.

    The copy is stored next to the streaming state, because a stream may outlive both the source
    files and the scratch folder.
    """
    path = run.store.folder / f"_streams/standing/{name}-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return run.spark.read.schema(rows.schema).parquet(path)


def _batch_bytes(total_bytes: int, deliveries: int) -> int:
    return min(total_bytes // deliveries + 1, MAX_BATCH_BYTES)
