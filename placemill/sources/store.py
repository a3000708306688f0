"""An output store with atomic commits across multiple tables.

A job writes plain Parquet or CSV folders, ``<table>/batch=<id>``, and then creates the empty commit
marker ``_commits/<id>``. Readers ignore batches without a marker, so a failed run never exposes
partial writes. Nothing is overwritten or deleted, and commits do not rely on atomic renames, which
object stores lack. A batch folder ending in ``.full`` is a snapshot that supersedes earlier ones.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, concat, lit, struct

from placemill.operators.columns import project_strict
from placemill.operators.dedupe import keep_last
from placemill.operators.joins import semi_join
from placemill.operators.sizing import input_bytes
from placemill.session import run_concurrently
from placemill.sources.buckets import (
    read_bucket_count,
    choose_bucket_count,
    read_bucketed,
    write_bucketed,
)
from placemill.sources.csv_files import LOSSLESS_CSV
from placemill.sources.files import Folder
from placemill.sources.scratch import scratch_folder
from placemill.sources.tables import Table

_COMMITS_DIR = "_commits"
_SNAPSHOT_SUFFIX = ".full"
_FORMAT_OPTIONS = {"parquet": {}, "csv": LOSSLESS_CSV}

# An upsert compacts its table only once at least this many batches have to be merged on read.
MAX_UPSERT_BATCHES = 16


class ConcurrentRunError(RuntimeError):
    """Another run of the same job committed first; this run's rows were left uncommitted."""


class Store:
    """Reads and writes the tables under ``root``, which defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or scratch_folder(spark, "output"))

    def labels(self) -> list[str]:
        """Return the labels of all committed batches, oldest first."""
        return [_batch_label(batch_id) for batch_id in self.folder.names(_COMMITS_DIR)]

    @contextmanager
    def batch(self, label: str) -> Iterator["Batch"]:
        """Commit everything written inside the ``with`` block, unless the block raises."""
        prior_labels = self.labels()
        batch = Batch(self, _new_batch_id(prior_labels, label))
        yield batch
        self._commit([batch.id], prior_labels)

    def append_labelled(self, table: Table, rows: DataFrame, label: Column) -> None:
        """Append one batch per label in a single pass."""
        prior_labels = self.labels()
        prefix = _new_batch_id(prior_labels, "")
        labelled_df = rows.withColumn("batch", concat(lit(prefix), label))
        writer = _writer(table, labelled_df, "batch").partitionBy("batch")
        writer.mode("append").save(self.folder / table.name)
        batch_ids = map(_batch_id, self._batch_folders(table))
        self._commit(
            [batch_id for batch_id in batch_ids if batch_id.startswith(prefix)],
            prior_labels,
        )

    def read(self, table: Table, route: str | None = None) -> DataFrame:
        """Read the table's committed rows, optionally filtered to one route partition."""
        if route is not None and not table.route_by:
            raise ValueError(f"The table {table.name} has no routes")
        rows = self._current(table, self.live_folders(table), keys=None)
        return rows if route is None else rows.filter(col(table.route_by) == route)

    def read_keys(self, table: Table, keys: DataFrame) -> DataFrame:
        """Read the given keys from a keyed table, filtering before the batches are merged."""
        return self._current(table, self.live_folders(table), keys)

    def join(self, rows: DataFrame, table: Table, how: str) -> DataFrame:
        """Sort-merge join ``rows`` to a table on its bucket key. Only ``rows`` is shuffled."""
        if n_buckets := self.n_buckets(table):
            rows = rows.repartition(n_buckets, table.bucket_by)
        return rows.join(self.read(table).hint("merge"), table.bucket_by, how)

    def n_buckets(self, table: Table) -> int:
        """Return a bucketed table's current bucket count, or 0 before its first commit."""
        folders = self.live_folders(table)
        return read_bucket_count(Folder(self.spark, folders[-1])) if folders else 0

    def live_folders(self, table: Table) -> list[str]:
        """Return the batch folders of the current table version, for external readers as well."""
        folders = self._batch_folders(table)
        committed_ids = set(self.folder.names(_COMMITS_DIR)) if folders else set()
        folders = [path for path in folders if _batch_id(path) in committed_ids]
        last_snapshot = max(
            (path for path in folders if path.endswith(_SNAPSHOT_SUFFIX)), default=""
        )
        return [path for path in folders if path >= last_snapshot]

    def unused_folders(self, table: Table) -> list[str]:
        """Return superseded and uncommitted batch folders, safe to delete while no job is running."""
        return sorted(set(self._batch_folders(table)) - set(self.live_folders(table)))

    def compact(self, table: Table) -> None:
        """Compact a table's batches into one. Run this only while no job is writing the table."""
        with self.batch(f"compact_{table.name}") as batch:
            batch.replace(table, self.read(table).hint("rebalance"))

    def scan(self, table: Table, folders: list[str]) -> DataFrame:
        """Read the given batch folders of a table, including the ``batch`` partition column."""
        reader = self.spark.read.format(table.format).schema(
            f"{table.ddl}, batch string"
        )
        options = {
            **_FORMAT_OPTIONS[table.format],
            "basePath": self.folder / table.name,
        }
        return reader.options(**options).load(folders)

    def _current(
        self, table: Table, folders: list[str], keys: DataFrame | None
    ) -> DataFrame:
        if not folders:
            return table.empty(self.spark)
        if table.bucket_by:
            return read_bucketed(self.spark, Folder(self.spark, folders[-1]), table)
        rows = self.scan(table, folders)
        if keys is not None:
            rows = semi_join(rows, keys, table.key)
        if table.key and len(folders) > 1:
            return keep_last(rows, table.key, "batch").selectExpr(*table.columns)
        return rows.selectExpr(*table.columns)

    def _commit(self, batch_ids: list[str], prior_labels: list[str]) -> None:
        current_labels = self.labels()
        for batch_id in batch_ids:
            label = _batch_label(batch_id)
            if current_labels.count(label) != prior_labels.count(label):
                raise ConcurrentRunError(
                    f"Another run committed '{label}' in {self.folder.path}"
                )
            self.folder.touch(f"{_COMMITS_DIR}/{batch_id}")

    def _batch_folders(self, table: Table) -> list[str]:
        names = self.folder.names(table.name)
        return [
            self.folder / f"{table.name}/{name}"
            for name in names
            if name.startswith("batch=")
        ]


class Batch:
    """A set of writes published atomically by one commit."""

    def __init__(self, store: Store, batch_id: str):
        self.store = store
        self.id = batch_id
        self._folders: dict[Table, str] = {}

    def append(self, table: Table, rows: DataFrame) -> None:
        if table.bucket_by:
            raise ValueError(
                f"The bucketed table {table.name} can only be merged into or replaced"
            )
        self._write(table, rows, self.id)

    def append_observed(
        self, table: Table, rows: DataFrame, keep: Column, metrics: dict[str, Column]
    ) -> dict[str, object]:
        """Append the rows matching ``keep`` and return metrics over all rows, in a single pass.

        The write tasks collect the metrics, and Spark counts each task once even if it is retried.
        """
        observation = Observation()
        metric_columns = (metric.alias(name) for name, metric in metrics.items())
        self.append(table, rows.observe(observation, *metric_columns).filter(keep))
        return observation.get

    def replace(self, table: Table, rows: DataFrame) -> None:
        if table.bucket_by:
            self._write_buckets(table, rows, n_dealt=0)
        else:
            self._write(table, rows, self.id + _SNAPSHOT_SUFFIX)

    def merge(
        self,
        table: Table,
        rows: DataFrame,
        combine: Callable[[str, Column, Column], Column],
    ) -> None:
        """Merge rows into a bucketed table, bucket by bucket. Keys must be unique on both sides.

        ``combine`` takes a column's name, stored value and new value, and returns the merged value.
        If a key is missing from one side, that side's value is null.
        """
        key = table.bucket_by
        value_columns = [name for name in table.columns if name != key]
        joined = self.store.join(
            rows.select(key, struct(*value_columns).alias("_new")), table, "full"
        )
        merged = {
            name: combine(name, col(name), col("_new")[name]) for name in value_columns
        }
        self._write_buckets(
            table, joined.withColumns(merged), self.store.n_buckets(table)
        )

    def append_all(self, tables: dict[Table, DataFrame]) -> None:
        run_concurrently(
            self.store.spark, [partial(self.append, *item) for item in tables.items()]
        )

    def replace_all(self, tables: dict[Table, DataFrame]) -> None:
        run_concurrently(
            self.store.spark, [partial(self.replace, *item) for item in tables.items()]
        )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Insert or update rows in a keyed table. Keys in ``rows`` must be unique.

        Uses merge-on-read: only changed rows are written, and readers take the latest row per key.
        The table is compacted whenever the commit count has grown by half, which keeps reads cheap
        and the amortized cost per upsert independent of table size.
        """
        folders = self.store.live_folders(table)
        base_commit_number = _commit_number(_batch_id(folders[0])) if folders else 0
        if len(folders) < max(MAX_UPSERT_BATCHES, base_commit_number // 2):
            self.append(table, rows)
        else:
            unchanged_df = self.store.read(table).join(
                rows, list(table.key), "left_anti"
            )
            self.replace(table, unchanged_df.unionByName(rows.select(table.columns)))

    def create_routes(self, table: Table, routes: Iterable[str]) -> None:
        """Ensure a table written by this batch has a partition folder per route, even if empty."""
        for route in routes:
            self.store.folder.create(f"{self._folders[table]}/{table.route_by}={route}")

    def read(self, table: Table) -> DataFrame:
        """Read back the rows written by this batch, to derive other tables in the same commit."""
        return self.store.scan(table, [self.store.folder / self._folders[table]]).drop(
            "batch"
        )

    def _write(self, table: Table, rows: DataFrame, name: str) -> None:
        self._folders[table] = f"{table.name}/batch={name}"
        _writer(table, rows).save(
            self.store.folder / self._folders[table], partitionBy=table.route_by
        )

    def _write_buckets(self, table: Table, rows: DataFrame, n_dealt: int) -> None:
        """Write a snapshot, shuffling only if the rows outgrow their current ``n_dealt`` buckets."""
        self._folders[table] = f"{table.name}/batch={self.id}{_SNAPSHOT_SUFFIX}"
        n_buckets = max(n_dealt, choose_bucket_count(input_bytes(rows)))
        if n_buckets != n_dealt:
            rows = rows.repartition(n_buckets, table.bucket_by)
        folder = Folder(self.store.spark, self.store.folder / self._folders[table])
        write_bucketed(
            project_strict(rows, table.columns), folder, table.bucket_by, n_buckets
        )


def folder_label(folder: str) -> str:
    """Return the label of the batch that wrote the given table folder."""
    return _batch_label(_batch_id(folder))


def _writer(table: Table, rows: DataFrame, *extra_columns: str) -> DataFrameWriter:
    projected_df = project_strict(rows, [*table.columns, *extra_columns])
    return projected_df.write.format(table.format).options(
        **_FORMAT_OPTIONS[table.format]
    )


def _new_batch_id(prior_labels: list[str], label: str) -> str:
    return f"{len(prior_labels) + 1:09d}-{uuid.uuid4().hex[:12]}-{label}"


def _commit_number(batch_id: str) -> int:
    return int(batch_id.partition("-")[0])


def _batch_label(batch_id: str) -> str:
    return batch_id.split("-", 2)[2]


def _batch_id(folder: str) -> str:
    return folder.rpartition("batch=")[2].removesuffix(_SNAPSHOT_SUFFIX)
