"""Incrementally aggregate a growing table into a stored summary, counting each row exactly once.

A *chunk* is a range of ids within the files that are not fully processed. Each commit checkpoints
the progress of every file, so completed files are not reopened and no per-row state is kept.
Files may arrive in any order and contain any ids.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from placemill.operators.dedupe import union_all
from placemill.operators.sizing import input_file_count
from placemill.plans.run import Run
from placemill.sources.files import FileVersion, list_file_versions, file_versions_to_df
from placemill.sources.store import Batch, ConcurrentRunError
from placemill.sources.tables import Table

# New rows are aggregated in this many commits, or one per MAX_CHUNK_BYTES, whichever is more.
DEFAULT_CHUNK_COUNT = 3
MAX_CHUNK_BYTES = 1024**4

_PROGRESS_SCHEMA = (
    "path string, size bigint, modified bigint, low bigint, high bigint, done_to bigint"
)


class _Progress(NamedTuple):
    """A file's version, its id range, and the id up to which it has been processed, if any."""

    path: str
    size: int
    modified: int
    low: int
    high: int
    done_to: int | None = None

    @property
    def version(self) -> FileVersion:
        return FileVersion(self.path, self.size, self.modified)

    @property
    def next_id(self) -> int:
        return self.low if self.done_to is None else self.done_to + 1

    def advanced(self, last_id: int) -> "_Progress":
        return (
            self._replace(done_to=min(last_id, self.high))
            if self.next_id <= last_id
            else self
        )


class SummaryCheckpoint(NamedTuple):
    """A summary's fully processed files, and the highest id across all files in its manifest."""

    paths: list[str]
    last_id: int


def aggregate_incrementally(
    run: Run,
    source: Table,
    summary: Table,
    update_summary: Callable[[Batch, DataFrame, bool], None],
    instalments: int = DEFAULT_CHUNK_COUNT,
    rebuild: bool = False,
) -> None:
    """Aggregate the rows of ``source`` that are not yet in ``summary``, one chunk per commit.

    ``update_summary(batch, df, full_refresh)`` replaces the summary: with the aggregate of the
    chunk alone on a full refresh, otherwise with the chunk merged into the existing summary.
    A processed file may be deleted, and its rows stay counted. If new files overlap the id range of
    a deleted or modified file, new rows can't be distinguished from processed ones. The summary is
    then rebuilt from the current files, as it is with ``rebuild``.
    """
    store, id_col = run.store, source.columns[0]
    manifest = _manifest_table(summary)
    n_commits = store.labels().count(summary.name)
    if not (current_versions := _list_source_files(run, source)):
        return
    source_df = _read_with_file_paths(run, source)

    tracked_files = (
        [] if rebuild else list(map(_Progress._make, store.read(manifest).collect()))
    )
    stale_files = [
        file for file in tracked_files if file.version not in current_versions
    ]
    unchanged_files = [
        file for file in tracked_files if file.version in current_versions
    ]
    new_files = _collect_id_ranges(
        source_df, id_col, current_versions - {file.version for file in tracked_files}
    )
    full_refresh = not tracked_files or _id_ranges_overlap(stale_files, new_files)
    if full_refresh:
        stale_files, unchanged_files = [], [
            file._replace(done_to=None) for file in unchanged_files
        ]

    files = unchanged_files + new_files
    # On a full refresh with no source rows left, one empty chunk clears the existing summary.
    for last_id in _chunk_upper_bounds(files, instalments) or [0] * (
        full_refresh and n_commits > 0
    ):
        with store.batch(summary.name) as batch:
            if store.labels().count(summary.name) != n_commits:
                raise ConcurrentRunError(
                    f"Another run is folding into '{summary.name}'"
                )
            update_summary(
                batch,
                source_df.filter(_chunk_filter(files, id_col, last_id)).drop("_path"),
                full_refresh,
            )
            files = [file.advanced(last_id) for file in files]
            batch.replace(
                manifest,
                file_versions_to_df(run.spark, files + stale_files, _PROGRESS_SCHEMA),
            )
        full_refresh, n_commits = False, n_commits + 1


def read_summary_checkpoint(
    run: Run, source: Table, summary: Table, folder: str
) -> SummaryCheckpoint | None:
    """Return the checkpoint for a summary's batch folder, or None if it needs a rebuild."""
    manifest = _manifest_table(summary)
    manifest_folder = run.store.folder / f"{manifest.name}/{folder.rpartition('/')[2]}"
    manifest_df = run.store.scan(manifest, [manifest_folder]).select(manifest.columns)
    tracked_files = list(map(_Progress._make, manifest_df.collect()))
    current_versions = _list_source_files(run, source)
    stale_files = [
        file for file in tracked_files if file.version not in current_versions
    ]
    if stale_files and (
        new_versions := current_versions - {file.version for file in tracked_files}
    ):
        if _id_ranges_overlap(
            stale_files,
            _collect_id_ranges(
                _read_with_file_paths(run, source), source.columns[0], new_versions
            ),
        ):
            return None
    completed_paths = [
        file.path
        for file in tracked_files
        if file.version in current_versions and file.next_id > file.high
    ]
    return SummaryCheckpoint(
        completed_paths, max((file.high for file in tracked_files), default=0)
    )


def _manifest_table(summary: Table) -> Table:
    return Table(f"{summary.name}_files", _PROGRESS_SCHEMA)


def _list_source_files(run: Run, source: Table) -> set[FileVersion]:
    paths = [*run.given_paths(source), *run.store.live_folders(source)]
    return set(list_file_versions(run.spark, paths))


def _read_with_file_paths(run: Run, source: Table) -> DataFrame:
    dfs = filter(input_file_count, (run.given(source), run.store.read(source)))
    return union_all([df.withColumn("_path", col("_metadata.file_path")) for df in dfs])


def _collect_id_ranges(
    df: DataFrame, id_col: str, files: set[FileVersion]
) -> list[_Progress]:
    """Collect the minimum and maximum id of each file, omitting files without rows."""
    versions_by_path = {file.path: file for file in files}
    by_file = df.filter(col("_path").isin(list(versions_by_path))).groupBy("_path")
    id_ranges = by_file.agg(F.min(id_col), F.max(id_col)).collect()
    return [
        _Progress(*versions_by_path[path], low, high) for path, low, high in id_ranges
    ]


def _id_ranges_overlap(
    stale_files: list[_Progress], new_files: list[_Progress]
) -> bool:
    if not new_files:
        return False
    low = min(file.low for file in new_files)
    high = max(file.high for file in new_files)
    return any(file.low <= high and low <= file.high for file in stale_files)


def _pending_files(files: Iterable[_Progress]) -> list[_Progress]:
    return [file for file in files if file.next_id <= file.high]


def _chunk_upper_bounds(files: list[_Progress], instalments: int) -> list[int]:
    """Return the last id (inclusive) of each chunk."""
    if not (files := _pending_files(files)):
        return []
    low = min(file.next_id for file in files)
    high = max(file.high for file in files)
    n_chunks = max(instalments, sum(file.size for file in files) // MAX_CHUNK_BYTES + 1)
    return sorted({low + (high - low) * (i + 1) // n_chunks for i in range(n_chunks)})


def _chunk_filter(files: list[_Progress], id_col: str, last_id: int) -> Column:
    """Build a predicate that lets the scan prune completed files and other chunks' row groups."""
    paths_by_progress = defaultdict(list)
    path_col = col("_path")
    chunk_files = [file for file in _pending_files(files) if file.next_id <= last_id]
    for file in chunk_files:
        paths_by_progress[file.done_to].append(file.path)
    unprocessed_predicates = (
        path_col.isin(paths) & (True if done_to is None else col(id_col) > done_to)
        for done_to, paths in paths_by_progress.items()
    )
    in_chunk = path_col.isin([file.path for file in chunk_files]) & (
        col(id_col) <= last_id
    )
    return in_chunk & reduce(or_, unprocessed_predicates, lit(False))
