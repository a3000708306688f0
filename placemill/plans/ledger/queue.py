"""Incremental loading of the profile job's queue, with a commit log of load metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnotnull,
    isnull,
    lit,
    min_by,
    nullif,
    unix_date,
    when,
    zeroifnull,
)

from placemill.functions.dates import utc_month
from placemill.functions.text import null_to_default
from placemill.operators.id_sets import build_id_set, filter_unseen_rows
from placemill.operators.joins import prefilter
from placemill.plans.ledger.entries import is_valid_code
from placemill.plans.ledger.state import Ledger, read_ledger
from placemill.plans.run import Run
from placemill.sources.files import Folder
from placemill.sources.scratch import scratch_folder
from placemill.sources.store import Batch, ConcurrentRunError, Store
from placemill.sources.tables import WORK_LIST, Table

PROFILE_QUEUE = Table("profile_queue", WORK_LIST.ddl)
QUEUE_COMMITS = Table(
    "queue_commits",
    """commit_no int, queued_month date, rows_read bigint, skipped_invalid bigint,
    skipped_finished bigint, skipped_repeated bigint, rows_written bigint, queue_rows bigint""",
)
# Bitmap of the work-list row IDs already processed by a commit.
QUEUE_ROW_IDS = Table("queue_row_ids", "word bigint, bits bigint")

# Months are encoded as the epoch day of their first day. Null timestamps sort after all months.
_NULL_MONTH_SENTINEL = 2**31 - 1


def codes_by_month(work_list: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the first row per ``month`` and code, with a row count and ``is_finished`` flag."""
    first_values = (
        min_by(name, "row_id").alias(name)
        for name in WORK_LIST.columns
        if name != "code"
    )
    codes = work_list.groupBy("month", "code").agg(
        *first_values, F.count("*").alias("n_rows")
    )
    finished = ledger.finished_among(work_list, "profile", "code").distinct()
    return codes.join(finished.withColumn("is_finished", lit(True)), "code", "left")


def enqueue_new_codes(batch: Batch, codes: DataFrame) -> dict[str, int]:
    """Append one month's new codes to the queue and return row counts observed during the write."""
    queued = prefilter(batch.store.read(PROFILE_QUEUE), "code", lambda: codes)
    queued = queued.selectExpr("code", "true AS is_queued")
    is_valid = null_to_default(is_valid_code(), False)
    n_rows = col("n_rows")
    is_finished = is_valid & isnotnull("is_finished")
    is_pending = is_valid & ~is_finished
    is_new = is_pending & isnull("is_queued")
    counts = {
        "rows_read": n_rows,
        "skipped_invalid": when(~is_valid, n_rows),
        "skipped_finished": when(is_finished, n_rows),
        "skipped_repeated": when(is_pending, n_rows - is_new.cast("int")),
        "rows_written": is_new.cast("int"),
    }
    metrics = {name: zeroifnull(F.sum(count)) for name, count in counts.items()}
    return batch.append_observed(
        PROFILE_QUEUE, codes.join(queued, "code", "left"), is_new, metrics
    )


def queue_commit_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the work list into the profile queue, one commit per month, and return the commit log.

    A row is skipped if its code is invalid, finished, or already queued by an earlier row.
    Late-arriving rows for a committed month are loaded in a new commit, regardless of their IDs.
    """
    run = Run(spark, data_dir, out_dir)
    store = run.store
    commits = run.store.read(QUEUE_COMMITS)
    n_commits, queue_rows = commits.agg(
        F.count("*"), zeroifnull(F.sum("rows_written"))
    ).first()
    work_list = run.load(WORK_LIST)
    if n_commits:
        work_list = filter_unseen_rows(work_list, "row_id", store.read(QUEUE_ROW_IDS))
    work_list = work_list.withColumn(
        "month",
        null_to_default(unix_date(utc_month("queued_at")), _NULL_MONTH_SENTINEL),
    )
    # Stage up front so each commit reads its own partitions, not the full work list and ledger.
    codes, months = _stage_by_month(
        codes_by_month(work_list, read_ledger(run)), "queued-codes"
    )
    row_ids, _ = _stage_by_month(
        build_id_set(work_list, "row_id", by="month"), "queued-ids"
    )

    for commit_no, month in enumerate(months, n_commits + 1):
        with store.batch(PROFILE_QUEUE.name) as batch:
            _check_no_concurrent_commit(store, commit_no)
            counts = enqueue_new_codes(batch, codes.filter(col("month") == month))
            queue_rows += counts["rows_written"]
            log_entry = _build_commit_log_entry(
                spark, commit_no, month, counts | {"queue_rows": queue_rows}
            )
            processed_ids = row_ids.filter(col("month") == month)
            batch.append_all({QUEUE_COMMITS: log_entry, QUEUE_ROW_IDS: processed_ids})
    return store.read(QUEUE_COMMITS)


def _stage_by_month(df: DataFrame, staging_name: str) -> tuple[DataFrame, list[int]]:
    """Stage ``df`` as Parquet partitioned by ``month``; return it with the sorted months."""
    spark = df.sparkSession
    folder = Folder(spark, scratch_folder(spark, staging_name))
    df.write.partitionBy("month").parquet(folder.path)
    months = sorted(
        int(name.removeprefix("month=")) for name in folder.matching("month=*")
    )
    return spark.read.schema(df.schema).parquet(folder.path), months


def _check_no_concurrent_commit(store: Store, commit_no: int) -> None:
    if store.labels().count(PROFILE_QUEUE.name) != commit_no - 1:
        raise ConcurrentRunError(f"Another run is loading '{PROFILE_QUEUE.name}'")


def _build_commit_log_entry(
    spark: SparkSession, commit_no: int, month: int, counts: dict
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        lit(commit_no).alias("commit_no"),
        date_from_unix_date(nullif(lit(month), lit(_NULL_MONTH_SENTINEL))).alias(
            "queued_month"
        ),
        *(lit(count).cast("long").alias(name) for name, count in counts.items()),
    )
