"""Compact the ledger into one stored row per job and key.

The raw ledger grows with every run, and must be re-aggregated for each lookup of finished keys.
The compacted state is bucketed and sorted by key, so only the other side of a join is shuffled.
Every job with the same output folder then reads that state through ``state.read_ledger``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from placemill.operators.dedupe import union_all
from placemill.plans.instalments import DEFAULT_CHUNK_COUNT, aggregate_incrementally
from placemill.plans.ledger.entries import FAILED, PAGE_JOBS, SUCCESS, is_valid_code
from placemill.plans.ledger.state import LEDGER_STATE, state_key
from placemill.plans.run import Run
from placemill.sources.store import Batch
from placemill.sources.tables import JOB_LEDGER

PENDING = "pending"


def aggregate_key_states(entries: DataFrame) -> DataFrame:
    """Aggregate only the given entries into one state row per job and key."""
    is_success = col("outcome") == SUCCESS
    states = entries.groupBy("job_name", "record_key").agg(
        count("*").alias("n_entries"),
        count_if(is_success).alias("n_successes"),
        F.max("entry_id").alias("last_entry_id"),
        F.max(when(is_success, struct("entry_id", "category"))).alias("last_success"),
        F.max("logged_at").alias("last_logged_at"),
    )
    return states.withColumn("key", _key()).select(LEDGER_STATE.columns)


def fold_entries(batch: Batch, entries: DataFrame, starts_anew: bool) -> None:
    """Merge the entries into the stored state, or overwrite it if ``starts_anew`` is set.

    Counts are summed and all other columns take the maximum, so entries may arrive in any order.
    """

    def merge_column(name: str, stored: Column, new: Column) -> Column:
        is_count = name in ("n_entries", "n_successes")
        return (
            zeroifnull(stored) + zeroifnull(new) if is_count else greatest(stored, new)
        )

    if starts_anew:
        batch.replace(LEDGER_STATE, aggregate_key_states(entries))
    else:
        batch.merge(LEDGER_STATE, aggregate_key_states(entries), merge_column)


def get_pending_keys(run: Run) -> DataFrame:
    """Return the ``key`` of each (page job, valid code) pair missing from the stored state."""
    expected_pairs = [
        run.load(source)
        .filter(is_valid_code())
        .selectExpr("code AS record_key")
        .distinct()
        .withColumn("job_name", explode(lit(job_names)))
        for source, job_names in PAGE_JOBS.items()
    ]
    keys = union_all(expected_pairs).select(_key().alias("key"))
    return keys.join(run.store.read(LEDGER_STATE).hint("merge"), "key", "left_anti")


def ledger_compaction_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instalments: int = DEFAULT_CHUNK_COUNT,
) -> DataFrame:
    """Compact new ledger entries, and return the state per job and key plus the pending codes.

    A key has succeeded if any of its entries has, and its category comes from its latest success.
    """
    run = Run(spark, data_dir, out_dir)
    aggregate_incrementally(run, JOB_LEDGER, LEDGER_STATE, fold_entries, instalments)
    n_successes = col("n_successes")
    status = (
        when(n_successes > 0, SUCCESS).when(n_successes == 0, FAILED).otherwise(PENDING)
    )
    return union_all([run.store.read(LEDGER_STATE), get_pending_keys(run)]).select(
        "key.*",
        status.alias("status"),
        *(zeroifnull(name).alias(name) for name in ("n_entries", "n_successes")),
        "last_entry_id",
        "last_success.category",
        "last_logged_at",
    )


def _key() -> Column:
    return state_key(col("job_name"), "record_key")
