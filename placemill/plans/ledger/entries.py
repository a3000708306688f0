"""The job ledger: one entry for each record that a job has processed, with its outcome."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, bool_or, col, length, when

from placemill.operators.dedupe import keep_last
from placemill.sources.tables import BRANDS, WORK_LIST

SUCCESS, FAILED = "success", "failed"

# Page jobs keyed by source table, and content jobs in execution order.
PAGE_JOBS = {
    WORK_LIST: ["profile"],
    BRANDS: ["images", "features", "reviews", "faq", "location"],
}
CONTENT_JOBS = ["overview", "photo", "menu"]
JOB_NAMES = ["search", *PAGE_JOBS[WORK_LIST], *PAGE_JOBS[BRANDS], *CONTENT_JOBS]

CODE_LENGTH = 36


def is_valid_code(code: Column | str = "code") -> Column:
    """Check that a brand code has UUID length; other lengths mean a truncated or padded line."""
    return length(code) == CODE_LENGTH


def route_by(condition: Column) -> Column:
    """Return 'success' where the condition is true, and 'failed' where it is false or null."""
    return when(condition, SUCCESS).otherwise(FAILED).alias("route")


def get_finished_keys(
    ledger: DataFrame, job_name: str, key: str = "code", outcome: str | None = None
) -> DataFrame:
    """Return the distinct keys that a job has finished, optionally filtered by outcome."""
    entries = ledger.filter(col("job_name") == job_name)
    if outcome:
        entries = entries.filter(col("outcome") == outcome)
    return entries.selectExpr(f"record_key AS {key}").distinct()


def get_finished_jobs(
    ledger: DataFrame, job_names: list[str], outcome: str | None = None
) -> DataFrame:
    """Return one row per ``code``, with an array of the given jobs that have ``finished`` it."""
    entries = ledger.filter(col("job_name").isin(job_names))
    if outcome:
        entries = entries.filter(col("outcome") == outcome)
    job_name = col("job_name")
    # Boolean flags allow fixed-size hash aggregation; collect_set would fall back to sorting.
    finished_job_exprs = [when(bool_or(job_name == name), name) for name in job_names]
    return entries.groupBy(col("record_key").alias("code")).agg(
        array_compact(array(*finished_job_exprs)).alias("finished")
    )


def ledger_categories(ledger: DataFrame) -> DataFrame:
    """Return each ``code`` with the ``category`` from its latest successful overview."""
    overviews = ledger.filter(f"job_name = 'overview' AND outcome = '{SUCCESS}'")
    entries = overviews.selectExpr("record_key AS code", "category", "entry_id")
    return keep_last(entries, "code", "entry_id").drop("entry_id")
