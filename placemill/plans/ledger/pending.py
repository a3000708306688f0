"""Find pending records, so that an interrupted run can resume where it stopped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    expr,
    inline_outer,
    lit,
)

from placemill.functions.arrays import null_to_empty_array
from placemill.operators.dedupe import keep_first, count_keys_by_origin, union_all
from placemill.operators.joins import lookup
from placemill.plans.ledger.entries import (
    CODE_LENGTH,
    CONTENT_JOBS,
    JOB_NAMES,
    PAGE_JOBS,
    SUCCESS,
    get_finished_jobs,
    is_valid_code,
)
from placemill.plans.ledger.state import Ledger, read_ledger
from placemill.plans.run import Run
from placemill.sources.tables import BRAND_REVIEWS, SEARCHES, Table


def get_first_row_per_code(source: DataFrame) -> DataFrame:
    """Return the first row for each valid code."""
    return keep_first(source.filter(is_valid_code()), "code", "row_id")


def get_pending_records(source: DataFrame, ledger: Ledger, job_name: str) -> DataFrame:
    """Return the first row for each valid code with no success or failure logged by a page job."""
    return ledger.unfinished(get_first_row_per_code(source), job_name)


def get_pending_searches(searches: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the searches whose query is not in the ledger, keeping duplicate and null queries."""
    finished = ledger.finished_among(searches, "search", "query_text")
    return lookup(searches, finished, "query_text", "left_anti", salt_by="search_id")


def get_codes_without_content(
    codes: DataFrame, ledger: Ledger, job_name: str
) -> DataFrame:
    """Return the distinct codes for which a content job hasn't succeeded. Failures are retried."""
    return ledger.unfinished(codes, job_name, retry_failed=True)


def pending_by_job(run: Run, *columns: str) -> DataFrame:
    """Compute the result of ``get_pending_records`` for all page jobs, scanning each table once.

    Columns missing from a job's source table are null.
    """
    columns, candidate_dfs = ("code", "row_id", *columns), []
    for source, job_names in PAGE_JOBS.items():
        source_df = run.load(source).select(
            [name for name in columns if name in source.columns]
        )
        candidate_dfs.append(
            get_first_row_per_code(source_df).withColumn("jobs", lit(job_names))
        )
    page_jobs = [name for job_names in PAGE_JOBS.values() for name in job_names]
    ledger = read_ledger(run)
    finished = get_finished_jobs(ledger.recent, page_jobs)
    job_name = explode(array_except("jobs", null_to_empty_array("finished"))).alias(
        "job_name"
    )
    unmatched = (
        union_all(candidate_dfs)
        .join(finished, "code", "left")
        .select(job_name, *columns)
    )
    return ledger.not_folded(unmatched, col("job_name"))


def pending_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the codes that each page job still has to process."""
    return pending_by_job(Run(spark, data_dir, out_dir), "map_url", "place_id")


def pending_searches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the search queries that have neither succeeded nor failed."""
    run = Run(spark, data_dir, out_dir)
    searches = run.load(SEARCHES)
    ledger = read_ledger(run)
    return get_pending_searches(searches, ledger).select("search_id", "query_text")


def pending_content(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the reviewed codes missing each content type. Null is treated as a regular code."""
    run = Run(spark, data_dir, out_dir)
    reviewed = run.load(BRAND_REVIEWS).groupBy("code").agg(count("*").alias("n_rows"))
    finished = get_finished_jobs(read_ledger(run).entries, CONTENT_JOBS, SUCCESS)
    pending_jobs = array_except(lit(CONTENT_JOBS), null_to_empty_array("finished"))
    return reviewed.join(
        finished, reviewed["code"].eqNullSafe(finished["code"]), "left"
    ).select(explode(pending_jobs).alias("job_name"), reviewed["code"], "n_rows")


def batch_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the number of source rows, skipped keys and pending rows per job."""
    run = Run(spark, data_dir, out_dir)
    jobs_by_source = {SEARCHES: ["search"], **PAGE_JOBS}
    ledger = read_ledger(run).entries.filter(col("job_name").isin(JOB_NAMES))
    key_dfs = [ledger.selectExpr("record_key AS key", "job_name AS origin").dropna()]
    origins, summary_exprs = [], []
    for source, job_names in jobs_by_source.items():
        key = "query_text" if source is SEARCHES else "code"
        key_dfs.append(
            run.load(source).selectExpr(f"{key} AS key", f"'{source.name}' AS origin")
        )
        origins += [source.name, *job_names]
        summary_exprs += [_job_totals(job_name, source) for job_name in job_names]
    totals = count_keys_by_origin(union_all(key_dfs), origins).agg(
        array(*summary_exprs).alias("jobs")
    )
    return totals.select(inline_outer("jobs"))


def _job_totals(job_name: str, source: Table) -> Column:
    """Aggregate one job's totals from the per-key counts of source rows and ledger entries."""
    # Duplicate queries are all run, whereas valid codes are deduplicated to their first row.
    is_search = source is SEARCHES
    key_filter, rows_per_key = (
        ("true", source.name) if is_search else (f"length(key) = {CODE_LENGTH}", "1")
    )
    return expr(
        f"""struct(
            '{job_name}' AS job_name,
            zeroifnull(sum({source.name}) FILTER (WHERE {key_filter})) AS source_rows,
            count_if({key_filter} AND {job_name} > 0) AS skipped_keys,
            zeroifnull(sum({rows_per_key}) FILTER (
                WHERE {key_filter} AND {source.name} > 0 AND {job_name} = 0)) AS pending_rows)"""
    )
