"""Run the page jobs concurrently and report their progress on pending codes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from placemill.operators.dedupe import union_all
from placemill.plans.ledger.entries import FAILED, SUCCESS, is_valid_code
from placemill.plans.ledger.state import read_ledger
from placemill.plans.pages.features import FEATURES_JOB
from placemill.plans.pages.gallery import GALLERY_JOB
from placemill.plans.pages.job import PageJob
from placemill.plans.pages.location import LOCATION_JOB
from placemill.plans.pages.profile import PROFILE_JOB
from placemill.plans.pages.questions import QUESTIONS_JOB
from placemill.plans.pages.review_pages import REVIEWS_JOB
from placemill.plans.run import Run
from placemill.session import run_concurrently
from placemill.sources.tables import JOB_LEDGER, PAGE_CAPTURES

ALL_JOBS = [
    PROFILE_JOB,
    GALLERY_JOB,
    FEATURES_JOB,
    REVIEWS_JOB,
    QUESTIONS_JOB,
    LOCATION_JOB,
]


def validate_source_columns(run: Run, jobs: list[PageJob]) -> None:
    """Reject inputs with missing columns, which an explicit schema would silently read as null."""
    required_cols = {
        JOB_LEDGER: {"job_name", "record_key"},
        PAGE_CAPTURES: set(PAGE_CAPTURES.columns),
    }
    for job in jobs:
        required_cols.setdefault(job.source, set()).update(job.needs)
    checks = [
        partial(run.use_source, table, None, sorted(cols))
        for table, cols in required_cols.items()
    ]
    run_concurrently(run.spark, checks)


def summarise_job_progress(run: Run, jobs: list[PageJob]) -> DataFrame:
    """Count each job's results in this output folder and the codes pending before and after."""
    ledgers = {
        "finished": read_ledger(run).entries,
        "recorded": run.store.read(JOB_LEDGER),
    }
    status_dfs = [
        ledger.selectExpr("job_name", "record_key AS code", f"'{status}' AS fact")
        for status, ledger in ledgers.items()
    ]
    for job in jobs:
        job_name_expr = f"'{job.name}' AS job_name"
        status_dfs += [
            run.load(job.source)
            .filter(is_valid_code())
            .selectExpr(job_name_expr, "code", "'listed' AS fact"),
            run.store.read(job.output).selectExpr(
                job_name_expr, "code", "route AS fact"
            ),
        ]
    job_names = [job.name for job in jobs]
    # Add a placeholder row per job so that jobs with no codes still appear in the summary.
    status_dfs.append(
        run.spark.range(1, numPartitions=1).select(
            explode(lit(job_names)).alias("job_name")
        )
    )
    counts_by_code = (
        union_all(status_dfs)
        .filter(col("job_name").isin(job_names))
        .groupBy("job_name", "code")
        .agg(
            *(
                expr(f"count_if(fact = '{status}') {status}")
                for status in ["listed", *ledgers, SUCCESS, FAILED]
            )
        )
    )
    was_pending = "listed > 0 AND (finished = 0 OR recorded > 0)"
    return counts_by_code.groupBy("job_name").agg(
        expr(f"count_if({was_pending}) AS pending_before"),
        expr(f"count_if({SUCCESS} > 0) AS succeeded"),
        expr(f"count_if({FAILED} > 0) AS failed"),
        expr(f"sum({SUCCESS}) AS success_rows"),
        expr(f"count_if({was_pending} AND recorded = 0) AS pending_after"),
    )


def collection_run_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    jobs: list | None = None,
) -> DataFrame:
    """Run all page jobs, or only those named in ``jobs``, and return a progress summary.

    Each job commits independently, so a restart preserves the output of completed jobs.
    """
    jobs_by_name = {job.name: job for job in ALL_JOBS}
    if unknown := set(jobs or ()) - set(jobs_by_name):
        raise ValueError(
            f"Unknown jobs {sorted(unknown)}; choose from {list(jobs_by_name)}"
        )
    selected_jobs = [job for job in ALL_JOBS if not jobs or job.name in jobs]
    run = Run(spark, data_dir, out_dir)
    validate_source_columns(run, selected_jobs)
    run_concurrently(spark, [partial(job.run, run) for job in selected_jobs])
    return summarise_job_progress(run, selected_jobs)
