"""End-to-end pipeline from searches to content, with each step's output feeding the next."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, now, struct, to_csv

from placemill.operators.dedupe import union_all
from placemill.operators.joins import anti_join
from placemill.plans.brands.faq import FIELDS
from placemill.plans.content.jobs import CONTENT_TABLES, store_content
from placemill.plans.ledger.entries import CONTENT_JOBS, SUCCESS
from placemill.plans.pages.features import FEATURES_JOB
from placemill.plans.pages.gallery import GALLERY_JOB
from placemill.plans.pages.job import PageJob
from placemill.plans.pages.location import LOCATION_JOB
from placemill.plans.pages.profile import PROFILE_JOB
from placemill.plans.pages.questions import QUESTIONS_JOB
from placemill.plans.pages.review_pages import REVIEWS_JOB
from placemill.plans.run import Run
from placemill.plans.search.listings import LISTINGS, run_searches
from placemill.plans.search.work_list import MERGED_WORK_LIST, store_work_list
from placemill.session import run_concurrently
from placemill.sources.csv_files import LOSSLESS_CSV
from placemill.sources.intake import conform_to_schema
from placemill.sources.tables import (
    BRAND_IMAGES,
    BRAND_REVIEWS,
    BRANDS,
    FAQ_LINES,
    PLACE_CAPTURES,
    WORK_LIST,
    Table,
)

TRANSFERRED_CODES = Table(
    "handed_over", "code string, target string", route_by="target"
)


@dataclass(frozen=True)
class InputMapping:
    """Maps a job's output rows, unique on the ``order`` columns, to the input table ``target``."""

    target: Table
    order: list[str]
    convert: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def append(self, run: Run, rows: DataFrame) -> None:
        """Append only the rows of codes not yet transferred, so reruns are idempotent."""
        with run.store.batch(f"add_{self.target.name}") as batch:
            new_rows = anti_join(
                rows, run.store.read(TRANSFERRED_CODES, self.target.name), "code"
            )
            numbered = run.continuing(self.target, new_rows, self.order)
            new_codes = new_rows.select(
                "code", lit(self.target.name).alias("target")
            ).distinct()
            conformed = conform_to_schema(
                self.convert(numbered), self.target, needed=()
            )
            batch.append_all({self.target: conformed, TRANSFERRED_CODES: new_codes})


def _as_scraped(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("captured_at", "scraped_at")


def _as_question_lines(answers: DataFrame) -> DataFrame:
    return answers.withColumn("csv_record", to_csv(struct(*FIELDS), LOSSLESS_CSV))


NEW_PLACES_MAPPING = InputMapping(
    WORK_LIST, ["code"], lambda rows: rows.withColumn("queued_at", now())
)
INPUT_MAPPINGS = {
    PROFILE_JOB.name: InputMapping(BRANDS, ["code"], _as_scraped),
    GALLERY_JOB.name: InputMapping(BRAND_IMAGES, ["code", "image_pos"]),
    REVIEWS_JOB.name: InputMapping(BRAND_REVIEWS, ["code", "review_pos"], _as_scraped),
    QUESTIONS_JOB.name: InputMapping(
        FAQ_LINES, ["code", "question_pos", "answer_pos"], _as_question_lines
    ),
}


def collect_and_hand_over(run: Run, job: PageJob) -> None:
    """Run a page job and append its successful rows to its downstream input table, if any."""
    job.run(run, by_place=run.load(PLACE_CAPTURES))
    if job.name in INPUT_MAPPINGS:
        INPUT_MAPPINGS[job.name].append(run, run.store.read(job.output, SUCCESS))


def directory_update_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the stored data, and count the rows added to each table.

    Searches produce places, places produce brands, and brands produce images, reviews and
    questions. Reviewed brands then get content. The results are visible to any job or report that
    uses the same output folder. The tables this job populates need not exist among the inputs.
    A place with a newly assigned code has no pages keyed by that code yet, so the pages in
    ``place_captures`` are used as a fallback.
    """
    run = Run(spark, data_dir, out_dir)
    target_tables = [
        mapping.target for mapping in (NEW_PLACES_MAPPING, *INPUT_MAPPINGS.values())
    ]
    for table in target_tables:
        if not run.inputs.exists(table.file_name):
            run.use(table, table.empty(spark))

    run_searches(run)
    store_work_list(run, run.store.read(LISTINGS))
    new_places = anti_join(
        run.store.read(MERGED_WORK_LIST), run.load(WORK_LIST), "code"
    )
    NEW_PLACES_MAPPING.append(run, new_places)
    collect_and_hand_over(run, PROFILE_JOB)
    brand_jobs = [GALLERY_JOB, FEATURES_JOB, REVIEWS_JOB, QUESTIONS_JOB, LOCATION_JOB]
    run_concurrently(
        spark, [partial(collect_and_hand_over, run, job) for job in brand_jobs]
    )
    for job_name in CONTENT_JOBS:
        store_content(run, job_name)

    output_tables = [LISTINGS, *target_tables, *CONTENT_TABLES.values()]
    outputs = {table.name: run.store.read(table) for table in output_tables}
    for job in (FEATURES_JOB, LOCATION_JOB):
        outputs[job.output.name] = run.store.read(job.output, SUCCESS)
    return union_all(
        [
            rows.selectExpr(f"'{name}' table_name", "count(*) added_rows")
            for name, rows in outputs.items()
        ]
    )
