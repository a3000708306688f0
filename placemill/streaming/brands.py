"""Streaming jobs that ingest profiles for queued places and upsert brands from the main file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, struct

from placemill.functions.text import null_to_default
from placemill.operators.dedupe import union_all
from placemill.plans.ledger.entries import is_valid_code
from placemill.plans.ledger.pending import get_first_row_per_code
from placemill.plans.pages.profile import BRAND_PROFILES, PROFILE_JOB
from placemill.plans.run import Run
from placemill.session import run_concurrently
from placemill.sources.scratch import materialize
from placemill.sources.store import Batch, folder_label
from placemill.sources.tables import BRANDS, JOB_LEDGER, WORK_LIST, Table
from placemill.streaming.job import DEFAULT_MICRO_BATCHES, StreamJob
from placemill.streaming.state import track_first_row_changes, get_first_rows

_LATEST_VALUE_COLUMNS = [
    "row_id",
    "orignalname",
    "fulladdress",
    "rating",
    "num_reviews",
    "hour_text",
]

BRAND_LOOKUP = Table(
    "brand_lookup",
    """code string, row_id bigint, orignalname string, fulladdress string, rating double,
    num_reviews bigint, hour_text string, n_versions bigint, first_scraped_at timestamp""",
    key=("code",),
)
INVALID_BRAND_ROWS = Table("invalid_brand_rows", BRANDS.ddl)


def brand_changes(run: Run, rows: DataFrame) -> DataFrame:
    """Return updated lookup rows, plus new rows without a valid code in an ``invalid`` struct."""
    is_valid = null_to_default(is_valid_code(), False)
    by_code = rows.filter(is_valid).dropDuplicates(["row_id"]).groupBy("code")
    lookup_df = by_code.agg(
        *(max_by(name, "row_id").alias(name) for name in _LATEST_VALUE_COLUMNS),
        count("*").alias("n_versions"),
        F.min("scraped_at").alias("first_scraped_at"),
    )
    invalid_df = rows.filter(~is_valid).dropDuplicates(["row_id"])
    return union_all(
        [lookup_df, invalid_df.select(struct(*BRANDS.columns).alias("invalid"))]
    )


def upsert_brands(run: Run, batch: Batch, changes: DataFrame) -> None:
    invalid_df = changes.filter("code IS NULL").select("invalid.*")
    run_concurrently(
        run.spark,
        [
            lambda: batch.upsert(BRAND_LOOKUP, changes.filter("code IS NOT NULL")),
            lambda: batch.append(INVALID_BRAND_ROWS, invalid_df),
        ],
    )


def without_later_rows(run: Run, rows: DataFrame) -> DataFrame:
    """Keep each code's first row. Duplicates are precomputed because files arrive in any order."""
    queued = run.given(WORK_LIST).filter(is_valid_code()).select("code", "row_id")
    duplicates = queued.join(get_first_row_per_code(queued), "row_id", "left_anti")
    duplicates = materialize(
        duplicates.selectExpr("row_id", "true AS is_later"), "later-rows"
    )
    return (
        rows.join(duplicates, "row_id", "left")
        .filter("is_later IS NULL")
        .drop("is_later")
    )


def ingest_profiles(run: Run, batch: Batch, changes: DataFrame) -> None:
    """Run the batch profile job on codes that the stream has not seen before.

    The streaming state already covers the ledger entries this stream wrote, so only its latest
    non-empty ledger batch is read, to continue the entry id sequence.
    """
    store = run.store
    folders = run.store.live_folders(JOB_LEDGER)
    stream_folders = [
        path for path in folders if folder_label(path).startswith(PROFILE_INGEST.name)
    ]
    latest = next(
        (
            path
            for path in stream_folders[::-1]
            if not store.scan(JOB_LEDGER, [path]).isEmpty()
        ),
        None,
    )
    run.overlook(set(stream_folders) - {latest})
    PROFILE_JOB.process(run, batch, get_first_rows(changes, "code").filter("is_new"))


PROFILE_INGEST = StreamJob(
    "profile_ingest",
    {
        WORK_LIST: lambda rows: rows.filter(is_valid_code()).select(
            "row_id", *PROFILE_JOB.needs
        )
    },
    lambda run, rows: track_first_row_changes(rows, "code", "row_id"),
    ingest_profiles,
    in_backfill=without_later_rows,
)
BRAND_UPSERT = StreamJob(
    "brand_lookup", {BRANDS: lambda rows: rows}, brand_changes, upsert_brands
)


def stream_profile_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Stream the work list, parsing and validating profiles for codes not yet processed."""
    profiles = PROFILE_INGEST.backfill(spark, data_dir, out_dir, deliveries).read(
        BRAND_PROFILES
    )
    return profiles.select(
        "code", "row_id", "map_url", "orignalname", "rating", "num_image", "route"
    )


def stream_brand_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Stream main-file rows and upsert each brand's latest values into the lookup table."""
    return BRAND_UPSERT.backfill(spark, data_dir, out_dir, deliveries).read(
        BRAND_LOOKUP
    )
