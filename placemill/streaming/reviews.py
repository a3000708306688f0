"""Streaming deduplication of reviews that restarted workers redeliver.

The state store holds a digest, an id and two timestamps per review, but no review text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from placemill.operators.dedupe import keep_first
from placemill.plans.ledger.entries import is_valid_code
from placemill.plans.reviews.fields import REVIEW_IDENTITY, review_identity
from placemill.plans.run import Run
from placemill.sources.store import Batch, Store
from placemill.sources.tables import BRAND_REVIEWS, Table
from placemill.streaming.job import DEFAULT_MICRO_BATCHES, StreamJob
from placemill.streaming.state import track_first_row_changes, get_first_rows

FIRST_SEEN = "first_seen"
EARLIER_ROW = "earlier_row"

# Text is never rewritten. If an earlier row arrives late, only its id and timestamp are recorded.
DISTINCT_REVIEWS = Table(
    "distinct_reviews",
    """row_id bigint, code string, reviewer string, reviewer_url string, review string,
    scraped_at timestamp, identity binary, route string""",
    route_by="route",
)

_ROW_METADATA_COLUMNS = ["row_id", "scraped_at"]


def identified(reviews: DataFrame) -> DataFrame:
    valid_df = reviews.filter(is_valid_code())
    identity = review_identity().alias("identity")
    return valid_df.select("row_id", *REVIEW_IDENTITY, "scraped_at", identity)


def review_changes(run: Run, reviews: DataFrame) -> DataFrame:
    return track_first_row_changes(reviews, "identity", "row_id", fixed=REVIEW_IDENTITY)


def append_first_seen(run: Run, batch: Batch, changes: DataFrame) -> None:
    route = when(col("is_new"), FIRST_SEEN).otherwise(EARLIER_ROW)
    batch.append(
        DISTINCT_REVIEWS, get_first_rows(changes, "identity").withColumn("route", route)
    )


def distinct_reviews(store: Store) -> DataFrame:
    """Return the row with the lowest ``row_id`` for each review ingested so far."""
    earlier_df = keep_first(
        store.read(DISTINCT_REVIEWS, EARLIER_ROW), "identity", "row_id"
    )
    earlier_df = earlier_df.select(
        "identity", struct(*_ROW_METADATA_COLUMNS).alias("earlier")
    )
    reviews = store.read(DISTINCT_REVIEWS, FIRST_SEEN).join(
        earlier_df, "identity", "left"
    )
    metadata = coalesce("earlier", struct(*_ROW_METADATA_COLUMNS))
    corrected_df = reviews.withColumns(
        {name: metadata[name] for name in _ROW_METADATA_COLUMNS}
    )
    return corrected_df.drop("identity", "route", "earlier")


def deduplicate_within_watermark(reviews: DataFrame, delay: str) -> DataFrame:
    """Drop duplicate reviews that arrive within ``delay``. Works with any streaming sink.

    Old state is evicted, so the result is approximate: later duplicates pass through, and rows more
    than ``delay`` late are dropped. Use it for live views, not for storage.
    """
    watermarked_df = identified(reviews).withWatermark("scraped_at", delay)
    return watermarked_df.dropDuplicatesWithinWatermark(["identity"]).drop("identity")


REVIEW_DEDUPE = StreamJob(
    "review_dedupe",
    {BRAND_REVIEWS: identified},
    review_changes,
    append_first_seen,
    reads_once=True,
)


def stream_review_dedupe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_MICRO_BATCHES,
) -> DataFrame:
    """Deduplicate the stream, keeping each review's first row however late its duplicates are."""
    return distinct_reviews(REVIEW_DEDUPE.backfill(spark, data_dir, out_dir, n_batches))
