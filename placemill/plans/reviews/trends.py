"""Rating trends over each brand's reviews, in publication order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from placemill.functions.dates import DAY
from placemill.operators.dedupe import keep_first
from placemill.operators.ordered import with_lag_and_lead, with_rolling_sums
from placemill.plans.ledger.entries import is_valid_code
from placemill.plans.reviews.by_brand import with_rating_and_date
from placemill.plans.reviews.fields import review_identity
from placemill.plans.run import Run
from placemill.sources.tables import BRAND_REVIEWS

RECENT_WINDOW_SECONDS = 30 * DAY


def get_dated_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews with a valid code, keeping the first row, then drop undated ones."""
    parsed = with_rating_and_date(reviews.filter(is_valid_code())).select(
        "code", review_identity().alias("identity"), "row_id", "published_at", "rating"
    )
    deduplicated = keep_first(parsed, ["code", "identity"], "row_id")
    return deduplicated.filter("published_at IS NOT NULL").drop("identity")


def compute_rating_trends(reviews: DataFrame) -> DataFrame:
    """Compute trends from ``get_dated_reviews`` output, breaking timestamp ties by ``row_id``."""
    rating = col("rating")
    sums = {
        "n_reviews_30d": lit(1),
        "n_rated": rating.isNotNull().cast("int"),
        "stars": rating,
    }
    rolling = with_rolling_sums(
        reviews, "code", "published_at", RECENT_WINDOW_SECONDS, sums
    )
    return with_lag_and_lead(
        rolling, "code", ["published_at", "row_id"], "rating"
    ).select(
        "row_id",
        "code",
        "published_at",
        "rating",
        (rating - col("previous.rating")).alias("rating_change"),
        col("next.published_at").alias("next_published_at"),
        "n_reviews_30d",
        try_divide("stars", "n_rated").alias("avg_rating_30d"),
    )


def review_rating_trends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each brand's rating change per review, with a rolling 30-day count and average.

    The window ends at the review's timestamp and includes all reviews with that timestamp.
    """
    return compute_rating_trends(
        get_dated_reviews(Run(spark, data_dir, out_dir).load(BRAND_REVIEWS))
    )
