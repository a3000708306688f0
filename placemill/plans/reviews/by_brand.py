"""Review aggregations by brand. The data can be skewed: one brand may have a large share of reviews."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    split,
    struct,
    substring_index,
)

from placemill.functions.arrays import collect_ordered_list
from placemill.functions.dates import parse_relative_time
from placemill.functions.measures import is_local_guide, parse_star_rating
from placemill.functions.text import SPACE, before, trim, word_count
from placemill.operators.dedupe import keep_first
from placemill.operators.joins import prefilter
from placemill.operators.ranking import top_per_group
from placemill.operators.sizing import repartition_small_input
from placemill.plans.brands.main_file import get_last_row_per_code
from placemill.plans.ledger.entries import is_valid_code
from placemill.plans.reviews.fields import review_identity
from placemill.plans.run import Run
from placemill.sources.tables import BRAND_REVIEWS, BRANDS, Table

# Limits on the reviews collected per brand and the words quoted in a photo or menu prompt.
REVIEWS_PER_BRAND = 100
WORDS_PER_PROMPT = 500

# Each order has two ascending sort keys: a long for exact 64-bit values and a double for fractions.
_BY_RELEVANCE = "(0L AS exact, 0D AS fractional)"
REVIEW_ORDERS = {
    "most_relevant": _BY_RELEVANCE,
    "newest": "(-unix_micros(published_at) AS exact, 0D AS fractional)",
    "highest_rating": "(0L AS exact, -rating AS fractional)",
    "lowest_rating": "(0L AS exact, rating AS fractional)",
}

GROUPED_REVIEWS = Table(
    "grouped_reviews", "code string, content string, n_reviews bigint, n_words bigint"
)


def filter_reviews_with_text(reviews: DataFrame) -> DataFrame:
    """Return reviews with a non-null code and non-empty text."""
    return reviews.filter("code IS NOT NULL AND review != ''").select(
        "code", "row_id", "review"
    )


def concat_first_reviews(
    reviews: DataFrame, limit: int = REVIEWS_PER_BRAND
) -> DataFrame:
    """Concatenate each code's first ``limit`` non-empty reviews into space-separated ``content``."""
    return _concat_reviews(filter_reviews_with_text(reviews), limit)


def concat_first_words(reviews: DataFrame, limit: int = WORDS_PER_PROMPT) -> DataFrame:
    """Return the first ``limit`` words of each code's concatenated reviews as ``content``.

    A non-empty review has at least one word, so at most ``limit`` reviews can contribute. Large
    tables are prefiltered by word count to avoid shuffling the text of the other reviews.
    """
    text_reviews = filter_reviews_with_text(reviews)
    candidates = prefilter(
        text_reviews,
        "row_id",
        lambda: get_reviews_within_word_limit(text_reviews, limit),
    )
    concatenated = _concat_reviews(
        candidates.withColumn("review", substring_index("review", " ", limit)), limit
    )
    return concatenated.withColumn("content", substring_index("content", " ", limit))


def get_reviews_within_word_limit(text_reviews: DataFrame, limit: int) -> DataFrame:
    """Return the ``row_id`` of each review that starts within its code's first ``limit`` words."""
    word_counts = text_reviews.select(
        "code", "row_id", word_count("review").alias("n_words")
    )
    running_total = F.sum("n_words").over(Window.partitionBy("code").orderBy("rank"))
    ranked = top_per_group(word_counts, "code", ["row_id"], limit)
    ranked = ranked.withColumn("n_before", running_total - col("n_words"))
    return ranked.filter(col("n_before") < limit).select("row_id")


def _concat_reviews(text_reviews: DataFrame, limit: int) -> DataFrame:
    ranked = top_per_group(text_reviews, "code", ["row_id"], limit)
    return ranked.groupBy("code").agg(
        concat_ws(" ", collect_ordered_list("review", "rank")).alias("content")
    )


def store_grouped(run: Run, max_words: int = WORDS_PER_PROMPT) -> None:
    """Overwrite the grouped reviews table. Its counts include reviews beyond the word limit."""
    reviews = filter_reviews_with_text(run.load(BRAND_REVIEWS))
    totals = reviews.groupBy("code").agg(
        count("*").alias("n_reviews"), F.sum(word_count("review")).alias("n_words")
    )
    with run.store.batch("grouped_reviews") as batch:
        batch.replace(
            GROUPED_REVIEWS, concat_first_words(reviews, max_words).join(totals, "code")
        )


def with_rating_and_date(reviews: DataFrame) -> DataFrame:
    return repartition_small_input(reviews).withColumns(
        {
            "rating": parse_star_rating("star"),
            "published_at": parse_relative_time("time_text", "scraped_at"),
        }
    )


def grouped_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    max_words: int = WORDS_PER_PROMPT,
) -> DataFrame:
    """Store each brand's concatenated reviews, truncated to the prompt word limit.

    A content run refreshes this table and builds both its photo and menu prompts from it.
    """
    run = Run(spark, data_dir, out_dir)
    if source:
        run.use_source(BRAND_REVIEWS, source, ["code", "review"])
    store_grouped(run, max_words)
    return run.store.read(GROUPED_REVIEWS)


def top_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = REVIEWS_PER_BRAND,
    orders: list | None = None,
) -> DataFrame:
    """Return each brand's top reviews per sort order. Unparseable dates and ratings sort last.

    Unknown sort orders fall back to relevance, matching the provider's feed.
    """
    run = Run(spark, data_dir, out_dir)
    sort_keys = [
        struct(
            lit(name).alias("sort_by"),
            expr(REVIEW_ORDERS.get(name, _BY_RELEVANCE)).alias("by"),
        )
        for name in dict.fromkeys(orders or REVIEW_ORDERS)
    ]
    reviews = with_rating_and_date(run.load(BRAND_REVIEWS).filter("code IS NOT NULL"))
    exploded = reviews.select("*", inline(array(*sort_keys))).select("*", "by.*")
    order_by = [asc_nulls_last("exact"), asc_nulls_last("fractional"), "row_id"]
    return top_per_group(
        exploded, ["code", "sort_by"], order_by, limit, "review_rank"
    ).select("sort_by", "code", "review_rank", "row_id", "rating", "published_at")


def brand_review_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Summarise each brand's deduplicated reviews alongside its listed rating."""
    run = Run(spark, data_dir, out_dir)
    reviews = with_rating_and_date(run.load(BRAND_REVIEWS).filter(is_valid_code()))
    parsed = reviews.select(
        "code",
        review_identity().alias("identity"),
        "row_id",
        "rating",
        "published_at",
        is_local_guide("status_text").alias("is_local_guide"),
    )
    summary = (
        keep_first(parsed, ["code", "identity"], "row_id")
        .groupBy("code")
        .agg(
            count("*").alias("n_reviews"),
            count_if("is_local_guide").alias("n_guides"),
            count("rating").alias("n_rated"),
            avg("rating").alias("avg_stars"),
            F.min("published_at").alias("oldest_review"),
            F.max("published_at").alias("newest_review"),
        )
    )
    listed_ratings = get_last_row_per_code(run.load(BRANDS), "rating").toDF(
        "code", "listed_rating"
    )
    return summary.join(listed_ratings, "code", "left").select(
        *summary.columns[:-2], "listed_rating", "oldest_review", "newest_review"
    )


def review_aspect_ratings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Average aspect ratings, such as "Taste: 5", by brand and aspect."""
    run = Run(spark, data_dir, out_dir)
    reviews = run.load(BRAND_REVIEWS).filter("code IS NOT NULL AND cat IS NOT NULL")
    aspect_pairs = reviews.select("code", explode(split("cat", ", ")).alias("piece"))
    ratings = aspect_pairs.filter(
        col("piece").rlike(rf"\A[^:]*:{SPACE}*[1-5]{SPACE}*\z")
    ).select(
        "code",
        trim(before("piece", ":")).alias("aspect"),
        trim(substring_index("piece", ":", -1)).cast("int").alias("rating"),
    )
    return (
        ratings.filter("aspect != ''")
        .groupBy("code", "aspect")
        .agg(count("*").alias("n_ratings"), avg("rating").alias("avg_rating"))
    )


def review_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Report the mean, maximum and minimum reviews per brand. The mean is rounded half to even."""
    run = Run(spark, data_dir, out_dir)
    if source:
        run.use_source(BRAND_REVIEWS, source, ["code", "review"])
    by_code = run.load(BRAND_REVIEWS).filter("code IS NOT NULL").groupBy("code")
    return by_code.agg(count("review").alias("n")).selectExpr(
        "count(*) AS n_codes",
        "bigint(bround(avg(n))) AS avg_reviews",
        "max(n) AS max_reviews",
        "min(n) AS min_reviews",
    )
