"""Typed and normalised columns for every collected review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sha2,
    size,
    unhex,
)

from placemill.functions import urls
from placemill.functions.arrays import collect_ordered_list
from placemill.functions.dates import parse_relative_time
from placemill.functions.folding import ascii_only, ascii_tokens, unaccented
from placemill.functions.measures import (
    is_local_guide,
    parse_reviewer_counts,
    parse_star_rating,
)
from placemill.functions.text import null_to_empty, plain_text
from placemill.operators.joins import lookup
from placemill.operators.sizing import repartition_small_input
from placemill.plans.brands.main_file import get_last_row_per_code
from placemill.plans.content.taxonomy import list_terms
from placemill.plans.ledger.entries import ledger_categories
from placemill.plans.ledger.state import read_ledger
from placemill.plans.run import Run
from placemill.sources.tables import BRAND_REVIEWS, BRANDS, TAXONOMY

# Stop words that are kept, because dropping them would invert a review's sentiment.
NEGATIONS = (
    "not",
    "no",
    "nor",
    "never",
    "none",
    "nobody",
    "nothing",
    "neither",
    "nowhere",
)

# Stop word lists up to this size are inlined as literals in the query plan. Longer lists are joined.
MAX_INLINE_WORDS = 5000

# Deduplication key: rows that match on these columns are the same review.
REVIEW_IDENTITY = ("code", "reviewer", "reviewer_url", "review")


def review_identity() -> Column:
    """Return a SHA-256 digest of the deduplication key, to avoid shuffling the review text."""
    key_columns = REVIEW_IDENTITY
    # Length prefixes make field boundaries unambiguous and distinguish null from ''.
    lengths = [
        expr(f"string(coalesce(octet_length({name}), -1))") for name in key_columns
    ]
    return unhex(sha2(concat_ws(",", *lengths, *key_columns), 256))


def get_stop_words(taxonomy: DataFrame) -> DataFrame:
    terms = list_terms(taxonomy, "stop_word").select("term").distinct()
    return terms.filter(~col("term").isin(*NEGATIONS))


def remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return each ``row_id`` with its original ``n_tokens`` and its non-stop ``tokens`` as ``kept``."""
    if len(stop_word_rows := stop_words.take(MAX_INLINE_WORDS + 1)) <= MAX_INLINE_WORDS:
        filtered_tokens = F.filter(
            "tokens", lambda token: ~token.isin([row.term for row in stop_word_rows])
        )
        return df.select(
            "row_id", size("tokens").alias("n_tokens"), filtered_tokens.alias("kept")
        )
    tokens = df.select("row_id", posexplode_outer("tokens").alias("at", "term"))
    flagged = lookup(
        tokens, stop_words.withColumn("listed", lit(True)), "term", salt_by="row_id"
    )
    filtered_tokens = collect_ordered_list(
        "term", "at", where=isnotnull("term") & isnull("listed")
    )
    return flagged.groupBy("row_id").agg(
        count("term").alias("n_tokens"), filtered_tokens.alias("kept")
    )


def review_brand_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the brand's name, address and category to every review."""
    run = Run(spark, data_dir, out_dir)
    brands = get_last_row_per_code(run.load(BRANDS), "orignalname", "fulladdress")
    # Join the two small tables first, so that the reviews are joined only once.
    brand_details = brands.join(
        ledger_categories(read_ledger(run).entries), "code", "full"
    )
    return lookup(
        run.load(BRAND_REVIEWS), brand_details, "code", salt_by="row_id"
    ).select("row_id", "code", "orignalname", "fulladdress", "category")


def review_text_folding(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Normalise review text to unaccented, ASCII-only and plain (no quotes or line breaks) forms."""
    run = Run(spark, data_dir, out_dir)
    return repartition_small_input(run.load(BRAND_REVIEWS)).select(
        "row_id",
        unaccented("review").alias("unaccented"),
        ascii_only("review").alias("ascii_text"),
        null_to_empty(plain_text("review")).alias("plain_text"),
    )


def review_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Shorten reviews for prompts by dropping stop words while keeping negations."""
    run = Run(spark, data_dir, out_dir)
    stop_words = get_stop_words(run.load(TAXONOMY))
    reviews = repartition_small_input(run.load(BRAND_REVIEWS)).filter(
        "review IS NOT NULL"
    )
    tokens = reviews.select("row_id", ascii_tokens("review").alias("tokens"))
    return remove_stop_words(tokens, stop_words).selectExpr(
        "row_id",
        "concat_ws(' ', kept) AS content",
        "bigint(n_tokens) AS n_tokens",
        "bigint(size(kept)) AS n_kept",
    )


def review_dates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, language: str = "en"
) -> DataFrame:
    """Convert relative times such as "a month ago" to timestamps, based on ``scraped_at``."""
    run = Run(spark, data_dir, out_dir)
    published_at = parse_relative_time("time_text", "scraped_at", language).alias(
        "published_at"
    )
    return repartition_small_input(run.load(BRAND_REVIEWS)).select(
        "row_id", published_at
    )


def review_measures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the rating, reviewer totals, local guide status and contributor URL from scraped text."""
    run = Run(spark, data_dir, out_dir)
    user_reviews, user_photos = parse_reviewer_counts("status_text")
    return repartition_small_input(run.load(BRAND_REVIEWS)).select(
        "row_id",
        parse_star_rating("star").alias("rating"),
        user_reviews.alias("user_reviews"),
        user_photos.alias("user_photos"),
        is_local_guide("status_text").alias("is_local_guide"),
        urls.contributor_url("reviewer_url").alias("contributor_url"),
    )
