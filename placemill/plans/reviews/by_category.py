"""Review statistics by category. There are few categories, so each is a hot key."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    explode,
    expr,
    pmod,
)

from placemill.functions import urls
from placemill.functions.folding import ascii_words
from placemill.functions.text import null_to_empty, word_count
from placemill.operators.columns import with_column_no_pushdown
from placemill.operators.joins import lookup
from placemill.operators.ranking import top_per_group
from placemill.operators.sizing import repartition_small_input
from placemill.plans.ledger.entries import ledger_categories
from placemill.plans.ledger.state import read_ledger
from placemill.plans.reviews.fields import get_stop_words
from placemill.plans.run import Run
from placemill.sources.tables import BRAND_REVIEWS, TAXONOMY

PERCENTILES = (50, 90, 99)

# Reviewers are hash-partitioned into slices, each with its own HyperLogLog sketch. The slices are
# disjoint, so their estimates can be summed, giving a standard error of about 0.6%.
_SLICES = 32
_SLICE_ERROR = 0.035


def with_category(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Replace ``code`` with its ``category``, or '' if it is uncategorised."""
    categorised = lookup(df, ledger_categories(ledger), "code", salt_by="row_id")
    return categorised.withColumn("category", null_to_empty("category")).drop("code")


def approx_distinct_reviewers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct reviewers per category and overall."""
    run = Run(spark, data_dir, out_dir)
    reviews = with_column_no_pushdown(
        run.load(BRAND_REVIEWS), "url", urls.contributor_url("reviewer_url")
    )
    reviews = reviews.filter("url IS NOT NULL").selectExpr(
        "row_id", "code", "xxhash64(url) reviewer"
    )
    scoped = with_category(reviews, read_ledger(run).entries).selectExpr(
        "reviewer", "stack(2, 'category', category, 'all', '') AS (scope, category)"
    )
    slices = scoped.groupBy(
        "scope", "category", pmod("reviewer", _SLICES).alias("slice")
    ).agg(
        count("*").alias("n_reviews"),
        approx_count_distinct("reviewer", _SLICE_ERROR).alias("n_reviewers"),
    )
    # Ensure the overall row exists even when there are no reviews.
    slices = slices.drop("slice").union(spark.sql("VALUES ('all', '', 0L, 0L)"))
    return slices.groupBy("scope", "category").agg(
        *(F.sum(name).alias(name) for name in ("n_reviews", "n_reviewers"))
    )


def approx_review_length_quantiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report percentile and maximum review word counts per category, to budget prompt sizes.

    Word counts have low cardinality, so a histogram is as small as a sketch and gives exact results.
    """
    run = Run(spark, data_dir, out_dir)
    reviews = run.load(BRAND_REVIEWS).filter("review != ''")
    lengths = reviews.select("row_id", "code", word_count("review").alias("words"))
    lengths = with_category(lengths, read_ledger(run).entries)
    category_window = Window.partitionBy("category")
    histogram = (
        lengths.groupBy("category", "words")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(category_window.orderBy("words")),
                "n_reviews": F.sum("count").over(category_window),
            }
        )
    )
    return histogram.groupBy("category", "n_reviews").agg(
        F.max("words").alias("max_words"),
        *(
            expr(
                f"min(words) FILTER (WHERE up_to * 100 >= n_reviews * {p}) AS p{p}_words"
            )
            for p in PERCENTILES
        ),
    )


def frequent_review_terms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_share: float = 0.005,
) -> DataFrame:
    """Return exact counts of terms making up at least ``min_share`` of a category's non-stop words."""
    run = Run(spark, data_dir, out_dir)
    stop_words = get_stop_words(run.load(TAXONOMY))
    reviews = repartition_small_input(run.load(BRAND_REVIEWS)).filter("review != ''")
    counts = (
        with_category(reviews, read_ledger(run).entries)
        .select("category", explode(ascii_words("review")).alias("term"))
        .groupBy("category", "term")
        .agg(count("*").alias("term_count"))
        .join(stop_words, "term", "left_anti")
    )
    totals = counts.groupBy("category").agg(F.sum("term_count").alias("total_terms"))
    threshold = Fraction(str(min_share))
    is_frequent = (
        col("term_count") * threshold.denominator
        >= col("total_terms") * threshold.numerator
    )
    # At most 1/threshold terms can reach the threshold, so the candidates include every frequent term.
    candidates = top_per_group(
        counts, "category", [desc("term_count"), "term"], int(1 / threshold)
    )
    return candidates.drop("rank").join(totals, "category").filter(is_frequent)
