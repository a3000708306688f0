"""Review activity by category and month, computed from incrementally updated summaries.

Distinct reviewer counts are not additive, so each summary holds a HyperLogLog sketch of its
reviewers. Merging sketches gives every subtotal, and adds new reviews without rereading old ones.

A brand is categorised only after its reviews are collected, and its category may change later.
Sketches don't support deletion, so the summaries are also stored per brand. When categories
change, the brand summaries are re-aggregated without rereading any reviews.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    xxhash64,
    zeroifnull,
)

from placemill.functions import urls
from placemill.functions.dates import utc_month
from placemill.operators.dedupe import union_all
from placemill.operators.joins import lookup
from placemill.plans.instalments import DEFAULT_CHUNK_COUNT, aggregate_incrementally
from placemill.plans.ledger.entries import ledger_categories
from placemill.plans.ledger.state import read_ledger
from placemill.plans.reviews.by_brand import with_rating_and_date
from placemill.plans.run import Run
from placemill.sources.scratch import materialize
from placemill.sources.store import Batch, Store
from placemill.sources.tables import BRAND_REVIEWS, Table

# A sketch of 2^14 registers takes 16 kB at most, and has a standard error of 0.8%.
SKETCH_BITS = 14

_SUMMARY_DDL = "review_month date, n_reviews bigint, n_rated bigint, stars double, reviewers binary"

# Each chunk appends its own rows. A low-cardinality sketch takes four bytes per reviewer.
BRAND_ACTIVITY = Table("brand_activity", f"code string, {_SUMMARY_DDL}")
# ``filing`` is a hash of the full code-to-category mapping at the time the row was aggregated.
ACTIVITY_SUMMARIES = Table(
    "activity_summaries", f"category string, {_SUMMARY_DDL}, filing bigint"
)

# Indexed by Spark's grouping ID, which sets a bit for each column that a subtotal doesn't group by.
_SCOPES = ["category_month", "category", "month", "all"]
_GROUP_COLUMNS = ["category", "review_month"]


def summarise_by_brand_month(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews by code and UTC month of publication. Either key may be null."""
    parsed = with_rating_and_date(reviews).select(
        "code",
        "rating",
        utc_month("published_at").alias("review_month"),
        urls.contributor_url("reviewer_url").alias("reviewer"),
    )
    return parsed.groupBy("code", "review_month").agg(
        count("*").alias("n_reviews"),
        count("rating").alias("n_rated"),
        F.sum("rating").alias("stars"),
        hll_sketch_agg("reviewer", SKETCH_BITS).alias("reviewers"),
    )


def roll_up_by_category(
    brand_summaries: DataFrame, categories: DataFrame, mapping_hash: int
) -> DataFrame:
    """Roll up brand summaries to one row per category and month."""
    summaries = (
        lookup(brand_summaries, categories, "code")
        .groupBy(_GROUP_COLUMNS)
        .agg(*_merge_aggregates())
    )
    return summaries.withColumn("filing", lit(mapping_hash).cast("long"))


def refresh_category_summaries(
    store: Store, categories: DataFrame, mapping_hash: int
) -> None:
    """Re-aggregate the brand summaries if any code's category has changed."""
    if (
        not store.read(ACTIVITY_SUMMARIES)
        .filter(col("filing") != mapping_hash)
        .isEmpty()
    ):
        with store.batch(ACTIVITY_SUMMARIES.name) as batch:
            summaries = roll_up_by_category(
                store.read(BRAND_ACTIVITY), categories, mapping_hash
            )
            batch.replace(ACTIVITY_SUMMARIES, summaries)


def with_subtotals(summaries: DataFrame) -> DataFrame:
    """Compute all four scopes in one pass. Only ``scope`` distinguishes subtotals from null groups."""
    # Spark's cube returns no grand total for empty input, so always add a zero-count row.
    placeholder = summaries.sparkSession.sql("SELECT 0L AS n_reviews")
    scope = lit(_SCOPES)[grouping_id().cast("int")].alias("scope")
    totals = (
        union_all([summaries, placeholder])
        .cube(_GROUP_COLUMNS)
        .agg(scope, *_merge_aggregates())
    )
    return totals.filter("n_reviews > 0 OR scope = 'all'").select(
        "scope",
        *_GROUP_COLUMNS,
        "n_reviews",
        try_divide("stars", "n_rated").alias("avg_rating"),
        hll_sketch_estimate("reviewers").alias("n_reviewers"),
    )


def review_activity_rollup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instalments: int = DEFAULT_CHUNK_COUNT,
    rebuild: bool = False,
) -> DataFrame:
    """Report review counts, mean ratings and estimated reviewers by category and month, with subtotals.

    Reads only reviews that have not been aggregated yet, unless ``rebuild`` is set. Every review
    is counted under its code's current category.
    """
    run = Run(spark, data_dir, out_dir)
    categories = materialize(
        ledger_categories(read_ledger(run).entries).dropna(), "categories"
    )
    (mapping_hash,) = categories.agg(
        zeroifnull(bit_xor(xxhash64("code", "category")))
    ).first()

    def update_summaries(batch: Batch, reviews: DataFrame, overwrite: bool) -> None:
        write = batch.replace if overwrite else batch.append
        write(BRAND_ACTIVITY, summarise_by_brand_month(reviews))
        summaries = roll_up_by_category(
            batch.read(BRAND_ACTIVITY), categories, mapping_hash
        )
        if not overwrite:
            combined = summaries.unionByName(run.store.read(ACTIVITY_SUMMARIES))
            summaries = combined.groupBy(*_GROUP_COLUMNS, "filing").agg(
                *_merge_aggregates()
            )
        batch.replace(ACTIVITY_SUMMARIES, summaries)

    rebuild = rebuild or not run.store.live_folders(BRAND_ACTIVITY)
    aggregate_incrementally(
        run, BRAND_REVIEWS, ACTIVITY_SUMMARIES, update_summaries, instalments, rebuild
    )
    refresh_category_summaries(run.store, categories, mapping_hash)
    return with_subtotals(run.store.read(ACTIVITY_SUMMARIES))


def _merge_aggregates() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in ("n_reviews", "n_rated", "stars"))
    return [*sums, hll_union_agg("reviewers").alias("reviewers")]
