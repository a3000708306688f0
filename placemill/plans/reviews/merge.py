"""Merge reviews from earlier runs and all three collectors into the site's review table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    sha2,
    struct,
    unhex,
    when,
    zeroifnull,
)

from placemill.functions.folding import unaccented
from placemill.functions.text import empty_to_null, plain_text
from placemill.operators.dedupe import union_all
from placemill.operators.joins import semi_join, lookup
from placemill.operators.ordered import with_row_numbers
from placemill.operators.sizing import repartition_small_input
from placemill.plans.brands.main_file import get_last_row_per_code
from placemill.plans.ledger.entries import SUCCESS, is_valid_code
from placemill.plans.ledger.state import read_ledger
from placemill.plans.pages.feed import brand_feeds
from placemill.plans.pages.review_pages import PAGE_REVIEWS, REVIEWS_JOB
from placemill.plans.run import Run
from placemill.plans.search.places import (
    explode_featured_reviews,
    featured_reviews_column,
    featured_review_fields,
    place_fields,
    read_places,
)
from placemill.sources.scratch import materialize
from placemill.sources.tables import (
    BRAND_REVIEWS,
    BRANDS,
    PAGE_CAPTURES,
    PLACE_PAGES,
    Table,
)

SITE_REVIEWS = Table(
    "site_reviews",
    "code string, review_pos int, content string, type string, source string, n_copies bigint",
)
REVIEW_MERGE_REPORT = Table(
    "review_merge_report", "source string, n_read bigint, n_kept bigint"
)

# Sort keys for a code's reviews. Each source populates the columns it needs and leaves the rest null.
_ORDER_COLUMN_TYPES = {
    "source_no": "int",
    "row_id": "bigint",
    "link": "string",
    "position": "int",
}


def stored_texts(run: Run) -> DataFrame:
    """Return stored reviews, excluding those added by the page job (see ``page_texts``)."""
    return repartition_small_input(run.given(BRAND_REVIEWS)).selectExpr(
        "code", "review AS content", "row_id"
    )


def page_texts(run: Run) -> DataFrame:
    """Return the page job's reviews, including those it has not stored yet."""
    pending = REVIEWS_JOB.pending(run.load(BRANDS), read_ledger(run))
    pending_reviews = REVIEWS_JOB.extract(pending, run.load(PAGE_CAPTURES))
    reviews = pending_reviews.unionByName(run.store.read(PAGE_REVIEWS)).filter(
        col("route") == SUCCESS
    )
    return reviews.selectExpr("code", "review AS content", "review_pos AS position")


def feed_texts(run: Run) -> DataFrame:
    reviews, _ = brand_feeds(run.load(BRANDS), run.load(PAGE_CAPTURES))
    return reviews.selectExpr(
        "code", "reviews AS content", "row_id", "review_pos AS position"
    )


def featured_texts(run: Run) -> DataFrame:
    """Return the featured reviews from every link to the ``place_id`` in each code's last row."""
    places = read_places(
        run.load(PLACE_PAGES), place_fields() | featured_reviews_column()
    )
    reviews = explode_featured_reviews(places, "place_id", "link").select(
        "place_id",
        "link",
        "review_pos",
        featured_review_fields("review")["review_text"],
    )
    codes = get_last_row_per_code(run.load(BRANDS), "place_id").filter("place_id != ''")
    reviews = reviews.toDF("place_id", "link", "position", "content")
    return lookup(codes, reviews, "place_id", "inner").drop("place_id")


REVIEW_SOURCES = {
    "stored": stored_texts,
    "page": page_texts,
    "feed": feed_texts,
    "featured": featured_texts,
}


def distinct_texts(sources: list[DataFrame]) -> DataFrame:
    """Deduplicate reviews by ``code`` and the ``digest`` of their normalised text.

    ``first`` holds the first occurrence and ``copies`` holds the count per source. Normalisation
    ignores differences in accents, quotes and whitespace. Blank text has a null digest.
    """
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _ORDER_COLUMN_TYPES.items()
    }
    texts = union_all(
        [
            df.withColumns(
                {
                    name: null_columns[name]
                    for name in null_columns
                    if name not in df.columns
                }
            ).withColumn("source_no", lit(source_index))
            for source_index, df in enumerate(sources)
        ]
    )
    normalised = texts.withColumn("folded", unaccented(plain_text("content")))
    digest = unhex(sha2(empty_to_null("folded"), 256)).alias("digest")
    source_counts = (
        count_if(col("source_no") == source_index)
        for source_index in range(len(sources))
    )
    return normalised.groupBy("code", digest).agg(
        F.min(struct(*_ORDER_COLUMN_TYPES, "content")).alias("first"),
        array(*source_counts).alias("copies"),
    )


def review_merge_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sources: list | None = None,
) -> DataFrame:
    """Overwrite the site's review table with reviews from all sources, deduplicated per brand.

    ``sources`` selects from 'stored', 'page', 'feed' and 'featured', in priority order. A review
    takes its wording and sort position from the first source that contains it. The merge report
    records the number of reviews read and kept per source.
    """
    run = Run(spark, data_dir, out_dir)
    source_names = list(dict.fromkeys(sources or REVIEW_SOURCES))
    if unknown := set(source_names) - REVIEW_SOURCES.keys():
        raise ValueError(f"There is no source of reviews called {unknown.pop()!r}")
    texts = distinct_texts([REVIEW_SOURCES[name](run) for name in source_names])
    texts = semi_join(texts, run.load(BRANDS).filter(is_valid_code()), "code")
    texts = materialize(texts, "distinct-texts")

    non_blank_texts = texts.filter("digest IS NOT NULL")
    keys = non_blank_texts.select(
        "code", "digest", *(f"first.{name}" for name in _ORDER_COLUMN_TYPES)
    )
    numbered = with_row_numbers(keys, "code", list(_ORDER_COLUMN_TYPES), "review_pos")
    reviews = non_blank_texts.join(numbered, ["code", "digest"]).select(
        "code",
        col("review_pos").cast("int"),
        "first.content",
        lit("REVIEW").alias("type"),
        lit(source_names)[col("source_no")].alias("source"),
        expr("aggregate(copies, 0L, (total, n) -> total + n) AS n_copies"),
    )
    with run.store.batch("review_merge") as batch:
        batch.replace_all(
            {
                SITE_REVIEWS: reviews,
                REVIEW_MERGE_REPORT: _build_merge_report(texts, source_names),
            }
        )
    return run.store.read(SITE_REVIEWS)


def _build_merge_report(texts: DataFrame, source_names: list[str]) -> DataFrame:
    source_stats = (
        struct(
            lit(name).alias("source"),
            zeroifnull(F.sum(col("copies")[source_index])).alias("n_read"),
            count(when(col("first.source_no") == source_index, col("digest"))).alias(
                "n_kept"
            ),
        )
        for source_index, name in enumerate(source_names)
    )
    return texts.agg(array(*source_stats).alias("lines")).select(inline_outer("lines"))
