"""The search job: build listings and their featured reviews from pending queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, lit, posexplode_outer, when

from placemill.functions.text import replace_newlines, null_to_default
from placemill.operators.joins import MIN_PREFILTER_BYTES, anti_join, prefilter
from placemill.operators.sizing import input_bytes
from placemill.plans.ledger.entries import FAILED, SUCCESS
from placemill.plans.ledger.pending import get_pending_searches
from placemill.plans.ledger.state import read_ledger
from placemill.plans.run import Run
from placemill.plans.search.links import shown_links, with_candidate, with_places
from placemill.plans.search.places import (
    explode_featured_reviews,
    featured_reviews_column,
    featured_review_fields,
    meets_listing_criteria,
    place_fields,
    read_places,
)
from placemill.sources.scratch import materialize
from placemill.sources.tables import JOB_LEDGER, PLACE_PAGES, SEARCHES, Table

LISTINGS = Table(
    "listings",
    """search_id bigint, link_pos int, query string, place_id string, orignalname string,
    rating double, num bigint, fulladdress string, map_url string, category string,
    subcate1 string, subcate2 string, subcate3 string""",
)
FEATURED_REVIEWS = Table(
    "featured_reviews",
    """search_id bigint, link_pos int, review_pos int, map_url string, review_id string,
    published_at_date string, reviews_original string, reviews_translated string, rating double,
    type string""",
)
FAILED_SEARCHES = Table("failed_searches", "search_id bigint, query string")


def resolve_search_links(searches: DataFrame, pages: DataFrame) -> DataFrame:
    """Left-join each search's links to their places and add the ``listed`` flag.

    A search without links keeps one row, so that it can be reported as failed.
    """
    links = with_candidate(searches).select(
        "search_id",
        col("query_text").alias("query"),
        posexplode_outer(shown_links()).alias("index", "link"),
    )
    links = links.withColumn("link_pos", col("index") + 1)
    if input_bytes(pages) > MIN_PREFILTER_BYTES:
        # The page prefilter, hot-key detection and the join itself each read the links.
        links = materialize(links, "links")
    is_listed = meets_listing_criteria()
    pages = prefilter(pages, "link", lambda: links)
    places = read_places(pages, place_fields() | featured_reviews_column()).withColumns(
        {"listed": is_listed, "featured": when(is_listed, col("featured"))}
    )
    return with_places(links, places.drop("website"), "left")


def build_listings(resolved_links: DataFrame) -> DataFrame:
    """Map listed places to the listings schema, keeping their first three categories."""
    return resolved_links.filter("listed").selectExpr(
        "search_id",
        "link_pos",
        "query",
        "place_id",
        "name AS orignalname",
        "rating",
        "reviews AS num",
        "address AS fulladdress",
        "link AS map_url",
        "main_category AS category",
        *(f"get(categories, {i}) AS subcate{i + 1}" for i in range(3)),
    )


def build_featured_reviews(resolved_links: DataFrame) -> DataFrame:
    """Return the listings' featured reviews with newlines replaced, unless their text is ''."""
    fields = featured_review_fields("review")
    reviews = explode_featured_reviews(
        resolved_links.filter("listed"), "search_id", "link_pos", "link"
    )
    return reviews.filter(null_to_default(fields["review_text"] != "", True)).select(
        "search_id",
        "link_pos",
        "review_pos",
        col("link").alias("map_url"),
        fields["review_id"].alias("review_id"),
        fields["published_at_date"].alias("published_at_date"),
        replace_newlines(fields["review_text"]).alias("reviews_original"),
        replace_newlines(fields["review_translated_text"]).alias("reviews_translated"),
        fields["rating"].alias("rating"),
        lit("REVIEW").alias("type"),
    )


def get_search_outcomes(resolved_links: DataFrame) -> DataFrame:
    """Mark a search as successful if it has a listing, or as failed if it found no places.

    A search whose places were all rejected has no outcome: it stays pending, as ratings change.
    """
    outcome = when(bool_or("listed"), SUCCESS).when(count("listed") == 0, FAILED)
    outcomes = resolved_links.groupBy("search_id", "query").agg(
        outcome.alias("outcome")
    )
    return outcomes.filter("outcome IS NOT NULL")


def resolve_pending_search_links(run: Run) -> DataFrame:
    """Apply ``resolve_search_links`` to the searches that no previous run has completed."""
    searches = get_pending_searches(run.load(SEARCHES), read_ledger(run))
    # A search with a null query has no ledger key, so check the job's output tables instead.
    for table in filter(run.store.live_folders, (LISTINGS, FAILED_SEARCHES)):
        null_query_rows = run.store.read(table).filter("query IS NULL")
        searches = anti_join(searches, null_query_rows, "search_id")
    return resolve_search_links(searches, run.load(PLACE_PAGES))


def run_searches(run: Run) -> None:
    """Write listings, featured reviews, failed searches and ledger entries in one commit."""
    with run.store.batch("search") as batch:
        resolved_links = materialize(resolve_pending_search_links(run), "visits")
        outcomes = get_search_outcomes(resolved_links)
        finished = outcomes.filter("query IS NOT NULL").selectExpr(
            "query AS record_key", "outcome"
        )
        batch.append_all(
            {
                LISTINGS: build_listings(resolved_links),
                FEATURED_REVIEWS: build_featured_reviews(resolved_links),
                FAILED_SEARCHES: outcomes.filter(col("outcome") == FAILED),
                JOB_LEDGER: read_ledger(run).new_entries("search", finished),
            }
        )


def search_listings_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Turn pending searches into listings of well-rated places, and record failed searches."""
    return _run_search_job(spark, data_dir, out_dir, source).store.read(LISTINGS)


def search_featured_reviews_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Run the search job and return the featured reviews of its listings."""
    return _run_search_job(spark, data_dir, out_dir, source).store.read(
        FEATURED_REVIEWS
    )


def _run_search_job(
    spark: SparkSession, data_dir: str, out_dir: str | None, source: str | None
) -> Run:
    run = Run(spark, data_dir, out_dir)
    if source:
        run.use_source(SEARCHES, source, ["query_text", "links"])
    run_searches(run)
    return run
