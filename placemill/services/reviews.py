"""Fetch reviews for each place in the search results, using the search's limit and language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, posexplode, struct, when

from placemill.functions import urls
from placemill.functions.arrays import null_to_empty_array, collect_ordered_list
from placemill.functions.html import first
from placemill.functions.text import null_to_empty, squeeze
from placemill.operators.dedupe import keep_last
from placemill.operators.joins import join_lists_salted, lookup
from placemill.plans.pages.captures import read_pages
from placemill.plans.pages.feed import (
    LAYOUT,
    PAGING_LAYOUT,
    export_reviews,
    in_feed_order,
    token_to_follow,
    with_paging,
)
from placemill.plans.run import Run
from placemill.plans.search.export import (
    FEATURED_REVIEW,
    FETCHED_REVIEW,
    FOUND_PLACE,
    PLACE_REVIEWS,
    featured_reviews,
)
from placemill.plans.search.links import plan_reviews
from placemill.plans.search.places import (
    featured_reviews_column,
    place_fields,
    read_places,
)
from placemill.services.calls import Service
from placemill.services.feeds import build_feed_url, paging_policy, paginate_feeds
from placemill.services.slices import call_in_slices
from placemill.sources.scratch import materialize
from placemill.sources.tables import PLACE_PAGES, SEARCHES, Table

_REQUEST_KEY_DDL = "search_id bigint, link_pos int"

# Search results that match on these columns share the same reviews.
FEED_REQUEST_KEY = ["feed", "lang", "wanted"]

FEED_REPLIES = Table(
    "feed_replies",
    """feed string, page_key string, attempt int, http_status int, body string,
    received_at timestamp""",
)
REVIEWED_PLACES = Table(
    "reviewed_places",
    f"""{_REQUEST_KEY_DDL}, place_id string, name string, link string,
    featured_reviews array<struct<{FEATURED_REVIEW}>>,
    detailed_reviews array<struct<{FETCHED_REVIEW}>>""",
)
FAILED_REVIEW_REQUESTS = Table(
    "failed_review_requests",
    f"{_REQUEST_KEY_DDL}, place_id string, link string, reason string",
)

_FULL_LAYOUT = LAYOUT | {
    "reviews": LAYOUT["reviews"].including(
        profile_link=first(".Msppse@href"), trip=first(".PV7e7")
    )
}


def fetch_place_reviews(
    run: Run, service: Service, sort_by: str = "newest"
) -> DataFrame:
    """Execute the planned review requests and return one row per request and review.

    Requests for the same feed share its pages. Every attempt is stored and never repeated for the
    same output folder. A request fails and returns no reviews if any required page cannot be
    fetched or has neither a review count nor a next-page token.
    """
    places = read_places(
        run.load(PLACE_PAGES), place_fields() | featured_reviews_column()
    )
    review_plan = plan_review_requests(run.load(SEARCHES), places, sort_by)
    reviews, failed_requests = fetch_reviews(run, service, review_plan)
    reviewed_places = _nest_reviews(review_plan, reviews)
    with run.store.batch("place_reviews") as batch:
        batch.replace_all(
            {
                PLACE_REVIEWS: _flatten_reviews(reviewed_places),
                REVIEWED_PLACES: reviewed_places,
                FAILED_REVIEW_REQUESTS: failed_requests,
            }
        )
    return run.store.read(PLACE_REVIEWS)


def plan_review_requests(
    searches: DataFrame, places: DataFrame, sort_by: str
) -> DataFrame:
    """Materialize each search's places with their review plan and ``feed`` URL."""
    feed_url = build_feed_url("feature_id", "lang", sort_by)
    review_plan = plan_reviews(searches, places, "query_text")
    review_limit = when(col("reviews") >= 1, col("max_reviews"))
    return materialize(
        review_plan.withColumns({"feed": feed_url, "wanted": review_limit}), "found"
    )


def fetch_reviews(
    run: Run, service: Service, review_plan: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Execute the plan from ``plan_review_requests`` and return the reviews and failed requests.

    Reviews are returned once per ``FEED_REQUEST_KEY``, even if several searches found the place.
    """
    requests = review_plan.filter("reviews >= 1").select(
        *FOUND_PLACE, "place_id", "link", "lang", "feed", "wanted", "n_pages"
    )
    _fetch_feeds(run, service, requests)
    pages = _parse_latest_attempts(run.store.read(FEED_REPLIES), with_reviews=True)
    pages = materialize(
        in_feed_order(materialize(pages, "feed-pages")), "ordered-pages"
    )
    requests = _with_failure_reason(requests, pages)
    failed_requests = requests.filter("reason IS NOT NULL")
    feed_requests = (
        requests.filter("reason IS NULL")
        .select(*FEED_REQUEST_KEY, "n_pages")
        .distinct()
    )
    return _extract_reviews(feed_requests, pages), failed_requests


def _fetch_feeds(run: Run, service: Service, requests: DataFrame) -> None:
    def extract_links(responses: DataFrame) -> DataFrame:
        pages = _parse_latest_attempts(responses, with_reviews=False)
        links = pages.select("feature_id", "page_key", token_to_follow())
        return links.toDF("feed", "page_key", "next")

    def fetch(page_requests: DataFrame) -> DataFrame:
        responses = call_in_slices(
            run.store,
            "feed_replies",
            service,
            page_requests,
            ["feed", "page_key"],
            lambda responses: {FEED_REPLIES: responses},
            paging_policy(),
        )
        return extract_links(responses)

    feeds = (
        requests.dropna(subset="feed")
        .groupBy("feed")
        .agg(F.max("n_pages").alias("n_pages"))
    )
    paginate_feeds(
        feeds, extract_links(run.store.read(FEED_REPLIES)), fetch, service.slice_rows
    )


def _parse_latest_attempts(responses: DataFrame, with_reviews: bool) -> DataFrame:
    """Parse the latest attempt for each page, using the feed URL as its ``feature_id``."""
    layout = _FULL_LAYOUT if with_reviews else PAGING_LAYOUT
    attempts = responses.selectExpr(
        "feed AS feature_id",
        "page_key",
        "attempt",
        "received_at AS captured_at",
        "IF(http_status = 200, body, NULL) AS html",
    )
    pages = keep_last(
        read_pages(attempts, layout), ["feature_id", "page_key"], "attempt"
    )
    return with_paging(pages.withColumn("is_fetched", isnotnull("page")), with_reviews)


def _with_failure_reason(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the failure ``reason``. Pagination stops at a bad page, so a feed has at most one."""
    bad_pages = pages.filter("review_count IS NULL AND next_token IS NULL").selectExpr(
        "feature_id AS feed",
        "page_no AS bad_page",
        "IF(is_fetched, 'unreadable_page', 'unfetched_page') AS fault",
    )
    reason = when(isnull("feed"), "no_feature_id")
    reason = reason.when(col("bad_page") <= col("n_pages"), col("fault"))
    return lookup(requests, bad_pages, "feed").withColumn("reason", reason)


def _extract_reviews(feed_requests: DataFrame, pages: DataFrame) -> DataFrame:
    profile_url = urls.contributor_url("raw.profile_link")
    reviews = export_reviews(
        pages,
        user_url=when(isnull("raw.profile"), "").otherwise(profile_url),
        trip_type_travel_group=null_to_empty(squeeze("raw.trip")),
    ).withColumnRenamed("feature_id", "feed")
    joined = lookup(reviews, feed_requests, "feed", "inner")
    # Relative dates can only be parsed in English.
    is_english = col("lang").contains("en")
    date_columns = ("published_at_date", "response_from_owner_date")
    return joined.filter("page_no <= n_pages AND review_pos <= wanted").withColumns(
        {name: when(is_english, col(name)) for name in date_columns}
    )


def _nest_reviews(review_plan: DataFrame, reviews: DataFrame) -> DataFrame:
    review = struct(
        *REVIEWED_PLACES.schema["detailed_reviews"].dataType.elementType.names
    )
    review_lists = reviews.groupBy(FEED_REQUEST_KEY).agg(
        collect_ordered_list(review, "review_pos").alias("listed")
    )
    return join_lists_salted(
        review_plan, review_lists, FEED_REQUEST_KEY, "listed", salt_by=FOUND_PLACE
    ).withColumns(
        {
            "featured_reviews": featured_reviews(),
            "detailed_reviews": null_to_empty_array("listed"),
        }
    )


def _flatten_reviews(places: DataFrame) -> DataFrame:
    """Explode the review arrays. Each is a prefix of its feed, so positions match the feed's."""
    request_columns = [*FOUND_PLACE, "place_id", "lang"]
    exploded = places.select(
        *request_columns, posexplode("detailed_reviews").alias("index", "review")
    )
    return exploded.selectExpr(*request_columns, "index + 1 AS review_pos", "review.*")
