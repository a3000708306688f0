"""End-to-end pipeline from searches to the place export, fetching data as needed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from placemill.operators.joins import anti_join, join_lists_salted, lookup
from placemill.plans.contacts.places import count_outcomes
from placemill.plans.contacts.websites import OK, classify_responses
from placemill.plans.run import Run
from placemill.plans.search.export import (
    EXPORT_CONTACT_OUTCOMES,
    FOUND_PLACE,
    PLACE_EXPORT,
    PLACE_REVIEWS,
    export_records,
    in_brief,
    nested_reviews,
    with_export_contacts,
)
from placemill.plans.search.links import feed_links
from placemill.plans.search.places import (
    featured_reviews_column,
    place_fields,
    parse_page_records,
)
from placemill.services.calls import RequestPolicy, Service
from placemill.services.contacts import fetch_contacts
from placemill.services.reviews import (
    FEED_REQUEST_KEY,
    FAILED_REVIEW_REQUESTS,
    fetch_reviews,
    plan_review_requests,
)
from placemill.services.slices import call_in_slices
from placemill.session import run_concurrently
from placemill.sources.scratch import materialize
from placemill.sources.tables import CONTACT_RESPONSES, SEARCHES, Table

LINK_REPLIES = Table(
    "link_replies",
    "link string, attempt int, http_status int, body string, received_at timestamp",
)
LINKS_WITHOUT_PLACE = Table(
    "links_without_place", "search_id bigint, link_pos int, link string, reason string"
)
SEARCH_EXPORT = Table("search_export", PLACE_EXPORT.ddl)
CONTACT_STATUSES = Table("contact_statuses", "link string, contact_status string")
_REQUESTED_REVIEWS = Table(
    "demanded_reviews", f"feed string, wanted bigint, {PLACE_REVIEWS.ddl}"
)

_OUTPUT_COLUMNS = """
    search_id link_pos query link place_id name reviews rating categories address contact_status
    emails phones featured_reviews detailed_reviews
""".split()


def search_to_export(
    run: Run,
    map_site: Service,
    contact_service: Service | None = None,
    sort_by: str = "newest",
    contacts: bool = True,
    reviews: bool = True,
) -> DataFrame:
    """Fetch the pages, contacts and reviews of every search's places, and export them together.

    Each link is requested once, regardless of existing pages and ledger entries. A website is
    looked up unless it already has a successful response. Every attempt is stored and never
    repeated for the same output folder, so a restart returns the same rows. The stored records
    match those of ``place_export_job``.
    """
    if contacts and contact_service is None:
        raise ValueError("Give a contact service, or switch the contacts off")
    store, searches = run.store, run.load(SEARCHES)
    links = materialize(feed_links(searches), "links")
    pages = materialize(_fetch_places(run, map_site, links), "fetched-places")
    places = pages.filter("reason IS NULL").drop("reason")
    found_places = plan_review_requests(searches, places, sort_by)

    def get_contacts() -> DataFrame:
        if contacts:
            fetch_contacts(run, contact_service, _get_pending_websites(run, places))
        responses = (
            run.load(CONTACT_RESPONSES).filter("website != ''") if contacts else None
        )
        websites = places.select("link", "website")
        return materialize(with_export_contacts(websites, responses), "contacts")

    def get_reviews() -> tuple[DataFrame, DataFrame]:
        if reviews:
            return fetch_reviews(run, map_site, found_places)
        return _REQUESTED_REVIEWS.empty(run.spark), FAILED_REVIEW_REQUESTS.empty(
            run.spark
        )

    # The two services have independent rate limits, so call them concurrently.
    place_contacts, (fetched_reviews, failed_requests) = run_concurrently(
        run.spark, [get_contacts, get_reviews]
    )
    enriched = lookup(
        found_places, place_contacts.drop("website"), "link", salt_by=FOUND_PLACE
    )
    enriched = materialize(enriched, "contacted")
    review_lists = nested_reviews(fetched_reviews, FEED_REQUEST_KEY)
    # Join the review lists last to avoid shuffling a copy for each search that found a place.
    records = export_records(
        join_lists_salted(
            enriched, review_lists, FEED_REQUEST_KEY, "detailed_reviews", FOUND_PLACE
        )
    )
    failed_links = pages.filter("reason IS NOT NULL").select("link", "reason")
    with store.batch("search_export") as batch:
        batch.replace_all(
            {
                SEARCH_EXPORT: records,
                CONTACT_STATUSES: place_contacts,
                EXPORT_CONTACT_OUTCOMES: count_outcomes(place_contacts),
                LINKS_WITHOUT_PLACE: lookup(
                    links, failed_links, "link", "inner", FOUND_PLACE
                ),
                FAILED_REVIEW_REQUESTS: failed_requests,
            }
        )
    return in_brief(records).select(_OUTPUT_COLUMNS)


def _fetch_places(run: Run, map_site: Service, links: DataFrame) -> DataFrame:
    """Fetch new links and return one row per link with its place fields or failure ``reason``."""
    pending_links = anti_join(
        links.select("link").distinct(), run.store.read(LINK_REPLIES), "link"
    )
    call_in_slices(
        run.store,
        LINK_REPLIES.name,
        map_site,
        pending_links.withColumn("url", col("link")),
        ["link"],
        lambda responses: {LINK_REPLIES: responses},
        RequestPolicy(should_retry=lambda status, body: False),
    )
    responses = run.store.read(LINK_REPLIES).selectExpr(
        "link",
        "attempt AS page_id",
        "received_at AS fetched_at",
        "IF(http_status = 200, body, NULL) AS html",
        "http_status",
    )
    status = col("http_status")
    reason = (
        when(status.isNull(), "no_reply")
        .when(status != 200, format_string("status_%d", status))
        .otherwise(col("problem"))
    )
    fields = place_fields() | featured_reviews_column() | {"reason": reason}
    return (
        parse_page_records(responses, "http_status")
        .withColumns(fields)
        .select("link", *fields)
    )


def _get_pending_websites(run: Run, places: DataFrame) -> DataFrame:
    successful = classify_responses(run.given(CONTACT_RESPONSES)).filter(
        col("outcome") == OK
    )
    processed = successful.select("website").union(
        run.store.read(CONTACT_RESPONSES).select("website")
    )
    websites = places.filter("website != ''").select("website").distinct()
    return anti_join(websites, processed, "website")
