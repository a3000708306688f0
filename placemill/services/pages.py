"""Fetch the place, question and review-feed pages required by pending work."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if, explode, lit

from placemill import provider
from placemill.functions import urls
from placemill.operators.joins import anti_join, semi_join
from placemill.plans.ledger.pending import get_pending_searches
from placemill.plans.ledger.state import read_ledger
from placemill.plans.pages.captures import (
    PAGE_KEY_COLUMNS,
    is_usable,
    filter_usable_captures,
)
from placemill.plans.pages.feed import parse_feed_pages, token_to_follow
from placemill.plans.pages.questions import QUESTIONS_JOB, extract_question_ids
from placemill.plans.pages.review_pages import REVIEWS_JOB
from placemill.plans.run import Run
from placemill.plans.search.links import shown_links, with_candidate
from placemill.plans.search.places import parse_page_records
from placemill.services.calls import RequestPolicy, Service
from placemill.services.feeds import build_feed_url, paging_policy, paginate_feeds
from placemill.services.slices import call_in_slices
from placemill.session import run_concurrently
from placemill.sources.tables import BRANDS, PAGE_CAPTURES, PLACE_PAGES, SEARCHES

_PAGE_KINDS = ["faq", "review_feed"]


def fetch_place_pages(run: Run, service: Service) -> None:
    """Fetch the links from pending searches that have no parseable page yet."""
    searches = with_candidate(
        get_pending_searches(run.load(SEARCHES), read_ledger(run))
    )
    links = searches.select(explode(shown_links()).alias("link")).dropna().distinct()
    valid_pages = parse_page_records(run.load(PLACE_PAGES)).filter("problem IS NULL")
    requests = anti_join(links, valid_pages, "link").withColumn("url", col("link"))

    def build_outputs(responses: DataFrame) -> dict:
        pages = responses.withColumnsRenamed(
            {"body": "html", "received_at": "fetched_at"}
        )
        key_columns = ["link", "attempt"]
        last_id = run.last_id(PLACE_PAGES)
        return {
            PLACE_PAGES: run.continuing(
                PLACE_PAGES, pages, key_columns, last_id=last_id
            )
        }

    call_in_slices(run.store, "fetch_place", service, requests, ["link"], build_outputs)


def fetch_questions(run: Run, service: Service) -> None:
    """Fetch the question lists of pending brands, then the threads they reference."""
    pending = QUESTIONS_JOB.pending(run.load(BRANDS), read_ledger(run))
    list_pages = pending.select(
        urls.extract_question_key("map_url").alias("target_key"),
        lit("").alias("page_key"),
    )
    _fetch_missing(
        run, service, list_pages.withColumn("url", urls.question_url("target_key"))
    )
    threads = extract_question_ids(run.load(PAGE_CAPTURES), list_pages)
    url = concat(urls.question_url("target_key"), lit(provider.THREAD_PATH), "page_key")
    _fetch_missing(run, service, threads.withColumn("url", url))


def fetch_review_feeds(
    run: Run, service: Service, sort_by: str = "most_relevant", lang: str = "en"
) -> None:
    """Fetch the remaining feed pages for pending brands, resuming after the stored pages."""
    pending = REVIEWS_JOB.pending(run.load(BRANDS), read_ledger(run))
    feature_ids = (
        pending.select(urls.feature_id("map_url").alias("target_key"))
        .dropna()
        .distinct()
    )
    feeds = feature_ids.withColumns(
        {
            "feed": build_feed_url("target_key", lit(lang), sort_by),
            "n_pages": lit(None).cast("long"),
        }
    )

    def extract_links(captures: DataFrame, pages: DataFrame) -> DataFrame:
        parsed = parse_feed_pages(captures, with_reviews=False)
        tokens = parsed.select("feature_id", "page_key", token_to_follow()).toDF(
            *PAGE_KEY_COLUMNS, "next"
        )
        feed_url = build_feed_url("target_key", lit(lang), sort_by).alias("feed")
        links = (
            pages.select(PAGE_KEY_COLUMNS)
            .distinct()
            .join(tokens, PAGE_KEY_COLUMNS, "left")
        )
        return links.select(feed_url, "page_key", "next")

    def fetch(requests: DataFrame) -> DataFrame:
        attempts = capture_pages(run, service, "review_feed", requests, paging_policy())
        return extract_links(attempts, attempts)

    stored = filter_usable_captures(run.load(PAGE_CAPTURES), "review_feed")
    stored = semi_join(stored, feature_ids, "target_key")
    paginate_feeds(feeds, extract_links(stored, stored), fetch, service.slice_rows)


def capture_pages(
    run: Run,
    service: Service,
    kind: str,
    requests: DataFrame,
    policy: RequestPolicy = RequestPolicy(),
) -> DataFrame:
    """Fetch pages, commit all attempts and return them with attempt numbers as ``capture_id``."""
    renames = {"body": "html", "received_at": "captured_at"}

    def build_outputs(responses: DataFrame) -> dict:
        kind_index = _PAGE_KINDS.index(kind)
        last_id = run.last_id(PAGE_CAPTURES)
        attempts = run.continuing(
            PAGE_CAPTURES,
            responses,
            [*PAGE_KEY_COLUMNS, "attempt"],
            kind_index,
            last_id,
        )
        return {PAGE_CAPTURES: attempts.withColumnsRenamed(renames)}

    requests = requests.withColumn("kind", lit(kind))
    key_columns = ["kind", *PAGE_KEY_COLUMNS]
    attempts = call_in_slices(
        run.store,
        f"fetch_{kind}",
        service,
        requests,
        key_columns,
        build_outputs,
        policy,
    )
    return attempts.withColumnsRenamed(renames | {"attempt": "capture_id"})


def _fetch_missing(run: Run, service: Service, pages: DataFrame) -> None:
    """Fetch the question pages that have no usable capture."""
    requests = pages.select(*PAGE_KEY_COLUMNS, "url").dropna().distinct()
    usable = filter_usable_captures(run.load(PAGE_CAPTURES), "faq")
    capture_pages(run, service, "faq", anti_join(requests, usable, PAGE_KEY_COLUMNS))


def fetch_pages(run: Run, service: Service) -> DataFrame:
    """Fetch all three kinds of pages and return the attempt count for each page."""
    fetchers = [fetch_place_pages, fetch_questions, fetch_review_feeds]
    shared_service = service.shared_by(len(fetchers))
    run_concurrently(
        run.spark, [partial(fetch, run, shared_service) for fetch in fetchers]
    )
    place_attempts = parse_page_records(run.store.read(PLACE_PAGES)).selectExpr(
        "'place' AS kind",
        "link AS target_key",
        "'' AS page_key",
        "problem IS NULL AS is_usable",
    )
    attempts = place_attempts.union(
        run.store.read(PAGE_CAPTURES).select("kind", *PAGE_KEY_COLUMNS, is_usable())
    )
    return attempts.groupBy("kind", *PAGE_KEY_COLUMNS).agg(
        count("*").alias("n_tries"), (count_if("is_usable") > 0).alias("is_usable")
    )
