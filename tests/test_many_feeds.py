"""Test fetching many feeds and long feeds, using fake services with synthetic responses."""

from dataclasses import replace

from placemill.plans.run import Run
from placemill.services import feeds
from placemill.services.calls import RequestPolicy
from placemill.services.pages import fetch_review_feeds
from placemill.services.slices import call_in_slices
from placemill.sources.store import Store
from placemill.sources.tables import PAGE_CAPTURES
from tests.support.pages import code, feed_page, map_url
from tests.test_services import make_fast_service, make_fake_feed


def brands(count):
    return [{"code": code(i), "map_url": map_url(i)} for i in range(1, count + 1)]


def test_short_feeds_are_batched_into_shared_commits(spark, make_data):
    run = Run(spark, make_data(brands=brands(15)))
    fetch_review_feeds(
        run, replace(make_fast_service(make_fake_feed(2)), slice_rows=100)
    )
    assert len(run.store.labels()) <= 5
    capture_ids = [row.capture_id for row in run.store.read(PAGE_CAPTURES).collect()]
    assert len(capture_ids) == len(set(capture_ids)) == 30


def test_page_limit_increases_each_round_for_long_feed(spark, make_data):
    run = Run(spark, make_data(brands=brands(1)))
    fetch_review_feeds(run, make_fast_service(make_fake_feed(350)))
    assert (len(run.store.labels()), run.store.read(PAGE_CAPTURES).count()) == (2, 350)


def test_pagination_stops_on_token_seen_in_earlier_round(spark, make_data, monkeypatch):
    monkeypatch.setattr(feeds, "PAGES_PER_ROUND", 2)

    def send(request):
        return 200, feed_page(10, str(int(request["page_key"] or 0) % 24 + 1))

    run = Run(spark, make_data(brands=brands(1)))
    fetch_review_feeds(run, make_fast_service(send))
    assert (len(run.store.labels()), run.store.read(PAGE_CAPTURES).count()) == (3, 25)


def test_long_request_chain_does_not_split_short_chains_across_slices(spark):
    store = Store(spark)
    policy = RequestPolicy(chain_length="length")
    service = replace(make_fast_service(lambda request: (200, "")), slice_rows=10)
    requests_df = spark.range(11).selectExpr("id", "IF(id = 4, 10, 1) AS length")
    responses_df = call_in_slices(
        store, "chains", service, requests_df, ["id"], lambda _: {}, policy
    )
    assert (len(store.labels()), responses_df.count()) == (2, 11)
