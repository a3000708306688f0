"""Test join fan-out when many searches return one place. All services and responses are fake."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array_size, spark_partition_id

from placemill.operators import joins
from placemill.plans.run import Run
from placemill.services.export import SEARCH_EXPORT, search_to_export
from placemill.services.reviews import REVIEWED_PLACES, fetch_place_reviews
from tests.support.pages import NOON, map_url, place_page
from tests.support.plans import NO_BROADCAST, get_physical_plan
from tests.test_services import make_fast_service, make_fake_feed

LIMITS = [None, 15, 0] * 4
SEARCHES = [{"links": [map_url(1)], "max_reviews": limit} for limit in LIMITS]
PAGE = place_page(1, {"4.8": 40})
N_KEPT = [40, 15, 0] * 4
SHUFFLE_BY_SEARCH = r"hashpartitioning\(search_id"


@pytest.fixture
def plans(monkeypatch, configured):
    """Record the physical plan of every saved table, using settings that simulate large inputs."""
    recorded_plans = []
    original_save = DataFrameWriter.save

    def record_and_save(writer, *args, **options):
        recorded_plans.append(get_physical_plan(writer._df))
        return original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", record_and_save)
    monkeypatch.setattr(joins, "PIECE_ITEMS", 50)
    with configured(NO_BROADCAST):
        yield recorded_plans


def test_salted_join_distributes_large_array_copies_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "PIECE_ITEMS", 1000)
    monkeypatch.setattr(joins, "_TASK_ITEMS", 5000)
    df = spark.range(100).selectExpr("id", "IF(id = 0, NULL, least(id, 3)) AS key")
    lists_df = spark.range(2, 4).selectExpr(
        "id AS key", "sequence(1, IF(id = 3, 500, 2)) AS items"
    )
    joined = joins.join_lists_salted(df, lists_df, "key", "items", salt_by="id")
    rows = sorted(
        joined.select("id", array_size("items"), spark_partition_id()).collect()
    )
    assert [size for _, size, _ in rows] == [None, None, 2, *[500] * 97]
    assert len({partition_id for _, size, partition_id in rows if size == 500}) > 4


def test_export_does_not_shuffle_replicated_reviews(spark, make_data, plans):
    run = Run(spark, make_data(searches=SEARCHES))
    feed = make_fake_feed(4)
    pages = {map_url(1): (200, PAGE)}
    map_service = make_fast_service(
        lambda request: pages.get(request["url"]) or feed(request)
    )
    export_df = search_to_export(run, map_service, contacts=False)
    for df in (export_df, run.store.read(SEARCH_EXPORT)):
        assert [len(row.detailed_reviews) for row in sorted(df.collect())] == N_KEPT
    assert not re.search(SHUFFLE_BY_SEARCH, "".join(plans))
    assert "hashpartitioning(link" not in get_physical_plan(export_df)


def test_review_fetch_does_not_shuffle_replicated_reviews(spark, make_data, plans):
    pages = [{"link": map_url(1), "fetched_at": NOON, "html": PAGE}]
    run = Run(spark, make_data(searches=SEARCHES, place_pages=pages))
    reviews = fetch_place_reviews(run, make_fast_service(make_fake_feed(4))).select(
        "search_id", "review_pos"
    )
    expected = [
        (search_id, i + 1)
        for search_id, n_reviews in enumerate(N_KEPT, 1)
        for i in range(n_reviews)
    ]
    assert sorted(reviews.collect()) == expected
    places = sorted(run.store.read(REVIEWED_PLACES).collect())
    assert [len(place.detailed_reviews) for place in places] == N_KEPT
    assert not re.search(SHUFFLE_BY_SEARCH, "".join(plans))
