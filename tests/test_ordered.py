"""Test block-partitioned window operators against Python loops over entire groups."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from placemill.functions.dates import HOUR
from placemill.operators import ordered
from placemill.plans.reviews.trends import review_rating_trends
from placemill.sources.scratch import materialize
from tests.support.pages import NOON, code
from tests.support.rows import assert_same_rows, collect_rows

MANY_PARTITIONS_SETTINGS = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third share one key, and half of those share one timestamp."""
    rng, rows = random.Random(0), []
    for i in range(900):
        key = "hot" if i % 3 == 0 else rng.choice([None, *"abcdefgh"])
        hours = 7 if i % 6 == 0 else rng.randrange(-40, 40)
        value = rng.choice([None, 1.0, 2.5, 4.0])
        rows.append((key, NOON + timedelta(hours=hours), i, value))
    rows = spark.createDataFrame(rows, "k string, t timestamp, n int, v double")
    return materialize(rows, "events")


@pytest.fixture(autouse=True)
def many_blocks(configured):
    with configured(MANY_PARTITIONS_SETTINGS):
        yield


def group_by_key(events):
    rows = sorted(collect_rows(events), key=lambda row: (row["t"], row["n"]))
    return [
        [row for row in rows if row["k"] == key] for key in {row["k"] for row in rows}
    ]


def test_row_numbers(events):
    expected = [
        row | {"at": i}
        for group in group_by_key(events)
        for i, row in enumerate(group, 1)
    ]
    assert_same_rows(ordered.with_row_numbers(events, "k", ["t", "n"], "at"), expected)


def test_lag_and_lead(events):
    expected = []
    for group in group_by_key(events):
        padded = [None, *({name: row[name] for name in "tnv"} for row in group), None]
        expected += [
            row | {"previous": padded[i], "next": padded[i + 2]}
            for i, row in enumerate(group)
        ]
    assert_same_rows(ordered.with_lag_and_lead(events, "k", ["t", "n"], "v"), expected)


@pytest.mark.parametrize("hours", [1, 12, 1000])
def test_rolling_sums(events, hours):
    expected, duration = [], timedelta(hours=hours)
    for group in group_by_key(events):
        for row in group:
            frame = [
                other["v"]
                for other in group
                if row["t"] - duration <= other["t"] <= row["t"]
            ]
            expected.append(
                row | {"count": len(frame), "total": sum(filter(None, frame)) or None}
            )
    sums = {"count": lit(1), "total": col("v")}
    assert_same_rows(
        ordered.with_rolling_sums(events, "k", "t", hours * HOUR, sums), expected
    )


def test_hot_key_and_tied_timestamps_are_split_across_partitions(events):
    numbered = ordered.with_row_numbers(events, "k", ["t", "n"], "at")
    partition_stats = numbered.groupBy(spark_partition_id()).agg(
        expr("count_if(k = 'hot')"), F.max("at")
    )
    assert max(n_hot for _, n_hot, _ in partition_stats.collect()) < 150


def test_rating_trends_match_expected_values(spark, make_data):
    def make_review(text, star, age, scraped_at=NOON):
        fields = {
            "review": text,
            "star": star,
            "time_text": age,
            "scraped_at": scraped_at,
        }
        return {"code": code(1), **fields}

    reviews = [
        make_review("a", "9" * 30, "721 hours ago"),
        make_review("b", "4 stars", "720 hours ago"),
        make_review("c", None, "0 days ago"),
        make_review("d", "1 star", "0 days ago"),
        make_review("d", "5 stars", "a day ago"),
        make_review("e", "5 stars", "some day"),
        make_review("e", "5 stars", "a day ago"),
    ]
    rows = (
        review_rating_trends(spark, make_data(brand_reviews=reviews))
        .orderBy("row_id")
        .collect()
    )
    assert [(row.row_id, row.n_reviews_30d, row.avg_rating_30d) for row in rows] == [
        (1, 1, 1e30),
        (2, 2, 5e29),
        (3, 3, 2.5),
        (4, 3, 2.5),
    ]
    assert [row.rating_change for row in rows] == [None, -1e30, None, None]
    next_timestamps = [row.published_at for row in rows[1:]]
    assert [row.next_published_at for row in rows] == [*next_timestamps, None]
