"""Test interval merging and the overlap join against brute-force references."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from placemill.functions.dates import SECOND
from placemill.operators.intervals import merge_intervals, overlap_join
from placemill.plans.pages.waits import throttled_queue_waits
from tests.support.pages import NOON, make_capture, code
from tests.support.plans import NO_BROADCAST, get_physical_plan
from tests.support.rows import assert_same_rows


def at(seconds):
    """Convert epoch seconds to a UTC datetime. Inputs span the epoch to catch rounding to zero."""
    return None if seconds is None else datetime.fromtimestamp(seconds, UTC)


def test_merges_overlapping_and_adjacent_intervals(spark):
    rng = random.Random(0)
    events = [(rng.choice(["a", None]), rng.randrange(-900, 900)) for _ in range(300)]
    expected = []
    for key in ("a", None):
        periods = []
        for time in sorted(time for event_key, time in events if event_key == key):
            if not periods or time > periods[-1][-1] + 10:
                periods.append([])
            periods[-1].append(time)
        expected += [
            {
                "k": key,
                "start": at(times[0]),
                "end": at(times[-1] + 10),
                "n_moments": len(times),
            }
            for times in periods
        ]
    rows = [(key, at(time)) for key, time in [*events, ("a", None)]]
    rows = spark.createDataFrame(rows, "k string, t timestamp")
    assert_same_rows(merge_intervals(rows, "t", 10 * SECOND, "k"), expected)


@pytest.mark.parametrize(
    "bin_seconds, settings", [(1, {}), (7, NO_BROADCAST), (1000, {})]
)
def test_overlap_join_returns_each_pair_once(spark, configured, bin_seconds, settings):
    rng = random.Random(1)

    def generate_intervals():
        starts = [rng.randrange(-50, 50) for _ in range(60)]
        intervals = [(start, start + rng.choice([-3, 0, 1, 5, 80])) for start in starts]
        return [
            (n % 2, n, *bounds)
            for n, bounds in enumerate([*intervals, (None, 5), (5, None)])
        ]

    def make_intervals_df(intervals, schema):
        return spark.createDataFrame(
            [(k, n, *map(at, bounds)) for k, n, *bounds in intervals], schema
        )

    left = generate_intervals()
    right = generate_intervals()
    expected = [
        {"a": a, "b": b, "overlap_micros": overlap_seconds * SECOND}
        for left_key, a, *left_bounds in left[:-2]
        for right_key, b, *right_bounds in right[:-2]
        if left_key == right_key
        and (
            overlap_seconds := len(set(range(*left_bounds)) & set(range(*right_bounds)))
        )
    ]
    left_df = make_intervals_df(left, "k int, a int, a0 timestamp, a1 timestamp")
    right_df = make_intervals_df(right, "k int, b int, b0 timestamp, b1 timestamp")
    with configured(settings):
        joined_df = overlap_join(
            left_df, ("a0", "a1"), right_df, ("b0", "b1"), bin_seconds * SECOND, "k"
        )
        assert "NestedLoop" not in get_physical_plan(
            joined_df
        ) and "Cartesian" not in get_physical_plan(joined_df)
        assert_same_rows(joined_df.select("a", "b", "overlap_micros"), expected)


def test_throttled_queue_waits_match_known_values(spark, make_data):
    throttled = [
        make_capture("about", None, None, hours=hours, status=429)
        for hours in (0, 0.5, 2, 25)
    ]
    successful = [
        make_capture("profile", code(n), "page", hours=hours)
        for n, hours in ((1, 2), (3, 0.25))
    ]
    queued_hours = {1: -0.5, 2: 1 - 0.5 / 3600, 3: 0.25, 4: 1}
    data_dir = make_data(
        page_captures=[*throttled, *successful, {"capture_id": 1, **throttled[0]}],
        work_list=[
            {"code": code(n), "queued_at": NOON + timedelta(hours=hours)}
            for n, hours in queued_hours.items()
        ],
    )
    rows = (
        throttled_queue_waits(spark, data_dir)
        .orderBy("row_id", "period_start")
        .collect()
    )
    assert [
        (row.row_id, row.is_fetched, row.n_refusals, row.overlap_seconds)
        for row in rows
    ] == [
        (1, True, 2, 3600),
        (2, False, 2, 0),
        (2, False, 1, 1800),
        (4, False, 1, 1800),
    ]
