"""Test ID sets against Python's built-in sets."""

import random

import pyarrow as pa
import pytest

from placemill.operators.id_sets import build_id_set, filter_unseen_rows
from tests.support.plans import NO_BROADCAST, get_final_plan

BOUNDARY_IDS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]


def make_ids_df(spark, ids):
    return spark.createDataFrame(pa.table({"id": pa.array(ids, pa.int64())}))


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST])
def test_filter_unseen_rows_with_unioned_id_sets(spark, configured, settings):
    rng = random.Random(0)
    ids = [*BOUNDARY_IDS, None, *rng.choices(range(-300, 300), k=500)]
    first_ids = [*BOUNDARY_IDS[::2], None, 10**6]
    second_ids = [*range(64, 192), *rng.sample(ids, 150)]
    df = make_ids_df(spark, ids).selectExpr("'x' AS word", "id", "'y' AS bits")
    seen_df = build_id_set(make_ids_df(spark, first_ids), "id").union(
        build_id_set(make_ids_df(spark, second_ids), "id")
    )
    with configured(settings):
        actual = filter_unseen_rows(df, "id", seen_df).collect()
    assert sorted(actual) == sorted(
        ("x", n, "y") for n in ids if n not in {*first_ids, *second_ids}
    )


def test_finds_few_unseen_rows_without_shuffling_input(spark):
    df = spark.range(640_000)
    seen_df = build_id_set(df.filter("id % 200000 != 7"), "id")
    unseen_df = filter_unseen_rows(df, "id", seen_df)
    assert seen_df.count() == 10_000
    assert "hashpartitioning" not in get_final_plan(unseen_df)
    assert sorted(row.id for row in unseen_df.collect()) == [
        7,
        200_007,
        400_007,
        600_007,
    ]


@pytest.mark.parametrize("n_rows, n_seen, n_left", [(0, 0, 0), (0, 3, 0), (3, 0, 3)])
def test_handles_empty_input_or_id_set(spark, n_rows, n_seen, n_left):
    seen_df = build_id_set(spark.range(n_seen), "id")
    assert filter_unseen_rows(spark.range(n_rows), "id", seen_df).count() == n_left
