"""Test table operators against brute-force results, covering each plan they can choose."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, spark_partition_id, struct

from placemill.operators import components, ranking
from placemill.operators.as_of import join_next_event
from placemill.operators.columns import (
    MissingColumnsError,
    project_strict,
    with_column_no_pushdown,
)
from placemill.operators.dedupe import keep_first, keep_last
from placemill.operators.joins import lookup
from placemill.operators.sizing import repartition_small_input
from placemill.sources.scratch import materialize
from tests.support.pages import NOON
from tests.support.plans import NO_BROADCAST, LOW_SKEW_THRESHOLDS, get_final_plan
from tests.support.rows import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the keys are 'hot' and a third are null."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 5000) END AS key"
    return materialize(
        spark.range(60_000).selectExpr("id AS row_id", key_expr), "skewed"
    )


@pytest.fixture(scope="module")
def details(skewed):
    return skewed.filter("key IS NULL OR key NOT LIKE '7%'").groupBy("key").count()


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row[1]
        for row in df.groupBy(spark_partition_id())
        .agg(F.count("row_id"), F.max(struct("*")))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_keep_first_and_keep_last_preserve_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, None), ("a", 2, "x"), ("a", 3, None), (None, 4, "y")],
        "k string, n int, v string",
    )
    assert set(keep_first(df, "k", "n").collect()) == {("a", 1, None), (None, 4, "y")}
    assert set(keep_last(df, "k", "n").collect()) == {("a", 3, None), (None, 4, "y")}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("salt_by", [None, "row_id"])
def test_lookup_matches_plain_join(configured, skewed, details, salt_by, how):
    with configured(NO_BROADCAST):
        assert_same_rows(
            lookup(skewed, details, "key", how, salt_by),
            skewed.join(details, "key", how),
        )


def test_aqe_skew_handling_applies_to_lookup_but_not_plain_join(
    configured, skewed, details
):
    def get_aggregation_plan(joined):
        return get_final_plan(
            joined.groupBy("key").agg(F.max(col("row_id") + col("count")))
        )

    with configured(NO_BROADCAST | LOW_SKEW_THRESHOLDS):
        assert "skew=true" not in get_aggregation_plan(
            skewed.join(details, "key", "left")
        )
        assert "skew=true" in get_aggregation_plan(lookup(skewed, details, "key"))


def test_salting_distributes_hot_and_null_keys_without_aqe(configured, skewed, details):
    with configured(NO_BROADCAST | {"spark.sql.adaptive.enabled": "false"}):
        assert largest_partition_fraction(skewed.join(details, "key", "left")) > 0.33
        assert (
            largest_partition_fraction(lookup(skewed, details, "key", salt_by="row_id"))
            < 0.25
        )


@pytest.mark.parametrize(
    "limit, max_group_rows, windows",
    [(3, 1000, 1), (3, 2, 2), (1500, 10**6, 1), (1500, 2, 2)],
)
def test_top_per_group(monkeypatch, skewed, limit, max_group_rows, windows):
    monkeypatch.setattr(ranking, "MAX_GROUP_ROWS", max_group_rows)
    ranks, expected = Counter(), []
    for row in sorted(
        collect_rows(skewed), key=lambda row: (row["row_id"] % 7, row["row_id"])
    ):
        ranks[row["key"]] += 1
        expected += [row | {"rank": ranks[row["key"]]}] * (ranks[row["key"]] <= limit)
    top_df = ranking.top_per_group(skewed, "key", [col("row_id") % 7, "row_id"], limit)
    assert_same_rows(top_df, expected)
    plan = get_final_plan(top_df)
    assert plan.count("Window [row_number") == windows
    assert (f"{limit}, Partial" in plan) == (limit <= 1000)


@pytest.mark.parametrize("block_size", [1, 16, 10**6])
def test_subgroup_numbering_is_independent_of_block_size(spark, block_size):
    rng = random.Random(1)
    rows = [
        (position, rng.choice("aaab"), rng.choice("xxyz"))
        for position in sorted(rng.sample(range(-200, 900), 300))
    ]
    expected = []
    for position, key, subkey in rows:
        subgroup_positions = [row[0] for row in rows if row[1:] == (key, subkey)]
        last_row_number = sum(
            row[1] == key and row[0] <= subgroup_positions[-1] for row in rows
        )
        expected.append(
            (
                position,
                key,
                subkey,
                last_row_number,
                subgroup_positions.index(position) + 1,
            )
        )
    df = spark.createDataFrame(rows, "at bigint, key string, subkey string")
    assert (
        sorted(
            ranking.number_subgroups(df, "key", "subkey", "at", block_size).collect()
        )
        == expected
    )


@pytest.mark.parametrize("edges_per_merge", [4, 10_000])
def test_connected_components(spark, configured, monkeypatch, edges_per_merge):
    rng = random.Random(3)
    edges = [(f"path{i:03d}", f"path{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"leaf{i}") for i in range(60)]
    edges += [(f"n{rng.randrange(90)}", f"n{rng.randrange(90)}") for _ in range(50)]
    edges.append(("x", "x"))
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        expected |= dict.fromkeys(expected[a] | expected[b], expected[a] | expected[b])

    monkeypatch.setattr(components, "_BATCHES_PER_MERGE", 1)
    with configured(
        {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_merge)}
    ):
        edges_df = spark.createDataFrame(edges, "a string, b string").coalesce(1)
        labels = components.connected_components(edges_df).collect()
    actual = defaultdict(set)
    for node, component in labels:
        actual[component].add(node)
    assert len(labels) == len(expected)
    assert set(map(frozenset, actual.values())) == set(expected.values())


@pytest.mark.parametrize("bucket_minutes", [1, 30, 10**6])
def test_next_event_join(spark, bucket_minutes):
    rng = random.Random(4)

    def generate_events(count):
        return [
            (
                rng.choice(["hot", "hot", "cold", None]),
                NOON + timedelta(minutes=rng.randrange(300)),
                row_id,
            )
            for row_id in range(count)
        ]

    rows = generate_events(150) + [("lone", NOON, -1), ("hot", None, -2)]
    events = generate_events(80) * 2
    expected = {
        row_id: min(
            (
                event[1:]
                for event in events
                if key and time and event[0] == key and event[1] >= time
            ),
            default=[None] * 2,
        )[1]
        for key, time, row_id in rows
    }
    joined = join_next_event(
        spark.createDataFrame(rows, "key string, time timestamp, at int"),
        spark.createDataFrame(events, "key string, time timestamp, id int"),
        "key",
        "time",
        bucket_minutes * 60_000_000,
    )
    assert sorted(joined.select("at", "event.id").collect()) == sorted(expected.items())


def test_no_pushdown_column_is_not_inlined_into_filters(skewed):
    df = with_column_no_pushdown(skewed, "digest", sha1("key")).filter(
        "digest > 'a' AND digest < 'b'"
    )
    assert get_final_plan(df).count("sha1(") == 1


def test_repartition_small_input_skips_tiny_and_large_inputs(spark, configured):
    tiny_df, small_df = (
        materialize(spark.range(size), "sized") for size in (100, 300_000)
    )
    assert repartition_small_input(tiny_df) is tiny_df
    assert repartition_small_input(small_df) is not small_df
    with configured({"spark.sql.files.openCostInBytes": "1k"}):
        assert repartition_small_input(small_df) is small_df


def test_strict_projection_reports_all_missing_columns(skewed):
    assert project_strict(skewed, ["key", "row_id"]).columns == ["key", "row_id"]
    with pytest.raises(MissingColumnsError, match="owner, menu"):
        project_strict(skewed, ["owner", "key", "menu"])


def test_integer_components_are_labeled_by_min_node_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "_TASK_BYTES", 4000)
    edges_df = spark.range(900, numPartitions=3).selectExpr(
        "id * 7 % 900 AS a", "a + 2 AS b"
    )
    labels = components.connected_components_by_min_node(edges_df).collect()
    assert sorted(labels) == [(node, node % 2) for node in range(902)]
