from collections import Counter, defaultdict

import pytest

from placemill.llm import mixing
from placemill.llm.queries import curriculum_mix, mix_plan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    table,
    with_conflicting_columns,
    words_of,
)
from tests.support.plans import NO_BROADCAST
from tests.support.rows import assert_same_rows, read_table


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, source string")
    )


def schedules(spark, **weights):
    return table(spark, weights.items(), "source string, weights array<double>")


def assert_mix_matches_reference(plan, docs):
    """Check the plan against targets computed by capping and redistributing until all fit."""
    sizes = defaultdict(list)
    for doc_id, text, source in docs:
        assert plan[doc_id]["size"] == len(words_of(text))
        sizes[source].append(plan[doc_id]["size"])
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: (5, 2, 1)[n % 3] for n, name in enumerate(sources)}, {}
    while weights:
        scale = (sum(map(sum, sizes.values())) - sum(targets.values())) / sum(
            weights.values()
        )
        limits = {name: 3 * sum(sizes[name]) for name in weights}
        capped = {
            name: limit
            for name, limit in limits.items()
            if scale * weights[name] > limit
        }
        targets |= capped or {name: scale * weight for name, weight in weights.items()}
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    sampled = Counter()
    for doc_id, _, source in docs:
        row = plan[doc_id]
        expected = sum(sizes[source]), targets[source]
        assert (row["source_size"], row["target"]) == pytest.approx(expected)
        assert row["taken"] == row["size"] * len(row["positions"]) <= 3 * row["size"]
        sampled[source] += row["taken"]
    assert all(
        abs(sampled[name] - targets[name]) <= max(sizes[name]) / 2 + 1e-6
        for name in sources
    )


def test_mix_plan_handles_cascading_caps_and_edge_cases(spark, configured):
    sources = ["a"] * 5 + ["B"] * 60 + ["😀"] * 900 + ["￿"] * 30 + [None] * 40
    docs = [(n, "word " * (1 + n % 9), source) for n, source in enumerate(sources)]
    docs += [(-1 - n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (-99, None, "silent")
    ]
    with configured(NO_BROADCAST):
        plan_df = mix_plan(
            make_documents_df(spark, [*docs, docs[0], (None, "no id", "a")])
        )
        assert_mix_matches_reference(index_by_id(plan_df), docs)


def test_training_order_follows_weight_schedules(spark):
    docs_df = make_documents_df(
        spark, [(n, "two words", "abc"[n % 3]) for n in range(3000)]
    )
    curriculum_df = schedules(spark, a=[1.0, 0.0, 0.0], b=[None, 7.0, 2.0])
    mixed_df = mixing.sort_in_training_order(
        docs_df, mixing.plan_mix(mixing.compute_document_sizes(docs_df), curriculum_df)
    )
    assert mixed_df.columns == docs_df.columns
    sources = [row.source for row in mixed_df.collect()]
    assert Counter(sources) == {"a": 750, "b": 2250}
    decile_counts = [
        sources[start : start + 300].count("a") for start in range(0, 3000, 300)
    ]
    assert decile_counts == pytest.approx([270, 210, 150, 90, 30, 0, 0, 0, 0, 0], abs=1)


def test_mix_plan_handles_skewed_document_sizes(spark):
    docs = [
        (0, "word " * 10**6, "a"),
        *((n, "two words", "abc"[n % 3]) for n in range(1, 60)),
    ]
    assert_mix_matches_reference(
        index_by_id(mix_plan(make_documents_df(spark, docs))), docs
    )


def test_rejects_schedules_of_different_lengths(spark):
    sizes_df = mixing.compute_document_sizes(
        make_documents_df(spark, [(0, "word", "a")])
    )
    with pytest.raises(ValueError, match="same length"):
        mixing.plan_mix(sizes_df, schedules(spark, a=[1.0, 2.0], b=[1.0, 2.0, 3.0]))


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert mixing.sort_in_training_order(docs_df, mix_plan(docs_df)).count() == 0


def test_sample_mix_matches_reference_regardless_of_partition_count(
    spark, sample_dir, configured
):
    docs = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_table(sample_dir, "documents")
    ]
    plan = index_by_id(curriculum_mix(spark, sample_dir))
    assert_mix_matches_reference(plan, docs)
    with configured({"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(curriculum_mix(spark, sample_dir), list(plan.values()))


def test_ranks_match_global_sort_order(spark, sample_dir, configured):
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = curriculum_mix(spark, sample_dir).collect()
    copies = sorted(
        (position, row.doc_id, rank)
        for row in rows
        for position, rank in zip(row.positions, row.ranks, strict=True)
    )
    assert copies and [rank for _, _, rank in copies] == list(range(len(copies)))
    assert all(row.taken == row.size * len(row.ranks) for row in rows)
