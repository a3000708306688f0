"""Tests for Bloom filters that drop rows at scan time to reduce shuffle size."""

import pytest
from pyspark.sql.functions import col, count, count_if

from placemill.operators import bloom, joins
from placemill.operators.bloom import apply_bloom_filter
from placemill.plans.pages.features import brand_features_job
from placemill.plans.reviews.by_brand import (
    concat_first_words,
    grouped_reviews,
    get_reviews_within_word_limit,
)
from tests.support.plans import NO_BROADCAST, get_physical_plan
from tests.support.rows import assert_same_rows, collect_rows, run_reference_sql


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(joins, "MIN_PREFILTER_BYTES", 0)


@pytest.mark.parametrize(
    "max_words, least, most", [(2**21, 0, 0.01), (1000, 0.03, 0.1), (100, 1, 1)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, monkeypatch, max_words, least, most
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 10).selectExpr("int(id) AS id")
    filtered_df = apply_bloom_filter(df, "id", keys_df)
    n_matches, n_rows = filtered_df.select(
        count_if(col("id") % 10 == 0), count("*")
    ).first()
    assert n_matches == 10_000 and least <= (n_rows - n_matches) / 90_000 <= most


def test_preserves_duplicates_and_colliding_column_names_and_shuffles_only_the_filter(
    spark,
):
    rows = [("a", 1), ("a", 1), ("", 2), ("b", 3), (None, 4)]
    df = spark.createDataFrame(rows, "word string, bits int")
    filtered_df = apply_bloom_filter(df, "word", df.filter("bits != 3"))
    assert filtered_df.columns == df.columns and sorted(
        filtered_df.collect()
    ) == sorted(rows[:3])
    assert (
        get_physical_plan(apply_bloom_filter(df, "word", df)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )
    assert apply_bloom_filter(df, "word", df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "limit, quoted", [(1, [1, 5]), (3, [1, 2, 5]), (4, [1, 2, 3, 5])]
)
def test_selects_only_reviews_within_word_limit(spark, as_if_large, limit, quoted):
    reviews_by_code = {
        "a": [" one", "two", "three four five", "six"],
        "b": ["many words " * 50, "more"],
    }
    rows = [
        (code, text) for code, reviews in reviews_by_code.items() for text in reviews
    ]
    rows_with_ids = [
        (code, row_id, text) for row_id, (code, text) in enumerate(rows, 1)
    ]
    reviews_df = spark.createDataFrame(
        rows_with_ids[::-1], "code string, row_id long, review string"
    )
    assert (
        sorted(
            row.row_id
            for row in get_reviews_within_word_limit(reviews_df, limit).collect()
        )
        == quoted
    )
    expected = {
        code: " ".join(" ".join(reviews).split(" ")[:limit])
        for code, reviews in reviews_by_code.items()
    }
    assert dict(concat_first_words(reviews_df, limit).collect()) == expected


def test_limits_rows_per_hot_key_before_shuffling_word_counts(spark):
    reviews_df = spark.range(10).selectExpr(
        "string(id % 2) AS code", "id AS row_id", "'ok' AS review"
    )
    assert "row_number(), 5, Partial" in get_physical_plan(
        get_reviews_within_word_limit(reviews_df, 5)
    )


def test_false_positives_do_not_affect_grouped_reviews(
    spark, data_dir, as_if_large, monkeypatch
):
    monkeypatch.setattr(bloom, "KEYS_PER_WORD", 25)
    assert_same_rows(
        grouped_reviews(spark, data_dir), run_reference_sql(data_dir, "grouped_reviews")
    )


def test_keeps_all_pages_when_backlog_is_not_broadcast(
    spark, odd_dir, configured, monkeypatch
):
    expected = collect_rows(brand_features_job(spark, odd_dir))
    monkeypatch.setattr(joins, "MIN_PREFILTER_BYTES", 0)
    with configured(NO_BROADCAST):
        assert_same_rows(brand_features_job(spark, odd_dir), expected)
