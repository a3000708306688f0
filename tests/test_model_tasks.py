"""Test broadcast joins, salting and partition sizing in the text models."""

import re

import pytest

from placemill.operators import sizing, word_weights
from placemill.operators.joins import with_salt
from placemill.plans.reviews.models import predict_ratings
from placemill.sources.scratch import materialize
from tests.support.plans import NO_BROADCAST, get_physical_plan


@pytest.fixture(scope="module")
def model(spark):
    counts_df = spark.range(60).selectExpr(
        "repeat('a', int(id % 13 + 1)) AS word",
        "double(id % 3 + 1) AS label",
        "id + 1 AS count",
    )
    weights_df = materialize(word_weights.fit_word_weights(counts_df), "weights")
    return weights_df, materialize(
        word_weights.fit_class_stats(counts_df, weights_df), "classes"
    )


def test_broadcasts_common_word_weights_without_changing_predictions(
    spark, model, configured, monkeypatch
):
    counts_df = spark.range(40).selectExpr(
        "id % 4 AS text", "repeat('a', int(id % 15)) AS word", "1 AS count"
    )
    with configured(NO_BROADCAST):
        probabilities_df = word_weights.predict_class_probabilities(
            counts_df, "text", *model
        )
        assert "BroadcastHashJoin [word" in get_physical_plan(probabilities_df)
        expected = sorted(probabilities_df.collect())
        assert len(expected) == 4 * 3
        for limit in (0, 20):
            monkeypatch.setattr(word_weights, "MAX_BROADCAST_WEIGHTS", limit)
            assert (
                sorted(
                    word_weights.predict_class_probabilities(
                        counts_df, "text", *model
                    ).collect()
                )
                == expected
            )


def test_only_hot_keys_get_multiple_salts(spark):
    df = spark.range(5000).selectExpr("id", "IF(id < 10, 'rare', 'hot') AS code")
    salts_df = with_salt(df, "code", salt_by="id").select("code", "piece").distinct()
    assert dict(salts_df.groupBy("code").count().collect()) == {"rare": 1, "hot": 5}


def test_partition_count_scales_with_review_count(spark, model, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 1000)
    n_tasks = []
    for n_reviews in (50_000, 200_000):
        reviews_df = spark.range(n_reviews).selectExpr(
            "id AS row_id", "'a aa' AS review"
        )
        plan = get_physical_plan(
            predict_ratings(materialize(reviews_df, "reviews"), *model)
        )
        partition_counts = re.findall(r"hashpartitioning\(row_id#\w+, (\d+)\)", plan)
        n_tasks.append(min(map(int, partition_counts)))
    assert n_tasks[1] >= 3 * n_tasks[0]
