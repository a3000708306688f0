"""Test text jobs against Python, estimates against exact counts, and models on held-out brands."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from placemill.operators import word_weights
from placemill.plans.reviews.by_category import (
    approx_distinct_reviewers,
    frequent_review_terms,
)
from placemill.plans.reviews.fields import review_text_folding, review_tokens
from placemill.plans.reviews.models import (
    CATEGORY_MODEL,
    RATING_MODEL,
    brand_category_model,
    review_rating_model,
)
from placemill.sources.store import Store
from tests.support.by_hand import ascii_text, plain, record, unaccented
from tests.support.pages import code
from tests.support.rows import (
    assert_same_rows,
    read_table,
    collect_rows,
    run_reference_sql,
)

NEGATIONS = set("not no nor never none nobody nothing neither nowhere".split())


def tokenize_reviews(data_dir):
    terms = run_reference_sql(data_dir, "clean_lists")
    stop_words = {
        row["term"] for row in terms if row["list_name"] == "stop_word"
    } - NEGATIONS
    for row in read_table(data_dir, "brand_reviews"):
        if row["review"] is not None:
            tokens = re.findall(r"\w+|\S", ascii_text(row["review"]).lower(), re.ASCII)
            yield row, tokens, [token for token in tokens if token not in stop_words]


def categories(data_dir):
    rows = run_reference_sql(data_dir, "ledger_categories")
    return defaultdict(
        str,
        {row["code"]: row["category"] or "" for row in rows if row["code"] is not None},
    )


def test_text_folding(spark, data_dir):
    expected = [
        record(
            "row_id unaccented ascii_text plain_text",
            row["row_id"],
            *(
                normalize(row["review"] or "")
                for normalize in (unaccented, ascii_text, plain)
            ),
        )
        for row in read_table(data_dir, "brand_reviews")
    ]
    assert_same_rows(review_text_folding(spark, data_dir), expected)


def test_tokenization(spark, data_dir):
    expected = [
        record(
            "row_id content n_tokens n_kept",
            row["row_id"],
            " ".join(terms),
            len(tokens),
            len(terms),
        )
        for row, tokens, terms in tokenize_reviews(data_dir)
    ]
    assert_same_rows(review_tokens(spark, data_dir), expected)


def test_frequent_terms(spark, data_dir):
    category_by_code = categories(data_dir)
    term_counts = defaultdict(Counter)
    for row, _, terms in tokenize_reviews(data_dir):
        term_counts[category_by_code[row["code"]]].update(
            word for word in terms if word.isalpha() and len(word) > 1
        )
    expected = [
        record("category term term_count total_terms", category, term, count, total)
        for category, counts in term_counts.items()
        for total in [counts.total()]
        for term, count in counts.items()
        if count * 200 >= total
    ]
    assert_same_rows(frequent_review_terms(spark, data_dir), expected)


@pytest.mark.parametrize("tables", ["odd_dir", "large_dir"])
def test_approx_distinct_reviewers_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    category_by_code = categories(data_dir)
    urls_by_group = defaultdict(list)
    urls = {
        row["row_id"]: row["contributor_url"]
        for row in run_reference_sql(data_dir, "review_measures")
    }
    for row in read_table(data_dir, "brand_reviews"):
        if url := urls[row["row_id"]]:
            urls_by_group["all", ""].append(url)
            urls_by_group["category", category_by_code[row["code"]]].append(url)
    estimates = approx_distinct_reviewers(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(group_urls)) for key, group_urls in urls_by_group.items()
    )
    for row in estimates:
        assert row.n_reviewers == pytest.approx(
            len(set(urls_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_category_model_beats_majority_baseline_on_held_out_brands(
    spark, large_dir, out_dir
):
    rows = brand_category_model(spark, large_dir, out_dir).collect()
    train_counts = Counter(row.label for row in rows if row.data_split == "train")
    test_rows = [row for row in rows if row.data_split == "test"]
    assert all(
        row.predicted in train_counts and 0 <= row.confidence <= 1 for row in rows
    )
    accuracy = sum(row.predicted == row.label for row in test_rows) / len(test_rows)
    baseline = sum(
        row.label == train_counts.most_common(1)[0][0] for row in test_rows
    ) / len(test_rows)
    assert accuracy >= 0.7
    report = Store(spark, out_dir).read(CATEGORY_MODEL).first()
    assert report[1:] == pytest.approx((len(test_rows), accuracy, baseline))


def test_rating_model_beats_mean_baseline_on_held_out_brands(spark, large_dir, out_dir):
    predictions = review_rating_model(spark, large_dir, out_dir).toArrow().to_pandas()
    train, test = (
        predictions[predictions.data_split == split] for split in ("train", "test")
    )
    rmse, baseline_rmse = (
        ((test.label - pred) ** 2).mean() ** 0.5
        for pred in (test.predicted, train.label.mean())
    )
    assert predictions.predicted.between(1, 5).all()
    assert rmse <= 0.9 * baseline_rmse
    assert Store(spark, out_dir).read(RATING_MODEL).first()[2:] == pytest.approx(
        (len(test), rmse, baseline_rmse)
    )
    text_by_id = {
        row["row_id"]: row["review"] for row in read_table(large_dir, "brand_reviews")
    }
    assert (
        predictions.groupby(predictions.row_id.map(text_by_id))
        .predicted.nunique()
        .max()
        == 1
    )


@pytest.mark.parametrize(
    "model, key", [(brand_category_model, "code"), (review_rating_model, "row_id")]
)
def test_models_do_not_leak_test_labels(spark, make_data, model, key):
    def fit_and_predict(labels):
        texts = {
            3: "warm soup",
            4: "cold bed",
            0: "warm soup",
            1: "cold bed",
            5: " ",
            6: "ソヌ",
        }
        reviews = [
            {"code": code(i), "review": text, "star": labels.get(i)}
            for i, text in texts.items()
        ]
        reviews += [
            {"code": "torn", "review": "soup", "star": "1"},
            {"code": code(7), "review": ""},
        ]
        overview = {"job_name": "overview", "outcome": "success"}
        ledger = [
            overview | {"record_key": code(i), "category": label}
            for i, label in labels.items()
        ]
        return collect_rows(
            model(spark, make_data(brand_reviews=reviews, job_ledger=ledger)).orderBy(
                key
            )
        )

    original, relabelled = (
        fit_and_predict({3: "5", 4: "1", 0: first, 1: second})
        for first, second in ("51", "23")
    )
    assert Counter(row["data_split"] for row in original) == {
        "train": 2,
        "test": 2,
        "unlabelled": 2,
    }
    assert None not in [row["predicted"] for row in original]
    assert [row["predicted"] for row in original] == [
        row["predicted"] for row in relabelled
    ]
    assert [row["predicted"] for row in fit_and_predict({0: "5"})] == [None] * 6


def test_category_model_learns_many_classes_from_one_rare_word_each(spark, make_data):
    names = ["".join(letters) for letters in product("abcdefg", "hijklmnopq")]
    codes = [f"f{number:035d}" for number in range(len(names))]
    overview = {"job_name": "overview", "outcome": "success"}
    data_dir = make_data(
        brand_reviews=[
            {"code": c, "review": "the " * 5000 + n} for c, n in zip(codes, names)
        ],
        job_ledger=[
            overview | {"record_key": c, "category": n} for c, n in zip(codes, names)
        ],
    )
    predictions = brand_category_model(spark, data_dir).orderBy("code").collect()
    assert [row.predicted for row in predictions] == names


def test_word_seen_once_does_not_outweigh_prior(spark, make_data):
    rows = [("lovely soup", "5")] * 999 + [("zebra", "1"), ("zebra", None)]
    reviews = [{"code": code(3), "review": text, "star": star} for text, star in rows]
    predictions_df = review_rating_model(spark, make_data(brand_reviews=reviews))
    assert predictions_df.where("label IS NULL").first().predicted > 4.99


def test_class_probabilities_match_dense_naive_bayes(spark):
    rng, labels = random.Random(0), "xxxxyyz"
    texts = [rng.choices("abcdefghij"[i : i + 4], k=40) for i in range(len(labels))]
    counts = Counter(
        (word, label) for label, text in zip(labels, texts) for word in text
    )
    word_totals, class_totals = (
        Counter(pair[i] for pair in counts.elements()) for i in (0, 1)
    )

    def joint_likelihood(words, label):
        smoothed_total = class_totals[label] + word_weights.SMOOTHING * counts.total()
        return labels.count(label) * math.prod(
            (
                (counts[word, label] + word_weights.SMOOTHING * word_totals[word])
                / smoothed_total
            )
            ** (word_totals[word] / (word_totals[word] + word_weights.SHRINKAGE_COUNT))
            for word in words
        )

    train_rows = [(*pair, count) for pair, count in counts.items()]
    weights_df = word_weights.fit_word_weights(
        spark.createDataFrame(train_rows, ["word", "label", "count"])
    )
    class_stats_df = word_weights.fit_class_stats(
        spark.createDataFrame(zip(labels), ["label"]), weights_df
    )
    test_data = [(text, word, 1) for text in ("a", "jj?", "adg") for word in text]
    test_data = spark.createDataFrame(test_data, ["text", "word", "count"])
    rows = word_weights.predict_class_probabilities(
        test_data, "text", weights_df, class_stats_df
    ).collect()
    assert len(rows) == 3 * 3
    for text, label, actual in rows:
        expected = joint_likelihood(text, label) / sum(
            joint_likelihood(text, c) for c in "xyz"
        )
        assert actual == pytest.approx(expected, rel=1e-4)


def test_tokenization_handles_large_stop_word_list(spark, make_data):
    terms = ["not", *(f"w{number}" for number in range(60_000))]
    data_dir = make_data(
        taxonomy=[{"list_name": "stop_word", "term": term} for term in terms],
        brand_reviews=[
            {"review": text} for text in ("Not w1 good w59999 good!", "w7", "")
        ],
    )
    assert sorted(review_tokens(spark, data_dir).collect()) == [
        (1, "not good good !", 6, 4),
        (2, "", 1, 0),
        (3, "", 0, 0),
    ]
