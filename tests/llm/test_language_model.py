import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from placemill.llm import parcels
from placemill.llm.arrays import HashGrouping
from placemill.llm.language_model import (
    DISCOUNT,
    LanguageModel,
    score,
    train,
    train_and_score,
)
from placemill.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    random_text,
    words_of,
)
from tests.support.rows import assert_same_rows, read_table

START, END = "<start mark>", "<end token>"


class ReferenceLanguageModel:
    """Reference n-gram model that applies absolute discounting recursively, with no automaton."""

    def __init__(self, texts, order, discount=DISCOUNT):
        self.discount = discount
        self.order = order
        self.counts = Counter()
        self.n_continuations = Counter()
        for tokens in ((START, *words_of(text), END) for text in texts):
            for n in range(1, order + 1):
                self.counts.update(zip(*(tokens[offset:] for offset in range(n))))
        self.n_continuations.update(ngram[:-1] for ngram in self.counts)
        unigram_counts = [
            n
            for ngram, n in self.counts.items()
            if len(ngram) == 1 and ngram != (START,)
        ]
        self.n_tokens = sum(unigram_counts)
        self.total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def chance(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / self.total
        backoff_prob = self.chance(ngram[1:])
        context_count = self.counts[ngram[:-1]]
        discounted_count = max(self.counts[ngram] - self.discount, 0)
        backoff_mass = self.discount * self.n_continuations[ngram[:-1]]
        return (
            (discounted_count + backoff_mass * backoff_prob) / context_count
            if context_count
            else backoff_prob
        )

    def score(self, text):
        tokens = (START, *words_of(text), END)
        ngrams = [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            "base_score": sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams),
            "score": sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        }


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, rng.randrange(300), 9) for _ in range(30)),
    ]
    eval_texts = [
        *train_texts,
        *(random_text(rng, n, 12) for n in (1, 2, 127, 128, 129, 20_000)),
    ]
    reference = ReferenceLanguageModel(train_texts, order)
    result = index_by_id(
        score(documents(spark, eval_texts), train(documents(spark, train_texts), order))
    )
    for doc_id, text in enumerate(eval_texts):
        assert result[doc_id] == pytest.approx(
            {"doc_id": doc_id, **reference.score(text)}, rel=1e-10
        )


def test_stores_all_ngrams_when_shards_span_arrow_batches(spark, configured):
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, *(random_text(rng, 200, 12) for _ in range(20))]
    reference = ReferenceLanguageModel(texts[::3], 3, discount=0.4)
    with configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        is_train = expr("nullif(doc_id % 3, 1) = 0")
        model, scores = train_and_score(documents(spark, texts), is_train, discount=0.4)
    assert model.counts.agg(F.sum("n_keys")).first()[0] == len(reference.counts)
    assert_same_rows(
        scores, [{"doc_id": n, **reference.score(text)} for n, text in enumerate(texts)]
    )


def test_small_model_with_custom_discount_scores_larger_corpus(spark, monkeypatch):
    texts = [random_text(random.Random(n), 100, 6) for n in range(9)]
    model = replace(train(documents(spark, texts[:1]), order=2), discount=1.0)
    monkeypatch.setattr(parcels, "_KEYS_PER_SHARD", 20)
    reference = ReferenceLanguageModel(texts[:1], 2, discount=1.0)
    expected = [{"doc_id": n, **reference.score(text)} for n, text in enumerate(texts)]
    assert_same_rows(score(documents(spark, texts), model), expected)


def test_grouping_separates_hashes_that_differ_only_in_low_bits():
    hashes = np.array([2**63 + 2, 5, 2**63 + 1, 2**63 + 2, 4, 2**64 - 1], np.uint64)
    grouping = HashGrouping(hashes)
    assert grouping.keys.tolist() == sorted(set(hashes.tolist()))
    assert grouping.expand(grouping.keys).tolist() == hashes.tolist()


def test_reference_probabilities_sum_to_one():
    reference = ReferenceLanguageModel(
        [random_text(random.Random(0), 60, 4)] * 2 + ["w0 w1 rare"], 3
    )
    tokens = {ngram[-1] for ngram in reference.counts} - {START} | {"unknown"}
    for context in [(START,), ("w0", "w1"), ("w1", "rare"), ("unknown", "w2")]:
        assert sum(
            reference.chance((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_reloaded_model_matches_reference_on_every_row(spark, tmp_path):
    docs = documents(spark, ["a b a b", "a b"], [(None, "b a"), (1, "a b")])
    model = train(docs, order=2)
    model.save(str(tmp_path))
    assert (model.n_tokens, model.n_distinct) == (14, 3)
    reference = ReferenceLanguageModel(["a b a b", "a b", "b a", "a b"], 2)
    expected = [
        {"doc_id": row.doc_id, **reference.score(row.text)} for row in docs.collect()
    ]
    assert_same_rows(score(docs, LanguageModel.load(spark, str(tmp_path))), expected)


def test_handles_empty_inputs(spark):
    model = train(documents(spark, []), order=2)
    assert score(documents(spark, ["a b"]), model).collect() == [(0, 3, 0, 0.0, 0.0)]
    assert score(documents(spark, []), model).count() == 0


def test_sample_documents_match_reference(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(sample_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    reference = ReferenceLanguageModel(
        (texts[doc_id] for doc_id in texts.keys() - held_out), 3
    )
    result = index_by_id(language_model_scores(spark, sample_dir))
    for doc_id, text in texts.items():
        metadata = {
            "doc_id": doc_id,
            "held_out": doc_id in held_out,
            "train_tokens": reference.n_tokens,
        }
        assert result[doc_id] == pytest.approx(
            metadata | reference.score(text), rel=1e-10
        )
    assert sum(result[n]["score"] - result[n]["base_score"] for n in held_out) > 0
