import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.llm.crc import crc32_of_slices
from placemill.llm.importance import filter_sampled_documents, importance_resample
from placemill.llm.queries import benchmark_like_draw
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, documents, random_text
from tests.support.rows import assert_same_rows, read_table

RANDOM_BYTES = random.Random(0).randbytes(100_000)


def reference_importance_sample(
    rows, targets, percent=25, min_words=20, n_buckets=10_000, seed=7
):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_features(text):
        unigrams = tokenize(text)
        features = [*unigrams, *map(" ".join, zip(unigrams, unigrams[1:]))]
        return [zlib.crc32(feature.encode()) % n_buckets for feature in features]

    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_features(text)
    )
    target_counts = Counter(
        bucket for text in targets for bucket in hash_features(text)
    )
    n_source = source_counts.total() + n_buckets
    n_target = target_counts.total() + n_buckets
    result, candidates = [], []
    for doc_id, text in rows:
        ratios = [
            (target_counts[b] + 1) * n_source / ((source_counts[b] + 1) * n_target)
            for b in hash_features(text)
        ]
        weight = sum(math.floor(1000 * math.log(ratio)) for ratio in ratios) // (
            len(ratios) or 1
        )
        id_hash = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        score = None if doc_id is None else weight + gumbel_noise
        row = {
            "doc_id": doc_id,
            "n_features": len(ratios),
            "weight": weight,
            "score": score,
        }
        result.append(row | {"rank": None})
        if score is not None and len(tokenize(text)) >= min_words:
            candidates.append(result[-1])
    candidates.sort(key=lambda row: (-row["score"], row["doc_id"]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], 1):
        row["rank"] = rank
    return result


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 1000), st.integers(0, 200) | st.integers(0, 99_000))
    )
)
def test_vectorized_crc32_matches_zlib(slices):
    starts, lengths = np.array(slices, np.int64).reshape(-1, 2).T
    checksums = crc32_of_slices(np.frombuffer(RANDOM_BYTES, np.uint8), starts, lengths)
    assert checksums.tolist() == [
        zlib.crc32(RANDOM_BYTES[start : start + length]) for start, length in slices
    ]


@pytest.mark.parametrize(
    "settings", [(25, 20, 10_000, 7), (100, 0, 7, 1), (3, 1, 70_000, 2)]
)
def test_handles_edge_cases_long_texts_ties_and_duplicates(spark, settings):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a_b@C[d`e{f/0:9",
        "梦" * 100_000 + " x",
        random_text(rng, 50_000),
    ]
    texts += [random_text(rng, n, 40) for n in range(60)] + [
        random_text(rng, 20)
    ] * 3000
    extra_rows = [(None, texts[-1]), (80, texts[80])]
    targets = [None, random_text(rng, 500, 20)]
    expected = reference_importance_sample(
        [*enumerate(texts), *extra_rows], targets, *settings
    )
    sampled_score_counts = Counter(row["score"] for row in expected if row["rank"])
    assert max(sampled_score_counts.values()) > 1
    result = importance_resample(
        documents(spark, texts, extra_rows), documents(spark, targets), *settings
    )
    assert_same_rows(result, expected)


def test_prefers_documents_similar_to_target(spark):
    rng = random.Random(2)
    texts = [
        random_text(rng, 40, 30).replace("w", "wx"[n % 5 == 0]) for n in range(500)
    ]
    docs = documents(spark, texts)
    target_df = documents(spark, [random_text(rng, 20_000, 30).replace("w", "x")])
    sampled_df = filter_sampled_documents(
        docs, importance_resample(docs, target_df, percent=10)
    )
    assert sampled_df.columns == docs.columns
    assert (
        sampled_df.count() == 50 and sampled_df.filter("doc_id % 5 = 0").count() >= 45
    )


@pytest.mark.parametrize(
    "texts, targets", [([], ["a b"]), (["a b " * 20] * 8, []), ([None], [""])]
)
def test_handles_empty_inputs(spark, texts, targets):
    result = importance_resample(
        documents(spark, texts), documents(spark, targets), seed=7
    )
    assert_same_rows(
        result, reference_importance_sample(list(enumerate(texts)), targets)
    )


def test_sample_documents_match_reference(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    targets = [item["text"] for item in read_table(sample_dir, "benchmark")]
    assert_same_rows(
        benchmark_like_draw(spark, sample_dir),
        reference_importance_sample(rows, targets),
    )
