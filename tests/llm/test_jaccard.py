import random
from fractions import Fraction
from itertools import combinations

import pytest

from placemill.llm.jaccard import drop_near_duplicates, near_duplicates
from placemill.llm.queries import shingle_clusters
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    apply_random_edits,
    random_text,
    reference_connected_components,
    words_of,
)
from tests.support.rows import read_table


def make_shingles(text, width):
    words = words_of(text)
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {" ".join(words[start : start + width]) for start in starts}


def reference_clusters(texts: dict, width: int, least: Fraction) -> dict:
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in texts.items()}
    ids_by_size = sorted(
        (n for n in shingles if shingles[n]), key=lambda n: len(shingles[n])
    )
    edges = (
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if len(shingles[a]) * least.denominator >= len(shingles[b]) * least.numerator
        and (overlap := len(shingles[a] & shingles[b]))
        and Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap) >= least
    )
    return {
        n: (len(shingles[n]), label)
        for n, label in reference_connected_components(shingles, edges).items()
    }


def collect_clusters(members) -> dict:
    return {
        n: (row["n_shingles"], row["component_id"])
        for n, row in index_by_id(members).items()
    }


def test_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "a b c d", "a b c d e", "a " * 50]
    passage = random_text(rng, 90)
    for n_words in (30, 60, 120, 30_000):
        original = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, n % 5)
            for n in range(3 if n_words > 200 else 40)
        ]
    texts += [f"{random_text(rng, n)} {passage}" for n in range(5, 40)]
    edited_text = random_text(rng, 100)
    for _ in range(30):
        texts.append(edited_text := apply_random_edits(rng, edited_text, 2))
    rng.shuffle(texts)
    result = near_duplicates(documents(spark, texts), tile_rows=4)
    assert collect_clusters(result.members) == reference_clusters(
        dict(enumerate(texts)), 5, Fraction(4, 5)
    )
    for a, b, jaccard in result.links.collect():
        left = make_shingles(texts[a], 5)
        right = make_shingles(texts[b], 5)
        assert 0.8 <= jaccard == len(left & right) / len(left | right)


def test_handles_small_dense_sets_with_many_ties(spark):
    rng = random.Random(4)
    texts = [random_text(rng, rng.randrange(4, 14), 24) for _ in range(400)]
    result = near_duplicates(
        documents(spark, texts), 2 / 3, shingle_words=1, tile_rows=8
    )
    assert collect_clusters(result.members) == reference_clusters(
        dict(enumerate(texts)), 1, Fraction(2, 3)
    )


def test_edge_count_is_linear_in_cluster_size(spark):
    rng = random.Random(5)
    original = random_text(rng, 150)
    texts = [original]
    for copy_id in range(1, 1500):
        words = original.split()
        for position in rng.sample(range(150), 1 + copy_id % 3):
            words[position] = f"own{copy_id}"
        texts.append(" ".join(words))
    result = near_duplicates(documents(spark, texts))
    assert {label for _, label in collect_clusters(result.members).values()} == {0}
    assert result.links.count() < 3 * 1500


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    texts = ["a b c d e f g h i", "a b c d e f g h", "m n o p q r s t", "m n o p q r s"]
    docs = documents(spark, texts, [(2, texts[2]), (None, "no id")])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).members.count() == 0


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicates(documents(spark, []), threshold=0)


def test_sample_documents_match_reference(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(sample_dir, "documents")}
    expected = reference_clusters(texts, 5, Fraction(4, 5))
    assert collect_clusters(shingle_clusters(spark, sample_dir)) == expected
