import math

import numpy as np
import pytest

from placemill.llm.binary_codes import BinaryEncoder
from placemill.llm.cells import Cells
from placemill.llm.embeddings import near_duplicate_vectors
from placemill.llm.queries import embedding_clusters
from tests.llm.support import (
    index_by_id,
    reference_connected_components,
    table,
    with_conflicting_columns,
)
from tests.support.rows import read_table


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>").repartition(3)
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=-1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_adjacency_matrix(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


@pytest.mark.parametrize("cosine", [0.2, 0.9])
def test_cosine_estimates_are_unbiased_and_match_standard_error(cosine):
    rng = np.random.default_rng(0)
    vector = l2_normalize(np.arange(24.0)[None] ** 3)
    other = make_vectors_at_cosine(rng, vector, cosine)
    errors = []
    standard_errors = []
    for encoder in (BinaryEncoder(24, seed) for seed in range(600)):
        left = encoder.encode(vector)
        right = encoder.encode(other)
        errors.append(encoder.estimates(left, right).item() - cosine)
        standard_errors.append(
            encoder.standard_error(left.factors[0, 0], right.factors[0, 1], cosine)
        )
    assert abs(np.mean(errors)) < 3 * np.std(errors) / math.sqrt(len(errors))
    assert np.std(errors) == pytest.approx(np.mean(standard_errors), rel=0.1)


def make_clustered_vectors(rng, n_rows, mean_cosine, n_centres=1):
    """Generate unit vectors with a within-cluster cosine similarity of about ``mean_cosine``."""
    centres = l2_normalize(rng.standard_normal((n_centres, 64)))[
        np.arange(n_rows) % n_centres
    ]
    return make_vectors_at_cosine(rng, centres, math.sqrt(mean_cosine))


@pytest.mark.parametrize(
    "mean_cosine, n_centres", [(0, 1), (0.5, 1), (0.7, 1), (0.7, 5)]
)
def test_candidate_pair_rate_stays_low_for_anisotropic_vectors(mean_cosine, n_centres):
    rng = np.random.default_rng(3)
    vectors = make_clustered_vectors(rng, 10_000, mean_cosine, n_centres)
    cells = Cells.fit(vectors[:4096], n_cells=1000, threshold=0.9, recall=0.99, seed=0)
    query_cells = cells.of(vectors[4096:])
    near_cells = cells.of(make_vectors_at_cosine(rng, vectors[4096:], 0.9))
    assert (query_cells == near_cells).any(axis=1).mean() >= 0.98
    assert (query_cells[:500, None] == query_cells[None, 500:1000]).any(
        axis=2
    ).mean() <= 0.07

    encoder = BinaryEncoder(64, 0, cells.centre)
    candidates, _ = encoder.may_reach(
        encoder.encode(vectors[:500]), encoder.encode(vectors[500:1000]), 0.9, 4
    )
    assert len(candidates) <= 0.05 * 500**2


@pytest.mark.parametrize("mean_cosine", [0, 0.7])
def test_recall_of_pairs_just_above_the_threshold(spark, mean_cosine):
    rng = np.random.default_rng(1)
    base = make_clustered_vectors(rng, 1500, mean_cosine)
    near = make_vectors_at_cosine(rng, base[:1000], 0.9001)
    far = make_vectors_at_cosine(rng, base[1000:], 0.8999)
    vectors = np.vstack([base, near, far]) * rng.uniform(0.1, 10, (3000, 1))
    result = index_by_id(
        near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(vectors.tolist())), bucket_rows=128
        ),
        "vec_id",
    )
    actual = np.array([result[n]["n_links"] for n in range(3000)])
    expected = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.97 * expected.sum()


def test_large_cluster_degrees_and_components_match_reference(spark):
    rng = np.random.default_rng(2)
    centre = l2_normalize(rng.standard_normal((1, 32))).repeat(600, axis=0)
    cluster = make_vectors_at_cosine(rng, centre, rng.uniform(0.9, 1, (600, 1)))
    vectors = np.vstack(
        [rng.standard_normal((300, 32)), cluster, cluster[:1].repeat(200, axis=0)]
    )
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result = index_by_id(
        near_duplicate_vectors(df, recall=1 - 1e-9, bucket_rows=64), "vec_id"
    )
    adjacency = reference_adjacency_matrix(vectors)
    degrees = np.array([result[n]["n_links"] for n in range(len(vectors))])
    assert (degrees <= adjacency.sum(axis=1)).all()
    assert degrees.sum() >= 0.9999 * adjacency.sum()
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert {n: row["component_id"] for n, row in result.items()} == components
    assert all(row["kept"] == (n == row["component_id"]) for n, row in result.items())


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    valid = [
        [1.0, 2.0],
        [1e300, 2e300],
        [1e-300, 2.1e-300],
        [1.0, 2.0, 0.0],
        [-1.0, -2.0],
    ]
    rows = [*enumerate(invalid + valid), (12, [1.0, 2.0]), (None, [1.0, 2.0])]
    result = sorted(near_duplicate_vectors(make_embeddings_df(spark, rows)).collect())
    singletons = [(n, 0, n, True) for n in (*range(12), 15, 16)]
    assert result == sorted(
        [*singletons, (12, 2, 12, True), (13, 2, 12, False), (14, 2, 12, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).count() == 0


def test_finds_near_duplicates_injected_into_sample_vectors(
    spark, sample_dir, tmp_path
):
    rows = read_table(sample_dir, "embeddings")
    originals = l2_normalize(np.array([row["embedding"] for row in rows[:50]]))
    near_duplicates = make_vectors_at_cosine(
        np.random.default_rng(4), originals, 0.95
    ).tolist()
    rows += [
        {"vec_id": -1 - n, "embedding": vector}
        for n, vector in enumerate(near_duplicates)
    ]
    df = make_embeddings_df(spark, [(row["vec_id"], row["embedding"]) for row in rows])
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = reference_adjacency_matrix(
        np.array([row["embedding"] for row in rows])
    ).sum(axis=1)
    result = index_by_id(embedding_clusters(spark, str(tmp_path)), "vec_id")
    assert [result[row["vec_id"]]["n_links"] for row in rows] == expected.tolist()
