import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from placemill.llm import whitening
from placemill.llm.arrays import build_list_array
from placemill.llm.eigen import leading_eigenpairs
from placemill.llm.queries import whitened_embeddings
from tests.llm.support import table, with_conflicting_columns
from tests.support.plans import get_physical_plan
from tests.support.rows import read_table

INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 0.0, 0.0],
    [1.0, 2.0],
]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<double>").repartition(3)
    )


def make_matrix_with_spectrum(eigenvalues):
    basis, _ = np.linalg.qr(
        np.random.default_rng(0).standard_normal((len(eigenvalues),) * 2)
    )
    return basis * eigenvalues @ basis.T


MATRICES = {
    "distinct": make_matrix_with_spectrum(np.arange(64.0)),
    "all equal": make_matrix_with_spectrum(np.ones(64)),
    "repeated": make_matrix_with_spectrum(np.repeat([5.0, 2.0, 0.0], 14)),
    "nearly equal": make_matrix_with_spectrum(1 + 1e-14 * np.arange(50)),
    "close": make_matrix_with_spectrum(1 + 1e-9 * np.arange(50)),
    "graded": make_matrix_with_spectrum(10.0 ** -np.arange(40)),
    "huge": 1e200 * make_matrix_with_spectrum(np.arange(5.0)),
    "pairs": np.diag(np.abs(np.arange(-20.0, 21))) + np.eye(41, k=1) + np.eye(41, k=-1),
    "diagonal": np.diag([1.0, 3, 3, 0, 2]),
    "identity": np.eye(40),
    "twin blocks": np.kron(np.eye(8), make_matrix_with_spectrum(np.arange(6.0))),
    "one panel and a step": make_matrix_with_spectrum(np.arange(35.0)),
    "many panels": make_matrix_with_spectrum(np.repeat(np.arange(50.0), 3)),
    "blocks across panels": np.kron(
        np.eye(3), make_matrix_with_spectrum(np.arange(33.0))
    ),
    "rank one": np.ones((50, 50)),
    "single": np.array([[4.0]]),
    "zero": np.zeros((3, 3)),
}


@pytest.mark.parametrize("name", MATRICES)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix = MATRICES[name]
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, 32)
    expected = np.linalg.eigvalsh(matrix)[::-1][:32]
    assert np.abs(eigenvalues - expected).max() <= 1e-13 * expected[0]
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-13 * expected[0]
    )
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() <= 1e-12
    )


def test_whitens_vectors_with_large_mean_and_drops_invalid_rows(spark, tmp_path):
    vectors = 1e9 + np.random.default_rng(1).standard_normal(
        (400, 3)
    ) @ make_matrix_with_spectrum([9.0, 3, 1])
    vectors[200:] = vectors[0]
    ids = [None, 5, *range(2, 400)]
    df = make_embeddings_df(
        spark, [*zip(ids, vectors.tolist()), *enumerate(INVALID_EMBEDDINGS, 1000)]
    )
    whitening.fit(df, 2).save(spark, str(tmp_path / "model"))
    model = whitening.Whitening.load(spark, str(tmp_path / "model"))
    variances = np.linalg.eigvalsh(np.cov((vectors - 1e9).T, bias=True))[::-1]
    assert model.n == 400
    assert model.explained == pytest.approx(variances[:2] / variances.sum(), rel=1e-9)
    whitened_df = model.apply(df)
    assert sorted((row.vec_id for row in whitened_df.collect()), key=str) == sorted(
        ids, key=str
    )
    assert whitening.identity_error(whitened_df) < 1e-9
    assert get_physical_plan(whitened_df).count("hashpartitioning") == 0


def test_whitens_high_dimensional_vectors_across_blocks(spark, tmp_path):
    vectors = np.random.default_rng(4).standard_normal((6000, 768)) * np.linspace(
        1, 3, 768
    )
    assert vectors.size > 2 * whitening.BLOCK_ENTRIES
    vectors[[0, 2730, 2731, 5999], 5] = math.nan
    columns = {
        "vec_id": np.arange(6000),
        "embedding": build_list_array(vectors.ravel(), np.full(6000, 768)),
    }
    pq.write_table(pa.table(columns), tmp_path / "long.parquet")
    df = spark.read.parquet(str(tmp_path))
    is_valid = np.isfinite(vectors[:, 5])
    centred = vectors[is_valid] - vectors[is_valid].mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / len(centred))
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, ::-1][:, :8]

    result = whitening.fit(df, 8).apply(df).toArrow().sort_by("vec_id")
    whitened = np.array(result["whitened"].to_pylist())
    assert result["vec_id"].to_pylist() == np.flatnonzero(is_valid).tolist()
    assert (
        np.abs(whitened * np.sign((whitened * expected).sum(axis=0)) - expected).max()
        < 1e-8
    )


def test_moments_emits_far_fewer_partial_sums_than_input_values(spark, monkeypatch):
    vectors = np.random.default_rng(3).standard_normal((2000, 24))
    df = make_embeddings_df(spark, enumerate(vectors.tolist())).repartition(40)
    partial_sum_counts = []
    map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(input_df, func, schema):
        if "product" in schema:
            partial_sum_counts.append(map_in_arrow(input_df, func, schema).count())
        return map_in_arrow(input_df, func, schema)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    assert whitening.moments(df).covariance == pytest.approx(
        np.cov(vectors.T, bias=True)
    )
    assert partial_sum_counts == [3 * 24 * 25 // 2]


@pytest.mark.parametrize(
    "n_usable, n_components", [(0, 0), (1, 0), (2, 1), (3, 2), (9, 3)]
)
def test_component_count_is_limited_by_covariance_rank(
    spark, tmp_path, n_usable, n_components
):
    valid_vectors = np.random.default_rng(2).standard_normal((n_usable, 3)).tolist()
    invalid_vectors = [*INVALID_EMBEDDINGS, [1e30, 0.0, 0.0]] if valid_vectors else []
    make_embeddings_df(spark, enumerate(valid_vectors + invalid_vectors)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    rows = whitened_embeddings(spark, str(tmp_path)).collect()
    expected = [
        (vec_id, 1 + i, n_usable)
        for vec_id in range(n_usable)
        for i in range(n_components)
    ]
    assert sorted(row[:3] for row in rows) == expected
    assert all(row.identity_error < 1e-8 for row in rows)


def test_sample_whitening_matches_numpy_reference(spark, sample_dir):
    input_rows = read_table(sample_dir, "embeddings")
    vectors = (
        np.floor(64 * np.array([row["embedding"] for row in input_rows])).astype(int)
        + 10**6
    )
    n = len(vectors)
    centred = vectors - vectors.mean(axis=0)
    variances, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ eigenvectors / np.sqrt(variances))[:, ::-1][:, :32]

    arrow_table = (
        whitened_embeddings(spark, sample_dir).orderBy("vec_id", "component").toArrow()
    )
    result = {
        name: arrow_table[name].to_numpy().reshape(n, 32)
        for name in arrow_table.column_names
    }
    assert result["vec_id"][:, 0].tolist() == [row["vec_id"] for row in input_rows]
    assert (result["component"] == np.arange(1, 33)).all() and (result["n"] == n).all()
    assert (
        result["deviation"].T == ((n * vectors - vectors.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    signs = np.sign((result["whitened"] * expected).sum(axis=0))
    assert np.abs(result["whitened"] * signs - expected).max() < 1e-8
    assert result["explained"][0] == pytest.approx(
        variances[::-1][:32] / variances.sum()
    )
    assert 0 < result["identity_error"].max() < 1e-10
