"""PCA whitening: center vectors, project onto principal components, and scale to unit variance.

The mean and covariance are computed over all vectors. Tasks emit only partial sums, so the amount
of data collected and broadcast depends on the vector dimension, not on the row count.

A vector is *valid* if it is neither null nor empty and all its elements are finite. Other input
columns are ignored, regardless of their names.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, posexplode, size, struct

from placemill.llm.arrays import split_ranges_by_size, build_list_array
from placemill.llm.eigen import leading_eigenpairs

N_COMPONENTS = 32

# At this dimension the covariance matrix takes 128 MB.
MAX_DIMS = 4096

# Each task emits half a covariance matrix, which in high dimensions is larger than an input split.
# Coalesce the input so that each task aggregates about this many vectors per dimension.
ROWS_PER_DIM = 32

# Approximate number of elements a task processes at a time, regardless of vector dimension.
BLOCK_ENTRIES = 2**21

# Components below this fraction of the largest variance are treated as rounding error.
_MIN_VARIANCE = 1e-12

Batches = Iterator[pa.RecordBatch]


class Moments(NamedTuple):
    """Count, mean and population covariance (normalized by ``n``)."""

    n: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """Fitted model with descending ``variances`` and one unit row of ``components`` for each."""

    n: int
    total_variance: float
    mean: np.ndarray
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(
        self,
        vectors: DataFrame,
        vector_col: str = "embedding",
        keep: tuple[str, ...] = ("vec_id",),
    ) -> DataFrame:
        """Return the ``keep`` columns and the ``whitened`` vector for each row, without a shuffle.

        Rows whose vector is invalid or has the wrong dimension are dropped. Null and duplicate IDs
        pass through unchanged.
        """
        spark = vectors.sparkSession
        n_dims = len(self.mean)
        whitening_matrix = self.components.T / np.sqrt(self.variances)
        projection = spark.sparkContext.broadcast((self.mean, whitening_matrix))

        def project(batches: Batches) -> Batches:
            mean, matrix = projection.value
            for rows, block in _iter_valid_vectors(batches, n_dims):
                whitened = (block - mean) @ matrix
                list_array = build_list_array(
                    whitened.ravel(), np.full(len(block), matrix.shape[1])
                )
                yield pa.record_batch({"kept": rows["kept"], "whitened": list_array})

        df = vectors.select(
            struct(*keep).alias("kept"), vectors[vector_col].alias("vector")
        )
        schema = df.select(
            "kept", lit(None).cast("array<double>").alias("whitened")
        ).schema
        return df.mapInArrow(project, schema).select("kept.*", "whitened")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""
        arrays = {name: [np.ravel(value)] for name, value in vars(self).items()}
        spark.createDataFrame(pa.table(arrays)).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Whitening":
        (n,), (total_variance,), mean, variances, components = spark.read.parquet(
            folder
        ).first()
        components = np.reshape(components, (len(variances), len(mean)))
        return cls(n, total_variance, np.array(mean), np.array(variances), components)


def fit(
    vectors: DataFrame, n_components: int = N_COMPONENTS, vector_col: str = "embedding"
) -> Whitening:
    """Fit the leading principal components of the vectors selected by ``moments``.

    Zero-variance components cannot be scaled and are dropped, so there are fewer components than
    vectors, and none for empty input. Components with equal variance are still orthogonal.
    """
    n, mean, covariance = moments(vectors, vector_col)
    variances, components = leading_eigenpairs(covariance, n_components)
    has_variance = variances > _MIN_VARIANCE * variances.max(initial=0)
    return Whitening(
        n,
        float(covariance.trace()),
        mean,
        variances[has_variance],
        components.T[has_variance],
    )


def moments(vectors: DataFrame, vector_col: str = "embedding") -> Moments:
    """Compute the count, mean and covariance of the valid vectors in two passes.

    Only vectors of the most common dimension are used, with ties going to the larger dimension.
    The second pass centers the vectors before multiplying, which keeps the covariance numerically
    stable even when the mean is far from zero. Rows are not deduplicated.
    """
    df = vectors.select(vectors[vector_col].alias("vector"))
    n, mean = _compute_mean(df)
    if not n:
        return Moments(0, mean, np.zeros((0, 0)))

    def compute_partial_scatter(batches: Batches) -> Batches:
        scatter_matrix = np.zeros((len(mean), len(mean)))
        for _, block in _iter_valid_vectors(batches, len(mean)):
            centered = block - mean
            scatter_matrix += centered.T @ centered
        upper = scatter_matrix[np.triu_indices(len(mean))]
        yield pa.record_batch({"cell": np.arange(len(upper)), "product": upper})

    coalesced = df.coalesce(min(n // (ROWS_PER_DIM * len(mean)) + 1, 2**31 - 1))
    cells = coalesced.mapInArrow(
        compute_partial_scatter, "cell long, product double"
    ).groupBy("cell")
    cells = cells.agg(F.sum("product").alias("product")).toArrow().sort_by("cell")
    covariance = np.zeros((len(mean), len(mean)))
    upper = np.triu_indices(len(mean))
    covariance[upper] = covariance.T[upper] = cells["product"].to_numpy() / n
    if not np.isfinite(covariance).all():
        raise OverflowError(
            "The squares of the vectors' entries exceed double precision"
        )
    return Moments(n, mean, covariance)


def identity_error(whitened: DataFrame, vector_col: str = "whitened") -> float:
    """Return the covariance's maximum absolute deviation from the identity, or 0 if it is empty."""
    covariance = moments(whitened, vector_col).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _compute_mean(df: DataFrame) -> tuple[int, np.ndarray]:
    def compute_partial_sums(batches: Batches) -> Batches:
        for _, block in _iter_valid_vectors(batches):
            yield pa.record_batch({"n": [len(block)], "sums": [block.sum(axis=0)]})

    sums = df.mapInArrow(compute_partial_sums, "n long, sums array<double>")
    sums = sums.select("n", size("sums").alias("n_dims"), posexplode("sums"))
    totals = sums.groupBy("n_dims", "pos").agg(
        F.sum("n").alias("n"), F.sum("col").alias("total")
    )
    top_rows = totals.orderBy(desc("n"), desc("n_dims"), "pos").take(MAX_DIMS)
    if not top_rows:
        return 0, np.zeros(0)
    n, n_dims = top_rows[0].n, top_rows[0].n_dims
    if n_dims > MAX_DIMS:
        raise ValueError(f"The vectors have {n_dims} entries, more than {MAX_DIMS}")
    return n, np.array([row.total for row in top_rows[:n_dims]]) / n


def _iter_valid_vectors(
    batches: Batches, n_dims: int | None = None
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (rows, matrix) of valid vectors, grouped by dimension and limited to ``n_dims`` if set."""
    for batch, lengths in _split_batches(batches):
        for length in np.unique(lengths[lengths > 0]).tolist():
            if n_dims in (None, length):
                rows = batch.filter(lengths == length)
                values = rows["vector"].flatten().cast(pa.float64(), safe=False)
                block = values.fill_null(math.nan).to_numpy().reshape(-1, length)
                if (is_finite := np.isfinite(block).all(axis=1)).any():
                    yield rows.filter(is_finite), block[is_finite]


def _split_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batch slices of about ``BLOCK_ENTRIES`` elements, along with their vector lengths."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
        for start, stop in split_ranges_by_size(lengths, BLOCK_ENTRIES):
            yield batch[start:stop], lengths[start:stop]
