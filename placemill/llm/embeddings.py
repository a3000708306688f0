"""Find near-duplicate vectors by cosine similarity: filter with binary codes, then verify exactly.

1. Compute and store each vector's binary codes, and deduplicate identical vectors.
2. Shuffle the codes, not the vectors, into buckets: one per band, keyed by the vector's cell.
3. Within each tile of a bucket, use the confidence bound on the estimated similarity to select
   candidate pairs. A pair is considered only in the first band where it shares a cell.
4. Verify the candidates on their full vectors in double precision. Each tile emits link counts and
   a spanning forest instead of every pair.

A very large cluster of near-duplicates would still take quadratic work. By the triangle inequality,
vectors within half the threshold angle of a centroid are all linked to each other. Links within
such a *clique* are derived from its size, and its members are compared only with non-members.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    min_by,
    size,
    struct,
    zeroifnull,
)

from placemill.llm.arrays import (
    strings_to_buffers,
    combine_hashes,
    build_list_array,
    parent_indices,
    buffers_to_strings,
)
from placemill.llm.binary_codes import BinaryEncoder, Codes, normalize_rows
from placemill.llm.cells import Cells
from placemill.llm.corpus import bounded_sample, deduplicate_by_id, stored
from placemill.llm.tiles import BOTH, LEFT, RIGHT, replicate_to_tiles
from placemill.operators.components import (
    local_component_labels,
    connected_components_by_min_node,
)
from placemill.operators.joins import lookup

THRESHOLD = 0.9
RECALL = 0.99
BUCKET_ROWS = 1024

# Sample size for fitting the cells and clique centroids. Every vector is still indexed.
SAMPLE_ROWS = 4096
_MIN_SAMPLED_CLIQUE = 8

# A true link falls outside a bound of this many standard errors about once in 30,000 times.
_N_STANDARD_ERRORS = 4.0
_MAX_BATCH_ELEMENTS = 2**20

_ENCODED_SCHEMA = "vec_id long, digest binary, label long, n_dims long, bits binary, factors binary, cells binary"

Batches = Iterator[pa.RecordBatch]


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    bucket_rows: int = BUCKET_ROWS,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each vector.

    Two vectors are linked only if their cosine similarity is at least ``threshold``. ``recall`` is
    the fraction of pairs found exactly at the threshold; more similar pairs have higher recall.
    Each connected component is identified by its smallest id, and that vector is kept.

    Vectors that are null, empty or zero, or contain a null, infinite or NaN element, are never
    linked. Neither are vectors of different dimensions. Ids are handled as in
    ``corpus.deduplicate_by_id``. Empty input yields empty output, and other columns are ignored
    regardless of their names.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must be between 0 and 1")
    df = vectors.select(vectors[id_col].cast("long"), vector_col).toDF(
        "vec_id", "vector"
    )
    df = deduplicate_by_id(df, "vec_id", "vector")
    n_rows = df.count()
    sample = bounded_sample(df, "vec_id", n_rows, SAMPLE_ROWS).toArrow()["vector"]
    dim_counts = df.groupBy(size("vector").alias("n_dims")).count()
    common_dims = dim_counts.filter(
        (col("n_dims") > 0) & (col("count") > bucket_rows)
    ).collect()
    n_cells = {n_dims: -(-count // bucket_rows) for n_dims, count in common_dims}
    index = _Index.fit(sample.combine_chunks(), n_cells, threshold, recall, seed)

    encoded = stored(df.mapInArrow(index.encode, _ENCODED_SCHEMA), "vector-codes")
    payload = min_by(struct(*encoded.drop("vec_id", "digest").columns), "vec_id").alias(
        "facts"
    )
    distinct = encoded.filter("digest IS NOT NULL").groupBy("digest")
    distinct = distinct.agg(
        F.min("vec_id").alias("member"), F.count("*").alias("copies"), payload
    )
    distinct = stored(
        distinct.select("digest", "member", "copies", "facts.*"), "distinct-vectors"
    )

    links = stored(_tile_links(distinct, df, index, 2 * bucket_rows), "vector-links")
    links = links.union(_clique_links(distinct))
    edges = links.filter("member != hub").selectExpr("member AS a", "hub AS b")
    summary = (
        distinct.select("digest", "member", "copies")
        .join(
            links.groupBy("member").agg(F.sum("n_links").alias("n_links")),
            "member",
            "left",
        )
        .join(
            connected_components_by_min_node(edges).toDF("member", "component"),
            "member",
            "left",
        )
    )
    component = coalesce("component", "member", "vec_id")
    return lookup(
        encoded.select("vec_id", "digest"), summary, "digest", salt_by="vec_id"
    ).select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _tile_links(
    distinct: DataFrame, vectors: DataFrame, index: "_Index", tile_rows: int
) -> DataFrame:
    """Return ``n_links`` and the local component root (``hub``) per tile and linked ``member``."""
    codes = distinct.drop("digest")
    postings = codes.mapInArrow(
        index.postings, f"{codes.schema.toDDL()}, band int, bucket long"
    )
    candidates = replicate_to_tiles(postings, tile_rows).groupBy("bucket", "tile")
    candidates = candidates.applyInArrow(
        lambda tile: index.screen(tile),
        "bucket long, tile long, member long, copies long, partners array<long>",
    )
    with_vectors = candidates.join(
        vectors.withColumnRenamed("vec_id", "member"), "member"
    )
    return with_vectors.groupBy("bucket", "tile").applyInArrow(
        lambda tile: index.confirm(tile), "member long, n_links long, hub long"
    )


def _clique_links(distinct: DataFrame) -> DataFrame:
    members = distinct.filter("label IS NOT NULL")
    cliques = members.groupBy("label").agg(
        F.sum("copies").alias("total"), F.min("member").alias("hub")
    )
    # Safe to broadcast: there are at most SAMPLE_ROWS / _MIN_SAMPLED_CLIQUE cliques.
    joined = members.join(broadcast(cliques), "label")
    return joined.selectExpr("member", "total - copies AS n_links", "hub")


@dataclass
class _Index:
    """Index state sent to tasks. ``cells`` and the clique ``centres`` are keyed by dimension."""

    threshold: float
    seed: int
    cells: dict[int, Cells]
    centres: dict[int, np.ndarray]
    coders: dict[int, BinaryEncoder] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        sample: pa.Array,
        n_cells: dict[int, int],
        threshold: float,
        recall: float,
        seed: int,
    ) -> "_Index":
        """Fit the cells and clique centroids on a sample.

        ``n_cells`` gives the cell count for each dimension with too many vectors for one bucket.
        """
        samples = {
            matrix.shape[1]: normalize_rows(matrix)
            for _, matrix in _iter_valid_vectors(sample)
        }
        cells = {
            n_dims: Cells.fit(
                samples.get(n_dims, np.eye(0, n_dims)), count, threshold, recall, seed
            )
            for n_dims, count in n_cells.items()
        }
        centroids = {
            n_dims: _find_dense_centroids(matrix, threshold)
            for n_dims, matrix in samples.items()
        }
        return cls(threshold, seed, cells, centroids)

    def encode(self, batches: Batches) -> Batches:
        clique_threshold = math.cos(math.acos(self.threshold) / 2) + 1e-9
        for batch in batches:
            is_valid = np.zeros(batch.num_rows, bool)
            for indices, matrix in _iter_valid_vectors(batch["vector"]):
                is_valid[indices], normalized, n_dims = (
                    True,
                    normalize_rows(matrix),
                    matrix.shape[1],
                )
                codes = self._coder(n_dims).encode(normalized)
                similarity = (
                    normalized @ self.centres.get(n_dims, np.zeros((1, n_dims))).T
                )
                is_unassigned = similarity.max(axis=1) < clique_threshold
                yield _build_encoded_batch(
                    batch["vec_id"].take(indices),
                    [xxhash.xxh3_128_digest(vector) for vector in matrix],
                    pa.array(
                        similarity.argmax(axis=1) + n_dims * SAMPLE_ROWS,
                        mask=is_unassigned,
                    ),
                    np.full(len(indices), n_dims),
                    _rows_to_binary(codes.bits),
                    _rows_to_binary(codes.factors),
                    _rows_to_binary(self._cells(n_dims).of(normalized)),
                )
            invalid_ids = batch["vec_id"].filter(~is_valid)
            yield _build_encoded_batch(invalid_ids, *[[None] * len(invalid_ids)] * 6)

    def postings(self, batches: Batches) -> Batches:
        for batch in batches:
            for n_dims in pc.unique(batch["n_dims"]).to_pylist():
                group = batch.filter(pc.equal(batch["n_dims"], n_dims))
                cells = self._cell_numbers(group, n_dims)
                col_idx = group.schema.get_field_index("cells")
                for band, cell_ids in enumerate(cells.T):
                    # A tile needs only the earlier bands' cells, to skip pairs already compared.
                    banded = group.set_column(
                        col_idx, "cells", _rows_to_binary(cells[:, :band])
                    )
                    banded = banded.append_column(
                        "band", np.full(len(cells), band, np.int32)
                    )
                    band_key = np.uint64(n_dims << 32 | band)
                    buckets = combine_hashes(cell_ids.astype(np.uint64), band_key)
                    yield banded.append_column("bucket", buckets.view(np.int64))

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the members of candidate pairs, each with the ``partners`` to verify against."""
        n_dims = tile["n_dims"][0].as_py()
        band = tile["band"][0].as_py()
        members = tile["member"].to_numpy()
        sides = tile["side"].to_numpy()
        left = np.flatnonzero(sides != RIGHT)
        right = np.flatnonzero(sides != LEFT)
        codes = _unpack_codes(tile)
        codes_a, codes_b = (
            Codes(codes.bits[idx], codes.factors[idx]) for idx in (left, right)
        )
        a, b = self._coder(n_dims).may_reach(
            codes_a, codes_b, self.threshold, _N_STANDARD_ERRORS
        )
        a, b = left[a], right[b]
        cliques = tile["label"].fill_null(-1).to_numpy()
        is_new = (sides[a] != BOTH) | (members[a] < members[b])
        is_new &= (cliques[a] != cliques[b]) | (cliques[a] < 0)
        for prior_cell_ids in self._cell_numbers(tile, n_dims).T:
            is_new &= prior_cell_ids[a] != prior_cell_ids[b]
        a, b = a[is_new], b[is_new]
        partners = build_list_array(members[b], np.bincount(a, minlength=len(members)))
        projected = tile.select(["bucket", "tile", "member", "copies"])
        return projected.append_column("partners", partners).take(np.union1d(a, b))

    def confirm(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("member")
        members = tile["member"].to_numpy()
        copies = tile["copies"].to_numpy()
        ((_, matrix),) = _iter_valid_vectors(tile["vector"].combine_chunks())
        norms = np.linalg.norm(matrix, axis=1)
        a = parent_indices(pc.list_value_length(tile["partners"]).to_numpy())
        pairs = np.column_stack(
            [a, members.searchsorted(pc.list_flatten(tile["partners"]))]
        )

        def verify_pairs(chunk: np.ndarray) -> np.ndarray:
            dot_products = np.einsum(
                "ij,ij->i", matrix[chunk[:, 0]], matrix[chunk[:, 1]]
            )
            return chunk[dot_products / norms[chunk].prod(axis=1) >= self.threshold]

        n_chunks = len(pairs) * matrix.shape[1] // _MAX_BATCH_ELEMENTS + 1
        links = np.concatenate(
            [verify_pairs(chunk) for chunk in np.array_split(pairs, n_chunks)]
        )
        n_links = np.zeros(len(members), np.int64)
        np.add.at(n_links, links.ravel(), copies[links[:, ::-1]].ravel())
        roots = members[local_component_labels(len(members), links)]
        return pa.table({"member": members, "n_links": n_links, "hub": roots}).filter(
            n_links > 0
        )

    def _coder(self, n_dims: int) -> BinaryEncoder:
        if n_dims not in self.coders:
            self.coders[n_dims] = BinaryEncoder(
                n_dims, self.seed, self._cells(n_dims).centre
            )
        return self.coders[n_dims]

    def _cells(self, n_dims: int) -> Cells:
        return self.cells.get(n_dims) or Cells.undivided(n_dims, self.seed)

    def _cell_numbers(
        self, batch: pa.Table | pa.RecordBatch, n_dims: int
    ) -> np.ndarray:
        cell_ids = strings_to_buffers(batch["cells"])[0].view(
            self._cells(n_dims).number_type
        )
        return cell_ids.reshape(batch.num_rows, -1)


def _iter_valid_vectors(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and float64 matrix of the finite, nonzero vectors of each dimension.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps squared
    norms from overflowing or underflowing.
    """
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    for n_dims in np.unique(lengths[lengths > 0]).tolist():
        indices = np.flatnonzero(lengths == n_dims)
        values = vectors.take(indices).flatten().cast(pa.float64()).fill_null(math.nan)
        matrix = values.to_numpy().reshape(-1, n_dims)
        max_abs = np.abs(matrix).max(axis=1)
        if (is_valid := np.isfinite(max_abs) & (max_abs > 0)).any():
            exponents = np.frexp(max_abs[is_valid])[1]
            yield indices[is_valid], np.ldexp(matrix[is_valid], -exponents[:, None])


def _find_dense_centroids(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return a zero row followed by the unit centroids of the sample's dense neighbourhoods."""
    adjacency = (
        unit_vectors.astype(np.float32) @ unit_vectors.astype(np.float32).T >= threshold
    )
    degrees = adjacency.sum(axis=1)
    centroids = [np.zeros(unit_vectors.shape[1])]
    while degrees.max() >= _MIN_SAMPLED_CLIQUE:
        members = np.flatnonzero(adjacency[degrees.argmax()])
        centroids.append(normalize_rows(unit_vectors[members].sum(axis=0)))
        degrees -= adjacency[:, members].sum(axis=1)
        adjacency[:, members] = False
    return np.array(centroids)


def _build_encoded_batch(*columns) -> pa.RecordBatch:
    types = {"long": pa.int64(), "binary": pa.binary()}
    fields = [
        (name, types[dtype])
        for name, dtype in map(str.split, _ENCODED_SCHEMA.split(", "))
    ]
    return pa.record_batch(list(columns), pa.schema(fields))


def _rows_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    return buffers_to_strings(
        matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * matrix[0].nbytes
    )


def _unpack_codes(batch: pa.Table | pa.RecordBatch) -> Codes:
    bits, factors = (strings_to_buffers(batch[name])[0] for name in ("bits", "factors"))
    return Codes(
        *(part.reshape(batch.num_rows, -1) for part in (bits, factors.view(np.float32)))
    )
