"""Binary quantization of unit vectors, with unbiased inner product estimates and confidence bounds.

Each vector is randomly rotated and reduced to its sign bits. Dividing the sign vector by its inner
product with the original (the stored *correction factor*) gives the original plus an orthogonal
error with a random direction (Gao and Long, "RaBitQ", SIGMOD 2024).

The paper compares a code with a full-precision vector. A self-join needs codes on both sides, so
each vector is encoded twice under independent rotations. The first code of one vector and the
second code of another have independent errors, so their inner product is also unbiased.

The code represents the normalized residual from a *centre*, and the residual norm is stored
alongside it. This avoids spending bits on the component that all vectors share.
"""

from typing import NamedTuple

import numpy as np

MIN_CODE_BITS = 256

# Upper bound on the float32 rounding error of an estimate.
_ROUNDING_TOLERANCE = 1e-5


class Codes(NamedTuple):
    """Per vector, two packed codes (``bits``), two correction factors and a norm (``factors``)."""

    bits: np.ndarray
    factors: np.ndarray


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


class BinaryEncoder:
    """Encodes fixed-dimension vectors with two rotations, projecting low-dimensional ones up."""

    def __init__(self, n_dims: int, seed: int, centre: np.ndarray | float = 0.0):
        self.centre = centre
        self.n_dims = n_dims
        self.n_bits = max(MIN_CODE_BITS, -(-n_dims // 8) * 8)
        noise = np.random.default_rng([seed, n_dims]).standard_normal(
            (2, self.n_bits, n_dims)
        )
        q, r = np.linalg.qr(noise)
        signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
        self.rotations = (q * signs[:, None, :]).astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> Codes:
        residuals = unit_vectors - self.centre
        rotated = np.stack(
            [normalize_rows(residuals) @ rotation.T for rotation in self.rotations], 1
        )
        factors = np.abs(rotated).sum(axis=2) / np.sqrt(self.n_bits)
        residual_norms = np.linalg.norm(residuals, axis=1)
        factors = np.column_stack([np.where(factors > 0, factors, 1), residual_norms])
        bits = np.packbits(
            (rotated > 0).reshape(len(unit_vectors), 2 * self.n_bits), axis=1
        )
        return Codes(bits, factors.astype(np.float32))

    def estimates(self, left: Codes, right: Codes) -> np.ndarray:
        """Estimate the pairwise inner products between the left and right vectors."""
        left_norms = left.factors[:, 2:]
        right_norms = right.factors[:, 2:]
        # For unit vectors with residuals r and s, the inner product is 1 - (|r|^2 + |s|^2) / 2 + <r, s>.
        rows = [
            left_norms * self._decode(left, 0),
            -(left_norms**2) / 2,
            np.ones_like(left_norms),
        ]
        columns = [
            right_norms * self._decode(right, 1),
            np.ones_like(right_norms),
            1 - right_norms**2 / 2,
        ]
        return np.hstack(rows) @ np.hstack(columns).T

    def standard_error(self, left_factor, right_factor, cosine: float):
        """Return the estimate's standard error at ``cosine``. It is smaller for closer directions."""
        left = 1 / left_factor**2 - 1
        right = 1 / right_factor**2 - 1
        projection_variance = (left + right) * (1 - cosine**2) / (self.n_bits - 1)
        cross_error_variance = left * right * self.n_dims / (self.n_bits - 1) ** 2
        return np.sqrt(projection_variance + cross_error_variance)

    def may_reach(
        self, left: Codes, right: Codes, threshold: float, z_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index pairs whose upper confidence bound is at least ``threshold``."""
        estimates = self.estimates(left, right)
        threshold = threshold - _ROUNDING_TOLERANCE
        (left_factors, _, left_norms), (_, right_factors, right_norms) = (
            left.factors.T,
            right.factors.T,
        )
        max_error = self.standard_error(
            left_factors.min(initial=1), right_factors.min(initial=1), 0
        )
        max_error *= left_norms.max(initial=0) * right_norms.max(initial=0)
        i, j = np.nonzero(estimates >= threshold - z_score * max_error)
        scale = np.maximum(left_norms[i] * right_norms[j], _ROUNDING_TOLERANCE)
        min_cosine = np.clip(
            (threshold - 1 + (left_norms[i] ** 2 + right_norms[j] ** 2) / 2) / scale,
            0,
            1,
        )
        errors = scale * self.standard_error(
            left_factors[i], right_factors[j], min_cosine
        )
        is_candidate = estimates[i, j] + z_score * errors >= threshold
        return i[is_candidate], j[is_candidate]

    def _decode(self, codes: Codes, code_index: int) -> np.ndarray:
        bits = np.unpackbits(np.split(codes.bits, 2, axis=1)[code_index], axis=1)
        scale = codes.factors[:, code_index, None] * np.float32(np.sqrt(self.n_bits))
        return (2 * bits.astype(np.float32) - 1) @ self.rotations[code_index] / scale
