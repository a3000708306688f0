"""Locality-sensitive hashing of unit vectors into roughly balanced cells in independent *bands*.

Each band assigns a vector to the nearest of a set of random directions (Andoni et al., "Practical
and optimal LSH for angular distance", 2015). Real embeddings share a mean and a few dominant
principal components, which would hash nearly all of them to one cell. The vectors are therefore
whitened first: the mean is subtracted and the dominant components are scaled to average variance.

Whitening increases the angle between similar vectors, especially near the mean, so its strength is
tuned on a sample. For each candidate strength, the sample gives the number of bands needed for the
target recall and the false positive collision rate. The cheapest candidate is selected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from placemill.llm.binary_codes import normalize_rows

# Beyond this many bands, it is cheaper to reach the target recall with larger cells.
MAX_BANDS = 256

# A cell ID concatenates independent hashes of at most this many bits each.
_BITS_PER_CHOICE = 10
_N_PROBES = 4096
_STRENGTHS = (0, 0.5, 0.75, 0.9, 1)

# Quantiles that stratify the sample by distance from the mean. Each stratum uses its worst case.
_STRATA = np.array([0, 0.01, 0.05, 0.2, 0.5])

# A component is dominant if its variance exceeds this multiple of the mean variance.
_STRONG = 2

# Smaller samples are not representative of the vectors of a given dimension.
_MIN_SAMPLE = 64


@dataclass(frozen=True)
class Cells:
    """LSH with 2^``bits`` cells per band. ``strong`` components are scaled by 1 - ``damping``."""

    centre: np.ndarray
    strong: np.ndarray
    damping: np.ndarray
    seed: int
    bits: int = 0
    n_bands: int = 1

    @classmethod
    def undivided(cls, n_dims: int, seed: int) -> "Cells":
        """Create a model that assigns all vectors of this dimension to a single cell."""
        return cls(np.zeros(n_dims), np.zeros((0, n_dims)), np.zeros(0), seed)

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_cells: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "Cells":
        """Fit a model to a ``sample`` of unit vectors, with at least ``n_cells`` if possible."""
        single_cell = cls.undivided(sample.shape[1], seed)
        if len(sample) < _MIN_SAMPLE:
            sample, models = np.eye(1, sample.shape[1]), [single_cell]
        else:
            centre = sample.mean(axis=0)
            _, singular_values, components = np.linalg.svd(
                sample - centre, full_matrices=False
            )
            rms = math.sqrt((singular_values**2).sum() / len(centre))
            is_dominant = singular_values**2 > _STRONG * rms**2
            dominant = components[is_dominant]
            damping = 1 - rms / singular_values[is_dominant]
            models = [
                cls(strength * centre, dominant, strength * damping, seed)
                for strength in _STRENGTHS
            ]
        is_dissimilar = (
            sample.astype(np.float32) @ sample.astype(np.float32).T < threshold
        )

        def estimate_cost(cells: "Cells") -> float:
            """Estimate cost, assuming a bucket entry costs as much as scanning a balanced bucket."""
            cell_ids = cells._in_band(cells._evened(sample), 0)
            is_false_positive = (cell_ids[:, None] == cell_ids) & is_dissimilar
            return cells.n_bands * (1 + n_cells * is_false_positive.mean())

        for bits in range((n_cells - 1).bit_length(), 0, -1):
            sized = (replace(cells, bits=bits) for cells in models)
            banded = (cells._banded(sample, threshold, recall) for cells in sized)
            if candidates := list(filter(None, banded)):
                return min(candidates, key=estimate_cost)
        return single_cell

    @property
    def number_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each unit vector in each band."""
        whitened = self._evened(unit_vectors)
        return np.column_stack(
            [self._in_band(whitened, band) for band in range(self.n_bands)]
        )

    def _banded(
        self, sample: np.ndarray, threshold: float, recall: float
    ) -> "Cells | None":
        """Return a copy with the fewest bands that reach ``recall`` at ``threshold``, or None."""
        distances = np.quantile(np.linalg.norm(self._evened(sample), axis=1), _STRATA)
        cosines = 1 - (1 - threshold) / np.maximum(distances**2, (1 - threshold) / 2)
        band_miss_probs = 1 - np.array(
            [self._chance_to_meet(cosine) for cosine in cosines]
        )
        miss_rates = band_miss_probs ** np.arange(1, MAX_BANDS + 1)[:, None] @ np.diff(
            _STRATA, append=1
        )
        meets_recall = miss_rates <= 1 - recall
        return (
            replace(self, n_bands=int(meets_recall.argmax()) + 1)
            if meets_recall.any()
            else None
        )

    def _chance_to_meet(self, cosine: float) -> float:
        """Simulate the per-band collision probability at ``cosine``, which has no closed form."""
        rng = np.random.default_rng(self.seed)
        probes, noise = normalize_rows(
            rng.standard_normal((2, _N_PROBES, len(self.centre)), "f4")
        )
        orthogonal = normalize_rows(
            noise - (noise * probes).sum(axis=1, keepdims=True) * probes
        )
        neighbours = (
            float(cosine) * probes + math.sqrt(max(1 - cosine**2, 0)) * orthogonal
        )
        sub_hashes = self._choices(np.vstack([probes, neighbours]), 0)
        return math.prod(
            np.equal(*np.split(hashes, 2)).mean() for _, hashes in sub_hashes
        )

    def _evened(self, unit_vectors: np.ndarray) -> np.ndarray:
        centred = unit_vectors - self.centre
        return (
            centred - (centred @ self.strong.T * self.damping) @ self.strong
        ).astype(np.float32)

    def _in_band(self, whitened: np.ndarray, band: int) -> np.ndarray:
        cell_ids = np.zeros(len(whitened), np.int64)
        for bits, hashes in self._choices(whitened, band):
            cell_ids = cell_ids << bits | hashes
        return cell_ids.astype(self.number_type)

    def _choices(
        self, whitened: np.ndarray, band: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each independent hash's bit width and values (each vector's nearest signed axis)."""
        rng = np.random.default_rng([self.seed, len(self.centre), band])
        n_hashes = -(-self.bits // _BITS_PER_CHOICE)
        for hash_index in range(n_hashes):
            bits = (self.bits + hash_index) // n_hashes
            axes = rng.standard_normal((2 ** (bits - 1), len(self.centre)), "f4")
            projections = whitened @ normalize_rows(axes).T
            nearest = np.abs(projections).argmax(axis=1)
            yield bits, nearest << 1 | (
                projections[np.arange(len(projections)), nearest] > 0
            )
