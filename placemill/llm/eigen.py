"""Compute the leading eigenpairs of a small symmetric matrix.

Follows Golub and Van Loan, "Matrix Computations", chapter 8: Householder reflections reduce the
matrix to tridiagonal form, bisection on Sturm counts finds only the requested eigenvalues, and
inverse iteration finds their eigenvectors.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
_TINY = np.finfo(float).tiny / _EPSILON

# Enough bisections to narrow the full spectral range to well below the matrix's rounding error.
_N_BISECTIONS = 80
_N_ITERATIONS = 4

# Eigenvalues within this gap, relative to the norm, form a cluster. Inverse iteration alone would
# not keep their eigenvectors orthogonal.
_CLUSTER_GAP = 1e-3

# Number of reflections applied to the trailing submatrix in a single matrix product.
_PANEL_SIZE = 32


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive. Repeated eigenvalues get
    orthogonal eigenvectors.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0)
    if not (k and scale):
        return np.zeros(k), np.eye(len(matrix), k)
    diagonal, off_diag, reflectors = tridiagonalize(matrix / scale)
    values = bisect_leading(diagonal, off_diag, k)
    vectors = inverse_iteration(diagonal, off_diag, values)
    for reflector in reversed(reflectors):
        trailing_rows = vectors[-len(reflector) :]
        trailing_rows -= 2 * np.outer(reflector, reflector @ trailing_rows)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(k)])
    return values * scale, vectors * signs


def tridiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the tridiagonal form's diagonal and off-diagonal, and the unit Householder vectors.

    A Householder vector of length m acts on the last m coordinates. Updates to the trailing
    submatrix are deferred within a panel; ``left.T @ right`` is the pending update to subtract.
    """
    work = matrix.astype(float)
    reflectors = []
    steps = range(1, len(matrix) - 1)
    for panel_start in range(0, len(steps), _PANEL_SIZE):
        left, right = np.zeros((2, 2 * _PANEL_SIZE, len(work)))
        for i, k in enumerate(steps[panel_start : panel_start + _PANEL_SIZE]):
            work[k - 1 :, k - 1] -= right[:, k - 1] @ left[:, k - 1 :]
            column = work[k:, k - 1]
            if (column[1:] ** 2).sum() < _TINY:
                continue
            reflector = column.copy()
            alpha = -np.copysign(np.linalg.norm(column), column[0])
            reflector[0] -= alpha
            reflector /= np.linalg.norm(reflector)
            update = work[k:, k:] @ reflector - right[:, k:] @ reflector @ left[:, k:]
            update = 2 * (update - (reflector @ update) * reflector)
            left[i::_PANEL_SIZE, k:] = reflector, update
            right[i::_PANEL_SIZE, k:] = update, reflector
            column[0] = alpha
            reflectors.append(reflector)
        work[k:, k:] -= left[:, k:].T @ right[:, k:]
    return work.diagonal().copy(), work.diagonal(-1).copy(), reflectors


def sturm_counts(
    diagonal: np.ndarray, off_diag: np.ndarray, shifts: np.ndarray
) -> np.ndarray:
    """Count the eigenvalues below each shift by counting the shifted matrix's negative pivots."""
    counts = np.zeros(len(shifts), int)
    pivots = np.ones(len(shifts))
    for entry, off_diag_sq in zip(diagonal, np.append(0, off_diag**2)):
        pivots = entry - shifts - off_diag_sq / pivots
        pivots[np.abs(pivots) < _TINY] = -_TINY
        counts += pivots < 0
    return counts


def bisect_leading(diagonal: np.ndarray, off_diag: np.ndarray, k: int) -> np.ndarray:
    high = np.full(k, 2 * _eigenvalue_bound(diagonal, off_diag))
    low = -high
    n_below = len(diagonal) - 1 - np.arange(k)
    for _ in range(_N_BISECTIONS):
        middle = (low + high) / 2
        is_too_high = sturm_counts(diagonal, off_diag, middle) > n_below
        low = np.where(is_too_high, low, middle)
        high = np.where(is_too_high, middle, high)
    return (low + high) / 2


def inverse_iteration(
    diagonal: np.ndarray, off_diag: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute eigenvectors for descending eigenvalues, reorthogonalizing within each cluster."""
    norm = _eigenvalue_bound(diagonal, off_diag)
    is_cluster_start = np.diff(values, prepend=np.inf) < -_CLUSTER_GAP * norm
    cluster_starts = np.maximum.accumulate(np.arange(len(values)) * is_cluster_start)
    # Perturb the shifts: one exactly on a repeated eigenvalue would let one eigenvector dominate.
    shifts = values + 10 * _EPSILON * norm
    vectors = np.random.default_rng(0).uniform(-1, 1, (len(values), len(diagonal)))
    for i, (shift, cluster_start) in enumerate(zip(shifts, cluster_starts)):
        basis = vectors[cluster_start:i]
        for _ in range(_N_ITERATIONS):
            vector = _solve_tridiagonal(
                diagonal - shift, off_diag, vectors[i], _EPSILON * norm
            )
            for _ in range(2):
                vector -= (basis @ vector) @ basis
            vectors[i] = vector / np.linalg.norm(vector)
    return vectors.T


def _solve_tridiagonal(
    diagonal: np.ndarray, off_diag: np.ndarray, rhs: np.ndarray, min_pivot: float
) -> np.ndarray:
    """Solve a tridiagonal system by Gaussian elimination with partial pivoting.

    Each row is stored as three coefficients starting at the pivot, followed by its right-hand side.
    """
    off_diag = [*off_diag.tolist(), 0.0]
    row, upper = (diagonal[0], off_diag[0], 0.0, rhs[0]), []
    for next_row in [*zip(off_diag, diagonal[1:], off_diag[1:], rhs[1:]), (0.0,) * 4]:
        if abs(next_row[0]) > abs(row[0]):
            row, next_row = next_row, row
        pivot = row[0] if abs(row[0]) >= min_pivot else min_pivot
        upper.append((pivot, *row[1:]))
        first, second, value = (
            next_row[j] - next_row[0] / pivot * row[j] for j in (1, 2, 3)
        )
        row = (first, second, 0.0, value)
    solution = [0.0, 0.0]
    for pivot, first, second, value in reversed(upper):
        solution.append((value - first * solution[-1] - second * solution[-2]) / pivot)
    return np.array(solution[:1:-1])


def _eigenvalue_bound(diagonal: np.ndarray, off_diag: np.ndarray) -> float:
    """Return an upper bound on the magnitude of every eigenvalue."""
    return np.abs(diagonal).max() + 2 * np.abs(off_diag).max(initial=0)
