"""Cumulative-link ordinal regression (McCullagh 1980) on a sparse matrix of bounded size.

All grades share one weight vector: P(grade >= k) = sigmoid(weights . x - threshold k), and the
thresholds increase with k.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_STEPS = 150
_HISTORY_SIZE = 10


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def weighted_sum(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of exceeding each threshold, for each score."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    chunks: list[SparseMatrix], n_columns: int, labels: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds with a ridge penalty. Labels must start at 0 and have no gaps.

    The matrix is passed as consecutive ``chunks`` of rows, which keeps intermediate arrays small.
    """
    chunk_ends = np.cumsum([chunk.n_rows for chunk in chunks])

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the weights and threshold increments. Gaps are stored as logs to stay positive."""
        increments = np.append(
            params[n_columns], np.exp(params[n_columns + 1 :].clip(-30, 30))
        )
        return params[:n_columns], increments

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, increments = unpack_params(params)
        thresholds = np.array([-np.inf, *increments.cumsum(), np.inf])
        scores = np.concatenate([chunk.times(weights) for chunk in chunks])
        lower_margin = scores - thresholds[labels]
        upper_margin = thresholds[labels + 1] - scores
        # For margins a and b, P(label) = sigmoid(a) * sigmoid(b) * (1 - exp(-a - b)).
        gap_factor = -np.expm1(-np.array([np.inf, *increments[1:], np.inf]))[labels]
        loss = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        grad_lower, grad_upper = (
            1 - 1 / gap_factor - _sigmoid(-margin)
            for margin in (lower_margin, upper_margin)
        )
        grad_thresholds = np.bincount(labels + 1, grad_upper) - np.bincount(
            labels, grad_lower, len(thresholds)
        )
        grad_increments = grad_thresholds[1:-1][::-1].cumsum()[::-1] * np.append(
            1, increments[1:]
        )
        grad_weights = l2_penalty * weights
        for chunk, grad_scores in zip(
            chunks, np.split(grad_lower - grad_upper, chunk_ends)
        ):
            grad_weights += chunk.weighted_sum(grad_scores, n_columns)
        return loss.sum() + l2_penalty * (weights @ weights) / 2, np.append(
            grad_weights, grad_increments
        )

    weights, increments = unpack_params(
        _minimise(loss_and_grad, np.zeros(n_columns + labels.max()))
    )
    return weights, increments.cumsum()


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise the loss using L-BFGS with a backtracking line search."""
    (loss, grad), history = loss_and_grad(params), deque(maxlen=_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = _newton_step(grad, history)
        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * (grad @ step):
            step = step / 2
        if (curvature := step @ (trial[1] - grad)) > 0:
            history.append((step, trial[1] - grad, curvature))
        params, improvement, (loss, grad) = params + step, loss - trial[0], trial
        if improvement <= 1e-6 * loss:
            break
    return params


def _newton_step(grad: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -grad / max(np.linalg.norm(grad), 1)
    step, alphas = -grad, []
    for param_delta, grad_delta, curvature in reversed(history):
        alphas.append(param_delta @ step / curvature)
        step = step - alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    step = step * curvature / (grad_delta @ grad_delta)
    for (param_delta, grad_delta, curvature), alpha in zip(history, reversed(alphas)):
        step = step + (alpha - grad_delta @ step / curvature) * param_delta
    return step
