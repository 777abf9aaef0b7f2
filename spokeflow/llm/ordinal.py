"""Cumulative-link ordinal regression on sparse rows: P(level > k) = sigmoid(weights . x - thresholds[k]).

The model follows McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from spokeflow.llm.texts import bounds_to_parent_indices

_REWEIGHTING_ROUNDS = 2
_ITERATIONS = 50
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7
# Additive smoothing: pseudocount per feature, distributed in proportion to the level frequencies.
_PRIOR_ROWS = 2


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix. Row `i` is the slice `bounds[i]:bounds[i + 1]` of `columns` and `values`. Rows must be non-empty."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            self.values * weights.take(self.columns), self.bounds[:-1]
        )

    def weighted_sum(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.bounds)),
            num_features,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def log_count_ratios(
    rows: SparseRows, levels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's maximum absolute log ratio between its frequency in any level and in the top level.

    The scaling follows Wang and Manning, "Baselines and Bigrams" (2012). Column indices must be unique within a row.
    """
    level_counts = np.bincount(levels)
    flat_indices = (
        levels[bounds_to_parent_indices(rows.bounds)] * num_features + rows.columns
    )
    feature_counts = np.bincount(
        flat_indices, minlength=len(level_counts) * num_features
    ).reshape(len(level_counts), num_features)
    frequencies = feature_counts / level_counts[:, None] + _PRIOR_ROWS / len(levels)
    return np.abs(np.log(frequencies[:-1] / frequencies[-1])).max(axis=0)


def fit_cumulative_link(
    rows: SparseRows,
    levels: np.ndarray,
    num_features: int,
    penalty: float,
    relevance: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return its weights and ascending thresholds. Every level 0, 1, ... must occur in `levels`.

    The ridge penalty is iteratively reweighted by the current weights to approximate the lasso: informative features
    keep their weight, while noisy ones shrink towards zero. Each feature's penalty is divided by its `relevance`,
    so a rare but predictive feature can get a large weight from few examples.
    """
    active_features, columns = np.unique(rows.columns, return_inverse=True)
    relevance = (
        np.ones(len(active_features))
        if relevance is None
        else relevance[active_features] + _TOLERANCE
    )
    scales = relevance
    weights = np.zeros(len(active_features))
    # Parameterize the thresholds as the first value followed by log increments, which keeps them ordered.
    steps = np.zeros(levels.max())
    for _ in range(_REWEIGHTING_ROUNDS + 1):
        scaled_rows = SparseRows(columns, rows.values * scales[columns], rows.bounds)
        solution = _minimize_lbfgs(
            lambda point: _loss_and_gradient(point, scaled_rows, levels, penalty),
            np.append(weights / scales, steps),
        )
        weights = solution[: len(active_features)] * scales
        steps = solution[len(active_features) :]
        scales = np.sqrt(np.abs(weights) * relevance) + _TOLERANCE
    return np.bincount(active_features, weights, num_features), _steps_to_thresholds(
        steps
    )


def _steps_to_thresholds(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(steps[:1], np.exp(steps[1:])))


def _loss_and_gradient(
    point: np.ndarray, rows: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized negative log-likelihood and its gradient."""
    weights, steps = np.split(point, [len(point) - levels.max()])
    cutpoints = np.concatenate([[-np.inf], _steps_to_thresholds(steps), [np.inf]])
    scores = rows.dot(weights)
    lower = cutpoints[levels] - scores
    upper = cutpoints[levels + 1] - scores
    # Factorize sigmoid(upper) - sigmoid(lower) to avoid catastrophic cancellation.
    gap_factor = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))
    grad_upper = 1 - 1 / gap_factor - sigmoid(-upper)
    grad_lower = sigmoid(lower) + 1 / gap_factor - 1
    grad_cutpoints = np.bincount(levels + 1, grad_upper, len(cutpoints)) + np.bincount(
        levels, grad_lower, len(cutpoints)
    )
    grad_steps = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
        1, np.exp(steps[1:])
    )
    grad_weights = penalty * weights - rows.weighted_sum(
        grad_upper + grad_lower, len(weights)
    )
    return loss + penalty * _dot_product(weights, weights) / 2, np.append(
        grad_weights, grad_steps
    )


@np.errstate(divide="ignore", over="ignore", invalid="ignore")
def _minimize_lbfgs(
    function: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize `function` with L-BFGS. The backtracking line search also shrinks steps that give a non-finite loss."""
    loss, gradient = function(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        new_loss, new_gradient = function(point + step)
        while (
            not new_loss <= loss + 1e-4 * _dot_product(gradient, step)
            and np.abs(step).max() > _TOLERANCE
        ):
            step /= 2
            new_loss, new_gradient = function(point + step)
        if not loss - new_loss > _TOLERANCE * abs(loss):
            break
        if _dot_product(step, new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        point = point + step
        loss = new_loss
        gradient = new_gradient
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.sqrt(_dot_product(gradient, gradient)), 1)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(_dot_product(step, result) / _dot_product(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= _dot_product(step, grad_delta) / _dot_product(grad_delta, grad_delta)
    for step, grad_delta in history:
        result += (
            alphas.pop()
            - _dot_product(grad_delta, result) / _dot_product(step, grad_delta)
        ) * step
    return result


def _dot_product(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without `@`, which would add BLAS thread pool overhead to thousands of small products."""
    return np.sum(left * right)
