"""Cumulative-link ordinal regression: P(grade > k) = sigmoid(features . weights - thresholds[k]).

All grades share the same weights and differ only in their increasing thresholds. This is the proportional
odds model from McCullagh, "Regression Models for Ordinal Data" (1980).
"""

from typing import NamedTuple

import numpy as np

_NUM_ITERATIONS = 600
_INITIAL_LEARNING_RATE = 0.3
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.98


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        return SparseRows(self.columns, self.rows, self.values, self.shape[::-1])


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and every grade k except the highest."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, lasso: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by minimizing the negative log-likelihood plus ``lasso * sum(|weights|)``.

    ``grades`` must contain every integer from 0 to its maximum, which must be at least 1. Thresholds are
    parameterized as the first threshold and the log gaps, which keeps them ordered. The optimizer is proximal Adam.
    """
    n_weights = features.shape[1]
    parameters, first_moment, second_moment = np.zeros((3, n_weights + grades.max()))
    weights = parameters[:n_weights]
    threshold_params = parameters[n_weights:]
    for step in range(1, _NUM_ITERATIONS + 1):
        grad = _gradient(features, grades, weights, threshold_params)
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _SCALE_MEMORY) * (grad**2 - second_moment)
        step_size = (
            _INITIAL_LEARNING_RATE
            * (1 - step / _NUM_ITERATIONS)
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + lasso + 1e-9)
        )
        parameters -= step_size * first_moment / (1 - _MOMENTUM**step)
        weights -= np.clip(
            weights, -lasso * step_size[:n_weights], lasso * step_size[:n_weights]
        )
    return weights, _thresholds(threshold_params)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])


def _gradient(
    features: SparseRows,
    grades: np.ndarray,
    weights: np.ndarray,
    threshold_params: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood.

    The likelihood of an example with grade y is P(grade >= y) * P(grade <= y) * (1 - exp(-gap)), where gap is
    the distance between the thresholds on either side of y.
    """
    bounds = np.array([-np.inf, *_thresholds(threshold_params), np.inf])
    scores = features.times(weights)
    p_below = _sigmoid(bounds[grades] - scores)
    p_above = _sigmoid(scores - bounds[grades + 1])
    gap_term = np.bincount(grades) / np.expm1(np.minimum(np.diff(bounds), 700))
    threshold_grad = (np.bincount(grades, p_below) + gap_term)[1:] - (
        np.bincount(grades, p_above) + gap_term
    )[:-1]
    threshold_params_grad = np.cumsum(threshold_grad[::-1])[::-1] * [
        1,
        *np.exp(threshold_params[1:]),
    ]
    return np.concatenate(
        [features.transposed().times(p_above - p_below), threshold_params_grad]
    )
