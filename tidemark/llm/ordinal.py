"""Cumulative-link (proportional odds) regression on sparse features.

One weight vector maps a row to a latent score. Ordered thresholds divide the score into grades:
the probability of a grade above the k-th is the logistic function of score minus threshold k.
See McCullagh, "Regression models for ordinal data", JRSS B 1980.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 2000
LBFGS_HISTORY_SIZE = 20
TOLERANCE = 1e-9

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in COO format: non-zero ``values`` with their ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one weight per row."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


@dataclass(frozen=True)
class CumulativeLink:
    """A fitted model with ascending ``grades`` and a threshold between each adjacent pair."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return the probability of each grade for each row."""
        cumulative_probs = _logistic(
            self.thresholds - features.times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0.0, append=1.0)


def fit_cumulative_link(
    features: SparseMatrix, labels: np.ndarray, ridge: float
) -> CumulativeLink:
    """Maximise the log-likelihood of ``labels`` minus ``ridge / 2`` times the squared weight norm.

    The model covers only the grades in ``labels``. With no labels, it always predicts grade 0.
    """
    grades, ranks, counts = np.unique(labels, return_inverse=True, return_counts=True)
    if len(grades) < 2:
        single_grade = grades if len(grades) else np.zeros(1, np.int64)
        return CumulativeLink(single_grade, np.empty(0), np.zeros(features.shape[1]))

    cumulative_probs = np.cumsum(counts)[:-1] / len(labels)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate([thresholds, np.zeros(features.shape[1])])
    optimum = _minimise(
        lambda params: penalised_loss(params, features, ranks, ridge), initial_params
    )
    return CumulativeLink(grades, *np.split(optimum, [len(thresholds)]))


def penalised_loss(
    params: np.ndarray, features: SparseMatrix, ranks: np.ndarray, ridge: float
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log-likelihood and its gradient.

    ``params`` holds the thresholds followed by the weights. The loss is infinite unless the
    thresholds are strictly increasing.
    """
    thresholds, weights = np.split(params, [len(params) - features.shape[1]])
    if (np.diff(thresholds) <= 0).any():
        return np.inf, np.zeros_like(params)
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    lower = cutpoints[ranks] - scores
    upper = cutpoints[ranks + 1] - scores

    # logistic(upper) - logistic(lower), written as a product to avoid catastrophic cancellation.
    gap = -np.expm1(lower - upper)
    losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap)
    grad_lower = _logistic(lower) + 1 / gap - 1
    grad_upper = 1 - 1 / gap - _logistic(-upper)
    grad_cutpoints = np.bincount(ranks, grad_lower, len(cutpoints)) + np.bincount(
        ranks + 1, grad_upper, len(cutpoints)
    )
    grad_weights = ridge * weights - features.transposed_times(grad_lower + grad_upper)
    return losses.sum() + ridge / 2 * weights @ weights, np.append(
        grad_cutpoints[1:-1], grad_weights
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(MAX_STEPS):
        step = -_inverse_hessian_times(history, gradient)
        if -step @ gradient <= TOLERANCE * (1 + loss):
            return params
        while (trial := objective(params + step))[0] > loss + 1e-4 * step @ gradient:
            step = step / 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    raise ArithmeticError(f"the ordinal regression did not settle in {MAX_STEPS} steps")


def _inverse_hessian_times(
    history: deque[tuple[np.ndarray, np.ndarray]], gradient: np.ndarray
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ gradient / (step @ grad_diff))
        gradient = gradient - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = gradient * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction = direction + step * (
            alphas.pop() - grad_diff @ direction / (step @ grad_diff)
        )
    return direction
