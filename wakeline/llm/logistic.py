"""Logistic regression on a sparse matrix of bounded size."""

from __future__ import annotations

from collections import deque
from typing import NamedTuple

import numpy as np

from wakeline.llm.arrays import list_sums

# The intercept is fitted as the weight of a constant feature with this value, so regularization barely affects it.
_INTERCEPT_SCALING = 10.0
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix, stored as per-row non-zero counts, column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return list_sums(self.values * weights[self.columns], self.lengths)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseRows, labels: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise L2-regularized log loss with L-BFGS and return the ``n_features`` weights and the intercept."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features.times(weights) + _INTERCEPT_SCALING * weights[-1]
        errors = sigmoid(logits) - labels
        gradient = np.bincount(
            features.columns,
            features.values * np.repeat(errors, features.lengths),
            n_features,
        )
        loss = (
            np.logaddexp(0, logits).sum()
            - labels @ logits
            + penalty / 2 * weights @ weights
        )
        return (
            loss,
            np.append(gradient, _INTERCEPT_SCALING * errors.sum()) + penalty * weights,
        )

    weights, history = np.zeros(n_features + 1), deque(maxlen=10)
    loss, gradient = loss_and_gradient(weights)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(gradient, history)
        next_loss, next_gradient = loss_and_gradient(weights + step)
        while next_loss > loss + 1e-4 * gradient @ step:
            step /= 2
            next_loss, next_gradient = loss_and_gradient(weights + step)
        weights += step
        if loss - next_loss <= _TOLERANCE * loss:
            break
        history.append((step, next_gradient - gradient))
        loss, gradient = next_loss, next_gradient
    return weights[:-1], float(_INTERCEPT_SCALING * weights[-1])


def _newton_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian estimated from ``history``, using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += step * (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
