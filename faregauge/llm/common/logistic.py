"""Logistic regression on a bounded sample, with support for soft targets between 0 and 1."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix with ``width`` columns, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, dense: np.ndarray) -> "SparseMatrix":
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns], dense.shape[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    offset: float,
    l2_penalty: float,
    sample_weights: np.ndarray | int = 1,
) -> np.ndarray:
    """Fit weights that predict ``targets`` as ``sigmoid(offset + features @ weights)``.

    Each row counts as ``sample_weights`` examples. The L2 regularization term is
    ``l2_penalty * (weights @ weights) / 2``.
    """
    active_columns, columns = np.unique(features.columns, return_inverse=True)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        terms = features.values * weights[columns]
        log_odds = offset + np.bincount(features.rows, terms, len(targets))
        log_loss = np.sum(
            sample_weights * (np.logaddexp(0, log_odds) - targets * log_odds)
        )
        errors = sample_weights * (sigmoid(log_odds) - targets)
        grad = np.bincount(
            columns, features.values * errors[features.rows], len(active_columns)
        )
        return (
            log_loss + l2_penalty * (weights @ weights) / 2,
            grad + l2_penalty * weights,
        )

    fitted_weights = np.zeros(features.width)
    fitted_weights[active_columns] = _minimize(
        loss_and_gradient, np.zeros(len(active_columns))
    )
    return fitted_weights


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(point)
    for _ in range(_MAX_ITERATIONS):
        step = -_newton_direction(grad, history)
        if -(grad @ step) <= _CONVERGENCE_TOLERANCE * loss:
            break
        while (trial := objective(point + step))[0] > loss + (grad @ step) / 1000:
            step /= 2
        history.append((step, trial[1] - grad))
        point, (loss, grad) = point + step, trial
    return point


def _newton_direction(grad: np.ndarray, history: deque) -> np.ndarray:
    direction, alphas = grad.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
