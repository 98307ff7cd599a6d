"""Batched L-BFGS: minimise several convex cost functions, sharing each pass over the data."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CostFunction = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
"""Maps points (one row per problem) to each problem's cost and gradient."""

LBFGS_HISTORY_SIZE = 10
MAX_LINE_SEARCH_STEPS = 30
# Accept a step if it achieves this fraction of the decrease predicted by the gradient.
ARMIJO_CONSTANT = 1e-4


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


def minimise(
    cost_fn: CostFunction, points: np.ndarray, max_iter: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS from each row of ``points``.

    A problem has converged when its next step's predicted cost decrease is within ``tolerance``.
    """
    costs, gradients = cost_fn(points)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iter):
        steps = _quasi_newton_steps(gradients, history)
        steps *= -_rowwise_dot(gradients, steps) > tolerance
        if not steps.any():
            break
        # Secant estimate of the optimal step size, from the slopes at both ends of a trial step.
        slopes = _rowwise_dot(gradients, steps)
        curvatures = _rowwise_dot(cost_fn(points + steps)[1], steps) - slopes
        steps *= _safe_divide(-slopes, curvatures, otherwise=1.0)
        for _ in range(MAX_LINE_SEARCH_STEPS):
            new_costs, new_gradients = cost_fn(points + steps)
            predicted_decrease = -_rowwise_dot(gradients, steps)[:, 0]
            needs_backtrack = (
                costs - new_costs < ARMIJO_CONSTANT * predicted_decrease - tolerance
            )
            if not needs_backtrack.any():
                break
            steps[needs_backtrack] /= 4
        history.append((steps, new_gradients - gradients))
        points = points + steps
        costs = new_costs
        gradients = new_gradients
    return points


def _quasi_newton_steps(gradients: np.ndarray, history: deque) -> np.ndarray:
    steps, alphas = -gradients, []
    for s_k, y_k in reversed(history):
        alphas.append(_safe_divide(_rowwise_dot(s_k, steps), _rowwise_dot(s_k, y_k)))
        steps -= alphas[-1] * y_k
    if history:
        s_k, y_k = history[-1]
        steps *= _safe_divide(
            _rowwise_dot(s_k, y_k), _rowwise_dot(y_k, y_k), otherwise=1.0
        )
    for (s_k, y_k), alpha in zip(history, reversed(alphas)):
        steps += s_k * (
            alpha - _safe_divide(_rowwise_dot(y_k, steps), _rowwise_dot(s_k, y_k))
        )
    return steps


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1, keepdims=True)


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, otherwise: float = 0.0
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full_like(numerator, otherwise),
        where=denominator > 0,
    )
