"""Logistic regression on a bounded set of sparse feature patterns, weighted by their counts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallymill.models.optimise import minimise, sigmoid

MAX_STEPS = 300
TOLERANCE_PER_EXAMPLE = 1e-10
# A small L2 penalty keeps the intercept finite when all examples belong to one class.
INTERCEPT_PENALTY = 0.01


def fit_logistic(
    patterns: Sequence[np.ndarray],
    counts: Sequence[float],
    positives: Sequence[float],
    scales: np.ndarray,
    penalty: float,
    prior: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, float]:
    """Fit the model and return the feature weights (log odds per occurrence) and the intercept.

    Each pattern lists its active feature indices, once per occurrence. It represents ``counts``
    examples, of which ``positives`` (possibly fractional) are positive. ``scales`` gives each
    feature's value when active, and the L2 ``penalty`` shrinks the weights towards ``prior``.
    """
    rows = np.repeat(np.arange(len(patterns)), [len(pattern) for pattern in patterns])
    features = np.concatenate([np.empty(0, np.int64), *patterns])
    n = np.asarray(counts, float)
    n_positive = np.asarray(positives, float)
    penalties = np.append(np.full(len(scales), penalty), INTERCEPT_PENALTY)

    def cost_and_gradient(params_batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        [params] = params_batch
        weights = prior + scales * params[:-1]
        margins = np.bincount(rows, weights[features], len(patterns)) + params[-1]
        errors = n * sigmoid(margins) - n_positive
        gradient = np.append(
            scales * np.bincount(features, errors[rows], len(scales)), errors.sum()
        )
        cost = (
            n @ np.logaddexp(0, margins)
            - n_positive @ margins
            + penalties @ params**2 / 2
        )
        return np.array([cost]), np.array([gradient + penalties * params])

    tolerance = TOLERANCE_PER_EXAMPLE * n.sum()
    [solution] = minimise(
        cost_and_gradient, np.zeros((1, len(penalties))), MAX_STEPS, tolerance
    )
    return prior + scales * solution[:-1], float(solution[-1])
