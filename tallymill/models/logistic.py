"""Logistic regression for all regularisation strengths and cross-validation folds at once.

Each example has a ``fold``, a ``label``, a frequency weight (``copies``) and a sparse vector of
feature indices (``places``) and ``values``. All models share each pass over the data: their
coefficients are broadcast together, and each task returns partial gradients for every model.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.models.optimise import minimise, sigmoid
from tallymill.parallelism import MEBIBYTE, estimated_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_FOLD = -1
# With only one class the optimal intercept is infinite. This cap gives the same probabilities.
MAX_INTERCEPT = 40.0
# Variance below this fraction of the mean square is floating-point noise on a constant feature.
EPSILON = 1e-14
TOLERANCE = 1e-13
BYTES_PER_TASK = MEBIBYTE


@dataclass(frozen=True)
class FitResults:
    """``weights[strength, fold, feature]`` and ``intercepts[strength, fold]`` on the input scale.

    ``has_slot[fold, feature]`` is the mask of trainable weights.
    """

    strengths: list[float]
    left_out_folds: list[int]
    has_slot: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def held_out_margin(self, strength: float) -> Column:
        """Return each row's out-of-fold log odds for the given regularisation strength."""
        strength_idx = self.strengths.index(strength)
        held_out_folds = self.left_out_folds
        weights = self.weights[strength_idx]
        intercepts = self.intercepts[strength_idx]

        @F.arrow_udf("double")
        def margin(folds: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
            model_idx = np.searchsorted(held_out_folds, folds.to_numpy())
            products = weights[model_idx[:, None], _to_matrix(indices)] * _to_matrix(
                values
            )
            return pa.array(intercepts[model_idx] + products.sum(axis=1))

        return margin("fold", "places", "values")


class _ExampleBatch(NamedTuple):
    fold: np.ndarray
    label: np.ndarray
    copies: np.ndarray
    places: np.ndarray
    values: np.ndarray

    def per_place(self, contributions: np.ndarray, n_places: int) -> np.ndarray:
        return np.bincount(self.places.ravel(), contributions.ravel(), n_places)


def fit_model_grid(
    examples: DataFrame,
    strengths: Sequence[float],
    left_out_folds: list[int],
    feature_mask: np.ndarray,
    max_iterations: int,
) -> FitResults:
    """Fit one model per regularisation strength and held-out fold using L-BFGS.

    The cost is the mean log loss plus ``strength / 2`` times the squared L2 norm of the
    standardised coefficients. Constant features and those outside ``feature_mask`` keep a weight
    of 0. ``left_out_folds`` must be in ascending order.
    """
    n_features = feature_mask.shape[1]
    # Every task returns all gradients, so coalesce small inputs into a single partition.
    examples = examples.coalesce(1 + estimated_bytes(examples) // BYTES_PER_TASK)
    moments = _sum_over_batches(
        examples,
        _compute_moments,
        (left_out_folds, n_features),
        (len(feature_mask), -1),
    )
    if not moments.size:
        moments = np.zeros((len(feature_mask), 2 * n_features + 2))
    sums, sum_sq, n_rows, n_positive = np.split(
        moments, [n_features, 2 * n_features, -1], axis=1
    )
    divisor = np.maximum(n_rows, 1)
    means = sums / divisor
    sum_sq_dev = sum_sq - sums * means
    is_trainable = (
        feature_mask
        & (sum_sq_dev > EPSILON * sum_sq)
        & (0 < n_positive)
        & (n_positive < n_rows)
    )
    scales = np.sqrt(
        np.divide(
            n_rows - 1, sum_sq_dev, out=np.zeros_like(sum_sq_dev), where=is_trainable
        )
    )
    penalties = np.array(strengths, float)[:, None, None]
    shape = (len(strengths), len(feature_mask), -1)

    def unscale(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weights = params[..., :-1] * scales
        return weights, params[..., -1] - (weights * means).sum(axis=-1)

    def evaluate_objective(param_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        params = param_matrix.reshape(shape)
        averages = (
            _sum_over_batches(
                examples,
                _compute_gradients_and_losses,
                (left_out_folds, *unscale(params)),
                shape,
            )
            / divisor
        )
        weight_grads, intercept_grads, losses = np.split(
            averages, [n_features, -1], axis=-1
        )
        coefficients = params[..., :-1]
        gradients = np.dstack(
            [
                scales * (weight_grads - means * intercept_grads)
                + penalties * coefficients,
                intercept_grads,
            ]
        )
        costs = losses + penalties / 2 * (coefficients**2).sum(axis=-1, keepdims=True)
        return costs.ravel(), gradients.reshape(param_matrix.shape)

    pseudocount = divisor * np.exp(-MAX_INTERCEPT)
    params = np.zeros((*shape[:2], n_features + 1))
    params[..., -1:] = np.log(
        (n_positive + pseudocount) / (n_rows - n_positive + pseudocount)
    )
    if is_trainable.any():
        initial_params = params.reshape(-1, n_features + 1)
        params = minimise(
            evaluate_objective, initial_params, max_iterations, TOLERANCE
        ).reshape(shape)
    return FitResults(
        list(map(float, strengths)), left_out_folds, feature_mask, *unscale(params)
    )


def _sum_over_batches(
    examples: DataFrame,
    batch_fn: Callable[..., np.ndarray],
    args: tuple[Any, ...],
    shape: tuple,
) -> np.ndarray:
    """Sum ``batch_fn(batch, *args)`` over all batches. Return an empty array for empty input."""
    broadcast_args = examples.sparkSession.sparkContext.broadcast(args)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in filter(len, batches):
            scalars = (batch[name].to_numpy() for name in ("fold", "label", "copies"))
            example_batch = _ExampleBatch(
                *scalars, _to_matrix(batch["places"]), _to_matrix(batch["values"])
            )
            batch_sum = batch_fn(example_batch, *broadcast_args.value).ravel()
            total = batch_sum if total is None else total + batch_sum
        if total is not None:
            yield pa.record_batch(
                [np.arange(len(total)), total], ["position", "amount"]
            )

    partial_sums = examples.mapInArrow(sum_partition, "position long, amount double")
    totals = (
        partial_sums.groupBy("position").agg(F.sum("amount").alias("amount")).toArrow()
    )
    broadcast_args.destroy()
    return totals.sort_by("position")["amount"].to_numpy().reshape(shape)


def _compute_moments(
    part: _ExampleBatch, left_out_folds: list[int], n_places: int
) -> np.ndarray:
    """Return the feature sums, sums of squares, row count and positive count per training split."""
    rows = []
    for fold in left_out_folds:
        sample_weights = part.copies * (part.fold != fold)
        sums = (
            part.per_place(sample_weights[:, None] * part.values**n, n_places)
            for n in (1, 2)
        )
        rows.append(np.r_[*sums, sample_weights.sum(), sample_weights @ part.label])
    return np.array(rows)


def _compute_gradients_and_losses(
    part: _ExampleBatch,
    left_out_folds: list[int],
    weights: np.ndarray,
    intercepts: np.ndarray,
) -> np.ndarray:
    """Return one row per model: the weight gradients, intercept gradient and summed log loss."""
    rows = []
    for model_idx in np.ndindex(intercepts.shape):
        sample_weights = part.copies * (part.fold != left_out_folds[model_idx[1]])
        margins = intercepts[model_idx] + (
            weights[model_idx][part.places] * part.values
        ).sum(axis=1)
        errors = sample_weights * (sigmoid(margins) - part.label)
        loss = sample_weights @ (np.logaddexp(0, margins) - part.label * margins)
        weight_grads = part.per_place(errors[:, None] * part.values, weights.shape[-1])
        rows.append(np.r_[weight_grads, errors.sum(), loss])
    return np.array(rows)


def _to_matrix(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy().reshape(len(arrays), -1)
