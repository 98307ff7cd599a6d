"""Matrix factorisation by alternating least squares (Zhou et al., 2008).

The loss per rating is its squared error plus ``penalty`` times the squared L2 norms of its user and
movie factors. Each iteration solves for the user factors with the movies fixed, then the reverse.

``pyspark.ml``'s ALS minimises the same loss, but it only supports 32-bit ids, holds all ratings of
a user or movie in one task, and cannot warm-start from saved factors. This implementation computes
each vector's sufficient statistics by partial aggregation, like any other sum in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.models.factors import DEFAULT_PENALTY, FactorModel
from tallymill.models.kernels import (
    FITTED_OR_MOMENTS_SCHEMA,
    FITTED_SCHEMA,
    MOMENTS_SCHEMA,
    fit_block,
    fit_from_moments,
    fit_users,
    movie_moments_after_fitting_users,
    read_sorted_vectors,
)
from tallymill.models.matrix import RatingMatrix
from tallymill.operators.evaluation import evaluate_scored
from tallymill.operators.joins import join_lookups
from tallymill.operators.ranking import top_k
from tallymill.operators.ratings import filter_valid_ratings
from tallymill.parallelism import map_concurrently
from tallymill.workspace import new_workspace_path, materialise

INIT_NOISE_SCALE = 0.1
TASKS_PER_CORE = 4


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters: factor count, ridge penalty per rating, iteration count and seed."""

    n_factors: int = 20
    penalty: float = DEFAULT_PENALTY
    n_iterations: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_factors < 1 or self.n_iterations < 1 or not self.penalty > 0:
            raise ValueError(
                f"factors, iterations and penalty must be positive: {self}"
            )


def fit_factors(
    ratings: DataFrame,
    settings: FactorSettings = FactorSettings(),
    path: str | None = None,
) -> FactorModel:
    """Fit a model on the valid rows of ``ratings`` and save it, by default to the workspace."""
    with RatingMatrix(ratings) as matrix:
        return fit_matrix(matrix, settings, path)


def fit_matrix(
    matrix: RatingMatrix,
    settings: FactorSettings,
    path: str | None = None,
    start: FactorModel | None = None,
) -> FactorModel:
    """Fit and save a model on a prepared matrix, warm-starting any movies present in ``start``."""
    movies = init_movie_factors(matrix, settings)
    if start is not None:
        pretrained = start.movies.select("entity_id", F.col("factors").alias("learned"))
        movies = movies.join(pretrained, "entity_id", "left").select(
            "entity_id", F.coalesce("learned", "factors").alias("factors")
        )
    model = run_iteration(matrix, movies, settings)
    for _ in range(1, settings.n_iterations):
        model = run_iteration(matrix, model.movies, settings)
    return model.save(path or new_workspace_path(matrix.spark, "factor-model"))


def grid_search(
    train: DataFrame, test: DataFrame, grid: Sequence[FactorSettings]
) -> DataFrame:
    """Fit all settings concurrently on one shared ``train`` matrix and evaluate them on ``test``.

    ``is_best`` marks the lowest MAE. Ties are broken by fewer factors, then by higher penalty.
    """
    if not grid:
        raise ValueError("the grid must hold at least one setting")
    with RatingMatrix(train) as matrix:
        models = map_concurrently(matrix.spark, partial(fit_matrix, matrix), grid)
    metrics = [
        evaluate_scored(model.predict(test)).select(
            F.lit(settings.n_factors).alias("n_factors"),
            F.lit(float(settings.penalty)).alias("penalty"),
            "n_scored",
            "n_false_pos",
            "mae",
        )
        for settings, model in zip(grid, models)
    ]
    order = [F.asc_nulls_last("mae"), F.asc("n_factors"), F.desc("penalty")]
    ranked = top_k(reduce(DataFrame.union, metrics), order, len(grid))
    return ranked.withColumn("is_best", F.col("place") == 1).drop("place")


def fit_new_users(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Fold in users from ``ratings`` who are not in ``model``, without retraining it.

    Each user's factors are fitted to their ratings of movies in the model. The result has the same
    columns as ``model.users``.
    """
    known_users = model.users.select(F.col("entity_id").alias("user_id"))
    known_movies = model.movies.select(F.col("entity_id").alias("movie_id"))
    new_user_ratings = join_lookups(
        filter_valid_ratings(ratings), {"user_id": known_users}, "left_anti"
    )
    train = materialise(
        join_lookups(new_user_ratings, {"movie_id": known_movies}, "left_semi"),
        "new-users",
    )
    settings = FactorSettings(model.n_factors, model.penalty)
    with RatingMatrix(train) as matrix:
        return _refit_in_blocks(matrix, "user_id", model.movies, settings)


def init_movie_factors(matrix: RatingMatrix, settings: FactorSettings) -> DataFrame:
    """Initialise movie factors to a leading 1, to capture each user's mean, then small noise.

    The noise is a hash of the movie id, so the fit does not depend on how rows are partitioned.
    """
    factors = F.transform(
        F.sequence(F.lit(1), F.lit(settings.n_factors)),
        lambda position: F.when(position == 1, 1.0).otherwise(
            F.xxhash64("movie_id", position, F.lit(settings.seed))
            * (INIT_NOISE_SCALE / 2**63)
        ),
    )
    return matrix.movie_ids.select(
        F.col("movie_id").alias("entity_id"), factors.alias("factors")
    )


def run_iteration(
    matrix: RatingMatrix, movies: DataFrame, settings: FactorSettings
) -> FactorModel:
    """Run one ALS iteration from ``movies``. Save the returned model before closing ``matrix``."""
    moment_bytes = 8 * (settings.n_factors + 2) * (settings.n_factors + 3) // 2
    if matrix.movies_fit(moment_bytes):
        return _iterate_with_broadcast(matrix, movies, settings)
    users = _refit_in_blocks(matrix, "user_id", movies, settings)
    movies = _refit_in_blocks(matrix, "movie_id", users, settings)
    return FactorModel(users, movies, settings.n_factors, settings.penalty)


def compute_training_cost(
    matrix: RatingMatrix, movies: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Return one row with the RMSE, mean penalty and mean cost of a ``run_iteration`` model.

    ``movies`` already holds the required statistics, so the ratings are not scanned again.
    """
    n_ratings = F.sum("n_ratings")
    squared_error = F.greatest(
        matrix.square_sum - F.sum("explained_squares"), F.lit(0.0)
    )
    penalty = settings.penalty * F.sum("squared_lengths")
    return movies.agg(
        n_ratings.alias("n_ratings"),
        F.sqrt(squared_error / n_ratings).alias("rmse"),
        (penalty / n_ratings).alias("mean_penalty"),
        ((squared_error + penalty) / n_ratings).alias("mean_cost"),
    )


def _iterate_with_broadcast(
    matrix: RatingMatrix, movies: DataFrame, settings: FactorSettings
) -> FactorModel:
    """Run one iteration in a single pass over the cached users, broadcasting the movie factors.

    Neither ratings nor user factors are shuffled. Each task emits one row of partial sums per
    movie, however many partitions it reads, so shuffle size does not grow with the rating count.
    The returned user factors are lazy and only evaluated if they are read.
    """
    penalty = settings.penalty
    movie_table = movies.select("entity_id", "factors").toArrow()
    broadcast_movies = matrix.broadcast(
        read_sorted_vectors(
            movie_table["entity_id"], movie_table["factors"], settings.n_factors
        )
    )
    users = matrix.bundles().mapInArrow(
        lambda batches: fit_users(batches, broadcast_movies.value, penalty),
        FITTED_SCHEMA,
    )
    coalesced = matrix.bundles().coalesce(TASKS_PER_CORE * matrix.parallelism)
    moments = coalesced.mapInArrow(
        lambda batches: movie_moments_after_fitting_users(
            batches, broadcast_movies.value, penalty
        ),
        MOMENTS_SCHEMA,
    )
    return FactorModel(
        users, _fit_from_moments(moments, settings), settings.n_factors, penalty
    )


def _refit_in_blocks(
    matrix: RatingMatrix, key: str, fixed_factors: DataFrame, settings: FactorSettings
) -> DataFrame:
    """Refit the user or movie factors block by block when neither side fits in memory.

    Only factor vectors and the partial sums of hot keys are shuffled.
    """
    n_factors = settings.n_factors
    penalty = settings.penalty
    results = matrix.blocks(key, bytes_per_vector=8 * n_factors).with_vectors(
        fixed_factors,
        lambda chunks, vectors: fit_block(chunks, vectors, n_factors, penalty),
        FITTED_OR_MOMENTS_SCHEMA,
    )
    results = materialise(results, "factors")
    hot_key_moments = results.select("entity_id", "moments").dropna()
    fitted = results.filter(F.isnull("moments")).drop("moments")
    return fitted.union(
        materialise(_fit_from_moments(hot_key_moments, settings), "factors")
    )


def _fit_from_moments(moments: DataFrame, settings: FactorSettings) -> DataFrame:
    fit_partition = partial(
        fit_from_moments, n_factors=settings.n_factors, penalty=settings.penalty
    )
    by_entity = moments.repartition("entity_id").sortWithinPartitions("entity_id")
    return by_entity.mapInArrow(fit_partition, FITTED_SCHEMA)
