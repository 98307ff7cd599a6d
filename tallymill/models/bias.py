"""Bias model: each rating is the global mean plus a user bias and a movie bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.models.factors import union_users_and_movies
from tallymill.models.matrix import MOVIE_MEMORY, RatingMatrix
from tallymill.workspace import truncate_lineage

# Size of one movie id and bias entry in a broadcast join's hash table.
BYTES_PER_BIAS = 64


def fit_biases(
    ratings: DataFrame,
    penalty: float = 0.01,
    n_iterations: int = 10,
    movie_memory: int = MOVIE_MEMORY,
) -> DataFrame:
    """Fit user and movie biases by alternating ridge regression.

    Biases start at zero. Each iteration solves for the movie biases with the user biases fixed,
    then the reverse. ``penalty`` is applied per rating. Returns ``side``, ``entity_id``,
    ``n_ratings`` and ``bias``.
    """
    if n_iterations < 1 or penalty < 0:
        raise ValueError(
            "fit for at least one iteration, with a penalty that is not negative"
        )
    with RatingMatrix(ratings, movie_memory) as matrix:
        overall_mean = matrix.rating_sum / max(matrix.n_ratings, 1)
        residual_sum = F.sum(
            F.col("n") * (F.col("rating") - overall_mean - F.col("bias"))
        )
        bias_aggs = [
            F.sum("n").alias("n_ratings"),
            (residual_sum / ((1 + penalty) * F.sum("n"))).alias("bias"),
        ]
        users = None
        for _ in range(n_iterations):
            movies = truncate_lineage(
                _with_user_bias(matrix, users).groupBy("movie_id").agg(*bias_aggs)
            )
            users = _with_movie_bias(matrix, movies).groupBy("user_id").agg(*bias_aggs)
        return truncate_lineage(
            union_users_and_movies(
                users.withColumnRenamed("user_id", "entity_id"),
                movies.withColumnRenamed("movie_id", "entity_id"),
            )
        )


def _with_movie_bias(matrix: RatingMatrix, movies: DataFrame) -> DataFrame:
    biases = movies.select("movie_id", "bias")
    if matrix.movies_fit(BYTES_PER_BIAS):
        return matrix.pairs_by_user().join(F.broadcast(biases), "movie_id")
    return matrix.hot_keys("movie_id").join(matrix.pairs(), biases)


def _with_user_bias(matrix: RatingMatrix, users: DataFrame | None) -> DataFrame:
    """Join user biases onto the ratings, using zero if ``users`` is None.

    When movie biases are broadcast, the user aggregation and join reuse the existing partitioning
    by user, so an iteration only shuffles partial sums per movie.
    """
    can_broadcast_movies = matrix.movies_fit(BYTES_PER_BIAS)
    pairs = matrix.pairs_by_user() if can_broadcast_movies else matrix.pairs()
    if users is None:
        return pairs.withColumn("bias", F.lit(0.0))
    biases = users.select("user_id", "bias")
    if can_broadcast_movies:
        return pairs.join(biases.hint("shuffle_hash"), "user_id")
    return matrix.hot_keys("user_id").join(pairs, biases)
