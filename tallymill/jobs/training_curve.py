"""Train the ALS model with a checkpoint after each iteration and record its training curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.recommender import read_ratings
from tallymill.models.als import (
    FactorSettings,
    run_iteration,
    init_movie_factors,
    compute_training_cost,
)
from tallymill.models.factors import open_model_table
from tallymill.models.matrix import RatingMatrix
from tallymill.sources.stored import SnapshotTable

CURVE_SCHEMA = (
    "round_no int, n_ratings bigint, rmse double, mean_penalty double, mean_cost double"
)


def run(
    spark: SparkSession,
    ratings_path: str,
    folder: str,
    n_factors: int = FactorSettings.n_factors,
    penalty: float = FactorSettings.penalty,
    n_iterations: int = FactorSettings.n_iterations,
) -> DataFrame:
    """Train for a total of ``n_iterations`` and return the RMSE and cost per iteration.

    Each iteration writes its factors to ``folder/model``, where they can be used for scoring,
    and its metrics to ``folder/curve``. A rerun with the same folder, ratings and settings, after
    an interruption or with a higher ``n_iterations``, resumes from the last completed iteration.
    """
    settings = FactorSettings(n_factors, penalty, n_iterations)
    model_table = open_model_table(spark, f"{folder}/model")
    curve_table = SnapshotTable(spark, f"{folder}/curve", CURVE_SCHEMA)

    def read_movie_factors() -> DataFrame:
        return model_table.read().filter(F.col("side") == "movie")

    with RatingMatrix(read_ratings(spark, ratings_path)) as matrix:
        if matrix.n_ratings == 0:
            return curve_table.read()
        if model_table.version() > 0:
            _validate_stored_model(read_movie_factors(), matrix, settings)
        for iteration in range(max(curve_table.version(), 0) + 1, n_iterations + 1):
            if model_table.version() < iteration:
                movie_factors = (
                    init_movie_factors(matrix, settings)
                    if iteration == 1
                    else read_movie_factors()
                )
                model_table.replace(
                    run_iteration(matrix, movie_factors, settings).as_table(), iteration
                )
            metrics = compute_training_cost(matrix, read_movie_factors(), settings)
            history = curve_table.read().unionByName(
                metrics.withColumn("round_no", F.lit(iteration))
            )
            curve_table.replace(history.coalesce(1), iteration)
    return curve_table.read()


def _validate_stored_model(
    movie_factors: DataFrame, matrix: RatingMatrix, settings: FactorSettings
) -> None:
    agg_exprs = (
        F.count("*"),
        F.sum("n_ratings"),
        F.max(F.size("factors")),
        F.max("penalty"),
    )
    stored = tuple(movie_factors.agg(*agg_exprs).first())
    expected = (matrix.n_movies, matrix.n_ratings, settings.n_factors, settings.penalty)
    if stored != expected:
        raise ValueError(
            f"the stored model has (movies, ratings, factors, penalty) {stored}, not {expected}"
        )
