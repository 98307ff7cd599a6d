"""Retrain a saved factor model with new ratings and publish it unless its error increases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs.recommender import RATING_PAIRS_LAYOUT, read_ratings
from tallymill.models.als import FactorSettings, fit_matrix
from tallymill.models.factors import FactorModel
from tallymill.models.matrix import RatingMatrix
from tallymill.operators.ratings import (
    USER_MOVIE_KEYS,
    parse_valid_ratings,
    filter_valid_ratings,
)
from tallymill.operators.splits import keyed_split
from tallymill.sources.text import read_lines
from tallymill.workspace import materialise

REPORT_SCHEMA = (
    "model_name string, n_train bigint, n_scored bigint, mae double, published boolean"
)


def run(
    spark: SparkSession, model_path: str, ratings_path: str, new_files_path: str
) -> DataFrame:
    """Retrain a saved model with new rating files (warm start) and keep the model with lower MAE.

    Both models are evaluated on the held-out pairs that both can score, so the saved model must
    have been trained with ``hold_out``. Ties go to the new model. Returns one row per model.
    """
    old_model = FactorModel.load(spark, model_path)
    old_n_train = old_model.movies.agg(F.sum("n_ratings")).first()[0] or 0
    new_ratings = parse_valid_ratings(read_lines(spark, new_files_path)).select(
        RATING_PAIRS_LAYOUT.names
    )
    split = keyed_split(
        filter_valid_ratings(read_ratings(spark, ratings_path)).union(new_ratings),
        USER_MOVIE_KEYS,
    ).stored()
    with RatingMatrix(split.train) as matrix:
        if old_n_train > matrix.n_ratings:
            raise ValueError(
                "the stored model has seen ratings that are held out or missing here"
            )
        settings = (
            FactorSettings(old_model.n_factors, old_model.penalty)
            if old_n_train
            else FactorSettings()
        )
        new_model = fit_matrix(matrix, settings, start=old_model)

    # Scoring scans its input several times, so materialise to avoid redoing the old model's joins.
    old_predictions = materialise(
        old_model.predict(split.test).withColumnRenamed("prediction", "old"),
        "predictions",
    )
    scored = new_model.predict(old_predictions).withColumnRenamed("prediction", "new")
    comparable_rating = F.when(F.isnotnull("old") & F.isnotnull("new"), F.col("rating"))
    old_n_scored, new_n_scored, old_mae, new_mae = scored.agg(
        F.count("old"),
        F.count("new"),
        F.avg(F.abs(comparable_rating - F.col("old"))),
        F.avg(F.abs(comparable_rating - F.col("new"))),
    ).first()
    keep_old_model = old_mae is not None and old_mae < new_mae
    if not keep_old_model:
        new_model.save(model_path)
    print(f"Mean absolute error: old model {old_mae}, new model {new_mae}")
    print(f"The {'old' if keep_old_model else 'new'} model is published")
    rows = [
        ("old", old_n_train, old_n_scored, old_mae, keep_old_model),
        ("new", matrix.n_ratings, new_n_scored, new_mae, not keep_old_model),
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
