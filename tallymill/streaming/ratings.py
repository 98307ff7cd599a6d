"""Streaming jobs that maintain rating summaries and model quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.models.als import fit_factors
from tallymill.models.factors import FactorModel
from tallymill.operators.evaluation import error_aggregates, with_error_rates
from tallymill.operators.ratings import parse_valid_ratings
from tallymill.schemas import RATINGS
from tallymill.sources.stored import KeyedTable, newest
from tallymill.streaming.job import TableStreamJob
from tallymill.workspace import cached


class MovieSummaries(TableStreamJob):
    """Track each catalogue movie's title, rating count, min/max rating and exact distinct raters.

    Streaming state, partitioned by (movie, user), deduplicates the pairs so that each user counts
    once per movie. All other values are merged into the stored summary on each micro-batch.
    """

    input_layout = RATINGS

    def __init__(self, spark: SparkSession, folder: str, movies: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = (
            "movie_id bigint, title string, n_ratings bigint, "
            "max_rating double, min_rating double, n_users bigint"
        )
        self.table = KeyedTable(
            spark, f"{folder}/summary", schema, ["movie_id"], _merge_summary_column
        )
        self._titles = movies.select("movie_id", "title")

    def transform(self, stream: DataFrame) -> DataFrame:
        ratings = stream.select("movie_id", "rating", F.lit(True).alias("is_rating"))
        new_raters = stream.select("movie_id", "user_id").dropna().dropDuplicates()
        return ratings.unionByName(new_raters, allowMissingColumns=True)

    def publish(self, batch: DataFrame, version: int) -> None:
        changes = batch.groupBy("movie_id").agg(
            F.count("is_rating").alias("n_ratings"),
            F.max("rating").alias("max_rating"),
            F.min("rating").alias("min_rating"),
            F.count("user_id").alias("n_users"),
        )
        # Materializing the cache evaluates the whole batch even if the catalogue is empty.
        with cached(changes):
            self.table.merge(self._titles.join(changes, "movie_id"), version)


def _merge_summary_column(column: str) -> Column:
    return {"title": newest, "max_rating": F.max, "min_rating": F.min}.get(
        column, F.sum
    )(column)


class ErrorMonitor(TableStreamJob):
    """Track a factor model's coverage and prediction error for each incoming rating file."""

    def __init__(self, spark: SparkSession, folder: str, train: DataFrame) -> None:
        """Fit the model on ``train``, unless ``folder`` already contains a saved model."""
        super().__init__(spark, folder)
        schema = (
            "file_name string, n_test bigint, n_scored bigint, n_false_pos bigint, "
            "total_error double"
        )
        self.table = KeyedTable(spark, f"{folder}/errors", schema, ["file_name"], F.sum)
        try:
            self.model = FactorModel.load(spark, f"{folder}/model")
        except FileNotFoundError:
            self.model = fit_factors(train, path=f"{folder}/model")

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_valid_ratings(stream)

    def publish(self, batch: DataFrame, version: int) -> None:
        predictions = self.model.restricted_to(batch).predict(batch)
        self.table.merge(
            predictions.groupBy("file_name").agg(*error_aggregates()), version
        )

    def result(self) -> DataFrame:
        return with_error_rates(self.table.read()).select(
            "file_name",
            F.col("n_test").alias("n_ratings"),
            "n_scored",
            "n_false_pos",
            "mae",
        )
