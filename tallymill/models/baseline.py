"""Baseline rating model: user mean plus movie mean minus the global mean."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_lookups, materialise_lookup
from tallymill.operators.ratings import USER_MOVIE_KEYS, filter_valid_ratings
from tallymill.workspace import materialise


@dataclass(frozen=True)
class MeanBaseline:
    """Per-user, per-movie and global mean ratings, with the number of training ratings."""

    users: DataFrame
    movies: DataFrame
    overall_mean: float | None
    n_ratings: int

    @classmethod
    def fit(cls, ratings: DataFrame) -> MeanBaseline:
        """Compute all means in a single pass over the valid ratings."""
        rating_stats = materialise(
            filter_valid_ratings(ratings)
            .groupingSets([[key] for key in USER_MOVIE_KEYS], *USER_MOVIE_KEYS)
            .agg(F.count("*").alias("n"), F.sum("rating").alias("total")),
            "rating-means",
        )
        users, movies = (
            rating_stats.filter(F.isnotnull(key)) for key in USER_MOVIE_KEYS
        )
        n_ratings, overall_mean = movies.agg(
            F.sum("n"), F.sum("total") / F.sum("n")
        ).first()
        mean = F.col("total") / F.col("n")
        return cls(
            users.select("user_id", mean.alias("user_mean")),
            materialise_lookup(movies.select("movie_id", mean.alias("movie_mean"))),
            overall_mean,
            n_ratings or 0,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column, which is null for unknown users or movies."""
        with_means = join_lookups(
            df, {"user_id": self.users, "movie_id": self.movies}, "left"
        )
        prediction = F.col("user_mean") + F.col("movie_mean") - F.lit(self.overall_mean)
        return with_means.select(*df.columns, prediction.alias("prediction"))
