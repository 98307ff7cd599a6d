"""A fitted matrix factorisation model: ratings are dot products of user and movie vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.vectors import divide_or_zero, dot, norm
from tallymill.models.kernels import FITTED_SCHEMA
from tallymill.models.matching import find_top_matches
from tallymill.operators.joins import join_lookups, build_key_filter, materialise_lookup
from tallymill.operators.ratings import with_titles
from tallymill.parallelism import will_broadcast
from tallymill.sources.stored import SnapshotTable
from tallymill.workspace import materialise

DEFAULT_PENALTY = 0.01


def open_model_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the model table. User and movie factors share a snapshot, so they stay consistent."""
    return SnapshotTable(
        spark, path, f"side string, {FITTED_SCHEMA}, penalty double", keep=1
    )


def union_users_and_movies(users: DataFrame, movies: DataFrame) -> DataFrame:
    """Union user and movie rows, adding ``side`` as a discriminator column."""
    return users.select(F.lit("user").alias("side"), "*").unionByName(
        movies.select(F.lit("movie").alias("side"), "*")
    )


@dataclass(frozen=True)
class FactorModel:
    """User and movie tables with ``entity_id`` (the original id), ``n_ratings`` and ``factors``.

    The regularisation ``penalty`` is stored with the model so that later fits can reuse it.
    """

    users: DataFrame
    movies: DataFrame
    n_factors: int
    penalty: float = DEFAULT_PENALTY

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorModel:
        """Load the latest model version from ``path``."""
        table = open_model_table(spark, path)
        if table.version() < 0:
            raise FileNotFoundError(f"no factor model is stored at {path}")
        df = table.read()
        hyperparams = df.select(F.size("factors"), "penalty").first() or (
            1,
            DEFAULT_PENALTY,
        )
        return cls.from_table(df, *hyperparams)

    @classmethod
    def from_table(cls, df: DataFrame, n_factors: int, penalty: float) -> FactorModel:
        """Build a model from the output of ``as_table``."""
        users, movies = (
            df.filter(F.col("side") == side).drop("side", "penalty")
            for side in ("user", "movie")
        )
        return cls(users, materialise_lookup(movies), n_factors, penalty)

    def as_table(self) -> DataFrame:
        """Return the user and movie factors as a single DataFrame."""
        return union_users_and_movies(self.users, self.movies).withColumn(
            "penalty", F.lit(float(self.penalty))
        )

    def save(self, path: str) -> FactorModel:
        """Save a new version at ``path`` and return a model backed by the saved table."""
        table = open_model_table(self.users.sparkSession, path)
        table.replace(self.as_table())
        return self.from_table(table.read(), self.n_factors, self.penalty)

    def restricted_to(self, pairs: DataFrame) -> FactorModel:
        """Prune the model for scoring a small set of ``pairs``, such as a streaming micro-batch.

        A factor table that is too large to broadcast is filtered to the keys in ``pairs``, so it
        is scanned but not shuffled.
        """

        def prune_factors(factors: DataFrame, key: str) -> DataFrame:
            if will_broadcast(factors):
                return factors
            return materialise(
                build_key_filter(pairs.select(F.col(key).alias("entity_id")))(factors),
                "vectors",
            )

        users = prune_factors(self.users, "user_id")
        movies = prune_factors(self.movies, "movie_id")
        return replace(self, users=users, movies=movies)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unclipped ``prediction`` column, which is null for unknown users or movies."""
        factor_lookups = {
            f"{side}_id": factors.select(
                F.col("entity_id").alias(f"{side}_id"),
                F.col("factors").alias(f"{side}_factors"),
            )
            for side, factors in (("user", self.users), ("movie", self.movies))
        }
        # Wrap the dot product in a generator so Spark cannot push a downstream filter on it into
        # the join condition, which is several times slower.
        dot_product = dot("user_factors", "movie_factors", self.n_factors)
        prediction = F.explode(F.array(dot_product)).alias("prediction")
        return join_lookups(df, factor_lookups, "left").select(*df.columns, prediction)

    def recommend(
        self, catalogue: DataFrame, seen: DataFrame, k: int = 10
    ) -> DataFrame:
        """Return the top ``k`` catalogue movies per user, excluding the pairs in ``seen``."""
        users = self.users.select("entity_id", "factors").toDF("query_id", "vector")
        candidates = (
            self.movies.select("entity_id", "factors")
            .toDF("item_id", "vector")
            .join(catalogue.select("movie_id").toDF("item_id"), "item_id", "left_semi")
        )
        excluded = seen.select("user_id", "movie_id").toDF("query_id", "item_id")
        matches = find_top_matches(
            users, candidates, excluded, self.n_factors, k
        ).withColumnsRenamed({"query_id": "user_id", "item_id": "movie_id"})
        if not will_broadcast(catalogue.select("movie_id", "title")):
            # Widely recommended movies skew the join, and detecting hot keys takes an extra pass.
            matches = materialise(matches, "matches")
        return with_titles(matches, catalogue).select(
            "user_id", "place", "movie_id", "title", "score"
        )

    def similar_movies(self, k: int = 10) -> DataFrame:
        """Return each movie with its ``k`` nearest neighbours' ids and cosine similarities."""
        unit_vectors = self.movies.withColumn("length", norm("factors")).select(
            "entity_id", divide_or_zero("factors", F.col("length"))
        )
        matches = find_top_matches(
            unit_vectors.toDF("query_id", "vector"),
            unit_vectors.toDF("item_id", "vector"),
            unit_vectors.select("entity_id", "entity_id").toDF("query_id", "item_id"),
            self.n_factors,
            k,
        )
        neighbours = matches.groupBy(F.col("query_id").alias("entity_id")).agg(
            F.sort_array(F.collect_list(F.struct("place", "item_id", "score"))).alias(
                "top_k"
            )
        )
        return self.movies.join(neighbours, "entity_id", "left").select(
            F.col("entity_id").alias("movie_id"),
            "n_ratings",
            "factors",
            F.coalesce("top_k.item_id", F.array()).alias("similar_ids"),
            F.coalesce("top_k.score", F.array()).alias("cosines"),
        )
