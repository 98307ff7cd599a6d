"""Estimate distinct raters per movie from compact sketches, partitioned by ratings load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.sketches import distinct_sketch, estimate_union
from tallymill.schemas import MOVIES, RATINGS
from tallymill.sources.tables import read_table, write_table

SUMMARY_SCHEMA = "movie_id bigint, n_ratings bigint, raters binary, load string"


def upsert_load_summary(ratings: DataFrame, path: str, load: str) -> None:
    """Write a row count and a rater sketch per movie. Rerunning a load overwrites its partition."""
    summaries = (
        ratings.filter(F.isnotnull("movie_id"))
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"), distinct_sketch("user_id").alias("raters")
        )
        .withColumn("load", F.lit(load))
    )
    writer = summaries.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy="load")


def estimate_raters(spark: SparkSession, path: str, movies: DataFrame) -> DataFrame:
    """Merge all load summaries into ``n_ratings`` and estimated ``n_users`` per catalogue movie.

    The raw ratings are not scanned. A user who appears in several loads is counted once.
    """
    merged = (
        spark.read.schema(SUMMARY_SCHEMA)
        .parquet(path)
        .groupBy("movie_id")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            estimate_union("raters").alias("n_users"),
        )
    )
    return movies.select("movie_id", "title").join(merged, "movie_id")


def run(spark: SparkSession, ratings_path: str, summaries_path: str, load: str) -> None:
    """Write mergeable rater summaries for one named load of ratings."""
    ratings = read_table(spark, ratings_path, RATINGS.only("user_id", "movie_id"))
    upsert_load_summary(ratings, summaries_path, load)


def report(
    spark: SparkSession, summaries_path: str, movies_path: str, report_path: str
) -> DataFrame:
    """Write each movie's approximate distinct rater count across all summarised loads."""
    movies = read_table(spark, movies_path, MOVIES.only("movie_id", "title"))
    return write_table(estimate_raters(spark, summaries_path, movies), report_path)
