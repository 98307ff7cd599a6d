"""Reports on a table of ratings (``user_id``, ``movie_id``, ``rating``) and a movie catalogue.

Ratings are aggregated before joining the catalogue, and distinct counts shuffle by (movie, user)
pair, which avoids skew from popular movies and shared accounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import is_finite
from tallymill.functions.records import is_rating, rating_fields
from tallymill.operators.joins import join_lookups
from tallymill.operators.ranking import top_k, top_k_per_group, with_rank_by_count
from tallymill.operators.running import describe_values
from tallymill.operators.sketches import estimate_combinations

USER_MOVIE_KEYS = ["user_id", "movie_id"]


def parse_valid_ratings(lines: DataFrame) -> DataFrame:
    """Parse valid ``lines`` into typed ratings, keeping ``file_name``. Supports streaming input."""
    line = F.col("line")
    return lines.filter(is_rating(line)).select("file_name", *rating_fields(line))


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep the rows usable for training: those with non-null ids and a finite rating."""
    return ratings.filter(
        F.isnotnull("user_id") & F.isnotnull("movie_id") & is_finite("rating")
    )


def with_titles(df: DataFrame, movies: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``title`` from the catalogue. By default, rows with no matching movie are dropped."""
    return join_lookups(df, {"movie_id": movies.select("movie_id", "title")}, how)


def profile_ratings(ratings: DataFrame) -> DataFrame:
    """Count ratings, distinct movies and distinct users. A null id counts as one distinct value."""
    return ratings.agg(
        F.count("*").alias("n_ratings"),
        _count_distinct_with_null("movie_id").alias("n_movies"),
        _count_distinct_with_null("user_id").alias("n_users"),
    )


def _count_distinct_with_null(column: str) -> Column:
    return F.count_distinct(F.struct(column))


def estimate_profile(ratings: DataFrame) -> DataFrame:
    """Approximate ``profile_ratings`` plus distinct pairs in one pass, shuffling only sketches."""
    return ratings.agg(
        F.count("*").alias("n_ratings"),
        estimate_combinations("movie_id").alias("n_movies"),
        estimate_combinations("user_id").alias("n_users"),
        estimate_combinations(*USER_MOVIE_KEYS).alias("n_pairs"),
    )


def movie_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the title, max and min rating, and distinct user count per rated catalogue movie."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.max("rating").alias("max_rating"),
        F.min("rating").alias("min_rating"),
        F.count_distinct("user_id").alias("n_users"),
    )
    return movies.select("movie_id", "title").join(per_movie, "movie_id")


def ranked_movie_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rank and sort ``movie_summary`` by distinct users, descending. Ties share a ``place``."""
    ranked = with_rank_by_count(movie_summary(ratings, movies), "n_users")
    return ranked.orderBy("place", "movie_id")


def most_active_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` users by rating count.

    Null ids count as one user. Ties are broken by ascending id, nulls last.
    """
    per_user = ratings.groupBy("user_id").agg(F.count("*").alias("n_ratings"))
    top_users = top_k(per_user, [F.desc("n_ratings"), F.asc_nulls_last("user_id")], k)
    return top_users.select("place", "user_id", "n_ratings")


def get_high_ratings(
    ratings: DataFrame, movies: DataFrame, user_id: int, threshold: float
) -> DataFrame:
    """Return a user's ratings above ``threshold``, with titles. Both filters are pushed down."""
    high_ratings = ratings.filter(
        (F.col("user_id") == user_id) & (F.col("rating") > threshold)
    )
    return with_titles(high_ratings, movies).select(*USER_MOVIE_KEYS, "rating", "title")


def favourites_of_active_users(
    ratings: DataFrame, movies: DataFrame, threshold: float, k: int = 10
) -> DataFrame:
    """Return the movies rated above ``threshold`` by the ``k`` most active non-null users.

    Each (user, movie) pair appears once, with its highest rating.
    """
    top_users = most_active_users(ratings.filter(F.isnotnull("user_id")), k)
    user_ranks = top_users.select("user_id", F.col("place").alias("user_place"))
    best_ratings = (
        filter_valid_ratings(ratings)
        .filter(F.col("rating") > threshold)
        .join(F.broadcast(user_ranks), "user_id")
        .groupBy(*USER_MOVIE_KEYS, "user_place")
        .agg(F.max("rating").alias("best_rating"))
    )
    return best_ratings.join(movies, "movie_id").select(
        *USER_MOVIE_KEYS, "user_place", "title", "best_rating"
    )


def user_summary(ratings: DataFrame) -> DataFrame:
    """Return per-user rating counts, movie counts and rating statistics over valid ratings."""
    valid_ratings = filter_valid_ratings(ratings)
    movie_counts = (
        valid_ratings.groupBy(*USER_MOVIE_KEYS)
        .count()
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_movies"),
            F.count_if(F.col("count") > 1).alias("n_rerated_movies"),
        )
    )
    return (
        describe_values(valid_ratings, "rating", ["user_id"])
        .join(movie_counts, "user_id")
        .select(
            "user_id",
            F.col("n").alias("n_ratings"),
            "n_movies",
            "n_rerated_movies",
            F.col("lowest").alias("min_rating"),
            F.col("highest").alias("max_rating"),
            (F.col("total") / F.col("n")).alias("avg_rating"),
            F.col("median").alias("median_rating"),
        )
    )


def star_counts(
    ratings: DataFrame, movies: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Count the ratings in ``(stars - 1, stars]`` for each catalogue movie and star level."""
    if not levels:
        raise ValueError("name at least one star level")
    rating = F.col("rating")
    counts = F.array(
        *(F.count_if((rating > stars - 1) & (rating <= stars)) for stars in levels)
    )
    per_movie = ratings.groupBy("movie_id").agg(counts.alias("counts"))
    return (
        movies.join(per_movie, "movie_id", "left")
        .select(
            "movie_id",
            "counts",
            F.posexplode(F.lit(list(levels))).alias("level", "stars"),
        )
        .select(
            "movie_id",
            "stars",
            F.coalesce(F.get("counts", "level"), F.lit(0)).alias("n"),
        )
    )


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` movies by distinct users for each of the ``|``-separated genres."""
    user_counts = (
        ratings.filter(F.isnotnull("user_id"))
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("n_users"))
    )
    genres = F.array_remove(F.array_distinct(F.split("genres", r"\|")), "")
    movie_genres = movies.join(user_counts, "movie_id").withColumn(
        "genre", F.explode(genres)
    )
    top_movies = top_k_per_group(
        movie_genres, ["genre"], [F.desc("n_users"), F.asc("movie_id")], k
    )
    return top_movies.select("genre", "place", "movie_id", "title", "n_users")
