"""Reports over ``ratings`` and ``movies``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import rater_summaries
from tallymill.jobs.recommender import FEATURED_USER, HIGH_RATING, answer_sql
from tallymill.operators import ratings as reports
from tallymill.sources.tables import load_table, table_path
from tallymill.workspace import new_workspace_path

STAR_LEVELS = (1, 2, 3, 4, 5)
# Ratings at or after this cutoff are summarised as the recent load, all others as the archive.
RECENT_SINCE = datetime(2020, 1, 1, tzinfo=UTC)

VALID_RATINGS_SQL = """
    SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
"""


def _load_ratings_and_movies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, data_dir, "ratings"), load_table(spark, data_dir, "movies")


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings, distinct movies and distinct users."""
    return reports.profile_ratings(load_table(spark, data_dir, "ratings"))


RATINGS_PROFILE_SQL = """
    SELECT (SELECT count(*) FROM ratings) AS n_ratings,
           (SELECT count(*) FROM (SELECT DISTINCT movie_id FROM ratings)) AS n_movies,
           (SELECT count(*) FROM (SELECT DISTINCT user_id FROM ratings)) AS n_users
"""


def ratings_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of movies, users and (user, movie) pairs in fixed memory."""
    return reports.estimate_profile(load_table(spark, data_dir, "ratings"))


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's title, rating range and distinct rater count, ranked by that count."""
    return reports.ranked_movie_summary(*_load_ratings_and_movies(spark, data_dir))


MOVIE_SUMMARY_SQL = """
    SELECT movie_id, title, count(*) AS n_ratings, max(rating) AS max_rating,
           min(rating) AS min_rating, count(DISTINCT user_id) AS n_users
    FROM ratings JOIN movies USING (movie_id) GROUP BY movie_id, title
"""
RANKED_MOVIE_SUMMARY_SQL = f"""
    SELECT * EXCLUDE (n_ratings), rank() OVER (ORDER BY n_users DESC) AS place
    FROM ({MOVIE_SUMMARY_SQL})
"""


def movie_raters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save sketches for archived and recent ratings, then merge them to estimate rater counts."""
    ratings, movies = _load_ratings_and_movies(spark, data_dir)
    path = new_workspace_path(spark, "rater-summaries")
    is_recent = F.col("unix_time") >= int(RECENT_SINCE.timestamp())
    rater_summaries.upsert_load_summary(
        ratings.filter(~is_recent | F.isnull("unix_time")), path, "archive"
    )
    rater_summaries.upsert_load_summary(ratings.filter(is_recent), path, "recent")
    return rater_summaries.estimate_raters(spark, path, movies)


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by rating count."""
    return reports.most_active_users(load_table(spark, data_dir, "ratings"))


MOST_ACTIVE_USERS_SQL = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, user_id NULLS LAST))::INT AS place,
           user_id, count(*) AS n_ratings
    FROM ratings GROUP BY user_id QUALIFY place <= 10
"""


def user_high_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the featured user's ratings above 4, joined with movie titles."""
    return reports.get_high_ratings(
        *_load_ratings_and_movies(spark, data_dir), FEATURED_USER, HIGH_RATING
    )


USER_HIGH_RATINGS_SQL = """
    SELECT user_id, movie_id, rating, title FROM ratings JOIN movies USING (movie_id)
    WHERE user_id = 4169 AND (rating > 4 OR isnan(rating))
"""


def active_users_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies rated above 4 by each of the ten most active users."""
    return reports.favourites_of_active_users(
        *_load_ratings_and_movies(spark, data_dir), HIGH_RATING
    )


ACTIVE_USERS_FAVOURITES_SQL = """
    WITH leaders AS (
        SELECT user_id, (row_number() OVER (ORDER BY count(*) DESC, user_id))::INT AS user_place
        FROM ratings WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY user_place <= 10
    )
    SELECT user_id, movie_id, user_place, title, max(rating) AS best_rating
    FROM ratings JOIN leaders USING (user_id) JOIN movies USING (movie_id)
    WHERE isfinite(rating) GROUP BY ALL HAVING best_rating > 4
"""


def user_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per user, including the number of movies rated more than once."""
    return reports.user_summary(load_table(spark, data_dir, "ratings"))


USER_SUMMARY_SQL = f"""
    SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
           count(DISTINCT movie_id) FILTER (n_of_pair > 1) AS n_rerated_movies,
           min(rating) AS min_rating, max(rating) AS max_rating, avg(rating) AS avg_rating,
           median(rating) AS median_rating
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_of_pair
          FROM ({VALID_RATINGS_SQL}))
    GROUP BY user_id
"""


def rating_star_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of one- to five-star ratings for each movie in the catalogue."""
    return reports.star_counts(*_load_ratings_and_movies(spark, data_dir), STAR_LEVELS)


STAR_COUNTS_SQL = """
    SELECT m.movie_id, stars, count(rating) AS n
    FROM (SELECT movie_id, unnest([1, 2, 3, 4, 5]) AS stars FROM movies) m
    LEFT JOIN ratings r ON r.movie_id = m.movie_id AND ceil(rating) = stars
    GROUP BY ALL
"""


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre by distinct rater count."""
    return reports.top_movies_per_genre(*_load_ratings_and_movies(spark, data_dir))


TOP_MOVIES_PER_GENRE_SQL = f"""
    SELECT genre,
           (row_number() OVER (PARTITION BY genre ORDER BY n_users DESC, movie_id))::INT AS place,
           movie_id, title, n_users
    FROM (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    JOIN ({MOVIE_SUMMARY_SQL}) USING (movie_id)
    WHERE genre <> '' AND n_users > 0 QUALIFY place <= 10
"""


# Only the user count needs user-level rows; other metrics roll up from (movie, year) aggregates.
# Rebalancing the ratings first bounds the distinct users per task, regardless of row group size.
GENRE_YEAR_QUERY = """
    WITH rated AS (
        SELECT movie_id, user_id, rating,
               year(date_from_unix_date(unix_time DIV 86400)) AS rating_year
        FROM ratings
        WHERE abs(rating) < double('inf') AND unix_time BETWEEN 0 AND 253402300799
    ), genres AS (
        SELECT movie_id, explode(array_remove(array_distinct(split(genres, '[|]')), '')) AS genre
        FROM movies
    ), per_movie AS (
        SELECT movie_id, rating_year, count(*) AS n, min(rating) AS lowest,
               max(rating) AS highest, sum(rating) AS total
        FROM rated
        GROUP BY movie_id, rating_year
    ), totals AS (
        SELECT genre, rating_year, sum(n) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
               min(lowest) AS min_rating, max(highest) AS max_rating,
               sum(total) / sum(n) AS avg_rating
        FROM per_movie JOIN genres USING (movie_id)
        GROUP BY genre, rating_year
    ), dealt AS (
        SELECT /*+ REBALANCE(user_id, rating_year) */ user_id, rating_year, movie_id FROM rated
    ), raters AS (
        SELECT genre, rating_year, count(DISTINCT user_id) AS n_users
        FROM dealt JOIN genres USING (movie_id)
        GROUP BY genre, rating_year
    )
    SELECT genre, rating_year, n_ratings, n_users, n_movies, min_rating, max_rating, avg_rating
    FROM totals JOIN raters USING (genre, rating_year)
"""


def rating_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ratings and movies as SQL tables and query rating statistics by genre and year."""
    paths = table_path(data_dir, "ratings"), table_path(data_dir, "movies")
    [result] = answer_sql(spark, *paths, GENRE_YEAR_QUERY)
    return result


GENRE_YEARS_SQL = """
    SELECT genre, year(make_timestamp(unix_time * 1000000))::INT AS rating_year,
           count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, min(rating) AS min_rating,
           max(rating) AS max_rating, avg(rating) AS avg_rating
    FROM ratings
    JOIN (SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
        USING (movie_id)
    WHERE genre <> '' AND isfinite(rating) AND unix_time BETWEEN 0 AND 253402300799
    GROUP BY ALL
"""
