"""Report on ratings and movies, and train, evaluate and apply a matrix factorization model."""

from __future__ import annotations

from dataclasses import replace

from functools import partial
from operator import call

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.models.als import FactorSettings, fit_factors, fit_new_users
from tallymill.models.factors import FactorModel
from tallymill.operators import ratings as reports
from tallymill.operators.evaluation import (
    evaluate_predictions,
    evaluate_scored,
    with_errors,
)
from tallymill.operators.splits import keyed_split, random_split
from tallymill.parallelism import (
    shuffle_partition_settings,
    estimated_bytes,
    map_concurrently,
)
from tallymill.schemas import MOVIES, RATINGS, Layout
from tallymill.session import default_settings
from tallymill.sources.tables import is_parquet, read_table, register_views, write_table
from tallymill.workspace import truncate_lineage, materialise

# Default user for the high-ratings report, and the threshold that their ratings must exceed.
FEATURED_USER = 4169
HIGH_RATING = 4.0
RATING_PAIRS_LAYOUT = RATINGS.only("user_id", "movie_id", "rating")


def read_ratings(
    spark: SparkSession, path: str, layout: Layout = RATING_PAIRS_LAYOUT
) -> DataFrame:
    """Read ratings, materialising CSV input in the workspace to avoid reparsing on each scan."""
    ratings = read_table(spark, path, layout)
    return ratings if is_parquet(path) else materialise(ratings, "ratings")


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Read the ids and titles from a movie catalogue."""
    return read_table(spark, path, MOVIES.only("movie_id", "title"))


def load_views(
    spark: SparkSession, ratings_path: str, movies_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read both tables with all columns and register the ``ratings`` and ``movies`` SQL views."""
    ratings = read_ratings(spark, ratings_path, RATINGS)
    movies = read_table(spark, movies_path, MOVIES)
    register_views(ratings=ratings, movies=movies)
    return ratings, movies


def answer_sql(
    spark: SparkSession, ratings_path: str, movies_path: str, *queries: str
) -> list[DataFrame]:
    """Run SQL queries on the ``ratings`` and ``movies`` views and show each result's first rows.

    ``ratings`` has columns user_id, movie_id, rating and unix_time; ``movies`` has movie_id, title
    and genres. Each result is materialised once in the workspace, with the number of shuffle
    partitions based on the input size.
    """
    tables = load_views(spark, ratings_path, movies_path)
    with default_settings(
        spark, shuffle_partition_settings(spark, sum(map(estimated_bytes, tables)))
    ):
        results = [truncate_lineage(spark.sql(query)) for query in queries]
    for query, result in zip(queries, results):
        _show(query.strip(), result)
    return results


def run(
    spark: SparkSession,
    ratings_path: str,
    movies_path: str,
    user_id: int = FEATURED_USER,
    seed: int = 0,
) -> DataFrame:
    """Print rating reports, then train and evaluate a model on a random 80/20 train/test split.

    The inputs stay registered as the ``ratings`` and ``movies`` views for further SQL queries.
    Returns the printed metrics as a single-row DataFrame.
    """
    ratings, movies = load_views(spark, ratings_path, movies_path)
    steps = [
        partial(_print_reports, ratings, movies, user_id),
        partial(_score_held_out, ratings, seed),
    ]
    profile, (n_train, n_test, scored) = map_concurrently(spark, call, steps)
    print(f"{n_train} ratings to train on, {n_test} held out")
    _show("Some predictions", with_errors(scored), n_rows=10)
    metrics = truncate_lineage(evaluate_scored(scored))
    _show(
        "False positives among all held-out ratings, and mean absolute error", metrics
    )

    counts = {**profile.asDict(), "n_usable": n_train + n_test, "n_train": n_train}
    return metrics.select(
        *(F.lit(count).cast("bigint").alias(name) for name, count in counts.items()),
        "n_test",
        "n_scored",
        "n_false_pos",
        "mae",
    )


def train(
    spark: SparkSession,
    ratings_path: str,
    model_path: str,
    n_factors: int = FactorSettings.n_factors,
    penalty: float = FactorSettings.penalty,
    n_iterations: int = FactorSettings.n_iterations,
    hold_out: bool = False,
) -> FactorModel:
    """Fit the factor model and save it for later scoring.

    With ``hold_out``, a deterministic 20% of (user, movie) pairs is reserved as a test set for the
    refresh job.
    """
    ratings = read_ratings(spark, ratings_path)
    if hold_out:
        ratings = materialise(
            keyed_split(ratings, reports.USER_MOVIE_KEYS).train, "train"
        )
    return fit_factors(
        ratings, FactorSettings(n_factors, penalty, n_iterations), model_path
    )


def add_users(spark: SparkSession, model_path: str, ratings_path: str) -> FactorModel:
    """Add new users to a saved model, fitting their factors with the movie factors held fixed."""
    model = FactorModel.load(spark, model_path)
    new_user_factors = fit_new_users(model, read_ratings(spark, ratings_path))
    return replace(model, users=model.users.unionByName(new_user_factors)).save(
        model_path
    )


def score(
    spark: SparkSession, model_path: str, pairs_path: str, output_path: str
) -> DataFrame:
    """Predict ratings for (user, movie) pairs with a saved model; null for unknown ids."""
    pairs = read_table(spark, pairs_path, RATINGS.only("user_id", "movie_id"))
    return write_table(FactorModel.load(spark, model_path).predict(pairs), output_path)


def evaluate(spark: SparkSession, test_path: str, predictions_path: str) -> DataFrame:
    """Evaluate any model's Parquet predictions against held-out ratings and print the metrics."""
    test_df = reports.filter_valid_ratings(read_ratings(spark, test_path))
    metrics = truncate_lineage(
        evaluate_predictions(test_df, spark.read.parquet(predictions_path))
    )
    metrics.show()
    return metrics


def recommend(
    spark: SparkSession,
    model_path: str,
    ratings_path: str,
    movies_path: str,
    output_path: str,
    k: int = 10,
) -> DataFrame:
    """Write each user's top-k recommendations from a saved model, excluding movies they rated."""
    model = FactorModel.load(spark, model_path)
    top_k = model.recommend(
        read_movies(spark, movies_path), read_ratings(spark, ratings_path), k
    )
    return write_table(top_k, output_path)


def _print_reports(ratings: DataFrame, movies: DataFrame, user_id: int) -> Row:
    """Print previews of both tables and the summary reports, then return the ratings profile."""
    _show("Ratings", ratings)
    _show("Movies", movies)
    profile = reports.profile_ratings(ratings).first()
    print(
        f"{profile.n_ratings} ratings of {profile.n_movies} movies by {profile.n_users} users"
    )
    summary = reports.movie_summary(ratings, movies)
    _show("Movies with the most raters", summary.orderBy(F.desc("n_users"), "movie_id"))
    _show("Most active users", reports.most_active_users(ratings))
    high_ratings = reports.get_high_ratings(ratings, movies, user_id, HIGH_RATING)
    _show(f"Rated above {HIGH_RATING:g} by user {user_id}", high_ratings)
    return profile


def _score_held_out(ratings: DataFrame, seed: int) -> tuple[int, int, DataFrame]:
    """Fit on a random split; return the train and test row counts and the scored test set."""
    split = random_split(
        reports.filter_valid_ratings(ratings).select(RATING_PAIRS_LAYOUT.names),
        seed=seed,
    )
    model = fit_factors(split.train, FactorSettings(seed=seed))
    return *split.sizes().first(), materialise(model.predict(split.test), "predictions")


def _show(title: str, df: DataFrame, n_rows: int = 20) -> None:
    print(title)
    df.show(n_rows, truncate=60)
