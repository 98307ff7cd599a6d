"""Splits, model training, evaluation and recommendations over ``ratings`` and ``movies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.jobs import recommender, refresh, training_curve
from tallymill.models.als import FactorSettings, fit_factors, fit_new_users, grid_search
from tallymill.models.baseline import MeanBaseline
from tallymill.models.bias import fit_biases
from tallymill.models.factors import FactorModel
from tallymill.operators import evaluation
from tallymill.operators.ratings import (
    USER_MOVIE_KEYS,
    parse_valid_ratings,
    filter_valid_ratings,
    with_titles,
)
from tallymill.operators.splits import Split, keyed_split, random_split
from tallymill.plans.ratings import VALID_RATINGS_SQL
from tallymill.sources.tables import load_table, table_path
from tallymill.workspace import new_workspace_path, materialise

SEARCH_GRID = tuple(
    FactorSettings(n_factors, reg_param)
    for n_factors in (10, 20)
    for reg_param in (0.1, 0.01)
)


def _split_by_pair(spark: SparkSession, data_dir: str) -> Split:
    return keyed_split(
        filter_valid_ratings(load_table(spark, data_dir, "ratings")), USER_MOVIE_KEYS
    )


def _materialise_split(spark: SparkSession, data_dir: str) -> Split:
    """Materialise the split so that queries that scan it repeatedly hash each pair only once."""
    return Split(_split_by_pair(spark, data_dir).rows.drop("unix_time")).stored()


def ratings_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each rating to ``train`` (80%) or ``test`` (20%) and print split sizes."""
    split = random_split(load_table(spark, data_dir, "ratings"))
    split.sizes().show()
    return split.rows


def ratings_keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid rating to ``train`` or ``test`` by hashing its (user, movie) pair."""
    return _split_by_pair(spark, data_dir).rows


KEYED_SPLIT_SQL = f"""
    SELECT *, if(('0x' || md5(user_id || ':' || movie_id)[1:8])::BIGINT % 10 >= 8, 'test', 'train')
               AS split_name
    FROM ({VALID_RATINGS_SQL})
"""
TRAIN_AND_TEST_SQL = f"""
    split AS ({KEYED_SPLIT_SQL}),
    train AS (SELECT * FROM split WHERE split_name = 'train'),
    test AS (SELECT * FROM split WHERE split_name = 'test')
"""
BASELINE_PREDICTIONS_SQL = f"""
    {TRAIN_AND_TEST_SQL},
    users AS (SELECT user_id, avg(rating) AS user_mean FROM train GROUP BY user_id),
    rated AS (SELECT movie_id, avg(rating) AS movie_mean FROM train GROUP BY movie_id),
    scored AS (
        SELECT test.*, user_mean + movie_mean - (SELECT avg(rating) FROM train) AS prediction
        FROM test LEFT JOIN users USING (user_id) LEFT JOIN rated USING (movie_id)
    )
"""


def rating_prediction_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the mean baseline's coverage, false positives and MAE on held-out pairs."""
    split = _split_by_pair(spark, data_dir)
    baseline = MeanBaseline.fit(split.train)
    test = materialise(evaluation.count_ratings(split.test), "held-out")
    metrics = evaluation.evaluate_rating_counts(
        test, baseline.predict(test.select(*USER_MOVIE_KEYS))
    )
    return metrics.select(
        F.lit(baseline.n_ratings).cast("bigint").alias("n_train"), "*"
    )


BASELINE_EVALUATION_SQL = f"""
    WITH {BASELINE_PREDICTIONS_SQL}
    SELECT (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
           count(prediction) AS n_scored,
           count(*) FILTER (rating <= 1 AND prediction >= 4) AS n_false_pos,
           n_false_pos / nullif(n_test, 0) AS false_pos_rate, avg(abs(rating - prediction)) AS mae
    FROM scored
"""


def rating_false_positives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean baseline's false positives: low held-out ratings with high predictions."""
    split = _split_by_pair(spark, data_dir)
    scored = evaluation.with_errors(MeanBaseline.fit(split.train).predict(split.test))
    false_positives = scored.filter(evaluation.is_false_positive())
    return with_titles(
        false_positives, load_table(spark, data_dir, "movies"), "left"
    ).select(*USER_MOVIE_KEYS, "title", "rating", "prediction", "abs_error")


BASELINE_FALSE_POSITIVES_SQL = f"""
    WITH {BASELINE_PREDICTIONS_SQL}
    SELECT user_id, movie_id, title, rating, prediction, abs(rating - prediction) AS abs_error
    FROM scored LEFT JOIN movies USING (movie_id) WHERE rating <= 1 AND prediction >= 4
"""


def rating_cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count held-out ratings that cannot be scored because their user or movie is unseen."""
    split = _materialise_split(spark, data_dir)
    return evaluation.cold_start_report(split.train, split.test)


COLD_START_SQL = f"""
    WITH {TRAIN_AND_TEST_SQL},
    known AS (
        SELECT *, user_id IN (SELECT user_id FROM train) AS old_user,
               movie_id IN (SELECT movie_id FROM train) AS old_movie
        FROM test
    )
    SELECT CASE WHEN old_user AND old_movie THEN 'scorable' WHEN old_movie THEN 'new_user'
                WHEN old_user THEN 'new_movie' ELSE 'new_both' END AS status,
           count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
           count(DISTINCT movie_id) AS n_movies, n_rows / (SELECT count(*) FROM test) AS row_share
    FROM known GROUP BY status
"""


def rating_bias_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit user and movie biases relative to the global mean rating."""
    return fit_biases(load_table(spark, data_dir, "ratings"))


RATING_BIASES_SQL = (
    f"""
    WITH centred AS (
        SELECT user_id, movie_id, rating - avg(rating) OVER () AS residual
        FROM ({VALID_RATINGS_SQL})
    ), users_0 AS (SELECT DISTINCT user_id, 0 AS bias FROM centred)
    """
    + "".join(f""", movies_{step} AS MATERIALIZED (
            SELECT movie_id, count(*) AS n_ratings, sum(residual - bias) / (1.01 * count(*)) AS bias
            FROM centred JOIN users_{step - 1} USING (user_id) GROUP BY movie_id
        ), users_{step} AS MATERIALIZED (
            SELECT user_id, count(*) AS n_ratings, sum(residual - bias) / (1.01 * count(*)) AS bias
            FROM centred JOIN movies_{step} USING (movie_id) GROUP BY user_id
        )""" for step in range(1, 11))
    + """
    SELECT 'user' AS side, user_id AS entity_id, n_ratings, bias FROM users_10
    UNION ALL SELECT 'movie', * FROM movies_10
    """
)


def movie_recommender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the rating reports, train on a random 80% and return split sizes and test error."""
    return recommender.run(
        spark, table_path(data_dir, "ratings"), table_path(data_dir, "movies")
    )


def rating_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all ratings, save and reload the model, and return its factors."""
    model_path = new_workspace_path(spark, "factor-model")
    recommender.train(spark, table_path(data_dir, "ratings"), model_path)
    factors = FactorModel.load(spark, model_path).as_table()
    return factors.select("side", "entity_id", "n_ratings", "factors")


def recommender_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model, refresh it with the incoming rating files, and compare the two versions."""
    model_path = new_workspace_path(spark, "factor-model")
    ratings_path = table_path(data_dir, "ratings")
    recommender.train(spark, ratings_path, model_path, hold_out=True)
    return refresh.run(
        spark, model_path, ratings_path, table_path(data_dir, "rating_csv")
    )


def rating_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor model's training error and loss after each of its ten iterations."""
    return training_curve.run(
        spark, table_path(data_dir, "ratings"), new_workspace_path(spark, "training")
    )


def rating_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the factor model's prediction and error for each held-out rating it can score."""
    split = _materialise_split(spark, data_dir)
    return evaluation.with_errors(fit_factors(split.train).predict(split.test))


def rating_error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the factor model's held-out error by the user's number of training ratings."""
    split = _materialise_split(spark, data_dir)
    model = fit_factors(split.train)
    activity = model.users.withColumnRenamed("entity_id", "user_id")
    return evaluation.evaluate_by_activity(model.predict(split.test), activity)


def new_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit factors for new users in the incoming rating files without retraining the model."""
    model = fit_factors(load_table(spark, data_dir, "ratings"))
    users = fit_new_users(
        model, parse_valid_ratings(load_table(spark, data_dir, "rating_csv"))
    )
    return users.select(F.col("entity_id").alias("user_id"), "n_ratings", "factors")


def rating_model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report held-out error for two ranks and two regularisation strengths and flag the best."""
    split = _materialise_split(spark, data_dir)
    return grid_search(split.train, split.test, SEARCH_GRID)


def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten highest-scoring catalogue movies that each training user has not rated."""
    train = _materialise_split(spark, data_dir).train
    return fit_factors(train).recommend(
        load_table(spark, data_dir, "movies"), seen=train
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie's factors and ten nearest neighbours by cosine similarity."""
    return fit_factors(load_table(spark, data_dir, "ratings")).similar_movies()
