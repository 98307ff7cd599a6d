"""Metrics for evaluating predicted ratings against a held-out test set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_lookups, materialise_lookup
from tallymill.operators.ratings import USER_MOVIE_KEYS

# A false positive is a recommended movie (prediction >= 4) that the user disliked (rating <= 1).
DISLIKE_THRESHOLD = 1.0
RECOMMEND_THRESHOLD = 4.0


def is_false_positive() -> Column:
    """Return whether ``prediction`` recommends a movie that ``rating`` marks as disliked."""
    return (F.col("rating") <= DISLIKE_THRESHOLD) & (
        F.col("prediction") >= RECOMMEND_THRESHOLD
    )


def absolute_error() -> Column:
    """Return the absolute difference between ``rating`` and ``prediction``."""
    return F.abs(F.col("rating") - F.col("prediction"))


def with_errors(scored: DataFrame) -> DataFrame:
    """Return the rows that have a prediction, with their ``abs_error``."""
    return scored.filter(F.isnotnull("prediction")).select(
        *USER_MOVIE_KEYS, "rating", "prediction", absolute_error().alias("abs_error")
    )


def error_aggregates(weight: Column | int = 1) -> list[Column]:
    """Return additive aggregate expressions over ``rating`` and a nullable ``prediction``.

    Each row counts as ``weight`` ratings.
    """
    metrics = {
        "n_test": F.lit(1),
        "n_scored": F.isnotnull("prediction").cast("int"),
        "n_false_pos": is_false_positive().cast("int"),
        "total_error": absolute_error(),
    }
    return [
        F.coalesce(F.sum(metrics[name] * weight), F.lit(0)).alias(name)
        for name in metrics
    ]


def with_error_rates(totals: DataFrame) -> DataFrame:
    """Convert ``error_aggregates`` totals to rates, which are null if the denominator is zero.

    The false positive rate is over all test rows; the mean absolute error is over scored rows.
    """
    return totals.withColumns(
        {
            "false_pos_rate": F.try_divide("n_false_pos", "n_test"),
            "mae": F.try_divide("total_error", "n_scored"),
        }
    ).drop("total_error")


def evaluate_scored(scored: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Summarise scored test ratings in one row: coverage, false positives and MAE."""
    return with_error_rates(scored.agg(*error_aggregates(weight)))


def evaluate_predictions(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Like ``evaluate_scored``, for any model's table of ``user_id``, ``movie_id``, ``prediction``.

    Duplicate test ratings are counted and predictions are deduplicated to the highest per pair
    before the join, so duplicates cause neither fan-out nor skew.
    """
    return evaluate_rating_counts(count_ratings(test), predictions)


def count_ratings(test: DataFrame) -> DataFrame:
    """Return the ``count`` of test rows per user, movie and rating."""
    return test.groupBy(*USER_MOVIE_KEYS, "rating").count()


def evaluate_rating_counts(
    rating_counts: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Like ``evaluate_predictions``, for test ratings already aggregated by ``count_ratings``."""
    per_pair = predictions.groupBy(*USER_MOVIE_KEYS).agg(
        F.max("prediction").alias("prediction")
    )
    return evaluate_scored(
        rating_counts.join(per_pair, USER_MOVIE_KEYS, "left"), F.col("count")
    )


def evaluate_by_activity(scored: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute ``evaluate_scored`` metrics, bucketing users by ``n_ratings`` in ``activity``.

    A bucket starts at ``min_ratings`` and ends where the next begins: 0, 1, 2, 4, 8 and so on.
    """
    bucket = F.expr("coalesce(shiftleft(1L, length(bin(n_ratings)) - 1), 0)").alias(
        "min_ratings"
    )
    per_user = scored.groupBy("user_id").agg(*error_aggregates())
    totals = [F.sum(name).alias(name) for name in per_user.drop("user_id").columns]
    return with_error_rates(
        per_user.join(activity, "user_id", "left").groupBy(bucket).agg(*totals)
    )


def cold_start_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test rows by whether their user and movie appear in ``train``; scoring needs both."""
    train_lookups = {
        key: materialise_lookup(
            train.select(key).distinct().withColumn(flag, F.lit(True))
        )
        for key, flag in (("user_id", "knows_user"), ("movie_id", "knows_movie"))
    }
    status = (
        F.when(F.col("knows_user") & F.col("knows_movie"), "scorable")
        .when(F.col("knows_movie"), "new_user")
        .when(F.col("knows_user"), "new_movie")
        .otherwise("new_both")
    )
    per_status = (
        join_lookups(test.select(*USER_MOVIE_KEYS), train_lookups, "left")
        .groupBy(status.alias("status"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("movie_id").alias("n_movies"),
        )
    )
    statuses_with_total = per_status.agg(
        F.collect_list(F.struct("*")).alias("statuses"), F.sum("n_rows").alias("n_test")
    )
    return statuses_with_total.select(F.inline("statuses"), "n_test").select(
        *per_status.columns, (F.col("n_rows") / F.col("n_test")).alias("row_share")
    )
