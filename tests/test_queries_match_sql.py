"""Tests that every predefined query expressible in SQL matches its reference SQL in DuckDB."""

import pytest

from tallymill.plans import (
    accounts,
    files,
    passengers,
    ratings,
    recommendations,
    streams,
    words,
)
from tests.comparison import assert_matches_sql

QUERIES = [
    (words.word_count_sorted_job, words.SORTED_WORD_COUNTS_SQL),
    (words.word_count_delimited_job, words.DELIMITED_WORD_COUNTS_SQL),
    (streams.raw_word_count, streams.WORD_COUNT_AUDIT_SQL),
    (words.word_count_reconciliation, words.WORD_COUNT_DIFFERENCES_SQL),
    (words.unique_word_count, words.VOCABULARY_SIZE_SQL),
    (words.text_file_profile, words.FILE_PROFILES_SQL),
    (words.top_words_per_language, words.TOP_WORDS_PER_LANGUAGE_SQL),
    (accounts.positive_amounts, accounts.POSITIVE_AMOUNTS_SQL),
    (accounts.presence_flags, accounts.PRESENCE_FLAGS_SQL),
    (accounts.plausible_dates, accounts.PLAUSIBLE_DATES_SQL),
    (accounts.code_mapping, accounts.MAPPED_CODES_SQL),
    (accounts.prefix_exclusion, accounts.CUSTOMER_ACCOUNTS_SQL),
    (accounts.consent_all_any, accounts.CONSENT_FLAGS_SQL),
    (accounts.balance_total, accounts.BALANCE_TOTALS_SQL),
    (accounts.account_cleanup_job, accounts.CLEAN_ACCOUNTS_SQL),
    (accounts.cleanup_loss_report, accounts.CLEANUP_LOSSES_SQL),
    (accounts.average_age_per_name, accounts.AVERAGE_AGES_SQL),
    (accounts.account_activity_report, accounts.ACCOUNT_ACTIVITY_SQL),
    (files.rating_csv_load, files.CHECKED_RATING_LINES_SQL),
    (files.rating_csv_type_inference, files.RATING_FILE_TYPES_SQL),
    (files.ratings_upsert, files.LATEST_RATINGS_SQL),
    (files.passenger_csv_load, files.LOADED_PASSENGERS_SQL),
    (files.passenger_csv_quarantine, files.QUARANTINED_PASSENGER_LINES_SQL),
    (files.passenger_csv_export, files.EXPORTED_PASSENGERS_SQL),
    (files.product_price_report_job, files.PRODUCT_PRICES_SQL),
    (ratings.ratings_profile, ratings.RATINGS_PROFILE_SQL),
    (ratings.movie_rating_summary, ratings.RANKED_MOVIE_SUMMARY_SQL),
    (ratings.most_active_users, ratings.MOST_ACTIVE_USERS_SQL),
    (ratings.user_high_ratings, ratings.USER_HIGH_RATINGS_SQL),
    (ratings.active_users_favourites, ratings.ACTIVE_USERS_FAVOURITES_SQL),
    (ratings.user_rating_summary, ratings.USER_SUMMARY_SQL),
    (ratings.rating_star_counts, ratings.STAR_COUNTS_SQL),
    (ratings.top_movies_per_genre, ratings.TOP_MOVIES_PER_GENRE_SQL),
    (ratings.rating_sql_job, ratings.GENRE_YEARS_SQL),
    (recommendations.ratings_keyed_split, recommendations.KEYED_SPLIT_SQL),
    (
        recommendations.rating_prediction_evaluation,
        recommendations.BASELINE_EVALUATION_SQL,
    ),
    (
        recommendations.rating_false_positives,
        recommendations.BASELINE_FALSE_POSITIVES_SQL,
    ),
    (recommendations.rating_cold_start_report, recommendations.COLD_START_SQL),
    (recommendations.rating_bias_model, recommendations.RATING_BIASES_SQL),
    (passengers.rename_and_cast, passengers.TRAVELLERS_SQL),
    (passengers.survival_rate_by_group, passengers.SURVIVAL_RATES_SQL),
    (passengers.passenger_imputation, passengers.FILLED_PASSENGERS_SQL),
    (passengers.passenger_training_report, passengers.TRAINING_COLUMNS_SQL),
    (passengers.passenger_category_index, passengers.CATEGORY_INDEX_SQL),
    (passengers.passenger_feature_vectors, passengers.FEATURE_VECTORS_SQL),
    (passengers.passenger_scoring_check, passengers.SCORING_ERRORS_SQL),
    (passengers.survival_score_auc, passengers.SCORE_AUC_SQL),
    (passengers.survival_roc_curve, passengers.FARE_ROC_CURVE_SQL),
    (streams.stream_word_count_job, streams.FEED_WORD_COUNTS_SQL),
    (streams.stream_batch_word_counts, streams.INTERVAL_WORD_COUNTS_SQL),
    (streams.stream_running_word_history, streams.WORD_HISTORY_SQL),
    (streams.stream_word_count_with_backfill, streams.BACKFILLED_WORD_COUNTS_SQL),
    (streams.stream_top_words, streams.FEED_TOP_WORDS_SQL),
    (streams.stream_distinct_transactions, streams.DISTINCT_TRANSACTIONS_SQL),
    (streams.stream_last_transaction, streams.LAST_TRANSACTIONS_SQL),
    (streams.stream_open_balances, streams.OPEN_BALANCES_SQL),
    (streams.stream_movie_rating_summary, ratings.MOVIE_SUMMARY_SQL),
    (streams.stream_product_totals, streams.PRODUCT_TOTALS_SQL),
]

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"), QUERIES, ids=[query.__name__ for query, _ in QUERIES]
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), sql, small_dir)


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_sql_on_edge_cases_without_broadcasts(
    spark, configure, odd_dir, query, sql
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)
