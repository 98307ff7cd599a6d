"""Tests that Spark query plans include the optimizations needed for large tables."""

import re

import pytest

from tallymill.models.factors import FactorModel
from tallymill.operators.evaluation import with_errors
from tallymill.plans import accounts, ratings, words
from tallymill.sources.tables import load_table


@pytest.fixture(autouse=True)
def print_plans_in_full(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def get_final_plan(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0]


def test_user_high_ratings_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_final_plan(ratings.user_high_ratings(spark, small_dir))
    assert "EqualTo(user_id,4169), GreaterThan(rating,4.0)" in plan
    assert "unix_time" not in plan and "genres" not in plan


@pytest.mark.parametrize(
    "query",
    [accounts.positive_amounts, accounts.plausible_dates, accounts.prefix_exclusion],
)
def test_column_rules_do_not_shuffle(spark, small_dir, query):
    assert "Exchange" not in get_final_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [
        words.unique_word_count,
        words.top_words_per_language,
        words.word_count_reconciliation,
        words.unique_word_count_approx,
        words.frequent_words_approx,
    ],
)
def test_text_is_scanned_once_and_tokenized_with_whole_stage_codegen(
    spark, small_dir, query
):
    plan = get_final_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert re.search(r"\*\(\d+\) Generate explode\(regexp_extract_all", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_final_plan(
        ratings.most_active_users(spark, small_dir)
    )
    per_genre_plan = get_final_plan(ratings.top_movies_per_genre(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", per_genre_plan)


def test_distinct_raters_are_partitioned_by_movie_and_user(spark, small_dir):
    plan = get_final_plan(ratings.top_movies_per_genre(spark, small_dir))
    assert re.search(r"hashpartitioning\(movie_id#\w+, user_id#\w+", plan)


def test_prediction_is_computed_once_when_used_in_filter(spark, small_dir):
    factors_df = spark.createDataFrame(
        [(4169, [1.0])], "entity_id bigint, factors array<double>"
    )
    scored_df = FactorModel(factors_df, factors_df, 1).predict(
        load_table(spark, small_dir, "ratings")
    )
    plan = with_errors(scored_df)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"user_factors#\d+\[0\]", plan)) == 1
