"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallymill.jobs import rater_summaries
from tallymill.operators.sales import estimate_median_prices, parse_sales
from tallymill.operators.sketches import estimate_combinations, frequent_values
from tallymill.plans import files, ratings, streams, words
from tallymill.sources.tables import load_table, table_path
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(params=["typical_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_exact_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_last_column_close(estimated_df, exact_rows):
    """Assert that the last column is within 3% or within 1, and all others match exactly."""
    rows = estimated_df.collect()
    assert len(rows) == len(exact_rows)
    expected = {row[:-1]: pytest.approx(row[-1], rel=0.03, abs=1) for row in exact_rows}
    assert {row[:-1]: row[-1] for row in rows} == expected


def test_approx_ratings_profile(spark, data_dir):
    sql = f"""
        SELECT *, (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM ratings))
        FROM ({ratings.RATINGS_PROFILE_SQL})
    """
    [exact] = fetch_exact_rows(sql, data_dir)
    [estimated] = ratings.ratings_profile_approx(spark, data_dir).collect()
    assert estimated.n_ratings == exact[0]
    assert tuple(estimated) == pytest.approx(exact, rel=0.03)


def test_estimate_combinations_counts_nulls_in_either_column(spark):
    df = spark.createDataFrame(
        [(None, 5), (5, None), (None, None), (5, 5)] * 2, "a int, b int"
    )
    assert df.agg(estimate_combinations("a", "b")).first()[0] == 4


def test_approx_distinct_raters_per_movie(spark, data_dir):
    sql = (
        f"SELECT movie_id, title, n_ratings, n_users FROM ({ratings.MOVIE_SUMMARY_SQL})"
    )
    estimated_df = ratings.movie_raters_approx(spark, data_dir)
    assert_last_column_close(estimated_df, fetch_exact_rows(sql, data_dir))


def test_load_summaries_deduplicate_users_and_upsert_idempotently(spark, tmp_path):
    path = str(tmp_path / "summaries")
    for load_id, user_range in [
        ("first", (0, 60)),
        ("second", (40, 100)),
        ("second", (40, 100)),
    ]:
        ratings_df = spark.range(*user_range).selectExpr(
            "id AS user_id", "1L AS movie_id"
        )
        rater_summaries.upsert_load_summary(ratings_df, path, load_id)
    movies_df = spark.createDataFrame([(1, "Only")], "movie_id bigint, title string")
    assert_same_rows(
        rater_summaries.estimate_raters(spark, path, movies_df), [(1, "Only", 120, 100)]
    )


def test_rater_summary_job_matches_approx_query(spark, odd_dir, tmp_path):
    summary_dir = str(tmp_path / "summaries")
    report_dir = str(tmp_path / "report")
    rater_summaries.run(spark, table_path(odd_dir, "ratings"), summary_dir, "all")
    report_df = rater_summaries.report(
        spark, summary_dir, table_path(odd_dir, "movies"), report_dir
    )
    assert_same_rows(report_df, ratings.movie_raters_approx(spark, odd_dir))


def test_approx_unique_word_count(spark, data_dir):
    sql = f"""
        SELECT file_name, count(word), count(DISTINCT word)
        FROM (SELECT DISTINCT file_name FROM text_lines)
        LEFT JOIN ({words.LETTER_WORDS_SQL}) USING (file_name)
        GROUP BY ROLLUP (file_name)
    """
    estimated_df = words.unique_word_count_approx(spark, data_dir)
    assert_last_column_close(estimated_df, fetch_exact_rows(sql, data_dir))


def test_approx_frequent_words(spark, data_dir):
    sql = f"SELECT word, count(*) FROM ({words.LETTER_WORDS_SQL}) GROUP BY word"
    counts = dict(fetch_exact_rows(sql, data_dir))
    n_total = sum(counts.values())
    estimates = words.frequent_words_approx(spark, data_dir).collect()
    assert {row.word for row in estimates} >= {
        w for w, n in counts.items() if 1000 * n >= n_total
    }
    for row in estimates:
        assert row.n_total == n_total
        assert 0 <= row.n - counts[row.word] < n_total / 3000


def test_frequent_values_finds_value_at_threshold_in_high_cardinality_data(spark):
    df = spark.range(200_000, numPartitions=300).selectExpr(
        "if(id % 100 = 0, -1, id) AS x"
    )
    [heavy_hitter] = frequent_values(df, "x", one_in=100).collect()
    assert (heavy_hitter.x, heavy_hitter.n_total) == (-1, 200_000)
    assert 2000 <= heavy_hitter.n < 2000 * 4 / 3


def test_approx_median_prices(spark, data_dir):
    prices = defaultdict(list)
    for sale in parse_sales(load_table(spark, data_dir, "retail_csv")).collect():
        prices[sale.product].append(float(sale.price))
    estimates = files.product_median_price_approx(spark, data_dir).collect()
    assert len(estimates) == len(prices)
    for product, n_sales, median in estimates:
        assert n_sales == len(prices[product])
        assert median in prices[product]
        assert sum(price <= median for price in prices[product]) >= 0.495 * n_sales
        assert sum(price >= median for price in prices[product]) >= 0.495 * n_sales


def test_approx_median_with_many_distinct_prices(spark):
    sales_df = spark.range(300_000, numPartitions=7).select(
        F.lit("Milk").alias("product"), (F.col("id") * 7919 % 300_000).alias("price")
    )
    assert estimate_median_prices(sales_df).first().median_price == pytest.approx(
        150_000, abs=600
    )


def test_approx_distinct_transactions_per_user(spark, data_dir):
    sql = """
        SELECT user_id, count(*), count(DISTINCT txn_id)
        FROM bank_transactions WHERE user_id IS NOT NULL GROUP BY user_id
    """
    estimated_df = streams.stream_distinct_transactions_approx(spark, data_dir)
    assert_last_column_close(estimated_df, fetch_exact_rows(sql, data_dir))
