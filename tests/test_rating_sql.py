"""Tests that user-supplied SQL runs once, with a task count that scales with table size."""

import pytest

from tallymill.jobs.recommender import answer_sql
from tallymill.plans.ratings import GENRE_YEAR_QUERY, rating_sql_job
from tallymill.sources.tables import table_path
from tests.comparison import assert_same_rows


def write_tables(spark, data_dir, n_ratings):
    paths = table_path(str(data_dir), "ratings"), table_path(str(data_dir), "movies")
    spark.range(n_ratings, numPartitions=1).selectExpr(
        "xxhash64(id DIV 2) AS user_id",
        "id % 2 AS movie_id",
        "id % 2 + 3D AS rating",
        "0L AS unix_time",
    ).write.parquet(paths[0])
    movies = [(0, "First", "Drama|Comedy|Drama"), (1, "Second", "Drama|")]
    spark.createDataFrame(movies, ["movie_id", "title", "genres"]).write.parquet(
        paths[1]
    )
    return paths


def test_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr("tallymill.parallelism.TASK_BYTES", 1 << 16, raising=False)
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    max_partition_users_sql = """
        SELECT max(n) FROM (
            SELECT count(*) AS n FROM (SELECT DISTINCT user_id FROM ratings)
            GROUP BY spark_partition_id()
        )
    """
    original_conf = spark.conf.getAll
    [small], [large] = (
        answer_sql(
            spark, *write_tables(spark, tmp_path / str(n), n), max_partition_users_sql
        )
        for n in (100_000, 500_000)
    )
    assert large.first()[0] < 2 * small.first()[0]
    assert spark.conf.getAll == original_conf


def test_displayed_result_is_not_recomputed(spark, tmp_path):
    paths = write_tables(spark, tmp_path, 10)
    [result] = answer_sql(spark, *paths, "SELECT sum(rating) FROM ratings")
    spark.range(0).write.parquet(paths[0], mode="overwrite")
    assert_same_rows(result, [(35.0,)])


def test_results_preserve_order_and_allow_arbitrary_columns(spark, tmp_path):
    _, ordered, empty = answer_sql(
        spark,
        *write_tables(spark, tmp_path, 100),
        "CREATE OR REPLACE TEMPORARY VIEW liked AS SELECT * FROM ratings WHERE rating > 3",
        "SELECT user_id, user_id, NULL FROM liked ORDER BY 1 DESC",
        "SELECT * FROM movies WHERE false",
    )
    rows = list(map(tuple, ordered.collect()))
    assert len(rows) == 50 and rows == sorted(rows, reverse=True)
    assert empty.collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_genre_year_query_aggregates_without_expand_operator(spark, tmp_path):
    write_tables(spark, tmp_path, 10)
    assert_same_rows(
        rating_sql_job(spark, str(tmp_path)),
        [
            ("Drama", 1970, 10, 5, 2, 3.0, 4.0, 3.5),
            ("Comedy", 1970, 5, 5, 1, 3.0, 3.0, 3.0),
        ],
    )
    plan = spark.sql(GENRE_YEAR_QUERY)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan
