"""Tests that skew-aware operators match reference results and spread hot keys across partitions."""

import random
import statistics
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallymill.models.factors import FactorModel
from tallymill.models.matrix import RatingMatrix
from tallymill.operators.joins import SALT_COLUMN, SALTABLE_JOINS, HotKeys, join_lookups
from tallymill.operators.ranking import top_k, with_rank_by_count
from tallymill.operators.roc import area_under_roc
from tallymill.operators.running import describe_values, with_running_totals
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return data where half the rows are duplicates with key 7 and a tenth have a null key."""
    return spark.range(4000, numPartitions=40).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 <> 1 THEN id % 500 END AS key",
        "if(id % 2 = 0, 0, id) AS value",
    )


@pytest.mark.parametrize("how", SALTABLE_JOINS)
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup = spark.range(300).selectExpr("id AS key", "-id AS extra")
    assert_same_rows(
        join_lookups(skewed, {"key": lookup}, how), skewed.join(lookup, "key", how)
    )


def test_join_spreads_hot_key_duplicates_across_partitions(spark, skewed):
    joined = join_lookups(skewed, {"key": spark.range(500).toDF("key")}).filter(
        "key = 7"
    )
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == skewed.filter("key = 7").count() >= 2000
    assert max(sizes) <= 700


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_join_spreads_null_keys_across_partitions(spark):
    df = spark.range(8000).selectExpr("if(id % 2 = 0, id, NULL) AS key", "id AS value")
    assert (
        max_partition_rows(
            join_lookups(df, {"key": spark.range(8000).toDF("key")}, "left")
        )
        < 1200
    )


def test_recommendation_title_join_spreads_hot_movie_across_partitions(spark):
    users = spark.range(4000).selectExpr("id AS entity_id", "array(1D) AS factors")
    movies = spark.range(5).selectExpr(
        "id AS entity_id", "array(double(id)) AS factors"
    )
    catalogue = spark.range(5).selectExpr("id AS movie_id", "string(id) AS title")
    seen = spark.range(1).selectExpr("id AS user_id", "id AS movie_id")
    top_movies = FactorModel(users, movies, 1).recommend(catalogue, seen, k=1)
    assert_same_rows(top_movies.groupBy("title").count(), [("4", 4000)])
    assert max_partition_rows(top_movies) < 1400


def test_hot_movie_is_split_across_blocks_and_vectors_are_sent_once_per_block(
    spark, monkeypatch
):
    monkeypatch.setattr("tallymill.models.matrix.MOST_RATINGS_PER_TASK", 1000)
    monkeypatch.setattr("tallymill.models.matrix.PAIRS_PER_PIECE", 50)
    ratings = spark.range(6000).selectExpr(
        "id div 3 AS user_id",
        "if(id % 3 = 0, -1, id % 200) AS movie_id",
        "3D AS rating",
    )
    movies = spark.range(-1, 200).selectExpr("id AS entity_id", "array(1D) AS factors")
    with RatingMatrix(ratings) as matrix:
        pairs = matrix.blocks("movie_id", 8).pieces.select(F.explode("partner_id"))
        assert pairs.count() == 6000 and max_partition_rows(pairs) < 1500
        received = matrix.blocks("user_id", 8).with_vectors(
            movies, lambda _, vectors: vectors.select(["entity_id"]), "entity_id bigint"
        )
        assert 201 <= received.count() <= 6 * 201


def test_only_hot_keys_are_salted(skewed):
    salted = HotKeys.find(skewed, "key").salt(skewed, ["value"]).dropna()
    assert_same_rows(
        salted.filter(F.col(SALT_COLUMN) != 0).select("key").distinct(), [(7,)]
    )


def test_salted_join_rejects_unsupported_join_type(skewed):
    with pytest.raises(ValueError, match="salted join"):
        HotKeys.find(skewed, "key").join(skewed, skewed, "full")


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(0)
    sizes = {None: 150, "huge": 900, "one": 1, "some": 40, "z": 200}
    amounts = {
        group: [rng.randrange(-5, 9) for _ in range(n)] for group, n in sizes.items()
    }
    expected = [
        (group, -position, amount, running_total, sum(values))
        for group, values in amounts.items()
        for position, (amount, running_total) in enumerate(
            zip(values, accumulate(values))
        )
    ]
    df = spark.createDataFrame(
        [row[:3] for row in expected], "g string, at int, n bigint"
    )
    assert_same_rows(with_running_totals(df, ["n"], F.desc("at"), ["g"]), expected)


def test_medians_are_exact(spark):
    rng = random.Random(1)
    groups = defaultdict(list)
    for _ in range(1500):
        groups[rng.choice([0, rng.randrange(200)])].append(rng.randrange(-300, 300) / 4)
    rows = [(group, value) for group, values in groups.items() for value in values]
    assert_same_rows(
        describe_values(spark.createDataFrame(rows, "g int, x double"), "x", ["g"]),
        [
            (
                group,
                len(values),
                sum(values),
                min(values),
                max(values),
                statistics.median(values),
            )
            for group, values in groups.items()
        ],
    )


def test_rank_by_count_and_top_k_handle_ties(spark):
    df = spark.createDataFrame(
        [("a", 5), ("b", 9), ("c", 5), ("d", 0)], "name string, n bigint"
    )
    assert_same_rows(with_rank_by_count(df, "n").drop("n"), zip("bacd", [1, 2, 2, 4]))
    assert_same_rows(
        top_k(df, [F.desc("n"), F.asc("name")], 3).drop("n"), zip("bac", [1, 2, 3])
    )


def test_area_under_roc_matches_pairwise_concordance(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(25) / 2, rng.randrange(2), rng.randrange(1, 5))
        for _ in range(120)
    ]
    positives, negatives = (
        [
            score
            for score, label, weight in rows
            if label == target_label
            for _ in range(weight)
        ]
        for target_label in (1, 0)
    )
    expected_auc = statistics.fmean(
        (p > n) + (p == n) / 2 for p in positives for n in negatives
    )
    df = spark.createDataFrame(rows, "score double, label int, copies bigint")
    assert_same_rows(
        area_under_roc(df, "score", "label", copies="copies"),
        [(len(positives), len(negatives), expected_auc)],
    )
