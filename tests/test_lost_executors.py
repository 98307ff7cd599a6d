"""Tests that results are unchanged when Spark recomputes lost shuffle outputs."""

import pytest

from tallymill.operators.joins import join_lookups
from tallymill.operators.running import describe_values
from tallymill.operators.splits import random_split
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_map_output_tracker(spark):
    return spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()


def get_shuffle_ids(spark):
    ids = get_map_output_tracker(spark).shuffleStatuses().keys().mkString(" ")
    return set(map(int, ids.split()))


def drop_half_of_shuffle_outputs(spark, shuffle_ids):
    """Unregister half of each shuffle's map outputs to simulate losing one of two executors."""
    tracker = get_map_output_tracker(spark)
    for shuffle_id in filter(tracker.containsShuffle, shuffle_ids):
        map_statuses = tracker.shuffleStatuses().apply(shuffle_id).mapStatuses()
        for map_index in range(0, len(map_statuses), 2):
            tracker.unregisterMapOutput(
                shuffle_id, map_index, map_statuses[map_index].location()
            )


def salted_join(rows):
    return join_lookups(rows, {"key": rows.sparkSession.range(50).toDF("key")}, "left")


def medians(rows):
    return describe_values(rows, "value", ["key"])


def drawn_sides(rows):
    return random_split(rows).rows.groupBy("value", "split_name").count()


@pytest.mark.parametrize("operator", [salted_join, medians, drawn_sides])
def test_recomputed_shuffles_produce_same_rows(spark, operator):
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id % 100) AS key", "id % 500 AS value"
    )
    existing_shuffle_ids = get_shuffle_ids(spark)
    result_df = operator(skewed_df.repartition(6))
    expected = result_df.collect()
    epoch = get_map_output_tracker(spark).getEpoch()
    drop_half_of_shuffle_outputs(spark, get_shuffle_ids(spark) - existing_shuffle_ids)
    assert get_map_output_tracker(spark).getEpoch() > epoch
    assert_same_rows(result_df, expected)
