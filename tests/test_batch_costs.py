"""Test that micro-batch shuffle volume scales with batch size, not with model or state size."""

from contextlib import contextmanager

import pytest

from tallymill.models.factors import FactorModel
from tallymill.streaming.ratings import ErrorMonitor
from tallymill.streaming.state import KeyedState
from tallymill.streaming.transactions import OpenBalances
from tests.comparison import assert_same_rows

N_USERS = 20_000


@pytest.fixture(autouse=True)
def no_automatic_broadcasts(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@contextmanager
def shuffling_little(spark, group):
    """Assert that the block triggers a shuffle and no stage writes more than 100 shuffle records."""
    sc = spark.sparkContext
    sc.setJobGroup(group, "one small batch")
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = [tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group)]
    attempts = [
        status_store.lastStageAttempt(stage_id)
        for job in jobs
        for stage_id in job.stageIds
    ]
    assert 0 < max(attempt.shuffleWriteRecords() for attempt in attempts) <= 100


def disable_full_state_rewrite(job):
    """Treat the stored state as too large to be rewritten with every batch."""
    job.table._due_for_rewrite = lambda parts: []


def test_scoring_small_batch_does_not_shuffle_model(spark, tmp_path):
    factors_df = spark.range(N_USERS).selectExpr(
        "id AS entity_id", "array(2D) AS factors"
    )
    FactorModel(factors_df, factors_df, 1).save(str(tmp_path / "model"))
    job = ErrorMonitor(spark, str(tmp_path), train=None)
    with shuffling_little(spark, "monitor"):
        job.publish(
            spark.sql("SELECT 'f' file_name, 7L user_id, 8L movie_id, 1D rating"), 1
        )
    assert_same_rows(job.result(), [("f", 1, 1, 1, 3.0)])


def test_small_transaction_batch_does_not_shuffle_all_balances(spark, tmp_path):
    job = OpenBalances(spark, str(tmp_path))
    disable_full_state_rewrite(job)
    deposits_df = spark.range(N_USERS).selectExpr(
        "id AS txn_id",
        "id AS user_id",
        "timestamp_seconds(id) AS received_at",
        "'deposit' AS kind",
        "5L AS amount_cents",
        "true AS is_new",
    )
    job.publish(deposits_df, 1)
    with shuffling_little(spark, "balances"):
        job.publish(deposits_df.filter("user_id = 7"), 2)
    assert_same_rows(
        job.result().groupBy("balance_cents").count(), [(5, N_USERS - 1), (10, 1)]
    )


def test_custom_state_update_does_not_shuffle_unaffected_keys(spark, tmp_path):
    def update_totals(batch_df, state_df):
        return batch_df.union(state_df).groupBy("key").sum("n").toDF("key", "n")

    job = KeyedState(spark, str(tmp_path), "key", "key bigint, n bigint", update_totals)
    disable_full_state_rewrite(job)
    increments_df = spark.range(N_USERS).selectExpr("id AS key", "1L AS n")
    for version in (1, 2):
        job.publish(increments_df, version)
    with shuffling_little(spark, "any rule"):
        job.publish(increments_df.filter("key = 7"), 3)
    assert_same_rows(job.result().groupBy("n").count(), [(2, N_USERS - 1), (3, 1)])
