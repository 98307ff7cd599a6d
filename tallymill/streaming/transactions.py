"""Per-user metrics over a bank transaction stream with late, out-of-order and duplicate events.

Rows with a null ``user_id`` are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.sketches import estimate_distinct
from tallymill.operators.transactions import (
    balance_changes,
    combine_balances,
    first_delivery_aggregates,
)
from tallymill.schemas import TRANSACTIONS
from tallymill.sources.stored import KeyedTable, keep_max_row, newest
from tallymill.streaming.job import TableStreamJob
from tallymill.streaming.state import KeyedState, MergeableRule, StateRule

BALANCES_SCHEMA = (
    "user_id bigint, n_transactions bigint, balance_cents bigint, open_since timestamp"
)
BALANCE_RULE = MergeableRule(balance_changes, combine_balances)


class DistinctTransactions(TableStreamJob):
    """Compute the exact number of distinct transactions per user.

    A duplicate can arrive at any time, so every (user, transaction) pair stays in Spark's state
    store. State is partitioned by pair, which spreads high-volume users across all tasks.
    """

    input_layout = TRANSACTIONS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "user_id bigint, n_transactions bigint"
        self.table = KeyedTable(spark, f"{folder}/counts", schema, ["user_id"], F.sum)

    def transform(self, stream: DataFrame) -> DataFrame:
        return _drop_null_users(stream).select("user_id", "txn_id").dropDuplicates()

    def publish(self, batch: DataFrame, version: int) -> None:
        self.table.merge(
            batch.select("user_id", F.lit(1).alias("n_transactions")), version
        )


class EstimatedTransactions(TableStreamJob):
    """Count deliveries per user and estimate distinct transactions with a bounded-size sketch."""

    input_layout = TRANSACTIONS
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "user_id bigint, n_deliveries bigint, n_transactions bigint"
        self.table = KeyedTable(
            spark, f"{folder}/estimates", schema, ["user_id"], newest
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            _drop_null_users(stream)
            .groupBy("user_id")
            .agg(
                F.count("*").alias("n_deliveries"),
                estimate_distinct("txn_id").alias("n_transactions"),
            )
        )

    def publish(self, batch: DataFrame, version: int) -> None:
        self.table.merge(batch, version)


class LastTransactions(TableStreamJob):
    """Track each user's latest transaction by event time (nulls lowest), ID, then arrival time."""

    input_layout = TRANSACTIONS

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        keep_latest = keep_max_row(
            "txn_time", "txn_id", "received_at", "kind", "amount_cents"
        )
        self.table = KeyedTable(
            spark, f"{folder}/latest", TRANSACTIONS.schema, ["user_id"], keep_latest
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return _drop_null_users(stream)

    def publish(self, batch: DataFrame, version: int) -> None:
        self.table.merge(batch, version)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "user_id", "txn_id", "txn_time", "kind", "amount_cents"
        )


class OpenBalances(KeyedState):
    """Maintain a running balance per user until the account is closed.

    Batches must arrive in ``received_at`` order. Transactions are deduplicated, so ``rule``
    receives only the earliest delivery of each.
    """

    input_layout = TRANSACTIONS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: StateRule | MergeableRule = BALANCE_RULE,
    ) -> None:
        super().__init__(spark, folder, "user_id", BALANCES_SCHEMA, rule)

    def transform(self, stream: DataFrame) -> DataFrame:
        # dropDuplicates keeps an arbitrary delivery within a batch, not the earliest. Use it only
        # to flag new IDs, so Spark's state store holds only IDs.
        new_ids = (
            stream.select("txn_id").dropDuplicates().withColumn("is_new", F.lit(True))
        )
        return stream.unionByName(new_ids, allowMissingColumns=True)

    def publish(self, batch: DataFrame, version: int) -> None:
        earliest_aggs = first_delivery_aggregates(batch.drop("is_new"))
        deduplicated = batch.groupBy("txn_id").agg(
            *earliest_aggs, F.bool_or("is_new").alias("is_new")
        )
        super().publish(deduplicated.filter("is_new").drop("is_new"), version)


def _drop_null_users(deliveries: DataFrame) -> DataFrame:
    return deliveries.filter(F.isnotnull("user_id"))
