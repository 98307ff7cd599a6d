"""Deduplication and aggregation of bank transactions from an at-least-once feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_lookups, materialise_lookup

CLOSING_KIND = "close"


def first_delivery_aggregates(deliveries_df: DataFrame) -> list[Column]:
    """Build aggregates that select each column from the earliest delivery of a ``txn_id``."""
    value_cols = [column for column in deliveries_df.columns if column != "txn_id"]
    return [F.min_by(column, "received_at").alias(column) for column in value_cols]


def deduplicate_transactions(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate by ``txn_id``, keeping the record with the earliest ``received_at``."""
    return deliveries_df.groupBy("txn_id").agg(
        *first_delivery_aggregates(deliveries_df)
    )


def summarise_holder_activity(
    holders_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Compute the distinct transaction count, net amount and last transaction time per holder.

    Holders with no transactions are included.
    """
    activity_df = (
        deduplicate_transactions(deliveries_df)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_transactions"),
            F.sum("amount_cents").alias("net_cents"),
            F.max("txn_time").alias("last_txn_time"),
        )
    )
    report_df = holders_df.select("user_id").join(activity_df, "user_id", "left")
    return report_df.fillna(0, ["n_transactions", "net_cents"])


def balance_changes(transactions: DataFrame) -> DataFrame:
    """Compute each user's balance delta from a batch of new transactions, in arrival order.

    A closing transaction resets the balance (``_restarted``) and the next transaction opens a new
    one; if none follows, the balance is marked ``_removed``. Only transactions after the last close
    contribute, so the result is a sum and needs no sort, however many transactions a user has.
    """
    arrival_order = F.struct("received_at", "txn_id")
    last_close_df = materialise_lookup(
        transactions.filter(F.col("kind") == CLOSING_KIND)
        .groupBy("user_id")
        .agg(F.max(arrival_order).alias("last_closing"))
    )
    affects_balance = F.col("last_closing").isNull() | (
        arrival_order > F.col("last_closing")
    )
    return (
        join_lookups(transactions, {"user_id": last_close_df}, "left")
        .groupBy("user_id")
        .agg(
            F.count_if(affects_balance).alias("n_transactions"),
            F.nvl(
                F.sum(F.when(affects_balance, F.col("amount_cents"))), F.lit(0)
            ).alias("balance_cents"),
            F.min(F.when(affects_balance, F.col("received_at"))).alias("open_since"),
            F.every(~affects_balance).alias("_removed"),
            F.some(F.isnotnull("last_closing")).alias("_restarted"),
        )
    )


def combine_balances(earlier: Column, later: Column) -> Column:
    """Merge two consecutive ``balance_changes`` rows, given as structs, into a single struct."""
    accumulated = (
        later.withField(
            "n_transactions", earlier["n_transactions"] + later["n_transactions"]
        )
        .withField("balance_cents", earlier["balance_cents"] + later["balance_cents"])
        .withField("open_since", F.least(earlier["open_since"], later["open_since"]))
        .withField("_restarted", earlier["_restarted"])
    )
    return F.when(later["_restarted"], later).otherwise(accumulated)
