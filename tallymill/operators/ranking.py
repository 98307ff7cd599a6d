"""Top-k selection and ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.running import with_running_totals
from tallymill.workspace import truncate_lineage


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered in ``place``. Each task emits at most ``k`` rows."""
    # A limit leaves its rows in a single partition, so this window spans exactly those rows.
    window = Window.partitionBy(F.spark_partition_id()).orderBy(*order_by)
    return (
        df.orderBy(*order_by).limit(k).withColumn("place", F.row_number().over(window))
    )


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group by ``order_by``, numbered in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """Add the rank ``place``: one plus the number of rows with a greater ``count_col``.

    Ranks are computed per distinct count and broadcast. Counts that sum to N have at most
    sqrt(2N) + 1 distinct values, or about 1.4 million when N is a trillion.
    """
    df = truncate_lineage(df)
    histogram = df.groupBy(count_col).agg(F.count("*").alias("tied"))
    ranks = with_running_totals(histogram, ["tied"], F.desc(count_col)).select(
        count_col, (F.col("running_tied") - F.col("tied") + 1).alias("place")
    )
    return df.join(F.broadcast(ranks), count_col).select(*df.columns, "place")
