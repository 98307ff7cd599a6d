"""Bounded-memory approximate aggregations using Spark's mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName

# 2**14 registers: at most 16 KiB per sketch and a standard error of 0.8%. Low-cardinality sets are
# stored as lists of hashes, which take a few bytes per value and are nearly exact.
REGISTER_BITS = 14
# Per-partition sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 256


def distinct_sketch(column: ColumnOrName) -> Column:
    """Aggregate a column's non-null IDs or strings into a HyperLogLog sketch."""
    return F.hll_sketch_agg(column, REGISTER_BITS)


def estimate_distinct(column: ColumnOrName) -> Column:
    """Estimate the number of distinct non-null values in a column."""
    return F.hll_sketch_estimate(distinct_sketch(column))


def estimate_combinations(*columns: str) -> Column:
    """Estimate the number of distinct combinations of ``columns``, treating null as a value."""
    return estimate_distinct(
        F.xxhash64(*columns, *(F.isnull(column) for column in columns))
    )


def estimate_union(sketch_col: ColumnOrName) -> Column:
    """Merge a column of HyperLogLog sketches and estimate the cardinality of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Find heavy hitters in one pass: values in at least ``1 / one_in`` of the non-null rows.

    Returns ``column``, its estimated count ``n`` and the exact non-null row count ``n_total``.
    Counts are never underestimated, and any overestimate is less than a third of the threshold,
    so there are no false negatives and the result has fewer than ``1.5 * one_in`` rows.
    """
    max_items_tracked = 8 * one_in
    top_k = math.ceil(1.5 * one_in)
    partial_df = (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global merge would fail on it.
    merged_df = partial_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    counts = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        column, "n"
    )
    return merged_df.select(counts, "n_total").filter(
        F.col("n") * one_in >= F.col("n_total")
    )
