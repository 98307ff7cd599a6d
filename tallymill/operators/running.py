"""Running totals and exact medians that do not require a group to fit in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.workspace import truncate_lineage


def with_running_totals(
    df: DataFrame,
    sum_cols: Sequence[str],
    order_by: Column,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<column>`` (including the current row) and ``total_<column>`` per group.

    ``order_by`` must be unique within a group, as in a histogram, and ``sum_cols`` must be non-null.

    Rows are range partitioned into roughly equal partitions, and each is summed independently.
    Only the first and last group of a partition can span other partitions, so the broadcast
    offsets have at most two rows per shuffle partition.
    """
    partitioned = df.repartitionByRange(*group_by, order_by).withColumns(
        {
            "_slice": F.spark_partition_id(),
            "_group": F.struct(*(group_by or [F.lit(0)])),
        }
    )
    window = Window.partitionBy("_slice", *group_by)
    running_window = window.orderBy(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = truncate_lineage(
        partitioned.select(
            "*",
            *(
                F.sum(column).over(running_window).alias(f"running_{column}")
                for column in sum_cols
            ),
            *(
                F.sum(column).over(window).alias(f"total_{column}")
                for column in sum_cols
            ),
        )
    )
    adjusted_cols = {}
    for column in sum_cols:
        offset = F.coalesce(f"_before_{column}", F.lit(0))
        adjusted_cols[f"running_{column}"] = F.col(f"running_{column}") + offset
        adjusted_cols[f"total_{column}"] = F.coalesce(
            f"_overall_{column}", f"total_{column}"
        )
    return (
        local_sums.join(
            F.broadcast(_compute_partition_offsets(local_sums, sum_cols)),
            ["_slice", "_group"],
            "left",
        )
        .withColumns(adjusted_cols)
        .select(*df.columns, *adjusted_cols)
    )


def _compute_partition_offsets(
    local_sums: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum each partition's first and last group over preceding partitions and all partitions."""
    subtotals = F.struct(
        "_group", *(F.col(f"total_{column}").alias(column) for column in sum_cols)
    )
    boundary_groups = (
        local_sums.groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(subtotals), F.max(subtotals))).alias("ends")
        )
        .select("_slice", F.inline("ends"))
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return boundary_groups.select(
        "_slice",
        "_group",
        *(
            F.sum(column).over(preceding_window).alias(f"_before_{column}")
            for column in sum_cols
        ),
        *(
            F.sum(column).over(group_window).alias(f"_overall_{column}")
            for column in sum_cols
        ),
    )


def describe_values(
    df: DataFrame, value_col: str, group_by: Sequence[str]
) -> DataFrame:
    """Return ``n``, ``total``, ``lowest``, ``highest`` and the exact ``median`` per group.
    ``value_col`` must not contain nulls.

    Builds a histogram of the values, then finds the median from its cumulative counts.
    """
    histogram = df.groupBy(*group_by, value_col).agg(F.count("*").alias("n"))
    cumulative = with_running_totals(histogram, ["n"], F.col(value_col), group_by)
    running_n = F.col("running_n")
    total_n = F.col("total_n")
    is_middle = (2 * running_n >= total_n) & (2 * (running_n - F.col("n")) <= total_n)
    middle_value = F.when(is_middle, F.col(value_col))
    return cumulative.groupBy(*group_by).agg(
        F.sum("n").alias("n"),
        F.sum(F.col(value_col) * F.col("n")).alias("total"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
        ((F.min(middle_value) + F.max(middle_value)) / 2).alias("median"),
    )
