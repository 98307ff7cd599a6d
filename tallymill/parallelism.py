"""Utilities for estimating input sizes, tuning partitions and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MEBIBYTE = 1 << 20
ROW_GROUP_BYTES = 128 * MEBIBYTE
# Target compressed bytes per task. The rows take 10-20x as much space in a hash table.
TASK_BYTES = 16 * MEBIBYTE
# Rows expand to several times their Parquet size when joined and shuffled.
SHUFFLE_EXPANSION_FACTOR = 8


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a batch DataFrame, without executing it."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast join threshold."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row processing.

    A Parquet row group is read by one task, so an input of one or two row groups leaves most cores
    idle. Larger inputs, and those with at least one file per core, already have enough input splits
    and are returned without a shuffle.
    """
    if rows.isStreaming or not MEBIBYTE < estimated_bytes(rows) < 2 * ROW_GROUP_BYTES:
        return rows
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if len(rows.inputFiles()) >= n_cores else rows.repartition(n_cores)


def shuffle_partition_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Return Spark settings that scale partition count, rather than size, with the input.

    Adaptive query execution coalesces small shuffle partitions but never splits those of an
    aggregation, so the initial partition count must be high enough.
    """
    configured_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = SHUFFLE_EXPANSION_FACTOR * input_bytes // TASK_BYTES
    return {
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(configured_partitions, required_partitions)
        ),
    }


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one Spark action per item concurrently, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
