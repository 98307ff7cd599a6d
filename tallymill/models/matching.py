"""Exact top-k maximum inner product search between two tables of vectors.

Scores are computed by matrix multiplication within each task, and only the top ``k`` per query are
emitted as rows. Small item tables are broadcast. Larger ones are split into shards of bounded size,
and the per-shard results are merged.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.models.kernels import (
    MATCHES_SCHEMA,
    find_top_k_matches,
    read_sorted_vectors,
)
from tallymill.operators.joins import join_lookups
from tallymill.operators.ranking import top_k_per_group
from tallymill.parallelism import MEBIBYTE
from tallymill.workspace import materialise

# Per-task memory budget for each table's vectors.
VECTOR_MEMORY = 32 * MEBIBYTE
SCORES_PER_TASK = 10_000_000_000


def find_top_matches(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    length: int,
    k: int,
    vector_memory: int = VECTOR_MEMORY,
) -> DataFrame:
    """Return the top ``k`` items per query as ``query_id``, ``place``, ``item_id`` and ``score``.

    ``place`` is the 1-based rank. Ties are broken by ascending item id.

    Args:
        queries: unique ``query_id`` and a ``vector`` of dimension ``length``.
        items: unique ``item_id`` and a ``vector`` of the same dimension.
        excluded: (``query_id``, ``item_id``) pairs to exclude; duplicates are allowed.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    items = materialise(items, "items")
    n_queries = queries.count()
    n_items = items.count()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, n_queries * n_items // SCORES_PER_TASK)
    vectors_per_task = max(1, vector_memory // (8 * (length + 1)))
    if n_items <= vectors_per_task:
        return _match_broadcast(queries, items, excluded, length, k, n_tasks)
    n_shards = math.ceil(n_items / vectors_per_task)
    n_blocks = math.ceil(max(n_queries / vectors_per_task, n_tasks / n_shards))
    return _match_sharded(queries, items, excluded, length, k, n_blocks, n_shards)


def _match_broadcast(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    length: int,
    k: int,
    n_tasks: int,
) -> DataFrame:
    sc = queries.sparkSession.sparkContext
    table = items.toArrow()
    broadcast_items = sc.broadcast(
        read_sorted_vectors(table["item_id"], table["vector"], length)
    )
    # Each set holds only distinct ids from ``items``, so the item count check bounds its size.
    exclusions = (
        excluded.join(F.broadcast(items.select("item_id")), "item_id", "left_semi")
        .groupBy("query_id")
        .agg(F.collect_set("item_id").alias("excluded"))
    )
    return (
        queries.repartition(n_tasks, "query_id")
        .join(exclusions, "query_id", "left")
        .mapInArrow(
            lambda batches: find_top_k_matches(batches, broadcast_items.value, k),
            MATCHES_SCHEMA,
        )
    )


def _match_sharded(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    length: int,
    k: int,
    n_blocks: int,
    n_shards: int,
) -> DataFrame:
    """Hash-partition queries into blocks and items into shards, and score each block-shard tile."""
    shard = F.pmod(F.hash("item_id"), F.lit(n_shards)).alias("shard")
    block = F.pmod(F.hash("query_id"), F.lit(n_blocks)).alias("block")
    exclusions = (
        join_lookups(excluded, {"item_id": items.select("item_id")}, "left_semi")
        .groupBy("query_id", shard)
        .agg(F.collect_set("item_id").alias("excluded"))
    )
    query_tiles = queries.select(
        "*", block, _explode_range(n_shards).alias("shard")
    ).join(exclusions, ["query_id", "shard"], "left")
    item_tiles = items.select("*", shard, _explode_range(n_blocks).alias("block"))
    schema = to_arrow_schema(StructType.fromDDL(MATCHES_SCHEMA))

    def match_tile(tile_queries: pa.Table, tile_items: pa.Table) -> pa.Table:
        vectors = read_sorted_vectors(
            tile_items["item_id"], tile_items["vector"], length
        )
        return pa.Table.from_batches(
            find_top_k_matches(tile_queries.to_batches(), vectors, k), schema
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        tiled = df.withColumn("tile", F.col("block") * n_shards + F.col("shard"))
        # Tiles are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
        return tiled.repartition(2 * n_blocks * n_shards, "tile").groupBy("tile")

    tiles = group_by_tile(query_tiles).cogroup(group_by_tile(item_tiles))
    shard_matches = tiles.applyInArrow(match_tile, MATCHES_SCHEMA)
    return top_k_per_group(
        shard_matches, ["query_id"], [F.desc("score"), F.asc("item_id")], k
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
