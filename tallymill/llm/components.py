"""Connected components using only DataFrame operations.

Implements randomised contraction (Bögeholz, Brand and Todor, 2020): nodes are ranked randomly, each
is mapped to the minimum-rank node in its neighbourhood, and the edges are relabelled. The graph
shrinks by a constant factor, so the step count is logarithmic in the largest component's size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_lookups
from tallymill.workspace import materialise

# Reuse each ranking for a few steps so stars and dense clusters contract into minimum-rank nodes.
STEPS_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``, ``b`` with its ``component`` (a representative node).

    Edges are undirected and deduplicated. Self-loops and edges with a null endpoint are ignored.
    Every step is materialised in the workspace. Skew from high-degree nodes is handled by partial
    aggregation before the shuffle and by Spark's adaptive skew join.
    """
    edges = materialise(_normalize_edges(edges))
    parent_maps: list[DataFrame] = []
    while not edges.isEmpty():
        parents = materialise(
            _select_parents(edges, seed=len(parent_maps) // STEPS_PER_ORDER)
        )
        for endpoint in ("a", "b"):
            joined = edges.join(parents.withColumnRenamed("node", endpoint), endpoint)
            edges = joined.drop(endpoint).withColumnRenamed("parent", endpoint)
        edges = materialise(_normalize_edges(edges))
        parent_maps.append(parents)
    if not parent_maps:
        return edges.toDF("node", "component")
    labels = parent_maps.pop().toDF("node", "component")
    for parents in reversed(parent_maps):
        labels = parents.join(
            labels.toDF("parent", "component"), "parent", "left"
        ).select("node", F.coalesce("component", "parent").alias("component"))
    return materialise(labels) if parent_maps else labels


def min_value_in_component(values: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its component's minimum ``value`` as ``smallest``.

    ``values`` must have at most one row per ``node``. Components without a value are omitted.
    """
    labels = connected_components(edges)
    min_values = (
        labels.join(values, "node")
        .groupBy("component")
        .agg(F.min("value").alias("smallest"))
    )
    return join_lookups(labels, {"component": materialise(min_values)}).select(
        "node", "smallest"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _select_parents(edges: DataFrame, seed: int) -> DataFrame:
    def with_rank(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(with_rank("a"), with_rank("b")).alias("first"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("first.node", "first.rank").alias("parent")
    )
