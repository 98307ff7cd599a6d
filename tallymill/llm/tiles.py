"""Pairwise comparison within posting lists, in bounded-size tasks and without emitting pairs.

A list that is too long for one task is split into blocks, and each pair of blocks forms a tile.
A task emits its matches as a spanning forest, which has fewer edges than the tile has rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import join_lookups
from tallymill.workspace import materialise

TILE_KEY = ("list", "low_block", "high_block")


def partition_into_tiles(
    postings: DataFrame, block_rows: int, order_by: Sequence[Column]
) -> DataFrame:
    """Repartition postings into sorted tiles.

    ``postings`` needs a ``list`` column and a ``node`` column that is unique within each list.
    Other columns are passed through.

    Each pair in a list is compared in exactly one tile, with one row marked ``is_left`` and the
    other ``is_right``; in a single-block tile, rows have both flags. Blocks hold up to roughly
    ``block_rows`` rows and are ranges of ``position``, a hash of the node, so the left/right order
    of two nodes is consistent across lists.
    """
    block_counts = postings.groupBy("list").agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    oversized_lists = materialise(block_counts.filter(F.col("n_blocks") > 1))
    block = F.shiftright(F.col("position") * F.col("n_blocks"), 31)
    other_block = F.col("other")
    return (
        join_lookups(postings, {"list": oversized_lists}, "left")
        .fillna(1, ["n_blocks"])
        .withColumn("position", F.shiftrightunsigned(F.xxhash64("node"), 33))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            *postings.columns,
            "position",
            F.least(block, other_block).alias("low_block"),
            F.greatest(block, other_block).alias("high_block"),
            (block <= other_block).alias("is_left"),
            (block >= other_block).alias("is_right"),
        )
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, *order_by)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by numeric ``keys`` so that no group spans multiple batches.

    Yields each batch with its group boundaries, from 0 to its row count.
    """
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        key_columns = [combined[key].to_numpy() for key in keys]
        key_changed = np.any(
            [values[1:] != values[:-1] for values in key_columns], axis=0
        )
        boundaries = np.r_[0, np.flatnonzero(key_changed) + 1]
        if len(boundaries) > 1:
            yield combined.slice(0, boundaries[-1]), boundaries
        pending = combined.slice(boundaries[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def get_side_masks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``is_left`` and ``is_right`` boolean masks for a batch of tile rows."""
    left, right = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("is_left", "is_right")
    )
    return left, right


def merge_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union rows ``left[i]`` and ``right[i]``, updating each row's union-find root in place."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
