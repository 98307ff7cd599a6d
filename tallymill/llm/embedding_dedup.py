"""Detect near-duplicate embeddings with a pivot-permutation index.

Each distinct vector is represented by its nearest pivots, sorted by distance, and is added to the
posting list of each. Similar vectors have the same nearby pivots, so two vectors in a posting list
form a candidate pair if they share enough pivots. Candidates are verified by exact cosine
similarity (Chávez, Figueroa and Navarro, 2008; Tellez, Chávez and Navarro, 2011).

Each pair is compared only once, in the list of the first shared pivot in the left vector's
permutation. Tasks return counts and spanning forests, so the pairs are never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.components import min_value_in_component
from tallymill.llm.tiles import (
    TILE_KEY,
    partition_into_tiles,
    merge_trees,
    get_side_masks,
    rebatch_by_group,
)
from tallymill.llm.vectors import (
    as_matrix,
    get_count_and_width,
    finite_or_null,
    sample_vectors,
)
from tallymill.operators.joins import join_lookups
from tallymill.workspace import materialise

MAX_BATCH_ELEMENTS = 1 << 20
ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class PermutationIndex:
    """Index parameters. The defaults give about 99% pair recall at a cosine similarity of 0.95.

    Pivots are selected from a sample of size ``pivots_per_root`` times the square root of the
    distinct vector count, capped at ``max_pivots``; all vectors are indexed. The minimum angle
    between pivots is ``separation`` times the maximum angle of a match. If all vectors point in a
    similar direction, lowering it gives more pivots and fewer comparisons, at some loss of recall.
    A longer permutation ``prefix`` or a lower ``min_shared`` improves recall. ``block_bytes`` only
    limits task size.
    """

    prefix: int = 8
    min_shared: int = 2
    pivots_per_root: float = 4.0
    max_pivots: int = 16_384
    separation: float = 3.0
    block_bytes: int = 8 << 20


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    index: PermutationIndex = PermutationIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link candidate pairs whose double-precision cosine similarity is at least ``min_cosine``.

    Returns one row per input row: the id, ``n_links`` (the number of other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the id
    equals ``component_id``).

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Otherwise, identical vectors always link, including duplicate rows. Shorter vectors are
    zero-padded. A row with a null id links normally, but never represents a component and is not
    kept. Empty input produces empty output.
    """
    vector = F.col("vector")
    vectors_df = embeddings.select(
        F.col(id_column).alias("id"), finite_or_null(vector_column).alias("vector")
    )
    # Two hashes make an accidental collision unlikely even among trillions of vectors.
    digest = F.concat_ws(
        ":", F.hex(F.xxhash64(vector)), F.hex(F.xxhash64(F.lit(1), vector))
    )
    vectors_df = materialise(
        vectors_df.withColumn(
            "node", F.when(F.exists(vector, lambda x: x != 0), digest)
        )
    )
    valid_df = vectors_df.filter(F.isnotnull("node"))
    distinct_df = materialise(
        valid_df.groupBy("node", "vector").agg(
            F.min("id").alias("value"), F.count("*").alias("n")
        )
    )

    edges = materialise(_find_similarity_edges(distinct_df, min_cosine, index))
    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("n").alias("n_partners")
    )
    node_components = (
        distinct_df.join(degrees, "node", "left")
        .join(min_value_in_component(distinct_df, edges), "node", "left")
        .select(
            "node",
            (F.col("n") - 1 + F.coalesce("n_partners", F.lit(0))).alias("n_links"),
            F.coalesce("smallest", "value").alias("component_id"),
        )
    )
    clustered_df = join_lookups(
        valid_df.select("node", "id"), {"node": materialise(node_components)}
    ).drop("node")
    invalid_df = vectors_df.filter(F.isnull("node")).select("id", F.lit(0), "id")
    return clustered_df.union(invalid_df).select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def _find_similarity_edges(
    distinct_df: DataFrame, min_cosine: float, index: PermutationIndex
) -> DataFrame:
    """Return, per tile, each linked vector ``a``, its root ``b`` and its linked row count ``n``."""
    n_rows, dim = get_count_and_width(distinct_df)
    n_pivots = min(
        math.ceil(index.pivots_per_root * math.sqrt(n_rows)), index.max_pivots
    )
    sample = _normalize_rows(sample_vectors(distinct_df, n_pivots, dim)).astype(
        np.float32
    )
    min_angle = min(index.separation * math.acos(min_cosine), math.pi / 2)
    pivots = distinct_df.sparkSession.sparkContext.broadcast(
        _select_diverse_pivots(sample, min_angle)
    )

    @F.arrow_udf("array<int>")
    def rank_pivots(vectors: pa.Array) -> pa.Array:
        nearest = _find_nearest_pivots(
            _normalize_rows(as_matrix(vectors, dim)), pivots.value, index.prefix
        )
        offsets = np.arange(len(nearest) + 1) * nearest.shape[1]
        return pa.ListArray.from_arrays(offsets, nearest.ravel())

    def link_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, boundaries in rebatch_by_group(batches, TILE_KEY):
            tiles = (batch[start:end] for start, end in pairwise(boundaries))
            edge_batches = [
                _link_tile(tile, dim, min_cosine, index.min_shared) for tile in tiles
            ]
            yield pa.concat_batches(edge_batches)

    indexed_df = materialise(
        distinct_df.select("node", "vector", "n", rank_pivots("vector").alias("pivots"))
    )
    postings = indexed_df.withColumn("list", F.explode("pivots"))
    block_rows = max(1, index.block_bytes // (8 * (dim + index.prefix)))
    tiles = partition_into_tiles(
        postings, block_rows, [F.col("position"), F.col("node")]
    )
    return tiles.mapInArrow(link_partition, "a string, b string, n long")


def _link_tile(
    tile: pa.RecordBatch, dim: int, min_cosine: float, min_shared: int
) -> pa.RecordBatch:
    unit_vectors = _normalize_rows(as_matrix(tile["vector"], dim))
    permutations = tile["pivots"].flatten().to_numpy().reshape(len(tile), -1)
    n_copies = tile["n"].to_numpy()
    pivot = tile["list"][0].as_py()
    roots = np.arange(len(tile))
    degrees = np.zeros(len(tile), np.int64)
    chunks_by_side = [
        (
            np.split(rows, range(ROWS_PER_BATCH, len(rows), ROWS_PER_BATCH))
            if len(rows)
            else []
        )
        for rows in map(np.flatnonzero, get_side_masks(tile))
    ]
    for left, right in product(*chunks_by_side):
        if left[0] >= right[-1]:
            continue
        i, j = np.nonzero(
            _candidate_pair_mask(permutations, pivot, left, right, min_shared)
        )
        is_similar = (
            _cosine_similarities(unit_vectors[left], unit_vectors[right], i, j)
            >= min_cosine
        )
        a, b = left[i[is_similar]], right[j[is_similar]]
        np.add.at(degrees, a, n_copies[b])
        np.add.at(degrees, b, n_copies[a])
        merge_trees(roots, a, b)
    edges = pa.record_batch(
        [tile["node"], tile["node"].take(roots), degrees], ["a", "b", "n"]
    )
    return edges.filter(degrees > 0)


def _candidate_pair_mask(
    permutations: np.ndarray,
    pivot: int,
    left: np.ndarray,
    right: np.ndarray,
    min_shared: int,
) -> np.ndarray:
    """Flag pairs that share enough pivots, none of which precedes ``pivot`` in the left row."""
    pivot_rank = (permutations[left] == pivot).argmax(axis=1)
    unique_pivots, local_ids = np.unique(
        permutations[np.r_[left, right]], return_inverse=True
    )
    inverted_index = np.zeros((len(unique_pivots), len(right)), bool)
    inverted_index[local_ids[len(left) :], np.arange(len(right))[:, None]] = True

    n_shared = np.zeros((len(left), len(right)), np.uint16)
    is_canonical = left[:, None] < right
    for rank, pivot_ids in enumerate(local_ids[: len(left)].T):
        shares_pivot = inverted_index[pivot_ids]
        n_shared += shares_pivot
        is_canonical &= ~(shares_pivot & (rank < pivot_rank)[:, None])
    return is_canonical & (n_shared >= min(min_shared, permutations.shape[1]))


def _cosine_similarities(
    left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray
) -> np.ndarray:
    """Return dot products of ``left[i]`` and ``right[j]``. A matmul is faster for many pairs."""
    if len(i) * left.shape[1] > MAX_BATCH_ELEMENTS:
        return (left @ right.T)[i, j]
    return np.einsum("ij,ij->i", left[i], right[j])


def _select_diverse_pivots(sample: np.ndarray, min_angle: float) -> np.ndarray:
    """Greedily select unit vectors that are more than ``min_angle`` apart.

    With many pivots in one cluster of near-duplicates, noise would determine their permutations.
    """
    pivots, n_pivots = np.empty_like(sample), 0
    for candidate in sample:
        if (pivots[:n_pivots] @ candidate < math.cos(min_angle)).all():
            pivots[n_pivots] = candidate
            n_pivots += 1
    return pivots[:n_pivots]


def _find_nearest_pivots(
    unit_vectors: np.ndarray, pivots: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` nearest pivots for each unit vector, nearest first."""
    k = min(k, len(pivots))
    nearest = np.empty((len(unit_vectors), k), np.int32)
    batch_size = max(1, MAX_BATCH_ELEMENTS // len(pivots))
    for start in range(0, len(unit_vectors), batch_size):
        distances = (
            -unit_vectors[start : start + batch_size].astype(np.float32) @ pivots.T
        )
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(distances, top_k, axis=1).argsort(axis=1)
        nearest[start : start + batch_size] = np.take_along_axis(top_k, order, axis=1)
    return nearest


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows. Prescaling by a power of two avoids overflow when squaring."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
