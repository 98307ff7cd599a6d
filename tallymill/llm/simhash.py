"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pivot distance tables.

Each distinct fingerprint gets a row of Hamming distances to fixed reference fingerprints. By the
triangle inequality, two fingerprints within ``d`` bits differ by at most ``d`` in every coordinate.
Pairs that fail this test are pruned, and the remaining candidates are verified by exact distance.

The table also provides the blocking keys. The references form ``d + 2`` families, and those in one
family differ from each other only in that family's subset of the 64 bits. A matching pair agrees
on at least two subsets, so its coordinates in each of these families are equal up to a common
offset. For ``d = 2`` that gives six indexes of 2**32 buckets, so buckets stay small in any corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallymill.llm.columns import row_key, encode_utf8
from tallymill.llm.components import min_value_in_component
from tallymill.llm.tiles import (
    TILE_KEY,
    partition_into_tiles,
    merge_trees,
    get_side_masks,
    rebatch_by_group,
)
from tallymill.operators.joins import join_lookups
from tallymill.operators.ranking import top_k_per_group
from tallymill.parallelism import repartition_small_input
from tallymill.workspace import materialise

HASH_SEED = 42
N_BITS = 64
MIN_MATCHING_FAMILIES = 2
REFERENCES_PER_FAMILY = 12
SHINGLES_PER_BATCH = 50_000


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    Text is split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. A text shorter than a shingle is
    treated as one shingle; a null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(encode_utf8(text_column))


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is labelled with its smallest id. Null and blank texts are grouped like any others.
    Rows with null ids are matched too, but never supply the label, so a component containing only
    such rows has a null ``component_id``.
    """
    fingerprints = materialise(
        repartition_small_input(docs.select(id_column, text_column)).select(
            F.col(id_column).alias("id"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    representatives = materialise(
        find_group_representatives(fingerprints, max_distance)
    )
    return join_lookups(fingerprints, {"fingerprint": representatives}).select(
        F.col("id").alias(id_column),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from ``group_near_duplicates``, preserving all columns.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by hash.
    """
    key = F.struct(
        F.isnull(id_column).alias("last"), row_key(id_column, text_column).alias("row")
    )
    fingerprints = materialise(
        repartition_small_input(docs.select(id_column, text_column)).select(
            key.alias("id"),
            fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    retained_ids = (
        find_group_representatives(fingerprints, max_distance)
        .select(F.col("first").alias("id"))
        .distinct()
    )
    keyed_docs = docs.select(key.alias("id"), F.struct("*").alias("row"))
    deduplicated = top_k_per_group(
        keyed_docs, ["id"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduplicated.join(retained_ids, "id", "left_semi").select("row.*")


def find_group_representatives(
    fingerprints: DataFrame, max_distance: int, block_rows: int = 4096
) -> DataFrame:
    """Map each ``fingerprint`` to the smallest ``id`` in its component, returned as ``first``."""
    nodes = materialise(
        fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
            F.min("id").alias("value")
        )
    )
    component_minima = min_value_in_component(
        nodes, _build_edges(nodes, max_distance, block_rows)
    )
    return nodes.join(component_minima, "node", "left").select(
        F.col("node").alias("fingerprint"),
        F.coalesce("smallest", "value").alias("first"),
    )


def build_reference_families(max_distance: int) -> list[list[int]]:
    """Build families of reference fingerprints, each varying in its own bits, assigned round-robin."""
    n_families = max_distance + MIN_MATCHING_FAMILIES
    if max_distance < 0 or n_families > N_BITS:
        raise ValueError(
            f"max_distance must be from 0 to {N_BITS - MIN_MATCHING_FAMILIES}"
        )
    shape = (n_families, REFERENCES_PER_FAMILY + 1)
    random_bits = np.random.default_rng(HASH_SEED).integers(
        0, 1 << N_BITS, shape, np.uint64
    )
    bitmasks = [
        sum(1 << bit for bit in range(f, N_BITS, n_families)) for f in range(n_families)
    ]
    references = random_bits[:, :1] ^ (
        random_bits[:, 1:] & np.array(bitmasks, np.uint64)[:, None]
    )
    return references.view(np.int64).tolist()


def _build_edges(
    fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Build edges between distinct fingerprints (``node``) with the same connectivity as all matches."""
    families = build_reference_families(max_distance)
    distances = [
        f"tinyint(bit_count(node ^ {reference}L))"
        for family in families
        for reference in family
    ]
    offsets = [
        [F.expr(f"distances[{index}] - distances[{base_index}]") for index in indices]
        for base_index, *indices in batched(
            range(len(distances)), REFERENCES_PER_FAMILY
        )
    ]
    blocking_keys = [
        F.xxhash64(F.lit(combination_id), *chain(*family_offsets))
        for combination_id, family_offsets in enumerate(
            combinations(offsets, MIN_MATCHING_FAMILIES)
        )
    ]
    distance_table = fingerprints.select(
        "node", F.array(*map(F.expr, distances)).alias("distances")
    )
    postings = distance_table.withColumn("list", F.explode(F.array(*blocking_keys)))

    def emit_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, boundaries in rebatch_by_group(batches, TILE_KEY):
            nodes = batch["node"].to_numpy()
            roots = nodes[_find_component_roots(batch, boundaries, max_distance)]
            yield pa.record_batch([nodes, roots], ["a", "b"]).filter(nodes != roots)

    tiles = partition_into_tiles(postings, block_rows, [F.col("distances")[0]])
    return tiles.mapInArrow(emit_edges, "a long, b long")


def _find_component_roots(
    batch: pa.RecordBatch, boundaries: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return each row's component root, using one vectorised sweep over all tiles.

    A row is compared with later rows in its tile whose first coordinate is within ``max_distance``.
    """
    fingerprints = batch["node"].to_numpy().view(np.uint64)
    distances = batch["distances"].flatten().to_numpy().reshape(len(batch), -1)
    is_left, is_right = get_side_masks(batch)
    tile_end = np.repeat(boundaries[1:], np.diff(boundaries))
    roots = np.arange(len(batch))
    i, j = roots.copy(), roots + 1
    while len(i):
        in_range = j < tile_end[i]
        in_range[in_range] = (
            distances[j[in_range], 0] - distances[i[in_range], 0] <= max_distance
        )
        i, j = i[in_range], j[in_range]
        on_opposite_sides = (is_left[i] & is_right[j]) | (is_right[i] & is_left[j])
        a, b = i[on_opposite_sides], j[on_opposite_sides]
        is_candidate = np.abs(distances[a] - distances[b]).max(axis=1) <= max_distance
        a, b = a[is_candidate], b[is_candidate]
        is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
        merge_trees(roots, a[is_match], b[is_match])
        j = j + 1
    return roots


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_weights = np.zeros(N_BITS, np.int64)
    for batch in batched(hashes, SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.fromiter(batch, "<u8", len(batch)).view(np.uint8))
        n_set = bits.reshape(-1, N_BITS).sum(axis=0, dtype=np.uint16)
        bit_weights += 2 * n_set.astype(np.int64) - len(batch)
    return int.from_bytes(np.packbits(bit_weights > 0).tobytes(), "little", signed=True)
