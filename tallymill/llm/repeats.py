"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one text. Its *anchor* is a long substring
whose offset depends only on the window's content, so identical windows have identical anchors.
Consecutive windows usually share an anchor and together form a *fragment*.

1. Split all texts into fragments, shuffling only their positions and hashes. A fragment whose
   anchor occurs once contains no duplicates.
2. Deduplicate identical fragments, so that copies add no downstream cost. Every window of a
   duplicated fragment is itself a duplicate.
3. For each anchor with unresolved windows, assign its fragments to a shard and replace the anchor
   with its hash. Identical windows are adjacent in the shard's suffix array.
4. Split skewed anchors that have too many fragments for one shard, such as those at the edge of
   boilerplate: process their fragments recursively with longer anchors, up to whole windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallymill.llm.columns import let, row_key, encode_utf8
from tallymill.llm.suffix_array import suffix_array
from tallymill.llm.tiles import rebatch_by_group
from tallymill.parallelism import repartition_small_input
from tallymill.workspace import materialise

# An anchor starts at the minimizer: the seed of this many bytes with the smallest hash.
SEED_BYTES = 8
SEED_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Each recursive split of skewed anchors divides the number of candidate anchor offsets by this.
REACH_DIVISOR = 16
WINDOWS_PER_BATCH = 1 << 17
# Anchors are independent, and a shard that fits in the CPU cache sorts three times faster.
SHARD_BYTES = 1 << 11
FRAGMENT_KEY = ("anchor", "digest")
OCCURRENCE_COLUMNS = (*FRAGMENT_KEY, "size", "lead", "start", "stretch")
HASH_BYTES = 8


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_anchor_bytes: int = 1 << 19,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    Returns one row per input row: the id, ``n_bytes``, ``spans`` (the maximal removed ranges as
    ``start`` and exclusive ``end``) and ``kept``, the remaining bytes. Texts are encoded as UTF-8,
    and a span may end inside a character. Matches never cross text boundaries but may overlap
    within a text, and every occurrence is removed. ``max_anchor_bytes`` limits memory per task
    and does not affect the result.

    Null texts are treated as empty. Ids may be null or duplicated, and duplicate rows count as
    separate occurrences. Texts may have any length, and empty input returns no rows.
    """
    if min_bytes < SEED_BYTES or max_anchor_bytes < min_bytes:
        raise ValueError(
            f"min_bytes must lie between {SEED_BYTES} and max_anchor_bytes"
        )
    texts = repartition_small_input(docs.select(id_column, text_column)).select(
        row_key(id_column, text_column).alias("key"),
        encode_utf8(text_column).alias("data"),
    )
    n_seeds = max(1, (min_bytes - SEED_BYTES) // 3)
    repeated_spans = _find_repeated_spans(texts, min_bytes, n_seeds, max_anchor_bytes)
    spans = F.coalesce("spans", F.array())
    return texts.join(repeated_spans, "key", "left").select(
        F.col("key.id").alias(id_column),
        F.length("data").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        F.arrow_udf(_remove_spans, "binary")("data", spans).alias("kept"),
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, n_seeds: int, max_anchor_bytes: int
) -> DataFrame:
    """Return the maximal ``spans`` covered by repeated windows for each text ``key`` that has any."""
    occurrences = materialise(
        _find_shared_anchor_occurrences(texts, window_size, n_seeds)
    )
    fragments = materialise(
        occurrences.groupBy(*FRAGMENT_KEY, "size", "lead").agg(
            _has_multiple_occurrences().alias("has_copy"),
            F.min(F.struct("key", "start")).alias("place"),
        )
    )
    n_bytes = F.sum(F.col("size") - _bytes_saved(window_size, n_seeds)).alias("n_bytes")
    unresolved_anchors = (
        _aggregate_by_anchor(fragments, F.every("has_copy").alias("decided"), n_bytes)
        .filter(~F.col("decided"))
        .select(
            "anchor",
            ((F.col("n_bytes") > max_anchor_bytes) & (n_seeds > 1)).alias("crowded"),
        )
    )
    candidates = materialise(
        _with_fragment_bytes(fragments.join(unresolved_anchors, "anchor"), texts)
    )

    duplicate_spans = fragments.filter("has_copy").select(
        *FRAGMENT_KEY, F.lit(0), "size"
    )
    matches = _find_repeats_by_shard(
        candidates.filter(~F.col("crowded")), window_size, n_seeds
    ).union(duplicate_spans)
    skewed = candidates.filter("crowded").select(
        F.struct(*FRAGMENT_KEY, "has_copy").alias("key"), "data"
    )
    if not skewed.isEmpty():
        skewed_spans = _find_repeated_spans(
            skewed, window_size, max(1, n_seeds // REACH_DIVISOR), max_anchor_bytes
        )
        unique_fragment_spans = skewed_spans.filter(~F.col("key.has_copy"))
        matches = matches.union(
            unique_fragment_spans.select("key.anchor", "key.digest", F.inline("spans"))
        )
    span = F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("stop") + F.col("stretch")).alias("end"),
    )
    return (
        occurrences.join(matches, list(FRAGMENT_KEY))
        .groupBy("key")
        .agg(let(F.sort_array(F.collect_set(span)), _merge_spans).alias("spans"))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    starts = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    last_index = F.size(spans) - 1
    ends = F.filter(
        spans,
        lambda span, i: (i == last_index) | (span.end < F.get(spans, i + 1).start),
    )
    return F.zip_with(
        starts, ends, lambda first, last: first.withField("end", last.end)
    )


def _find_shared_anchor_occurrences(
    texts: DataFrame, window_size: int, n_seeds: int
) -> DataFrame:
    def extract_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fragments = [
                _extract_fragments(data.as_py(), window_size, n_seeds)
                for data in batch["data"]
            ]
            keys = batch["key"].take(
                np.repeat(np.arange(len(batch)), [f.shape[1] for f in fragments])
            )
            yield pa.record_batch(
                [keys, *np.hstack(fragments)], ["key", *OCCURRENCE_COLUMNS]
            )

    schema = texts.select(
        "key", *(F.lit(0).cast("long").alias(name) for name in OCCURRENCE_COLUMNS)
    ).schema
    occurrences = materialise(texts.mapInArrow(extract_occurrences, schema))
    shared = _aggregate_by_anchor(
        occurrences, _has_multiple_occurrences().alias("is_shared")
    ).filter("is_shared")
    return occurrences.join(shared, "anchor", "left_semi")


def _aggregate_by_anchor(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute per-anchor aggregates to join back to ``df``.

    Spark splits a skewed join key only if it shuffles both sides for that join. Grouping by the
    anchor's bitwise complement prevents it from reusing this partitioning instead.
    """
    grouped = df.groupBy(F.bitwise_not("anchor").alias("complement")).agg(*aggregates)
    return grouped.withColumn("anchor", F.bitwise_not("complement"))


def _bytes_saved(window_size: int, n_seeds: int) -> int:
    """Return the number of bytes saved by replacing a fragment's anchor with its hash."""
    return window_size - n_seeds + 1 - HASH_BYTES


def _has_multiple_occurrences() -> Column:
    """Return an aggregate that is true if a group represents more than one occurrence."""
    return (F.count("*") > 1) | (F.max("stretch") > 0)


def _with_fragment_bytes(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each fragment's bytes from one of the texts that contain it.

    A sort-merge join reads a text once for all its fragments; a hash join would copy it for each.
    """
    data = F.substring(
        "data", (F.col("place.start") + 1).cast("int"), F.col("size").cast("int")
    )
    joined = texts.hint("merge").join(
        fragments.withColumn("key", F.col("place.key")), "key"
    )
    return joined.select(
        *FRAGMENT_KEY, "lead", "has_copy", "crowded", data.alias("data")
    )


def _find_repeats_by_shard(
    fragments: DataFrame, window_size: int, n_seeds: int
) -> DataFrame:
    """Find spans (``first`` to ``stop``) of repeated windows in fragments that occur only once."""
    bytes_saved = _bytes_saved(window_size, n_seeds)

    def compact_fragment(
        data: bytes, anchor_offset: int, anchor_hash: np.int64
    ) -> bytes:
        return (
            data[:anchor_offset]
            + anchor_hash.tobytes()
            + data[anchor_offset + HASH_BYTES + bytes_saved :]
        )

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, boundaries in rebatch_by_group(batches, ["anchor"]):
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names
            }
            compacted = list(
                map(
                    compact_fragment,
                    columns["data"],
                    columns["lead"].tolist(),
                    columns["anchor"],
                )
            )
            offsets = np.cumsum([0, *map(len, compacted)])
            _, first_groups = np.unique(
                offsets[boundaries[:-1]] // SHARD_BYTES, return_index=True
            )
            runs = [
                _find_repeated_runs(compacted[low:high], window_size - bytes_saved)
                + offsets[low]
                for low, high in pairwise([*boundaries[first_groups], len(batch)])
            ]
            starts, ends = np.vstack(runs).T
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            spans = (
                batch.select(FRAGMENT_KEY)
                .take(row_indices)
                .append_column("first", pa.array(starts - offsets[row_indices]))
                .append_column(
                    "stop", pa.array(ends - offsets[row_indices] + bytes_saved)
                )
            )
            yield spans.filter(~columns["has_copy"][row_indices])

    # Deduplicate because duplicate input rows produce the same fragments more than once.
    # Suffix sorting is expensive per byte, so Spark must not coalesce these small partitions.
    n_partitions = int(fragments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        fragments.repartition(n_partitions, "anchor")
        .distinct()
        .sortWithinPartitions("anchor")
        .mapInArrow(search_shards, "anchor long, digest long, first long, stop long")
    )


def _find_repeated_runs(fragments: list[bytes], window_size: int) -> np.ndarray:
    """Return the start and end of each run of repeated windows in the concatenated ``fragments``."""
    shard = b"".join(fragments)
    sizes = [len(fragment) for fragment in fragments]
    is_window_start = (
        np.repeat(np.cumsum(sizes), sizes) - np.arange(len(shard)) >= window_size
    )
    order = np.array(suffix_array(shard))
    order = order[is_window_start[order]]
    windows = (shard[start : start + window_size] for start in order.tolist())
    equals_next = np.fromiter(
        (left == right for left, right in pairwise(windows)), bool
    )
    is_repeated = np.zeros(len(shard), bool)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True
    return np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2) + [
        0,
        window_size - 1,
    ]


def _extract_fragments(data: bytes, window_size: int, n_seeds: int) -> np.ndarray:
    """Return a text's fragments as an array with one row per name in ``OCCURRENCE_COLUMNS``.

    An anchor starts within the first ``n_seeds`` bytes of its window, at offset ``lead`` in its
    fragment. Periodic text produces runs of identical fragments; each run is emitted once, with
    ``stretch`` holding the distance from its first start offset to its last.
    """
    n_windows = len(data) - window_size + 1
    chunks = [np.empty((len(OCCURRENCE_COLUMNS), 0), np.int64)]
    for offset in range(0, n_windows, WINDOWS_PER_BATCH):
        batch_size = min(WINDOWS_PER_BATCH, n_windows - offset)
        anchor_starts = _find_minimizers(data, offset, batch_size, n_seeds)
        boundaries = _find_run_boundaries(anchor_starts)
        anchor_starts = anchor_starts[boundaries[:-1]].astype(np.int64) + offset
        starts = boundaries[:-1] + offset
        ends = boundaries[1:] + (offset + window_size - 1)
        anchor_hashes = _hash_slices(
            data, anchor_starts, anchor_starts + (window_size - n_seeds + 1)
        )
        digests = _hash_slices(data, starts, ends)
        run_boundaries = _find_run_boundaries(digests)
        chunk = np.array(
            [
                anchor_hashes,
                digests,
                ends - starts,
                anchor_starts - starts,
                starts,
                -starts,
            ]
        )
        chunk = chunk[:, run_boundaries[:-1]]
        chunk[-1] += starts[run_boundaries[1:] - 1]
        chunks.append(chunk)
    return np.concatenate(chunks, axis=1)


def _find_minimizers(
    data: bytes, offset: int, n_windows: int, n_seeds: int
) -> np.ndarray:
    """Return the minimizer positions, relative to ``offset``, of the next ``n_windows`` windows.

    A window's minimizer is the seed with the smallest hash among its first ``n_seeds`` seeds.
    """
    seeds = np.ndarray(n_windows + n_seeds - 1, "<u8", data, offset, strides=1)
    # The low 32 bits hold the position, so ties resolve to the leftmost seed.
    minima = ((seeds * SEED_MULTIPLIER) >> 32 << 32) | np.arange(
        len(seeds), dtype=np.uint64
    )
    covered = 1
    while covered < n_seeds:
        step = min(covered, n_seeds - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return is_boundary.nonzero()[0]


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    boundaries = iter(np.column_stack(spans.flatten().flatten()).ravel().tolist())
    cleaned_texts = []
    for text, n_spans in zip(texts, spans.value_lengths().to_numpy()):
        data = text.as_py()
        offsets = [0, *islice(boundaries, 2 * n_spans), len(data)]
        cleaned_texts.append(
            b"".join(data[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
    return pa.array(cleaned_texts, pa.binary())
