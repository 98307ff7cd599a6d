"""A toxicity classifier on character n-grams, scaled by naive Bayes log-count ratios.

Each feature is an n-gram count multiplied by the log ratio of its frequency in toxic and clean
texts (Wang and Manning, 2012). Logistic regression on these features retains the naive Bayes
signal for rare n-grams without overcounting overlapping n-grams.

Counts are capped at a few occurrences. This distinguishes repeated toxic language from an
incidental n-gram match, while preventing any single text from dominating.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import nsmallest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from tallymill.llm.columns import encode_utf8
from tallymill.llm.logistic import fit_logistic
from tallymill.models.optimise import sigmoid
from tallymill.parallelism import repartition_small_input
from tallymill.workspace import materialise

NGRAM_LENGTHS = (3, 4, 5, 6)
SATURATION = 4
MIN_LOG_RATIO = 1.0
SMOOTHING = 2.0
SKETCH_HASHES, SKETCH_WORDS = 2, 5
BUCKET_BITS = 22
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
CHARACTERS_AT_ONCE = 1 << 18
# Map ASCII punctuation and whitespace to spaces, so a word has the same n-grams in any context.
SEPARATOR_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the selected n-gram hash ``buckets``, their ``weights`` and the ``intercept``."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null texts are scored as empty."""
        buckets = self.buckets
        weights = self.weights
        intercept = self.intercept

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                weighted_sums = [
                    weights @ counts for counts in _extract_features(texts, buckets)
                ]
                yield pa.array(sigmoid(np.array(weighted_sums) + intercept))

        return toxicity(encode_utf8(text_column))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_column: str = "text"
    ) -> DataFrame:
        """Keep the rows that score below ``threshold``, preserving all columns."""
        return repartition_small_input(docs).filter(self.score(text_column) < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 4096,
    min_g_statistic: float = 25.0,
    penalty: float = 3.0,
    toxic_weight: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on the texts of up to ``max_examples`` labelled ids, sampled by hash.

    N-grams are counted in Spark. The features are the top ``max_features`` n-grams associated with
    toxic texts, ranked by G statistic (Dunning, 1993), which must be at least ``min_g_statistic``.
    The regression uses an L2 ``penalty`` and applies the class weight ``toxic_weight`` to toxic
    examples, which are usually rare.

    A text, its exact duplicates and most of its near duplicates are merged into one example with
    their mean label, so heavily duplicated texts neither dominate feature selection nor bias scores.

    Null ids and labels other than 0 and 1 are ignored, and each id takes its maximum label. Unless
    both classes are present, every text gets the same score, which is below 0.5 unless toxic
    examples are in the majority.
    """
    label = F.col(label_column).try_cast("double")
    sampled_labels = (
        labels.filter(F.isnotnull(id_column) & label.isin(0, 1))
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    examples = materialise(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy(
            F.arrow_udf(_compute_minhash_sketches, "binary")("text").alias("sketch")
        )
        .agg(F.min("text").alias("text"), F.avg("label").alias("label"))
    )
    n_examples, n_toxic = examples.agg(
        F.count("*"), F.zeroifnull(F.sum("label"))
    ).first()
    if n_toxic in (0, n_examples):
        odds = (n_toxic + 1) / (n_examples - n_toxic + 2)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(odds)))

    selected_ngrams = _select_toxic_ngrams(examples, min_g_statistic).limit(
        max_features
    )
    buckets, log_ratios = (
        column.to_numpy() for column in selected_ngrams.toArrow().columns
    )

    @F.arrow_udf("array<int>")
    def encode_features(texts: pa.Array) -> pa.Array:
        indices = np.arange(len(buckets), dtype=np.int32)
        index_lists = [
            indices.repeat(counts) for counts in _extract_features(texts, buckets)
        ]
        return pa.array(index_lists, pa.list_(pa.int32()))

    weighted_toxic_count = F.sum("label") * toxic_weight
    patterns = examples.groupBy(encode_features("text").alias("features")).agg(
        F.sum(1 - F.col("label")) + weighted_toxic_count, weighted_toxic_count
    )
    features, counts, toxic_counts = patterns.orderBy("features").toArrow().columns
    feature_indices = [pattern.values.to_numpy() for pattern in features]
    weights, intercept = fit_logistic(
        feature_indices, counts, toxic_counts, log_ratios, penalty
    )
    return ToxicityModel(buckets, weights, intercept)


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    """Compute a bottom-k MinHash sketch of each text's word shingles. Near duplicates usually match."""

    def compute_sketch(text: bytes) -> bytes:
        words = text.split()
        starts = range(max(1, len(words) - SKETCH_WORDS + 1))
        hashes = {
            xxh3_64_digest(b" ".join(words[start : start + SKETCH_WORDS]))
            for start in starts
        }
        return b"".join(nsmallest(SKETCH_HASHES, hashes))

    return pa.array([compute_sketch(text.as_py()) for text in texts], pa.binary())


def _select_toxic_ngrams(examples: DataFrame, min_g_statistic: float) -> DataFrame:
    """Return the ``bucket`` and log-count ``ratio`` of toxic n-grams, by descending G statistic."""

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), np.int32)
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"].to_pylist()):
                buckets, counts = _count_buckets(text.as_py())
                totals[round(label)][buckets] += np.minimum(counts, SATURATION)
        nonempty_buckets = np.flatnonzero(totals[0] | totals[1])
        yield pa.record_batch(
            [nonempty_buckets, *totals[:, nonempty_buckets]],
            ["bucket", "clean", "toxic"],
        )

    classes = ("clean", "toxic")
    counts = materialise(
        examples.select("text", "label")
        .mapInArrow(count_ngrams, "bucket long, clean int, toxic int")
        .groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in classes))
    )
    # Add one so that a class whose texts are all empty still has a nonzero total.
    class_totals = [
        (total or 0) + 1 for total in counts.agg(*map(F.sum, classes)).first()
    ]
    # Scale each class's n-gram counts to the combined size of both classes.
    scaled = {
        name: F.col(name) * (sum(class_totals) / total)
        for name, total in zip(classes, class_totals)
    }
    bucket_total = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(name) * F.log(scaled[name] / bucket_total))
        for name in classes
    )
    log_ratio = F.log((scaled["toxic"] + SMOOTHING) / (scaled["clean"] + SMOOTHING))
    return (
        counts.filter((g_statistic >= min_g_statistic) & (log_ratio >= MIN_LOG_RATIO))
        .orderBy(g_statistic.desc(), "bucket")
        .select("bucket", log_ratio.alias("ratio"))
    )


def _count_buckets(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of a text's n-grams and the count for each."""
    if len(text) <= CHARACTERS_AT_ONCE:
        return np.unique(np.concatenate(list(_hash_ngrams(text))), return_counts=True)
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for chunk in _hash_ngrams(text):
        np.add.at(counts, chunk, 1)
    return np.flatnonzero(counts), counts[counts > 0]


def _extract_features(texts: pa.Array, buckets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each text's n-gram counts for ``buckets``, capped at ``SATURATION``."""
    bucket_to_index = np.zeros(1 << BUCKET_BITS, np.min_scalar_type(len(buckets)))
    bucket_to_index[buckets] = np.arange(1, len(buckets) + 1)
    for text in texts:
        counts = np.zeros(len(buckets) + 1, np.int64)
        for chunk in _hash_ngrams(text.as_py()):
            indices = bucket_to_index.take(chunk)
            np.add.at(counts, indices[indices > 0], 1)
        yield np.minimum(counts[1:], SATURATION)


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character n-grams in a text, in bounded-size chunks."""
    normalised = f" {text.translate(SEPARATOR_TRANSLATION_TABLE).decode(errors='replace').lower()} "
    max_length = max(NGRAM_LENGTHS)
    for start in range(0, len(normalised), CHARACTERS_AT_ONCE):
        chunk = normalised[start : start + CHARACTERS_AT_ONCE + max_length - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = code_points * HASH_MULTIPLIER
        for length in range(2, max_length + 1):
            hashes = (hashes[:-1] ^ code_points[length - 1 :]) * HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                yield hashes[:CHARACTERS_AT_ONCE] >> (32 - BUCKET_BITS)
