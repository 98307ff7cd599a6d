"""Pack documents into training sequences by concatenating tokens and splitting at fixed offsets.

The first pass tokenizes each input partition and writes the token ids with partition-local offsets.
Prefix sums over the partition totals convert these to global offsets, and the second pass splits
each document at sequence boundaries. Tokens are never shuffled, and only the last sequence can be
incomplete. Token ids are stored in binary as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import let, text_or_empty
from tallymill.llm.tokens import ID_BYTES, Encoder
from tallymill.operators.running import with_running_totals
from tallymill.parallelism import repartition_small_input
from tallymill.workspace import materialise

TEXT_BYTES_PER_BATCH = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split documents at sequence boundaries and return one row per segment.

    The columns are the id, ``start`` (token offset within the document), ``length``,
    ``token_ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` (within the sequence). Documents
    are concatenated in input order, each terminated by ``end_id``.

    A null or empty text yields only ``end_id``. Every row is packed, even with a null or duplicate
    id, and a long document spans as many sequences as needed. Empty input returns no rows.
    ``tokenizer_file`` is read on the driver and broadcast to the executors.
    """
    if sequence_length < 1:
        raise ValueError(
            f"a sequence must hold at least one token, not {sequence_length}"
        )
    texts = repartition_small_input(
        docs.select(F.col(id_column).alias("id"), text_or_empty(text_column))
    )
    tokenized = materialise(
        _tokenize_texts(texts.toDF("id", "text"), tokenizer_file, end_id)
    )
    partition_totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("n"))
    partition_offsets = with_running_totals(
        partition_totals, ["n"], F.col("part")
    ).select("part", (F.col("running_n") - F.col("n")).alias("base"))

    doc_begin = F.col("base") + F.col("tokens_before")
    doc_end = doc_begin + F.col("doc_tokens")
    first_sequence_id = F.call_function("div", doc_begin, F.lit(sequence_length))
    last_sequence_id = F.call_function("div", doc_end - 1, F.lit(sequence_length))

    def build_segment(token_ids: Column, sequence_id: Column) -> Column:
        sequence_begin = sequence_id * sequence_length
        segment_begin = F.greatest(doc_begin, sequence_begin)
        start = segment_begin - doc_begin
        length = F.least(doc_end, sequence_begin + sequence_length) - segment_begin
        byte_range = (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
        return F.struct(
            start.alias("start"),
            length.alias("length"),
            F.substring(token_ids, *byte_range).alias("token_ids"),
            "doc_tokens",
            sequence_id.alias("sequence_id"),
            (segment_begin - sequence_begin).alias("offset"),
        )

    # Reading a binary column copies it, so read each document once for all of its segments.
    sequence_ids = F.sequence(first_sequence_id, last_sequence_id)
    segments = let(
        F.col("token_ids"),
        lambda ids: F.transform(sequence_ids, lambda i: build_segment(ids, i)),
    )
    # The offsets are small enough to broadcast: one row per first-pass task.
    with_offsets = tokenized.join(F.broadcast(partition_offsets), "part")
    return with_offsets.select(F.col("id").alias(id_column), F.inline_outer(segments))


def assemble_sequences(
    segments: DataFrame,
    pad_id: int,
    sequence_length: int = 2048,
    id_column: str = "doc_id",
) -> DataFrame:
    """Concatenate the segments from ``pack_documents`` into one row per sequence for a data loader.

    The columns are ``sequence_id``, ``n_tokens``, ``token_ids`` and the segment ``boundaries``.
    A short sequence is padded with ``pad_id`` unless its length is a power of two.
    """
    boundary = F.struct("offset", "length", id_column, "start").alias("boundary")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(boundary, "token_ids"))).alias("pieces"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        token_ids,
        sequence_length * ID_BYTES,
        F.lit(pad_id.to_bytes(ID_BYTES, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, token_ids)
        .otherwise(padded_ids)
        .alias("token_ids"),
        F.col("pieces.boundary").alias("boundaries"),
    )


def _tokenize_texts(texts: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    tokenizer_broadcast = texts.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    zero = F.lit(0).cast("long")
    schema_template = texts.select("id", F.lit(b""), zero, zero)
    column_names = ["id", "token_ids", "doc_tokens", "tokens_before"]

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core, so the tokenizer needs no extra threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = Encoder(tokenizer_broadcast.value)
        batch_offset = 0
        for batch in _split_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            offsets += np.arange(len(offsets))
            buffers = [None, pa.py_buffer(offsets * ID_BYTES), pa.py_buffer(ids)]
            token_ids = pa.Array.from_buffers(
                pa.large_binary(), len(batch), buffers
            ).cast("binary")
            columns = [
                batch["id"],
                token_ids,
                np.diff(offsets),
                offsets[:-1] + batch_offset,
            ]
            yield pa.record_batch(columns, column_names)
            batch_offset += len(ids)

    tokenized = texts.mapInArrow(tokenize, schema_template.toDF(*column_names).schema)
    return tokenized.withColumn("part", F.spark_partition_id())


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        _, starts = np.unique(
            cumulative_bytes // TEXT_BYTES_PER_BATCH, return_index=True
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
