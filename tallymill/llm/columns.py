"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SCAN_BLOCK_SIZE = 256


def text_or_empty(text_column: str) -> Column:
    """Return ``text_column`` with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_column), F.lit(""))


def encode_utf8(text_column: str) -> Column:
    """Encode ``text_column`` as UTF-8, returning empty bytes for null."""
    return text_or_empty(text_column).cast("binary")


def count_words(text_column: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text_column), F.lit(WORD_PATTERN)).cast("long")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key, hashing the content to disambiguate null or duplicate ids."""
    digest = F.xxhash64(*content_columns, *(F.isnull(name) for name in content_columns))
    return F.struct(F.col(id_column).alias("id"), digest.alias("digest"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. Inside a ``transform`` lambda, Spark
    would otherwise re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(start: Column, stop: Column, step: int = 1) -> Column:
    """Build an index array like Python's ``range``. It is empty unless ``start < stop``."""
    empty = F.array().cast("array<int>")
    return F.when(start < stop, F.sequence(start, stop - 1, F.lit(step))).otherwise(
        empty
    )


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the exclusive prefix scan of an integer array with ``merge``, starting from 0.

    Blocks are pre-aggregated so that the scan scales to arrays of a million elements.
    """

    def fold(array: Column, start: Column, stop: Column) -> Column:
        return F.aggregate(
            index_range(start, stop), F.lit(0), lambda acc, i: merge(acc, array[i])
        )

    def scan(array: Column) -> Column:
        block_totals = F.transform(
            index_range(F.lit(0), F.size(array) - SCAN_BLOCK_SIZE, SCAN_BLOCK_SIZE),
            lambda start: fold(array, start, start + SCAN_BLOCK_SIZE),
        )

        def fold_prefix(totals: Column, i: Column) -> Column:
            block = (i / SCAN_BLOCK_SIZE).cast("int")
            return merge(
                fold(totals, F.lit(0), block), fold(array, block * SCAN_BLOCK_SIZE, i)
            )

        return let(
            block_totals,
            lambda totals: F.transform(array, lambda _, i: fold_prefix(totals, i)),
        )

    return let(values, scan)
