"""Shared vector index utilities: validation, Arrow-to-NumPy conversion and pivot sampling."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite_or_null(vector_column: str) -> Column:
    """Cast an array column to doubles, returning null if any element is null, NaN or infinite."""
    vector = F.col(vector_column).cast("array<double>")
    # Spark orders NaN above infinity, and a null element makes the whole predicate null.
    return F.when(F.forall(vector, lambda x: F.abs(x) < float("inf")), vector)


def get_count_and_width(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``vector`` length (at least 1)."""
    n_rows, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return n_rows, max_length or 1


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert Arrow vectors to a matrix with one row per vector, zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def sample_vectors(vectors: DataFrame, n: int, width: int) -> np.ndarray:
    """Sample ``n`` vectors deterministically by taking those with the smallest hashes."""
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(n)
    return as_matrix(sample.toArrow()["vector"].combine_chunks(), width)
