"""Random and hash-based train/test splits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.workspace import materialise


@dataclass(frozen=True)
class Split:
    """A dataset whose ``split_name`` column assigns each row to ``train`` or ``test``."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split_name") == "train").drop("split_name")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split_name") == "test").drop("split_name")

    def stored(self) -> Split:
        """Materialise the split in the workspace to avoid recomputing the assignments."""
        return Split(materialise(self.rows, "split"))

    def sizes(self) -> DataFrame:
        """Return a single row with the counts ``n_train`` and ``n_test``."""
        return self.rows.agg(
            F.count_if(F.col("split_name") == "train").alias("n_train"),
            F.count_if(F.col("split_name") == "test").alias("n_test"),
        )


def random_split(
    df: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 0
) -> Split:
    """Assign rows independently to train or test, with probabilities proportional to ``weights``.

    The split is materialised before use. Otherwise, recomputing it for each action or after an
    executor failure could put a row in both sets or in neither.
    """
    train_weight, test_weight = weights
    if min(weights) < 0 or sum(weights) == 0:
        raise ValueError(f"weights must not be negative or all zero: {weights}")
    is_test = F.rand(seed) >= train_weight / (train_weight + test_weight)
    return Split(_with_split_name(df, is_test)).stored()


def keyed_split(df: DataFrame, keys: Sequence[str], test_tenths: int = 2) -> Split:
    """Split by the MD5 hash of the ``:``-delimited keys, so any system can reproduce the result.

    Rows with equal keys go to the same set, and assignments are stable when rows are added.
    """
    if not 0 <= test_tenths <= 10:
        raise ValueError(f"test_tenths must lie from 0 to 10, not {test_tenths}")
    digest = F.md5(F.concat_ws(":", *keys))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 10
    return Split(_with_split_name(df, bucket >= 10 - test_tenths))


def _with_split_name(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split_name", F.when(is_test, "test").otherwise("train"))
