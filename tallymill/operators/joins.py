"""Skew-aware joins between a large table and lookup tables with one row per key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.sketches import frequent_values
from tallymill.parallelism import MEBIBYTE, estimated_bytes, will_broadcast
from tallymill.workspace import materialise

# A key is hot if it would fill half a shuffle partition. The threshold never drops below one row
# in this many.
MAX_HOT_KEY_RESOLUTION = 20_000
NULL_SALT_BUCKETS = 1 << 30
# A key set of this size in Parquet still makes a modest hash table on each executor.
KEY_FILTER_MAX_BYTES = 8 * MEBIBYTE
SALT_COLUMN = "_salt"
SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """Join key values with too many rows for one task, and the number of salt buckets for each.

    There are fewer than ``1.5 * MAX_HOT_KEY_RESOLUTION`` of them, so they can be broadcast.
    """

    key: str
    pieces: DataFrame

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys in the id or string column ``key``, in one scan with bounded memory."""
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        frequent = frequent_values(
            df, key, min(2 * n_partitions, MAX_HOT_KEY_RESOLUTION)
        )
        n_buckets = F.ceil(F.col("n") / F.col("n_total") * 4 * n_partitions).cast("int")
        return cls(
            key,
            materialise(frequent.select(key, n_buckets.alias("_n_pieces")), "hot-keys"),
        )

    def salt(self, df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
        """Add ``SALT_COLUMN`` with each row's salt bucket, which is 0 unless the key is hot.

        Null keys are always treated as hot, which costs nothing since they match no lookup row.
        The salt hashes ``hash_cols`` and the input partition id, which spreads even identical
        rows. It is independent of row order, so a retried task assigns the same salts.
        """
        n_buckets = F.when(F.isnull(self.key), NULL_SALT_BUCKETS).otherwise(
            F.col("_n_pieces")
        )
        bucket = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_cols), n_buckets).cast(
            "int"
        )
        return self._with_n_pieces(df).select(*df.columns, bucket.alias(SALT_COLUMN))

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Perform a salted join, replicating each hot key's lookup row across its salt buckets."""
        if how not in SALTABLE_JOINS:
            raise ValueError(
                f"a salted join must be one of {SALTABLE_JOINS}, not {how!r}"
            )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_n_pieces") - 1)).alias(
            SALT_COLUMN
        )
        replicated = self._with_n_pieces(lookup).select(*lookup.columns, all_salts)
        return (
            self.salt(df, df.columns)
            .join(replicated, [self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def _with_n_pieces(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.pieces), self.key, "left").fillna(
            1, ["_n_pieces"]
        )


def materialise_lookup(lookup: DataFrame) -> DataFrame:
    """Materialise a derived lookup for accurate size statistics, unless already broadcastable.

    Spark estimates an aggregate at the size of its input, which would rule out a broadcast even
    for a handful of rows.
    """
    return lookup if will_broadcast(lookup) else materialise(lookup, "lookup")


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame with a left semi join against ``keys``.

    If the materialised distinct keys are small, as in a streaming micro-batch, they are broadcast
    to avoid shuffling the DataFrame, regardless of its size.
    """
    keys = materialise(keys.distinct(), "keys")
    lookup = (
        F.broadcast(keys) if estimated_bytes(keys) <= KEY_FILTER_MAX_BYTES else keys
    )
    return lambda df: df.join(lookup, keys.columns, "left_semi")


def join_lookups(
    df: DataFrame, lookups: Mapping[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with one lookup table per key column, handling key skew.

    Lookups within the session's broadcast threshold are left for Spark to broadcast, avoiding a
    shuffle. Larger ones use a shuffle join with salted hot keys. Streaming DataFrames are joined
    without salting because their hot keys cannot be known in advance.
    """
    joined = df
    for key, lookup in lookups.items():
        if df.isStreaming or will_broadcast(lookup):
            joined = joined.join(lookup, key, how)
        else:
            joined = HotKeys.find(df, key).join(joined, lookup, how)
    return joined
