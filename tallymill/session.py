"""Spark session defaults, applied only to keys that the caller or cluster has not already set."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLI_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming queries run in a cloned session, which shares compiled code only with isolation off.
    "spark.sql.artifact.isolation.enabled": "false",
}

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Unlike Spark's default INT96 timestamps, this type allows row group pruning on time filters.
PARQUET_TIMESTAMP_CONFIG = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# By default, shuffle files stay on the executors until their query is garbage collected.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Any lower limit makes Spark check the Arrow batch size after each row. Use for fixed-width rows.
ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
