"""Helpers for typed tables in data folders, CSV or Parquet files, memory and SQL views."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.schemas import Layout
from tallymill.sources.csv import read_csv_by_header
from tallymill.sources.folders import require_safe_to_overwrite


def is_parquet(path: str) -> bool:
    """Return whether ``path`` is named ``*.parquet``. Jobs read other paths as raw files."""
    return path.rstrip("/").endswith(".parquet")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read the columns of ``layout`` from CSV files with headers, or from a Parquet table."""
    if is_parquet(path):
        return spark.read.parquet(path).select(*layout.names)
    return read_csv_by_header(spark, path, layout)


def write_table(df: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Without ``replace``, fail if ``path`` exists."""
    if replace:
        require_safe_to_overwrite(df.sparkSession, path, "parquet")
    df.write.parquet(path, mode="overwrite" if replace else "errorifexists")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def from_values(
    spark: SparkSession, values: Iterable[Any], name: str, sql_type: str
) -> DataFrame:
    """Create a single-column DataFrame from an in-memory collection."""
    return spark.createDataFrame([(value,) for value in values], f"`{name}` {sql_type}")


def register_views(**tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
