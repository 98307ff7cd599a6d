"""Run a predefined query from ``tallymill.plans`` and write its result."""

from __future__ import annotations

from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.tables import write_table


def run(spark: SparkSession, name: str, data_dir: str, output_path: str) -> DataFrame:
    """Store the result of a ready-made query, such as ``ratings.most_active_users``, as Parquet."""
    try:
        query = resolve_name(f"tallymill.plans.{name}")
    except AttributeError:
        raise ValueError(f"there is no query {name}") from None
    return write_table(query(spark, data_dir), output_path)
