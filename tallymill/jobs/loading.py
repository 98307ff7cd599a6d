"""Load CSV files into typed tables, quarantining invalid lines instead of dropping them.

Each load scans its input once and commits two Parquet partitions together: valid rows in
``outcome=loaded`` and all other lines in ``outcome=quarantined``. The output directory must not
already exist.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import records
from tallymill.parallelism import repartition_small_input
from tallymill.sources.text import read_lines


class LoadResult(NamedTuple):
    """The loaded valid rows, and the quarantined lines with their rejection reason in ``status``.

    Both include ``file_name`` and ``line`` so that any row can be traced to its source file.
    """

    table: DataFrame
    quarantine: DataFrame


def load_ratings(spark: SparkSession, input_path: str, output_path: str) -> LoadResult:
    """Load rating files into a new typed table and quarantine invalid lines."""
    lines = read_lines(spark, input_path)
    return _load_with_quarantine(
        lines,
        output_path,
        records.is_rating,
        records.rating_fields,
        records.rating_fault,
    )


def load_passengers(
    spark: SparkSession, input_path: str, output_path: str
) -> LoadResult:
    """Load passenger files into a new typed table and quarantine invalid lines."""
    lines = read_lines(spark, input_path)
    return _load_with_quarantine(
        lines,
        output_path,
        records.is_passenger,
        records.passenger_fields,
        records.passenger_fault,
    )


def _load_with_quarantine(
    lines: DataFrame,
    path: str,
    validate: Callable[[Column], Column],
    parse_fields: Callable[[Column], list[Column]],
    get_rejection_reason: Callable[[Column], Column],
) -> LoadResult:
    line, is_valid = F.col("line"), F.col("is_good")
    parsed_df = (
        repartition_small_input(lines)
        .withColumn("is_good", validate(line))
        .select(
            "file_name",
            "line",
            F.when(~is_valid, get_rejection_reason(line)).alias("status"),
            *parse_fields(F.when(is_valid, line)),
            F.when(is_valid, "loaded").otherwise("quarantined").alias("outcome"),
        )
    )
    parsed_df.write.parquet(path, partitionBy="outcome")
    output_df = lines.sparkSession.read.schema(parsed_df.schema).parquet(path)
    return LoadResult(
        output_df.filter(F.col("outcome") == "loaded").drop("status", "outcome"),
        output_df.filter(F.col("outcome") == "quarantined").select(
            "file_name", "line", "status"
        ),
    )
