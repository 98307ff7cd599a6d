"""Profile each input file before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.type_inference import infer_column_types
from tallymill.operators.words import profile_files
from tallymill.sources.tables import write_table
from tallymill.sources.text import read_first_lines, read_lines, read_ordered_lines


def profile_text(spark: SparkSession, input_path: str, report_path: str) -> DataFrame:
    """Write a report of each text file's first line, size, vocabulary and most frequent word."""
    return write_table(
        profile_files(read_ordered_lines(spark, input_path)), report_path
    )


def infer_types(spark: SparkSession, input_path: str, report_path: str) -> DataFrame:
    """Write each CSV file's inferred column types to reveal schema mismatches between files."""
    types = infer_column_types(
        read_lines(spark, input_path), read_first_lines(spark, input_path)
    )
    return write_table(types, report_path)
