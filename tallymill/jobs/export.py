"""Export a table as CSV that round-trips without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.csv import read_written_csv, write_csv


def run(
    spark: SparkSession,
    table_path: str,
    output_path: str,
    header: bool = True,
    sep: str = ",",
    single_file: bool = True,
) -> DataFrame:
    """Export a Parquet table as CSV, overwriting existing output.

    Returns the data read back from CSV, which matches the table except that empty strings are null.
    """
    df = spark.read.parquet(table_path)
    write_csv(df, output_path, header, sep, single_file)
    return read_written_csv(spark, output_path, df.schema, header, sep)
