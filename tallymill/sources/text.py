"""Read text files as DataFrames of lines, and write DataFrames as delimited text.

A folder of text files can also be stored as a Parquet table with one row per line (``file_name``,
``line_no``, ``line``). The readers in this module accept either format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.sources.folders import RECURSIVE_READ_OPTIONS, require_new_folder
from tallymill.sources.tables import is_parquet
from tallymill.workspace import truncate_lineage


def source_file_name() -> Column:
    """Return the base name of each row's source file."""
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a folder recursively, into ``file_name`` and ``line`` columns."""
    if is_parquet(path):
        return spark.read.parquet(path).select("file_name", "line")
    return with_file_name(spark.read.text(path, **RECURSIVE_READ_OPTIONS))


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line`` columns from a batch or streaming text source."""
    return text_df.select(
        source_file_name().alias("file_name"), F.col("value").alias("line")
    )


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_lines``, but add a per-file sort key, ``position``. Requires only one scan."""
    if is_parquet(path):
        return read_numbered_lines(spark, path).withColumnRenamed("line_no", "position")
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return spark.read.text(path, **RECURSIVE_READ_OPTIONS).select(
        source_file_name().alias("file_name"),
        position.alias("position"),
        F.col("value").alias("line"),
    )


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the first line of each file as ``file_name`` and ``line``."""
    lines = read_ordered_lines(spark, path)
    if is_parquet(path):
        return lines.filter(F.col("position") == 1).drop("position")
    return lines.groupBy("file_name").agg(F.min_by("line", "position").alias("line"))


def read_numbered_lines(
    spark: SparkSession, path: str, across_files: bool = False
) -> DataFrame:
    """Like ``read_lines``, but add ``line_no``, the 1-based line number within each file.

    With ``across_files``, numbering continues across a folder's text files in name order.

    Lines are numbered within each input split, then offset by the line counts of the preceding
    splits. The only window runs over those counts, with one row per split. This materializes the
    lines in the workspace, so prefer ``read_ordered_lines`` when only ordering is needed.
    """
    if is_parquet(path) and not across_files:
        return spark.read.parquet(path).select("file_name", "line_no", "line")
    lines = truncate_lineage(
        spark.read.text(path, **RECURSIVE_READ_OPTIONS).select(
            F.col("_metadata.file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            source_file_name().alias("file_name"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line"),
        )
    )
    window_key = (
        F.regexp_replace("file_path", "[^/]+$", "")
        if across_files
        else F.col("file_path")
    )
    split_window = Window.partitionBy(window_key).orderBy("file_path", "split_start")
    offsets = (
        lines.groupBy("file_path", "split_start")
        .agg(F.count("*").alias("n_lines"), F.max("serial").alias("last_serial"))
        .withColumn("shift", F.sum("n_lines").over(split_window) - F.col("last_serial"))
    )
    return lines.join(offsets, ["file_path", "split_start"]).select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def write_delimited(
    df: DataFrame, path: str, sep: str, sort_by: str | None = None
) -> None:
    """Write one unquoted line per row, with nulls as empty fields. ``path`` must not exist.

    With ``sort_by``, the output is range-partitioned and sorted by that column, so reading the
    files in name order yields globally sorted rows.
    """
    require_new_folder(df.sparkSession, path)
    string_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in df.columns
    ]
    output_df = df if sort_by is None else df.orderBy(sort_by)
    output_df.select(F.concat_ws(sep, *string_columns)).write.text(path)
