"""Count the words in a directory of text files and write the counts as text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.words import contracted_words, letter_words
from tallymill.operators.words import count_words
from tallymill.sources.text import read_lines, read_numbered_lines, write_delimited

SORTED_SEPARATOR = "\t"
DELIMITED_SEPARATOR = ";"


def run_sorted(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write ``word<TAB>count`` lines sorted by word, stripping apostrophes (don't -> dont).

    The output directory must not already exist.
    """
    counts = count_words(read_lines(spark, input_path), contracted_words)
    write_delimited(counts, output_path, SORTED_SEPARATOR, sort_by="word")


def run_delimited(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write unsorted ``word;count`` lines, splitting on apostrophes (don't -> don, t).

    The output directory must not already exist.
    """
    counts = count_words(read_lines(spark, input_path), letter_words)
    write_delimited(counts, output_path, DELIMITED_SEPARATOR)


def read_sorted(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``run_sorted``, with the line number across all files as ``place``."""
    lines = read_numbered_lines(spark, path, across_files=True)
    return lines.select(
        *_parse_output_line(SORTED_SEPARATOR), F.col("line_no").alias("place")
    )


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``run_delimited`` into a DataFrame."""
    return read_lines(spark, path).select(*_parse_output_line(DELIMITED_SEPARATOR))


def _parse_output_line(sep: str) -> list[Column]:
    return [
        F.substring_index("line", sep, 1).alias("word"),
        F.substring_index("line", sep, -1).cast("bigint").alias("n"),
        F.col("line").alias("output_line"),
    ]
