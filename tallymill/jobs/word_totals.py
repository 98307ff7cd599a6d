"""Update word totals incrementally as text files arrive, without recounting processed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.words import letter_words
from tallymill.operators.joins import join_lookups, materialise_lookup
from tallymill.operators.words import count_words
from tallymill.sources.stored import KeyedTable
from tallymill.sources.text import read_lines


class WordTotals:
    """A persistent table of word counts and processed files.

    Both row types share one table, so a batch's counts and file names are committed atomically.
    This makes it safe to retry an interrupted batch.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "kind string, name string, n bigint, n_files bigint"
        self._table = KeyedTable(spark, path, schema, ["kind", "name"], F.sum)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of complete files (``file_name``, ``line``), skipping known file names."""
        batch_files = lines.select("file_name").distinct()
        new_files = materialise_lookup(
            batch_files.join(self.counted_files(), "file_name", "left_anti")
        )
        new_lines = join_lookups(lines, {"file_name": new_files}, "left_semi")
        word_rows = count_words(new_lines, letter_words, ["file_name"]).select(
            F.lit("word").alias("kind"),
            F.col("word").alias("name"),
            "n",
            F.lit(1).alias("n_files"),
        )
        file_rows = new_files.select(
            F.lit("file").alias("kind"), F.col("file_name").alias("name")
        )
        self._table.merge(word_rows.unionByName(file_rows, allowMissingColumns=True))

    def words(self) -> DataFrame:
        """Return each ``word`` with its total count ``n`` and the number of files containing it."""
        return self._rows("word").select(F.col("name").alias("word"), "n", "n_files")

    def counted_files(self) -> DataFrame:
        """Return the ``file_name`` of every processed file."""
        return self._rows("file").select(F.col("name").alias("file_name"))

    def _rows(self, kind: str) -> DataFrame:
        return self._table.read().filter(F.col("kind") == kind)


def run(spark: SparkSession, input_path: str, table_path: str) -> None:
    """Merge word counts from unprocessed text files into the stored totals."""
    WordTotals(spark, table_path).add(read_lines(spark, input_path))
