"""Maintain a table of the latest rating for each (user, movie) pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.ratings import (
    USER_MOVIE_KEYS,
    parse_valid_ratings,
    filter_valid_ratings,
)
from tallymill.schemas import RATINGS
from tallymill.sources.stored import KeyedTable, keep_max_row
from tallymill.sources.tables import read_table
from tallymill.sources.text import read_lines


def open_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table at ``path``, which keeps the latest row per (user, movie) key.

    Null timestamps sort earliest and ties resolve to the higher rating, so merges are idempotent
    and order-independent.
    """
    return KeyedTable(
        spark,
        path,
        RATINGS.schema,
        USER_MOVIE_KEYS,
        keep_max_row("unix_time", "rating"),
    )


def start(spark: SparkSession, ratings_path: str, table_path: str) -> None:
    """Initialize the latest-ratings table from the valid rows of a full ratings table."""
    open_table(spark, table_path).merge(
        filter_valid_ratings(read_table(spark, ratings_path, RATINGS))
    )


def merge_files(spark: SparkSession, input_path: str, table_path: str) -> DataFrame:
    """Upsert valid records from rating files into the latest-ratings table."""
    table = open_table(spark, table_path)
    table.merge(
        parse_valid_ratings(read_lines(spark, input_path)).select(*RATINGS.names)
    )
    return table.read()
