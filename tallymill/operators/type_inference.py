"""Schema inference for incoming CSV files, per table or per file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.records import ANY_DOUBLE_PATTERN, SUPPORTED_TYPES, value_type
from tallymill.operators.joins import materialise_lookup
from tallymill.parallelism import repartition_small_input


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits its values, inferred in one pass."""
    renamed_df = raw_df.toDF(
        *(f"column_{index}" for index in range(len(raw_df.columns)))
    )
    columns = [F.col(name) for name in renamed_df.columns]
    type_indices = renamed_df.agg(
        *(F.max(value_type(column, ANY_DOUBLE_PATTERN)) for column in columns)
    ).first()
    dtypes = [
        "string" if index is None else SUPPORTED_TYPES[index] for index in type_indices
    ]
    typed_cols = (column.cast(dtype) for column, dtype in zip(columns, dtypes))
    return renamed_df.select(*typed_cols).toDF(*raw_df.columns)


def infer_column_types(lines_df: DataFrame, first_lines_df: DataFrame) -> DataFrame:
    """Return the name, inferred type and value counts of each column in each unquoted CSV file.

    A file's first line is its header, and lines with a different field count are ignored. Headers
    are counted with all other lines and then subtracted, so no line numbers are needed. Values are
    pre-aggregated by field count, so even a large file adds only a few rows to the header join.
    """
    join_keys = ["file_name", "n_fields", "column_no"]
    headers_df = _explode_fields(materialise_lookup(first_lines_df))
    n, type_index = F.col("n"), F.col("kind")
    column_stats_df = (
        _explode_fields(repartition_small_input(lines_df))
        .withColumn("n", F.lit(1))
        .union(headers_df.withColumn("n", F.lit(-1)))
        .groupBy(*join_keys, value_type(F.col("text")).alias("kind"))
        .agg(F.sum(n).alias("n"))
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(n > 0, type_index)).alias("widest"),
            F.sum(F.when(type_index.isNotNull(), n)).alias("n_values"),
            F.sum(F.when(type_index.isNull(), n)).alias("n_nulls"),
        )
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(SUPPORTED_TYPES)), "widest"), F.lit("string")
    )
    return (
        headers_df.join(column_stats_df, join_keys, "left")
        .fillna(0, ["n_values", "n_nulls"])
        .select(
            "file_name",
            "column_no",
            F.col("text").alias("column_name"),
            inferred_type.alias("inferred_type"),
            "n_values",
            "n_nulls",
        )
    )


def _explode_fields(lines_df: DataFrame) -> DataFrame:
    return (
        lines_df.select("file_name", F.split("line", ",").alias("fields"))
        .select("*", F.size("fields").alias("n_fields"))
        .select("file_name", "n_fields", F.posexplode("fields").alias("offset", "text"))
        .select(
            "file_name", "n_fields", (F.col("offset") + 1).alias("column_no"), "text"
        )
    )
