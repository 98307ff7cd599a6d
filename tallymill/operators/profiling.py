"""Column-level profiling statistics for tables with any schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from tallymill.functions.columns import is_finite

COLUMN_PROFILE_SCHEMA = (
    "column_no int, column_name string, type string, n_values bigint, n_nulls bigint, "
    "n_empty bigint, min_number double, max_number double, mean_number double, text_bytes bigint"
)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one ``COLUMN_PROFILE_SCHEMA`` row per column.

    Runs in a single pass that shuffles one row per task. Numeric statistics cover finite values
    only, and a statistic with no values to aggregate is null.
    """
    aliases = [f"column_{position}" for position in range(1, len(df.columns) + 1)]
    stats = [
        _column_stats(F.col(alias), position, field)
        for position, (alias, field) in enumerate(zip(aliases, df.schema), 1)
    ]
    profiles = (
        F.array(*stats)
        .cast(f"array<struct<{COLUMN_PROFILE_SCHEMA}>>")
        .alias("described")
    )
    return df.toDF(*aliases).agg(profiles).select(F.inline("described"))


def describe_categories(string_df: DataFrame) -> DataFrame:
    """Return ``n_categories`` and ``top_category`` for each string column with a non-empty value.

    Ties for the most frequent category go to the first in byte order.
    """
    return (
        string_df.unpivot([], string_df.columns, "column_name", "category")
        .filter(F.col("category") != "")
        .groupBy("column_name", "category")
        .count()
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_categories"),
            F.min(F.struct(-F.col("count"), "category"))["category"].alias(
                "top_category"
            ),
        )
    )


def _column_stats(column: Column, position: int, field: StructField) -> Column:
    finite_value = F.lit(None).cast("double")
    string_value = F.lit(None).cast("string")
    if isinstance(field.dataType, NumericType):
        finite_value = F.when(is_finite(column), column.cast("double"))
    if isinstance(field.dataType, StringType):
        string_value = column
    return F.struct(
        F.lit(position),
        F.lit(field.name),
        F.lit(field.dataType.simpleString()),
        F.count(column),
        F.count_if(column.isNull()),
        F.count_if(string_value == ""),
        F.min(finite_value),
        F.max(finite_value),
        F.avg(finite_value),
        F.sum(F.octet_length(string_value)),
    )
