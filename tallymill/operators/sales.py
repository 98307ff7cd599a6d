"""Per-product price statistics from raw point-of-sale (POS) lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.records import (
    is_sale,
    extract_sale_price,
    extract_sale_product,
)
from tallymill.operators.running import describe_values
from tallymill.parallelism import repartition_small_input

TOTAL_TYPE = "decimal(24,2)"


def parse_pos_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into ``product`` and ``price``, using null and 0 for non-sale lines."""
    line = F.col("line")
    return (
        repartition_small_input(lines_df.select("line"))
        .withColumn("is_sale", is_sale(line))
        .select(
            F.when(F.col("is_sale"), extract_sale_product(line)).alias("product"),
            F.when(F.col("is_sale"), extract_sale_price(line))
            .otherwise(0)
            .alias("price"),
        )
    )


def parse_sales(lines_df: DataFrame) -> DataFrame:
    """Filter to sale lines and parse ``product`` and ``price``. Supports streaming input."""
    line = F.col("line")
    sales_df = lines_df.filter(is_sale(line))
    return sales_df.select(
        extract_sale_product(line).alias("product"),
        extract_sale_price(line).alias("price"),
    )


def price_totals(sales_df: DataFrame) -> DataFrame:
    """Compute sale count, exact total and average price per product. Supports streaming input."""
    totals_df = sales_df.groupBy("product").agg(
        F.count("*").alias("n"), F.sum("price").alias("total")
    )
    return totals_df.select(*_total_columns())


def price_report(sales_df: DataFrame) -> DataFrame:
    """Compute the ``price_totals`` metrics plus the exact median price per product."""
    stats_df = describe_values(sales_df, "price", ["product"])
    return stats_df.select(
        *_total_columns(), F.col("median").cast("double").alias("median_price")
    )


def estimate_median_prices(sales_df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate each product's median as an observed price, within a relative ``rank_error``."""
    approx_median = F.percentile_approx("price", 0.5, round(1 / rank_error))
    return sales_df.groupBy("product").agg(
        F.count("*").alias("n_sales"),
        approx_median.cast("double").alias("median_price"),
    )


def _total_columns() -> list[Column]:
    return [
        F.col("product"),
        F.col("n").alias("n_sales"),
        F.col("total").cast(TOTAL_TYPE).alias("total_price"),
        (F.col("total").cast("double") / F.col("n")).alias("avg_price"),
    ]
