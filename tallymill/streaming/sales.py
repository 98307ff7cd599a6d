"""Streaming price totals per product from point-of-sale files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.sales import TOTAL_TYPE, parse_sales, price_totals
from tallymill.sources.stored import KeyedTable, newest
from tallymill.streaming.job import TableStreamJob


class ProductTotals(TableStreamJob):
    """Maintain the sales count, total and average price per product, skipping invalid lines."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = f"product string, n_sales bigint, total_price {TOTAL_TYPE}, avg_price double"
        self.table = KeyedTable(spark, f"{folder}/totals", schema, ["product"], newest)

    def transform(self, stream: DataFrame) -> DataFrame:
        return price_totals(parse_sales(stream))

    def publish(self, batch: DataFrame, version: int) -> None:
        self.table.merge(batch, version)
