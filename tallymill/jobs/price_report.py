"""Build a per-product price report from raw point-of-sale (POS) files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.sales import parse_pos_lines, price_report
from tallymill.sources.folders import require_new_folder
from tallymill.sources.tables import write_table
from tallymill.sources.text import read_lines
from tallymill.workspace import truncate_lineage


class PriceReport(NamedTuple):
    """The saved report and the number of lines skipped as invalid sale records."""

    products: DataFrame
    n_skipped_lines: int


def run(spark: SparkSession, input_path: str, report_path: str) -> PriceReport:
    """Write the number of sales and the total, average and exact median price of each product.

    The report directory must not already exist.
    """
    require_new_folder(spark, report_path)
    # Invalid lines are grouped under a null product, so they are counted in the same scan.
    report = truncate_lineage(
        price_report(parse_pos_lines(read_lines(spark, input_path)))
    )
    skipped = report.filter(F.isnull("product")).first()
    n_skipped_lines = skipped.n_sales if skipped else 0
    print(f"{n_skipped_lines} lines are no sale and were left out")
    products = write_table(report.filter(F.isnotnull("product")), report_path)
    return PriceReport(products, n_skipped_lines)
