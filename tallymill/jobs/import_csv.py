"""Import CSV files with an unknown schema as a typed table: the inverse of the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.profiling import describe_columns
from tallymill.operators.type_inference import infer_types
from tallymill.sources.csv import read_csv_as_strings
from tallymill.sources.tables import write_table
from tallymill.workspace import materialise


def run(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Import all CSV records into a new Parquet table and print column statistics.

    Each column is cast to the first of int, bigint, double and string that fits its values across
    all files. Empty fields become null. No table is written if the files have no header or data.
    """
    df = read_csv_as_strings(spark, input_path, header, sep, multi_line=True)
    if df.columns:
        df = write_table(infer_types(df), output_path)
    column_stats = describe_columns(df).filter(F.col("n_values") + F.col("n_nulls") > 0)
    report = column_stats.select(
        "column_no",
        F.when(F.lit(header), F.col("column_name")).alias("column_name"),
        F.col("type").alias("inferred_type"),
        "n_values",
        "n_nulls",
        "min_number",
        "max_number",
        "text_bytes",
    )
    report = materialise(report, "import-report")
    report.show(len(df.columns))
    return report
