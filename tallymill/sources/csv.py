"""Read and write RFC 4180 CSV files: quotes are escaped by doubling and backslashes are literal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.schemas import Layout
from tallymill.sources.folders import RECURSIVE_READ_OPTIONS, require_safe_to_overwrite

QUOTE = '"'
# Validate headers and field counts. Column pruning is disabled because it hides count mismatches.
STRICT_READ_OPTIONS = {"escape": QUOTE, "enforceSchema": False, "columnPruning": False}


def read_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    sep: str = ",",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read CSV files with one record per line. Without a schema, an extra pass infers the types."""
    return spark.read.csv(
        path,
        schema=schema,
        inferSchema=schema is None,
        header=header,
        sep=sep,
        escape=QUOTE,
    )


def read_csv_as_strings(
    spark: SparkSession,
    path: str,
    header: bool = True,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Recursively read the CSV files at ``path`` as string columns. Empty fields become null.

    Mismatched headers and records with the wrong number of fields fail the read rather than
    misaligning columns. With ``multi_line``, quoted values may contain line breaks, but each file
    is then read by a single task.
    """
    reader = spark.read.options(**STRICT_READ_OPTIONS, **RECURSIVE_READ_OPTIONS)
    return reader.csv(
        path, header=header, sep=sep, multiLine=multi_line, mode="FAILFAST"
    )


def read_csv_by_header(
    spark: SparkSession, path: str, layout: Layout, sep: str = ","
) -> DataFrame:
    """Read the columns of ``layout`` by header name in a single pass.

    Records are validated as in ``read_csv_as_strings``. Values that cannot be cast become null.
    """
    raw_df = read_csv_as_strings(spark, path, sep=sep, multi_line=layout.multi_line)
    return raw_df.select(
        *(
            F.col(field.header).try_cast(field.type).alias(field.name)
            for field in layout.fields
        )
    )


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    sep: str = ",",
    single_file: bool = True,
) -> None:
    """Write ``df`` to ``path`` without a success marker, overwriting any previous CSV output.

    A single file is written by one task, although ``df`` is still computed in parallel. Pass
    ``single_file=False`` for a large table.
    """
    require_safe_to_overwrite(df.sparkSession, path, "csv")
    writer = (df.repartition(1) if single_file else df).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").csv(
        path,
        mode="overwrite",
        header=header,
        sep=sep,
        escape=QUOTE,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read ``write_csv`` output, including multiline values. Empty strings become null."""
    return spark.read.csv(
        path,
        schema=schema,
        header=header,
        sep=sep,
        escape=QUOTE,
        lineSep="\n",
        multiLine=True,
        mode="FAILFAST",
    )
