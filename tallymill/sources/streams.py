"""File and socket sources for Structured Streaming.

Each micro-batch reads all pending files, up to ``batch_bytes`` if specified.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallymill.schemas import Layout
from tallymill.sources.csv import QUOTE, STRICT_READ_OPTIONS
from tallymill.sources.folders import RECURSIVE_READ_OPTIONS
from tallymill.sources.tables import is_parquet
from tallymill.sources.text import with_file_name, source_file_name

# By default, Spark skips files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def stream_lines(
    spark: SparkSession, source: str, batch_bytes: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame with ``file_name`` and ``line`` columns.

    ``source`` is a folder of text files, a ``*.parquet`` folder of tables with these columns, or
    ``socket://host:port``. Sockets are not replayable, so in-flight lines are lost on a crash.
    """
    address = urlsplit(source)
    if address.scheme == "socket":
        lines = spark.readStream.load(
            format="socket", host=address.hostname, port=address.port
        )
        return lines.select(
            F.lit(source).alias("file_name"), F.col("value").alias("line")
        )
    reader = _file_stream_reader(spark, batch_bytes)
    if is_parquet(source):
        return reader.schema("file_name string, line string").parquet(source)
    return with_file_name(reader.text(source))


def stream_table(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    batch_bytes: int | None = None,
    skip_malformed: bool = False,
) -> DataFrame:
    """Stream CSV files or a ``*.parquet`` folder using the schema of ``layout``.

    A CSV header that does not match the layout fails the stream. Malformed records also fail it
    unless ``skip_malformed`` is set, in which case use ``stream_malformed`` to capture them.
    """
    if is_parquet(folder):
        return (
            _file_stream_reader(spark, batch_bytes)
            .schema(layout.schema)
            .parquet(folder)
        )
    is_valid = F.isnull("problem")
    if not skip_malformed:
        error_message = F.concat_ws(": ", "file_name", "problem", "record")
        is_valid = F.isnull(F.assert_true(is_valid, error_message))
    return (
        _stream_validated_records(spark, folder, layout, batch_bytes)
        .filter(is_valid)
        .select(layout.names)
    )


def stream_malformed(
    spark: SparkSession, folder: str, layout: Layout, batch_bytes: int | None = None
) -> DataFrame:
    """Stream ``file_name``, ``record`` and ``problem`` for CSV records that violate ``layout``."""
    records = _stream_validated_records(spark, folder, layout, batch_bytes)
    return records.filter(F.isnotnull("problem")).drop(*layout.names)


def _stream_validated_records(
    spark: SparkSession, folder: str, layout: Layout, batch_bytes: int | None
) -> DataFrame:
    reader = _file_stream_reader(spark, batch_bytes).options(**STRICT_READ_OPTIONS)
    raw_df = reader.csv(
        folder,
        schema=", ".join(
            f"{header} string" for header in [*layout.headers, "_misshapen"]
        ),
        header=True,
        multiLine=layout.multi_line,
        columnNameOfCorruptRecord="_misshapen",
    )
    typed_columns: list[Column] = []
    errors = [F.when(F.isnotnull("_misshapen"), "wrong number of fields")]
    for field in layout.fields:
        value = F.col(field.header).try_cast(field.type)
        is_invalid = value.isNull() & (F.isnotnull(field.header) | field.required)
        errors.append(F.when(is_invalid, f"bad {field.header}"))
        typed_columns.append(value.alias(field.name))
    record = F.coalesce(
        "_misshapen", F.to_csv(F.struct(*layout.headers), {"escape": QUOTE})
    )
    return raw_df.select(
        source_file_name().alias("file_name"),
        record.alias("record"),
        F.coalesce(*errors).alias("problem"),
        *typed_columns,
    )


def _file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(**RECURSIVE_READ_OPTIONS, maxFileAge=MAX_FILE_AGE)
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )
