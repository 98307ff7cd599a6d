"""Word counts over streams of text lines.

Totals never expire, so state grows with the vocabulary. No watermark is set, so late lines are
always counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.functions.words import letter_words, raw_tokens
from tallymill.operators.joins import build_key_filter
from tallymill.operators.ranking import top_k
from tallymill.operators.words import count_words, explode_words
from tallymill.schemas import FEED_LINES
from tallymill.sources.stored import KeyedTable, SnapshotTable
from tallymill.streaming.job import BATCH_INTERVAL, TableStreamJob
from tallymill.workspace import cached


class RunningWordCount(TableStreamJob):
    """Keep a running count per raw token. Each batch publishes all totals and prints a preview."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str, n_shown: int = 10) -> None:
        super().__init__(spark, folder)
        self.table = SnapshotTable(
            spark, f"{folder}/totals", "word string, n bigint", keep=3
        )
        self._n_shown = n_shown

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_words(stream, raw_tokens)

    def publish(self, batch: DataFrame, version: int) -> None:
        self.table.replace(batch, version)
        print(f"Totals after batch {version}")
        self.table.read().show(self._n_shown)


class TopWords(TableStreamJob):
    """Track the ``k`` most frequent normalised words, overwriting the table after each batch."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, k: int = 10) -> None:
        super().__init__(spark, folder)
        self.table = SnapshotTable(
            spark, f"{folder}/board", "place int, word string, n bigint"
        )
        self._k = k

    def transform(self, stream: DataFrame) -> DataFrame:
        return count_words(stream, letter_words)

    def publish(self, batch: DataFrame, version: int) -> None:
        # Totals only grow, so a word can only enter the top k in a batch that changes its total.
        candidates = self.table.read().drop("place").unionByName(batch)
        totals = candidates.groupBy("word").agg(F.max("n").alias("n"))
        self.table.replace(
            top_k(totals, [F.desc("n"), F.asc("word")], self._k), version
        )


class BackfilledWordCount(TableStreamJob):
    """Keep raw token totals backfilled from an archive, with its counts in a separate column."""

    def __init__(self, spark: SparkSession, folder: str, archive: DataFrame) -> None:
        """Backfill counts from ``archive``, unless a previous run on ``folder`` already did."""
        super().__init__(spark, folder)
        schema = "word string, n_archive bigint, n bigint"
        self.table = KeyedTable(spark, f"{folder}/totals", schema, ["word"], F.sum)
        self.table.merge(
            count_words(archive, raw_tokens).withColumn("n_archive", F.col("n")), 0
        )

    def publish(self, batch: DataFrame, version: int) -> None:
        self.table.merge(
            count_words(batch, raw_tokens).withColumn("n_archive", F.lit(0)), version
        )


class IntervalWordCounts(TableStreamJob):
    """Count raw tokens per ``received_at`` interval. Late lines update their original interval."""

    input_layout = FEED_LINES

    def __init__(
        self, spark: SparkSession, folder: str, interval: str = BATCH_INTERVAL
    ) -> None:
        super().__init__(spark, folder)
        schema = "interval_start timestamp, word string, n bigint"
        keys = ["interval_start", "word"]
        self.table = KeyedTable(spark, f"{folder}/counts", schema, keys, F.sum)
        self._interval = interval

    def publish(self, batch: DataFrame, version: int) -> None:
        windowed = _with_interval(batch, self._interval)
        self.table.merge(count_words(windowed, raw_tokens, ["interval_start"]), version)


class WordHistory(TableStreamJob):
    """Track each raw token's running total for every interval in which it occurs.

    Rows are updated when an interval spans batches. A batch with data older than the latest stored
    interval is more expensive, because the later rows for its words must also be recomputed.
    """

    input_layout = FEED_LINES
    output_mode = "update"
    batch_bytes = None

    def __init__(
        self, spark: SparkSession, folder: str, interval: str = BATCH_INTERVAL
    ) -> None:
        super().__init__(spark, folder)
        schema = "interval_start timestamp, word string, running_n bigint"
        keys = ["interval_start", "word"]
        self.table = KeyedTable(spark, f"{folder}/history", schema, keys, F.max)
        self._interval = interval

    def transform(self, stream: DataFrame) -> DataFrame:
        """Union the batch's tokens with their end-of-batch totals from Spark's state store."""
        windowed = _with_interval(stream, self._interval)
        tokens = explode_words(windowed, raw_tokens, ["interval_start"]).withColumn(
            "n", F.lit(1)
        )
        return tokens.unionByName(
            count_words(windowed, raw_tokens), allowMissingColumns=True
        )

    def publish(self, batch: DataFrame, version: int) -> None:
        # The running total is the end-of-batch total minus the counts in later intervals. The
        # window processes one row per word and interval, regardless of word frequency.
        is_total = F.isnull("interval_start")
        n = F.col("n")
        latest_first = Window.partitionBy("word").orderBy(
            F.desc_nulls_first("interval_start")
        )
        preceding_rows = latest_first.rowsBetween(Window.unboundedPreceding, -1)
        with cached(_sum_interval_counts(batch)) as counts:
            history = (
                self._with_overtaken(counts)
                .withColumn(
                    "running_n",
                    F.sum(F.when(is_total, n).otherwise(-n)).over(preceding_rows),
                )
                .filter(~is_total)
            )
            self.table.merge(history, version)

    def _with_overtaken(self, counts: DataFrame) -> DataFrame:
        """If the batch has late data, add its words' per-interval counts from stored history."""
        min_start_us = counts.agg(F.min(F.unix_micros("interval_start"))).first()[0]
        is_later = F.col("interval_start") > F.timestamp_micros(
            F.lit(min_start_us).cast("long")
        )
        if self.table.read().filter(is_later).isEmpty():
            return counts
        prev_total = F.lag("running_n", 1, 0).over(
            Window.partitionBy("word").orderBy("interval_start")
        )
        stored_counts = self.table.read_some(
            build_key_filter(counts.select("word"))
        ).select("interval_start", "word", (F.col("running_n") - prev_total).alias("n"))
        return _sum_interval_counts(counts.union(stored_counts))


def _sum_interval_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("interval_start", "word").agg(F.sum("n").alias("n"))


def _with_interval(lines: DataFrame, interval: str) -> DataFrame:
    # The CSV source reads empty lines as null.
    filled = lines.fillna("", ["line"])
    return filled.withColumn(
        "interval_start", F.window("received_at", interval)["start"]
    )
