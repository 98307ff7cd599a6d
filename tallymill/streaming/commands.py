"""Entry points that run a streaming job on a source until it is stopped.

``source`` is the input folder (see ``tallymill.sources.streams``), and ``folder`` stores the job's
checkpoint and results. ``every`` sets the trigger interval. With ``every="once"``, the job
processes all available data and exits, which is useful for scheduled runs.
Malformed CSV records are written to ``folder/quarantine/records``.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import SparkSession

from tallymill.jobs.recommender import read_movies
from tallymill.jobs.survival import TRAINING_LAYOUT
from tallymill.schemas import RATINGS
from tallymill.sources.tables import is_parquet, read_table
from tallymill.sources.text import read_lines
from tallymill.streaming import transactions, words
from tallymill.streaming.job import BATCH_INTERVAL, Quarantine, StreamJob
from tallymill.streaming.passengers import PassengerScoring
from tallymill.streaming.ratings import ErrorMonitor, MovieSummaries
from tallymill.streaming.sales import ProductTotals


def _run_stream_job(main_job: StreamJob, source: str, every: str) -> None:
    reads_csv = main_job.input_layout is not None and not is_parquet(source)
    jobs = [Quarantine(main_job), main_job] if reads_csv else [main_job]
    if every == "once":
        for job in jobs:
            job.catch_up(job.open(source, skip_malformed=True))
        return
    main_job.spark.streams.resetTerminated()
    with ExitStack() as stack:
        for job in jobs:
            stack.callback(job.start(job.open(source, skip_malformed=True), every).stop)
        main_job.spark.streams.awaitAnyTermination()


def count_words(
    spark: SparkSession, source: str, folder: str, every: str = BATCH_INTERVAL
) -> None:
    """Maintain running counts of raw words from incoming text files or socket://host:port."""
    _run_stream_job(words.RunningWordCount(spark, folder), source, every)


def count_words_with_archive(
    spark: SparkSession,
    archive_path: str,
    source: str,
    folder: str,
    every: str = BATCH_INTERVAL,
) -> None:
    """Backfill raw word counts from an archive once, then update them from incoming lines."""
    _run_stream_job(
        words.BackfilledWordCount(spark, folder, read_lines(spark, archive_path)),
        source,
        every,
    )


def count_words_per_interval(
    spark: SparkSession, source: str, folder: str, every: str = BATCH_INTERVAL
) -> None:
    """Count raw words in timestamped lines per five-second tumbling window."""
    _run_stream_job(words.IntervalWordCounts(spark, folder), source, every)


def record_word_history(
    spark: SparkSession, source: str, folder: str, every: str = BATCH_INTERVAL
) -> None:
    """Record each raw word's running total per five-second window of timestamped lines."""
    _run_stream_job(words.WordHistory(spark, folder), source, every)


def keep_top_words(
    spark: SparkSession,
    source: str,
    folder: str,
    k: int = 10,
    every: str = BATCH_INTERVAL,
) -> None:
    """Maintain the k most frequent cleaned words in incoming lines."""
    _run_stream_job(words.TopWords(spark, folder, k), source, every)


def count_transactions(
    spark: SparkSession,
    source: str,
    folder: str,
    exact: bool = True,
    every: str = BATCH_INTERVAL,
) -> None:
    """Count each user's distinct transactions, or estimate them with bounded state per user."""
    job_class = (
        transactions.DistinctTransactions
        if exact
        else transactions.EstimatedTransactions
    )
    _run_stream_job(job_class(spark, folder), source, every)


def keep_last_transactions(
    spark: SparkSession, source: str, folder: str, every: str = BATCH_INTERVAL
) -> None:
    """Maintain a table of each user's latest transaction."""
    _run_stream_job(transactions.LastTransactions(spark, folder), source, every)


def keep_open_balances(
    spark: SparkSession, source: str, folder: str, every: str = BATCH_INTERVAL
) -> None:
    """Maintain the running balance of every open account."""
    _run_stream_job(transactions.OpenBalances(spark, folder), source, every)


def keep_product_totals(
    spark: SparkSession, source: str, folder: str, every: str = BATCH_INTERVAL
) -> None:
    """Maintain the total and average price per product from incoming point-of-sale files."""
    _run_stream_job(ProductTotals(spark, folder), source, every)


def keep_movie_summaries(
    spark: SparkSession,
    movies_path: str,
    source: str,
    folder: str,
    every: str = BATCH_INTERVAL,
) -> None:
    """Maintain a rating summary for each movie from incoming ratings."""
    _run_stream_job(
        MovieSummaries(spark, folder, read_movies(spark, movies_path)), source, every
    )


def monitor_rating_errors(
    spark: SparkSession,
    train_path: str,
    source: str,
    folder: str,
    every: str = BATCH_INTERVAL,
) -> None:
    """Train the recommender on the first run, then evaluate it on each incoming rating file."""
    _run_stream_job(
        ErrorMonitor(spark, folder, read_table(spark, train_path, RATINGS)),
        source,
        every,
    )


def score_passengers(
    spark: SparkSession,
    train_path: str,
    source: str,
    folder: str,
    every: str = BATCH_INTERVAL,
) -> None:
    """Train the survival classifier on the first run, then score each incoming passenger once."""
    train_df = read_table(spark, train_path, TRAINING_LAYOUT)
    _run_stream_job(PassengerScoring(spark, folder, train_df), source, every)
