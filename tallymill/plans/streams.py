"""Queries that run the streaming jobs over recorded feeds.

Each query replays a whole table in several batches, restarts the job from its checkpoint
between them, and returns the job's final output. The accompanying SQL computes the same result
as a batch query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.words import raw_tokens
from tallymill.operators.words import count_words
from tallymill.plans.accounts import FIRST_DELIVERIES_SQL
from tallymill.plans.files import PRODUCT_PRICES_SQL
from tallymill.plans.words import RAW_TOKEN_SQL
from tallymill.sources.tables import load_table
from tallymill.streaming import transactions, words
from tallymill.streaming.job import StreamJob
from tallymill.streaming.passengers import PassengerScoring
from tallymill.streaming.ratings import ErrorMonitor, MovieSummaries
from tallymill.streaming.replay import (
    assign_deliveries_by_hash,
    assign_deliveries_by_time,
    replay,
)
from tallymill.streaming.sales import ProductTotals
from tallymill.workspace import new_workspace_path


def _replay_in_hash_order(
    job: StreamJob, data_dir: str, table: str, *key_cols: str
) -> DataFrame:
    return replay(
        job,
        load_table(job.spark, data_dir, table),
        assign_deliveries_by_hash(*key_cols),
    )


def _replay_in_arrival_order(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    events = load_table(job.spark, data_dir, table)
    return replay(job, events, assign_deliveries_by_time(events, "received_at"))


def stream_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of each raw token in the text stream."""
    job = words.RunningWordCount(spark, new_workspace_path(spark, "running-word-count"))
    return _replay_in_hash_order(job, data_dir, "stream_lines", "line_id")


FEED_WORD_COUNTS_SQL = f"""
    SELECT word, count(*) AS n FROM (SELECT {RAW_TOKEN_SQL} AS word FROM stream_lines) GROUP BY word
"""


def raw_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the streaming count of each raw token against a batch count."""
    batch_counts = count_words(load_table(spark, data_dir, "stream_lines"), raw_tokens)
    stream_counts = stream_word_count_job(spark, data_dir).toDF("word", "n_streamed")
    joined = (
        batch_counts.toDF("word", "n_batch")
        .join(stream_counts, "word", "full")
        .fillna(0)
    )
    return joined.withColumn("difference", F.col("n_streamed") - F.col("n_batch"))


WORD_COUNT_AUDIT_SQL = f"""
    SELECT word, n AS n_batch, n AS n_streamed, 0::BIGINT AS difference
    FROM ({FEED_WORD_COUNTS_SQL})
"""


def stream_batch_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw tokens in the text stream per five-second tumbling window."""
    job = words.IntervalWordCounts(
        spark, new_workspace_path(spark, "interval-word-counts")
    )
    return _replay_in_hash_order(job, data_dir, "stream_lines", "line_id")


INTERVAL_WORD_COUNTS_SQL = f"""
    SELECT interval_start, word, count(*) AS n
    FROM (SELECT to_timestamp(floor(epoch_us(received_at) / 5e6) * 5) AS interval_start,
                 {RAW_TOKEN_SQL} AS word
          FROM stream_lines)
    GROUP BY ALL
"""


def stream_running_word_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative count of each raw token by five-second window."""
    job = words.WordHistory(spark, new_workspace_path(spark, "word-history"))
    return _replay_in_arrival_order(job, data_dir, "stream_lines")


WORD_HISTORY_SQL = f"""
    SELECT interval_start, word,
           (sum(n) OVER (PARTITION BY word ORDER BY interval_start))::BIGINT AS running_n
    FROM ({INTERVAL_WORD_COUNTS_SQL})
"""


def stream_word_count_with_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill raw token counts from the text archive, then update them from the text stream."""
    archive = load_table(spark, data_dir, "text_lines")
    job = words.BackfilledWordCount(
        spark, new_workspace_path(spark, "backfilled-word-count"), archive
    )
    return _replay_in_hash_order(job, data_dir, "stream_lines", "line_id")


BACKFILLED_WORD_COUNTS_SQL = f"""
    SELECT word, count(*) FILTER (archived) AS n_archive, count(*) AS n
    FROM (SELECT true AS archived, {RAW_TOKEN_SQL} AS word FROM text_lines
          UNION ALL SELECT false, {RAW_TOKEN_SQL} FROM stream_lines)
    GROUP BY word
"""


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent normalised words in the text stream."""
    job = words.TopWords(spark, new_workspace_path(spark, "top-words"))
    return _replay_in_hash_order(job, data_dir, "stream_lines", "line_id")


FEED_TOP_WORDS_SQL = """
    SELECT (row_number() OVER (ORDER BY count(*) DESC, word))::INT AS place, word, count(*) AS n
    FROM (SELECT lower(unnest(regexp_extract_all(line, '[A-Za-z]+'))) AS word FROM stream_lines)
    GROUP BY word QUALIFY place <= 10
"""


def stream_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct transactions per user exactly, regardless of how late duplicates arrive."""
    job = transactions.DistinctTransactions(
        spark, new_workspace_path(spark, "distinct-transactions")
    )
    return _replay_in_hash_order(
        job, data_dir, "bank_transactions", "txn_id", "received_at"
    )


DISTINCT_TRANSACTIONS_SQL = """
    SELECT user_id, count(DISTINCT txn_id) AS n_transactions
    FROM bank_transactions WHERE user_id IS NOT NULL GROUP BY user_id
"""


def stream_distinct_transactions_approx(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count received records and estimate distinct transactions per user with bounded state."""
    job = transactions.EstimatedTransactions(
        spark, new_workspace_path(spark, "estimated-transactions")
    )
    return _replay_in_hash_order(
        job, data_dir, "bank_transactions", "txn_id", "received_at"
    )


def stream_last_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest transaction, regardless of out-of-order or duplicate records."""
    job = transactions.LastTransactions(
        spark, new_workspace_path(spark, "last-transactions")
    )
    return _replay_in_hash_order(
        job, data_dir, "bank_transactions", "txn_id", "received_at"
    )


LAST_TRANSACTIONS_SQL = """
    SELECT user_id, txn_id, txn_time, kind, amount_cents
    FROM bank_transactions WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY txn_time DESC NULLS LAST, txn_id DESC, received_at DESC) = 1
"""


def stream_open_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running balance of each user whose account is open at the end of the feed."""
    job = transactions.OpenBalances(spark, new_workspace_path(spark, "open-balances"))
    return _replay_in_arrival_order(job, data_dir, "bank_transactions")


OPEN_BALANCES_SQL = f"""
    SELECT user_id, count(*) AS n_transactions,
           coalesce(sum(amount_cents), 0)::BIGINT AS balance_cents, min(received_at) AS open_since
    FROM (SELECT * FROM ({FIRST_DELIVERIES_SQL}) WHERE user_id IS NOT NULL
          QUALIFY count(*) FILTER (kind = 'close') OVER (
              PARTITION BY user_id ORDER BY received_at DESC, txn_id DESC) = 0)
    GROUP BY user_id
"""


def stream_movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-movie rating summary as ratings arrive."""
    movies = load_table(spark, data_dir, "movies")
    job = MovieSummaries(spark, new_workspace_path(spark, "movie-summaries"), movies)
    return _replay_in_hash_order(
        job, data_dir, "ratings", "user_id", "movie_id", "unix_time"
    )


def stream_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update total and average price per product as complete sales files arrive."""
    job = ProductTotals(spark, new_workspace_path(spark, "product-totals"))
    return _replay_in_hash_order(job, data_dir, "retail_csv", "file_name")


PRODUCT_TOTALS_SQL = f"SELECT * EXCLUDE (median_price) FROM ({PRODUCT_PRICES_SQL})"


def stream_passenger_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score test passengers as they arrive, using a pre-trained classifier."""
    train = load_table(spark, data_dir, "passengers_train")
    job = PassengerScoring(spark, new_workspace_path(spark, "passenger-scoring"), train)
    return _replay_in_hash_order(job, data_dir, "passengers_test", "passenger_id")


def stream_rating_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track a trained factor model's coverage, false positives and error per new rating file."""
    train = load_table(spark, data_dir, "ratings")
    job = ErrorMonitor(spark, new_workspace_path(spark, "error-monitor"), train)
    return _replay_in_hash_order(job, data_dir, "rating_csv", "file_name")
