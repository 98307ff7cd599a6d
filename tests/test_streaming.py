"""Tests for per-batch output and crash recovery of streaming jobs."""

import os
import time
from datetime import UTC, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallymill.plans import streams
from tallymill.plans.files import CHECKED_RATING_LINES_SQL
from tallymill.plans.ratings import VALID_RATINGS_SQL
from tallymill.sources.folders import Folder
from tallymill.sources.streams import stream_lines
from tallymill.sources.tables import from_values, load_table
from tallymill.streaming import commands, transactions, words
from tallymill.streaming.job import Quarantine
from tallymill.streaming.passengers import PassengerScoring
from tallymill.streaming.ratings import ErrorMonitor, MovieSummaries
from tallymill.streaming.replay import (
    assign_deliveries_by_hash,
    assign_deliveries_by_time,
    replay,
)
from tallymill.streaming.sales import ProductTotals
from tallymill.streaming.state import KeyedState, make_per_key_rule
from tallymill.workspace import get_workspace_root
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.crashes import crash_after_commit, crash_before_commit

parametrize_crash_points = pytest.mark.parametrize(
    "crash", [crash_before_commit, crash_after_commit]
)
TRANSACTIONS_HEADER = "txn_id,user_id,txn_time,received_at,kind,amount_cents"


class Inbox:
    """A streaming source directory that tests write input files to."""

    def __init__(self, path):
        path.mkdir()
        self.path = path
        self._numbers = count()

    def add(self, *lines):
        (self.path / f"{next(self._numbers)}.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )

    def feed(self, job, *lines):
        """Write any ``lines`` to a new file, process pending input and return the job's result."""
        if lines:
            self.add(*lines)
        job.catch_up(job.open(str(self.path)))
        return job.result()


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def timestamp_at(offset_seconds):
    return (
        datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=offset_seconds)
    ).isoformat()


def test_running_job_emits_complete_totals_after_each_batch(
    spark, inbox, folder, capsys
):
    job = words.RunningWordCount(spark, folder)
    query = job.start(job.open(str(inbox.path)), every="200 milliseconds")
    try:
        for line, expected in [
            ("a b", [("a", 1), ("b", 1)]),
            ("a", [("a", 2), ("b", 1)]),
        ]:
            inbox.add(line)
            query.processAllAvailable()
            assert_same_rows(job.result(), expected)
        assert query.isActive
    finally:
        query.stop()
    assert "Totals after batch 2" in capsys.readouterr().out


def test_backlog_is_processed_in_size_limited_batches(spark, inbox, folder):
    job = words.RunningWordCount(spark, folder)
    job.batch_bytes = 5
    inbox.add("a b")
    assert_same_rows(inbox.feed(job, "a c"), [("a", 2), ("b", 1), ("c", 1)])
    assert job.table.version() == 2


def test_replay_uses_disk_backed_state_store(spark, odd_dir, tmp_path):
    job = words.RunningWordCount(spark, str(tmp_path))
    source_df = load_table(spark, odd_dir, "stream_lines")
    totals_df = replay(
        job, source_df, assign_deliveries_by_hash("line_id", n_deliveries=2)
    )
    assert_matches_sql(totals_df, streams.FEED_WORD_COUNTS_SQL, odd_dir)
    assert any(tmp_path.rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_file_with_old_mtime_is_processed(spark, inbox, folder):
    job = words.RunningWordCount(spark, folder)
    inbox.feed(job, "punctual")
    inbox.add("late")
    old_mtime = time.time() - timedelta(days=30).total_seconds()
    os.utime(inbox.path / "1.txt", (old_mtime, old_mtime))
    assert_same_rows(inbox.feed(job), [("punctual", 1), ("late", 1)])


def test_empty_csv_line_field_yields_one_empty_token(spark, inbox, folder):
    lines = [
        "line_id,received_at,line",
        f"1,{timestamp_at(0)},",
        f'2,{timestamp_at(1)},""',
    ]
    counts_df = inbox.feed(words.IntervalWordCounts(spark, folder), *lines)
    assert_same_rows(counts_df.select("word", "n"), [("", 2)])


def test_socket_url_creates_line_stream_without_connecting(spark):
    stream_df = stream_lines(spark, "socket://localhost:7890")
    assert (stream_df.isStreaming, stream_df.columns) == (True, ["file_name", "line"])


@parametrize_crash_points
def test_state_store_totals_recover_after_crash(spark, inbox, folder, crash):
    inbox.feed(words.RunningWordCount(spark, folder), "a b")
    with crash():
        inbox.feed(words.RunningWordCount(spark, folder), "a")
    assert_same_rows(
        inbox.feed(words.RunningWordCount(spark, folder), "a"), [("a", 3), ("b", 1)]
    )


@parametrize_crash_points
def test_backfill_and_batch_are_applied_exactly_once(spark, inbox, folder, crash):
    archive_df = from_values(spark, ["a old"], "line", "string")
    with crash():
        inbox.feed(words.BackfilledWordCount(spark, folder, archive_df))
    job = words.BackfilledWordCount(spark, folder, archive_df)
    with crash():
        inbox.feed(job, "a new")
    totals_df = inbox.feed(words.BackfilledWordCount(spark, folder, archive_df))
    assert_same_rows(totals_df, [("a", 1, 2), ("old", 1, 1), ("new", 0, 1)])


def test_word_entering_top_k_includes_earlier_counts(spark, inbox, folder):
    job = words.TopWords(spark, folder, k=1)
    assert_same_rows(inbox.feed(job, "x x x, Y y"), [(1, "x", 3)])
    assert_same_rows(inbox.feed(job, "z"), [(1, "x", 3)])
    assert_same_rows(inbox.feed(job, "y y"), [(1, "y", 4)])


@parametrize_crash_points
def test_word_history_recovers_after_mid_interval_crash(spark, inbox, folder, crash):
    header = "line_id,received_at,line"
    inbox.feed(
        words.WordHistory(spark, folder),
        header,
        f"1,{timestamp_at(0)},a",
        f"2,{timestamp_at(5)},a",
    )
    with crash():
        inbox.feed(
            words.WordHistory(spark, folder),
            header,
            f"3,{timestamp_at(10)},a",
            f"4,{timestamp_at(9)},a a",
        )
    history_df = inbox.feed(words.WordHistory(spark, folder))
    assert_same_rows(
        history_df.selectExpr("second(interval_start)", "running_n"),
        [(0, 1), (5, 4), (10, 5)],
    )


@parametrize_crash_points
def test_balances_ignore_duplicates_and_drop_closed_accounts(
    spark, inbox, folder, crash
):
    def process_batch(*records):
        # Synthetic transactions: (txn_id, user_id, arrival offset in seconds, kind, amount_cents).
        lines = [
            f"{txn_id},{user_id},,{timestamp_at(offset)},{kind},{cents}"
            for txn_id, user_id, offset, kind, cents in records
        ]
        header = "txn_id,user_id,txn_time,received_at,kind,amount_cents"
        balances_df = inbox.feed(
            transactions.OpenBalances(spark, folder), header, *lines
        )
        return balances_df.selectExpr("* EXCEPT (open_since)", "second(open_since)")

    process_batch(
        (1, 1, 0, "card", 5),
        (2, 2, 1, "card", 7),
        (3, 3, 2, "card", 9),
        (2, 4, 3, "card", 7),
    )
    with crash():
        process_batch(
            (4, 1, 4, "close", 100), (5, 2, 5, "fee", 1), (6, 3, 6, "close", 0)
        )
    balances_df = process_batch(
        (1, 1, 7, "card", 5), (7, 3, 8, "card", 2), (6, 3, 9, "close", 0)
    )
    assert_same_rows(balances_df, [(2, 2, 8, 1), (3, 1, 2, 8)])


@pytest.mark.usefixtures("as_if_large")
def test_batches_clean_up_workspace_files(spark, inbox, folder):
    workspace = Folder(spark, get_workspace_root(spark))
    initial_size = workspace.size()
    # Synthetic transaction.
    lines = [
        "txn_id,user_id,txn_time,received_at,kind,amount_cents",
        f"1,1,,{timestamp_at(0)},card,5",
    ]
    assert inbox.feed(transactions.OpenBalances(spark, folder), *lines).count() == 1
    assert workspace.size() == initial_size


@pytest.mark.usefixtures("as_if_large")
def test_python_rule_balances_match_dataframe_rule(spark, odd_dir, folder):
    def update_balance(records, state):
        for record in records.to_pylist():
            if record["kind"] == "close":
                state = None
                continue
            initial_state = {
                "n_transactions": 0,
                "balance_cents": 0,
                "open_since": record["received_at"],
            }
            state = state or initial_state
            state["n_transactions"] += 1
            state["balance_cents"] += record["amount_cents"] or 0
        return state

    rule = make_per_key_rule(
        update_balance, "user_id", order_by=["received_at", "txn_id"]
    )
    source_df = load_table(spark, odd_dir, "bank_transactions")
    job = transactions.OpenBalances(spark, folder, rule)
    result_df = replay(
        job, source_df, assign_deliveries_by_time(source_df, "received_at")
    )
    assert_matches_sql(result_df, streams.OPEN_BALANCES_SQL, odd_dir)


def test_custom_rule_can_update_and_remove_state(spark, inbox, folder):
    def update_count(records, state):
        total = len(records) + (state["n"] if state else 0)
        return {"n": total} if total < 3 else None

    rule = make_per_key_rule(update_count, "line")
    job = KeyedState(spark, folder, "line", "line string, n int", rule)
    assert_same_rows(inbox.feed(job, "a", "a", "b"), [("a", 2), ("b", 1)])
    assert_same_rows(inbox.feed(job, "a"), [("b", 1)])
    assert_same_rows(inbox.feed(job, "a"), [("a", 1), ("b", 1)])


def test_raters_are_deduplicated_across_batches(spark, inbox, folder):
    movies_df = spark.createDataFrame([(1, "Only")], "movie_id bigint, title string")
    header = "userId,movieId,rating,timestamp"
    inbox.feed(
        MovieSummaries(spark, folder, movies_df), header, "7,1,2.0,", ",1,,", "7,2,5.0,"
    )
    summary_df = inbox.feed(
        MovieSummaries(spark, folder, movies_df), header, "7,1,4.0,", "8,1,3.0,"
    )
    assert_same_rows(summary_df, [(1, "Only", 4, 4.0, 2.0, 2)])


def test_passengers_are_scored_once_with_model_from_first_run(
    spark, small_dir, inbox, folder
):
    # Synthetic passenger records.
    header = "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
    train_df = load_table(spark, small_dir, "passengers_train")
    job = PassengerScoring(spark, folder, train_df)
    assert job.result().collect() == []
    inbox.feed(job, header, "1,0,1,,female,,0,,,,,", "2,0,4,,female,,0,,,,,S")

    restarted_job = PassengerScoring(spark, folder, train_df.limit(0))
    assert_same_rows(
        inbox.feed(restarted_job, header, "3,0,3,,male,,0,,,,,S"), [(1, 1), (3, 0)]
    )
    assert_same_rows(restarted_job.set_aside(), [(2, "female", 4, 0, "S")])


def test_error_monitor_evaluates_all_valid_lines_with_one_model(
    spark, typical_dir, folder
):
    sql = f"""
        WITH train AS ({VALID_RATINGS_SQL}), lines AS (
            SELECT file_name, abs(rating - (SELECT avg(rating) FROM train)) AS plain_error,
                   user_id IN (SELECT user_id FROM train)
                       AND movie_id IN (SELECT movie_id FROM train) AS known
            FROM ({CHECKED_RATING_LINES_SQL}) WHERE status = 'ok'
        )
        SELECT file_name, count(*) AS n_ratings, count(*) FILTER (known) AS n_scored,
               sum(plain_error) FILTER (known) AS plain_error
        FROM lines GROUP BY file_name ORDER BY file_name
    """
    expected = run_sql(sql, typical_dir).to_pandas()
    report = (
        streams.stream_rating_error_monitor(spark, typical_dir)
        .orderBy("file_name")
        .toPandas()
    )
    compared_columns = ["file_name", "n_ratings", "n_scored"]
    assert report[compared_columns].equals(expected[compared_columns])
    assert (report.mae * report.n_scored).sum() < 0.65 * expected.plain_error.sum()


def test_error_monitor_reuses_model_after_restart(spark, small_dir, inbox, folder):
    ratings_df = load_table(spark, small_dir, "ratings")
    user_id, movie_id, *_ = ratings_df.dropna().first()
    ErrorMonitor(spark, folder, ratings_df.limit(0))
    report_df = inbox.feed(
        ErrorMonitor(spark, folder, ratings_df), f"{user_id},{movie_id},3.0,1", "broken"
    )
    assert_same_rows(report_df, [("0.txt", 1, 0, 0, None)])


@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (
            ["user_id,txn_id,txn_time,received_at,kind,amount_cents"],
            "header does not conform",
        ),
        ([f"100,7,,{timestamp_at(0)},card,5"], "header does not conform"),
        (
            [TRANSACTIONS_HEADER, f"oops,7,,{timestamp_at(0)},card,5"],
            "0.txt: bad txn_id",
        ),
    ],
    ids=["reordered header", "no header", "bad value"],
)
def test_csv_schema_mismatch_fails_stream(spark, inbox, folder, lines, complaint):
    # The malformed transactions are synthetic.
    job = transactions.LastTransactions(spark, folder)
    with pytest.raises(Exception) as exc_info:
        inbox.feed(job, *lines, f"101,7,,{timestamp_at(1)},card,5")
    assert complaint in f"{exc_info.value} {exc_info.value._stackTrace}"
    assert job.result().collect() == []


def test_command_quarantines_malformed_records(spark, inbox, folder):
    # The malformed transactions are synthetic.
    errors_by_line = {
        f"oops,7,,{timestamp_at(0)},card,5": "bad txn_id",
        "2,7,,yesterday,card,5": "bad received_at",
        "3,7,,,card,5": "bad received_at",
        f"4,7,,{timestamp_at(0)}": "wrong number of fields",
        f"5,7,,{timestamp_at(0)},card,5,5": "wrong number of fields",
    }
    inbox.add(TRANSACTIONS_HEADER, f"1,7,,{timestamp_at(0)},,", *errors_by_line)
    commands.count_transactions(spark, str(inbox.path), folder, every="once")
    job = transactions.DistinctTransactions(spark, folder)
    assert_same_rows(job.result(), [(7, 1)])
    assert_same_rows(
        Quarantine(job).result(), [("0.txt", *item) for item in errors_by_line.items()]
    )


def test_command_failure_stops_main_and_quarantine_queries(spark, inbox, folder):
    inbox.add("no,such,header,in,any,table", f"1,7,,{timestamp_at(0)},,")
    with pytest.raises(StreamingQueryException):
        commands.keep_last_transactions(
            spark, str(inbox.path), folder, every="200 milliseconds"
        )
    assert spark.streams.active == []


def test_late_data_updates_subsequent_running_counts(spark, inbox, folder):
    header = "line_id,received_at,line"
    job = words.WordHistory(spark, folder)
    inbox.feed(job, header, f"1,{timestamp_at(0)},a b", f"2,{timestamp_at(10)},a b")
    history_df = inbox.feed(
        job,
        header,
        f"3,{timestamp_at(1)},a",
        f"4,{timestamp_at(5)},a",
        f"5,{timestamp_at(15)},a",
    )
    assert_same_rows(
        history_df.selectExpr("word", "second(interval_start)", "running_n"),
        [
            ("a", 0, 2),
            ("a", 5, 3),
            ("a", 10, 4),
            ("a", 15, 5),
            ("b", 0, 1),
            ("b", 10, 2),
        ],
    )


def summaries_of_one_movie(spark, folder):
    return MovieSummaries(
        spark, folder, spark.sql("SELECT 1L AS movie_id, 'Only' AS title")
    )


# Each case is (job factory, CSV header, three synthetic single-record batches, expected row).
TRANSACTION_LINES = [
    f"{txn_id},7,,{timestamp_at(offset)},card,{txn_id}"
    for offset, txn_id in enumerate([1, 2, 1])
]
CRASH_RECOVERY_CASES = {
    "distinct": (
        transactions.DistinctTransactions,
        TRANSACTIONS_HEADER,
        TRANSACTION_LINES,
        (7, 2),
    ),
    "last": (
        transactions.LastTransactions,
        TRANSACTIONS_HEADER,
        TRANSACTION_LINES,
        (7, 2, None, "card", 2),
    ),
    "movies": (
        summaries_of_one_movie,
        "userId,movieId,rating,timestamp",
        ["7,1,2.0,", "8,1,5.0,", "8,1,1.0,"],
        (1, "Only", 3, 5.0, 1.0, 2),
    ),
    "products": (
        ProductTotals,
        "transId, productid, price",
        ["t1, Milk, 1$", "t2, Milk, 2$", "t3, Milk, 6$"],
        ("Milk", 3, 9, 3.0),
    ),
}


@pytest.mark.parametrize("name", CRASH_RECOVERY_CASES)
def test_batch_is_applied_once_despite_crashes_before_and_after_commit(
    spark, inbox, folder, name
):
    make_job, header, (first_line, retried_line, last_line), expected = (
        CRASH_RECOVERY_CASES[name]
    )
    inbox.feed(make_job(spark, folder), header, first_line)
    with crash_before_commit():
        inbox.feed(make_job(spark, folder), header, retried_line)
    with crash_after_commit():
        inbox.feed(make_job(spark, folder))
    assert_same_rows(inbox.feed(make_job(spark, folder), header, last_line), [expected])


def test_balances_match_sql_when_batches_are_stored_separately(spark, odd_dir, folder):
    source_df = load_table(spark, odd_dir, "bank_transactions")
    job = transactions.OpenBalances(spark, folder)
    job.table._due_for_rewrite = lambda parts: parts[1:] if len(parts) == 3 else []
    result_df = replay(
        job,
        source_df,
        assign_deliveries_by_time(source_df, "received_at", n_deliveries=5),
    )
    assert_matches_sql(result_df, streams.OPEN_BALANCES_SQL, odd_dir)
