"""Tests that compare query results on small synthetic tables with hand-computed values."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.plans import accounts, passengers, ratings, recommendations, streams
from tests.comparison import assert_same_rows


def make_timestamp(day):
    return datetime(2025, 3, day, tzinfo=UTC)


PASSENGER_COLUMNS = "passenger_id survived sex pclass sibsp embarked fare"
INPUT_TABLES = {
    "movies": (
        "movie_id title genres",
        [
            (1, "One", "Drama|Drama|"),
            (2, "Two", "Drama|drama"),
            (3, "Unrated", "Drama"),
        ],
    ),
    "ratings": (
        "user_id movie_id rating",
        [
            (7, 1, 5.0),
            (7, 1, 4.5),
            (7, 2, 4.0),
            (7, 9, 5.0),
            (8, 2, 0.5),
            (None, 1, 5.0),
        ],
    ),
    "account_holders": (
        "user_id account_ref",
        [(7, "AC7"), (8, "test-8"), (9, "TEST9")],
    ),
    "bank_transactions": (
        "txn_id user_id txn_time received_at kind amount_cents",
        [
            (1, 7, make_timestamp(2), make_timestamp(2), "card", -30),
            (1, 7, make_timestamp(2), make_timestamp(5), "card", -31),
            (2, 7, make_timestamp(1), make_timestamp(6), "deposit", 100),
            (3, 7, None, make_timestamp(7), "fee", None),
            (4, 9, None, make_timestamp(1), "fee", -1),
            (5, None, make_timestamp(9), make_timestamp(9), "card", -5),
        ],
    ),
    "passengers_train": (
        PASSENGER_COLUMNS,
        [
            (1, 1, "female", 1, 0, None, 30.0),
            (2, 0, "male", 3, 1, "C", 30.0),
            (3, 1, "female", 3, 0, "C", 10.0),
            (4, 0, "male", 3, 0, "C", 5.0),
            (5, None, "male", 2, 0, "Q", 99.0),
        ],
    ),
    "passengers_test": (
        PASSENGER_COLUMNS,
        [
            (1, 0, "male", 1, 9, "", 1),
            (2, 0, "Male", 2, None, "Q", 1),
            (3, 0, "", 3, 0, "C", 1),
        ],
    ),
}

EXPECTED_ROWS = {
    accounts.account_activity_report: [(7, 3, 70, make_timestamp(2)), (8, 0, 0, None)],
    streams.stream_last_transaction: [
        (7, 1, make_timestamp(2), "card", -31),
        (9, 4, None, "fee", -1),
    ],
    ratings.user_rating_summary: [
        (7, 4, 3, 1, 4.0, 5.0, 4.625, 4.75),
        (8, 1, 1, 0, 0.5, 0.5, 0.5, 0.5),
    ],
    ratings.rating_star_counts: [
        (movie_id, stars, {(1, 5): 3, (2, 1): 1, (2, 4): 1}.get((movie_id, stars), 0))
        for movie_id in (1, 2, 3)
        for stars in range(1, 6)
    ],
    ratings.top_movies_per_genre: [
        ("Drama", 1, 2, "Two", 2),
        ("Drama", 2, 1, "One", 1),
        ("drama", 1, 2, "Two", 2),
    ],
    ratings.active_users_favourites: [(7, 1, 1, "One", 5.0)],
    passengers.passenger_scoring_check: [
        (2, "sex", "unseen", "Male"),
        (2, "pclass", "unseen", "2"),
        (2, "sibsp", "missing", None),
        (2, "embarked", "unseen", "Q"),
        (3, "sex", "missing", None),
    ],
    passengers.survival_roc_curve: [
        (30.0, 1, 1, 1, 1, 0.5, 0.5),
        (10.0, 2, 1, 0, 1, 1.0, 0.5),
        (5.0, 2, 2, 0, 0, 1.0, 1.0),
    ],
}


@pytest.fixture
def data_folder(small_dir, tmp_path):
    def write_tables(tables):
        for name, (columns, rows) in tables.items():
            schema = pq.read_schema(f"{small_dir}/{name}.parquet").remove_metadata()
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


@pytest.mark.parametrize("query", EXPECTED_ROWS, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(spark, data_folder, query):
    rows = query(spark, data_folder(INPUT_TABLES)).toArrow().to_pylist()
    assert_same_rows([tuple(row.values()) for row in rows], EXPECTED_ROWS[query])


def test_cold_start_report(spark, data_folder):
    # The hash-based split puts the first two pairs in the training set and holds out the rest.
    pairs = [(2, 2), (1, 1), (2, 1), (8, 2), (2, 8), (8, 8), (8, 8)]
    tables = {"ratings": ("user_id movie_id rating", [(*pair, 3.0) for pair in pairs])}
    assert_same_rows(
        recommendations.rating_cold_start_report(spark, data_folder(tables)),
        [
            ("scorable", 1, 1, 1, 0.2),
            ("new_user", 1, 1, 1, 0.2),
            ("new_movie", 1, 1, 1, 0.2),
            ("new_both", 2, 1, 1, 0.4),
        ],
    )


def test_biases_equal_regularized_mean_offsets_for_complete_matrix(spark, data_folder):
    # The global mean is 3; user means are offset by +/-1 and movie means by +/-0.5.
    rows = [(1, 1, 4.5), (1, 2, 3.5), (2, 1, 2.5), (2, 2, 1.5)]
    data_dir = data_folder({"ratings": ("user_id movie_id rating", rows)})
    mean_offsets = [
        ("user", 1, 1.0),
        ("user", 2, -1.0),
        ("movie", 1, 0.5),
        ("movie", 2, -0.5),
    ]
    assert_same_rows(
        recommendations.rating_bias_model(spark, data_dir),
        [
            (entity_type, key, 2, offset / 1.01)
            for entity_type, key, offset in mean_offsets
        ],
    )
