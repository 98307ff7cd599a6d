"""Test the suffix array against a naive sort, and repeat removal against brute-force window counts."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.suffix_array import suffix_array
from tallymill.sources.tables import load_table
from tests.comparison import assert_same_rows
from tests.llm.brute_force import repeated_byte_masks, mask_to_spans


def expected_rows(rows, window_size):
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(text),
            mask_to_spans(mask),
            np.frombuffer(text, np.uint8)[~mask].tobytes(),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, repeated_byte_masks(texts, window_size)
        )
    ]


def assert_removal_matches_brute_force(table, rows, window_size, **options):
    result = remove_repeats(table(rows), window_size, **options).collect()
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), bytes(cleaned))
        for doc_id, n_bytes, spans, cleaned in result
    ]
    assert_same_rows(actual, expected_rows(rows, window_size))


@settings(max_examples=400, deadline=None)
@given(
    st.binary(max_size=60) | st.text("ab\0", max_size=60).map(str.encode),
    st.integers(1, 3),
)
def test_suffix_array_matches_naive_sort(pattern, n_repeats):
    text = pattern * n_repeats
    assert suffix_array(text) == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_repeat_removal_matches_brute_force_on_edge_cases(table, prose):
    passage = prose(120)
    boundary_bytes = prose(200).encode()[:400]
    split_text = prose(150)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "ab" * 1000 + "c"),
        (8, f"{prose(30)}{passage}€{prose(5)}{passage}"),
        (None, f"{passage}₭"),
        (9, f"{prose(28_000)}{passage}{prose(2000)}"),
        (10, f"[{boundary_bytes.hex()[:400]}]"),
        (10, f"({boundary_bytes.hex()[:400]})"),
        (11, f"[{boundary_bytes.hex()[401:]}]"),
        (12, f"({boundary_bytes.hex()[401:]})"),
        (13, split_text[:300]),
        (14, split_text[300:600]),
        (15, split_text),
        *[(16, prose(100))] * 2,
    ]
    assert_removal_matches_brute_force(table, rows, 400)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_anchors_are_split_without_missing_repeats(table, prose):
    boilerplate = prose(100)
    short_repeat = prose(100)[:340]
    rows = [
        (n, f"{prose(20)}{boilerplate}{prose(9)}{short_repeat}{prose(20)}")
        for n in range(120)
    ]
    assert_removal_matches_brute_force(
        table, [*rows, *rows[:3]], 400, max_anchor_bytes=400
    )


def test_empty_input_returns_no_rows(table):
    assert remove_repeats(table([])).collect() == []


def test_repeated_passages_query_matches_brute_force_on_sample_documents(
    spark, small_dir
):
    rows = load_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned),
            len(spans),
            sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, spans, cleaned in expected_rows(rows, 400)
    ]
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, *_ in expected)
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
