"""Tests for licence scanning, against a brute-force reference and on reworded notices."""

import math
import random

import pytest

from tallymill.llm import queries
from tallymill.llm.license_templates import NOTICES, Template
from tallymill.llm.licenses import compute_idf, scan_licenses
from tallymill.sources.tables import load_table, table_path
from tests.comparison import assert_same_rows
from tests.llm.brute_force import find_license_names


def test_scan_tolerates_rewording_but_requires_key_phrases(table, prose):
    mit = NOTICES["mit"].replace("[", "").replace("]", "")
    reworded = mit.replace("any person", "each and every person").replace(
        "software", "program"
    )
    cases = [
        (f"{prose(50_000)} {mit.upper()}", ["mit"]),
        (f"# {reworded} {prose(5)}", ["mit"]),
        (mit.replace("free of charge", "for a fee"), []),
        (" ".join(sorted(mit.split())), []),
        ("// SPDX-License-Identifier: MPL-2.0", ["mpl"]),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            ["cc-by-nc", "proprietary"],
        ),
        ("der Hund mit der Lizenz, sent as cc by mail", []),
    ]
    result = (
        scan_licenses(table(enumerate(text for text, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.label for match in row.matches] for row in result] == [
        labels for _, labels in cases
    ]
    assert result[0].matches[0].start == 50_000
    assert 0.7 <= result[1].matches[0].score < result[0].matches[0].score == 1.0


def test_scan_accepts_custom_templates(table):
    templates = [Template("house", "use it use it", 0.5)]
    [row] = scan_licenses(table([(1, "Use it, use it, use it!")]), templates).collect()
    assert row.matches == [(0, 4, 0, "house", 0.5), (2, 6, 0, "house", 0.5)]


def test_idf_uses_document_frequency_over_all_documents(table):
    texts = table([(b"a a b",), (b"a",), (b"",)], "text binary")
    assert compute_idf(texts, frozenset([b"a", b"b", b"c"])) == pytest.approx(
        {b"a": 1 + math.log(4 / 3), b"b": 1 + math.log(2), b"c": 1 + math.log(4)}
    )


def test_scan_handles_empty_input(table):
    assert scan_licenses(table([])).collect() == []


def test_license_statements_on_sample_and_edge_case_documents(
    spark, table, small_dir, tmp_path
):
    rng = random.Random(0)
    words = [
        "MIT",
        "mİt",
        "apache",
        "General",
        "public",
        "License",
        "license",
        "licensed",
        "é",
    ]
    separators = [" ", " ", " ", "\n", "-", "_", "\x7f", "\xa0", ""]
    fuzz_texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(60))
        for _ in range(200)
    ]
    rows = load_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    rows += [
        *enumerate([None, "", "mit", "license", *fuzz_texts], 1000),
        *[(None, "mit license")] * 2,
    ]
    table(rows).write.parquet(table_path(str(tmp_path), "documents"))
    result = queries.license_statements(spark, str(tmp_path)).collect()

    expected = []
    for doc_id, text in rows:
        n_words, matches = find_license_names(text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, n_words, len(matches), *start_bounds, ",".join(labels))
        )
    assert_same_rows([row[:6] for row in result], expected)
    for row in result:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
