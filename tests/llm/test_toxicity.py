"""Test the toxicity classifier on held-out texts, and the convergence of its logistic regression."""

import os
import zlib

import numpy as np
import pytest

from tallymill.llm import queries, toxicity
from tallymill.llm.logistic import fit_logistic
from tallymill.llm.toxicity import fit_toxicity
from tallymill.models.optimise import sigmoid
from tallymill.sources.tables import load_table

LABELS_SCHEMA = "doc_id long, toxic int"


def test_logistic_regression_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.random((200, 12)) < 0.3
    scales = rng.normal(size=12) * 3
    counts = rng.integers(1, 5, 200)
    positives = rng.binomial(counts, sigmoid(features @ scales / 2))
    feature_indices = [np.flatnonzero(row) for row in features]
    weights, intercept = fit_logistic(
        feature_indices, counts, positives, scales, penalty=2.0
    )
    residuals = counts * sigmoid(features @ weights + intercept) - positives
    assert scales * (residuals @ features) + 2.0 * weights / scales == pytest.approx(
        0, abs=0.05
    )


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(table, prose):
    # "zorg" and "quux" are placeholders for toxic words.
    rows = [
        (n, f"{prose(20)} {'zorg quux' * (n % 5 == 0)} {prose(20)}") for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    rows += [(300, None), (None, "zorg"), rows[0], (1, "another text")]
    labels += [(300, 0), (None, 1), (2, None), (3, 7), labels[0], (999, 1)]
    model = fit_toxicity(table(rows), table(labels, LABELS_SCHEMA), max_examples=250)

    unseen_texts = [
        None,
        "",
        "x",
        prose(30),
        f"{prose(9)} ZORG!! Quux.",
        "x " * 200_000 + "zorg quux",
    ]
    docs_df = table(enumerate(unseen_texts))
    scores = [
        score for _, score in sorted(docs_df.select("doc_id", model.score()).collect())
    ]
    assert [score >= 0.5 for score in scores] == [False] * 4 + [True] * 2
    assert 0 < scores[0] == scores[1]
    non_toxic_df = model.drop_toxic(docs_df)
    assert (non_toxic_df.columns, non_toxic_df.count()) == (docs_df.columns, 4)


def test_term_frequency_separates_toxic_from_clean_texts(table, prose):
    term_counts = [3, 1, 0, 0, 0] * 60
    rows = [
        (n, " zorg ".join(prose(12) for _ in range(count + 1)))
        for n, count in enumerate(term_counts)
    ]
    labels = [(n, int(count == 3)) for n, count in enumerate(term_counts[:250])]
    non_toxic_df = fit_toxicity(table(rows), table(labels, LABELS_SCHEMA)).drop_toxic(
        table(rows[250:])
    )
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        n for n in range(250, 300) if n % 5
    ]


def test_toxic_near_duplicates_do_not_dominate_feature_selection(table, prose):
    rows = [
        (n, f"{prose(20)} {'zorg quux' * (n % 5 == 0)} {prose(20)}") for n in range(400)
    ]
    spam = prose(300)
    near_duplicates = [(n, f"{spam} {n}") for n in range(1000, 1150)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    model = fit_toxicity(
        table(rows + near_duplicates), table(labels, LABELS_SCHEMA), max_features=200
    )
    non_toxic_df = model.drop_toxic(table(rows[300:]))
    assert sorted(row.doc_id for row in non_toxic_df.collect()) == [
        n for n in range(300, 400) if n % 5
    ]


def test_chunking_does_not_change_ngram_counts(monkeypatch, prose):
    text = prose(200).encode()
    unchunked_counts = toxicity._count_buckets(text)
    monkeypatch.setattr(toxicity, "CHARACTERS_AT_ONCE", 50)
    assert np.array_equal(toxicity._count_buckets(text), unchunked_counts)


def test_empty_training_texts_flag_no_documents(table):
    docs_df = table([(1, None), (2, ""), (3, ""), (4, None)])
    labels_df = table([(1, 1), (2, 0), (3, 0), (4, 0)], LABELS_SCHEMA)
    assert fit_toxicity(docs_df, labels_df).drop_toxic(docs_df).count() == 4


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)], [(1, 0), (2, 0), (3, 0), (4, 1)]]
)
def test_uninformative_training_data_flags_no_documents(table, labels):
    docs_df = table([(n, "the same text") for n in range(1, 5)])
    assert (
        fit_toxicity(docs_df, table(labels, LABELS_SCHEMA)).drop_toxic(docs_df).count()
        == 4
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).toPandas()
    assert len(scores) == load_table(spark, data_dir, "documents").count()
    assert (
        scores.held_out == [zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id]
    ).all()
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    labelled_holdout = scores[scores.held_out].merge(
        load_table(spark, data_dir, "labels").toPandas()
    )
    positive_rate_by_label = labelled_holdout.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] < 0.01 and positive_rate_by_label[1] > 0.85
