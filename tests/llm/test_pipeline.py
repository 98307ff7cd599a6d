"""Test each stage of the corpus pipeline on synthetic documents with known edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from tallymill.llm import queries
from tallymill.sources.tables import load_table, table_path
from tallymill.workspace import materialise

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, n_chars long, lang string"


@pytest.fixture
def data_folder(table, tmp_path):
    def write_inputs(docs, labels):
        table(docs, DOCUMENTS_SCHEMA).write.parquet(
            table_path(str(tmp_path), "documents")
        )
        table(labels, "doc_id long, toxic int").write.parquet(
            table_path(str(tmp_path), "labels")
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_transforms_corpus_and_preserves_clean_documents(
    spark, data_folder, prose
):
    # "zorg quux" is a placeholder for a toxic phrase.
    texts = {n: f"{prose(40)}{' zorg quux' * (n % 4 == 0)}" for n in range(200)}
    long_text = prose(4000)
    texts |= {
        200: texts[1].replace(" ", "\n"),
        201: long_text,
        202: f"{long_text} end",
        203: None,
        204: "",
    }
    texts |= {205: "write to someone@example.org today", 206: f"{prose(40)} zorg quux"}
    rows = [
        (n, text, ["a", "b", None][n % 3], len(text or "")) for n, text in texts.items()
    ]
    data_dir = data_folder([*rows, rows[2]], [(n, int(n % 4 == 0)) for n in range(200)])

    docs_df = load_table(spark, data_dir, "documents")
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    non_toxic, deduplicated, masked, mixed, chunks = stage_outputs

    assert {row.doc_id for row in non_toxic} == texts.keys() - {*range(0, 200, 4), 206}
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row.doc_id for row in non_toxic} - {200, 202, 204}
    )
    [changed_row] = set(masked) - set(deduplicated)
    assert (changed_row.text, changed_row.n_chars) == ("write to <EMAIL> today", 22)
    assert len(masked) == len(deduplicated)
    assert set(mixed) < set(masked) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(row.doc_id for row in chunks if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_input_returns_no_rows(spark, data_folder):
    assert corpus_pipeline.run(spark, data_folder([], [])).collect() == []


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.personal_data_spans, queries.url_verdicts]
)
def test_native_queries_run_without_python_on_executors(
    spark, small_dir, monkeypatch, query
):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    query(spark, small_dir).write.save(format="noop", mode="overwrite")
