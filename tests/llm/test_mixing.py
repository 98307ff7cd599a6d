"""Tests for mix targets against iterative redistribution, and for dependent rounding guarantees."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tallymill.sources.tables import load_table
from tests.comparison import assert_same_rows
from tests.llm.brute_force import WORD


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if size_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(
                size_per_weight * weights.pop(source), 3.0 * sizes[source]
            )
    return targets


def assert_meets_targets(plan, rows):
    doc_sizes = [
        (doc_id, len(WORD.findall(text or "")), source) for doc_id, text, source in rows
    ]
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = compute_redistributed_targets(source_sizes)
    assert_same_rows(
        [row[:4] for row in plan],
        [
            (doc_id, size, source_sizes[source], targets[source])
            for doc_id, size, source in doc_sizes
        ],
    )
    for row in plan:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        tolerance = max(
            n * size
            for (_, size, doc_source), n in Counter(doc_sizes).items()
            if doc_source == source
        )
        assert abs(sampled_sizes[source] - target) <= tolerance


def test_mix_handles_edge_case_rows_and_capped_sources(table, prose):
    rows = [(n, prose(5 + n % 40), "big") for n in range(300)]
    rows += [
        (300 + n, prose(20), source)
        for n, source in enumerate([None, "", "Zulu", "é"] * 6)
    ]
    rows += [(400, None, "wordless"), (401, " \n", "big"), (None, prose(9), "big")]
    rows += [rows[0], (1, prose(7), "😀"), (402, prose(3000), "\uffff")]
    docs = table(rows)
    plan = queries.plan_standard_mix(docs)
    plan_rows = plan.collect()
    assert_meets_targets(plan_rows, rows)

    mixed = apply_mix(docs, plan)
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("doc_id", "source"),
        [(row.doc_id, row.source) for row in plan_rows for _ in range(row.copies)],
    )


def test_deep_tree_preserves_probabilities_and_totals_regardless_of_partitioning(spark):
    text = F.repeat(F.lit("word "), F.expr("if(id % 2 = 0, 2, 40)")).alias("text")
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), text, F.lit("a").alias("source")
    )
    weights = assign_cyclic_weights(docs, [1])
    plan, repartitioned_plan = (
        plan_mix(df, weights, 0.3, fan_in=20) for df in (docs, docs.repartition(3))
    )
    assert_same_rows(plan, repartitioned_plan)
    assert abs(plan.agg(F.sum("taken")).first()[0] - 0.3 * 126_000) < 40
    for _, sampling_rate in plan.groupBy("size").agg(F.avg("copies")).collect():
        assert sampling_rate == pytest.approx(0.3, abs=0.03)


def test_source_without_weight_is_not_sampled(spark, table):
    docs = table(
        [(1, "a b", "wanted"), (2, "c d", "unlisted"), (3, "e f", "unweighted")]
    )
    weights = spark.createDataFrame(
        [("wanted", 1.0), ("unweighted", None)], ["source", "weight"]
    )
    assert_same_rows(
        plan_mix(docs, weights).select("doc_id", "copies"), [(1, 3), (2, 0), (3, 0)]
    )


def test_source_mix_on_sample_documents(spark, typical_dir):
    rows = (
        load_table(spark, typical_dir, "documents")
        .select("doc_id", "text", "source")
        .collect()
    )
    assert_meets_targets(queries.source_mix(spark, typical_dir).collect(), rows)
