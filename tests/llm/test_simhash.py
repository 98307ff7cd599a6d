"""Test SimHash clustering against brute-force pairwise comparison of fingerprints."""

import random
from itertools import combinations

import pytest

from tallymill.llm import queries
from tallymill.llm.simhash import (
    drop_near_duplicates,
    find_group_representatives,
    group_near_duplicates,
)
from tallymill.sources.tables import load_table
from tests.comparison import assert_same_rows
from tests.llm.brute_force import connected_components, simhash

UINT64_MODULUS = 1 << 64


def expected_cluster_ids(fingerprints, max_distance=2):
    """Map each fingerprint to its cluster's smallest non-null ID, given (ID, fingerprint) rows."""
    distinct = {bits for _, bits in fingerprints}
    pairs = combinations(distinct, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((a ^ b) % UINT64_MODULUS).bit_count() <= max_distance
    ]
    return {
        bits: min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in cluster and doc_id is not None
            ),
            default=None,
        )
        for bits, cluster in connected_components(distinct, edges).items()
    }


@pytest.mark.parametrize("max_distance", [2, 3])
def test_clusters_match_brute_force_when_skewed_bucket_spans_many_blocks(
    spark, configure, max_distance
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(40)]
    fingerprints = []
    for doc_id in range(900):
        bits = centres[0] if doc_id % 2 else rng.choice(centres)
        for _ in range(rng.randrange(5)):
            bits ^= 1 << rng.randrange(64)
        fingerprints.append((doc_id, bits - UINT64_MODULUS // 2))
    fingerprints_df = spark.createDataFrame(fingerprints, "id long, fingerprint long")
    assert_same_rows(
        find_group_representatives(fingerprints_df, max_distance, block_rows=32),
        expected_cluster_ids(fingerprints, max_distance).items(),
    )


def test_clustering_and_deduplication_handle_edge_cases(table, prose):
    long_text = prose(60_000)
    rows = [
        (7, None),
        (3, ""),
        (5, " \t\r\n\x0b\x0c"),
        (10, "One"),
        (11, "one\n"),
        (12, "one TWO"),
        (13, "Ärger\xa0im  Haus"),
        (14, "ärger\xa0im Haus"),
        (15, "a b c d"),
        (21, long_text),
        (20, f"{long_text} more"),
        (None, "a row without an id"),
        (None, "one two"),
        *[(30, "the same row twice")] * 2,
        (30, "another text under the same id"),
    ]
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    cluster_ids = expected_cluster_ids(fingerprints)
    docs_df = table(rows)
    actual = [
        (doc_id, bits % UINT64_MODULUS, cluster_id)
        for doc_id, bits, cluster_id in group_near_duplicates(docs_df).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, bits, cluster_ids[bits]) for doc_id, bits in fingerprints]
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), zip([3, 10, 12, 13, 14, 15, 20, None, 30, 30])
    )


def test_empty_input_returns_no_rows(table):
    assert group_near_duplicates(table([])).collect() == []


def test_simhash_query_matches_brute_force_on_sample_documents(spark, typical_dir):
    rows = (
        load_table(spark, typical_dir, "documents").select("doc_id", "text").collect()
    )
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    cluster_ids = expected_cluster_ids(fingerprints)
    assert_same_rows(
        queries.simhash_groups(spark, typical_dir),
        [(doc_id, f"{bits:016x}", cluster_ids[bits]) for doc_id, bits in fingerprints],
    )
