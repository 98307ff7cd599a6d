"""Tests that results are unchanged when Spark recomputes lost shuffle files."""

import pytest

from tallymill.llm import queries
from tallymill.llm.mixing import apply_mix
from tallymill.sources.tables import load_table
from tests.comparison import assert_same_rows
from tests.test_lost_executors import (
    drop_half_of_shuffle_outputs,
    get_map_output_tracker,
    get_shuffle_ids,
)


def mixed_documents(spark, data_dir):
    docs = load_table(spark, data_dir, "documents")
    return apply_mix(docs, queries.plan_standard_mix(docs))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("query", [mixed_documents, queries.repeated_passages])
def test_results_unchanged_after_shuffle_recomputation(spark, small_dir, query):
    result = query(spark, small_dir)
    existing_shuffle_ids = get_shuffle_ids(spark)
    expected = result.collect()
    epoch = get_map_output_tracker(spark).getEpoch()
    drop_half_of_shuffle_outputs(spark, get_shuffle_ids(spark) - existing_shuffle_ids)
    assert get_map_output_tracker(spark).getEpoch() > epoch
    assert_same_rows(result, expected)
