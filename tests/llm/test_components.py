"""Tests for the connected components, tiling and array helpers shared by several operators."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm.columns import exclusive_scan
from tallymill.llm.components import min_value_in_component
from tallymill.llm.tiles import partition_into_tiles, merge_trees
from tests.comparison import assert_same_rows
from tests.llm.brute_force import connected_components


def test_component_min_handles_long_path_star_and_degenerate_edges(spark):
    rng = random.Random(0)
    edges = [*pairwise(range(150)), *((1000, leaf) for leaf in range(700, 900))]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2200, 2300)) for _ in range(120)
    ]
    nodes = {endpoint for edge in edges for endpoint in edge}
    degenerate_edges = [(5000, 5000), (None, 3), (None, None), *edges[:5]]
    values = spark.range(6000).selectExpr("id AS node", "-id AS value")
    assert_same_rows(
        min_value_in_component(
            values, spark.createDataFrame(edges + degenerate_edges, "a long, b long")
        ),
        [
            (node, -max(component))
            for node, component in connected_components(nodes, edges).items()
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_tiles_cover_each_pair_once_and_have_bounded_size(spark):
    postings = spark.range(300).selectExpr(
        "if(id < 200, -1, id % 40) AS list", "id AS node"
    )
    tiles = defaultdict(list)
    for row in partition_into_tiles(postings, 20, []).collect():
        tiles[row.list, row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        frozenset((a.node, b.node))
        for rows in tiles.values()
        for a, b in combinations(rows, 2)
        if (a.is_left and b.is_right) or (a.is_right and b.is_left)
    )
    pairs = combinations(postings.collect(), 2)
    assert pair_counts == {
        frozenset((a.node, b.node)): 1 for a, b in pairs if a.list == b.list
    }
    assert max(map(len, tiles.values())) <= 70


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_merge_trees_uses_min_index_as_component_root(edges):
    roots = np.arange(30)
    for edge_batch in (edges[::2], edges[1::2]):
        merge_trees(roots, *np.array(edge_batch, int).reshape(-1, 2).T)
    assert roots.tolist() == [
        min(component) for component in connected_components(range(30), edges).values()
    ]


def test_running_sums_carry_over_between_blocks(spark):
    arrays = [(list(range(n)),) for n in (0, 1, 255, 256, 257, 512, 513, 1000)]
    df = spark.createDataFrame(arrays, "numbers array<int>")
    scan_col = exclusive_scan(F.col("numbers"), lambda acc, x: acc + x)
    for numbers, prefix_sums in df.select("numbers", scan_col).collect():
        assert prefix_sums == [0, *accumulate(numbers)][:-1]
