"""Exact top-k search by inner product on a pivot-distance index (Jagadish and others, 2005).

Every vector is keyed by its nearest pivot and its distance to it, and the index is stored in the
order of that key, so a pivot's cell is a row of annuli. A query starts in the annulus at its own
distance from the pivot and expands outwards and inwards. By the triangle inequality, a vector in an
annulus is at least ``gap`` away from the query, so its score is at most
``(|query|² + |vector|² - gap²) / 2``. Expansion stops where that is below the k-th best so far.

The index is never shuffled for a search: queries are broadcast in blocks of bounded size. They
search their own cells first, and the scores found there bound the search of all other cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.vectors import (
    as_matrix,
    get_count_and_width,
    finite_or_null,
    sample_vectors,
)
from tallymill.operators.ranking import top_k_per_group
from tallymill.workspace import materialise

SAMPLE_PER_PIVOT = 16
CLUSTERING_STEPS = 8
ANNULUS_ROWS = 128
ROWS_PER_BATCH = 1024
# Bounds are widened by this share of their terms, which is far more than rounding can take.
BOUND_TOLERANCE = 1e-6
HITS_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class PivotIndex:
    """The ``pivots``, and stored ``rows`` of ``id`` and ``vector`` by ``pivot`` and ``distance``.

    Ids are integers. Rows with a null id, and vectors that are null or hold a null or non-finite
    component, take no part, neither in the index nor as queries. Of rows that share an id, the
    greatest vector counts, once. A shorter vector counts as filled with zeros.
    """

    pivots: np.ndarray
    rows: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        max_pivots: int = 2048,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> PivotIndex:
        """Index every row. The pivots are cluster centres of a sample of 16 rows per pivot."""
        vectors = materialise(
            _select_valid_vectors(embeddings, id_column, vector_column)
        )
        n_rows, width = get_count_and_width(vectors)
        n_pivots = min(math.ceil(math.sqrt(n_rows) / 4), max_pivots)
        pivots = _fit_centroids(
            sample_vectors(vectors, SAMPLE_PER_PIVOT * n_pivots, width), n_pivots
        )

        @F.arrow_udf("pivot long, distance double")
        def key(column: pa.Array) -> pa.Array:
            matrix = as_matrix(column, width)
            nearest = _find_nearest_pivot(matrix, pivots)
            distances = np.linalg.norm(matrix - pivots[nearest], axis=1)
            return pa.StructArray.from_arrays(
                [nearest, distances], ["pivot", "distance"]
            )

        keyed = materialise(
            vectors.withColumn("key", key("vector")).select("id", "vector", "key.*")
        )
        # With the id in the sort key, even a crowd of equal vectors is divided among tasks.
        return cls(pivots, materialise(keyed.orderBy("pivot", "distance", "id")))

    def search(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int = 16_384,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best rows.

        A row with the query's own id is no candidate, and ties go to the smaller id. Scores are
        doubles, which for integer components are exact up to 2**53. About ``block_rows`` queries
        are broadcast at a time. Fewer than ``k`` candidates are all returned; none give no rows.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        queries = materialise(_select_valid_vectors(queries, id_column, vector_column))
        n_blocks = max(1, math.ceil(queries.count() / block_rows))
        # Components beyond the width of the index would be multiplied by zero.
        queries = queries.withColumn(
            "vector", F.slice("vector", 1, self.pivots.shape[1])
        )
        block_of = F.pmod(F.xxhash64("id"), F.lit(n_blocks))
        found = [
            self._search_block(queries.filter(block_of == n), k)
            for n in range(n_blocks)
        ]
        return reduce(DataFrame.union, found).select(
            "query_id", F.col("place").alias("rank"), "vec_id", "score"
        )

    def _search_block(self, queries: DataFrame, k: int) -> DataFrame:
        def best(hits: DataFrame) -> DataFrame:
            return materialise(
                top_k_per_group(
                    hits, ["query_id"], [F.desc("score"), F.col("vec_id")], k
                )
            )

        no_floor = F.lit(-math.inf)
        with self._scanned(
            queries.withColumn("floor", no_floor), k, at_home=True
        ) as hits:
            near = best(hits)
        floors = near.filter(F.col("place") == k).select(
            F.col("query_id").alias("id"), "score"
        )
        bounded = queries.join(floors, "id", "left").withColumn(
            "floor", F.nvl("score", no_floor)
        )
        with self._scanned(bounded, k, at_home=False) as hits:
            return best(hits.union(near.drop("place")))

    @contextmanager
    def _scanned(
        self, queries: DataFrame, k: int, at_home: bool
    ) -> Iterator[DataFrame]:
        """Each task's best rows per query, in the query's own cell or in all the others."""
        block = queries.select("id", "vector", "floor").toArrow()
        matrix = as_matrix(block["vector"].combine_chunks(), self.pivots.shape[1])
        given = block["id"].to_numpy(), matrix, block["floor"].to_numpy()
        context = queries.sparkSession.sparkContext
        shared = context.broadcast(
            (given, _find_nearest_pivot(matrix, self.pivots), self.pivots)
        )

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block, homes, pivots = shared.value
            search = BlockSearch(*block, k)
            for batch in batches:
                cells, starts = np.unique(batch["pivot"].to_numpy(), return_index=True)
                for cell, (low, high) in zip(cells, pairwise([*starts, len(batch)])):
                    askers = np.flatnonzero((homes == cell) == at_home)
                    search.expand(askers, pivots[cell], batch[low:high])
            yield search.hits()

        try:
            yield self.rows.sortWithinPartitions("pivot", "distance").mapInArrow(
                scan, HITS_SCHEMA
            )
        finally:
            shared.destroy()


class BlockSearch:
    """One task's best rows for a block of queries. Scores below a query's floor are of no use."""

    def __init__(
        self, ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int
    ) -> None:
        self._ids = ids
        self._queries = queries
        self._floors = floors.copy()
        self._k = k
        self._squares = (queries**2).sum(axis=1)
        self._scores = np.full((len(ids), k), -np.inf)
        self._found = np.zeros((len(ids), k), np.int64)
        self.n_scored = 0

    def expand(
        self, askers: np.ndarray, pivot: np.ndarray, rows: pa.RecordBatch
    ) -> None:
        """Let the queries ``askers`` search rows of one cell, which are sorted by ``distance``."""
        ids = rows["id"].to_numpy()
        radii = rows["distance"].to_numpy()
        vectors = as_matrix(rows["vector"], len(pivot))
        annuli = [
            slice(start, start + ANNULUS_ROWS)
            for start in range(0, len(ids), ANNULUS_ROWS)
        ]
        own = np.linalg.norm(self._queries[askers] - pivot, axis=1)
        first = np.searchsorted(radii, own) // ANNULUS_ROWS
        squares = self._squares[askers] + (vectors**2).sum(axis=1).max()
        squares += BOUND_TOLERANCE * (squares + (own + radii[-1]) ** 2)

        outwards = list(enumerate(annuli))
        for steps, is_outwards in ((outwards, True), (outwards[::-1], False)):
            for number, annulus in steps:
                gap = np.maximum(
                    radii[annulus][0] - own, own - radii[annulus][-1]
                ).clip(min=0)
                is_out = (squares - gap**2) / 2 < self._floors[askers]
                active = askers[~is_out & ((number >= first) == is_outwards)]
                if len(active):
                    self._score(active, ids[annulus], vectors[annulus])

    def hits(self) -> pa.RecordBatch:
        query, place = np.nonzero(self._scores > -np.inf)
        columns = [
            self._ids[query],
            self._found[query, place],
            self._scores[query, place],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _score(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self._queries[active] @ vectors.T
        self.n_scored += scores.size
        improves = scores.max(axis=1) >= self._floors[active]
        active = active[improves]
        scores = scores[improves]
        scores[
            (self._ids[active, None] == ids) | (scores < self._floors[active, None])
        ] = -np.inf
        scores = np.hstack([self._scores[active], scores])
        found = np.hstack([self._found[active], np.tile(ids, (len(active), 1))])
        best = np.lexsort((found, -scores))[:, : self._k]
        self._scores[active] = np.take_along_axis(scores, best, axis=1)
        self._found[active] = np.take_along_axis(found, best, axis=1)
        self._floors[active] = np.maximum(
            self._floors[active], self._scores[active, -1]
        )


def _select_valid_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        finite_or_null(vector_column).alias("vector"),
    )
    return rows.dropna().groupBy("id").agg(F.max("vector").alias("vector"))


def _fit_centroids(sample: np.ndarray, n: int) -> np.ndarray:
    """A few steps of k-means. Tighter cells give better bounds; the results do not depend on it."""
    centres = sample[:n].copy() if n else np.zeros((1, sample.shape[1]))
    for _ in range(CLUSTERING_STEPS):
        nearest = _find_nearest_pivot(sample, centres)
        for centre in np.unique(nearest):
            centres[centre] = sample[nearest == centre].mean(axis=0)
    return centres


def _find_nearest_pivot(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(matrix), np.int64)
    half_squares = (pivots**2).sum(axis=1) / 2
    for start in range(0, len(matrix), ROWS_PER_BATCH):
        part = slice(start, start + ROWS_PER_BATCH)
        nearest[part] = (half_squares - matrix[part] @ pivots.T).argmin(axis=1)
    return nearest
