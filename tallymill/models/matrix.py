"""Rating matrix with cached layouts that are reused across ALS iterations."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from threading import RLock
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.models.kernels import BUNDLES_SCHEMA, bundle_users
from tallymill.operators.joins import HotKeys, join_lookups
from tallymill.operators.ratings import USER_MOVIE_KEYS, filter_valid_ratings
from tallymill.parallelism import MEBIBYTE
from tallymill.session import ARROW_BATCH_CONFIG, default_settings
from tallymill.workspace import truncate_lineage, materialise

Layout = TypeVar("Layout")

# Per-task memory budget for data covering all movies.
MOVIE_MEMORY = 256 * MEBIBYTE
# Memory budget for one block's factor vectors, assuming a distinct vector for every pair.
BLOCK_MEMORY = 128 * MEBIBYTE
PAIRS_PER_PIECE = 20_000
MIN_RATINGS_PER_TASK = 50_000
MOST_RATINGS_PER_TASK = 10_000_000


@dataclass(frozen=True)
class RatingBlocks:
    """Rating histories split into bounded chunks (``pieces``) and partitioned by ``block``.

    ``routes`` maps each partner to the blocks that need its factor vector. ``is_whole`` marks a
    chunk that contains its entity's entire history.
    """

    pieces: DataFrame
    routes: DataFrame
    n_blocks: int

    def with_vectors(
        self,
        partner_factors: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's chunks with the partner factors they reference and apply ``func``.

        The chunks are not reshuffled, and each vector is sent once per block, not once per pair.
        """
        routed_factors = (
            self.routes.join(partner_factors, "entity_id")
            .select("entity_id", "factors", F.explode("blocks").alias("destination"))
            .repartitionById(self.n_blocks, "destination")
        )
        cogrouped = self.pieces.groupBy("block").cogroup(
            routed_factors.groupBy("destination")
        )
        return cogrouped.applyInArrow(func, schema)


class RatingMatrix:
    """Valid ratings, with duplicate (user, movie) pairs aggregated into one weighted row.

    Least squares gives the same fit on ``n`` ratings of a pair as on their mean with weight ``n``.
    After aggregation, no user has more rows than there are movies. If the movie data is small
    enough to broadcast, the pairs can therefore be partitioned by user without skew. Otherwise
    each side is partitioned into blocks of bounded size, with hot keys split into chunks.

    Use as a context manager: layouts are cached on first use and unpersisted on exit. They keep
    their short lineage, so Spark can recompute partitions after an executor is lost.
    """

    def __init__(self, ratings: DataFrame, movie_memory: int = MOVIE_MEMORY) -> None:
        self.spark = ratings.sparkSession
        self._rows = filter_valid_ratings(ratings).select(
            *(F.col(key).cast("bigint") for key in USER_MOVIE_KEYS),
            F.col("rating").cast("double"),
        )
        self._movie_memory = movie_memory
        self._layouts: dict[str, Any] = {}
        self._broadcasts: list[Broadcast] = []
        self._lock = RLock()

        rating = F.col("rating")
        aggs = {
            "n": F.count("*"),
            "total": F.sum(rating),
            "squares": F.sum(rating * rating),
        }
        per_movie = truncate_lineage(
            self._rows.groupBy("movie_id").agg(
                *(aggs[name].alias(name) for name in aggs)
            )
        )
        totals = per_movie.agg(F.count("*"), *map(F.sum, aggs)).fillna(0).first()
        self.movie_ids = per_movie.select("movie_id")
        self.n_movies, self.n_ratings, self.rating_sum, self.square_sum = totals

    def __enter__(self) -> RatingMatrix:
        return self

    def __exit__(self, *_: object) -> None:
        for layout in self._layouts.values():
            if isinstance(layout, DataFrame):
                layout.unpersist()
        for broadcast_var in self._broadcasts:
            broadcast_var.unpersist()

    @property
    def parallelism(self) -> int:
        """The configured parallelism, which the cluster may not have scaled up to yet."""
        n_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return max(n_partitions, self.spark.sparkContext.defaultParallelism)

    @property
    def n_tasks(self) -> int:
        """The task count needed to bound the ratings per task, rounded up to a multiple of the
        core count unless there are too few ratings to keep that many tasks busy.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        min_tasks = math.ceil(self.n_ratings / MOST_RATINGS_PER_TASK)
        max_tasks = self.n_ratings // MIN_RATINGS_PER_TASK
        return max(
            1, min_tasks, min(max_tasks, math.ceil(min_tasks / n_cores) * n_cores)
        )

    def movies_fit(self, bytes_per_movie: int) -> bool:
        """Return whether per-movie data fits the memory budget. Check this before broadcasting."""
        return self.n_movies * bytes_per_movie <= self._movie_memory

    def broadcast(self, value: Any) -> Broadcast:
        """Broadcast movie data and register it to be unpersisted when the context exits."""
        self._broadcasts.append(
            broadcast_var := self.spark.sparkContext.broadcast(value)
        )
        return broadcast_var

    def pairs(self) -> DataFrame:
        """Return the row count ``n`` and mean ``rating`` per ``user_id`` and ``movie_id``."""
        return self._cached("pairs", self._pairs)

    def pairs_by_user(self) -> DataFrame:
        """Return ``pairs`` partitioned and sorted by user. Requires ``movies_fit`` to be true."""
        return self._cached(
            "pairs_by_user",
            lambda: self._pairs_by_user().sortWithinPartitions("user_id"),
        )

    def bundles(self) -> DataFrame:
        """Return ``pairs`` packed for the kernels, with many complete user histories per row.

        Requires ``movies_fit`` to be true, which bounds each history: at most one pair per movie.
        """
        return self._once("bundles", self._bundles)

    def blocks(self, key: str, bytes_per_vector: int) -> RatingBlocks:
        """Return user or movie rating histories in blocks. Scales to any number of either."""
        n_blocks = max(
            self.n_tasks, math.ceil(self.n_ratings * bytes_per_vector / BLOCK_MEMORY)
        )
        cache_key = f"{n_blocks} blocks by {key}"
        chunks = self._cached(cache_key, lambda: self._pieces(key, n_blocks))
        block_partners = chunks.select(
            "block", F.explode("partner_id").alias("entity_id")
        )
        routes = self._cached(
            f"routes to {cache_key}",
            lambda: block_partners.groupBy("entity_id").agg(
                F.collect_set("block").alias("blocks")
            ),
        )
        return RatingBlocks(chunks, routes, n_blocks)

    def hot_keys(self, key: str) -> HotKeys:
        """Return the users or movies that have too many ``pairs`` for one task."""
        return self._once(f"hot {key}", lambda: HotKeys.find(self.pairs(), key))

    def _pairs(self) -> DataFrame:
        return _aggregate_by_pair(self._rows)

    def _pairs_by_user(self) -> DataFrame:
        return self._pairs().repartition(self.n_tasks, "user_id")

    def _bundles(self) -> DataFrame:
        """Build and cache the user bundles. Only hot users need pre-aggregating before the
        repartition by user, so all other ratings are shuffled just once.
        """
        weighted = self._rows.withColumn("n", F.lit(1).cast("bigint"))
        if self.n_tasks > 1:
            counts = self._rows.groupBy("user_id").count()
            hot_ids = counts.filter(F.col("count") > PAIRS_PER_PIECE).select("user_id")
            hot_lookup = {"user_id": materialise(hot_ids, "hot-keys")}
            hot_pairs = _aggregate_by_pair(
                join_lookups(self._rows, hot_lookup, "left_semi")
            )
            weighted = join_lookups(weighted, hot_lookup, "left_anti").unionByName(
                hot_pairs
            )
        by_user = weighted.repartition(self.n_tasks, "user_id").sortWithinPartitions(
            "user_id"
        )
        with default_settings(self.spark, ARROW_BATCH_CONFIG):
            return _materialize_cache(by_user.mapInArrow(bundle_users, BUNDLES_SCHEMA))

    def _pieces(self, key: str, n_blocks: int) -> DataFrame:
        pairs = _to_entity_partner_pairs(self.pairs(), key)
        n_chunks = F.ceil(F.count("*") / PAIRS_PER_PIECE).alias("n_pieces")
        hot_keys = materialise(
            pairs.groupBy("entity_id").agg(n_chunks).filter("n_pieces > 1"), "hot-keys"
        )
        chunk_id = F.zeroifnull(F.pmod(F.xxhash64("partner_id"), "n_pieces"))
        partitioned = (
            join_lookups(pairs, {"entity_id": hot_keys}, "left")
            .withColumns({"piece": chunk_id, "is_whole": F.isnull("n_pieces")})
            .withColumn(
                "block", F.pmod(F.xxhash64("entity_id", "piece"), n_blocks).cast("int")
            )
            .repartitionById(n_blocks, "block")
        )
        return _collect_rating_histories(
            partitioned, "block", "piece", "is_whole"
        ).sortWithinPartitions("block")

    def _cached(self, cache_key: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self._once(cache_key, lambda: _materialize_cache(build()))

    def _once(self, cache_key: str, build: Callable[[], Layout]) -> Layout:
        with self._lock:
            if cache_key not in self._layouts:
                self._layouts[cache_key] = build()
            return self._layouts[cache_key]


def _materialize_cache(df: DataFrame) -> DataFrame:
    df.persist(StorageLevel.MEMORY_AND_DISK_DESER).count()
    return df


def _aggregate_by_pair(df: DataFrame) -> DataFrame:
    return df.groupBy(*USER_MOVIE_KEYS).agg(
        F.count("*").alias("n"), F.avg("rating").alias("rating")
    )


def _to_entity_partner_pairs(pairs: DataFrame, key: str) -> DataFrame:
    renames = {
        name: "entity_id" if name == key else "partner_id" for name in USER_MOVIE_KEYS
    }
    return pairs.withColumnsRenamed(renames)


def _collect_rating_histories(pairs: DataFrame, *keys: str) -> DataFrame:
    history = F.collect_list(F.struct("partner_id", "n", "rating")).alias("history")
    histories = pairs.groupBy(*keys, "entity_id").agg(history)
    return histories.select(
        *keys, "entity_id", "history.partner_id", "history.n", "history.rating"
    )
