"""Versioned Parquet tables with atomic commits.

Incremental jobs (a merge per delivery, a write per micro-batch) need two guarantees that a plain
overwrite lacks: readers must never see partial results, and retries after a crash must be
idempotent. Each commit therefore writes its own data folder, followed by a marker file that is
named after the version and points to that folder. Folders without a marker are ignored. Concurrency
is optimistic: if two writers start from the same version, the second fails and must be rerun.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.parallelism import MEBIBYTE
from tallymill.session import PARQUET_TIMESTAMP_CONFIG, default_settings
from tallymill.sources.folders import Folder

COMMIT_MARKER_DIR = "_commits"
VERSION_COLUMN = "_version"
MergeAggregate = Callable[[str], Column]


def newest(column: str) -> Column:
    """Return the upsert aggregate, which takes the value from each key's latest version."""
    return F.max_by(column, VERSION_COLUMN)


def keep_max_row(*columns: str) -> MergeAggregate:
    """Build an aggregate that keeps each key's maximum row, ordered by ``columns``, nulls first."""
    return lambda column: F.max(F.struct(*columns))[column]


def combine_in_version_order(
    columns: Sequence[str], combine: Callable[[Column, Column], Column]
) -> MergeAggregate:
    """Build an aggregate that reduces each key's rows, as structs of ``columns``, oldest first.

    Each merge must supply at most one row per key, so rows per key are bounded by the folder count.
    """
    versions = F.sort_array(
        F.collect_list(F.struct(VERSION_COLUMN, F.struct(*columns).alias("row")))
    )
    rows = versions["row"]
    return lambda column: F.aggregate(F.slice(rows, 2, F.size(rows)), rows[0], combine)[
        column
    ]


class _Part(NamedTuple):
    """A committed data folder covering versions ``first`` through ``last``."""

    first: int
    last: int
    name: str

    @classmethod
    def named(cls, name: str) -> _Part:
        first, last, _ = name.split("-")
        return cls(int(first), int(last), name)

    @property
    def marker(self) -> str:
        return f"{self.last:09d}"


def _get_active_parts(parts: Sequence[_Part]) -> list[_Part]:
    """Return the parts not superseded by a later commit. ``parts`` must be in commit order."""
    active_parts: list[_Part] = []
    for part in parts:
        active_parts = [
            *(earlier for earlier in active_parts if earlier.last < part.first),
            part,
        ]
    return active_parts


def _list_marker_names(marker_dir: Folder) -> list[str]:
    return [name for name in marker_dir.names() if name.isdigit()]


def list_obsolete_paths(spark: SparkSession, path: str) -> list[str]:
    """List the superseded markers and data folders of the table at ``path`` for cleanup."""
    marker_dir = Folder(spark, path) / COMMIT_MARKER_DIR
    parts = [
        _Part.named(marker_dir.read_marker(name))
        for name in _list_marker_names(marker_dir)
    ]
    obsolete = sorted(set(parts) - set(_get_active_parts(parts)))
    return [
        f"{path}/{subpath}"
        for part in obsolete
        for subpath in (f"{COMMIT_MARKER_DIR}/{part.marker}", part.name)
    ]


class SnapshotTable:
    """A table in which each version is a full snapshot.

    Folders written by this instance are retained for ``keep`` versions after being superseded, so
    that active readers have time to finish. Folders from previous runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keep: int = 60
    ) -> None:
        if keep < 1:
            raise ValueError(
                f"replaced folders must be kept for at least one version, not {keep}"
            )
        self._spark = spark
        self._folder = Folder(spark, path)
        self._markers = self._folder / COMMIT_MARKER_DIR
        self._schema = StructType.fromDDL(schema)
        self._keep = keep
        self._written: list[_Part] = []

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        return max(map(int, _list_marker_names(self._markers)), default=-1)

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        parts = self._parts()
        if not parts:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._content(parts)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``df`` as ``version``, which defaults to the next version.

        This is a no-op if the table is already at or past ``version``.
        """
        latest = self.version()
        version = latest + 1 if version is None else version
        if version > latest:
            self._commit(df, 0, version, after=latest)

    def _parts(self) -> list[_Part]:
        """Return the active parts without reading the markers of superseded ones."""
        parts: list[_Part] = []
        for name in reversed(_list_marker_names(self._markers)):
            if not parts or int(name) < parts[0].first:
                parts.insert(0, _Part.named(self._markers.read_marker(name)))
        return parts

    def _content(self, parts: Sequence[_Part]) -> DataFrame:
        return self._scan(parts[-1])

    def _scan(self, part: _Part) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            f"{self._folder.path}/{part.name}"
        )

    def _commit(
        self, df: DataFrame, first_version: int, last_version: int, after: int
    ) -> None:
        part = _Part.named(f"{first_version:09d}-{last_version:09d}-{uuid.uuid4().hex}")
        with default_settings(df.sparkSession, PARQUET_TIMESTAMP_CONFIG):
            df.write.parquet(f"{self._folder.path}/{part.name}")
        try:
            if self.version() != after:
                raise FileExistsError(
                    f"another writer has changed {self._folder.path} meanwhile"
                )
            self._markers.add_marker(part.marker, part.name)
        except FileExistsError:
            (self._folder / part.name).remove()
            raise
        self._written.append(part)
        older_parts = self._written[: -self._keep]
        for expired_part in sorted(
            set(older_parts) - set(_get_active_parts(older_parts))
        ):
            (self._markers / expired_part.marker).remove()
            (self._folder / expired_part.name).remove()
            self._written.remove(expired_part)


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key.

    ``fold`` returns the aggregate that merges a column's existing and incoming values: ``F.sum``
    for totals, ``newest`` for an upsert. A key is deleted when the boolean column ``removal_flag``
    aggregates to true.

    Each merge writes its changes to a new folder, and readers aggregate across folders. An existing
    folder triggers compaction only if it is under ``rewrite_below`` bytes or no larger than all
    later folders combined. This keeps folder count and write amplification low at any table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        fold: MergeAggregate,
        removal_flag: str | None = None,
        rewrite_below: int = 8 * MEBIBYTE,
        keep: int = 60,
    ) -> None:
        super().__init__(spark, path, schema, keep)
        self._keys = list(keys)
        self._fold = fold
        self._removal_flag = removal_flag
        self._rewrite_below = rewrite_below

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Merge ``changes`` into the table as ``version``, which defaults to the next version.

        Duplicate keys are allowed. This is a no-op if the table is already at or past ``version``.
        """
        parts = self._parts()
        latest = parts[-1].last if parts else -1
        version = latest + 1 if version is None else version
        if version <= latest:
            return
        typed_columns = [
            F.col(field.name).cast(field.dataType) for field in self._schema
        ]
        to_compact = self._due_for_rewrite(parts)
        updates_df = changes.select(
            *typed_columns, F.lit(version).alias(VERSION_COLUMN)
        )
        merged_df = self._folded([*self._versioned(to_compact), updates_df])
        if to_compact == parts:
            self._commit(self._without_removed(merged_df), 0, version, after=latest)
        else:
            self._commit(
                merged_df,
                to_compact[0].first if to_compact else version,
                version,
                latest,
            )

    def read_some(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read rows matching ``key_filter``, applying it at each scan so only matches shuffle."""
        scans = [key_filter(scan) for scan in self._versioned(self._parts())]
        return self._without_removed(self._folded(scans)) if scans else self.read()

    def _content(self, parts: Sequence[_Part]) -> DataFrame:
        if len(parts) == 1:
            return super()._content(parts)
        return self._without_removed(self._folded(self._versioned(parts)))

    def _due_for_rewrite(self, parts: list[_Part]) -> list[_Part]:
        sizes = [(self._folder / part.name).size() for part in parts]
        for index, size in enumerate(sizes):
            if size < self._rewrite_below or size <= sum(sizes[index + 1 :]):
                return parts[index:]
        return []

    def _versioned(self, parts: Sequence[_Part]) -> list[DataFrame]:
        return [
            self._scan(part).withColumn(VERSION_COLUMN, F.lit(part.last))
            for part in parts
        ]

    def _folded(self, versioned_dfs: Sequence[DataFrame]) -> DataFrame:
        aggregates = [
            self._fold(field.name).cast(field.dataType).alias(field.name)
            for field in self._schema
            if field.name not in self._keys
        ]
        return (
            reduce(DataFrame.union, versioned_dfs).groupBy(*self._keys).agg(*aggregates)
        )

    def _without_removed(self, df: DataFrame) -> DataFrame:
        return (
            df if self._removal_flag is None else df.filter(~F.col(self._removal_flag))
        )
