"""Tests for versioned tables and the workspace."""

import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallymill.parallelism import map_concurrently
from tallymill.sources.folders import Folder
from tallymill.sources.stored import (
    KeyedTable,
    SnapshotTable,
    newest,
    list_obsolete_paths,
)
from tallymill.workspace import (
    truncate_lineage,
    new_workspace_path,
    get_workspace_root,
    materialise,
    temporary_folders,
)
from tests.comparison import assert_same_rows
from tests.crashes import crash_before_commit

SCHEMA = "key string, n bigint"


def make_single_partition_df(spark, *rows, schema=SCHEMA):
    return spark.createDataFrame(rows, schema).coalesce(1)


def get_version_ranges(path):
    """Return the (first, last) version range of each data folder, in write order."""
    ranges = [tuple(map(int, folder.name.split("-")[:2])) for folder in path.glob("0*")]
    return sorted(ranges, key=lambda version_range: version_range[1])


def test_readers_see_only_committed_versions(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), SCHEMA)
    assert (table.version(), table.read().collect()) == (-1, [])
    table.replace(make_single_partition_df(spark, ("a", 1)))
    with crash_before_commit():
        table.replace(make_single_partition_df(spark, ("lost", 2)))
    snapshot_df = table.read()
    assert_same_rows(snapshot_df, [("a", 1)])
    table.replace(make_single_partition_df(spark, ("b", 3)))
    assert_same_rows(table.read(), [("b", 3)])
    assert_same_rows(snapshot_df, [("a", 1)])


def test_merge_is_idempotent_per_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], F.sum)
    for version in (1, 2, 2, 1):
        table.merge(
            make_single_partition_df(spark, ("a", 1), ("a", 1), (None, 5)), version
        )
    assert_same_rows(table.read(), [("a", 4), (None, 10)])


def test_large_table_writes_small_merges_as_deltas(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], F.sum, rewrite_below=5000)
    key = F.nullif(F.col("id"), F.lit(0)).cast("string").alias("key")
    table.merge(spark.range(5000).select(key, F.col("id").alias("n")))
    for step in range(1, 4):
        table.merge(make_single_partition_df(spark, ("7", -7), (None, -1), ("new", -1)))
        expected = [("7", 7 - 7 * step), (None, -step), ("new", -step)]
        assert_same_rows(table.read().filter("n <= 0"), expected)
        assert table.read().count() == 5001
    assert get_version_ranges(tmp_path) == [(0, 0), (1, 1), (1, 2), (1, 3)]


def test_compaction_bounds_file_count_and_write_amplification(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], F.sum, rewrite_below=0, keep=1
    )
    n_merges, versions_written = 16, 0
    for step in range(n_merges):
        ids = spark.range(1000 * step, 1000 * (step + 1), numPartitions=1)
        table.merge(
            ids.selectExpr("if(id % 1000 = 0, 'shared', id::STRING) AS key", "1 AS n")
        )
        first, last = get_version_ranges(tmp_path)[-1]
        versions_written += last - first + 1
        assert len(table.read().inputFiles()) <= math.log2(n_merges) + 2
    assert versions_written <= n_merges * math.log2(n_merges)
    assert_same_rows(
        table.read().groupBy("n").count(), [(1, 999 * n_merges), (n_merges, 1)]
    )


@pytest.mark.parametrize(("rewrite_below", "last_span"), [(0, (2, 2)), (5000, (1, 2))])
def test_tombstone_hides_key_until_reinserted(
    spark, tmp_path, rewrite_below, last_span
):
    schema = "key bigint, n bigint, gone boolean"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], newest, "gone", rewrite_below
    )
    table.merge(spark.range(5000).selectExpr("id AS key", "id AS n", "false AS gone"))
    table.merge(
        make_single_partition_df(
            spark, (0, None, True), (1, None, True), (-1, None, True), schema=schema
        )
    )
    table.merge(make_single_partition_df(spark, (1, None, False), schema=schema))
    assert get_version_ranges(tmp_path) == [(0, 0), (1, 1), last_span]
    assert_same_rows(table.read().filter("key < 3"), [(1, None, False), (2, 2, False)])


def test_retention_only_deletes_old_versions_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    later_run = SnapshotTable(spark, str(tmp_path), "id bigint", keep=1)
    for _ in range(4):
        later_run.replace(spark.range(1))
    assert get_version_ranges(tmp_path) == [(0, 0), (0, 3), (0, 4)]
    obsolete_paths = [
        *tmp_path.glob("0*-00000000[03]-*"),
        *tmp_path.glob("_commits/00000000[03]"),
    ]
    assert len(obsolete_paths) == 4
    assert set(list_obsolete_paths(spark, str(tmp_path))) == set(
        map(str, obsolete_paths)
    )


@pytest.mark.parametrize("step", ["version", "add_marker"])
def test_concurrent_write_conflict_fails_second_commit(
    spark, tmp_path, monkeypatch, step
):
    writer, other_writer = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], F.sum) for _ in range(2)
    )
    patched_class = {"version": SnapshotTable, "add_marker": Folder}[step]

    def inject_concurrent_commit(*args):
        monkeypatch.undo()
        other_writer.merge(make_single_partition_df(spark, ("theirs", 1)))
        return getattr(patched_class, step)(*args)

    monkeypatch.setattr(patched_class, step, inject_concurrent_commit)
    with pytest.raises(FileExistsError):
        writer.merge(make_single_partition_df(spark, ("ours", 1)))
    assert get_version_ranges(tmp_path) == [(0, 0)]
    writer.merge(make_single_partition_df(spark, ("ours", 1)))
    assert_same_rows(writer.read(), [("theirs", 1), ("ours", 1)])


def test_new_workspace_paths_are_unique_and_under_root(spark):
    first = new_workspace_path(spark, "x")
    second = new_workspace_path(spark, "x")
    assert first != second
    assert first.startswith(get_workspace_root(spark))


def test_temporary_folders_only_deletes_tables_created_in_context(spark):
    existing_df = materialise(spark.range(3), "earlier")
    workspace = Folder(spark, get_workspace_root(spark))
    size_before = workspace.size()
    with temporary_folders(spark):
        truncate_lineage(spark.range(3))
        temp_tables = map_concurrently(
            spark, lambda n: materialise(spark.range(n), "within"), [1, 2]
        )
        files = [path for table in temp_tables for path in table.inputFiles()]
    assert files and not any(Folder(spark, path).exists() for path in files)
    assert (existing_df.count(), workspace.size()) == (3, size_before)


def test_workspace_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(SimpleNamespace(sparkContext=context, conf={}))
