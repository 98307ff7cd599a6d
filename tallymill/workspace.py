"""Shared storage for intermediate results that survives executor loss.

The workspace is the folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallymill.session import SHUFFLE_CLEANUP_CONFIG, default_settings
from tallymill.sources.folders import Folder

_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def get_workspace_root(spark: SparkSession) -> str:
    """Return the workspace folder and ensure that a checkpoint directory is set.

    If none is configured, a local session uses a temporary folder that is deleted on exit.
    On a cluster, it must be configured explicitly.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tallymill-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the workspace."""
    path = f"{get_workspace_root(spark)}/tallymill/{label}-{uuid.uuid4().hex}"
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the workspace folders, tables and checkpoints created in this context.

    Use for work that writes its output elsewhere, such as a whole job or a single micro-batch.
    """
    created_paths: list[str] = []
    token = _scoped_folders.set(created_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_paths:
            Folder(spark, path).remove()


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, so later actions see the same data."""
    get_workspace_root(rows.sparkSession)
    checkpointed = rows.checkpoint()
    checkpoint_path = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    _scoped_folders.get([]).append(checkpoint_path)
    return checkpointed


def materialise(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write ``rows`` to the workspace as Parquet and read them back.

    Unlike a checkpoint, the result has size statistics and supports column pruning, so Spark can
    tell whether it is small enough to broadcast. Upstream shuffle files are cleaned up.
    """
    spark = rows.sparkSession
    path = new_workspace_path(spark, label)
    with default_settings(spark, SHUFFLE_CLEANUP_CONFIG):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within this context, keeping lineage to recompute lost partitions."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
