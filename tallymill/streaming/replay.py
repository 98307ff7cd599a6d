"""Replay historical data through a streaming job for backfills and test runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.sources.folders import Folder
from tallymill.streaming.job import StreamJob
from tallymill.workspace import new_workspace_path

N_DELIVERIES = 3


def replay(job: StreamJob, df: DataFrame, delivery: Column) -> DataFrame:
    """Replay every row of ``df`` unchanged through ``job`` and return the final result.

    ``delivery`` assigns each row a batch number. Batches arrive as files in that order. To simulate
    scheduled runs, the job stops after each batch and restarts from its checkpoint.
    """
    root = Folder(job.spark, new_workspace_path(job.spark, "replay"))
    staging_dir = root / "waiting"
    input_dir = root / "inbox.parquet"
    df.withColumn("delivery", delivery).write.parquet(
        staging_dir.path, partitionBy="delivery"
    )
    input_dir.create()
    stream = job.open(input_dir.path)
    partition_names = [
        name for name in staging_dir.names() if name.startswith("delivery=")
    ]
    for delivery_id in sorted(
        int(name.removeprefix("delivery=")) for name in partition_names
    ):
        (staging_dir / f"delivery={delivery_id}").move_to(input_dir / str(delivery_id))
        job.catch_up(stream)
    return job.result()


def assign_deliveries_by_hash(
    *columns: str, n_deliveries: int = N_DELIVERIES
) -> Column:
    """Assign rows to deliveries by hashing ``columns``, so rows with equal keys arrive together."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_deliveries))


def assign_deliveries_by_time(
    df: DataFrame, column: str, n_deliveries: int = N_DELIVERIES
) -> Column:
    """Assign rows to roughly equal-sized deliveries in timestamp order, keeping ties together."""
    epoch_micros = F.unix_micros(column)
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    bounds = df.agg(F.percentile_approx(epoch_micros, quantiles, 100)).first()[0] or []
    return sum(
        (F.when(epoch_micros > bound, 1).otherwise(0) for bound in bounds[:-1]),
        F.lit(0),
    )
