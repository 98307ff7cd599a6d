"""Base classes for checkpointed streaming jobs with processing-time or available-now triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallymill.schemas import Layout
from tallymill.session import ROCKSDB_STATE_CONFIG, default_settings
from tallymill.sources.folders import Folder
from tallymill.sources.stored import SnapshotTable
from tallymill.sources.streams import stream_lines, stream_malformed, stream_table
from tallymill.workspace import temporary_folders

BATCH_INTERVAL = "5 seconds"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and results in ``folder``. When restarted with
    the same folder, it resumes from the checkpoint with exactly-once semantics.

    State never expires, so it is stored in RocksDB unless another state store is configured.
    """

    input_layout: Layout | None = None
    """The input schema, or ``None`` for lines of text."""

    batch_bytes: int | None = 64 << 30
    """Maximum bytes per micro-batch, which limits how much backlog is reprocessed after a crash.

    Use ``None`` for order-dependent jobs, since rows may be out of order across pending files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def open(self, source: str, skip_malformed: bool = False) -> DataFrame:
        """Open ``source`` as a streaming DataFrame in this job's input format.

        Malformed CSV records fail the stream unless skipped for a ``Quarantine`` job to capture.
        """
        if self.input_layout is None:
            return stream_lines(self.spark, source, self.batch_bytes)
        return stream_table(
            self.spark, source, self.input_layout, self.batch_bytes, skip_malformed
        )

    def start(self, stream: DataFrame, every: str = BATCH_INTERVAL) -> StreamingQuery:
        """Start a background query that triggers at the given interval until stopped."""
        return self._started(self._writer(stream).trigger(processingTime=every))

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self._started(
            self._writer(stream).trigger(availableNow=True)
        ).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results published so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's query and configure its sink."""

    def _started(self, writer: DataStreamWriter) -> StreamingQuery:
        sc = self.spark.sparkContext
        settings = dict(ROCKSDB_STATE_CONFIG)
        if sc.master.startswith("local["):
            # Spark's default of 200 partitions would open 200 state stores on one machine.
            settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with default_settings(self.spark, settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")


class Quarantine(StreamJob):
    """Store malformed records from another job's CSV input under that job's folder."""

    def __init__(self, job: StreamJob) -> None:
        super().__init__(job.spark, f"{job.folder}/quarantine")
        self.input_layout = job.input_layout
        self._records = Folder(self.spark, f"{self.folder}/records")
        self._records.create()

    def open(self, source: str, skip_malformed: bool = False) -> DataFrame:
        return stream_malformed(self.spark, source, self.input_layout, self.batch_bytes)

    def result(self) -> DataFrame:
        schema = "file_name string, record string, problem string"
        return self.spark.read.schema(schema).parquet(self._records.path)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.format("parquet").option("path", self._records.path)


class TableStreamJob(StreamJob):
    """A streaming job that commits micro-batch ``n`` as version ``n + 1`` of a table.

    Spark replays the in-flight batch after a crash. Writes are idempotent because versions that
    are already committed are skipped. Version 0 is reserved for optional initial data.
    """

    output_mode = "append"
    table: SnapshotTable

    def result(self) -> DataFrame:
        return self.table.read()

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state Spark checkpoints."""
        return stream

    @abstractmethod
    def publish(self, batch: DataFrame, version: int) -> None:
        """Write one micro-batch of ``transform`` output to ``table``."""

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self._publish_once)

    def _publish_once(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.version() <= batch_id:
            with temporary_folders(self.spark):
                self.publish(batch, batch_id + 1)
        else:
            # Force evaluation: Spark only updates its state store if the batch is computed.
            batch.write.save(format="noop", mode="overwrite")
