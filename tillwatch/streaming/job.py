"""Base classes for streaming jobs, covering storage layout, checkpointing and execution."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.errors import MissingCheckpointError
from tillwatch.folders import Folder
from tillwatch.scratch import scratch_scope
from tillwatch.session import workload_defaults
from tillwatch.sinks.keyed_tables import UpsertTable


def process_available_files(query: StreamingQuery) -> None:
    """Block until a running query has processed every file that currently exists."""
    # The first call can return based on a file listing that started before the newest files appeared.
    query.processAllAvailable()
    query.processAllAvailable()


def advance_state(batch: DataFrame) -> None:
    """Run an already written batch against the noop sink, since Spark only updates state if the batch executes."""
    batch.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder`.

    A job created with the same folder resumes from the existing checkpoint.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder).absolute()

    def prepare(self, stream: DataFrame) -> None:
        """Inspect the input schema once, before the query starts."""

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark executes incrementally."""
        return stream

    @abstractmethod
    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the sink for the transformed stream."""

    def _start(self, stream: DataFrame, **trigger_options) -> StreamingQuery:
        folder = Folder(self.spark, self.folder)
        checkpoint = folder / "checkpoint"
        # Without a checkpoint, batch numbers would restart at 0 and new rows would be skipped as already written.
        if not checkpoint.exists() and folder.exists() and folder.size():
            raise MissingCheckpointError(
                f"{folder} holds data but no checkpoint; restore it or use an empty folder"
            )
        self.prepare(stream)
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger_options)
        )
        with workload_defaults(self.spark, self.settings):
            return self._sink(
                writer.option("checkpointLocation", checkpoint.path)
            ).start()

    def start(self, stream: DataFrame, interval_seconds: float = 0) -> StreamingQuery:
        """Start the query in the background, polling for new data at most once per interval."""
        return self._start(
            stream, processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )

    def run(self, stream: DataFrame, interval_seconds: float = 0) -> None:
        """Process all available data, at most one batch per interval, then stop."""
        with workload_defaults(self.spark):
            if not interval_seconds:
                self._start(stream, availableNow=True).awaitTermination()
                return
            query = self.start(stream, interval_seconds)
            try:
                query.processAllAvailable()
            finally:
                query.stop()


class AppendJob(StreamJob):
    """A job that writes directly to Spark's exactly-once file sink."""

    schema: str

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.folder}/table")

    def result(self) -> DataFrame:
        """Return the rows of all completed batches."""
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")


class BatchJob(StreamJob):
    """A job that writes each micro-batch through `foreachBatch`."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_no: int) -> None:
        """Write one micro-batch. Must be idempotent, since the last batch may be replayed after a restart."""

    def _sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        def process_in_scope(batch: DataFrame, batch_no: int) -> None:
            with scratch_scope():
                self.process(batch, batch_no)

        return writer.foreachBatch(process_in_scope)


class UpsertJob(BatchJob):
    """A streaming aggregation whose updated rows are upserted into a table after each batch."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", self.schema, self.keys)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        if not self.table.merge(batch, batch_no):
            advance_state(batch)

    def result(self) -> DataFrame:
        """Return the latest row for each key, as of the last completed batch."""
        return self.table.read()
