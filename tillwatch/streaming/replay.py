"""Replay stored data through a streaming job to backfill a new job or rebuild a lost table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, get, lit
from pyspark.sql.streaming import StreamingQuery

from tillwatch.folders import Folder
from tillwatch.scratch import scratch_folder
from tillwatch.session import task_slots, workload_defaults
from tillwatch.sinks.restore import restore_landing
from tillwatch.sources.landing import stream_files
from tillwatch.sources.parquet import parquet_stream
from tillwatch.streaming.job import StreamJob, process_available_files

# Split the staged data into enough files for every batch to use all cores.
_FILES_PER_CORE = 6
_MIN_FILE_ROWS = 15_000

_LOAD_COLUMN = "replayed_load"

# Keeping one writer open per load saves each task from sorting its rows by load first.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class _StagedLoads:
    """A staged copy of the data, partitioned by load and delivered to `stream` in ascending load order.

    Each delivery is a single folder rename, so a batch receives a complete load regardless of its file count.
    """

    loads: list[int]
    stream: DataFrame

    def __init__(self, spark: SparkSession):
        self._folder = scratch_folder(spark, "replay")
        # All sessions of an application share its scratch folder, but the stream must use the caller's session.
        self._waiting, self._delivered = (
            self._folder / "waiting",
            Folder(spark, self._folder.path) / "delivered",
        )
        self._deliveries = 0

    def deliver_next(self) -> bool:
        """Make the next load visible to the stream. Return False if no loads remain."""
        if self._deliveries == len(self.loads):
            return False
        load = self.loads[self._deliveries]
        (self._waiting / f"{_LOAD_COLUMN}={load}").move_to(
            self._delivered / f"load-{load}"
        )
        self._deliveries += 1
        return True

    def feed(self, *queries: StreamingQuery) -> None:
        """Deliver all loads to running queries, one per batch, then stop the queries and delete the staged data."""
        try:
            # A file stream lists and splits its files using the session config in effect at each trigger.
            with workload_defaults(self.stream.sparkSession):
                while self.deliver_next():
                    for query in queries:
                        process_available_files(query)
        finally:
            for query in queries:
                query.stop()
            self._folder.remove()

    def run_each(self, job: StreamJob) -> None:
        """Run `job` once per load, then delete the staged data. Prefer this to `feed` for loads with very many files.

        A running stream repeatedly lists every delivered file, whereas each run here lists only its own load, once.
        On resume, Spark warns that the previous load's files are missing, although it doesn't need them.
        """
        try:
            processed_folder = (self._folder / "done").create()
            while self.deliver_next():
                job.run(self.stream)
                folder_name = f"load-{self.loads[self._deliveries - 1]}"
                (self._delivered / folder_name).move_to(processed_folder / folder_name)
        finally:
            self._folder.remove()

    def load_no(self, batch_no: Column) -> Column:
        """Map a batch number to the number of the load delivered in that batch."""
        return get(lit(self.loads).cast("array<int>"), batch_no.cast("int"))


class Replay(_StagedLoads):
    """Replay a stored table as a stream. `load` assigns each row to a load and defaults to the `load_no` column."""

    def __init__(self, table: DataFrame, load: Column | None = None):
        spark = table.sparkSession
        super().__init__(spark)
        staged_df = table.withColumn(
            _LOAD_COLUMN, col("load_no") if load is None else load
        )
        rows_per_file = max(
            _MIN_FILE_ROWS, table.count() // (_FILES_PER_CORE * task_slots(spark))
        )
        with workload_defaults(spark, _CONCURRENT_WRITERS_CONF):
            staged_df.write.partitionBy(_LOAD_COLUMN).option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(self._waiting.path)
        self.loads = self._waiting.numbered(_LOAD_COLUMN)
        self.stream = parquet_stream(self._delivered, table.schema)


class LandingReplay(_StagedLoads):
    """Replay archived chunk files as a stream of landing files."""

    def __init__(self, chunk_files: DataFrame, load: Column):
        super().__init__(chunk_files.sparkSession)
        restore_landing(
            chunk_files,
            self._waiting.path,
            subfolder=format_string(f"{_LOAD_COLUMN}=%d/", load),
        )
        self.loads = self._waiting.numbered(_LOAD_COLUMN)
        self.stream = stream_files(chunk_files.sparkSession, self._delivered.path)
