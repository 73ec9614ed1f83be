"""Gold layer: exports detections as fixed-size Parquet files and keeps the remainder in a carry-over queue."""

import logging
import math
import uuid
from datetime import datetime
from functools import reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    substring_index,
)

from tillwatch.folders import Folder
from tillwatch.functions.times import format_path_timestamp, build_run_timestamps
from tillwatch.operators.carry_over import DIRECT, DRAINED, QUEUE_ORDER, QUEUED, RunPlan
from tillwatch.operators.ordering import NumberedRows, number_rows, number_sorted_rows
from tillwatch.schemas import DETECTION_COLUMNS, string_schema
from tillwatch.scratch import scratch_scope
from tillwatch.session import task_slots, workload_defaults
from tillwatch.sinks.catalog import CatalogEntry
from tillwatch.sinks.stores import PartitionedStore
from tillwatch.task_store import get_task_filesystem

logger = logging.getLogger(__name__)

FILE_ROWS = 50

_SCHEMA = string_schema(DETECTION_COLUMNS)
_FILES_PER_FOLDER = 1_000
_PARTITION_COLUMNS = ("route", "run_no", "run_stamp", "first_file")
_QUEUE_GLOB = "through=*/_queue/run_no=*"

# Marker file for an export that contains all runs starting from run 0.
_ALL_RUNS = "_all_runs"


def _relative_file_path() -> Column:
    """Return the path of each row's file, relative to the gold folder."""
    return substring_index("_metadata.file_path", "/", -len(_PARTITION_COLUMNS) - 2)


class GoldFolder(PartitionedStore):
    """Stores numbered export runs, each committed together with its remaining queue in one atomic rename.

        through=3/route=direct/run_no=3/run_stamp=20241226T034603/first_file=0/part-....c000.snappy.parquet
        through=3/route=drained/run_no=3/run_stamp=20241226T034603/first_file=12/part-....c000.snappy.parquet
        through=3/_queue/run_no=3/

    An interruption therefore can't separate an export from its queue update, and no run modifies an earlier one.
    `run_stamp` is the run's start time. A file's number within its run is `first_file` plus the counter that Spark
    puts in the file name. If `queue_name` is set, any session can query the queue through the catalog.
    """

    side_files = (_ALL_RUNS,)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_rows: int = FILE_ROWS,
        *,
        queue_name: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.file_rows = file_rows
        self._queue_name = CatalogEntry(queue_name, self.folder, _SCHEMA)
        self._queue_sizes: dict[int | None, int] = {None: 0}

    def last_run(self) -> int | None:
        return max(self.folder.numbered("through"), default=None)

    def has_run(self, run_no: int) -> bool:
        if (self.folder / f"through={run_no}").exists():
            return True
        if self._follows_own_run(run_no):
            return False
        first_run = min(self.folder.numbered("through"), default=0)
        return (
            0 <= run_no < first_run
            and (self.folder / f"through={first_run}" / _ALL_RUNS).exists()
        )

    def export(
        self,
        run_no: int,
        detections: DataFrame | NumberedRows | None = None,
        *,
        backlog: DataFrame | None = None,
        started_at: datetime | None = None,
        drain: bool = True,
    ) -> bool:
        """Export `detections` as full files and queue the remainder. If `drain` is set, drain the queue oldest first.

        `backlog`, such as a queue migrated from elsewhere, is added to the queue unchanged. Output paths include
        `started_at`, which defaults to the current time. Run numbers must increase. Returns False without changing
        any data if this run has already been committed.
        """
        last_run = run_no - 1 if self._follows_own_run(run_no) else self.last_run()
        if self.has_run(run_no):
            self._name_queue(self.last_run())
            return False
        if last_run is not None and last_run > run_no:
            raise ValueError(f"run {run_no} can't follow run {last_run}")

        with scratch_scope():
            queue_df, queue_size = self._queue_after(last_run), self._queue_size_after(
                last_run
            )
            routed_dfs, direct_files = [], 0
            if detections is not None:
                numbered = (
                    detections
                    if isinstance(detections, NumberedRows)
                    else number_rows(detections)
                )
                direct_files, remainder = divmod(numbered.total, self.file_rows)
                if direct_files:
                    routed_dfs.append(
                        self._route(numbered, DIRECT, 0, direct_files).filter(
                            col("route") == DIRECT
                        )
                    )
                queue_df = queue_df.union(
                    numbered.between(numbered.total - remainder, numbered.total).select(
                        *DETECTION_COLUMNS
                    )
                )
                queue_size += remainder

            if backlog is None:
                numbered_queue = number_sorted_rows(
                    queue_df, QUEUE_ORDER, known_total=queue_size
                )
            else:
                numbered_queue = number_sorted_rows(
                    queue_df.union(backlog.select(*DETECTION_COLUMNS)), QUEUE_ORDER
                )
            drained_files = numbered_queue.total // self.file_rows if drain else 0
            routed_dfs.append(
                self._route(numbered_queue, DRAINED, direct_files, drained_files)
            )
            run_columns = {
                "run_no": lit(run_no),
                "run_stamp": format_path_timestamp(
                    build_run_timestamps(started_at)["starttime"]
                ),
            }
            self._publish(
                run_no,
                reduce(DataFrame.union, routed_dfs).withColumns(run_columns),
                direct_files + drained_files,
            )
        queued_count = numbered_queue.total - drained_files * self.file_rows
        self._queue_sizes = {run_no: queued_count}
        logger.info(
            "run %d: %d direct files, %d drained, %d queued",
            run_no,
            direct_files,
            drained_files,
            queued_count,
        )
        return True

    def export_history(self, detections: DataFrame, *, drain: bool = True) -> DataFrame:
        """Backfill an empty folder with one run per `starttime`, as if `export` were called for each in order.

        This is idempotent and takes the same few Spark jobs regardless of the number of runs. Returns each
        run's `starttime`, `detection_count` and `run_no`.
        """
        plan = RunPlan(detections, self.file_rows)
        if plan.last_run is not None and not self.has_run(plan.last_run):
            if self.last_run() is not None:
                raise ValueError(f"{self.folder} holds other runs already")
            file_count = plan.total // self.file_rows
            with scratch_scope():
                self._publish(
                    plan.last_run,
                    plan.routed(self._files_per_folder(file_count), drain),
                    file_count,
                    _ALL_RUNS,
                )
        return plan.runs.select("starttime", "detection_count", "run_no")

    def places(self) -> dict[str, Folder]:
        return {"through": self.folder}

    def rows_in(self, partition_column: str) -> DataFrame:
        """Return the exported rows and every run's queue snapshot, with `file_name` and `row_no` within the file."""
        df = self._read_below(
            list(filter(self.folder.has_match, ["through=*/route=*", _QUEUE_GLOB]))
        )
        partition_value = regexp_extract(_relative_file_path(), "=(-?[0-9]+)/", 1).cast(
            "bigint"
        )
        return df.withColumns(
            {
                "file_name": _relative_file_path(),
                "row_no": col("_metadata.row_index"),
                partition_column: partition_value,
            }
        )

    def write_copies(
        self, df: DataFrame, partition_column: str, target: Folder
    ) -> None:
        """Rewrite the files in `df` under `target`, preserving their names.

        Consumers identify files by name, which Spark's writer can't preserve, so tasks write them with PyArrow.
        """
        filesystem, root = get_task_filesystem(target.create())

        def write_file(table: pa.Table) -> pa.Table:
            staging_path = f"{root}/_draft-{uuid.uuid4().hex}"
            path = f"{root}/{table['file_name'][0].as_py()}"
            pq.write_table(
                table.sort_by("row_no").select(DETECTION_COLUMNS),
                staging_path,
                filesystem=filesystem,
            )
            filesystem.create_dir(path.rpartition("/")[0])
            filesystem.move(staging_path, path)
            return table.select(["file_name"])[:1]

        df.groupBy("file_name").applyInArrow(
            write_file, "file_name string"
        ).write.format("noop").mode("append").save()

    def refresh(self) -> None:
        """Invalidate the cached queue size and update the queue view after rows have been deleted from the queue."""
        self._queue_sizes = {None: 0}
        self._name_queue(self.last_run())

    def _follows_own_run(self, run_no: int) -> bool:
        return run_no - 1 in self._queue_sizes

    def _files_per_folder(self, file_count: int) -> int:
        return min(
            _FILES_PER_FOLDER, math.ceil(max(file_count, 1) / task_slots(self.spark))
        )

    def _route(
        self, numbered: NumberedRows, route: str, first_file: int, file_count: int
    ) -> DataFrame:
        """Assign the rows of the first `file_count` files to output folders and route the rest to the queue."""
        files_per_folder = self._files_per_folder(numbered.total // self.file_rows)
        folder_no_expr = f"row_no div {files_per_folder * self.file_rows}"
        return numbered.rows.selectExpr(
            *DETECTION_COLUMNS,
            "row_no",
            f"if(row_no < {file_count * self.file_rows}, '{route}', '{QUEUED}') AS route",
            f"int({folder_no_expr}) AS folder_no",
            f"{first_file} + ({folder_no_expr}) * {files_per_folder} AS first_file",
        )

    def _publish(
        self,
        last_run: int,
        routed_df: DataFrame,
        file_count: int,
        marker: str | None = None,
    ) -> None:
        """Write all files and the queue in one job. Each folder's rows go to one task, which splits them into files."""
        num_partitions = max(task_slots(self.spark), file_count // _FILES_PER_FOLDER)
        with self.folder.publishing(f"through={last_run}") as staging:
            (
                routed_df.repartitionById(num_partitions, "folder_no")
                .sortWithinPartitions(*_PARTITION_COLUMNS, "row_no")
                .select(*DETECTION_COLUMNS, *_PARTITION_COLUMNS)
                .write.partitionBy(*_PARTITION_COLUMNS)
                .option("maxRecordsPerFile", self.file_rows)
                .parquet(staging.path)
            )
            if (queued_folder := staging / f"route={QUEUED}").exists():
                queued_folder.move_to(staging / "_queue")
            if marker:
                staging.write_file(marker, b"")
        self._name_queue(last_run)

    def _queue_folders(self, run_no: int | None) -> list[str]:
        return [
            subpath
            for subpath in [f"through={run_no}/_queue/run_no={run_no}"]
            if (self.folder / subpath).exists()
        ]

    def _name_queue(self, run_no: int | None) -> None:
        self._queue_name.point_at(
            [f"{subpath}/*/*" for subpath in self._queue_folders(run_no)]
        )

    def _read_below(self, subpaths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(_SCHEMA).option("recursiveFileLookup", "true")
        with workload_defaults(self.spark):
            return reader.parquet(
                *((self.folder / subpath).path for subpath in subpaths)
            )

    def _queue_after(self, run_no: int | None) -> DataFrame:
        return self._read_below(self._queue_folders(run_no))

    def _queue_size_after(self, run_no: int | None) -> int:
        return (
            self._queue_sizes[run_no]
            if run_no in self._queue_sizes
            else self._queue_after(run_no).count()
        )

    def queue(self) -> DataFrame:
        """Return the currently queued detections. After a run that drained the queue, fewer than `file_rows` remain."""
        return self._queue_after(self.last_run())

    def exported(self) -> DataFrame:
        """Return all exported detections with `run_no`, `run_stamp`, `route`, `file_no` (per run) and `file_name`."""
        schema = f"{_SCHEMA}, through bigint, route string, run_no bigint, run_stamp string, first_file bigint"
        with workload_defaults(self.spark):
            df = self.spark.read.schema(schema).parquet(self.folder.create().path)
        file_counter = regexp_extract("_metadata.file_name", r"\.c([0-9]+)\.", 1).cast(
            "bigint"
        )
        return df.withColumns(
            {
                "run_stamp": coalesce("run_stamp", lit("")),
                "file_no": col("first_file") + file_counter,
                "file_name": _relative_file_path(),
            }
        ).drop("through", "first_file")

    def contents(self) -> DataFrame:
        """Return all exported and queued detections. File metadata columns are null for queued rows."""
        return self.exported().unionByName(self.queue(), allowMissingColumns=True)

    def manifest(self) -> DataFrame:
        """Return one row per exported file, with its row count and detection time range."""
        grouped_by_file = self.exported().groupBy(
            "run_no", "file_no", "route", "file_name"
        )
        return grouped_by_file.agg(
            count("*").alias("row_count"),
            F.min("detectiontime").alias("first_detected"),
            F.max("detectiontime").alias("last_detected"),
        )

    def run_summary(self) -> DataFrame:
        """Return the `direct_files`, `drained_files` and `queued_after` counts for each run that wrote data."""
        queue_globs = [_QUEUE_GLOB] if self.folder.has_match(_QUEUE_GLOB) else []
        run_no = regexp_extract(
            "_metadata.file_path", "/_queue/run_no=([0-9]+)/", 1
        ).cast("bigint")
        queued_df = self._read_below(queue_globs).select(run_no, lit(QUEUED))
        files_df = (
            self.exported()
            .select("run_no", "route", "file_no")
            .distinct()
            .drop("file_no")
        )
        route_by_column = {
            "direct_files": DIRECT,
            "drained_files": DRAINED,
            "queued_after": QUEUED,
        }
        count_exprs = [
            count_if(col("route") == route).alias(name)
            for name, route in route_by_column.items()
        ]
        return files_df.union(queued_df).groupBy("run_no").agg(*count_exprs)
