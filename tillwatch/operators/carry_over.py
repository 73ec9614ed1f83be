"""Route each detection in a series of export runs to its output file or carry-over queues.

Each run writes as many full files as it can and queues the remainder. Whenever the queue holds enough rows for a
file, its oldest rows are drained. The queue size after each run is derived from a running sum of the remainders.
Its contents depend only on the runs since it was last empty, so the series splits into independent segments
(the `stretch` column) that tasks process in parallel.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when
from pyspark.sql.pandas.types import to_arrow_schema

from tillwatch.functions.times import format_path_timestamp
from tillwatch.operators.ordering import number_sorted_rows, with_running_aggregates
from tillwatch.schemas import DETECTION_COLUMNS
from tillwatch.scratch import materialize

# Oldest first; the remaining columns break ties to give a total order.
QUEUE_ORDER = (
    "detectiontime",
    "patternid",
    "merchant",
    "customer",
    "starttime",
    "actiontype",
)

DIRECT = "direct"
DRAINED = "drained"
QUEUED = "queued"

_ROWS_PER_BUCKET = 1_000_000
_BATCH_ROWS = 10_000


def _assign_drain_numbers(rows: Iterator[dict], file_rows: int) -> Iterator[dict]:
    """Assign each dequeued row the `drain_no` of its output file, buffering fewer than `2 * file_rows` rows."""
    for _, segment_rows in groupby(rows, itemgetter("stretch")):
        queue = []
        for queued_through, remainder in groupby(
            segment_rows, itemgetter("queued_through")
        ):
            queue += remainder
            if len(queue) >= file_rows:
                queue.sort(
                    key=lambda row: [
                        (row[name] is not None, row[name]) for name in QUEUE_ORDER
                    ]
                )
                yield from (
                    row | {"drain_no": queued_through // file_rows}
                    for row in queue[:file_rows]
                )
                del queue[:file_rows]
        yield from queue


def _with_drain_no(
    schema: pa.Schema, file_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    numbered_rows = _assign_drain_numbers(
        (row for batch in batches for row in batch.to_pylist()), file_rows
    )
    while rows := list(islice(numbered_rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema)


class RunPlan:
    """Groups `detections` into export runs, one per `starttime`, numbered from 0 in chronological order.

    `runs` holds each run's `run_no`, `detection_count`, `remainder` (the number of rows it queues) and
    `queued_through` (the cumulative number of rows queued up to and including that run).
    """

    def __init__(self, detections: DataFrame, file_rows: int):
        self.file_rows = file_rows
        numbered = number_sorted_rows(
            detections.select(*DETECTION_COLUMNS), ["starttime", *QUEUE_ORDER]
        )
        self._rows = numbered.rows
        self.total = numbered.total
        run_sizes = self._rows.groupBy("starttime").agg(
            F.min("row_no").alias("first_row"),
            count("*").alias("detection_count"),
            (count("*") % file_rows).alias("remainder"),
        )
        running_totals = self._running(
            materialize(run_sizes), {"runs": lit(1), "queued_through": col("remainder")}
        )
        run_id_cols = {
            "run_no": col("runs") - 1,
            "run_stamp": format_path_timestamp(col("starttime")),
        }
        self.runs = materialize(running_totals.withColumns(run_id_cols).drop("runs"))
        (self.last_run,) = self.runs.agg(F.max("run_no")).first()

    @staticmethod
    def _running(runs: DataFrame, values: dict[str, Column], **options) -> DataFrame:
        bucket = expr(f"first_row div {_ROWS_PER_BUCKET}")
        return with_running_aggregates(
            runs, values, keys=[], position=col("first_row"), section=bucket, **options
        )

    def routed(self, files_per_folder: int, drain: bool) -> DataFrame:
        """Return one row per detection and destination: its file, and the queue of each run that leaves it pending.

        If `drain` is false, all remainders go to the last run's queue. Rows in the same folder share a `folder_no`.
        """
        file_rows = self.file_rows
        folder_rows = files_per_folder * self.file_rows
        segment_start = when(
            expr(f"(queued_through - remainder) % {file_rows} = 0"), col("run_no")
        )
        runs = materialize(
            self._running(self.runs, {"stretch": segment_start}, aggregate=F.max)
        )
        rows = self._rows.join(runs, "starttime")
        is_direct = expr("row_no - first_row < detection_count - remainder")
        direct = rows.where(is_direct).selectExpr(
            *DETECTION_COLUMNS,
            "row_no",
            f"'{DIRECT}' AS route",
            "run_no",
            "run_stamp",
            f"((row_no - first_row) div {folder_rows}) * {files_per_folder} AS first_file",
            f"int(first_row div {folder_rows} + (row_no - first_row) div {folder_rows}) AS folder_no",
        )
        remainders = rows.where(~is_direct).select(
            *DETECTION_COLUMNS, "row_no", "run_no", "stretch", "queued_through"
        )

        def with_route(
            detections: DataFrame,
            route: str,
            run_no: str,
            run_stamp: str,
            first_file: str,
        ) -> DataFrame:
            route_exprs = [
                f"'{route}'",
                run_no,
                run_stamp,
                first_file,
                f"int({run_no} + {first_file})",
            ]
            return detections.selectExpr(*DETECTION_COLUMNS, "row_no", *route_exprs)

        if not drain:
            part_no = f"queued_through div {folder_rows}"
            return direct.union(
                with_route(remainders, QUEUED, str(self.last_run), "'all'", part_no)
            )
        queue_rows = materialize(self._with_drains(remainders))
        dequeue_run = f"coalesce(drained_by, {self.last_run + 1})"
        drained = with_route(
            queue_rows.where("drained_by IS NOT NULL"),
            DRAINED,
            "drained_by",
            "run_stamp",
            "direct_files",
        )
        pending_runs = expr(f"explode(sequence(run_no, {dequeue_run} - 1))")
        pending = queue_rows.where(f"run_no < {dequeue_run}").withColumn(
            "outlasted", pending_runs
        )
        return direct.union(drained).union(
            with_route(pending, QUEUED, "outlasted", "'all'", "0")
        )

    def _with_drains(self, remainders: DataFrame) -> DataFrame:
        """Add `drained_by`, the run that dequeues each row (if any), and that run's `run_stamp` and `direct_files`."""
        file_rows = self.file_rows
        partitioned = remainders.withColumn(
            "drain_no", lit(None).cast("long")
        ).repartition("stretch")
        schema = partitioned.schema.toNullable()
        numbered = partitioned.sortWithinPartitions("run_no").mapInArrow(
            partial(_with_drain_no, to_arrow_schema(schema), file_rows), schema
        )
        drains = self.runs.where(
            f"queued_through % {file_rows} < remainder"
        ).selectExpr(
            f"queued_through div {file_rows} AS drain_no",
            "run_no AS drained_by",
            "run_stamp",
            f"detection_count div {file_rows} AS direct_files",
        )
        return numbered.join(drains, "drain_no", "left")
