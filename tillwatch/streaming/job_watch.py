"""Streaming jobs that monitor audit events, which may be late, duplicated or out of order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    timestamp_micros,
    unix_micros,
    when,
)

from tillwatch.operators.audit_reports import (
    STATUS_ORDER,
    event_key,
    decode_event_status,
    decode_event_time,
)
from tillwatch.sinks.audit_log import FAILURE, STARTED, SUCCESS
from tillwatch.sinks.tables import HighWaterMark, LookupTable, SnapshotTable
from tillwatch.streaming.job import BatchJob, UpsertJob

# Maximum time allowed between a run's start and end events.
RUN_TIMEOUT = timedelta(seconds=30)


class StatusBoardJob(UpsertJob):
    """Track each job's latest event, success and failure. All are max aggregates, so late events can't regress them."""

    keys = ("job_name",)
    schema = "job_name string, status string, status_at timestamp, last_success_at timestamp, last_failure_at timestamp"

    def transform(self, stream: DataFrame) -> DataFrame:
        def latest_timestamp(status: str) -> Column:
            return F.max(when(col("status") == status, col("inserted_at")))

        latest_event_key = F.max(event_key())
        return (
            stream.filter(col("status").isin(*STATUS_ORDER))
            .groupBy("job_name")
            .agg(
                decode_event_status(latest_event_key).alias("status"),
                decode_event_time(latest_event_key).alias("status_at"),
                latest_timestamp(SUCCESS).alias("last_success_at"),
                latest_timestamp(FAILURE).alias("last_failure_at"),
            )
        )


class StalledRunsJob(BatchJob):
    """Detect start events that are not followed by an end event of the same job within the timeout.

    Time is divided into buckets as long as the timeout. A job's end events in one bucket match one contiguous
    range of start times, so `answered` stores only those ranges. Start events are joined to them on job and
    bucket, and unmatched ones remain in `waiting`, where a late end event can still resolve them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, timeout: timedelta = RUN_TIMEOUT
    ):
        super().__init__(spark, folder)
        self.allowance_us = timeout // timedelta(microseconds=1)
        self.clock = HighWaterMark(spark, f"{folder}/clock")
        self.answered = LookupTable(
            spark, f"{folder}/answered", "job string, from_us bigint, to_us bigint"
        )
        self.waiting = SnapshotTable(
            spark, f"{folder}/waiting", "job_name string, at_us bigint, stalled boolean"
        )

    def _slot(self, micros_col: str) -> Column:
        return expr(
            f"({micros_col} - pmod({micros_col}, {self.allowance_us})) div {self.allowance_us}"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "job_name", "status", unix_micros("inserted_at").alias("at_us")
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        batch_min_us, batch_max_us = batch.agg(F.min("at_us"), F.max("at_us")).first()
        if batch_max_us is None:
            return
        max_event_us = self.clock.raise_to(batch_max_us, batch_no)

        ranges_df = (
            batch.filter(col("status").isin(FAILURE, SUCCESS))
            .groupBy(col("job_name").alias("job"), self._slot("at_us").alias("slot"))
            .agg(
                (F.min("at_us") - self.allowance_us).alias("from_us"),
                F.max("at_us").alias("to_us"),
            )
        )
        self.answered.append(ranges_df.drop("slot"), batch_no)

        # Ranges that end before this batch's earliest event can't match any more start events.
        recent_ranges_df = self.answered.read().filter(col("to_us") >= batch_min_us)
        bucketed_df = recent_ranges_df.withColumn(
            "slot", explode(array(self._slot("from_us"), self._slot("to_us")))
        )
        join_condition = expr("job_name = job AND at_us BETWEEN from_us AND to_us") & (
            self._slot("at_us") == col("slot")
        )
        starts_df = batch.filter(col("status") == STARTED).select("job_name", "at_us")
        pending_starts_df = (
            self.waiting.before(batch_no).drop("stalled").union(starts_df).distinct()
        )
        unmatched_df = pending_starts_df.join(bucketed_df, join_condition, "left_anti")
        self.waiting.write(
            unmatched_df.withColumn(
                "stalled", col("at_us") + self.allowance_us < max_event_us
            ),
            batch_no,
        )

    def alerts(self) -> DataFrame:
        """Return the unmatched start events whose deadline has passed in event time."""
        stalled_df = self.waiting.read().filter("stalled")
        deadline = timestamp_micros(col("at_us") + self.allowance_us)
        return stalled_df.select(
            "job_name",
            timestamp_micros("at_us").alias("started_at"),
            deadline.alias("deadline"),
        )
