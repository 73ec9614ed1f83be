"""Streaming jobs that process bronze rows by event time rather than arrival time."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    try_divide,
    unix_seconds,
    window,
)

from tillwatch.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    STEP_ORIGIN,
    truncate_to_utc_day,
)
from tillwatch.operators.cleaning import clean, with_event_time
from tillwatch.operators.joins import null_safe_join
from tillwatch.operators.pairs import mean_from_totals
from tillwatch.operators.patterns import ChildRule
from tillwatch.schemas import PAIR_KEY, SOURCE_FIELDS, string_schema
from tillwatch.scratch import materialize
from tillwatch.sinks.keyed_tables import TotalsTable, UpsertTable
from tillwatch.sinks.tables import BatchTable, HighWaterMark, repartition_small_result
from tillwatch.streaming.job import AppendJob, BatchJob

# A daily window is finalized once the maximum event time is this far past the window's end.
WATERMARK_DELAY = timedelta(hours=1)

_WINDOW_SCHEMA = "window_start timestamp, merchant string, customer string, txn_count bigint, avg_value double"
_SLICE_SCHEMA = "merchant string, customer string, slice_start timestamp, txn_count bigint, amount_count bigint, amount_sum double"


class DailyPairStatsJob(AppendJob):
    """Compute the transaction count and mean amount per UTC day and merchant-customer pair.

    Each window is written once, when the watermark passes its end, and state is kept only for open windows.
    Late rows are dropped here; `LateRowsJob` captures them.
    """

    schema = f"{_WINDOW_SCHEMA}, amount_count bigint"
    # Otherwise Spark accepts rows for a closed window for one more batch, and both jobs would keep them.
    settings = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watermark_delay: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(spark, folder)
        self.delay = watermark_delay

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            clean(with_event_time(stream))
            .withWatermark("event_time", f"{int(self.delay.total_seconds())} seconds")
            .groupBy(window("event_time", "1 day"), *PAIR_KEY)
            .agg(
                count("*").alias("txn_count"),
                try_divide(F.sum("amount"), count("amount")).alias("avg_value"),
                count("amount").alias("amount_count"),
            )
            .select(
                col("window.start").alias("window_start"),
                *PAIR_KEY,
                "txn_count",
                "avg_value",
                "amount_count",
            )
        )

    def result(self) -> DataFrame:
        return super().result().drop("amount_count")

    def restated(self, late_rows_df: DataFrame) -> DataFrame:
        """Recompute the stats of the days and pairs in `late_rows_df` as if those rows had arrived on time."""
        late_totals_df = (
            clean(late_rows_df)
            .groupBy(truncate_to_utc_day("event_time").alias("window_start"), *PAIR_KEY)
            .agg(
                count("*").alias("late_count"),
                count("amount").alias("late_amounts"),
                F.sum("amount").alias("late_sum"),
            )
        )
        joined_df = null_safe_join(
            late_totals_df, super().result(), ["window_start", *PAIR_KEY], "left"
        ).fillna(0)
        return joined_df.selectExpr(
            "window_start",
            *PAIR_KEY,
            "late_count",
            "txn_count + late_count AS txn_count",
            "try_divide(avg_value * amount_count + late_sum, amount_count + late_amounts) AS avg_value",
        )


class LateRowsJob(BatchJob):
    """Store rows that arrive after their daily window has closed, with all their source fields."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        watermark_delay: timedelta = WATERMARK_DELAY,
    ):
        super().__init__(spark, folder)
        self.delay = watermark_delay
        self.latest_event = HighWaterMark(spark, f"{folder}/latest_event")
        schema = f"seq_no bigint, load_no int, {string_schema(SOURCE_FIELDS)}, event_time timestamp, hours_behind bigint"
        self.table = BatchTable(spark, f"{folder}/table", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_event_time(stream)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        event_seconds = unix_seconds("event_time")
        if (max_event_seconds := self.latest_event.before(batch_no)) is not None:
            watermark = max_event_seconds - int(self.delay.total_seconds())
            late_df = repartition_small_result(
                batch.filter(
                    unix_seconds(truncate_to_utc_day("event_time")) + SECONDS_PER_DAY
                    <= watermark
                )
            )
            self.table.append(
                late_df.withColumn(
                    "hours_behind",
                    floor((watermark - event_seconds) / SECONDS_PER_HOUR),
                ),
                batch_no,
            )
        self.latest_event.raise_to(batch.agg(F.max(event_seconds)).first()[0], batch_no)


class SlidingChildJob(BatchJob):
    """Evaluate the small-payment rule over sliding windows. There is no watermark, so late rows update their windows.

    Payments are pre-aggregated per pair into non-overlapping `slices`, one week long by default. Windows are
    recomputed from the slices only where a batch may have changed a window that meets the count threshold.

    Counts only increase, so only windows that meet the count threshold are stored. Their mean can still rise
    or fall, so it is checked at read time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: ChildRule = ChildRule(),
        window_days: int = 28,
        slide_days: int = 7,
    ):
        super().__init__(spark, folder)
        self.rule = rule
        self.window_days = window_days
        self.slide_days = slide_days
        self.slice_days = math.gcd(window_days, slide_days)
        self.slices = TotalsTable(
            spark, f"{folder}/slices", _SLICE_SCHEMA, [*PAIR_KEY, "slice_start"]
        )
        self.table = UpsertTable(
            spark, f"{folder}/table", _WINDOW_SCHEMA, ["window_start", *PAIR_KEY]
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return clean(with_event_time(stream)).select(
            *PAIR_KEY,
            _sliding_windows("event_time", self.slice_days, self.slice_days)[
                "start"
            ].alias("slice_start"),
            expr("1L AS txn_count"),
            expr("bigint(amount IS NOT NULL) AS amount_count"),
            col("amount").alias("amount_sum"),
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        self.slices.merge(batch, batch_no)
        if self.table.next_batch_no() <= batch_no:
            windows_df = (
                self._slices_to_sum(batch_no)
                .groupBy(
                    _sliding_windows("slice_start", self.window_days, self.slide_days),
                    *PAIR_KEY,
                )
                .agg(*(F.sum(name).alias(name) for name in self.slices.aggregates))
                .filter(self.rule.is_frequent())
                .withColumns(
                    {
                        "window_start": col("window.start"),
                        "avg_value": mean_from_totals(),
                    }
                )
            )
            self.table.merge(windows_df, batch_no)

    def _slices_to_sum(self, batch_no: int) -> DataFrame:
        """Return all slices of a small batch's pairs or, for a large batch, of pairs that may meet the threshold."""
        delta_df = self.slices.brought_by(batch_no)
        if not self.slices.is_bulk(delta_df):
            return self.slices.unmerged(among=delta_df.select(*PAIR_KEY))
        # A window sums at most N stored rows, so reaching the threshold takes a row with at least 1/N of it.
        max_window_rows = self.slices.part_count() * (
            self.window_days // self.slice_days
        )
        # Hash collisions with a candidate pair only cause extra pairs to be summed and don't affect the result.
        slices_df = self.slices.unmerged().withColumn("code", F.hash(*PAIR_KEY))
        candidates_df = slices_df.filter(
            col("txn_count") >= math.ceil(self.rule.min_txns / max_window_rows)
        )
        return slices_df.join(
            materialize(candidates_df.select("code").distinct()), "code", "left_semi"
        )

    def result(self) -> DataFrame:
        """Return the windows in which a pair satisfies the rule, as of the last completed batch."""
        return self.table.read().filter(self.rule.holds())


def _sliding_windows(time_col: str, window_days: int, slide_days: int) -> Column:
    """Return the sliding windows containing `time_col`, aligned so that one starts at step 0."""
    offset_days = int(STEP_ORIGIN.timestamp()) // SECONDS_PER_DAY % slide_days
    return window(
        time_col, f"{window_days} days", f"{slide_days} days", f"{offset_days} days"
    )
