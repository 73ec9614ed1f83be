"""Streaming jobs, backfilled from the archived transactions one load at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring_index

from tillwatch.functions.text import strip_apostrophes
from tillwatch.operators.cleaning import clean
from tillwatch.plans.retraction import retract_load
from tillwatch.queries.inputs import new_gold, new_lakehouse, read_bronze, replay_bronze
from tillwatch.schemas import MATCH_COLUMNS
from tillwatch.scratch import scratch_path
from tillwatch.sinks.audit_log import AuditLog
from tillwatch.streaming.aggregates import (
    HeavyHitterMerchantsJob,
    GenderBalanceJob,
    PairStatsJob,
)
from tillwatch.streaming.alerts import ChildAlertJob, MilestoneJob
from tillwatch.streaming.detection import (
    MATCHES_JOB,
    ChangeFeedJob,
    DetectionJob,
    ExportAllJob,
    ExportNewJob,
)
from tillwatch.streaming.event_time import (
    DailyPairStatsJob,
    LateRowsJob,
    SlidingChildJob,
)
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.replay import Replay


def _replay_silver(job: StreamJob, data_dir: str, *columns: str) -> Replay:
    replay = replay_bronze(job.spark, data_dir, *columns)
    replay.feed(job.start(clean(replay.stream)))
    return replay


def detect_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings active after the last batch, maintained incrementally without rereading transactions."""
    job = DetectionJob(spark, scratch_path(spark, "detector"))
    _replay_silver(job, data_dir)
    return job.findings()


def detector_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pattern's match count after each load, as recorded in the streaming detector's audit log."""
    audit = AuditLog(spark, scratch_path(spark, "audit"))
    replay = _replay_silver(
        DetectionJob(spark, scratch_path(spark, "detector"), audit=audit), data_dir
    )
    match_events = audit.read().filter(col("job_name").startswith(MATCHES_JOB))
    return match_events.select(
        replay.load_no(substring_index("file_path", "=", -1)).alias("load_no"),
        substr("job_name", lit(len(MATCHES_JOB) + 1)).alias("patternid"),
        col("row_count").alias("match_count"),
    )


def silver_to_gold_each_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a full snapshot of the active findings after every load, and return each load's snapshot."""
    job = ExportAllJob(spark, scratch_path(spark, "detector"), new_gold(spark))
    replay = _replay_silver(job, data_dir)
    return job.passed_on.history().select(
        replay.load_no(col("batch_no")).alias("load_no"), *MATCH_COLUMNS
    )


def stream_first_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each finding once, and return it with the load in which it was first detected."""
    job = ExportNewJob(spark, scratch_path(spark, "detector"), new_gold(spark))
    replay = _replay_silver(job, data_dir)
    return job.passed_on.history().select(
        *MATCH_COLUMNS, replay.load_no(col("batch_no")).alias("first_load_no")
    )


def stream_detection_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of findings raised or withdrawn by each load."""
    job = ChangeFeedJob(spark, scratch_path(spark, "detector"))
    load_no = _replay_silver(job, data_dir).load_no(col("batch_no"))
    return job.feed.history().select(
        load_no.alias("load_no"), *MATCH_COLUMNS, "change_type"
    )


def retract_delivery(spark: SparkSession, data_dir: str, load_no: int = 3) -> DataFrame:
    """Retract one load from silver and the detector, and return each finding as kept, withdrawn or raised."""
    lakehouse = new_lakehouse(spark)
    replay = Replay(read_bronze(spark, data_dir))
    replay.feed(lakehouse.silver.start(replay.stream))
    lakehouse.export_detections()
    return retract_load(lakehouse, load_no)


def stream_pair_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the transaction count and mean value per customer-merchant pair by upserting each batch."""
    job = PairStatsJob(spark, scratch_path(spark, "pair-stats"))
    _replay_silver(job, data_dir)
    return job.result()


def stream_gender_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain exact distinct male and female customer counts per merchant."""
    job = GenderBalanceJob(spark, scratch_path(spark, "gender-balance"))
    _replay_silver(job, data_dir)
    return job.result()


def approx_busy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants with at least 1% of all transactions, using a heavy-hitters sketch with 1,000 counters."""
    job = HeavyHitterMerchantsJob(spark, scratch_path(spark, "busy-merchants"))
    _replay_silver(job, data_dir)
    return job.busy_merchants()


def stream_child_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction at which each customer-merchant pair first matched `ChildRule`."""
    job = ChildAlertJob(spark, scratch_path(spark, "child-alerts"))
    _replay_silver(job, data_dir, "seq_no")
    return job.alerts.read()


def stream_merchant_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions at which a merchant's count crossed 500, 5,000 and 50,000 (the upgrade threshold)."""
    job = MilestoneJob(spark, scratch_path(spark, "milestones"))
    _replay_silver(job, data_dir, "seq_no")
    return job.signals.read()


def windowed_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and mean value per pair for each daily window closed by the one-hour watermark."""
    replay = replay_bronze(spark, data_dir, "step")
    job = DailyPairStatsJob(spark, scratch_path(spark, "daily-stats"))
    replay.feed(job.start(replay.stream))
    return job.result()


def sliding_child_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-week windows, sliding weekly, in which a customer-merchant pair matches `ChildRule`."""
    replay = replay_bronze(spark, data_dir, "step")
    job = SlidingChildJob(spark, scratch_path(spark, "sliding-child"))
    replay.feed(job.start(replay.stream))
    return job.result()


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that arrived after their daily window closed, with their lag in hours behind the watermark."""
    replay = Replay(read_bronze(spark, data_dir))
    job = LateRowsJob(spark, scratch_path(spark, "late-rows"))
    replay.feed(job.start(replay.stream))
    merchant = strip_apostrophes("merchant").alias("merchant")
    return job.table.read().select(
        "seq_no", "load_no", merchant, "event_time", "hours_behind"
    )


def restated_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess late rows and return the corrected count and mean value for each closed daily window they affect."""
    replay = Replay(read_bronze(spark, data_dir))
    daily_stats_job = DailyPairStatsJob(spark, scratch_path(spark, "daily-stats"))
    late_rows_job = LateRowsJob(spark, scratch_path(spark, "late-rows"))
    replay.feed(
        daily_stats_job.start(replay.stream), late_rows_job.start(replay.stream)
    )
    return daily_stats_job.restated(late_rows_job.table.read())
