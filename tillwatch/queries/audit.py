"""Jobs that write the audit table and report on job health."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillwatch.functions.times import to_utc_week
from tillwatch.operators import audit_reports
from tillwatch.operators.file_checks import with_record_count
from tillwatch.scratch import materialize, scratch_path
from tillwatch.sinks.audit_log import STARTED, AuditLog
from tillwatch.sinks.catalog import TableNames
from tillwatch.sinks.gold import GoldFolder
from tillwatch.sources.parquet import read_table
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.job_watch import StalledRunsJob, StatusBoardJob
from tillwatch.streaming.replay import Replay


def _read_audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "audit_log")


def audit_event_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archived events to a new audit table, start events first, filling missing values with defaults."""
    events = _read_audit_events(spark, data_dir)
    is_start = col("status") == STARTED
    audit = AuditLog(spark, scratch_path(spark, "audit"))
    audit.append(events.filter(is_start))
    audit.append(events.filter(~is_start))
    return audit.read()


def named_audit_and_queue(
    spark: SparkSession,
    data_dir: str,
    second_stage_at: datetime = datetime(2025, 2, 12, tzinfo=UTC),
) -> DataFrame:
    """Count rows in the audit and queue catalog views from another session, before and after draining the queue."""
    suffix = uuid.uuid4().hex
    table_names = TableNames(
        f"{TableNames.audit}_{suffix}", f"{TableNames.queue}_{suffix}"
    )
    audit = AuditLog(spark, scratch_path(spark, "audit"), name=table_names.audit)
    gold = GoldFolder(spark, scratch_path(spark, "gold"), queue_name=table_names.queue)
    events = _read_audit_events(spark, data_dir)
    is_first_stage = col("inserted_at") < second_stage_at
    reader_session = spark.newSession()

    def snapshot_counts(stage: int) -> DataFrame:
        statuses = reader_session.table(table_names.audit).selectExpr(
            "'audit' AS table_kind", "status AS label"
        )
        labels = statuses.union(
            reader_session.table(table_names.queue).selectExpr("'queue'", "patternid")
        )
        by_label = labels.groupBy(lit(stage).alias("stage"), *labels.columns)
        return materialize(by_label.agg(count("*").alias("row_count")))

    try:
        audit.append(events.filter(is_first_stage))
        gold.export(
            0, backlog=read_table(spark, data_dir, "pending_detections"), drain=False
        )
        first_snapshot = snapshot_counts(1)
        audit.append(events.filter(~is_first_stage))
        gold.export(1)
        return spark.read.schema(first_snapshot.schema).parquet(
            *first_snapshot.inputFiles(), *snapshot_counts(2).inputFiles()
        )
    finally:
        for name in (table_names.audit, table_names.queue):
            spark.sql(f"DROP VIEW IF EXISTS {name}")


def audit_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count starts, successes, failures and rows processed per job and day."""
    return audit_reports.daily_summary(_read_audit_events(spark, data_dir))


def audit_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct job runs from audit events, with each run's outcome and duration."""
    return audit_reports.run_durations(_read_audit_events(spark, data_dir))


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's streaks of consecutive failures and their recovery times."""
    return audit_reports.failure_streaks(_read_audit_events(spark, data_dir))


def audit_error_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by normalized error message, ignoring numbers, case and stack traces."""
    return audit_reports.error_groups(_read_audit_events(spark, data_dir))


def audit_chunk_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the audit log with the landed files to find matching, missing, truncated and unreported chunks."""
    landed_counts = with_record_count(read_table(spark, data_dir, "chunk_files"))
    return audit_reports.reconcile_chunks(
        _read_audit_events(spark, data_dir), landed_counts
    )


def _replay_audit_events(job: StreamJob, data_dir: str) -> None:
    """Replay the archived audit events through `job` in weekly batches."""
    events = _read_audit_events(job.spark, data_dir).select(
        "job_name", "status", "inserted_at"
    )
    replay = Replay(events, load=to_utc_week("inserted_at"))
    replay.feed(job.start(replay.stream))


def stream_job_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest event, success and failure from the audit stream."""
    job = StatusBoardJob(spark, scratch_path(spark, "status-board"))
    _replay_audit_events(job, data_dir)
    return job.result()


def stream_stalled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return start events that have no end event within the 30-second timeout."""
    job = StalledRunsJob(spark, scratch_path(spark, "stalled-runs"))
    _replay_audit_events(job, data_dir)
    return job.alerts()
