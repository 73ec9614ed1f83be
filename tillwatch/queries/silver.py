"""Bronze-to-silver jobs and data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from tillwatch.operators import quality
from tillwatch.plans.maintenance import load_strict_silver
from tillwatch.queries.inputs import read_bronze, read_silver, replay_bronze
from tillwatch.scratch import scratch_path
from tillwatch.sinks.audit_log import AuditLog
from tillwatch.sinks.tables import DEFAULT_FILE_BYTES, BatchTable
from tillwatch.sources.parquet import read_table
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.silver import SilverJob, TaggingJob, UniqueSilverJob


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silver in one batch without persisting it: strip apostrophes from IDs and cast amounts to numbers."""
    return read_silver(spark, data_dir)


def _run_silver_job(spark: SparkSession, data_dir: str) -> SilverJob:
    audit = AuditLog(spark, scratch_path(spark, "audit"))
    job = SilverJob(spark, scratch_path(spark, "silver"), audit)
    with audit.step("BRONZE_SCAN"):
        replay = Replay(read_bronze(spark, data_dir))
    with audit.step("SILVER_APPEND"):
        replay.feed(job.start(replay.stream))
    return job


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions into a silver table, auditing the read, clean and write steps."""
    return _run_silver_job(spark, data_dir).table.read()


def stream_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each load into silver as one micro-batch and return the per-batch audit events."""
    events = _run_silver_job(spark, data_dir).audit.read()
    return events.filter(col("job_name").startswith("WRITE_BATCH_")).drop(
        "chunk_id", "file_path"
    )


def silver_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the loads into silver and list the table versions with their added and cumulative row counts."""
    return _run_silver_job(spark, data_dir).table.growth()


def silver_compaction(
    spark: SparkSession, data_dir: str, file_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact the small files that streaming writes to silver; return each load's control totals and file counts."""
    table = _run_silver_job(spark, data_dir).table

    def count_files_per_load(column: str) -> DataFrame:
        return (
            table.history()
            .groupBy("load_no")
            .agg(count_distinct("data_file").alias(column))
        )

    files_before = count_files_per_load("files_before")
    table.compact(file_bytes)
    return (
        quality.load_control_totals(table.read())
        .join(files_before, "load_no")
        .join(count_files_per_load("files_after"), "load_no")
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a validated silver table and return the rows quarantined for an invalid merchant, customer or amount."""
    silver, quarantine = (
        BatchTable(spark, scratch_path(spark, name))
        for name in ("silver", "quarantine")
    )
    load_strict_silver(read_bronze(spark, data_dir), silver, quarantine)
    return quarantine.read().select(
        "seq_no", "load_no", "reason", "customer", "merchant", "amount"
    )


def stream_drop_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions into silver, deduplicating resent rows regardless of how late they arrive."""
    replay = Replay(read_bronze(spark, data_dir))
    job = UniqueSilverJob(spark, scratch_path(spark, "silver"))
    replay.feed(job.start(replay.stream))
    return job.table.read()


def stream_tag_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag incoming transactions with the actions already exported for their customer and merchant."""
    replay = replay_bronze(spark, data_dir, "seq_no")
    job = TaggingJob(
        spark,
        scratch_path(spark, "tagged"),
        read_table(spark, data_dir, "gold_detections"),
    )
    replay.feed(job.start(replay.stream))
    return job.result()


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, invalid and usable values per load and required column."""
    return quality.quality_report(read_bronze(spark, data_dir))


def gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers recorded as both male and female, whom the DEI pattern counts twice."""
    return quality.gender_conflicts(read_silver(spark, data_dir))
