"""Job reports built from the audit table. Audit events may be duplicated and have no run ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    shiftleft,
    shiftright,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tillwatch.functions.text import error_signature
from tillwatch.functions.times import MICROS_PER_SECOND, to_utc_date
from tillwatch.operators.ordering import with_running_aggregates
from tillwatch.sinks.audit_log import AUDIT_TYPES, FAILURE, STARTED, SUCCESS

# Tie-break order for a job's events with the same timestamp.
STATUS_ORDER = (STARTED, FAILURE, SUCCESS)

_BUCKET_MICROS = 60 * MICROS_PER_SECOND


def event_key() -> Column:
    """Encode an event's timestamp and status as an integer sort key, with the status in the low two bits."""
    return shiftleft(unix_micros("inserted_at"), 2) + array_position(
        lit(list(STATUS_ORDER)), col("status")
    )


def decode_event_time(key: Column) -> Column:
    """Extract the timestamp from an `event_key`."""
    return timestamp_micros(shiftright(key, 2))


def decode_event_status(key: Column) -> Column:
    """Extract the status from an `event_key`."""
    return get(lit(list(STATUS_ORDER)), key.bitwiseAND(3).cast("int") - 1)


def _distinct_events(audit: DataFrame, *statuses: str) -> DataFrame:
    return (
        audit.filter(col("status").isin(*statuses))
        .select("job_name", "status", "inserted_at")
        .distinct()
    )


def _with_next_event_key(events: DataFrame, condition: Column) -> DataFrame:
    """Add `next_key`, the key of the job's next event matching `condition`. Buckets by minute to limit skew."""
    return with_running_aggregates(
        events,
        {"next_key": when(condition, event_key())},
        keys=["job_name"],
        position=-event_key(),
        section=expr(f"-unix_micros(inserted_at) div {_BUCKET_MICROS}"),
        aggregate=F.min,
        include_current=False,
    )


def run_durations(audit: DataFrame) -> DataFrame:
    """Return one run per start event. A run is finished only if the job's next event is a success or failure."""
    next_key = col("next_key")
    end_key = when(decode_event_status(next_key) != STARTED, next_key)
    return (
        _with_next_event_key(_distinct_events(audit, *STATUS_ORDER), lit(True))
        .filter(col("status") == STARTED)
        .select(
            "job_name",
            col("inserted_at").alias("started_at"),
            coalesce(decode_event_status(end_key), lit("UNFINISHED")).alias("outcome"),
            decode_event_time(end_key).alias("ended_at"),
        )
        .withColumn("duration_us", unix_micros("ended_at") - unix_micros("started_at"))
    )


def failure_streaks(audit: DataFrame) -> DataFrame:
    """Return each job's streaks of consecutive failures, grouped by the next success event."""
    return (
        _with_next_event_key(
            _distinct_events(audit, FAILURE, SUCCESS), col("status") == SUCCESS
        )
        .filter(col("status") == FAILURE)
        .groupBy("job_name", "next_key")
        .agg(
            F.min("inserted_at").alias("first_failed_at"),
            F.max("inserted_at").alias("last_failed_at"),
            count("*").alias("failure_count"),
        )
        .withColumn("recovered_at", decode_event_time(col("next_key")))
        .drop("next_key")
    )


def daily_summary(audit: DataFrame) -> DataFrame:
    """Return event counts, rows processed and failure rate per job and UTC day."""
    status = col("status")
    return (
        audit.select(*AUDIT_TYPES)
        .distinct()
        .groupBy("job_name", to_utc_date("inserted_at").alias("audit_date"))
        .agg(
            count("*").alias("event_count"),
            count_if(status == STARTED).alias("started_count"),
            count_if(status == SUCCESS).alias("success_count"),
            count_if(status == FAILURE).alias("failure_count"),
            zeroifnull(F.sum(when(status == SUCCESS, col("row_count")))).alias(
                "rows_processed"
            ),
        )
        .withColumn(
            "failure_rate",
            try_divide("failure_count", col("success_count") + col("failure_count")),
        )
    )


def error_groups(audit: DataFrame) -> DataFrame:
    """Group failures by error message signature."""
    return (
        audit.filter(col("status") == FAILURE)
        .select(*AUDIT_TYPES)
        .distinct()
        .groupBy(error_signature(col("error_message")).alias("signature"))
        .agg(
            count("*").alias("failure_count"),
            count_distinct("job_name").alias("job_count"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
        )
    )


def reconcile_chunks(audit: DataFrame, landed: DataFrame) -> DataFrame:
    """Reconcile the row count in each chunk's latest success event with its `row_count` in `landed`."""
    success_report = when(col("status") == SUCCESS, struct("inserted_at", "row_count"))
    latest_reports = (
        audit.filter(col("chunk_id") != "")
        .groupBy("chunk_id")
        .agg(F.max(success_report).alias("report"))
    )
    has_file = col("landed_rows").isNotNull()
    has_report = col("report").isNotNull()
    verdict = (
        when(col("landed_rows") == col("reported_rows"), "match")
        .when(has_file & has_report, "mismatch")
        .when(has_file, "unreported")
        .when(has_report, "lost")
        .otherwise("failed")
    )
    return (
        landed.select("chunk_id", col("row_count").alias("landed_rows"))
        .join(latest_reports, "chunk_id", "full")
        .withColumn("reported_rows", col("report.row_count").cast("bigint"))
        .select("chunk_id", "landed_rows", "reported_rows", verdict.alias("verdict"))
    )
