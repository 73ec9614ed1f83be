"""Helpers for run timestamps and event time. All are independent of the session time zone."""

from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    replace,
    timestamp_seconds,
    unix_seconds,
    when,
)

# The time zone and timestamp formats expected by consumers of the gold files.
TIMESTAMP_ZONE = timezone(timedelta(hours=5, minutes=30))
TIMESTAMP_FORMATS = {
    "detectiontime": "%Y-%m-%d %H:%M:%S",
    "starttime": "%Y-%m-%d_%H:%M:%S",
}

# The source's `step` column is the number of hours since this instant.
STEP_ORIGIN = datetime(2025, 1, 1, tzinfo=UTC)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


def build_run_timestamps(
    started_at: datetime | None = None, detected_at: datetime | None = None
) -> dict[str, Column]:
    """Build a detection's two timestamp columns. `started_at` defaults to now, and `detected_at` to `started_at`."""
    started_at = started_at or datetime.now(UTC)
    timestamps = {"detectiontime": detected_at or started_at, "starttime": started_at}
    return {
        name: lit(ts.astimezone(TIMESTAMP_ZONE).strftime(TIMESTAMP_FORMATS[name]))
        for name, ts in timestamps.items()
    }


def format_path_timestamp(starttime: Column) -> Column:
    """Format a run's start time for paths, e.g. 20241226T034603. Some storage systems don't allow colons."""
    return regexp_replace(replace(starttime, lit("_"), lit("T")), "[^A-Za-z0-9]", "")


def step_to_event_time(step: Column) -> Column:
    """Convert a payment's step to its event time. Return null unless the step is one to six digits."""
    hours = when(step.rlike(r"^[0-9]{1,6}\z"), step.try_cast("bigint"))
    return timestamp_seconds(hours * SECONDS_PER_HOUR + int(STEP_ORIGIN.timestamp()))


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_utc_week(timestamp: Column | str) -> Column:
    """Return the UTC week index. Weeks start on Monday, and week 0 contains Thursday, 1 January 1970."""
    return floor((unix_seconds(timestamp) / SECONDS_PER_DAY + 3) / 7)


def truncate_to_utc_day(timestamp: Column | str) -> Column:
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY) * SECONDS_PER_DAY
    )
