"""Helpers that load the archived tables as inputs for the predefined jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.cleaning import clean
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.schemas import REQUIRED_COLUMNS, require_columns
from tillwatch.scratch import scratch_path
from tillwatch.sinks.gold import GoldFolder
from tillwatch.sinks.restore import restore_landing
from tillwatch.sources.csv_source import write_source
from tillwatch.sources.parquet import read_table
from tillwatch.streaming.replay import Replay

# Run timestamp for detections over the archive: the end of the quarter it covers.
ARCHIVE_RUN_AT = datetime(2025, 4, 1, tzinfo=UTC)


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_bronze(spark, data_dir))


def replay_bronze(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    """Return a replay that streams the transactions by load, with the required columns plus `columns`."""
    bronze = require_columns(read_bronze(spark, data_dir))
    return Replay(bronze.select("load_no", *columns, *REQUIRED_COLUMNS))


def source_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the transactions as a compressed source CSV and return its path."""
    return write_source(
        read_bronze(spark, data_dir), scratch_path(spark, "source"), compressed=True
    )


def new_lakehouse(spark: SparkSession, **settings) -> Lakehouse:
    return Lakehouse(spark, scratch_path(spark, "lakehouse"), **settings)


def landed_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse and restore the archived chunk files to its landing folder."""
    lakehouse = new_lakehouse(spark)
    restore_landing(read_table(spark, data_dir, "chunk_files"), lakehouse.landing)
    return lakehouse


def new_gold(spark: SparkSession) -> GoldFolder:
    return GoldFolder(spark, scratch_path(spark, "gold"))
