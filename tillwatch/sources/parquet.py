"""Batch and streaming readers for Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from tillwatch.folders import Folder
from tillwatch.functions.text import unescape_path
from tillwatch.schemas import DETECTION_COLUMNS, string_schema
from tillwatch.session import workload_defaults

# By default, Spark's file streams silently skip subfolders and files more than a week older than the newest file.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_legacy_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Read legacy exports, one `<file_name>.parquet` table each, into a single DataFrame with a `file_name` column.

    Some exports have an extra `rn` column. Declaring it avoids reading every Parquet footer to merge schemas.
    """
    reader = spark.read.schema(f"{string_schema(DETECTION_COLUMNS)}, rn int").option(
        "recursiveFileLookup", "true"
    )
    with workload_defaults(spark):
        df = reader.parquet(folder)
    escaped_name = regexp_extract(
        "_metadata.file_path", r"/(?:file_name=)?([^/]*)\.parquet/[^/]+$", 1
    )
    return df.withColumn("file_name", unescape_path(escaped_name))


def parquet_stream(
    folder: Folder, schema: str | StructType, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders, reading at most `max_files` per micro-batch."""
    limit = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return (
        folder.spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS, **limit)
        .parquet(folder.create().path)
    )
