"""Validation checks for chunk files, given as a DataFrame with one row per file and its text in `content`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    trim,
    when,
)

from tillwatch.functions import csv
from tillwatch.functions.text import to_integer, to_number
from tillwatch.schemas import REQUIRED_COLUMNS
from tillwatch.scratch import materialize
from tillwatch.session import task_slots

# Ordered from narrowest to widest. A column is inferred as the widest type any of its values requires.
_TYPES = ("bigint", "double", "string")

# Lines from files above this size are repartitioned across tasks before type inference.
_LARGE_FILE_BYTES = 256 * 1024


def _with_lines(chunk_files: DataFrame) -> DataFrame:
    return chunk_files.withColumn("lines", csv.split_lines(col("content")))


def _header_line() -> Column:
    return csv.strip_carriage_return(get("lines", 0))


def with_record_count(chunk_files: DataFrame) -> DataFrame:
    """Add each file's non-blank `lines` and its `row_count`, which excludes the header."""
    return _with_lines(chunk_files).withColumn(
        "row_count", expr("bigint(greatest(size(lines) - 1, 0))")
    )


def check_required_columns(chunk_files: DataFrame) -> DataFrame:
    """Report the required columns missing from each file's header."""
    header_columns = csv.column_names(coalesce(_header_line(), lit("")))
    missing_columns = array_join(
        array_except(lit(list(REQUIRED_COLUMNS)), header_columns), ","
    )
    return (
        with_record_count(chunk_files)
        .withColumn("missing_columns", missing_columns)
        .select(
            "chunk_id",
            "missing_columns",
            (col("missing_columns") == "").alias("accepted"),
            "row_count",
        )
    )


def _narrowest_type(value: Column) -> Column:
    return (
        when(to_integer(value).isNotNull(), 0)
        .when(to_number(value).isNotNull(), 1)
        .when(value.isNotNull(), 2)
    )


def _records_with_header(chunk_files: DataFrame) -> DataFrame:
    """Explode files into one row per record. A file with no records yields one row with a null `line`."""
    files = _with_lines(chunk_files).withColumn(
        "header", csv.split_fields(_header_line())
    )
    return files.select(
        "chunk_id",
        "header",
        explode_outer(F.slice("lines", 2, size("lines"))).alias("line"),
    )


def infer_column_types(chunk_files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file."""
    is_large = octet_length("content") > _LARGE_FILE_BYTES
    large_file_records = _records_with_header(chunk_files.filter(is_large)).repartition(
        task_slots(chunk_files.sparkSession)
    )
    records = (
        _records_with_header(chunk_files.filter(~is_large))
        .union(large_file_records)
        .withColumn("line", csv.strip_carriage_return(col("line")))
        .withColumn("fields", csv.split_fields(col("line")))
    )
    cells = records.select(
        "chunk_id", "fields", posexplode("header").alias("index", "name")
    )
    widest_type = get(lit(list(_TYPES)), F.max(_narrowest_type(col("value"))))
    return (
        cells.withColumn("value", csv.get_field(col("fields"), col("index")))
        .groupBy(
            "chunk_id",
            (col("index") + 1).alias("column_no"),
            trim("name").alias("column_name"),
        )
        .agg(
            count("value").alias("value_count"),
            coalesce(widest_type, lit("string")).alias("inferred_type"),
        )
    )


def find_duplicate_files(chunk_files: DataFrame) -> DataFrame:
    """Return files with records that duplicate an earlier file. Only SHA-256 digests are shuffled, not contents."""
    digests = materialize(
        with_record_count(chunk_files).select(
            "chunk_id", "landed_at", "row_count", sha2("content", 256).alias("sha")
        )
    ).filter("row_count > 0")
    originals = materialize(
        digests.groupBy("sha")
        .agg(
            F.min(struct("landed_at", "chunk_id"))["chunk_id"].alias(
                "original_chunk_id"
            ),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    return (
        digests.join(originals, "sha")
        .filter("chunk_id != original_chunk_id")
        .select("chunk_id", "original_chunk_id", "landed_at", "row_count")
    )
