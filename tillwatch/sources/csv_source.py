"""Read and write the CSV source, a single file or a folder of files, with fallback to a standby copy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from tillwatch.errors import SourceUnavailableError
from tillwatch.functions import csv
from tillwatch.operators.ordering import NumberedRows
from tillwatch.schemas import quoted
from tillwatch.session import shuffle_partition_conf, workload_defaults
from tillwatch.sinks.audit_log import FAILURE, SUCCESS, AuditLog, format_error
from tillwatch.sources.split_csv import SplitCsv


def write_source(
    payments: DataFrame,
    path: str,
    order_by: str = "seq_no",
    *,
    compressed: bool = False,
) -> str:
    """Write a table as source CSV files, with file names and lines sorted by `order_by`. Gzip them if `compressed`.

    Rows are serialized before sorting because a CSV line takes half the space of its separate fields.
    """
    spark = payments.sparkSession
    header = csv.format_header(payments.columns)
    with workload_defaults(spark, shuffle_partition_conf(payments)):
        if payments.isEmpty():
            output_df = spark.range(1, numPartitions=1).select(lit(header))
        else:
            line = csv.format_csv_line([quoted(name) for name in payments.columns])
            sorted_lines = payments.select(
                col(order_by).alias("position"), line.alias("line")
            ).orderBy("position")
            # The lower 33 bits are the row index within a partition, and each partition is written to one file.
            is_first_row = monotonically_increasing_id() % 2**33 == 0
            output_df = sorted_lines.select(
                concat_ws("\n", when(is_first_row, header), "line")
            )
        output_df.write.options(
            maxRecordsPerFile=0, **(csv.FAST_GZIP_OPTIONS if compressed else {})
        ).text(path)
    return path


class CsvSource(SplitCsv):
    """The raw records of a CSV source. `names` holds the trimmed column names, which must match across all files."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, [path])
        file_by_header = {
            tuple(csv.parse_header(file.header)): file.file
            for file in reversed(self.files)
        }
        if len({tuple(map(str.lower, names)) for names in file_by_header}) > 1:
            raise ValueError(
                f"these files have different headers: {', '.join(file_by_header.values())}"
            )
        self.names: Sequence[str] = (
            csv.parse_header(self.files[0].header) if self.files else []
        )

    def rows(self) -> DataFrame:
        """Return each record's string fields and `row_no`. `raw_line` is set for records with the wrong field count."""
        line = csv.strip_carriage_return(col("text"))
        records = (
            self.records()
            .withColumn("text", line)
            .withColumn("fields", csv.split_fields(col("text")))
        )
        fields = [
            csv.get_field(col("fields"), lit(index)).alias(name)
            for index, name in enumerate(self.names)
        ]
        raw_line = when(size("fields") != len(self.names), col("text")).alias(
            "raw_line"
        )
        return records.select(*fields, "row_no", raw_line)


class TableSource:
    """Adapts a table's numbered rows to the `CsvSource` interface used by chunk exports."""

    def __init__(self, numbered_rows: NumberedRows):
        self._rows = numbered_rows.rows
        self.total = numbered_rows.total
        self.names = [name for name in self._rows.columns if name != "row_no"]

    @property
    def checksum(self) -> int:
        return self._rows.agg(bit_xor(xxhash64("row_no", self._text()))).first()[0]

    def pieces(self) -> DataFrame:
        return self._rows.select(
            "row_no", expr("1L AS row_count"), expr("0L AS piece_no"), self._text()
        )

    def _text(self) -> Column:
        return (
            csv.format_csv_line([quoted(name) for name in self.names])
            .cast("binary")
            .alias("text")
        )


def load_source(
    spark: SparkSession, primary: str, standby: str | None = None, *, audit: AuditLog
) -> CsvSource:
    """Read the primary source, falling back to the standby if it is unreadable or empty. Audit each attempt."""
    errors = []

    def try_read(job_name: str, path: str) -> CsvSource | None:
        try:
            source = CsvSource(spark, path)
        except Exception as error:
            errors.append(f"{path}: {format_error(error)}")
            audit.log(
                job_name, FAILURE, file_path=path, error_message=format_error(error)
            )
            return None
        audit.log(job_name, SUCCESS, file_path=path, row_count=source.total)
        return source

    source = try_read("SOURCE_READ", primary)
    if standby and (source is None or source.total == 0):
        source = try_read("FALLBACK_READ", standby)
    if source is None:
        raise SourceUnavailableError(
            "no copy of the source could be read\n" + "\n".join(errors)
        )
    return source
