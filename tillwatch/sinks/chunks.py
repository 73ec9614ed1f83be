"""Split the source into fixed-size CSV chunks in the landing folder."""

import math
import re
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    expr,
    format_string,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from tillwatch.errors import SourceChangedError
from tillwatch.folders import Folder
from tillwatch.functions.csv import READ_OPTIONS, get_field, format_header, split_fields
from tillwatch.scratch import materialize, scratch_scope
from tillwatch.session import workload_defaults
from tillwatch.sinks.audit_log import FAILURE, SUCCESS, AuditLog
from tillwatch.sinks.text_files import write_numbered_lines
from tillwatch.sources.csv_source import CsvSource, TableSource

CHUNK_ROWS = 10_000
CHUNK_JOB = "CHUNK_WRITE"

# Up to this many chunks, a full shuffle is faster than a two-pass write.
_SMALL_EXPORT_CHUNKS = 4


def count_failed_chunks(report_df: DataFrame) -> int:
    """Count the chunks in an export report that could not be written."""
    return report_df.filter(col("status") == FAILURE).count()


@dataclass(frozen=True)
class ChunkExporter:
    """Writes consecutive chunks of `source` as `<landing>/chunk_<export_id>-<number>/payments.csv`.

    Records are written byte for byte as the source has them, under its trimmed header.
    Names depend only on `export_id` and position, so running an export again finishes it: complete
    chunks stay untouched and the others are written. Another source needs another `export_id`.
    """

    source: CsvSource | TableSource
    landing: str
    audit: AuditLog
    export_id: str = "source"
    chunk_rows: int = CHUNK_ROWS

    def __post_init__(self) -> None:
        if self.chunk_rows < 1:
            raise ValueError("a chunk needs at least one row")
        if not re.fullmatch(r"[\w.-]+", self.export_id, re.ASCII):
            raise ValueError(
                "an export id may hold only letters, digits, dots, dashes and underscores"
            )

    @property
    def chunk_count(self) -> int:
        return math.ceil(self.source.total / self.chunk_rows)

    def claim(self) -> "ChunkExporter":
        """Register the source fingerprint under `export_id`, or raise if a different one is already registered.

        Streaming readers track chunks by path, so they would never load new rows written to an existing path.
        """
        if self.source.total:
            fingerprint = f"{self.source.total} rows in chunks of {self.chunk_rows}, checksum {self.source.checksum}"
            exports_folder = Folder(self.audit.spark, self.landing) / "_exports"
            if not (exports_folder / self.export_id).exists():
                exports_folder.publish_file(self.export_id, fingerprint.encode())
            if (
                stored_fingerprint := exports_folder.read_file(self.export_id).decode()
            ) != fingerprint:
                raise SourceChangedError(
                    f"export {self.export_id} began with {stored_fingerprint}, but now has {fingerprint}; "
                    "give a new delivery an export id of its own"
                )
        return self

    def export(self, chunks: range | None = None) -> DataFrame:
        """Write and audit the given chunks (all by default), returning a report with one row per chunk.

        A chunk that can't be written is reported as FAILURE and doesn't stop the others.
        """
        return self._export(
            self._lines(),
            range(self.chunk_count) if chunks is None else chunks,
            self._confirmed(),
        )

    def export_paced(
        self,
        chunks_per_tick: int = 1,
        tick_seconds: float = 1.0,
        *,
        speed_up: bool = False,
    ) -> Iterator[int]:
        """Export chunks in rate-limited batches to simulate a live feed, yielding each batch's failure count.

        On resume, the first tick checks as many chunks as earlier runs exported. Ticks that elapse while a batch
        is being written are merged into the next batch, which maintains the rate on a busy cluster.
        The records are materialized first, since each tick can skip most of a Parquet table but must scan a
        CSV file in full.

        With `speed_up`, each batch is at least as large as all previous batches combined. The run time for a large
        source then depends on cluster throughput rather than on the tick interval.
        """
        if chunks_per_tick < 1:
            raise ValueError("a tick must release at least one chunk")
        lines = materialize(self._lines())
        audited_df = materialize(self._confirmed())
        first_batch_size = audited_df.count() or chunks_per_tick
        start_time, tick, start = time.monotonic(), 0, 0
        while start < self.chunk_count:
            if tick_seconds:
                time.sleep(
                    max(0.0, start_time + tick * tick_seconds - time.monotonic())
                )
                tick = max(tick, int((time.monotonic() - start_time) / tick_seconds))
            stop = min(
                max(
                    first_batch_size + tick * chunks_per_tick,
                    2 * start if speed_up else 0,
                ),
                self.chunk_count,
            )
            with scratch_scope():
                failure_count = count_failed_chunks(
                    self._export(lines, range(start, stop), audited_df)
                )
            yield failure_count
            tick, start = tick + 1, stop

    def _confirmed(self) -> DataFrame:
        """Return the chunks of this export that the audit table records as successfully written."""
        is_current_export = col("file_path").startswith(
            f"{self.landing}/chunk_{self.export_id}-"
        )
        return (
            self.audit.successes(CHUNK_JOB)
            .filter(is_current_export)
            .select("file_path", "status")
        )

    def _export(
        self, lines: DataFrame, chunks: range, audited_df: DataFrame
    ) -> DataFrame:
        chunk_id = format_string(f"{self.export_id}-%08d", self._chunk_no())
        report_df = self._write(lines, chunks).select(
            self._chunk_no().alias("chunk_no"),
            chunk_id.alias("chunk_id"),
            concat(lit(f"{self.landing}/chunk_"), chunk_id).alias("file_path"),
            when(col("error_message") == "", SUCCESS)
            .otherwise(FAILURE)
            .alias("status"),
            "error_message",
            "row_count",
            "first_seq_no",
            "last_seq_no",
        )
        unaudited_df = report_df.join(audited_df, ["file_path", "status"], "left_anti")
        self.audit.append(unaudited_df.withColumn("job_name", lit(CHUNK_JOB)))
        return report_df

    def _lines(self) -> DataFrame:
        column_names = [name.lower() for name in self.source.names]
        text = col("text").cast("string")
        if "seq_no" not in column_names:
            seq_no = col("row_no")
        elif column_names[0] == "seq_no":
            seq_no = btrim(substring_index(text, ",", 1), lit('"'))
        else:
            seq_no = get_field(split_fields(text), lit(column_names.index("seq_no")))
        seq_no_bounds = [
            seq_no.try_cast("bigint").alias(name)
            for name in ("first_seq_no", "last_seq_no")
        ]
        return self.source.pieces().select(
            "row_no", "row_count", "piece_no", *seq_no_bounds, "text"
        )

    def _write(self, lines: DataFrame, chunks: range) -> DataFrame:
        """Write chunks contained in one partition directly, shuffling only those that span partitions."""
        lines = lines.filter(
            col("row_no").between(
                chunks.start * self.chunk_rows, chunks.stop * self.chunk_rows - 1
            )
        )

        def write_chunks(segments_df: DataFrame) -> DataFrame:
            result_df = write_numbered_lines(
                segments_df,
                self.landing,
                name_format=f"chunk_{self.export_id}-%08d/payments.csv",
                header=format_header(self.source.names),
                file_rows=self.chunk_rows,
                total_rows=self.source.total,
            )
            return materialize(result_df)

        def repartition_by_chunk(segments_df: DataFrame) -> DataFrame:
            sorted_df = segments_df.repartition(self._chunk_no()).sortWithinPartitions(
                "row_no", "piece_no"
            )
            return sorted_df.withColumn("piece_no", expr("0L"))

        if len(chunks) <= _SMALL_EXPORT_CHUNKS:
            return write_chunks(repartition_by_chunk(lines))
        first_pass_df = write_chunks(lines)
        cross_partition_df = first_pass_df.filter("error_message IS NULL")
        return first_pass_df.filter("error_message IS NOT NULL").union(
            write_chunks(repartition_by_chunk(cross_partition_df))
        )

    def _chunk_no(self) -> Column:
        return expr(f"row_no div {self.chunk_rows}")


def read_chunks(spark: SparkSession, landing: str, schema: str) -> DataFrame:
    """Read the exported chunks, adding a `chunk_no` column parsed from the file path."""
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, multiLine=True, **READ_OPTIONS
    )
    with workload_defaults(spark):
        records_df = reader.csv(Folder(spark, landing).create().path)
    chunk_no = regexp_extract("_metadata.file_path", r"-([0-9]+)/[^/]+$", 1).cast(
        "bigint"
    )
    return records_df.withColumn("chunk_no", chunk_no)
