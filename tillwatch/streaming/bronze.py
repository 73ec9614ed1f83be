"""Ingest records from the landing folder into bronze exactly once, as raw strings."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    arrays_overlap,
    col,
    count,
    count_if,
    desc,
    explode,
    left,
    length,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillwatch.schemas import SOURCE_FIELDS, quoted
from tillwatch.session import workload_defaults
from tillwatch.sinks.audit_log import FAILURE, AuditLog
from tillwatch.sinks.tables import BatchTable, SchemaEvolvingTable
from tillwatch.sources import landing
from tillwatch.streaming.job import BatchJob

# Schema evolution limits: the number of columns added to bronze and the length of their names.
MAX_ADDED_COLUMNS = 100
_MAX_COLUMN_NAME_LENGTH = 128

# Names of the metadata columns that are added when a table is read.
_RESERVED_COLUMNS = ("batch_no", "data_file", "_metadata")

# Data locality barely helps when reading small files, but looking up block locations takes much of the listing time.
_FAST_LISTING_CONF = {"spark.sql.sources.ignoreDataLocality": "true"}


class BronzeJob(BatchJob):
    """Loads a stream of landed files into `table`, records their headers in `headers`, and audits each batch.

    The schema evolves without stopping the stream: a new header name is added as a string column, up to
    `max_added_columns`. The header must contain at least one source field, because a headerless file's first
    transaction would otherwise be mistaken for column names. Rejected names are reported in the audit log, and
    their values are stored in the `other_fields` map.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        audit: AuditLog,
        max_added_columns: int = MAX_ADDED_COLUMNS,
    ):
        super().__init__(spark, folder)
        self.audit = audit
        self.most_added = max_added_columns
        self.table = SchemaEvolvingTable(
            spark, f"{folder}/table", landing.RECORDS_SCHEMA
        )
        self.headers = BatchTable(spark, f"{folder}/headers", landing.HEADERS_SCHEMA)

    def run(self, stream: DataFrame, interval_seconds: float = 0) -> None:
        with workload_defaults(self.spark, _FAST_LISTING_CONF):
            super().run(stream, interval_seconds)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        get_files = cache(lambda: landing.LandedFiles.of_batch(batch))

        def store_headers() -> int:
            self.headers.append(get_files().headers(), batch_no)
            return self.headers.batch(batch_no).agg(F.sum("row_count")).first()[0] or 0

        with self.audit.batch_step(self.folder, batch_no, count_rows=store_headers):
            self.table.append(
                get_files().records(self._columns_to_add(batch_no)), batch_no
            )

    def _columns_to_add(self, batch_no: int) -> list[str]:
        """Return the previously added columns, followed by this batch's new columns by descending file count."""
        schema = self.table.schema_at(batch_no - 1)
        added = self.added_columns(schema)
        used_names = {name.upper() for name in (*schema.names, *_RESERVED_COLUMNS)}
        is_header = arrays_overlap("names", lit(list(SOURCE_FIELDS)))
        new_names_df = (
            self.headers.batch(batch_no)
            .select(
                "names",
                explode(array_except("names", lit([*SOURCE_FIELDS, *added, ""]))).alias(
                    "name"
                ),
            )
            .groupBy(left("name", lit(_MAX_COLUMN_NAME_LENGTH + 1)).alias("name"))
            .agg(
                count_if(is_header & (length("name") <= _MAX_COLUMN_NAME_LENGTH)).alias(
                    "files"
                )
            )
            .orderBy(desc("files"), "name")
        )
        rejected = []
        for name, file_count in new_names_df.take(self.most_added + len(used_names)):
            if (
                file_count
                and name.upper() not in used_names
                and len(added) < self.most_added
            ):
                added.append(name)
                used_names.add(name.upper())
            else:
                rejected.append(name)
        if rejected:
            message = f"header names that are kept in other_fields only, such as {rejected[:5]}"
            key = self.audit.key_for(self.folder, batch_no, "columns")
            self.audit.log(
                "BRONZE_COLUMNS",
                FAILURE,
                key=key,
                file_path=self.folder,
                error_message=message,
            )
        return added

    def added_columns(self, schema: StructType | None = None) -> list[str]:
        """Return the columns added by schema evolution, in the order they were added."""
        names = (schema or self.table.schema).names
        return names[names.index("rescued") + 1 :]

    def rescued_rows(self) -> DataFrame:
        """Return the raw lines that had too few or too many fields."""
        reason = when(col("field_count") < col("header_count"), "too_few").otherwise(
            "too_many"
        )
        rescued_df = (
            self.table.read()
            .filter("rescued.raw_line IS NOT NULL")
            .select("chunk_id", "rescued.*")
        )
        return rescued_df.withColumn("reason", reason)

    def loaded_files(self) -> DataFrame:
        """Return each chunk's `row_count` in bronze and the `batch_no` that loaded it."""
        counts_df = (
            self.table.history()
            .groupBy("chunk_id", "batch_no")
            .agg(count("*").alias("row_count"))
        )
        return counts_df.select("chunk_id", "row_count", "batch_no")

    def schema_history(self) -> DataFrame:
        """Return the file count, first landing time and non-null value count in bronze for each header name."""
        header_stats_df = (
            self.headers.read()
            .select(
                explode(array_distinct(array_remove("names", ""))).alias("column_name"),
                "landed_at",
            )
            .groupBy("column_name")
            .agg(
                count("*").alias("file_count"),
                F.min("landed_at").alias("first_landed_at"),
            )
        )
        bronze_df = self.table.read()
        columns = [*SOURCE_FIELDS, *self.added_columns()]
        counts_map = map_from_arrays(
            lit(columns), array(*(count(quoted(name)) for name in columns))
        )
        column_counts_df = bronze_df.agg(counts_map.alias("counts")).selectExpr(
            "explode(counts) AS (column_name, value_count)"
        )
        other_counts_df = (
            bronze_df.select(explode("other_fields")).groupBy("key").agg(count("value"))
        )
        counts_df = (
            column_counts_df.union(other_counts_df)
            .groupBy("column_name")
            .agg(F.sum("value_count").alias("value_count"))
        )
        return header_stats_df.join(counts_df, "column_name", "left").select(
            "column_name",
            (~col("column_name").isin(*SOURCE_FIELDS)).alias("added"),
            "file_count",
            "first_landed_at",
            zeroifnull("value_count").alias("value_count"),
        )


class ArchivingBronzeJob(BronzeJob):
    """A bronze job that archives loaded chunks every `tidy_every` batches, so each trigger lists only recent files."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        audit: AuditLog,
        landing_folder: str,
        tidy_every: int,
    ):
        super().__init__(spark, folder, audit)
        self.landing_folder = landing_folder
        self.tidy_every = tidy_every

    def process(self, batch: DataFrame, batch_no: int) -> None:
        # Earlier batches are committed, so their files are never read again.
        if batch_no and batch_no % self.tidy_every == 0:
            loaded_df = self.headers.between(batch_no - self.tidy_every, batch_no - 1)
            landing.set_aside(loaded_df.select("path"), self.landing_folder)
        super().process(batch, batch_no)
