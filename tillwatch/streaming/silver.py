"""Streaming jobs that transform bronze rows into silver rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, struct, xxhash64

from tillwatch.operators.cleaning import UNUSED_FIELDS, clean
from tillwatch.operators.findings import action_flags
from tillwatch.schemas import PAIR_KEY, SOURCE_FIELDS
from tillwatch.scratch import materialize, scratch_path
from tillwatch.session import shuffle_partition_conf
from tillwatch.sinks.audit_log import AuditLog
from tillwatch.sinks.tables import BatchTable, SchemaEvolvingTable
from tillwatch.streaming.job import AppendJob, BatchJob, advance_state

_DIGEST_COLUMNS = ["digest_a", "digest_b"]

# Prefer a shuffled hash join to a sort-merge join when every partition of one side is at most this size.
_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": str(64 * 1024 * 1024)
}


class SilverJob(BatchJob):
    """Clean bronze rows and append them to `table`, recording each batch's row count and status in the audit log."""

    def __init__(self, spark: SparkSession, folder: str, audit: AuditLog):
        super().__init__(spark, folder)
        self.audit = audit
        self.table = SchemaEvolvingTable(spark, f"{folder}/table")

    def prepare(self, stream: DataFrame) -> None:
        with self.audit.step("SILVER_CLEAN"):
            self.table.schema = clean(stream).schema

    def transform(self, stream: DataFrame) -> DataFrame:
        # Defer cleaning until the write, so that counting a batch doesn't also parse its values.
        return stream.drop(*UNUSED_FIELDS)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        with self.audit.batch_step(self.folder, batch_no, count_rows=batch.count):
            self.table.append(clean(batch), batch_no)


class UniqueSilverJob(BatchJob):
    """Like `SilverJob`, but deduplicates on the source fields, keeping the first occurrence.

    Spark's state store counts each payment's occurrences indefinitely, keyed by a 16-byte digest. A payment is
    new if all its occurrences so far are in the current batch. The cost of a batch therefore doesn't depend on
    how long ago the originals of its duplicates arrived, or on the length of their fields.
    """

    output_mode = "update"
    schema = "seq_no bigint, load_no int, customer string, gender string, merchant string, amount double"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = BatchTable(spark, f"{folder}/table", self.schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Return the batch's cleaned rows, plus a row with the running `copies` count for each duplicated digest."""
        # xxhash64 skips nulls, so include a null indicator for each field.
        hash_inputs = [
            expr for name in SOURCE_FIELDS for expr in (isnull(name), col(name))
        ]
        hashed_df = stream.withColumns(
            {
                name: xxhash64(lit(seed), *hash_inputs)
                for seed, name in enumerate(_DIGEST_COLUMNS)
            }
        )
        cleaned_df = clean(hashed_df).select(*_DIGEST_COLUMNS, *self.table.schema.names)
        duplicate_counts_df = (
            cleaned_df.groupBy(_DIGEST_COLUMNS)
            .agg(count("*").alias("copies"))
            .filter("copies > 1")
        )
        return cleaned_df.unionByName(duplicate_counts_df, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_no: int) -> None:
        if self.table.has_batch(batch_no):
            advance_state(batch)
            return
        # Stage the batch and read it back in the job's own session, since stateful streams run without AQE.
        path = scratch_path(self.spark, "batch")
        columns = self.table.schema.names
        batch.write.parquet(path)
        staged_df = self.spark.read.schema(batch.schema).parquet(path)
        cleaned_df = staged_df.filter("copies IS NULL").drop("copies")
        duplicate_counts_df = materialize(
            staged_df.filter("copies IS NOT NULL").select(*_DIGEST_COLUMNS, "copies")
        )
        # Most payments are unique and pass through unchanged. Only duplicates are grouped to find the first occurrence.
        arrival_order_struct = struct(*dict.fromkeys(["load_no", "seq_no", *columns]))
        first_occurrences_df = (
            cleaned_df.join(duplicate_counts_df, _DIGEST_COLUMNS)
            .groupBy(_DIGEST_COLUMNS)
            .agg(
                F.min(arrival_order_struct).alias("row"),
                (count("*") == F.max("copies")).alias("is_new"),
            )
            .filter("is_new")
            .select([f"row.{name}" for name in columns])
        )
        self.table.append(
            cleaned_df.join(duplicate_counts_df, _DIGEST_COLUMNS, "left_anti")
            .select(columns)
            .union(first_occurrences_df),
            batch_no,
        )


class TaggingJob(AppendJob):
    """Tag each transaction with the action flags in `detections` for its customer and merchant.

    Flags too large to broadcast are shuffled, with a partition count that scales with `detections`. Each join task
    holds only its own partition of the flags and streams the transactions through, regardless of batch size.
    """

    schema = (
        "seq_no bigint, customer string, merchant string, amount double, "
        "is_upgrade boolean, is_child boolean, dei_needed boolean"
    )

    def __init__(self, spark: SparkSession, folder: str, detections: DataFrame):
        super().__init__(spark, folder)
        self.detections = detections
        self.settings = {**_HASH_JOIN_CONF, **shuffle_partition_conf(detections)}

    def transform(self, stream: DataFrame) -> DataFrame:
        # Materialize one row per join key up front, so batches don't rescan the detections and joins don't fan out.
        flags_df = action_flags(self.detections)
        pair_flags_df = materialize(
            flags_df.filter("is_upgrade OR is_child")
            .groupBy(*PAIR_KEY)
            .agg(
                bool_or("is_upgrade").alias("is_upgrade"),
                bool_or("is_child").alias("is_child"),
            )
        )
        merchant_flags_df = materialize(
            flags_df.filter("dei_needed").select("merchant", "dei_needed").distinct()
        )
        return (
            clean(stream)
            .join(pair_flags_df, list(PAIR_KEY), "left")
            .join(merchant_flags_df, "merchant", "left")
            .select(
                "seq_no",
                "customer",
                "merchant",
                "amount",
                "is_upgrade",
                "is_child",
                "dei_needed",
            )
            .fillna(False)
        )
