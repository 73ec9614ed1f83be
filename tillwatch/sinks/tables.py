"""Parquet tables written in numbered steps.

A step is a streaming micro-batch or a job run. Each step is published atomically under its number, and publishing
an existing number is a no-op. This makes writes idempotent, so an interrupted job can be replayed safely.
"""

import json
import math
import time
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tillwatch.folders import Folder, OwnFolder
from tillwatch.operators.ordering import with_running_aggregates
from tillwatch.schemas import empty_dataframe
from tillwatch.sinks.stores import PartitionedStore

# Matches Spark's default input partition size (`spark.sql.files.maxPartitionBytes`).
DEFAULT_FILE_BYTES = 128 * 1024 * 1024

_BATCHES_PER_GROUP = 100_000
_LEFT_IN_PLACE_FILE = "_left_in_place.json"
_SCHEMA_FILE = "_schema.json"


def repartition_small_result(df: DataFrame) -> DataFrame:
    """Rebalance the small result of a large scan so that its tasks don't each write a tiny file."""
    return df.hint("rebalance")


def plan_compaction_runs(count: int, fan_in: int) -> list[tuple[int, int]]:
    """Return the (level, run number) pairs of the fewest runs that cover `count` items, oldest first.

    Run r at level l covers `fan_in`^l items, starting at index r * `fan_in`^l.
    """
    runs, level = [], 0
    while count:
        runs[:0] = [(level, run_no) for run_no in range(count - count % fan_in, count)]
        count, level = count // fan_in, level + 1
    return runs


class VersionedFolder:
    """A folder of `version=N` subfolders in which newer versions supersede older ones.

    A superseded version stays readable for `retention_seconds`, which defaults to the session's
    `spark.tillwatch.retentionSeconds`, or one hour if unset. It is then deleted, but only if this run wrote it.
    The latest two versions are always retained for replays.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention_seconds: float | None = None
    ):
        self.folder = Folder(spark, path)
        if retention_seconds is None:
            retention_seconds = float(
                spark.conf.get("spark.tillwatch.retentionSeconds", "3600")
            )
        self.retention_seconds = retention_seconds
        self._written: deque[tuple[OwnFolder, float]] = deque()

    def __getitem__(self, version: int) -> Folder:
        return self.folder / f"version={version}"

    def latest(self, before: int | None = None) -> int | None:
        if before is not None and self[before - 1].exists():
            return before - 1
        return max(
            (
                v
                for v in self.folder.numbered("version")
                if before is None or v < before
            ),
            default=None,
        )

    def publish(self, version: int, write_fn: Callable[[Folder], object]) -> bool:
        """Publish a version written by `write_fn`. Return False without calling it if the version already exists."""
        if self[version].exists():
            return False
        with self.folder.publishing(f"version={version}") as staging:
            write_fn(staging)
        now = time.monotonic()
        self._written.append((staging, now))
        while (
            len(self._written) > 2
            and now - self._written[1][1] >= self.retention_seconds
        ):
            self._written.popleft()[0].remove()
        return True


class SnapshotTable:
    """A table that each step replaces with a full snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        retention_seconds: float | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.versions = VersionedFolder(spark, path, retention_seconds)

    def write(self, df: DataFrame, version: int) -> bool:
        return self.versions.publish(
            version, lambda staging: df.write.parquet(staging.path)
        )

    def at(self, version: int | None) -> DataFrame:
        """Return the snapshot for `version`, or an empty DataFrame if it is None."""
        if version is None:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.versions[version].path)

    def before(self, version: int) -> DataFrame:
        """Return the latest snapshot before `version`, even if `version` has since been written."""
        return self.at(self.versions.latest(before=version))

    def read(self) -> DataFrame:
        return self.at(self.versions.latest())


class StoredValue:
    """A number, string or small dict that a stream persists between steps."""

    def __init__(self, spark: SparkSession, path: str):
        self.versions = VersionedFolder(spark, path)

    def before(self, version: int) -> int | str | dict | None:
        latest = self.versions.latest(before=version)
        return (
            None
            if latest is None
            else json.loads(self.versions[latest].read_file("value.json"))
        )

    def change_to(self, value: int | str | dict, version: int) -> bool:
        """Persist `value` for later steps. Return whether it differs from the value before `version`."""
        if value == self.before(version):
            return False
        self.versions.publish(
            version,
            lambda staging: staging.write_file(
                "value.json", json.dumps(value).encode()
            ),
        )
        return True


class HighWaterMark(StoredValue):
    """A monotonically increasing value, such as the latest event time seen by a stream."""

    def raise_to(self, value: int | None, version: int) -> int | None:
        """Advance the high-water mark to `value` if that is higher, and return the resulting mark."""
        current_mark = self.before(version)
        if value is None or (current_mark is not None and value <= current_mark):
            return current_mark
        self.change_to(value, version)
        return value


class BatchTable(PartitionedStore):
    """An append-only table with one `batch_no=N` partition per step.

    `spark.read.parquet(path)` returns the batches as originally appended, provided none has been deleted.
    `read` uses compacted copies where available. These are in a hidden folder, so readers never see duplicates.
    """

    side_files = (_LEFT_IN_PLACE_FILE, _SCHEMA_FILE)

    def __init__(
        self, spark: SparkSession, path: str, schema: str | StructType | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._compacted = self.folder / "_compacted"

    @property
    def schema(self) -> StructType:
        """The declared schema, or the schema inferred from the latest batch if none was declared."""
        if self._schema is None:
            batch_numbers = self.batch_numbers()
            if not batch_numbers:
                raise FileNotFoundError(f"{self.folder} holds no batches")
            self._schema = self.spark.read.parquet(
                self._batch(batch_numbers[-1]).path
            ).schema
        return self._schema

    def _batch(self, batch_no: int) -> Folder:
        return self.folder / f"batch_no={batch_no}"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(
            StructType(list(self.schema)).add("batch_no", "long")
        )

    def has_batch(self, batch_no: int) -> bool:
        return self._batch(batch_no).exists()

    def batch_numbers(self, after: int | None = None) -> list[int]:
        return [
            batch_no
            for batch_no in self.folder.numbered("batch_no")
            if after is None or batch_no > after
        ]

    def append(self, df: DataFrame, batch_no: int) -> bool:
        """Write `df` as batch `batch_no`. Return False without evaluating it if the batch already exists."""
        if self.has_batch(batch_no):
            return False
        with self.folder.publishing(f"batch_no={batch_no}") as staging:
            self._write(df, staging)
        return True

    def _write(self, df: DataFrame, staging: Folder) -> None:
        df.write.parquet(staging.path)

    def batch(self, batch_no: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._batch(batch_no).path)

    def batches(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the given batches from their original partitions, including the `batch_no` column."""
        paths = [self._batch(batch_no).path for batch_no in batch_numbers]
        return (
            self._reader().option("basePath", self.folder.create().path).parquet(*paths)
        )

    def between(self, first: int, last: int) -> DataFrame:
        """Read batches `first` to `last` inclusive. Lists the table's partitions only if one of them was deleted."""
        folders = [self._batch(batch_no) for batch_no in range(first, last + 1)]
        if all(folder.exists() for folder in folders):
            return self.spark.read.schema(self.schema_at(last)).parquet(
                *map(str, folders)
            )
        return (
            self.history()
            .filter(col("batch_no").between(first, last))
            .drop("batch_no", "data_file")
        )

    def schema_at(self, batch_no: int) -> StructType:
        """Return the table schema as of `batch_no`."""
        return self.schema

    def history(self) -> DataFrame:
        """Return all rows with their originating `batch_no` and current `data_file`."""
        compactions = self._compacted.numbered("through")
        last_compacted = max(compactions, default=None)
        data_file = col("_metadata.file_path")
        uncompacted = self.batches(
            self._left_in_place(last_compacted)
            + self.batch_numbers(after=last_compacted)
        )
        if not compactions:
            return uncompacted.withColumn("data_file", data_file)
        compacted = self._reader().parquet(
            *[f"{self._compacted}/through={last}" for last in compactions]
        )
        return compacted.withColumn("data_file", data_file).unionByName(
            uncompacted.withColumn("data_file", data_file)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those from batches earlier than `before`."""
        df = (
            self.history()
            if before is None
            else self.history().filter(col("batch_no") < before)
        )
        return df.drop("batch_no", "data_file")

    def growth(self) -> DataFrame:
        """Return `added_rows` and the cumulative `total_rows` for each non-empty batch."""
        return with_running_aggregates(
            self.history().groupBy("batch_no").agg(F.count("*").alias("added_rows")),
            {"total_rows": col("added_rows")},
            keys=[],
            position=col("batch_no"),
            section=expr(f"batch_no div {_BATCHES_PER_GROUP}"),
        )

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Compact the batches appended since the last compaction into files of about `file_bytes` each.

        Batches whose files average at least half that size are skipped. The original partitions of compacted
        batches are retained for active readers and are then listed by `superseded`.
        """
        last_compacted = max(self._compacted.numbered("through"), default=None)
        sizes = {
            batch_no: self._batch(batch_no).size()
            for batch_no in self.batch_numbers(after=last_compacted)
        }
        to_compact = {
            no: size
            for no, size in sizes.items()
            if 2 * size < self._batch(no).file_count() * file_bytes
        }
        if not to_compact:
            return
        df = self.batches(list(to_compact))
        num_files = math.ceil(sum(to_compact.values()) / file_bytes)
        if num_files <= df.rdd.getNumPartitions():
            compacted = df.coalesce(num_files)
        else:
            with_file_path = df.withColumn("_file", col("_metadata.file_path"))
            compacted = with_file_path.repartitionByRange(
                num_files, "batch_no", "_file"
            ).drop("_file")
        skipped_batches = self._left_in_place(last_compacted) + sorted(
            sizes.keys() - to_compact.keys()
        )
        with self._compacted.publishing(f"through={max(sizes)}") as staging:
            compacted.write.parquet(staging.path)
            staging.write_file(
                _LEFT_IN_PLACE_FILE, json.dumps(skipped_batches).encode()
            )

    def superseded(self) -> list[str]:
        """List the batch folders copied by compaction, excluding the latest batch. Only these are safe to delete."""
        last_compacted = max(self._compacted.numbered("through"), default=None)
        skipped_batches = set(self._left_in_place(last_compacted))
        candidates = (
            []
            if last_compacted is None
            else [no for no in self.batch_numbers()[:-1] if no <= last_compacted]
        )
        return [
            self._batch(batch_no).path
            for batch_no in candidates
            if batch_no not in skipped_batches
        ]

    def places(self) -> dict[str, Folder]:
        return {"batch_no": self.folder, "through": self._compacted}

    def rows_in(self, partition_col: str) -> DataFrame:
        parent = self.places()[partition_col]
        schema = StructType(list(self.schema))
        for column in dict.fromkeys(["batch_no", partition_col]):
            schema.add(column, "long")
        paths = [
            f"{parent}/{partition_col}={number}"
            for number in parent.numbered(partition_col)
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", parent.create().path)
            .parquet(*paths)
        )

    def _left_in_place(self, through: int | None) -> list[int]:
        """Return the batch numbers up to `through` that compaction skipped."""
        return (
            []
            if through is None
            else json.loads(
                (self._compacted / f"through={through}").read_file(_LEFT_IN_PLACE_FILE)
            )
        )


class SchemaEvolvingTable(BatchTable):
    """A batch table whose batches may add columns, null in earlier rows. Batch numbers must be consecutive from 0.

    Each batch publishes its schema atomically with its data. The declared schema applies until the first batch.
    """

    @property
    def schema(self) -> StructType:
        return self.schema_at(max(self.batch_numbers(), default=-1))

    @schema.setter
    def schema(self, schema: StructType) -> None:
        self._schema = schema

    def schema_at(self, batch_no: int) -> StructType:
        if batch_no < 0:
            return super().schema
        return StructType.fromJson(
            json.loads(self._batch(batch_no).read_file(_SCHEMA_FILE))
        )

    def _write(self, df: DataFrame, staging: Folder) -> None:
        super()._write(df, staging)
        staging.write_file(_SCHEMA_FILE, df.schema.toNullable().json().encode())


class LookupTable(BatchTable):
    """A batch table that every step reads in full. It compacts automatically to keep the file count low."""

    compact_every = 100

    def append(self, df: DataFrame, batch_no: int) -> bool:
        appended = super().append(df, batch_no)
        if (batch_no + 1) % self.compact_every == 0:
            self.compact()
        return appended
