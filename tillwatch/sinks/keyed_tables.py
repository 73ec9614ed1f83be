"""Merge-on-read tables with one row per key, updated batch by batch.

    version=7/_bucket=3/           one bucket of the snapshot as of batch 7
    version=7/_later/batch_no=8/   the delta written by batch 8

Each batch writes only a delta, which is merged in at read time. Periodic compaction rewrites the table as a snapshot
hashed into buckets of a few megabytes, and a lookup reads only the buckets containing its keys. This keeps small
batches cheap regardless of how many keys the table has accumulated.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillwatch.folders import Folder
from tillwatch.operators.joins import null_safe_join
from tillwatch.schemas import empty_dataframe
from tillwatch.session import estimate_input_bytes
from tillwatch.sinks.tables import BatchTable, VersionedFolder

# Compact once a minimum number of deltas reach this fraction of the snapshot size, or at COMPACTION_INTERVAL deltas.
_FOLD_SHARE, _FOLD_AT_LEAST = 0.25, 4
COMPACTION_INTERVAL = 100

BUCKET_BYTES = 4 * 1024 * 1024
_MAX_BUCKETS = 65_536

# Up to this total delta size, reads broadcast the changed keys to avoid shuffling unchanged rows.
_MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# Once a batch reaches this fraction of the table size, key lookups cost more than a full scan.
_BULK_UPDATE_FRACTION = 0.1

# The empty version that precedes the first batch.
_EMPTY_BATCH_NO = -1
_LAYOUT_FILE = "_buckets_and_bytes"


def _filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    return df if keys is None else null_safe_join(df, keys, keys.columns, "left_semi")


def _union_snapshot_and_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    return snapshot.withColumn("batch_no", lit(_EMPTY_BATCH_NO)).unionByName(changes)


class KeyedTable(ABC):
    """Shared storage layer for `TotalsTable` and `UpsertTable`. Batches must be merged in ascending order.

    Rows are bucketed by the first column in `keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        *,
        fold_every: int = COMPACTION_INTERVAL,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.fold_every = fold_every
        self.bucket_bytes = bucket_bytes
        self.bulk_share = _BULK_UPDATE_FRACTION
        self._versions = VersionedFolder(spark, path)

    @abstractmethod
    def _combine(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple batches, identified by `batch_no`, into one row per key."""

    @abstractmethod
    def _reduce(self, df: DataFrame) -> DataFrame:
        """Reduce a single batch to one row per key."""

    def merge(self, df: DataFrame, batch_no: int) -> bool:
        """Merge a batch into the table. Return False without evaluating `df` if the batch was already merged."""
        return self.merge_derived(lambda: df, batch_no)

    def merge_derived(
        self, build_batch: Callable[[], DataFrame], batch_no: int
    ) -> bool:
        """Merge a batch derived from this table. Any compaction that is due runs before `build_batch` reads it."""
        version, deltas = self._stored()
        if batch_no <= max(deltas, default=version):
            return False
        if self._is_fold_due(version, deltas):
            self._fold(version, deltas)
            version = deltas[-1]
        elif version == _EMPTY_BATCH_NO:
            self._versions.publish(_EMPTY_BATCH_NO, Folder.create)
        return self._later(version).append(
            self._reduce(build_batch().select(self.schema.names)), batch_no
        )

    def read(
        self, *, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current table, or its state just before batch `before`.

        `among` is a materialized table with a subset of the key columns. Only matching rows are merged and returned.
        """
        version, deltas = self._stored(before)
        snapshot = _filter_by_keys(self._whole(version, among), among)
        if not deltas:
            return snapshot
        changes = _filter_by_keys(self._later(version).batches(deltas), among)
        is_lookup = among is not None and len(among.columns) == len(self.keys)
        if (
            version == _EMPTY_BATCH_NO
            or is_lookup
            or self._later(version).folder.size() > _MAX_BROADCAST_BYTES
        ):
            return self._combine(_union_snapshot_and_changes(snapshot, changes))
        changed_keys = broadcast(changes.select(self.keys))
        merged = self._combine(
            self._to_combine(_filter_by_keys(snapshot, changed_keys), changes)
        )
        return null_safe_join(
            snapshot, changed_keys, self.keys, "left_anti"
        ).unionByName(merged)

    def unmerged(
        self, *, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the snapshot and delta rows that `read` would merge. Newer rows have a higher `batch_no`.

        Callers that already group by the keys can merge them in the same shuffle.
        """
        version, deltas = self._stored(before)
        snapshot = self._whole(version, among).withColumn(
            "batch_no", lit(_EMPTY_BATCH_NO)
        )
        return _filter_by_keys(
            (
                snapshot.unionByName(self._later(version).batches(deltas))
                if deltas
                else snapshot
            ),
            among,
        )

    def part_count(self) -> int:
        """Return the maximum number of rows per key in `unmerged`."""
        version, deltas = self._stored()
        return (version != _EMPTY_BATCH_NO) + len(deltas)

    def is_bulk(self, df: DataFrame) -> bool:
        """Return whether `df` is large enough relative to the table that a full scan is cheaper than key lookups."""
        version, deltas = self._stored()
        table_bytes = self._layout(version)[1] + (
            self._later(version).folder.size() if deltas else 0
        )
        return estimate_input_bytes(df) >= self.bulk_share * table_bytes

    def next_batch_no(self) -> int:
        version, deltas = self._stored()
        return max(deltas, default=version) + 1

    def brought_by(self, batch_no: int) -> DataFrame:
        """Return the delta written by `batch_no`, which should be the latest batch, with one row per key."""
        return self._later(self._stored(batch_no)[0]).batch(batch_no)

    def keys_of(self, batch_no: int) -> DataFrame:
        return self.brought_by(batch_no).select(self.keys)

    def _to_combine(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return _union_snapshot_and_changes(existing, changes)

    def _later(self, version: int) -> BatchTable:
        return BatchTable(self.spark, f"{self._versions[version]}/_later", self.schema)

    def _stored(self, before: int | None = None) -> tuple[int, list[int]]:
        """Return the latest snapshot version and the batch numbers of its deltas."""
        latest = self._versions.latest(before)
        version = _EMPTY_BATCH_NO if latest is None else latest
        return version, [
            number
            for number in self._later(version).batch_numbers()
            if before is None or number < before
        ]

    def _layout(self, version: int) -> tuple[int, int]:
        """Return a snapshot's bucket count and size in bytes."""
        if version == _EMPTY_BATCH_NO:
            return 0, 0
        num_buckets, size_bytes = (
            self._versions[version].read_file(_LAYOUT_FILE).split()
        )
        return int(num_buckets), int(size_bytes)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.keys[0]), lit(num_buckets)).alias("_bucket")

    def _whole(self, version: int, among: DataFrame | None = None) -> DataFrame:
        if version == _EMPTY_BATCH_NO:
            return empty_dataframe(self.spark, self.schema)
        folder = self._versions[version]
        buckets = set(folder.numbered("_bucket"))
        if len(buckets) > 1 and among is not None and self.keys[0] in among.columns:
            num_buckets, _ = self._layout(version)
            buckets &= {
                bucket
                for (bucket,) in among.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            }
        return self.spark.read.schema(self.schema).parquet(
            *(f"{folder}/_bucket={b}" for b in sorted(buckets))
        )

    def _is_fold_due(self, version: int, deltas: Sequence[int]) -> bool:
        if len(deltas) >= self.fold_every:
            return True
        if len(deltas) < _FOLD_AT_LEAST:
            return False
        return (
            self._later(version).folder.size() >= _FOLD_SHARE * self._layout(version)[1]
        )

    def _fold(self, version: int, deltas: Sequence[int]) -> None:
        """Compact the snapshot and its deltas into a new snapshot. Spark splits skewed buckets across tasks."""
        table_bytes = self._layout(version)[1] + self._later(version).folder.size()
        num_buckets = min(math.ceil(table_bytes / self.bucket_bytes), _MAX_BUCKETS)
        merged = self._combine(
            _union_snapshot_and_changes(
                self._whole(version), self._later(version).batches(deltas)
            )
        )

        def write_snapshot(staging: Folder) -> None:
            bucketed = merged.select("*", self._bucket(num_buckets)).hint(
                "rebalance", col("_bucket")
            )
            bucketed.sortWithinPartitions("_bucket", self.keys[0]).write.partitionBy(
                "_bucket"
            ).parquet(staging.path)
            staging.write_file(_LAYOUT_FILE, f"{num_buckets} {staging.size()}".encode())

        self._versions.publish(deltas[-1], write_snapshot)


class TotalsTable(KeyedTable):
    """Running totals per key. Value columns are summed unless `aggregates` specifies another function."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        aggregates: Mapping[str, str] | None = None,
        **storage_options: int,
    ):
        super().__init__(spark, path, schema, keys, **storage_options)
        self.aggregates = {
            name: "sum" for name in self.schema.names if name not in keys
        } | dict(aggregates or {})

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = [
            expr(f"{function}({name}) AS {name}")
            for name, function in self.aggregates.items()
        ]
        return df.groupBy(self.keys).agg(*agg_exprs).select(self.schema.names)

    def _reduce(self, df: DataFrame) -> DataFrame:
        return self._combine(df)


class UpsertTable(KeyedTable):
    """Keeps the latest row for each key. Each batch must contain at most one row per key."""

    def _combine(self, df: DataFrame) -> DataFrame:
        recency_rank = row_number().over(
            Window.partitionBy(self.keys).orderBy(desc("batch_no"))
        )
        return (
            df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .select(self.schema.names)
        )

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df

    def _to_combine(self, existing: DataFrame, changes: DataFrame) -> DataFrame:
        return changes
