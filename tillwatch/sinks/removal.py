"""Copy-on-write row removal for partitioned stores.

    _removals/<name>/rows/       the removed rows (not written by `erase_rows`)
    _removals/<name>/batch_no/   rewritten partitions, staged until they are swapped in
    _removals/<name>/replaced/   the original partitions

All rewritten partitions are staged before the first swap, so an interrupted removal can be resumed by rerunning it.
Files written by earlier runs are never deleted. The store must not be read or written during a removal.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillwatch.folders import Folder, OwnFolder
from tillwatch.scratch import scratch_path
from tillwatch.sinks.stores import PartitionedStore
from tillwatch.sinks.tables import BatchTable, repartition_small_result

# Splits a DataFrame into (removed, retained) rows.
_SplitFn = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


class ScratchTable(BatchTable):
    """A batch table in this run's scratch folder. Batches it wrote are deleted, not archived, when replaced."""

    def __init__(self, first_batch: DataFrame, label: str):
        spark = first_batch.sparkSession
        super().__init__(spark, scratch_path(spark, label), first_batch.schema)
        self._written: list[OwnFolder] = []
        self.append(first_batch, 0)

    def _write(self, df: DataFrame, staging: OwnFolder) -> None:
        super()._write(df, staging)
        self._written.append(staging)

    def retire(self, partition: Folder, archive: Folder) -> None:
        if owned_batch := next(
            (batch for batch in self._written if batch.path == partition.path), None
        ):
            owned_batch.remove()
        else:
            super().retire(partition, archive)


def remove_rows(table: BatchTable, condition: Column, name: str) -> DataFrame:
    """Remove and return rows matching `condition`, rewriting only affected partitions. Runs once per `name`."""
    is_match = condition.eqNullSafe(True)

    def stage_removal(staging: Folder) -> None:
        repartition_small_result(table.read().filter(is_match)).write.parquet(
            (staging / "rows").path
        )
        _rewrite_affected_folders(
            table, lambda df: (df.filter(is_match), df.filter(~is_match)), staging
        )

    return table.spark.read.parquet(
        (_run_removal_once(table, name, stage_removal) / "rows").path
    )


def erase_rows(
    store: PartitionedStore, key: Column, values: DataFrame, name: str
) -> None:
    """Remove rows whose `key` is in the single-column `values`. Unlike `remove_rows`, do not record them.

    `values` may be arbitrarily large. Nulls never match.
    """
    erase_keys = values.toDF("listed")

    def split_by_key(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        join_condition = key == erase_keys["listed"]
        return df.join(erase_keys, join_condition, "left_semi"), df.join(
            erase_keys, join_condition, "left_anti"
        )

    _run_removal_once(
        store,
        name,
        lambda staging: _rewrite_affected_folders(store, split_by_key, staging),
    )


def list_superseded_folders(store: PartitionedStore) -> list[str]:
    """List the folders that still contain removed rows. Readers of the store never open them."""
    return store.folder.matching("_removals/*/{replaced,rows}")


def _run_removal_once(
    store: PartitionedStore, name: str, stage_fn: Callable[[Folder], None]
) -> Folder:
    removals_dir = store.folder / "_removals"
    work_dir = removals_dir / name
    if not work_dir.exists():
        with removals_dir.publishing(name) as staging:
            stage_fn(staging.create())
    for partition_col, parent in store.places().items():
        for partition in (
            f"{partition_col}={number}"
            for number in (work_dir / partition_col).numbered(partition_col)
        ):
            if (parent / partition).exists():
                store.retire(parent / partition, work_dir / "replaced")
            (work_dir / partition_col / partition).move_to(parent / partition)
    return work_dir


def _rewrite_affected_folders(
    store: PartitionedStore, split_fn: _SplitFn, staging: Folder
) -> None:
    for partition_col, parent in store.places().items():
        removed, retained = split_fn(store.rows_in(partition_col))
        affected = [
            number for (number,) in removed.select(partition_col).distinct().collect()
        ]
        if affected:
            store.write_copies(
                retained.filter(col(partition_col).isin(affected)),
                partition_col,
                staging / partition_col,
            )
        for partition in (f"{partition_col}={number}" for number in affected):
            staged_partition = (staging / partition_col / partition).create()
            for sidecar in store.side_files:
                if (parent / partition / sidecar).exists():
                    staged_partition.write_file(
                        sidecar, (parent / partition).read_file(sidecar)
                    )
