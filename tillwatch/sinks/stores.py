"""The interface a storage layer must implement to support row removal."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame

from tillwatch.folders import Folder


class PartitionedStore(ABC):
    """Rows stored in numbered partitions under `folder`. Partitions are immutable but can be replaced by a copy."""

    folder: Folder

    # Names of the sidecar files that a partition may contain alongside its data.
    side_files: tuple[str, ...] = ()

    @abstractmethod
    def places(self) -> dict[str, Folder]:
        """Map each partition column to the parent folder of its partitions."""

    @abstractmethod
    def rows_in(self, partition_col: str) -> DataFrame:
        """Return all rows under one entry of `places`, including superseded rows, with the partition column."""

    def write_copies(self, df: DataFrame, partition_col: str, target: Folder) -> None:
        """Write a subset of the `rows_in` result under `target`, preserving partition numbers."""
        df.write.partitionBy(partition_col).parquet(target.path)

    def retire(self, partition: Folder, archive: Folder) -> None:
        """Move a partition into `archive` to make way for its replacement."""
        partition.move_to(archive.create() / partition.name)
