"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwatch.folders import Folder, OwnFolder
from tillwatch.session import (
    is_single_machine,
    shuffle_partition_conf,
    workload_defaults,
)

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "scoped_scratch", default=None
)
_application_folders: dict[tuple[str, str], OwnFolder] = {}


def _shared_base_path(spark: SparkSession) -> str:
    """Return the checkpoint directory or, if unset, the warehouse: the only other path all executors must reach."""
    if (
        path := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return path
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return warehouse_dir


def _application_folder(spark: SparkSession) -> OwnFolder:
    shared_path = _shared_base_path(spark)
    key = spark.sparkContext.applicationId, shared_path
    if key not in _application_folders:
        folder = Folder(spark, shared_path).unique("tillwatch")
        folder.create()
        folder.remove_at_exit()
        _application_folders[key] = folder
    return _application_folders[key]


def scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Return a unique shared folder that is deleted when the application or the enclosing `scratch_scope` exits."""
    folder = _application_folder(spark).unique(label)
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


def scratch_path(spark: SparkSession, label: str) -> str:
    return scratch_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so long-running streams don't accumulate them."""
    created_folders: list[OwnFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    The table survives executor loss and pins nondeterministic values such as row ids. It also gives Spark
    accurate size statistics: in a join it is broadcast only if it is under the broadcast threshold, and is
    otherwise shuffled separately, which lets adaptive query execution (AQE) split skewed keys.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "rows")
    with workload_defaults(spark, shuffle_partition_conf(rows)):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
