"""Shared test utilities."""

import uuid
from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SILVER_SCHEMA = "merchant string, customer string, gender string, amount double"

# Simulate large tables: disable automatic broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def table(spark: SparkSession, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return each file's modification time, for detecting added or rewritten files."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def delete_last_commit(job_dir: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash right after the last batch's output was written."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def count_tasks_per_stage(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run `action` and return the task count of each stage it executed, in stage order."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = map(tracker.getStageInfo, sorted(stage_ids))
    return [stage.numTasks for stage in stages if stage and stage.numCompletedTasks]


def precompute_cases(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[dict[Hashable, Future]]:
    """Run `compute` in a thread pool on the `case` parameter of each selected test in the module.

    Spark jobs on small tables spend most of their time waiting, so running them concurrently speeds up the suite.
    """
    selected = [
        item
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    cases = dict.fromkeys(item.callspec.params["case"] for item in selected)
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(compute, case) for case in cases}
    pool.shutdown(cancel_futures=True)
