"""Retrying a task that failed partway, as happens on executor loss, must not drop or duplicate rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests.helpers import collect_sorted_rows
from tillwatch.operators.ordering import number_rows, number_sorted_rows
from tillwatch.schemas import DETECTION_COLUMNS
from tillwatch.sinks import chunks
from tillwatch.sinks.audit_log import AuditLog
from tillwatch.sinks.gold import GoldFolder
from tillwatch.sinks.keyed_tables import TotalsTable
from tillwatch.sinks.tables import BatchTable
from tillwatch.sinks.text_files import write_numbered_lines
from tillwatch.sources.csv_source import TableSource

ROW_COUNT = 1_020


@pytest.fixture
def dying_once(spark, tmp_path):
    """Yield a pass-through transform that fails each task's first attempt after it has emitted its rows."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failure_marker_dir / str(task_context.taskAttemptId())).touch()
            raise ConnectionError("executor lost")

    yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_marker_dir.iterdir())


@pytest.fixture
def numbers(spark) -> DataFrame:
    return spark.range(ROW_COUNT, numPartitions=2)


def test_batch_append_and_totals_merge_tolerate_task_retries(
    spark, tmp_path, numbers, dying_once
):
    batch_table = BatchTable(spark, str(tmp_path / "batches"))
    batch_table.append(dying_once(numbers), 0)
    assert collect_sorted_rows(batch_table.read()) == collect_sorted_rows(numbers)

    totals_table = TotalsTable(
        spark, str(tmp_path / "totals"), "key bigint, txns bigint", ["key"]
    )
    totals_table.merge(dying_once(numbers).selectExpr("id % 2 AS key", "1L AS txns"), 0)
    assert collect_sorted_rows(totals_table.read()) == [
        (0, ROW_COUNT // 2),
        (1, ROW_COUNT // 2),
    ]


def test_sorted_row_numbering_tolerates_task_retries(numbers, dying_once):
    numbered = number_sorted_rows(
        dying_once(numbers).selectExpr(f"{ROW_COUNT - 1} - id AS id"), ["id"]
    )
    assert collect_sorted_rows(numbered.rows) == [
        (number, number) for number in range(ROW_COUNT)
    ]


def test_gold_export_tolerates_task_retries(spark, tmp_path, numbers, dying_once):
    detections = numbers.select(
        [col("id").cast("string").alias(name) for name in DETECTION_COLUMNS]
    )
    gold = GoldFolder(spark, str(tmp_path / "gold"))
    gold.export(0, dying_once(detections))
    assert collect_sorted_rows(
        gold.contents().select(*DETECTION_COLUMNS)
    ) == collect_sorted_rows(detections)
    assert gold.queue().count() == ROW_COUNT % 50


def test_chunk_export_tolerates_task_retries(
    spark, tmp_path, numbers, dying_once, monkeypatch
):
    def write_then_fail(*args, **kwargs) -> DataFrame:
        return dying_once(write_numbered_lines(*args, **kwargs))

    monkeypatch.setattr(chunks, "write_numbered_lines", write_then_fail)
    audit = AuditLog(spark, str(tmp_path / "audit"))
    source = TableSource(number_rows(numbers))
    exporter = chunks.ChunkExporter(
        source, str(tmp_path / "landing"), audit, chunk_rows=200
    )
    assert chunks.count_failed_chunks(exporter.export()) == 0
    assert collect_sorted_rows(
        chunks.read_chunks(spark, exporter.landing, "id bigint")
    ) == [(n, n // 200) for n in range(ROW_COUNT)]
    assert collect_sorted_rows(audit.read().select("row_count")) == [
        (ROW_COUNT % 200,)
    ] + [(200,)] * (ROW_COUNT // 200)
