from datetime import UTC, datetime
from functools import reduce

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from tests.helpers import SILVER_SCHEMA, get_file_mtimes, collect_sorted_rows, table
from tillwatch.errors import MissingColumnsError
from tillwatch.folders import OwnFolder
from tillwatch.operators.carry_over import QUEUE_ORDER
from tillwatch.operators.findings import check_files
from tillwatch.operators.patterns import ChildRule, Rules
from tillwatch.plans.detection_run import detect_and_export
from tillwatch.plans.maintenance import reexport_runs, repack_gold
from tillwatch.schemas import DETECTION_COLUMNS, MATCH_COLUMNS, string_schema
from tillwatch.sinks.gold import GoldFolder
from tillwatch.sinks.register import FindingRegistry, NewFindingsLedger
from tillwatch.sources.parquet import read_legacy_gold


def detections(spark, count: int, timestamp: str = "t1"):
    rows = [
        ("PatId2", "CHILD", f"C{i:04}" if i else None, "M", timestamp, timestamp)
        for i in range(count)
    ]
    return table(spark, rows, string_schema(DETECTION_COLUMNS))


def stop_before_publishing(*_):
    raise OSError("stopped")


@pytest.fixture
def gold(spark, tmp_path):
    return GoldFolder(spark, str(tmp_path / "gold"))


@pytest.mark.parametrize("count", [0, 49, 50, 51, 1_234])
def test_export_writes_full_files_and_queues_remainder(spark, gold, tmp_path, count):
    gold.export(0, detections(spark, count))
    files = [
        pq.ParquetFile(path) for path in tmp_path.glob("gold/*/route=*/**/*.parquet")
    ]
    assert [(file.metadata.num_rows, tuple(file.schema.names)) for file in files] == [
        (50, DETECTION_COLUMNS)
    ] * (count // 50)
    assert collect_sorted_rows(gold.exported().groupBy("file_no").count()) == [
        (file_no, 50) for file_no in range(count // 50)
    ]
    assert gold.queue().count() == count % 50
    assert collect_sorted_rows(
        gold.contents().select(*DETECTION_COLUMNS)
    ) == collect_sorted_rows(detections(spark, count))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    file_rows=st.integers(1, 9),
    run_sizes=st.lists(st.integers(0, 25), min_size=3, max_size=3),
)
def test_arbitrary_run_sequence_preserves_all_rows(
    spark, tmp_path_factory, file_rows, run_sizes
):
    gold = GoldFolder(spark, str(tmp_path_factory.mktemp("gold")), file_rows)
    run_dfs = [
        detections(spark, size, f"t{run_no}") for run_no, size in enumerate(run_sizes)
    ]
    for run_no, run_df in enumerate(run_dfs):
        gold.export(run_no, run_df)
    assert collect_sorted_rows(
        gold.contents().select(*DETECTION_COLUMNS)
    ) == collect_sorted_rows(reduce(DataFrame.union, run_dfs))
    assert collect_sorted_rows(gold.manifest().select("row_count")) == [
        (file_rows,)
    ] * (sum(run_sizes) // file_rows)


def history(spark, num_rows: int, num_runs: int) -> DataFrame:
    """Generate detections for unevenly sized runs with overlapping detection times."""
    return spark.range(num_rows).selectExpr(
        "'PatId2' AS patternid",
        "'CHILD' AS actiontype",
        "nullif(string(id % 97), '0') AS customer",
        "'M' AS merchant",
        "string(pmod(hash(id), 7)) AS detectiontime",
        f"format_string('day_%03d', pmod(xxhash64(id), {num_runs})) AS starttime",
    )


def test_export_history_matches_incremental_exports(spark, tmp_path):
    history_df = history(spark, 90, 12)
    bulk_gold, incremental_gold = (
        GoldFolder(spark, str(tmp_path / name), file_rows=5)
        for name in ("at once", "in turn")
    )
    bulk_gold.export_history(history_df)
    for run_no in range(12):
        incremental_gold.export(
            run_no,
            history_df.filter(f"starttime = 'day_{run_no:03}'").orderBy(*QUEUE_ORDER),
        )
    compared_columns = [*DETECTION_COLUMNS, "route", "run_no", "file_no"]
    assert collect_sorted_rows(
        bulk_gold.contents().select(compared_columns)
    ) == collect_sorted_rows(incremental_gold.contents().select(compared_columns))
    assert collect_sorted_rows(bulk_gold.run_summary()) == collect_sorted_rows(
        incremental_gold.run_summary()
    )

    mtimes_before = get_file_mtimes(tmp_path)
    bulk_gold.export_history(history_df)
    assert not bulk_gold.export(4, history_df)
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert (
        bulk_gold.export(12, detections(spark, 7))
        and bulk_gold.contents().count() == 97
    )


def test_spark_job_count_does_not_scale_with_run_count(spark, tmp_path):
    job_counts = {}
    for num_runs in (8, 200):
        gold = GoldFolder(spark, str(tmp_path / str(num_runs)))
        job_group = str(tmp_path / str(num_runs))
        spark.sparkContext.setJobGroup(job_group, "export")
        run_summaries = reexport_runs(history(spark, 4_000, num_runs), gold).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_counts[num_runs] = len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )
        assert (
            len(run_summaries),
            sum(run.direct_files + run.drained_files for run in run_summaries),
        ) == (num_runs, 80)
    assert 0 < job_counts[200] <= job_counts[8] + 3


def test_partition_paths_include_run_start_time(spark, gold, tmp_path):
    gold.export(
        0,
        detections(spark, 100),
        started_at=datetime(2024, 12, 25, 22, 16, 3, tzinfo=UTC),
    )
    assert (
        len(list(tmp_path.glob("gold/*/*/*/run_stamp=20241226T034603/*/*.parquet")))
        == 2
    )


def test_other_session_reads_current_queue_by_table_name(spark, tmp_path):
    gold = GoldFolder(spark, str(tmp_path), queue_name="waiting_detections")
    reader_session = spark.newSession()
    for run_no, (count, expected_queue_size) in enumerate([(30, 30), (20, 0), (57, 7)]):
        gold.export(run_no, detections(spark, count))
        queue_df = reader_session.table("waiting_detections")
        assert (queue_df.count(), tuple(queue_df.columns)) == (
            expected_queue_size,
            DETECTION_COLUMNS,
        )


def test_queue_persists_across_restarts_and_drains_oldest_first(spark, gold):
    for run_no, count, timestamp in [(0, 30, "t2"), (1, 0, "t3"), (5, 80, "t1")]:
        GoldFolder(spark, gold.folder.path).export(
            run_no, detections(spark, count, timestamp)
        )
    assert collect_sorted_rows(
        gold.contents().groupBy("route", "detectiontime").count()
    ) == [
        (None, "t2", 10),
        ("direct", "t1", 50),
        ("drained", "t1", 30),
        ("drained", "t2", 20),
    ]


def test_export_and_drain_are_idempotent(spark, gold, tmp_path):
    assert gold.export(3, detections(spark, 60), backlog=detections(spark, 70, "t0"))
    mtimes_before = get_file_mtimes(tmp_path)
    assert not gold.export(
        3, detections(spark, 60), backlog=detections(spark, 70, "t0")
    )
    assert get_file_mtimes(tmp_path) == mtimes_before

    gold.export(4)
    assert (gold.exported().count(), gold.queue().count()) == (100, 30)
    with pytest.raises(ValueError, match="can't follow"):
        gold.export(1, detections(spark, 1))


def test_rejects_out_of_order_run(spark, gold):
    gold.export(0, detections(spark, 30))
    gold.export(5, detections(spark, 30))
    with pytest.raises(ValueError, match="can't follow"):
        GoldFolder(spark, gold.folder.path).export(1, detections(spark, 30))


def test_retry_after_interrupted_export_does_not_lose_or_duplicate_rows(
    spark, gold, monkeypatch
):
    gold.export(0, detections(spark, 40, "t0"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(OwnFolder, "move_to", stop_before_publishing)
        patch.setattr(OwnFolder, "remove", lambda _: None)
        gold.export(1, detections(spark, 70))
    assert (gold.exported().count(), gold.queue().count()) == (0, 40)

    GoldFolder(spark, gold.folder.path).export(1, detections(spark, 70))
    expected_df = detections(spark, 40, "t0").union(detections(spark, 70))
    assert collect_sorted_rows(
        gold.contents().select(*DETECTION_COLUMNS)
    ) == collect_sorted_rows(expected_df)


def test_detection_run_validates_columns_first_and_is_idempotent(spark, gold):
    silver_df = table(
        spark, [("M", str(i), "F", 1.0) for i in range(55)], SILVER_SCHEMA
    )
    with pytest.raises(MissingColumnsError, match="gender"):
        detect_and_export(silver_df.drop("gender"), gold, 0)
    assert not gold.folder.exists()
    rules = Rules(child=ChildRule(min_txns=1))
    assert [detect_and_export(silver_df, gold, 0, rules=rules) for _ in range(2)] == [
        55,
        0,
    ]
    assert (gold.exported().count(), gold.queue().count()) == (50, 5)


def test_repack_is_idempotent(spark, gold, tmp_path):
    repacked_gold = GoldFolder(spark, str(tmp_path / "again"))
    repack_gold(detections(spark, 120, "t2").union(detections(spark, 70, "t1")), gold)
    repack_gold(gold.contents(), repacked_gold)
    assert collect_sorted_rows(gold.contents().groupBy("detectiontime").count()) == [
        ("t1", 70),
        ("t2", 50),
    ]
    compared_columns = [*DETECTION_COLUMNS, "route", "run_no", "file_no"]
    assert collect_sorted_rows(
        repacked_gold.contents().select(compared_columns)
    ) == collect_sorted_rows(gold.contents().select(compared_columns))


def test_reads_legacy_exports_with_and_without_rn_column(spark, tmp_path):
    detections(spark, 50).write.parquet(str(tmp_path / "run 1.parquet"))
    detections(spark, 3).selectExpr("*", "1 AS rn").write.parquet(
        str(tmp_path / "drained.parquet")
    )
    assert collect_sorted_rows(
        check_files(read_legacy_gold(spark, str(tmp_path)), 50)
    ) == [
        ("drained", 3, 3, 1, True, False),
        ("run 1", 50, 50, 1, False, True),
    ]


def test_registry_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    registry = FindingRegistry(spark, str(tmp_path))
    registry.merge(detections(spark, 1), queued=False)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(registry._findings, "merge", stop_before_publishing)
        registry.merge(detections(spark, 2, "t2"), queued=True)
    assert collect_sorted_rows(registry.read()) == [
        ("PatId2", "M", None, "t1", "t1", 1, "kept")
    ]

    for _ in range(2):
        registry.merge(detections(spark, 2, "t2"), queued=True)
        assert collect_sorted_rows(registry.read()) == [
            ("PatId2", "M", None, "t1", "t2", 2, "updated"),
            ("PatId2", "M", "C0001", "t2", "t2", 1, "inserted"),
        ]


def test_ledger_deduplicates_findings_across_runs(spark, tmp_path):
    def admit_findings(count: int, run_no: int) -> list:
        matches_df = detections(spark, count).select(*MATCH_COLUMNS)
        return collect_sorted_rows(
            NewFindingsLedger(spark, str(tmp_path))
            .admit(matches_df, run_no)
            .select("customer")
        )

    assert (
        admit_findings(2, run_no=0)
        == admit_findings(2, run_no=0)
        == [(None,), ("C0001",)]
    )
    assert admit_findings(2, run_no=1) == []
    assert admit_findings(3, run_no=2) == [("C0002",)]
