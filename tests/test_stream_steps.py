"""Tests for the state and output of the streaming jobs after each micro-batch."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.helpers import SILVER_SCHEMA, collect_sorted_rows, table
from tillwatch.errors import MissingCheckpointError, MissingColumnsError
from tillwatch.operators.joins import null_safe_join
from tillwatch.operators.patterns import ChildRule, DeiRule, Rules, UpgradeRule, detect
from tillwatch.schemas import MATCH_COLUMNS, SOURCE_FIELDS, string_schema
from tillwatch.sinks.audit_log import AuditLog
from tillwatch.sinks.gold import GoldFolder
from tillwatch.streaming.aggregates import HeavyHitterMerchantsJob
from tillwatch.streaming.alerts import ChildAlertJob, MilestoneJob
from tillwatch.streaming.detection import DetectionJob, ExportAllJob, ExportNewJob
from tillwatch.streaming.event_time import (
    DailyPairStatsJob,
    LateRowsJob,
    SlidingChildJob,
)
from tillwatch.streaming.job_watch import StalledRunsJob
from tillwatch.streaming.replay import Replay
from tillwatch.streaming.silver import SilverJob, UniqueSilverJob

BRONZE_SCHEMA = (
    "step string, merchant string, customer string, gender string, amount string"
)


def make_replay(spark, loads, schema: str) -> Replay:
    rows = [(load_no, *row) for load_no, load in enumerate(loads) for row in load]
    numbered_rows = [(seq_no, *row) for seq_no, row in enumerate(rows)]
    return Replay(table(spark, numbered_rows, f"seq_no bigint, load_no int, {schema}"))


def collect_after_each_load(job, loads, schema: str, read_result) -> list:
    replay = make_replay(job.spark, loads, schema)
    snapshots = []
    while replay.deliver_next():
        job.run(replay.stream)
        snapshots.append(collect_sorted_rows(read_result()))
    return snapshots


def test_incremental_detection_matches_full_recompute_after_each_batch(spark, tmp_path):
    rng = random.Random(5)
    rules = Rules(UpgradeRule(60, 0.5, 0.4), ChildRule(4, 10.0), DeiRule(6))
    choices = (
        ["A", "A", "B", None],
        [None, *"abcdefghijklmnopqrst"],
        ["M", "M", "F", None],
        [None, 0.1, 7.3, 24.9],
    )
    loads = [
        [tuple(rng.choice(values) for values in choices) for _ in range(110)]
        for _ in range(3)
    ]
    job = DetectionJob(spark, str(tmp_path), rules)
    for state_table in (job.pairs, job.merchants, job.register):
        state_table.fold_every, state_table.bucket_bytes = 2, 1_000
    snapshots = collect_after_each_load(job, loads, SILVER_SCHEMA, job.findings)
    assert snapshots == [
        collect_sorted_rows(
            detect(table(spark, sum(loads[:count], []), SILVER_SCHEMA), rules)
        )
        for count in (1, 2, 3)
    ]
    assert {row[0] for row in snapshots[-1]} == set(rules.pattern_ids)
    assert set(snapshots[1]) - set(snapshots[2])


@pytest.mark.parametrize(
    ("job_class", "merchants"),
    [
        (DetectionJob, [None, "idle", "new"]),
        (ExportAllJob, [None, None, "dear", "idle", "idle", "new"]),
        (ExportNewJob, [None, "dear", "idle", "new"]),
    ],
)
def test_retains_findings_for_merchants_without_new_rows(
    spark, tmp_path, job_class, merchants
):
    loads = [[(merchant, "C", "F", 1.0) for merchant in (None, "dear", "idle")]]
    loads.append(
        [("dear", "C", "F", 99.0), ("new", "C", "F", 1.0), (None, "C", "F", 2.0)]
    )
    gold_args = (
        []
        if job_class is DetectionJob
        else [GoldFolder(spark, str(tmp_path / "gold"), file_rows=2)]
    )
    job = job_class(
        spark, str(tmp_path / "job"), *gold_args, Rules(child=ChildRule(min_txns=1))
    )
    read_findings = gold_args[0].contents if gold_args else job.findings
    snapshots = collect_after_each_load(
        job, loads, SILVER_SCHEMA, lambda: read_findings().select(*MATCH_COLUMNS)
    )
    assert collect_sorted_rows(job.pairs.keys_of(1).select("merchant")) == [
        (None,),
        ("dear",),
        ("new",),
    ]
    assert snapshots[-1] == [
        ("PatId2", "CHILD", "C", merchant) for merchant in merchants
    ]


def test_rule_changes_apply_to_merchants_without_new_rows(spark, tmp_path):
    replay = make_replay(
        spark, [[("idle", "C", "F", 1.0)], [("new", "C", "F", 1.0)]], SILVER_SCHEMA
    )
    for min_txns in (2, 1):
        replay.deliver_next()
        job = DetectionJob(spark, str(tmp_path), Rules(child=ChildRule(min_txns)))
        job.run(replay.stream)
    assert collect_sorted_rows(job.findings().select("merchant")) == [
        ("idle",),
        ("new",),
    ]


def test_detection_batch_writes_only_changed_rows(spark, tmp_path):
    job = DetectionJob(
        spark, str(tmp_path), Rules(child=ChildRule(min_txns=1), dei=DeiRule(1))
    )
    loads = [[("chain", f"C{i}", "MF"[i % 2], 1.0) for i in range(500)]]
    loads.append([("chain", "C1", "M", 99.0), ("chain", "C2", "M", 1.0)])
    assert [
        len(findings)
        for findings in collect_after_each_load(job, loads, SILVER_SCHEMA, job.findings)
    ] == [500, 500]
    assert job.pairs.brought_by(1).count() == 2
    assert collect_sorted_rows(job.merchants.read()) == [("chain", 502, 251, 250)]
    changes = job.register.brought_by(1).select("patternid", "customer", "holds")
    assert collect_sorted_rows(changes) == [
        ("PatId2", "C1", False),
        ("PatId3", "", True),
    ]


@pytest.mark.parametrize(
    ("bulk_share", "lookups"), [(0, [False, False]), (1e9, [False, True])]
)
def test_detection_uses_key_lookup_only_for_small_batches(
    spark, tmp_path, bulk_share, lookups
):
    def spy_unmerged(*, before, among):
        actual_lookups.append(among is not None)
        return original_unmerged(before=before, among=among)

    job = DetectionJob(spark, str(tmp_path), Rules(child=ChildRule(min_txns=2)))
    actual_lookups = []
    original_unmerged, job.pairs.unmerged, job.pairs.bulk_share = (
        job.pairs.unmerged,
        spy_unmerged,
        bulk_share,
    )
    loads = [
        [(None, "C", "F", 1.0), ("idle", "C", "F", 1.0)],
        [(None, "C", "M", None), (None, "C", "M", 2.0)],
    ]
    assert collect_after_each_load(job, loads, SILVER_SCHEMA, job.findings) == [
        [],
        [("PatId2", "CHILD", "C", None)],
    ]
    assert collect_sorted_rows(job.pairs.brought_by(1)) == [
        (None, "C", 3, 2, 3.0, True, True, (2, 1, 0))
    ]
    assert actual_lookups == lookups


def test_only_frequent_pairs_are_joined_with_existing_findings(
    spark, tmp_path, monkeypatch
):
    def spy_join(left, right, *args):
        right_row_counts.append(right.count())
        return null_safe_join(left, right, *args)

    monkeypatch.setattr("tillwatch.streaming.detection.null_safe_join", spy_join)
    job = DetectionJob(spark, str(tmp_path), Rules(child=ChildRule(min_txns=3)))
    right_row_counts = []
    infrequent_rows = [("M", f"C{i}", "F", 1.0) for i in range(50)]
    loads = [
        infrequent_rows + [("M", "often", "F", amount)] * 3 for amount in (1.0, 99.0)
    ]
    assert collect_after_each_load(job, loads, SILVER_SCHEMA, job.findings) == [
        [("PatId2", "CHILD", "often", "M")],
        [],
    ]
    assert right_row_counts == [1, 1]


@pytest.mark.parametrize(("bulk_share", "is_joined"), [(0, False), (1e9, True)])
def test_bulk_correction_avoids_join(spark, tmp_path, capsys, bulk_share, is_joined):
    job = DetectionJob(spark, str(tmp_path), Rules(child=ChildRule(min_txns=2)))
    valid_rows = [("kept", "C", "F", 1.0), ("raised", None, "F", 1.0)] * 2 + [
        (None, "C", "F", 1.0)
    ]
    retracted_rows = [
        ("raised", None, "M", 999.0),
        (None, "C", "F", 1.0),
        *[("gone", "C", "M", 1.0)] * 2,
    ]
    snapshots = collect_after_each_load(
        job,
        [valid_rows + retracted_rows],
        SILVER_SCHEMA,
        lambda: job.findings().select("merchant"),
    )
    assert snapshots == [[(None,), ("gone",), ("kept",)]]

    job.pairs.bulk_share = bulk_share
    correction_args = (
        table(spark, retracted_rows, SILVER_SCHEMA),
        table(spark, valid_rows, SILVER_SCHEMA),
        1,
    )
    job._totals_anew(*correction_args).explain()
    assert ("Join" in capsys.readouterr().out) == is_joined
    job.correct(*correction_args)
    assert collect_sorted_rows(job.findings().select("merchant")) == [
        ("kept",),
        ("raised",),
    ]
    assert collect_sorted_rows(job.pairs.keys_of(1)) == [
        (None, "C"),
        ("gone", "C"),
        ("raised", None),
    ]
    expected_counts = [
        (None, 1, 0, 1),
        ("gone", 0, 0, 0),
        ("kept", 2, 0, 1),
        ("raised", 2, 0, 0),
    ]
    assert collect_sorted_rows(job.merchants.read()) == expected_counts


def test_deduplication_state_is_fixed_width(spark, tmp_path):
    job = UniqueSilverJob(spark, str(tmp_path))
    wide_fields = ("x" * 3_000,) * 8
    loads = [
        [("1", None, *wide_fields)] * 2,
        [("1", None, *wide_fields), (None, "1", *wide_fields), ("1", "", *wide_fields)],
    ]
    snapshots = collect_after_each_load(
        job,
        loads,
        string_schema(SOURCE_FIELDS),
        lambda: job.table.read().select("seq_no"),
    )
    assert snapshots == [[(0,)], [(0,), (3,), (4,)]]
    state = (
        spark.read.format("statestore")
        .load(str(tmp_path / "checkpoint"))
        .select("key.*", "value.*")
    )
    assert [dtype for _, dtype in state.dtypes] == ["bigint"] * 3


def test_only_duplicate_payments_are_grouped_to_find_first_row(spark, tmp_path):
    job = UniqueSilverJob(spark, str(tmp_path))
    schema = f"seq_no bigint, load_no int, {string_schema(SOURCE_FIELDS)}"
    batch = job.transform(
        table(
            spark,
            [(9 - n, 1, step, *[None] * 9) for n, step in enumerate("12232")],
            schema,
        )
    )
    assert collect_sorted_rows(batch.filter("copies IS NOT NULL").select("copies")) == [
        (3,)
    ]
    job.process(batch, 0)
    assert collect_sorted_rows(job.table.read().select("seq_no")) == [(5,), (6,), (9,)]


def test_job_fails_to_start_when_checkpoint_is_missing(spark, tmp_path):
    job = DetectionJob(spark, str(tmp_path))
    job.register.merge(job.register.read(), 0)
    with pytest.raises(MissingCheckpointError):
        job.run(make_replay(spark, [[("M", "C", "F", 1.0)]], SILVER_SCHEMA).stream)


def test_detection_rejects_gold_folder_written_by_another_job(spark, tmp_path):
    gold = GoldFolder(spark, str(tmp_path / "gold"))
    gold.export(0)
    job = ExportNewJob(spark, str(tmp_path / "job"), gold)
    with pytest.raises(StreamingQueryException, match="exported by another job"):
        collect_after_each_load(
            job, [[("M", "C", "F", 1.0)]], SILVER_SCHEMA, gold.contents
        )


def test_detection_rejects_stream_missing_required_columns(spark, tmp_path):
    replay = make_replay(spark, [[("M", "C")]], "merchant string, customer string")
    with pytest.raises(MissingColumnsError, match="amount, gender"):
        DetectionJob(spark, str(tmp_path)).run(replay.stream)


def test_child_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    job = ChildAlertJob(spark, str(tmp_path), ChildRule(3, 10.0))
    amounts = [None, 28.0], [2.0, 0.0, 0.0, 99.0], [-99.0], [0.0]
    loads = [[(None, "C", None, amount) for amount in load] for load in amounts]
    alert = (None, "C", 4, 5, 7.5)
    assert collect_after_each_load(job, loads, SILVER_SCHEMA, job.alerts.read) == [
        [],
        [alert],
        [alert],
        [alert],
    ]


def test_milestone_threshold_is_exclusive(spark, tmp_path):
    job = MilestoneJob(spark, str(tmp_path), milestones=[2, 3, 5])
    snapshots = collect_after_each_load(
        job,
        [[("M",)] * 2, [(None,)] * 3 + [("M",)] * 3],
        "merchant string",
        job.signals.read,
    )
    assert snapshots == [[], [("M", 2, 5, 1), ("M", 3, 6, 1)]]


def test_closed_daily_window_is_emitted_and_evicted_from_state(spark, tmp_path):
    job = DailyPairStatsJob(spark, str(tmp_path))
    loads = [
        [(step, "M", "C", "F", "1") for step in load]
        for load in (["3", "24"], ["23", "25"], ["4", "30"])
    ]
    assert collect_after_each_load(
        job, loads, BRONZE_SCHEMA, lambda: job.result().select("txn_count")
    ) == [[], [(2,)], [(2,)]]
    assert (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).count() == 1
    )


def test_late_row_is_quarantined_and_not_double_counted_in_consecutive_batches(
    spark, tmp_path
):
    for load in ([("3", "2"), ("25", "1")], [("4", "10"), ("26", "1")]):
        rows = [(0, 0, step, "M", "C", "F", amount) for step, amount in load]
        bronze = table(spark, rows, f"seq_no bigint, load_no int, {BRONZE_SCHEMA}")
        bronze.coalesce(1).write.mode("append").parquet(str(tmp_path / "bronze"))
    stream = (
        spark.readStream.schema(bronze.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "bronze"))
    )
    daily_job = DailyPairStatsJob(spark, str(tmp_path / "days"))
    late_rows_job = LateRowsJob(spark, str(tmp_path / "late"))
    daily_job.run(stream)
    late_rows_job.run(stream)
    assert collect_sorted_rows(daily_job.result().select("txn_count", "avg_value")) == [
        (1, 2.0)
    ]
    assert collect_sorted_rows(
        daily_job.restated(late_rows_job.table.read()).select("txn_count", "avg_value")
    ) == [(2, 6.0)]


def test_late_row_updates_sliding_windows(spark, tmp_path):
    job = SlidingChildJob(spark, str(tmp_path), ChildRule(2, 10.0))
    loads = [
        [
            ("1", "M", "C", "F", "4"),
            ("2", "M", "C", "F", "6"),
            ("5000", "M", "C", "F", "1"),
        ]
    ]
    loads.append([(str(7 * 24), "M", "C", "F", "500")])
    snapshots = collect_after_each_load(
        job, loads, BRONZE_SCHEMA, lambda: job.result().select("txn_count", "avg_value")
    )
    assert snapshots == [[(2, 5.0)] * 4, [(2, 5.0)]]


@pytest.mark.parametrize(
    ("window_days", "slide_days", "bulk_share"), [(28, 7, 0), (6, 4, 0), (28, 7, 1e9)]
)
def test_sliding_windows_are_exact_with_each_payment_stored_once(
    spark, tmp_path, window_days, slide_days, bulk_share
):
    job = SlidingChildJob(
        spark, str(tmp_path), ChildRule(2 * window_days, 10.0), window_days, slide_days
    )
    job.slices.bulk_share = bulk_share
    # Spread payments evenly across days and loads so full windows exactly meet the minimum count and no slice is skewed.
    loads = [
        [(str(24 * day), None, "C", "F", amount) for day in range(42)]
        for amount in ("2", "4")
    ]
    loads[0].append(("1", "M", "rare", "F", "1"))
    snapshots = collect_after_each_load(
        job, loads, BRONZE_SCHEMA, lambda: job.result().drop("window_start")
    )
    assert snapshots == [
        [],
        [(None, "C", 2 * window_days, 3.0)] * ((42 - window_days) // slide_days + 1),
    ]
    assert job.slices.read().agg(F.sum("txn_count")).first()[0] == 85


def test_late_arriving_end_event_within_timeout_clears_stall_alert(spark, tmp_path):
    def make_event(job_name: str, status: str, seconds: int):
        return (
            job_name,
            status,
            datetime(2025, 1, 1, 0, 0, 7, tzinfo=UTC) + timedelta(seconds=seconds),
        )

    loads = [
        [
            make_event("a", "STARTED", 0),
            make_event("b", "STARTED", 0),
            make_event("c", "SUCCESS", 30),
        ],
        [make_event("b", "SUCCESS", 31), make_event("c", "STARTED", 0)],
        [make_event("a", "FAILURE", 30)],
    ]
    job = StalledRunsJob(spark, str(tmp_path))
    schema = "job_name string, status string, inserted_at timestamp"
    snapshots = collect_after_each_load(
        job, loads, schema, lambda: job.alerts().select("job_name")
    )
    assert snapshots == [[], [("a",), ("b",)], [("b",)]]


def test_heavy_hitter_summary_stays_within_size_and_error_bounds(spark, tmp_path):
    rng = random.Random(6)
    loads = [
        [
            (f"burst{load_no}-{i}",)
            for i in range(12)
            for _ in range(rng.randint(15, 25))
        ]
        + [("steady",)] * count
        for load_no, count in enumerate([10, 10, 250])
    ]
    job = HeavyHitterMerchantsJob(spark, str(tmp_path), counters=9)
    assert all(
        len(summary) <= 10
        for summary in collect_after_each_load(
            job, loads, "merchant string", job.summary.read
        )
    )
    true_counts = Counter(merchant for load in loads for (merchant,) in load)
    ((merchant, estimate, total),) = job.busy_merchants(min_share=0.25).collect()
    assert (merchant, total) == ("steady", true_counts.total())
    assert 0 < true_counts["steady"] - estimate <= total / 10


def test_failed_batch_is_audited_stops_stream_and_succeeds_on_restart(spark, tmp_path):
    audit = AuditLog(spark, str(tmp_path / "audit"))
    job = SilverJob(spark, str(tmp_path / "silver"), audit)
    replay = make_replay(spark, [[("1", "'M'", "'C'", "'F'", "2")]], BRONZE_SCHEMA)
    replay.deliver_next()
    with pytest.raises(StreamingQueryException):
        job.run(
            replay.stream.filter(
                expr("if(seq_no = 0, raise_error('unreadable'), true)")
            )
        )
    assert job.table.read().count() == 0

    job.run(replay.stream)
    events = (
        audit.read()
        .filter("job_name = 'WRITE_BATCH_0'")
        .selectExpr("status", "error_message LIKE '%unreadable%'")
    )
    assert collect_sorted_rows(events) == [
        ("FAILURE", True),
        ("STARTED", False),
        ("SUCCESS", False),
    ]
    assert collect_sorted_rows(job.table.read()) == [(0, 0, "M", "C", "F", 2.0)]
