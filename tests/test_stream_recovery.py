"""Each streaming job produces the same result when it is restarted for every load and forced to replay a batch."""

from collections.abc import Callable
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.comparing import assert_same_rows, run_sql
from tests.helpers import delete_last_commit, precompute_cases
from tillwatch.operators.cleaning import clean
from tillwatch.queries.sql import expected_sql
from tillwatch.schemas import MATCH_COLUMNS
from tillwatch.sinks.audit_log import AuditLog
from tillwatch.sinks.gold import GoldFolder
from tillwatch.sinks.keyed_tables import KeyedTable
from tillwatch.sources.parquet import read_table
from tillwatch.streaming import (
    aggregates,
    alerts,
    detection,
    event_time,
    job_watch,
    silver,
)
from tillwatch.streaming.job import StreamJob
from tillwatch.streaming.replay import Replay


@dataclass(frozen=True)
class Case:
    sql_name: str
    job: Callable[..., StreamJob]
    result: Callable[[StreamJob], DataFrame]
    input: str = "silver"
    needs: str | None = None


def batch_events(job):
    events = job.audit.read().filter("job_name LIKE 'WRITE_BATCH%'")
    return events.select("job_name", "status", "row_count", "error_message")


def match_counts(job):
    return job.audit.read().selectExpr(
        "substring_index(job_name, '_', -1) AS patternid", "row_count AS match_count"
    )


def in_gold(job):
    return job.gold.contents().select(*MATCH_COLUMNS)


RECOVERY_CASES = [
    Case(
        "clean_transactions",
        silver.SilverJob,
        lambda job: job.table.read(),
        "bronze",
        needs="audit",
    ),
    Case("stream_batch_audit", silver.SilverJob, batch_events, "bronze", needs="audit"),
    Case(
        "stream_drop_resent_rows",
        silver.UniqueSilverJob,
        lambda job: job.table.read(),
        "bronze",
    ),
    Case(
        "stream_tag_transactions",
        silver.TaggingJob,
        lambda job: job.result(),
        "bronze",
        needs="detections",
    ),
    Case("detect_incremental", detection.DetectionJob, lambda job: job.findings()),
    Case("detector_match_audit", detection.ChangeFeedJob, match_counts, needs="audit"),
    Case(
        "stream_detection_changes", detection.ChangeFeedJob, lambda job: job.feed.read()
    ),
    Case("silver_to_gold_each_version", detection.ExportAllJob, in_gold, needs="gold"),
    Case("stream_first_detections", detection.ExportNewJob, in_gold, needs="gold"),
    Case("stream_pair_stats_upsert", aggregates.PairStatsJob, lambda job: job.result()),
    Case(
        "stream_gender_balance", aggregates.GenderBalanceJob, lambda job: job.result()
    ),
    Case("stream_child_alerts", alerts.ChildAlertJob, lambda job: job.alerts.read()),
    Case(
        "stream_merchant_milestones",
        alerts.MilestoneJob,
        lambda job: job.signals.read(),
    ),
    Case(
        "windowed_pair_stats",
        event_time.DailyPairStatsJob,
        lambda job: job.result(),
        "bronze",
    ),
    Case(
        "sliding_child_pattern",
        event_time.SlidingChildJob,
        lambda job: job.result(),
        "bronze",
    ),
    Case(
        "stream_late_rows",
        event_time.LateRowsJob,
        lambda job: job.table.read()["seq_no", "hours_behind"],
        "bronze",
    ),
    Case(
        "stream_job_status", job_watch.StatusBoardJob, lambda job: job.result(), "audit"
    ),
    Case(
        "stream_stalled_runs",
        job_watch.StalledRunsJob,
        lambda job: job.alerts(),
        "audit",
    ),
]


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("recovery")

    def run_with_restarts(case: Case):
        case_dir = root / str(RECOVERY_CASES.index(case))
        if case.input == "audit":
            events = read_table(spark, odd_dir, "audit_log")
            replay = Replay(events, load=pmod(xxhash64(*events.columns), lit(3)))
        else:
            replay = Replay(read_table(spark, odd_dir, "raw_transactions"))
        stream = clean(replay.stream) if case.input == "silver" else replay.stream

        def create_job() -> StreamJob:
            factories = {
                "audit": lambda: AuditLog(spark, str(case_dir / "audit")),
                "gold": lambda: GoldFolder(spark, str(case_dir / "gold")),
                "detections": lambda: read_table(spark, odd_dir, "gold_detections"),
            }
            job = case.job(
                spark,
                str(case_dir),
                **({case.needs: factories[case.needs]()} if case.needs else {}),
            )
            for attribute in vars(job).values():
                if isinstance(attribute, KeyedTable):
                    attribute.fold_every = 1
            return job

        for load_index in range(len(replay.loads)):
            replay.deliver_next()
            create_job().run(stream)
            if load_index == 1:
                delete_last_commit(case_dir)
                create_job().run(stream)
        return case.result(create_job()).toArrow()

    yield from precompute_cases(request, run_with_restarts)


@pytest.mark.parametrize(
    "case", RECOVERY_CASES, ids=lambda case: f"{case.job.__name__}-{case.sql_name}"
)
def test_restarts_and_replays_are_idempotent(case, results, odd_dir):
    actual = results[case].result()
    assert_same_rows(
        actual,
        run_sql(expected_sql(case.sql_name), odd_dir).select(actual.column_names),
    )
