"""Batch detection over a full silver table."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from tillwatch.functions.times import build_run_timestamps
from tillwatch.operators.ordering import number_parquet_rows
from tillwatch.operators.patterns import Rules, detect
from tillwatch.schemas import require_columns
from tillwatch.scratch import materialize, scratch_scope
from tillwatch.sinks.gold import GoldFolder
from tillwatch.sinks.tables import repartition_small_result

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DetectionRun:
    """The result of a run: timestamped detections and the match count per pattern."""

    detections: DataFrame
    match_counts: dict[str, int]


def run_detection(
    silver: DataFrame, rules: Rules = Rules(), run_at: datetime | None = None
) -> DetectionRun:
    """Detect the three patterns in `silver` and timestamp the matches with `run_at` (default: now)."""
    timestamp_cols = build_run_timestamps(run_at)
    detections = materialize(
        repartition_small_result(detect(silver, rules)).withColumns(timestamp_cols)
    )
    match_counts = dict.fromkeys(rules.pattern_ids, 0) | dict(
        detections.groupBy("patternid").count().collect()
    )
    logger.info("matches per pattern: %s", match_counts)
    return DetectionRun(detections, match_counts)


def detect_and_export(
    silver: DataFrame,
    gold: GoldFolder,
    run_no: int,
    *,
    rules: Rules = Rules(),
    run_at: datetime | None = None,
    backlog: DataFrame | None = None,
) -> int:
    """Run detection, export the results to gold and drain the queue.

    Returns the number of detections, or 0 if `run_no` has already been exported.
    """
    require_columns(silver)
    if gold.has_run(run_no):
        return 0
    run_at = run_at or datetime.now(UTC)
    with scratch_scope():
        run = run_detection(silver, rules, run_at)
        gold.export(
            run_no,
            number_parquet_rows(run.detections),
            backlog=backlog,
            started_at=run_at,
        )
    return sum(run.match_counts.values())
