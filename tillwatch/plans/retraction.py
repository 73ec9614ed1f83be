"""Retract a bad load from silver and from the detector's state."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tillwatch.folders import Folder, validate_path_name
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.schemas import MATCH_COLUMNS
from tillwatch.scratch import scratch_scope
from tillwatch.session import workload_defaults
from tillwatch.sinks.audit_log import SUCCESS
from tillwatch.sinks.removal import remove_rows

RETRACTION_JOB = "RETRACTION"


def retract(lake: Lakehouse, predicate: Column, name: str) -> DataFrame:
    """Delete rows matching `predicate` from silver and correct the detector. Exported gold files are not modified.

    The lake's streams must not be running. `name` is the idempotency key: rerunning with it resumes an interrupted
    retraction and deletes nothing twice. Returns each finding active before or after the retraction, with its
    `outcome`: kept, withdrawn or raised.
    """
    name = validate_path_name(name)
    detector = lake.detector
    silver = lake.silver.table
    state_dir = Folder(lake.spark, detector.folder) / "retractions"
    with lake.audit.reporting_failure(RETRACTION_JOB), workload_defaults(
        lake.spark
    ), scratch_scope():
        if not (state_dir / name).exists():
            lake.export_detections()
            if not silver.batch_numbers() or silver.read().filter(predicate).isEmpty():
                lake.audit.log(RETRACTION_JOB, SUCCESS, file_path=silver.folder.path)
                return _classify_finding_outcomes(
                    detector.findings(), detector.findings()
                )
            checkpoint = [
                detector.register.next_batch_no(),
                max(silver.batch_numbers()) + 1,
            ]
            state_dir.publish_file(name, json.dumps(checkpoint).encode())
        step, next_silver_batch_no = json.loads(state_dir.read_file(name))
        detector.reserve_step(step)
        removed_df = remove_rows(silver, predicate, name)
        detector.correct(removed_df, silver.read(before=next_silver_batch_no), step)
        key = lake.audit.key_for(state_dir, name)
        lake.audit.log(
            RETRACTION_JOB,
            SUCCESS,
            key=key,
            file_path=silver.folder.path,
            row_count=removed_df.count(),
        )
    return _classify_finding_outcomes(
        detector.findings(before=step), detector.findings(before=step + 1)
    )


def retract_load(lake: Lakehouse, load_no: int, name: str | None = None) -> DataFrame:
    """Retract all rows with this `load_no`. Retracting the same load again after redelivery requires a new `name`."""
    return retract(
        lake, col("load_no").try_cast("bigint") == load_no, name or f"load-{load_no}"
    )


def _classify_finding_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    signed_df = before.withColumn("sign", lit(-1)).union(
        after.withColumn("sign", lit(1))
    )
    outcome = expr(
        "CASE sum(sign) WHEN 0 THEN 'kept' WHEN 1 THEN 'raised' ELSE 'withdrawn' END AS outcome"
    )
    return signed_df.groupBy(*MATCH_COLUMNS).agg(outcome)
