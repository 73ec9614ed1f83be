"""Named views over a lakehouse's tables and monitoring reports."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwatch.operators import audit_reports, file_checks, findings
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.sources.landing import count_records, read_files


def _landed_files(lake: Lakehouse) -> DataFrame:
    return read_files(lake.spark, lake.landing)


def chunk_verdicts(lake: Lakehouse) -> DataFrame:
    """Reconcile each chunk's audited row count with the actual record count of its file."""
    landed_counts = count_records(lake.spark, lake.landing)
    return audit_reports.reconcile_chunks(lake.audit.read(), landed_counts)


def _merchant_actions(lake: Lakehouse) -> DataFrame:
    return findings.merchant_actions(
        lake.gold.contents(), lake.silver.table.read(), lake.detector.rules
    )


VIEWS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "raw": Lakehouse.landed_records,
    "raw_headers": lambda lake: file_checks.check_required_columns(_landed_files(lake)),
    "raw_types": lambda lake: file_checks.infer_column_types(_landed_files(lake)),
    "raw_copies": lambda lake: file_checks.find_duplicate_files(_landed_files(lake)),
    "bronze": lambda lake: lake.bronze.table.read(),
    "bronze_columns": lambda lake: lake.bronze.schema_history(),
    "bronze_rescued": lambda lake: lake.bronze.rescued_rows(),
    "silver": lambda lake: lake.silver.table.read(),
    "silver_versions": lambda lake: lake.silver.table.growth(),
    "findings": lambda lake: lake.detector.findings(),
    "gold": lambda lake: lake.gold.exported(),
    "gold_queue": lambda lake: lake.gold.queue(),
    "gold_files": lambda lake: lake.gold.manifest(),
    "gold_runs": lambda lake: lake.gold.run_summary(),
    "merchant_actions": _merchant_actions,
    "audit": lambda lake: lake.audit.read(),
    "audit_days": lambda lake: audit_reports.daily_summary(lake.audit.read()),
    "audit_runs": lambda lake: audit_reports.run_durations(lake.audit.read()),
    "audit_outages": lambda lake: audit_reports.failure_streaks(lake.audit.read()),
    "audit_errors": lambda lake: audit_reports.error_groups(lake.audit.read()),
    "audit_chunks": chunk_verdicts,
    "job_status": lambda lake: lake.status_board.result(),
    "job_stalls": lambda lake: lake.stalled_runs.alerts(),
    "layers": Lakehouse.layer_counts,
}


def query_views(lake: Lakehouse, statement: str) -> DataFrame:
    """Run Spark SQL over the views. Some are expensive to build, so only those named in `statement` are registered."""
    for name in VIEWS.keys() & re.findall(r"\w+", statement.lower()):
        VIEWS[name](lake).createOrReplaceTempView(name)
    return lake.spark.sql(statement)
