"""Maintenance jobs that rebuild or clean up stored layers."""

from pyspark.sql import DataFrame

from tillwatch.operators.cleaning import clean
from tillwatch.operators.findings import earliest_detections
from tillwatch.operators.quality import quarantine_reason
from tillwatch.schemas import require_columns
from tillwatch.sinks.gold import GoldFolder
from tillwatch.sinks.tables import BatchTable, repartition_small_result


def load_strict_silver(
    bronze: DataFrame, silver: BatchTable, quarantine: BatchTable, batch_no: int = 0
) -> None:
    """Clean and append valid bronze rows to `silver`; append invalid rows unchanged, with a reason, to `quarantine`."""
    checked_df = require_columns(bronze).withColumn("reason", quarantine_reason())
    silver.append(clean(checked_df.filter("reason IS NULL").drop("reason")), batch_no)
    quarantine.append(
        repartition_small_result(checked_df.filter("reason IS NOT NULL")), batch_no
    )


def repack_gold(detections: DataFrame, target: GoldFolder) -> None:
    """Export the earliest detection of each finding to a new gold folder, oldest first."""
    target.export(0, backlog=earliest_detections(detections))


def reexport_runs(detections: DataFrame, target: GoldFolder) -> DataFrame:
    """Re-export historical runs, identified by `starttime`, and return a summary of what each run wrote."""
    return (
        target.export_history(detections)
        .join(target.run_summary(), "run_no")
        .drop("run_no")
    )
