"""Erase customers from the stored layers and produce a receipt of per-layer row counts.

Each erasure stores its state in a dedicated folder outside the layers, because that state contains customer IDs:

    customers/   IDs of the customers to erase
    before/      per-layer row counts before the erasure, for each of those customers and for all other rows
    receipt/     the same counts, before and after the erasure
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit

from tillwatch.errors import StaleErasureError
from tillwatch.folders import Folder, validate_path_name
from tillwatch.functions.text import strip_apostrophes
from tillwatch.plans.lakehouse import Lakehouse
from tillwatch.schemas import require_columns
from tillwatch.scratch import scratch_scope
from tillwatch.session import workload_defaults
from tillwatch.sinks.audit_log import FAILURE, SUCCESS, AuditLog
from tillwatch.sinks.removal import erase_rows, list_superseded_folders
from tillwatch.sinks.stores import PartitionedStore

logger = logging.getLogger(__name__)

ERASURE_JOB = "ERASURE"

_STEP_FILE = "detector_step"


@dataclass(frozen=True)
class Layer:
    """A dataset stored in `store` and loaded by `read`. If `is_raw`, customer IDs retain the source's apostrophes."""

    name: str
    store: PartitionedStore
    read: Callable[[], DataFrame]
    is_raw: bool = False

    @property
    def customer(self) -> Column:
        return strip_apostrophes("customer") if self.is_raw else col("customer")


def erase_customers(
    layers: Sequence[Layer], customers: DataFrame, state_dir: Folder, audit: AuditLog
) -> DataFrame:
    """Delete all rows of each `customer` from the layers. IDs match exactly; null and empty IDs are ignored.

    Only folders containing matching rows are rewritten. Superseded folders from earlier runs are moved, not deleted:
    the erasure is complete once `list_superseded_folders` is empty for each store. The audit log notes if any remain.

    Rerunning with the same `state_dir` resumes an interrupted erasure. Returns `rows_before` and `rows_after`
    per `layer` and customer, with a null customer representing all other rows of the layer.
    """
    requested_ids = require_columns(customers, ["customer"]).selectExpr(
        "string(customer) AS customer"
    )
    requested_ids = requested_ids.filter("customer != ''").distinct()
    name = f"erasure-{audit.key_for(state_dir.absolute())}"
    with audit.reporting_failure(ERASURE_JOB), workload_defaults(state_dir.spark):
        is_rerun = (state_dir / "customers").exists()
        stored_ids = _stored(state_dir, "customers", lambda: requested_ids)
        if (
            is_rerun
            and not requested_ids.union(stored_ids)
            .groupBy("customer")
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            raise StaleErasureError(
                f"{state_dir} was begun for other customers; give this erasure a new name"
            )
        before = _stored(
            state_dir, "before", lambda: _row_counts(layers, stored_ids, "rows_before")
        )
        for layer in layers:
            erase_rows(layer.store, layer.customer, stored_ids, name)
        receipt = _stored(
            state_dir,
            "receipt",
            lambda: _combine_row_counts(
                before, _row_counts(layers, stored_ids, "rows_after")
            ),
        )
        if not _audit_layers(layers, receipt, audit, name):
            raise StaleErasureError(
                f"rows have arrived since {state_dir} was begun; erase again under a new name"
            )
    return receipt


def erase_from_lake(lake: Lakehouse, customers: DataFrame, name: str) -> DataFrame:
    """Run `erase_customers` on bronze, silver, gold and the queue, and remove the customers from the detector's counts.

    The lake's jobs must not run until the erasure has finished. Gold files keep their names but contain fewer rows.
    The landing folder, the text of rescued lines and the detector's own folder are not searched for the IDs.
    """
    require_columns(customers, ["customer"])
    state_dir = lake.erasures / validate_path_name(name)
    detector = lake.detector
    if not (state_dir / _STEP_FILE).exists():
        lake.export_detections()
        state_dir.publish_file(
            _STEP_FILE, str(detector.register.next_batch_no()).encode()
        )
    # At step 0 the detector has processed no batches, so it has no state to update.
    if step := int(state_dir.read_file(_STEP_FILE)):
        detector.reserve_step(step)
    receipt = erase_customers(get_lake_layers(lake), customers, state_dir, lake.audit)
    lake.gold.refresh()
    if step:
        with lake.audit.reporting_failure(ERASURE_JOB), workload_defaults(
            lake.spark
        ), scratch_scope():
            detector.forget(receipt, step)
    return receipt


def get_lake_layers(lake: Lakehouse) -> list[Layer]:
    bronze = lake.bronze.table
    silver = lake.silver.table
    gold = lake.gold
    return [
        Layer("bronze", bronze, bronze.read, is_raw=True),
        Layer("silver", silver, silver.read),
        Layer("gold", gold, gold.exported),
        Layer("queue", gold, gold.queue),
    ]


def list_folders_to_purge(layers: Sequence[Layer]) -> list[str]:
    """List folders that may still contain erased customers. Delete them once all erasures and retractions finish."""
    return sorted(
        {folder for layer in layers for folder in list_superseded_folders(layer.store)}
    )


def _stored(
    state_dir: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    if not (state_dir / name).exists():
        with state_dir.publishing(name) as staging_dir:
            compute().write.parquet(staging_dir.path)
    return state_dir.spark.read.parquet((state_dir / name).path)


def _row_counts(
    layers: Sequence[Layer], customer_ids: DataFrame, column: str
) -> DataFrame:
    """Count rows per layer for each of `customer_ids`, grouping all other rows under a null customer.

    The IDs are unioned in as zero counts instead of joined, so rows are pre-aggregated by customer before any shuffle.
    """
    zero_counts = customer_ids.union(
        customer_ids.sparkSession.sql("SELECT string(NULL)")
    ).selectExpr("customer", "0L", "true")

    def count_layer_rows(layer: Layer) -> DataFrame:
        layer_df = layer.read().select(
            layer.customer.alias("customer"),
            expr("1L AS rows"),
            expr("false AS is_listed"),
        )
        return (
            layer_df.union(zero_counts)
            .groupBy("customer")
            .agg(F.sum("rows").alias("rows"), bool_or("is_listed").alias("is_listed"))
            .groupBy(
                lit(layer.name).alias("layer"),
                expr("if(is_listed, customer, NULL) AS customer"),
            )
            .agg(F.sum("rows").alias(column))
        )

    return reduce(DataFrame.union, map(count_layer_rows, layers))


def _combine_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    grouped = before.unionByName(after, allowMissingColumns=True).groupBy(
        "layer", "customer"
    )
    return grouped.agg(
        *(F.sum(column).alias(column) for column in ("rows_before", "rows_after"))
    )


def _audit_layers(
    layers: Sequence[Layer], receipt: DataFrame, audit: AuditLog, key: str
) -> bool:
    """Log each layer's deleted row count, without customer IDs. Returns whether all targeted rows were deleted."""
    layer_totals = (
        receipt.filter("customer IS NOT NULL")
        .groupBy("layer")
        .sum("rows_before", "rows_after")
    )
    counts = {name: (before, after) for name, before, after in layer_totals.collect()}
    events = []
    for layer in layers:
        removed, remaining = counts.get(layer.name, (0, 0))
        issues = (
            [f"{remaining} rows arrived meanwhile and need a new erasure"]
            if remaining
            else []
        )
        if list_superseded_folders(layer.store):
            issues.append("older copies remain below _removals and must be deleted")
        if message := "; ".join(issues):
            logger.warning("%s: %s", layer.store.folder, message)
        status = FAILURE if remaining else SUCCESS
        details = {
            "file_path": layer.store.folder.path,
            "row_count": removed,
            "error_message": message,
        }
        events.append(
            {
                "job_name": f"{ERASURE_JOB}_{layer.name.upper()}",
                "status": status,
                **details,
            }
        )
    audit.log_all(events, key=key)
    return all(event["status"] == SUCCESS for event in events)
