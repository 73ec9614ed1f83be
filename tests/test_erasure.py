"""Tests for customer erasure. All customers and payments are synthetic."""

from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import LARGE_TABLE_CONF, collect_sorted_rows, settings, table
from tillwatch.errors import StaleErasureError
from tillwatch.folders import Folder
from tillwatch.plans.erasure import Layer, erase_customers, list_folders_to_purge
from tillwatch.sinks.audit_log import AuditLog
from tillwatch.sinks.removal import ScratchTable


def make_customers_df(spark, *customer_ids: str | None):
    return table(
        spark, [(customer_id,) for customer_id in customer_ids], "customer string"
    )


def read_customers_on_disk(
    folder: Folder, excluded_prefixes: Sequence[str] = ()
) -> set[str]:
    """Return the customer IDs in the Parquet files under the folder, including hidden files."""
    files = Path(folder.uri().removeprefix("file:")).rglob("*.parquet")
    tables = [
        pq.ParquetFile(path).read()
        for path in files
        if not f"file:{path}".startswith(tuple(excluded_prefixes))
    ]
    return {
        customer_id.replace("'", "")
        for arrow_table in tables
        for customer_id in arrow_table["customer"].drop_null().to_pylist()
    }


@pytest.mark.parametrize(
    "planning", [{}, LARGE_TABLE_CONF], ids=["broadcast list", "shuffled list"]
)
def test_erases_exact_id_matches_and_leaves_no_copy_in_scratch_tables(
    spark, tmp_path, planning
):
    erased_ids = ["'C1'", "C'1", "C1", "C1"]
    retained_ids = ["c1", " C1", "’C1’", "''", "", None, None]
    rows = [(customer_id, "kept") for customer_id in erased_ids + retained_ids]
    bronze_table = ScratchTable(
        table(spark, rows, "customer string, listed string"), "bronze"
    )
    layers = [Layer("bronze", bronze_table, bronze_table.read, is_raw=True)]
    audit_log = AuditLog(spark, str(tmp_path / "audit"))
    record_folder = Folder(spark, str(tmp_path / "record"))
    with settings(spark, planning):
        receipt_df = erase_customers(
            layers,
            make_customers_df(spark, "C1", "C1", "absent", "", None),
            record_folder,
            audit_log,
        )

    assert collect_sorted_rows(receipt_df) == [
        ("bronze", None, 7, 7),
        ("bronze", "C1", 4, 0),
        ("bronze", "absent", 0, 0),
    ]
    assert collect_sorted_rows(bronze_table.read()) == collect_sorted_rows(
        table(spark, rows[len(erased_ids) :], "customer string, listed string")
    )
    assert "C1" not in read_customers_on_disk(
        bronze_table.folder
    ) and not list_folders_to_purge(layers)
    assert collect_sorted_rows(
        audit_log.read().select("job_name", "row_count", "error_message")
    ) == [("ERASURE_BRONZE", 4, "")]
    with pytest.raises(StaleErasureError):
        erase_customers(
            layers, make_customers_df(spark, "c1"), record_folder, audit_log
        )


def test_resumed_erasure_fails_if_rows_arrived_after_interruption(
    spark, tmp_path, monkeypatch
):
    silver_table = ScratchTable(make_customers_df(spark, "A", "B"), "silver")
    customers_df = make_customers_df(spark, "A")
    layers = [Layer("silver", silver_table, silver_table.read)]
    audit_log = AuditLog(spark, str(tmp_path / "audit"))
    first_folder, second_folder = (
        Folder(spark, str(tmp_path / name)) for name in ("first", "second")
    )

    def raise_os_error(*_) -> None:
        raise OSError("out of order")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="out of order"):
        patch.setattr(silver_table, "retire", raise_os_error)
        erase_customers(layers, customers_df, first_folder, audit_log)
    silver_table.append(customers_df, 1)
    with pytest.raises(StaleErasureError, match="new name"):
        erase_customers(layers, customers_df, first_folder, audit_log)
    assert audit_log.successes("ERASURE_SILVER").isEmpty()
    erase_customers(layers, customers_df, second_folder, audit_log)
    assert collect_sorted_rows(silver_table.read()) == [("B",)]
