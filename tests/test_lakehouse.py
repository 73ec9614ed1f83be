import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows, settings, table
from tillwatch.cli import main
from tillwatch.plans.maintenance import load_strict_silver
from tillwatch.sinks.tables import BatchTable

HEADER = "customer,gender,merchant,amount\n"
CUSTOMERS = [(f"C{number}",) for number in range(7)]


def raise_os_error(*_, **__):
    raise OSError("out of order")


def test_strict_load_routes_every_row_to_silver_or_quarantine(spark, tmp_path):
    rows = [
        ("'M'", "'C'", None, "-1", "7"),
        ("' '", None, "F", "x", "8"),
        ("M", "C", "F", "1,5", "9"),
    ]
    bronze = table(
        spark,
        rows,
        "merchant string, customer string, gender string, amount string, step string",
    )
    silver = BatchTable(spark, str(tmp_path / "silver"))
    quarantine = BatchTable(spark, str(tmp_path / "quarantine"))
    load_strict_silver(bronze, silver, quarantine)
    assert collect_sorted_rows(silver.read()) == [("M", "C", None, -1.0)]
    assert collect_sorted_rows(quarantine.read()) == [
        (*rows[1], "no_merchant"),
        (*rows[2], "bad_amount"),
    ]


def test_cli_exits_with_error_message_when_source_is_missing(spark, tmp_path):
    with pytest.raises(
        SystemExit, match="tillwatch: no copy of the source could be read"
    ):
        main(["run", str(tmp_path / "lake"), str(tmp_path / "absent.csv")])


def test_cli_lists_and_runs_builtin_jobs(spark, sample_dir, capsys):
    main(["list"])
    assert (
        "patid2_child: Customers with at least 80 payments" in capsys.readouterr().out
    )
    main(["query", "patid2_child", sample_dir])
    assert "CHILD" in capsys.readouterr().out
