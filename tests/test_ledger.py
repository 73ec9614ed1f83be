"""Scalability tests for deduplicating new findings against known ones."""

from tests.helpers import collect_sorted_rows, count_tasks_per_stage
from tillwatch.sinks.register import NewFindingsLedger


def test_deduplication_task_count_scales_with_known_findings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillwatch.session._BYTES_PER_PARTITION", 8_000)
    session = spark.newSession()
    for key in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        session.conf.set(f"spark.sql.adaptive.{key}", "1")
    columns = (
        "'PatId2' AS patternid",
        "'CHILD' AS actiontype",
        "string(id) AS customer",
        "'shop' AS merchant",
    )
    known_df = session.range(19_998).selectExpr(*columns)
    matches_df = session.range(19_997, 19_999).selectExpr(*columns)
    ledger = NewFindingsLedger(session, str(tmp_path))
    assert (
        count_tasks_per_stage(session, lambda: ledger.admit(matches_df, 0, known_df))[
            -1
        ]
        == 20
    )
    assert collect_sorted_rows(ledger.table.read().select("customer")) == [("19998",)]
