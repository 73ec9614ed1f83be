"""Tests for the physical plan properties that the jobs need to scale on a large cluster."""

import pytest
from pyspark.sql import DataFrame

from tests.helpers import LARGE_TABLE_CONF, settings
from tillwatch.operators.file_checks import find_duplicate_files
from tillwatch.operators.networks import connected_networks
from tillwatch.operators.ordering import number_rows
from tillwatch.operators.patterns import UpgradeRule
from tillwatch.operators.percentiles import rank_pairs
from tillwatch.queries import audit, patterns, silver


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame, *, executed: bool = False) -> str:
        if executed:
            df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_plan


@pytest.mark.parametrize(
    ("job", "shuffles", "columns"),
    [
        (
            silver.clean_transactions,
            0,
            "seq_no:bigint,load_no:int,customer:string,gender:string,merchant:string,amount",
        ),
        (patterns.merchant_totals, 1, "struct<merchant:string>"),
        (
            patterns.patid2_child,
            1,
            "struct<customer:string,merchant:string,amount:string>",
        ),
        (
            patterns.patid3_dei,
            2,
            "struct<customer:string,gender:string,merchant:string>",
        ),
        (
            silver.quality_report,
            1,
            "struct<load_no:int,customer:string,gender:string,merchant:string,amount:string>",
        ),
    ],
)
def test_jobs_prune_columns_and_shuffle_only_aggregates(
    spark, sample_dir, plan_of, job, shuffles, columns
):
    plan = plan_of(job(spark, sample_dir))
    assert columns in plan
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not any(keyword in plan for keyword in ("Join", "Python", "SinglePartition"))


@pytest.mark.parametrize(
    "job", [audit.audit_run_durations, audit.audit_failure_streaks]
)
def test_audit_event_window_is_partitioned_by_job_and_section(
    spark, sample_dir, plan_of, job
):
    event_window = next(
        line
        for line in plan_of(job(spark, sample_dir)).splitlines()
        if "Window" in line
    )
    assert (
        "job_name" in event_window
        and "_section" in event_window
        and "_position" in event_window
    )


def test_ranking_uses_skew_joins_for_hot_merchant_with_tied_values(spark, plan_of):
    pairs_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 'chain', string(id % 999)) AS merchant",
        "md5(string(id)) AS customer",
        "if(id % 20 = 0, id % 7, 1) AS txn_count",
        "if(id % 20 = 0, double(id), 2.5D) AS avg_value",
    )
    with settings(spark, LARGE_TABLE_CONF):
        skew_joins = [
            line
            for line in plan_of(
                rank_pairs(pairs_df, window_pairs=1_000), executed=True
            ).splitlines()
            if "SortMergeJoin(skew=true)" in line
        ]
    assert any("txn_count" in join for join in skew_joins) and any(
        "avg_value" in join for join in skew_joins
    )


def test_upgrade_rule_avoids_shuffle_and_sort_for_hot_merchant(spark, plan_of):
    pairs_df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'chain', string(id % 999)) AS merchant",
        "string(id) AS customer",
        "1 + id % 50 AS txn_count",
        "double(id % 777) AS avg_value",
    )
    plan = plan_of(UpgradeRule().matches(pairs_df, window_pairs=1_000), executed=True)
    assert not any(
        keyword in plan for keyword in ("hashpartitioning", "Sort", "Window")
    )


def test_row_numbering_avoids_shuffle_and_pushes_down_range_filter(spark, plan_of):
    with settings(spark, LARGE_TABLE_CONF):
        plan = plan_of(
            number_rows(spark.range(100, numPartitions=10)).between(15, 45),
            executed=True,
        )
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(_row_id" in plan


def test_duplicate_detection_uses_skew_join_for_heavily_duplicated_file(spark, plan_of):
    files_df = spark.range(9_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS chunk_id",
        "timestamp_seconds(id) AS landed_at",
        "concat('header\n', if(id % 4 = 0, id % 900, 0)) AS content",
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in plan_of(find_duplicate_files(files_df), executed=True)


def test_connected_networks_uses_skew_join_for_giant_component(spark, plan_of):
    edges_df = spark.range(9_000, numPartitions=8).selectExpr(
        "if(id % 4 = 0, string(id % 900), 'chain') AS merchant",
        "md5(string(id)) AS customer",
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in plan_of(connected_networks(edges_df), executed=True)
