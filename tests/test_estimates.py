"""Compare approximate query results with exact results."""

import pandas as pd
import pytest

from tests.comparing import run_sql
from tests.helpers import collect_sorted_rows
from tillwatch.operators import sketches
from tillwatch.queries import insights, streams
from tillwatch.queries.sql import expected_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_exact_result(query_name: str, data_dir: str) -> pd.DataFrame:
    return run_sql(expected_sql(query_name), data_dir).to_pandas()


def join_with_exact(
    estimates_df, exact: pd.DataFrame, join_keys: list[str]
) -> pd.DataFrame:
    joined = (
        estimates_df.toArrow()
        .to_pandas()
        .merge(exact, "outer", on=join_keys, validate="1:1", indicator=True)
    )
    assert (joined["_merge"] == "both").all()
    return joined


def assert_within_tolerance(estimates: pd.Series, exact: pd.Series):
    assert ((estimates - exact).abs() <= 0.03 * exact).all()


def test_gender_balance(spark, data_dir):
    joined = join_with_exact(
        insights.approx_gender_balance(spark, data_dir),
        compute_exact_result("gender_pivot", data_dir),
        ["merchant"],
    )
    assert_within_tolerance(joined.m_estimate, joined.m_customers)
    assert_within_tolerance(joined.f_estimate, joined.f_customers)
    assert (
        joined.dei_suspected
        == ((joined.f_estimate > 100) & (joined.f_estimate < joined.m_estimate))
    ).all()


def test_customer_reach(spark, data_dir):
    silver = (
        compute_exact_result("clean_transactions", data_dir)
        .dropna(subset=["merchant", "customer"])
        .sort_values("load_no")
    )
    silver["is_new"] = ~silver.duplicated(["merchant", "customer"])
    exact = silver.groupby(["merchant", "load_no"], as_index=False).agg(
        txns=("customer", "size"),
        in_load=("customer", "nunique"),
        new=("is_new", "sum"),
    )
    exact["to_date"] = exact.groupby("merchant").new.cumsum()
    joined = join_with_exact(
        insights.approx_customer_reach(spark, data_dir), exact, ["merchant", "load_no"]
    )
    assert (joined.txn_count == joined.txns).all()
    assert_within_tolerance(joined.load_estimate, joined.in_load)
    assert_within_tolerance(joined.total_estimate, joined.to_date)


def assert_at_percentile(cutoff: float, values: pd.Series, quantile: float):
    if values.empty:
        assert pd.isna(cutoff)
        return
    assert (values - cutoff).abs().min() < 1e-9
    assert (values < cutoff - 1e-9).mean() <= quantile + 0.01
    assert (values <= cutoff + 1e-9).mean() >= quantile - 0.01


def test_upgrade_cutoffs(spark, data_dir):
    cutoffs = {
        row.merchant: row
        for row in insights.approx_upgrade_cutoffs(spark, data_dir).collect()
    }
    stats_by_merchant = compute_exact_result(
        "customer_merchant_stats", data_dir
    ).groupby("merchant")
    assert cutoffs.keys() == stats_by_merchant.size().to_dict().keys()
    for merchant, pair_stats in stats_by_merchant:
        assert cutoffs[merchant].pair_count == len(pair_stats)
        assert_at_percentile(cutoffs[merchant].count_cutoff, pair_stats.txn_count, 0.9)
        assert_at_percentile(
            cutoffs[merchant].value_cutoff, pair_stats.avg_value.dropna(), 0.1
        )


def test_busy_merchants(spark, data_dir):
    totals = (
        compute_exact_result("merchant_totals", data_dir)
        .dropna()
        .set_index("merchant")
        .total_txns
    )
    estimates = (
        streams.approx_busy_merchants(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("merchant")
    )
    shares = totals / totals.sum()
    assert (
        set(shares[shares >= 0.01].index)
        <= set(estimates.index)
        <= set(shares[shares >= 0.009].index)
    )
    assert (
        (totals[estimates.index] - estimates.txn_estimate)
        .between(0, totals.sum() / 1_000)
        .all()
    )
    assert (estimates.total_txns == totals.sum()).all()


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    silver_df = spark.range(400_000, numPartitions=8).selectExpr(
        "'chain' AS merchant",
        "string(id) AS customer",
        "if(id < 250000, 'M', 'F') AS gender",
        "1 AS load_no",
    )
    ((_, male_estimate, female_estimate, dei_suspected),) = balance = (
        collect_sorted_rows(sketches.estimate_gender_balance(silver_df))
    )
    assert (male_estimate, female_estimate) == pytest.approx(
        (250_000, 150_000), rel=0.03
    ) and dei_suspected
    assert (
        collect_sorted_rows(
            sketches.estimate_gender_balance(silver_df.union(silver_df).repartition(3))
        )
        == balance
    )
    assert (
        collect_sorted_rows(sketches.estimate_gender_balance(silver_df, fan_in=3))
        == balance
    )

    returning_df = silver_df.where("gender = 'F'").replace(1, 2, "load_no")
    for fan_in in (sketches.FAN_IN, 3):
        reach = collect_sorted_rows(
            sketches.estimate_reach(
                sketches.build_reach_sketches(silver_df.union(returning_df), fan_in)
            )
        )
        assert reach[1][2] == 150_000 and reach[1][3:] == pytest.approx(
            (150_000, 400_000), rel=0.03
        )
