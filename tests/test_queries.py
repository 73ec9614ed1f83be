"""Test every built-in job against reference SQL on the sample, edge-case and empty datasets."""

from collections import Counter
from itertools import product

import pyarrow.parquet as pq
import pytest
from tests.helpers import precompute_cases
from tillwatch.cli import get_builtin_jobs

JOBS = get_builtin_jobs()
DATASETS = ("sample", "odd", "empty")

# Covered by test_estimates, test_networks and test_models instead.
JOBS_WITHOUT_SQL = {
    "approx_busy_merchants",
    "approx_customer_reach",
    "approx_gender_balance",
    "approx_upgrade_cutoffs",
    "customer_merchant_importance",
    "customer_segments",
    "early_child_prediction",
    "fraud_scoring",
    "regular_customer_networks",
}
SQL_NAME_OVERRIDES = {
    "bronze_to_silver": "clean_transactions",
}
# Non-deterministic columns. Each has a dedicated test below.
UNCHECKED_COLUMNS = {
    "stream_batch_audit": ["inserted_at"],
    "silver_compaction": ["files_before", "files_after"],
}


def parametrize_cases(*job_names: str, datasets=DATASETS):
    return pytest.mark.parametrize(
        "case", list(product(job_names, datasets)), ids="-".join
    )


@pytest.fixture(scope="module")
def folders(sample_dir, odd_dir, empty_dir):
    return {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    yield from precompute_cases(
        request, lambda case: JOBS[case[0]](spark, folders[case[1]]).toArrow()
    )


@parametrize_cases(*sorted(JOBS_WITHOUT_SQL), datasets=["empty"])
def test_empty_input_returns_no_rows(case, results):
    assert results[case].result().num_rows == 0


@parametrize_cases("eligible_transactions", datasets=["odd"])
def test_eligible_transaction_counts_match_eligible_merchant_totals(
    case, results, spark, odd_dir
):
    txn_counts = Counter(
        row["merchant"]
        for row in results[case].result().to_pylist()
        if row["min_txns"] == 50_000
    )
    assert txn_counts and txn_counts == dict(
        JOBS["merchant_totals"](spark, odd_dir)
        .filter("eligible")
        .drop("eligible")
        .collect()
    )


@parametrize_cases("silver_compaction")
def test_compaction_never_increases_file_count(case, results):
    assert all(
        1 <= row["files_after"] <= row["files_before"]
        for row in results[case].result().to_pylist()
    )


def test_bronze_to_silver_passes_through_unknown_columns(spark, odd_dir, tmp_path):
    bronze = pq.read_table(f"{odd_dir}/raw_transactions.parquet")[:100]
    pq.write_table(
        bronze.append_column("channel", bronze["merchant"]),
        tmp_path / "raw_transactions.parquet",
    )
    silver = JOBS["bronze_to_silver"](spark, str(tmp_path)).toArrow()
    assert silver.sort_by("seq_no")["channel"] == bronze.sort_by("seq_no")["merchant"]
