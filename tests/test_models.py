"""Tests for model accuracy on held-out data and for data leakage into model scores."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.comparing import run_sql
from tests.helpers import SILVER_SCHEMA, collect_sorted_rows, table
from tillwatch.models.early_child import predict_children
from tillwatch.models.fraud import score_fraud, train_fraud_model
from tillwatch.models.segments import segment_customers
from tillwatch.queries import insights
from tillwatch.queries.inputs import read_bronze
from tillwatch.queries.sql import expected_sql


@pytest.fixture(scope="module")
def silver(sample_dir) -> pd.DataFrame:
    return run_sql(expected_sql("clean_transactions"), sample_dir).to_pandas()


@pytest.fixture(scope="module")
def fraud_model(spark, sample_dir, tmp_path_factory) -> tuple[str, pd.DataFrame]:
    path = str(tmp_path_factory.mktemp("fraud") / "model")
    return path, insights.fraud_scoring(spark, sample_dir, path).toArrow().to_pandas()


def test_fraud_model_meets_auc_threshold_on_latest_load(fraud_model, silver):
    _, scored = fraud_model
    assert sorted(scored.seq_no) == sorted(
        silver.seq_no[silver.load_no == silver.load_no.max()]
    )
    labelled = scored.dropna()
    fraud_ranks = labelled.score.rank()[labelled.fraud_label == 1]
    roc_auc = (fraud_ranks.mean() - (len(fraud_ranks) + 1) / 2) / (
        len(labelled) - len(fraud_ranks)
    )
    assert roc_auc >= 0.87


def test_saved_fraud_model_scores_edge_case_rows_without_label_or_seq_no(
    spark, fraud_model, odd_dir
):
    bronze = read_bronze(spark, odd_dir).drop("fraud", "seq_no")
    assert (
        score_fraud(bronze, fraud_model[0]).where("score BETWEEN 0 AND 1").count()
        == bronze.count()
    )


def test_fraud_model_trains_without_positive_labels(spark, odd_dir, tmp_path):
    non_fraud_df = read_bronze(spark, odd_dir).where("fraud = '0'")
    train_fraud_model(non_fraud_df, str(tmp_path / "model"))
    assert (
        score_fraud(non_fraud_df, str(tmp_path / "model"))
        .agg(F.max("score"))
        .first()[0]
        < 0.01
    )


def test_segments_are_compact_and_non_empty(spark, sample_dir, silver):
    customers = (
        insights.customer_segments(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .set_index("customer")
        .sort_index()
    )
    profiles = silver.groupby("customer").agg(
        txn_count=("seq_no", "size"),
        merchant_count=("merchant", "nunique"),
        avg_value=("amount", "mean"),
    )
    pd.testing.assert_frame_equal(customers[profiles.columns], profiles)

    features = np.log1p(profiles.fillna(0).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), customers.segment].sum()
        <= 0.45 * (features.to_numpy() ** 2).sum()
    )


def test_customers_with_identical_features_share_a_segment(spark):
    silver_df = table(
        spark,
        [("M", "a", None, None), ("M", "b", None, -5.0), ("M", None, None, 1.0)],
        SILVER_SCHEMA,
    )
    assert collect_sorted_rows(segment_customers(silver_df)) == [
        ("a", 1, 1, None, 0),
        ("b", 1, 1, -5.0, 0),
    ]


def test_early_child_prediction_meets_precision_and_calibration_thresholds(
    spark, sample_dir, silver
):
    pairs = insights.early_child_prediction(spark, sample_dir).toArrow().to_pandas()
    expected = silver.assign(early=silver.load_no <= 3).groupby(
        ["merchant", "customer"]
    )
    expected = pd.DataFrame(
        {
            "early_count": expected.early.sum(),
            "became_child": (expected.size() >= 80)
            & (expected.amount.mean().round(9) < 23),
        }
    )
    pd.testing.assert_frame_equal(
        pairs.set_index(["merchant", "customer"]).sort_index()[expected.columns],
        expected[expected.early_count > 0],
    )
    positive_count = pairs.became_child.sum()
    top_pairs = pairs.sort_values(
        ["score", "became_child"], ascending=[False, True]
    ).head(positive_count)
    assert pairs.score.between(0, 1).all()
    assert top_pairs.became_child.mean() >= 0.65
    assert pairs.score.sum() == pytest.approx(positive_count, rel=0.25)


def test_pair_label_does_not_leak_into_its_own_score(spark):
    def get_label_and_score(later_payment_count: int):
        rows = [
            ("M", str(n), 5.0, load_no)
            for n in range(40)
            for load_no in (3, 4)
            for _ in range(2 * n)
        ]
        rows += [("M", "watched", 5.0, 3)] * 30 + [
            ("M", "watched", 5.0, 4)
        ] * later_payment_count
        predictions = predict_children(
            table(
                spark,
                rows,
                "merchant string, customer string, amount double, load_no int",
            )
        )
        return (
            predictions.where("customer = 'watched'")
            .select("became_child", "score")
            .first()
        )

    negative = get_label_and_score(0)
    positive = get_label_and_score(100)
    assert (negative.became_child, positive.became_child) == (False, True)
    assert negative.score == pytest.approx(positive.score, rel=1e-6)
