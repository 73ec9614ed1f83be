"""Batch queries for the three detection patterns and their underlying statistics, over the full history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tillwatch.operators import pairs
from tillwatch.operators.cleaning import clean
from tillwatch.operators.patterns import (
    ChildRule,
    DeiRule,
    UpgradeRule,
    sweep_child_thresholds,
)
from tillwatch.operators.percentiles import filter_large_merchant_pairs, rank_pairs
from tillwatch.plans.detection_run import run_detection
from tillwatch.queries.inputs import ARCHIVE_RUN_AT, read_bronze, read_silver
from tillwatch.scratch import materialize

# Merchant transaction counts above which upgrades are reported: the agreed one, and a preview for smaller merchants.
UPGRADE_SIZE_THRESHOLDS = (UpgradeRule.min_txns, 500)


def merchant_totals(
    spark: SparkSession, data_dir: str, rule: UpgradeRule = UpgradeRule()
) -> DataFrame:
    """Count transactions per merchant and flag the merchants eligible for upgrades."""
    return pairs.merchant_totals(read_silver(spark, data_dir)).withColumn(
        "eligible", rule.is_eligible()
    )


def _explode_by_size_threshold(df: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Emit each row once per threshold in `sizes` that its `total_txns` exceeds, with the threshold as `min_txns`."""
    return df.select(explode(lit(list(sizes))).alias("min_txns"), "*").filter(
        "total_txns > min_txns"
    )


def eligible_transactions(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = UPGRADE_SIZE_THRESHOLDS
) -> DataFrame:
    """Return the silver rows of upgrade-eligible merchants for each size threshold."""
    eligible_df = UpgradeRule(min(sizes)).eligible_transactions(
        read_silver(spark, data_dir)
    )
    return _explode_by_size_threshold(eligible_df, sizes).drop("total_txns")


def customer_merchant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count and mean value per customer-merchant pair."""
    return pairs.pair_stats(read_silver(spark, data_dir), rounded=False)


def pair_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's exact percentile ranks within each merchant, by transaction count and by mean value."""
    return rank_pairs(materialize(pairs.pair_stats(read_silver(spark, data_dir)))).drop(
        "total_txns"
    )


def upgrade_cutoffs(
    spark: SparkSession,
    data_dir: str,
    rule: UpgradeRule = UpgradeRule(),
    sizes: Sequence[int] = UPGRADE_SIZE_THRESHOLDS,
) -> DataFrame:
    """Compute the exact transaction count and mean value upgrade cutoffs for merchants above each size threshold."""
    eligible_df, _ = filter_large_merchant_pairs(
        materialize(pairs.pair_stats(read_silver(spark, data_dir))), min(sizes)
    )
    return _explode_by_size_threshold(rule.cutoffs(eligible_df), sizes)


def _upgrades_by_size(
    stats: DataFrame, rule: UpgradeRule, sizes: Sequence[int]
) -> DataFrame:
    """Return upgrade matches for each threshold in `sizes`. Ranks don't depend on it, so they are computed once."""
    return _explode_by_size_threshold(
        replace(rule, min_txns=min(sizes)).matches(materialize(stats)), sizes
    ).drop("total_txns")


def patid1_upgrade(
    spark: SparkSession,
    data_dir: str,
    rule: UpgradeRule = UpgradeRule(),
    sizes: Sequence[int] = UPGRADE_SIZE_THRESHOLDS,
) -> DataFrame:
    """Find customers to upgrade: a large merchant's top decile by transaction count and bottom decile by mean value."""
    return _upgrades_by_size(
        pairs.pair_stats(read_silver(spark, data_dir)), rule, sizes
    )


def patid1_as_coded(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = UPGRADE_SIZE_THRESHOLDS
) -> DataFrame:
    """Apply the legacy upgrade rule used by earlier exports, which selects the least frequent low-value customers."""
    return patid1_upgrade(spark, data_dir, UpgradeRule(least_frequent=True), sizes)


def patid1_over_categories(
    spark: SparkSession,
    data_dir: str,
    rule: UpgradeRule = UpgradeRule(),
    sizes: Sequence[int] = UPGRADE_SIZE_THRESHOLDS,
) -> DataFrame:
    """Apply the upgrade rule with transaction categories weighted equally in each customer's mean value."""
    silver = clean(read_bronze(spark, data_dir), keep=("category",))
    return _upgrades_by_size(pairs.pair_stats_over_categories(silver), rule, sizes)


def patid2_child(
    spark: SparkSession, data_dir: str, rule: ChildRule = ChildRule()
) -> DataFrame:
    """Customers with at least 80 payments at one merchant that average under 23."""
    return rule.matches(pairs.pair_stats(read_silver(spark, data_dir)))


def child_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    txn_thresholds: Sequence[int] = (20, 40, 80, 120, 160),
    value_thresholds: Sequence[int] = (15, 23, 30),
) -> DataFrame:
    """Count the pairs, merchants, customers and transactions `ChildRule` would flag at each threshold combination."""
    return sweep_child_thresholds(
        pairs.pair_stats(read_silver(spark, data_dir)), txn_thresholds, value_thresholds
    )


def gender_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct customers per merchant and recorded gender."""
    return pairs.customers_by_gender(read_silver(spark, data_dir))


def gender_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each merchant's distinct customer counts into male and female columns."""
    return pairs.gender_balance(pairs.pair_totals(read_silver(spark, data_dir)))


def patid3_dei(
    spark: SparkSession, data_dir: str, rule: DeiRule = DeiRule()
) -> DataFrame:
    """Find merchants with more than 100 female customers and more male than female customers."""
    return rule.matches(gender_pivot(spark, data_dir))


def detections_all(
    spark: SparkSession, data_dir: str, run_at: datetime | None = ARCHIVE_RUN_AT
) -> DataFrame:
    """Return the detections for all three patterns, timestamped with `run_at`."""
    return run_detection(read_silver(spark, data_dir), run_at=run_at).detections
