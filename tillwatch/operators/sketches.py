"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tillwatch.operators.patterns import DeiRule, UpgradeRule

# Sketches of 2^14 entries have a standard error of 0.8%, and small merchants' sketches stay small.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1_000

# Every scan task emits a sketch for each large merchant. Above this many tasks, sketches are merged in two stages.
FAN_IN = 1_000


def _customer_hash() -> Column:
    """Hash non-null customer IDs, because sketches ignore empty strings and an empty ID must still be counted."""
    return when(col("customer").isNotNull(), xxhash64("customer"))


def _tree_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, tuple[Column, Callable[[str], Column]]],
    fan_in: int,
) -> DataFrame:
    """Aggregate by `keys`, in two stages if `df` has more than `fan_in` partitions.

    `aggregations` maps each output column to its aggregate expression and a function that merges partial results.
    """
    agg_exprs = [aggregate.alias(name) for name, (aggregate, _) in aggregations.items()]
    if df.rdd.getNumPartitions() <= fan_in:
        return df.groupBy(*keys).agg(*agg_exprs)
    by_task_group = df.withColumn(
        "_tasks", floor(spark_partition_id() / fan_in)
    ).groupBy(*keys, "_tasks")
    merge_exprs = [merge(name).alias(name) for name, (_, merge) in aggregations.items()]
    return by_task_group.agg(*agg_exprs).groupBy(*keys).agg(*merge_exprs)


def estimate_gender_balance(
    silver: DataFrame, rule: DeiRule = DeiRule(), fan_in: int = FAN_IN
) -> DataFrame:
    """Estimate distinct male and female customers per merchant without shuffling customer rows.

    Theta sketches depend only on the set of customers, so row order and duplicates do not affect the result.
    """

    def build_sketch(gender: str) -> Column:
        return theta_sketch_agg(
            when(col("gender") == gender, _customer_hash()), SKETCH_BITS
        )

    def merge_sketches(name: str) -> Column:
        return theta_union_agg(name, SKETCH_BITS)

    aggregations = {
        "m_estimate": (build_sketch("M"), merge_sketches),
        "f_estimate": (build_sketch("F"), merge_sketches),
    }
    return (
        _tree_aggregate(silver, ["merchant"], aggregations, fan_in)
        .withColumns({name: theta_sketch_estimate(name) for name in aggregations})
        .withColumn("dei_suspected", rule.holds("m_estimate", "f_estimate"))
    )


def estimate_upgrade_cutoffs(
    pairs: DataFrame, rule: UpgradeRule = UpgradeRule()
) -> DataFrame:
    """Estimate each merchant's transaction count and mean value cutoffs with approximate percentiles, not ranking."""
    return (
        pairs.filter("merchant IS NOT NULL")
        .groupBy("merchant")
        .agg(
            count("*").alias("pair_count"),
            percentile_approx(
                "txn_count", rule.min_txn_percentile, RANK_ACCURACY
            ).alias("count_cutoff"),
            percentile_approx(
                "avg_value", rule.max_value_percentile, RANK_ACCURACY
            ).alias("value_cutoff"),
        )
    )


def build_reach_sketches(silver: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Build a HyperLogLog sketch of customers per merchant and load. Each is at most 16 kB and meant to be stored."""
    aggregations = {
        "txn_count": (count("*"), F.sum),
        "customers": (hll_sketch_agg(_customer_hash(), SKETCH_BITS), hll_union_agg),
    }
    valid_df = silver.filter("merchant IS NOT NULL AND customer IS NOT NULL")
    return _tree_aggregate(valid_df, ["merchant", "load_no"], aggregations, fan_in)


def estimate_reach(sketches_df: DataFrame) -> DataFrame:
    """Estimate each merchant's per-load and cumulative distinct customers from the sketches alone."""
    cumulative_sketch = hll_union_agg("customers").over(
        Window.partitionBy("merchant").orderBy("load_no")
    )
    return sketches_df.select(
        "merchant",
        "load_no",
        "txn_count",
        hll_sketch_estimate("customers").alias("load_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("total_estimate"),
    )
