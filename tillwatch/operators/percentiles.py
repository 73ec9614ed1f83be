"""Compute exact percent ranks of customers within each merchant, scaling to any number of customers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    log1p,
    rint,
    signum,
    struct,
    zeroifnull,
)

from tillwatch.operators.ordering import with_running_aggregates
from tillwatch.scratch import materialize

# Merchants with up to this many pairs are ranked in a single task. Larger ones are spread across the cluster.
MAX_WINDOW_PAIRS = 100_000

# Up to this many merchants are selected with an IN filter on the scan instead of a join.
_MAX_LISTED_MERCHANTS = 50

# Values within about 0.1% of each other share a bucket.
BUCKETS_PER_LOG_UNIT = 1_024

# For running aggregates, values within about one part per million of each other go to the same task.
FINE_BUCKETS_PER_LOG_UNIT = 1_024 * BUCKETS_PER_LOG_UNIT

_RANKED_COLUMNS = (
    "merchant",
    "customer",
    "txn_count",
    "avg_value",
    "txn_percentile",
    "txn_percentile_desc",
    "value_percentile",
    "total_txns",
)


def _merchant_sizes(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("merchant").agg(
        expr("sum(txn_count) AS total_txns"), expr("count(*) AS pair_count")
    )


def filter_large_merchant_pairs(
    pairs: DataFrame, min_txns: int
) -> tuple[DataFrame, int]:
    """Return the pairs of non-null merchants with more than `min_txns` transactions, and their maximum pair count."""
    pairs = pairs.select("merchant", "customer", "txn_count", "avg_value").filter(
        "merchant IS NOT NULL"
    )
    merchant_sizes = _merchant_sizes(pairs).filter(col("total_txns") > min_txns)
    top_merchants = merchant_sizes.orderBy(desc("pair_count")).take(
        _MAX_LISTED_MERCHANTS + 1
    )
    max_pair_count = top_merchants[0].pair_count if top_merchants else 0
    if min_txns <= 0:
        return pairs, max_pair_count
    if len(top_merchants) <= _MAX_LISTED_MERCHANTS:
        return (
            pairs.filter(col("merchant").isin([row.merchant for row in top_merchants])),
            max_pair_count,
        )
    return (
        pairs.join(
            materialize(merchant_sizes.select("merchant")), "merchant", "left_semi"
        ),
        max_pair_count,
    )


def rank_pairs(
    pairs: DataFrame, *, min_txns: int = 0, window_pairs: int = MAX_WINDOW_PAIRS
) -> DataFrame:
    """Return the pairs of non-null merchants with more than `min_txns` transactions, with their percent ranks.

    `txn_percentile` and `value_percentile` are the fractions of the merchant's other pairs with a strictly
    lower `txn_count` and `avg_value`, with nulls ranked first; `txn_percentile_desc` is the fraction with a
    strictly higher count. `pairs` is read more than once, so it should be materialized.
    """
    eligible_pairs, max_pair_count = filter_large_merchant_pairs(pairs, min_txns)
    if max_pair_count <= window_pairs:
        return rank_by_window(eligible_pairs)
    skewed_merchants = materialize(
        _merchant_sizes(eligible_pairs).filter(col("pair_count") > window_pairs)
    )
    window_ranked = rank_by_window(
        eligible_pairs.join(skewed_merchants, "merchant", "left_anti")
    )
    return window_ranked.unionByName(
        _rank_by_histogram(eligible_pairs.join(skewed_merchants, "merchant"))
    )


def rank_by_window(pairs: DataFrame) -> DataFrame:
    """Compute the `rank_pairs` percent ranks with window functions. Each merchant must fit in a single task."""
    partition_clause = "PARTITION BY merchant"
    pair_count = f"count(*) OVER ({partition_clause})"
    # Reuse the ascending order to avoid a third sort.
    pairs_above = (
        f"{pair_count} - count(*) OVER ({partition_clause} ORDER BY txn_count)"
    )
    return pairs.selectExpr(
        "*",
        f"percent_rank() OVER ({partition_clause} ORDER BY txn_count) AS txn_percentile",
        f"({pairs_above}) / greatest({pair_count} - 1, 1) AS txn_percentile_desc",
        f"percent_rank() OVER ({partition_clause} ORDER BY avg_value) AS value_percentile",
        f"sum(txn_count) OVER ({partition_clause}) AS total_txns",
    ).select(*_RANKED_COLUMNS)


def _rank_by_histogram(pairs: DataFrame) -> DataFrame:
    """Compute percent ranks by joining each pair to cumulative histograms of its merchant's distinct values."""
    other_pair_count = greatest(col("pair_count") - 1, lit(1))
    count_histogram = _histogram(pairs, "txn_count").withColumnsRenamed(
        {"below": "fewer", "tied": "as_many"}
    )
    value_histogram = _histogram(pairs, "avg_value").select(
        "merchant", "avg_value", col("below").alias("cheaper")
    )
    return (
        pairs.join(count_histogram, ["merchant", "txn_count"])
        .join(value_histogram, ["merchant", "avg_value"], "left")
        .withColumns(
            {
                "txn_percentile": col("fewer") / other_pair_count,
                "txn_percentile_desc": (
                    col("pair_count") - col("fewer") - col("as_many")
                )
                / other_pair_count,
                "value_percentile": zeroifnull("cheaper") / other_pair_count,
            }
        )
        .select(*_RANKED_COLUMNS)
    )


def _histogram(pairs: DataFrame, measure_col: str) -> DataFrame:
    """For each merchant and value of `measure_col`, count the pairs equal to it (`tied`) and lower (`below`)."""
    cumulative_counts = with_running_aggregates(
        pairs.groupBy("merchant", measure_col).agg(count("*").alias("tied")),
        {"through": col("tied")},
        keys=["merchant"],
        position=struct(measure_col),
        section=log_bucket(col(measure_col), FINE_BUCKETS_PER_LOG_UNIT),
    )
    return cumulative_counts.select(
        "merchant", measure_col, "tied", (col("through") - col("tied")).alias("below")
    )


def log_bucket(
    value: Column, buckets_per_log_unit: int = BUCKETS_PER_LOG_UNIT
) -> Column:
    """Map `value` to a log-scale bucket. The mapping is non-decreasing, and buckets widen with magnitude."""
    return rint(signum(value) * log1p(F.abs(value)) * buckets_per_log_unit)
