"""Compute exact per-merchant percentile cutoffs without sorting each merchant's customers.

The first pass builds per-merchant histograms of pairs by transaction count and by mean value bucket.
This gives the count cutoff and the bucket containing the value cutoff. The second pass searches only
that bucket. Only the histograms are shuffled, and they stay small for a merchant of any size:
n transactions allow fewer than sqrt(2n) distinct counts, and the number of buckets is fixed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, posexplode, when

from tillwatch.operators.ordering import with_running_aggregates
from tillwatch.operators.percentiles import FINE_BUCKETS_PER_LOG_UNIT, log_bucket
from tillwatch.scratch import materialize


def exact_cutoffs(
    pairs: DataFrame,
    count_percentile: float,
    value_percentile: float,
    least_frequent: bool = False,
) -> DataFrame:
    """Return `total_txns`, `pair_count` and two cutoffs per merchant, given materialized pair statistics.

    `count_cutoff` is the lowest count with a percent rank of at least `count_percentile`. With
    `least_frequent`, counts are ranked in descending order and it is the highest such count.
    `value_cutoff` is the highest mean with a percent rank of at most `value_percentile`, with null
    means ranked first. Either cutoff is null if no value qualifies.
    """
    merchant_stats = materialize(
        _count_cutoffs_and_value_buckets(
            pairs, count_percentile, value_percentile, -1 if least_frequent else 1
        )
    )
    bucket_histogram = (
        pairs.join(merchant_stats, "merchant")
        .filter(log_bucket(col("avg_value")) == col("value_band"))
        .groupBy("merchant", "pair_count", "below_band", "avg_value")
        .agg(count("*").alias("tied"))
    )
    value_cutoffs = (
        with_running_aggregates(
            bucket_histogram,
            {"through": col("tied")},
            keys=["merchant"],
            position=col("avg_value"),
            section=log_bucket(col("avg_value"), FINE_BUCKETS_PER_LOG_UNIT),
        )
        .filter(_percent_rank(expr("below_band + through - tied")) <= value_percentile)
        .groupBy("merchant")
        .agg(F.max("avg_value").alias("value_cutoff"))
    )
    return merchant_stats.drop("value_band", "below_band").join(
        value_cutoffs, "merchant", "left"
    )


def _percent_rank(pairs_below: Column) -> Column:
    return pairs_below / expr("greatest(pair_count - 1, 1)")


def _count_cutoffs_and_value_buckets(
    pairs: DataFrame, count_percentile: float, value_percentile: float, sort_sign: int
) -> DataFrame:
    """Return each merchant's `count_cutoff` and the bucket containing its value cutoff (`value_band`).

    `below_band` is the number of pairs in lower buckets.
    """
    buckets = array(
        (col("txn_count") * sort_sign).cast("double"), log_bucket(col("avg_value"))
    )
    measure_window = Window.partitionBy("merchant", "measure")
    histograms = (
        pairs.select("merchant", posexplode(buckets).alias("measure", "step"))
        .groupBy("merchant", "measure", "step")
        .agg(count("*").alias("tied"))
        .withColumn("pair_count", F.sum("tied").over(measure_window))
        .withColumn(
            "below", F.sum("tied").over(measure_window.orderBy("step")) - col("tied")
        )
    )
    is_count = col("measure") == 0
    percent_rank = _percent_rank(col("below"))
    signed_count = when(is_count, col("step").try_cast("bigint"))
    is_candidate_bucket = ~is_count & (percent_rank <= value_percentile)
    return histograms.groupBy("merchant").agg(
        (F.sum(signed_count * col("tied")) * sort_sign).alias("total_txns"),
        F.max("pair_count").alias("pair_count"),
        (F.min(when(percent_rank >= count_percentile, signed_count)) * sort_sign).alias(
            "count_cutoff"
        ),
        F.max(when(is_candidate_bucket, col("step"))).alias("value_band"),
        F.max(when(is_candidate_bucket, col("below"))).alias("below_band"),
    )
