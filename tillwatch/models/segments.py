"""Segment customers by transaction count, merchant count and average amount."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    try_divide,
)

from tillwatch.scratch import materialize

_PROFILE_FEATURES = ("txn_count", "merchant_count", "avg_value")


def customer_profiles(silver: DataFrame) -> DataFrame:
    """Return each customer's transaction count, distinct merchant count and average amount."""
    return (
        silver.filter("customer IS NOT NULL")
        .groupBy("customer")
        .agg(
            count("*").alias("txn_count"),
            count_distinct("merchant").alias("merchant_count"),
            avg("amount").alias("avg_value"),
        )
    )


def _standardised_features(profiles: DataFrame) -> Column:
    """Log-transform each feature and scale it to zero mean and unit variance. Constant features become 0."""
    log_features = [log1p(greatest(name, lit(0))) for name in _PROFILE_FEATURES]
    stats = profiles.agg(
        *[struct(avg(value), stddev_pop(value)) for value in log_features]
    ).first()
    scaled = [
        try_divide(value - mean, lit(stddev))
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    return array([coalesce(value, lit(0.0)) for value in scaled])


def _nearest_centroid(point: Column, centroids: Sequence[np.ndarray]) -> Column:
    distances = array(
        [
            sum((point[i] - x) ** 2 for i, x in enumerate(centroid.tolist()))
            for centroid in centroids
        ]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def segment_customers(
    silver: DataFrame, *, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return each customer's profile and `segment`, assigned by k-means on the standardised log features."""
    profiles = materialize(customer_profiles(silver))
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))

    points = profiles.withColumn("features", _standardised_features(profiles))
    # The block solver fails when there are fewer distinct points than segments.
    centroids = (
        KMeans(k=segments, seed=seed, tol=0.01, solver="row")
        .fit(points)
        .clusterCenters()
    )
    return points.select(
        *profiles.columns,
        _nearest_centroid(col("features"), centroids).alias("segment")
    )
