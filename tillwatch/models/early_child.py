"""Predict from the early loads which merchant-customer pairs will eventually meet the small-payment rule."""

import math
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    get,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    rint,
    tanh,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.models.classifier import fit_classifier, build_weighted_training_set
from tillwatch.operators.pairs import round_mean
from tillwatch.operators.patterns import ChildRule
from tillwatch.schemas import PAIR_KEY
from tillwatch.scratch import materialize


def _features(rule: ChildRule) -> dict[str, Column]:
    """Build discretized features comparing a pair's early transaction rate and amounts with the rule's thresholds."""

    def scaled_margin(value: Column, threshold: float) -> Column:
        return tanh(5 * (log1p(greatest(value, lit(0))) - math.log1p(threshold)))

    early_count = col("early_count")
    latest_count = col("latest_count")
    count_margin = scaled_margin(col("projected_count"), rule.min_txns)
    amount_margin = scaled_margin(
        coalesce("early_mean", lit(2 * rule.value_limit)), rule.value_limit
    )
    features = {
        "volume": log1p(least(early_count, lit(rule.min_txns))),
        "latest_volume": log1p(least(latest_count, lit(rule.min_txns))),
        "latest_share": latest_count / early_count,
        "on_pace": count_margin,
        "too_dear": amount_margin,
        "both": least(count_margin, -amount_margin),
    }
    return {name: rint(value * 10) / 10 for name, value in features.items()}


def _probability(model: LogisticRegressionModel, features: Iterable[str]) -> Column:
    terms = (
        col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def predict_children(
    silver: DataFrame,
    *,
    early_loads: int = 3,
    folds: int = 2,
    rule: ChildRule = ChildRule()
) -> DataFrame:
    """Return each pair seen in the early loads with its `became_child` label and a `score` from those loads only.

    Scores are out-of-fold predictions: each fold is scored by a model fitted on the other folds, so they
    reflect performance on held-out pairs.
    """
    is_early = col("load_no") <= early_loads
    features = _features(rule)
    pairs = materialize(
        silver.filter("merchant IS NOT NULL AND customer IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(
            count_if(is_early).alias("early_count"),
            count_if(col("load_no") == early_loads).alias("latest_count"),
            avg(when(is_early, col("amount"))).alias("early_mean"),
            count("*").alias("txn_count"),
            round_mean(avg("amount")).alias("avg_value"),
        )
        .filter("early_count > 0")
        .withColumn(
            "projected_count", col("early_count") + early_loads * col("latest_count")
        )
        .select(
            *PAIR_KEY,
            "early_count",
            zeroifnull(rule.holds().cast("int")).alias("label"),
            pmod(xxhash64(*PAIR_KEY), lit(folds)).cast("int").alias("fold"),
            *[value.alias(name) for name, value in features.items()],
        )
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    training_sets = [
        build_weighted_training_set(pairs.filter(col("fold") != fold), features)
        for fold in range(folds)
    ]
    with ThreadPoolExecutor(folds) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(silver.sparkSession)(fit_classifier),
                examples,
                assembler,
            )
            for examples in training_sets
        ]
    models = [future.result() for future in futures]
    score = get(array([_probability(model, features) for model in models]), "fold")
    return pairs.select(
        *PAIR_KEY,
        "early_count",
        (col("label") == 1).alias("became_child"),
        score.alias("score"),
    )
