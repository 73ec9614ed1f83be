"""Logistic regression on pre-aggregated examples, so fitting cost doesn't grow with the input row count."""

from collections.abc import Iterable

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tillwatch.scratch import materialize

_REGULARISATION = 1e-5
_MAX_ITERATIONS = 40


def build_weighted_training_set(
    examples: DataFrame, feature_cols: Iterable[str]
) -> DataFrame:
    """Materialize a training set with one row per distinct `label` and `feature_cols`, with its count as `weight`.

    Coarse features leave few distinct rows, so the source table is scanned once rather than once per iteration.
    A low-weight placeholder example is added for each class, so a model can be fitted even if a class is absent.
    """
    weighted = examples.groupBy("label", *feature_cols).agg(
        count("*").cast("double").alias("weight")
    )
    placeholders = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", "0.01D AS weight"
    )
    return materialize(
        weighted.unionByName(placeholders, allowMissingColumns=True)
        .fillna(0.0)
        .hint("rebalance")
    )


def fit_classifier(
    tallied: DataFrame, vectoriser: Transformer
) -> LogisticRegressionModel:
    """Fit a logistic regression on the weighted examples in `tallied`, using `vectoriser` to build `features`."""
    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS, tol=1e-4
    )
    return estimator.fit(vectoriser.transform(tallied))
