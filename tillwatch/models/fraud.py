"""Train a fraud model on the source's labels and use it to score bronze transactions."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillwatch.models.classifier import fit_classifier, build_weighted_training_set

# Preprocessing is written in SQL so it is saved with the model, which can then be loaded without this module.
_FEATURE_SQL = """
    SELECT *,
           round(ln(1 + spent), 1) AS log_spent,
           spent IS NULL AS nothing_spent,
           replace(category, chr(39)) AS trade,
           string(pmod(try_cast(step AS BIGINT), 24)) AS hour_of_day,
           replace(zipcodeori, chr(39)) != replace(zipmerchant, chr(39)) AS away_from_home
    FROM (
        SELECT *, if(try_cast(amount AS DOUBLE) BETWEEN 0.01 AND 1e300, try_cast(amount AS DOUBLE), NULL) AS spent
        FROM __THIS__
    )
"""
_FEATURES = ["log_spent", "nothing_spent", "trade", "hour_of_day", "away_from_home"]

# Feature hashing needs no vocabulary and handles values not seen during training.
_HASH_BUCKETS = 4_096


def fraud_label() -> Column:
    """Return the source's fraud label as 0 or 1, or null if it is unknown."""
    return when(col("fraud").isin("0", "1"), col("fraud").try_cast("int"))


def train_fraud_model(bronze: DataFrame, model_path: str) -> None:
    """Train on the labelled rows and save a pipeline model that accepts raw bronze rows."""
    preprocessor = SQLTransformer(statement=_FEATURE_SQL)
    labelled = bronze.withColumn("label", fraud_label()).filter("label IS NOT NULL")
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
    )
    classifier = fit_classifier(
        build_weighted_training_set(preprocessor.transform(labelled), _FEATURES), hasher
    )
    PipelineModel([preprocessor, hasher, classifier]).save(model_path)


def score_fraud(bronze: DataFrame, model_path: str) -> DataFrame:
    """Add a `score` from 0 to 1 to a bronze table or stream. Higher scores mean fraud is more likely."""
    scored = PipelineModel.load(model_path).transform(bronze)
    return scored.select(
        *bronze.columns, vector_to_array(col("probability"))[1].alias("score")
    )
