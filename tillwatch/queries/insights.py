"""Approximate aggregations, graph metrics and ML models that complement the rule-based detections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.models.early_child import predict_children
from tillwatch.models.fraud import fraud_label, score_fraud, train_fraud_model
from tillwatch.models.segments import segment_customers
from tillwatch.operators import networks, sketches
from tillwatch.operators.pairs import pair_stats
from tillwatch.operators.patterns import ChildRule
from tillwatch.queries.inputs import read_bronze, read_silver
from tillwatch.scratch import scratch_path
from tillwatch.sinks.tables import BatchTable


def approx_gender_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen merchants for the DEI pattern using approximate distinct customer counts."""
    return sketches.estimate_gender_balance(read_silver(spark, data_dir))


def approx_upgrade_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's transaction count and mean value cutoffs for the upgrade rule."""
    return sketches.estimate_upgrade_cutoffs(
        pair_stats(read_silver(spark, data_dir), rounded=False)
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per merchant and load, then estimate per-load and cumulative distinct customers from them."""
    sketches_df = sketches.build_reach_sketches(read_silver(spark, data_dir))
    table = BatchTable(spark, scratch_path(spark, "reach"), sketches_df.schema)
    table.append(sketches_df, 0)
    return sketches.estimate_reach(table.read())


def regular_customer_networks(
    spark: SparkSession, data_dir: str, min_txns: int = ChildRule.min_txns
) -> DataFrame:
    """Group merchants and their regular customers into connected components, to link related findings."""
    edges = networks.build_payment_edges(read_silver(spark, data_dir))
    return networks.connected_networks(edges.filter(col("weight") >= min_txns))


def customer_merchant_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank for customers and merchants in the payment graph, to prioritize findings."""
    return networks.weighted_pagerank(
        networks.build_payment_edges(read_silver(spark, data_dir))
    )


def fraud_scoring(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and save a fraud model on the earlier loads, then score every row of the latest load."""
    bronze = read_bronze(spark, data_dir)
    latest_load_no = lit(bronze.agg(F.max("load_no")).first()[0])
    model_path = model_path or scratch_path(spark, "fraud-model")
    train_fraud_model(bronze.filter(col("load_no") < latest_load_no), model_path)
    scored_df = score_fraud(bronze.filter(col("load_no") == latest_load_no), model_path)
    return scored_df.select("seq_no", fraud_label().alias("fraud_label"), "score")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by transaction frequency, breadth and mean value."""
    return segment_customers(read_silver(spark, data_dir))


def early_child_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from the first three loads how likely each customer-merchant pair is to eventually match `ChildRule`."""
    return predict_children(read_silver(spark, data_dir))
