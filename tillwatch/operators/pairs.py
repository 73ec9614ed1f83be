"""Aggregates per merchant and per merchant-customer pair, used by all detection patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, try_divide

from tillwatch.schemas import PAIR_KEY

# Means are compared at this precision so that floating-point summation order doesn't affect results.
MEAN_DECIMALS = 9

TOTALS_SCHEMA = (
    "merchant string, customer string, txn_count bigint, amount_count bigint, amount_sum double, "
    "is_male boolean, is_female boolean"
)
TOTALS_AGGREGATES = {
    "txn_count": "sum",
    "amount_count": "sum",
    "amount_sum": "sum",
    "is_male": "bool_or",
    "is_female": "bool_or",
}


def round_mean(mean: Column) -> Column:
    return F.round(mean, MEAN_DECIMALS)


def mean_from_totals() -> Column:
    """Return the mean of `amount_sum` over `amount_count`, rounded for comparison."""
    return round_mean(try_divide("amount_sum", "amount_count"))


def pair_stats(silver: DataFrame, *, rounded: bool = True) -> DataFrame:
    """Return each pair's `txn_count` and its `avg_value` over non-null amounts. Null keys are retained."""
    mean = round_mean(avg("amount")) if rounded else avg("amount")
    return silver.groupBy(*PAIR_KEY).agg(
        count("*").alias("txn_count"), mean.alias("avg_value")
    )


def pair_stats_over_categories(silver: DataFrame) -> DataFrame:
    """Like `pair_stats`, but `avg_value` is the unweighted average of the pair's per-`category` means."""
    by_category = silver.groupBy(*PAIR_KEY, "category").agg(
        count("*").alias("txns"), avg("amount").alias("mean")
    )
    return by_category.groupBy(*PAIR_KEY).agg(
        F.sum("txns").alias("txn_count"), round_mean(avg("mean")).alias("avg_value")
    )


def to_totals_rows(silver: DataFrame) -> DataFrame:
    """Map each transaction to its contribution to the pair's totals."""
    return silver.selectExpr(
        *PAIR_KEY,
        "1L AS txn_count",
        "bigint(amount IS NOT NULL) AS amount_count",
        "amount AS amount_sum",
        "gender <=> 'M' AS is_male",
        "gender <=> 'F' AS is_female",
    )


def pair_totals(silver: DataFrame) -> DataFrame:
    """Compute the per-pair totals needed by all three patterns in a single shuffle."""
    agg_exprs = [
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in TOTALS_AGGREGATES.items()
    ]
    return to_totals_rows(silver).groupBy(*PAIR_KEY).agg(*agg_exprs)


def merchant_totals(silver: DataFrame) -> DataFrame:
    return silver.groupBy("merchant").agg(count("*").alias("total_txns"))


def customers_by_gender(silver: DataFrame) -> DataFrame:
    """Return the exact distinct customer count per merchant and gender value."""
    return silver.groupBy("merchant", "gender").agg(
        count_distinct("customer").alias("customer_count")
    )


def gender_balance(totals: DataFrame) -> DataFrame:
    """Count distinct male and female customers per merchant. A customer recorded as both is counted in both."""
    return totals.groupBy("merchant").agg(
        expr("count_if(is_male AND customer IS NOT NULL) AS m_customers"),
        expr("count_if(is_female AND customer IS NOT NULL) AS f_customers"),
    )
