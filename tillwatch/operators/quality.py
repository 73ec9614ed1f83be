"""Data quality checks for transaction values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillwatch.functions.text import is_blank, is_missing, strip_apostrophes, to_number
from tillwatch.schemas import REQUIRED_COLUMNS, require_columns

_QUALITY_CLASSES = ("null_count", "blank_count", "invalid_count", "usable_count")


def _quality_class_index(col_name: str) -> Column:
    """Return the index in `_QUALITY_CLASSES` of the first class that matches the column's value."""
    value = col(col_name) if col_name == "amount" else strip_apostrophes(col_name)
    is_invalid = {
        "amount": to_number(value).isNull(),
        "gender": ~value.isin("M", "F"),
    }.get(col_name, lit(False))
    return (
        when(value.isNull(), 0)
        .when(is_blank(value), 1)
        .when(is_invalid, 2)
        .otherwise(3)
    )


def quality_report(bronze: DataFrame) -> DataFrame:
    """Count null, blank, invalid and usable values per load and required column in a single pass."""
    classified = require_columns(bronze).select(
        "load_no",
        *[_quality_class_index(name).alias(name) for name in REQUIRED_COLUMNS],
    )
    column_counts = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            *[
                expr(f"count_if({name} = {index}) AS {label}")
                for index, label in enumerate(_QUALITY_CLASSES)
            ],
        )
        for name in REQUIRED_COLUMNS
    ]
    return (
        classified.groupBy("load_no")
        .agg(array(column_counts).alias("counts"))
        .select("load_no", inline("counts"))
    )


def quarantine_reason() -> Column:
    """Return the reason a bronze row fails strict silver validation, or null if it is valid."""
    return (
        when(is_missing(strip_apostrophes("merchant")), "no_merchant")
        .when(is_missing(strip_apostrophes("customer")), "no_customer")
        .when(is_missing("amount"), "no_amount")
        .when(to_number(col("amount")).isNull(), "bad_amount")
    )


def gender_conflicts(silver: DataFrame) -> DataFrame:
    """Return customers recorded as both male and female, with the number of merchants that double-count them."""
    per_merchant = (
        silver.filter("customer IS NOT NULL AND gender IN ('M', 'F')")
        .groupBy("customer", "merchant")
        .agg(
            expr("count_if(gender = 'M') AS m"),
            expr("count_if(gender = 'F') AS f"),
            expr("max(seq_no) AS last_seq_no"),
            expr("max_by(gender = 'M', seq_no) AS last_is_male"),
        )
    )
    return (
        per_merchant.groupBy("customer")
        .agg(
            expr("sum(m) AS m_rows"),
            expr("sum(f) AS f_rows"),
            expr("if(max_by(last_is_male, last_seq_no), 'M', 'F') AS latest_gender"),
            expr(
                "count_if(merchant IS NOT NULL AND m > 0 AND f > 0) AS merchants_affected"
            ),
        )
        .filter("m_rows > 0 AND f_rows > 0")
    )


def load_control_totals(silver: DataFrame) -> DataFrame:
    """Compute per-load control totals, which any rewrite of the silver table must preserve."""
    return silver.groupBy("load_no").agg(
        count("*").alias("row_count"),
        count_distinct("customer").alias("customer_count"),
        count_distinct("merchant").alias("merchant_count"),
        count("amount").alias("amount_count"),
        F.sum("amount").alias("amount_sum"),
    )
