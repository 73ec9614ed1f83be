"""Deduplicate, validate and summarize exported or queued detections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillwatch.operators.ordering import number_sorted_rows
from tillwatch.operators.pairs import round_mean
from tillwatch.operators.patterns import ChildRule, Rules
from tillwatch.schemas import DETECTION_COLUMNS, FINDING_KEY, MATCH_COLUMNS, PAIR_KEY
from tillwatch.scratch import materialize


def exclude_known_findings(matches: DataFrame, known_findings: DataFrame) -> DataFrame:
    """Return matches not in `known_findings`, using a single aggregation regardless of duplicate keys."""
    is_known = col("actiontype").isNull()
    return (
        matches.unionByName(
            known_findings.select(*FINDING_KEY), allowMissingColumns=True
        )
        .groupBy(*FINDING_KEY)
        .agg(
            F.max("actiontype").alias("actiontype"), bool_or(is_known).alias("is_known")
        )
        .filter("NOT is_known")
        .select(*MATCH_COLUMNS)
    )


def earliest_detections(detections: DataFrame) -> DataFrame:
    """Deduplicate detections by finding key, keeping the earliest."""
    earliest = F.min(struct("detectiontime", "starttime", "actiontype")).alias("first")
    return (
        detections.groupBy(*FINDING_KEY)
        .agg(earliest)
        .select(*FINDING_KEY, "first.*")
        .select(*DETECTION_COLUMNS)
    )


def check_files(exported: DataFrame, expected_rows: int) -> DataFrame:
    """Check that each `file_name` contains exactly `expected_rows` detections and no duplicates."""
    detection_counts = exported.groupBy("file_name", *DETECTION_COLUMNS).agg(
        count("*").alias("copies"), count("rn").alias("numbered")
    )
    return (
        detection_counts.groupBy("file_name")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_count"),
            count_distinct("starttime").alias("run_count"),
            (F.sum("numbered") > 0).alias("has_rn"),
        )
        .withColumn(
            "sound",
            (col("row_count") == expected_rows)
            & (col("distinct_count") == expected_rows),
        )
    )


def finding_streaks(detections: DataFrame) -> DataFrame:
    """Return the streaks of consecutive runs in which each finding was detected.

    Uses gaps and islands: within a streak, the run number minus its rank among the finding's runs is
    constant. Detections are deduplicated first, so a finding's window has at most one row per run.
    """
    runs = number_sorted_rows(detections.select("starttime").distinct(), ["starttime"])
    rank = row_number().over(Window.partitionBy(*FINDING_KEY).orderBy("row_no"))
    return (
        detections.select(*FINDING_KEY, "starttime")
        .distinct()
        .join(materialize(runs.rows), "starttime")
        .withColumn("spell", col("row_no") - rank)
        .groupBy(*FINDING_KEY, "spell")
        .agg(
            F.min("starttime").alias("first_run"),
            F.max("starttime").alias("last_run"),
            count("*").alias("run_count"),
            (F.max("row_no") == runs.total - 1).alias("ongoing"),
        )
        .drop("spell")
    )


def _union_with_transactions(silver: DataFrame, pair_flags: DataFrame) -> DataFrame:
    """Union transactions with per-pair flags so that a single aggregation can replace a join."""
    transactions = silver.select(*PAIR_KEY, "amount", lit(True).alias("is_txn"))
    return transactions.unionByName(pair_flags, allowMissingColumns=True)


def recheck_children(
    detections: DataFrame, silver: DataFrame, rule: ChildRule = ChildRule()
) -> DataFrame:
    """Re-evaluate earlier `ChildRule` findings against `silver`, giving a reason for any that no longer match."""
    detected_pairs = detections.filter(col("patternid") == rule.pattern_id).select(
        *PAIR_KEY, lit(True).alias("found")
    )
    verdict = (
        when(col("txn_count") == 0, "inactive")
        .when(~rule.is_frequent(), "too_few")
        .when(col("avg_value").isNull(), "no_amounts")
        .when(rule.holds(), "holds")
        .otherwise("too_high")
    )
    return (
        _union_with_transactions(silver, detected_pairs)
        .groupBy(*PAIR_KEY)
        .agg(
            bool_or("found").alias("found"),
            count("is_txn").alias("txn_count"),
            round_mean(avg("amount")).alias("avg_value"),
        )
        .filter("found")
        .select(*PAIR_KEY, "txn_count", "avg_value", verdict.alias("verdict"))
    )


def action_flags(detections: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Encode each detection's action as three boolean flags. Customer-level flags require a non-null customer."""
    action = col("actiontype")
    has_customer = col("customer").isNotNull()
    return detections.select(
        *PAIR_KEY,
        ((action == rules.upgrade.action_type) & has_customer).alias("is_upgrade"),
        ((action == rules.child.action_type) & has_customer).alias("is_child"),
        (action == rules.dei.action_type).alias("dei_needed"),
    )


def merchant_actions(
    detections: DataFrame, silver: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Summarize actions per detected merchant, with the transaction count and amount from flagged customers."""
    flag_aggs = [
        bool_or(name).alias(name) for name in ("is_upgrade", "is_child", "dei_needed")
    ]
    pairs = (
        _union_with_transactions(silver, action_flags(detections, rules))
        .filter("merchant IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(*flag_aggs, count("is_txn").alias("txns"), F.sum("amount").alias("amount"))
    )
    is_flagged = col("is_upgrade") | col("is_child")
    has_detection = col("dei_needed").isNotNull()
    return (
        pairs.groupBy("merchant")
        .agg(
            count_if("is_upgrade").alias("upgrade_customers"),
            count_if("is_child").alias("child_customers"),
            bool_or("dei_needed").alias("dei_needed"),
            F.sum("txns").alias("total_txns"),
            zeroifnull(F.sum(when(is_flagged, col("txns")))).alias("flagged_txns"),
            zeroifnull(F.sum(when(is_flagged, col("amount")))).alias("flagged_amount"),
        )
        .filter(has_detection)
    )
