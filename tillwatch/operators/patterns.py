"""Rules for the three detection patterns. The defaults are the values agreed with the business."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    zeroifnull,
)

from tillwatch.operators.cutoffs import exact_cutoffs
from tillwatch.operators.pairs import (
    gender_balance,
    mean_from_totals,
    merchant_totals,
    pair_totals,
)
from tillwatch.operators.percentiles import (
    MAX_WINDOW_PAIRS,
    filter_large_merchant_pairs,
    rank_by_window,
)
from tillwatch.schemas import MATCH_COLUMNS, require_columns
from tillwatch.scratch import materialize


def _with_pattern_labels(
    df: DataFrame, pattern_id: str, action_type: str, *metric_cols: str
) -> DataFrame:
    labels = {"patternid": lit(pattern_id), "actiontype": lit(action_type)}
    return df.withColumns(labels).select(*MATCH_COLUMNS, *metric_cols)


@dataclass(frozen=True)
class UpgradeRule:
    """Flag a large merchant's customers who rank high by transaction count and low by average amount.

    With `least_frequent`, counts are ranked in descending order, which selects the least frequent
    customers instead. The option exists to reproduce earlier exports, which were generated that way.
    """

    min_txns: int = 50_000
    min_txn_percentile: float = 0.9
    max_value_percentile: float = 0.1
    least_frequent: bool = False
    pattern_id: str = "PatId1"
    action_type: str = "UPGRADE"

    def __post_init__(self) -> None:
        if not (
            0 <= self.min_txn_percentile <= 1 and 0 <= self.max_value_percentile <= 1
        ):
            raise ValueError("percentiles are shares from 0 to 1")

    def is_eligible(self) -> Column:
        """Return the upgrade eligibility predicate: a non-null merchant with `total_txns` above `min_txns`."""
        return col("merchant").isNotNull() & (col("total_txns") > self.min_txns)

    def eligible_transactions(self, silver: DataFrame) -> DataFrame:
        """Return the transactions of upgrade-eligible merchants, with each merchant's `total_txns`."""
        return silver.join(
            materialize(merchant_totals(silver).filter(self.is_eligible())), "merchant"
        )

    def cutoffs(self, pairs: DataFrame) -> DataFrame:
        """Return each merchant's transaction count and mean value cutoffs. `pairs` should be materialized."""
        return exact_cutoffs(
            pairs,
            self.min_txn_percentile,
            self.max_value_percentile,
            self.least_frequent,
        )

    def matches(
        self, pairs: DataFrame, *, window_pairs: int = MAX_WINDOW_PAIRS
    ) -> DataFrame:
        """Return the matching rows from materialized pair statistics.

        Falls back to comparing pairs with cutoffs if any merchant has too many customers to rank in one task.
        """
        eligible_pairs, max_pair_count = filter_large_merchant_pairs(
            pairs, self.min_txns
        )
        if max_pair_count <= window_pairs:
            txn_percentile = col(
                "txn_percentile_desc" if self.least_frequent else "txn_percentile"
            )
            matched_pairs = rank_by_window(eligible_pairs).filter(
                (txn_percentile >= self.min_txn_percentile)
                & (col("value_percentile") <= self.max_value_percentile)
            )
        else:
            matched_pairs = (
                pairs.join(materialize(self.cutoffs(eligible_pairs)), "merchant")
                .filter(
                    "txn_count <= count_cutoff"
                    if self.least_frequent
                    else "txn_count >= count_cutoff"
                )
                .filter("avg_value IS NULL OR avg_value <= value_cutoff")
            )
        return _with_pattern_labels(
            matched_pairs,
            self.pattern_id,
            self.action_type,
            "txn_count",
            "avg_value",
            "total_txns",
        )


@dataclass(frozen=True)
class ChildRule:
    """Flag customers who make many small payments at one merchant."""

    min_txns: int = 80
    value_limit: float = 23.0
    pattern_id: str = "PatId2"
    action_type: str = "CHILD"

    def is_frequent(self) -> Column:
        return col("txn_count") >= self.min_txns

    def holds(self) -> Column:
        """Return the rule's predicate on `txn_count` and `avg_value`. A null `avg_value` never matches."""
        return self.is_frequent() & (col("avg_value") < self.value_limit)

    def matches(self, pairs: DataFrame) -> DataFrame:
        return _with_pattern_labels(
            pairs.filter(self.holds()),
            self.pattern_id,
            self.action_type,
            "txn_count",
            "avg_value",
        )


@dataclass(frozen=True)
class DeiRule:
    """Flag merchants with more than `female_floor` female customers but fewer female than male customers."""

    female_floor: int = 100
    pattern_id: str = "PatId3"
    action_type: str = "DEI-NEEDED"

    def holds(
        self, male_col: str = "m_customers", female_col: str = "f_customers"
    ) -> Column:
        return (col(female_col) > self.female_floor) & (col(female_col) < col(male_col))

    def matches(self, gender_counts: DataFrame) -> DataFrame:
        """Return the matching rows of a `gender_balance` result. Matches are per merchant, so `customer` is empty."""
        merchants = gender_counts.filter(self.holds()).withColumn("customer", lit(""))
        return _with_pattern_labels(
            merchants, self.pattern_id, self.action_type, "m_customers", "f_customers"
        )


@dataclass(frozen=True)
class Rules:
    """The rule set covering all three detection patterns."""

    upgrade: UpgradeRule = UpgradeRule()
    child: ChildRule = ChildRule()
    dei: DeiRule = DeiRule()

    @property
    def pattern_ids(self) -> tuple[str, ...]:
        return self.upgrade.pattern_id, self.child.pattern_id, self.dei.pattern_id

    def matches(self, totals: DataFrame) -> DataFrame:
        """Evaluate all rules against materialized pair totals and return the union of their matches."""
        pairs = totals.withColumn("avg_value", mean_from_totals())
        rule_matches = (
            self.upgrade.matches(pairs),
            self.child.matches(pairs),
            self.dei.matches(gender_balance(totals)),
        )
        upgrade_matches, child_matches, dei_matches = (
            matches.select(*MATCH_COLUMNS) for matches in rule_matches
        )
        return upgrade_matches.union(child_matches).union(dei_matches)


def detect(silver: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return all findings in `silver`, scanning and shuffling it only once for all three patterns."""
    return rules.matches(materialize(pair_totals(require_columns(silver))))


def sweep_child_thresholds(
    pairs: DataFrame, txn_thresholds: Sequence[int], value_thresholds: Sequence[int]
) -> DataFrame:
    """Count the pairs, merchants, customers and transactions `ChildRule` would flag per threshold combination."""
    threshold_grid = inline(
        array(
            [
                struct(
                    lit(min_txns).alias("txn_threshold"),
                    lit(value_limit).alias("value_threshold"),
                )
                for min_txns, value_limit in product(txn_thresholds, value_thresholds)
            ]
        )
    )
    loosest_rule = ChildRule(min(txn_thresholds), max(value_thresholds))
    flagged_pairs = (
        pairs.filter(loosest_rule.holds())
        .select("*", threshold_grid)
        .filter("txn_count >= txn_threshold AND avg_value < value_threshold")
    )
    all_combinations = pairs.sparkSession.range(1).select(threshold_grid)
    return (
        flagged_pairs.unionByName(all_combinations, allowMissingColumns=True)
        .groupBy("txn_threshold", "value_threshold")
        .agg(
            count("txn_count").alias("pair_count"),
            count_distinct("merchant").alias("merchant_count"),
            count_distinct("customer").alias("customer_count"),
            zeroifnull(F.sum("txn_count")).alias("txn_count"),
        )
    )
