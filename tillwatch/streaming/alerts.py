"""Alerts that identify the exact transaction that crosses a threshold.

Both jobs process silver rows in `load_no`, `seq_no` order. Stored totals identify the few keys that can cross
a threshold in a batch, so only the rows for those keys are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, expr, lit, shiftright, struct

from tillwatch.operators.joins import null_safe_join
from tillwatch.operators.ordering import with_running_aggregates
from tillwatch.operators.pairs import mean_from_totals
from tillwatch.operators.patterns import ChildRule, UpgradeRule
from tillwatch.schemas import PAIR_KEY
from tillwatch.scratch import materialize
from tillwatch.sinks.keyed_tables import TotalsTable
from tillwatch.sinks.tables import BatchTable, LookupTable
from tillwatch.streaming.job import BatchJob

MILESTONES = (500, 5_000, UpgradeRule.min_txns)

# `seq_no` is unique, so no task ever sorts more than 2^16 rows of one key together.
_BUCKET_BITS = 16


def _arrival_order() -> Column:
    return struct("load_no", "seq_no")


def _with_running_sums(
    df: DataFrame, values: Mapping[str, Column], keys: Sequence[str]
) -> DataFrame:
    bucket = struct("load_no", shiftright("seq_no", _BUCKET_BITS).alias("stretch"))
    return with_running_aggregates(
        df, values, keys=keys, position=_arrival_order(), section=bucket
    )


class ChildAlertJob(BatchJob):
    """Appends to `alerts` the first transaction at which each pair satisfies the small-payment rule."""

    _SUMS = ("txn_count", "amount_count", "amount_sum")

    def __init__(self, spark: SparkSession, folder: str, rule: ChildRule = ChildRule()):
        super().__init__(spark, folder)
        self.rule = rule
        totals_schema = "merchant string, customer string, txn_count bigint, amount_count bigint, amount_sum double"
        alerts_schema = "merchant string, customer string, seq_no bigint, txn_count bigint, avg_value double"
        self.totals = TotalsTable(spark, f"{folder}/totals", totals_schema, PAIR_KEY)
        self.alerts = LookupTable(spark, f"{folder}/alerts", alerts_schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.selectExpr(
            *PAIR_KEY,
            "load_no",
            "seq_no",
            "1L AS txn_count",
            "bigint(amount IS NOT NULL) AS amount_count",
            "zeroifnull(amount) AS amount_sum",
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        self.totals.merge(batch, batch_no)
        frequent_df = (
            self.totals.read(among=self.totals.keys_of(batch_no))
            .filter(self.rule.is_frequent())
            .select(*PAIR_KEY)
        )
        candidates_df = materialize(
            null_safe_join(
                frequent_df, self.alerts.read(before=batch_no), PAIR_KEY, "left_anti"
            )
        )

        # A pair's previous totals have null `load_no` and `seq_no`, so they sort before its transactions.
        previous_df = self.totals.read(before=batch_no, among=candidates_df)
        txns_df = null_safe_join(
            batch, candidates_df, PAIR_KEY, "left_semi"
        ).unionByName(previous_df, allowMissingColumns=True)
        first_match = F.min(
            struct("load_no", "seq_no", "txn_count", "avg_value")
        ).alias("first")
        alerts_df = (
            _with_running_sums(
                txns_df, {name: col(name) for name in self._SUMS}, PAIR_KEY
            )
            .withColumn("avg_value", mean_from_totals())
            .filter(self.rule.holds() & col("seq_no").isNotNull())
            .groupBy(*PAIR_KEY)
            .agg(first_match)
            .select(*PAIR_KEY, "first.seq_no", "first.txn_count", "first.avg_value")
        )
        self.alerts.append(alerts_df, batch_no)


class MilestoneJob(BatchJob):
    """Appends to `signals` the transaction at which a merchant's transaction count exceeds each milestone."""

    def __init__(
        self, spark: SparkSession, folder: str, milestones: Sequence[int] = MILESTONES
    ):
        super().__init__(spark, folder)
        self.milestones = list(milestones)
        self.totals = TotalsTable(
            spark, f"{folder}/totals", "merchant string, txns bigint", ["merchant"]
        )
        schema = "merchant string, milestone int, seq_no bigint, load_no int"
        self.signals = BatchTable(spark, f"{folder}/signals", schema)

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter("merchant IS NOT NULL").select(
            "merchant", "load_no", "seq_no"
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        self.totals.merge(batch.selectExpr("merchant", "1L AS txns"), batch_no)
        merchants_df = self.totals.keys_of(batch_no)
        previous_df = self.totals.read(
            before=batch_no, among=merchants_df
        ).withColumnRenamed("txns", "earlier_txns")
        totals_df = (
            self.totals.read(among=merchants_df)
            .join(previous_df, "merchant", "left")
            .fillna(0)
        )

        crosses_milestone = exists(
            lit(self.milestones),
            lambda m: m.between(col("earlier_txns"), col("txns") - 1),
        )
        txns_df = batch.join(
            materialize(totals_df.filter(crosses_milestone)), "merchant"
        )
        prior_txn_count = expr("earlier_txns + place - 1")
        signals_df = (
            _with_running_sums(txns_df, {"place": lit(1)}, ["merchant"])
            .filter(prior_txn_count.isin(self.milestones))
            .select(
                "merchant",
                prior_txn_count.cast("int").alias("milestone"),
                "seq_no",
                "load_no",
            )
        )
        self.signals.append(signals_df, batch_no)
