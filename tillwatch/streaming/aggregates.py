"""Running aggregates over the silver stream, per merchant-customer pair and per merchant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from tillwatch.operators.patterns import DeiRule
from tillwatch.schemas import PAIR_KEY
from tillwatch.sinks.keyed_tables import TotalsTable
from tillwatch.sinks.tables import SnapshotTable
from tillwatch.streaming.job import BatchJob, UpsertJob, advance_state


class PairStatsJob(UpsertJob):
    """Maintains transaction counts and mean amounts per pair. Each batch reads and upserts only its own pairs."""

    keys = PAIR_KEY
    schema = (
        "merchant string, customer string, txn_count bigint, amount_count bigint, amount_sum double, "
        "avg_value double, last_load_no int"
    )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.groupBy(*PAIR_KEY).agg(
            count("*").alias("txn_count"),
            count("amount").alias("amount_count"),
            F.sum("amount").alias("amount_sum"),
            try_divide(F.sum("amount"), count("amount")).alias("avg_value"),
            F.max("load_no").alias("last_load_no"),
        )


class GenderBalanceJob(BatchJob):
    """Maintains exact distinct counts of male and female customers per merchant.

    Spark's state store deduplicates on merchant, customer and gender, so each batch adds only new customers.
    """

    def __init__(self, spark: SparkSession, folder: str, rule: DeiRule = DeiRule()):
        super().__init__(spark, folder)
        self.rule = rule
        schema = "merchant string, m_customers bigint, f_customers bigint"
        self.table = TotalsTable(spark, f"{folder}/table", schema, ["merchant"])

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter("customer IS NOT NULL AND gender IN ('M', 'F')")
            .select(*PAIR_KEY, "gender")
            .dropDuplicates()
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        new_customers_df = batch.selectExpr(
            "merchant",
            "bigint(gender = 'M') AS m_customers",
            "bigint(gender = 'F') AS f_customers",
        )
        if not self.table.merge(new_customers_df, batch_no):
            advance_state(batch)

    def result(self) -> DataFrame:
        return self.table.read().withColumn("dei_needed", self.rule.holds())


class HeavyHitterMerchantsJob(BatchJob):
    """Tracks the most frequent merchants with a Misra-Gries summary of at most `counters` rows.

    Each batch's exact counts are merged into the summary. Every counter (`lead`) is then decremented by that
    of the highest-ranked evicted merchant (Agarwal et al., "Mergeable Summaries", 2012). Regardless of row
    order, no merchant is undercounted by more than 1 / `counters` of all transactions.
    """

    def __init__(self, spark: SparkSession, folder: str, counters: int = 1_000):
        super().__init__(spark, folder)
        self.counters = counters
        # The row with a null merchant holds the total transaction count.
        self.summary = SnapshotTable(
            spark, f"{folder}/summary", "lead bigint, merchant string, seen bigint"
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        counts_df = batch.filter("merchant IS NOT NULL").rollup("merchant").count()
        top_merchants_df = (
            self.summary.before(batch_no)
            .union(counts_df.select("count", "merchant", "count"))
            .groupBy("merchant")
            .agg(F.sum("lead").alias("lead"), F.sum("seen").alias("seen"))
            .orderBy(desc("lead"), "merchant")
            .limit(self.counters + 2)
            .agg(
                sort_array(
                    collect_list(struct("lead", "merchant", "seen")), asc=False
                ).alias("leaders")
            )
        )
        decrement = zeroifnull(get("leaders", self.counters + 1)["lead"])
        summary_df = (
            top_merchants_df.select(inline("leaders"), decrement.alias("cut"))
            .selectExpr(
                "if(merchant IS NULL, lead, lead - cut) AS lead", "merchant", "seen"
            )
            .filter("lead > 0")
        )
        self.summary.write(summary_df, batch_no)

    def busy_merchants(self, min_share: float = 0.01) -> DataFrame:
        """Return every merchant with at least `min_share` of all transactions.

        The result may include false positives just below the threshold.
        """
        summary_df = self.summary.read()
        total_txns = summary_df.filter("merchant IS NULL").agg(F.sum("seen")).scalar()
        return (
            summary_df.filter("merchant IS NOT NULL")
            .select(
                "merchant",
                col("seen").alias("txn_estimate"),
                total_txns.alias("total_txns"),
            )
            .filter(
                col("txn_estimate")
                >= col("total_txns") * (min_share - 1 / (self.counters + 1))
            )
        )
