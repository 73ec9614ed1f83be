"""Incremental detection of the three patterns, using only new silver rows.

The result matches a full recompute over all rows so far, but no transaction is read twice. Each rule is
re-evaluated only on the data that a batch can affect:

- the small-payment rule on the totals of the batch's pairs,
- the gender rule on two counters for each of the batch's merchants,
- the upgrade rule on the pairs of the batch's merchants that are large enough to be eligible.

Only findings that are raised or withdrawn are written.
"""

from abc import abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from datetime import UTC, datetime
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    max_by,
    when,
)

from tillwatch.errors import IncompleteCorrectionError
from tillwatch.folders import Folder
from tillwatch.functions.times import build_run_timestamps
from tillwatch.operators.joins import null_safe_join
from tillwatch.operators.ordering import number_parquet_rows
from tillwatch.operators.pairs import (
    TOTALS_AGGREGATES,
    TOTALS_SCHEMA,
    to_totals_rows,
    mean_from_totals,
    pair_totals,
)
from tillwatch.operators.patterns import Rules
from tillwatch.schemas import (
    MATCH_COLUMNS,
    PAIR_KEY,
    REQUIRED_COLUMNS,
    empty_dataframe,
    require_columns,
    string_schema,
)
from tillwatch.scratch import materialize
from tillwatch.sinks.audit_log import SUCCESS, AuditLog
from tillwatch.sinks.gold import GoldFolder
from tillwatch.sinks.keyed_tables import TotalsTable, UpsertTable
from tillwatch.sinks.removal import erase_rows
from tillwatch.sinks.tables import BatchTable, StoredValue, repartition_small_result
from tillwatch.streaming.job import BatchJob

RAISED, WITHDRAWN = "raised", "withdrawn"

# Each batch writes one `MATCHES_<pattern>` audit row per pattern, with a file_path ending in the batch number.
MATCHES_JOB = "MATCHES_"

_MATCH_SCHEMA = string_schema(MATCH_COLUMNS)

# SQL templates for a pair's contribution to each merchant-level counter.
_COUNTER_EXPRS = {
    "total_txns": "{totals}.txn_count",
    "m_customers": "bigint(customer IS NOT NULL AND {totals}.is_male)",
    "f_customers": "bigint(customer IS NOT NULL AND {totals}.is_female)",
}

# SQL templates, per aggregate function, that merge a pair's stored and incoming values. Either may be null.
_MERGE_EXPRS = {
    "sum": "coalesce(old.{0} + given.{0}, old.{0}, given.{0})",
    "bool_or": "greatest(old.{0}, given.{0})",
}


def _with_means(totals_df: DataFrame) -> DataFrame:
    return totals_df.filter("txn_count > 0").select(
        *PAIR_KEY, "txn_count", mean_from_totals().alias("avg_value")
    )


def _mark_touched(df: DataFrame) -> DataFrame:
    return df.withColumn("is_touched", lit(True))


def _merge_totals(
    incoming_df: DataFrame, stored_df: DataFrame, *, replacing: bool
) -> DataFrame:
    """Add `incoming_df` to each pair's latest totals in `stored_df`, or overwrite them if `replacing` is set.

    Only pairs flagged `is_touched` in `incoming_df` are returned. The `gains` column holds the resulting deltas
    to the merchant-level counters.
    """

    def build_totals_struct(name: str, templates: Mapping[str, str]) -> Column:
        fields = (
            f"{templates[agg].format(field)} AS {field}"
            for field, agg in TOTALS_AGGREGATES.items()
        )
        return expr(f"struct({', '.join(fields)}) AS {name}")

    deltas_sql = ", ".join(
        f"zeroifnull({template.format(totals='new')}) - zeroifnull({template.format(totals='old')}) AS {name}"
        for name, template in _COUNTER_EXPRS.items()
    )
    return (
        incoming_df.unionByName(stored_df.drop("gains"), allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(
            build_totals_struct(
                "given",
                {
                    agg: f"{agg}({{0}}) FILTER (WHERE batch_no IS NULL)"
                    for agg in _MERGE_EXPRS
                },
            ),
            build_totals_struct(
                "old", dict.fromkeys(_MERGE_EXPRS, "max_by({0}, batch_no)")
            ),
            expr("bool_or(is_touched) AS is_touched"),
        )
        .filter("is_touched")
        .select(
            *PAIR_KEY,
            "old",
            (
                col("given").alias("new")
                if replacing
                else build_totals_struct("new", _MERGE_EXPRS)
            ),
        )
        .selectExpr(*PAIR_KEY, "new.*", f"struct({deltas_sql}) AS gains")
    )


class DetectionJob(BatchJob):
    """Updates the active findings after each batch and logs the count per pattern to `audit`.

    `register` contains every finding ever raised: `holds` marks it as active and `is_first` marks its first
    occurrence. The state tables are versioned by step: one per batch, and one per correction between batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = Rules(),
        audit: AuditLog | None = None,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.audit = audit
        counters_schema = ", ".join(f"{name} bigint" for name in _COUNTER_EXPRS)
        self.pairs = UpsertTable(
            spark,
            f"{folder}/pairs",
            f"{TOTALS_SCHEMA}, gains struct<{counters_schema}>",
            PAIR_KEY,
        )
        self.merchants = TotalsTable(
            spark,
            f"{folder}/merchants",
            f"merchant string, {counters_schema}",
            ["merchant"],
        )
        register_schema = f"{_MATCH_SCHEMA}, holds boolean, is_first boolean"
        finding_key = [*PAIR_KEY, "patternid", "actiontype"]
        self.register = UpsertTable(
            spark, f"{folder}/register", register_schema, finding_key
        )
        self._corrected = BatchTable(spark, f"{folder}/corrected", register_schema)
        self._corrections = Folder(spark, f"{folder}/corrections")
        self._rules_used = StoredValue(spark, f"{folder}/rules")
        self._match_counts = StoredValue(spark, f"{folder}/match_counts")

    def prepare(self, stream: DataFrame) -> None:
        require_columns(stream)

    def transform(self, stream: DataFrame) -> DataFrame:
        column_types = dict.fromkeys(REQUIRED_COLUMNS, "string") | {"amount": "double"}
        return stream.select(
            [
                col(name).try_cast(dtype).alias(name)
                for name, dtype in column_types.items()
            ]
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        started_at = datetime.now(UTC)
        correction_steps = self._corrections.numbered("step")
        step = batch_no + len(correction_steps)
        with (
            self.audit.reporting_failure("DETECTION", self.folder)
            if self.audit
            else nullcontext()
        ):
            if correction_steps and not self._corrected.has_batch(correction_steps[-1]):
                raise IncompleteCorrectionError(
                    f"a correction of {self.folder} must be finished first"
                )
            rules_changed = self._rules_used.change_to(repr(self.rules), step)
            if self.register.next_batch_no() <= step:
                self._store_totals(lambda: self._totals_with(batch, step), step)
                # Findings from the previous rules can't be reused, so a rule change forces a full re-evaluation.
                evaluation = (
                    self._check_all()
                    if rules_changed and step
                    else self._check_step(step, only_added=True)
                )
                self._store_findings(*evaluation, step)
            self._audit_matches(self._count_matches(step), batch_no)
            self._pass_on(self._changes_since_last_batch(step), batch_no, started_at)

    def findings(self, before: int | None = None) -> DataFrame:
        """Return the currently active findings, or those active at the start of step `before`."""
        return self.register.read(before=before).filter("holds").select(*MATCH_COLUMNS)

    def reserve_step(self, step: int) -> None:
        """Reserve the `step` after the last committed batch for a correction. Batches fail until it completes."""
        (self._corrections / f"step={step}").create()

    def correct(self, pairs_df: DataFrame, silver_df: DataFrame, step: int) -> None:
        """Recompute the totals for `pairs_df` from `silver_df`, which must contain all rows seen so far. Idempotent.

        Recomputing, unlike subtracting, leaves no floating-point error from an extreme amount in the sums. The
        resulting changes to findings are published with the next batch.
        """
        if self.register.next_batch_no() <= step:
            self._store_totals(
                lambda: self._totals_anew(pairs_df, self.transform(silver_df), step),
                step,
            )
            self._store_findings(*self._check_step(step, only_added=False), step)
        if not self._corrected.has_batch(step):
            self._count_matches(step)
            self._corrected.append(self.register.brought_by(step), step)

    def forget(self, customers_df: DataFrame, step: int) -> None:
        """Apply a correction that resets each `customer` to zero transactions.

        Findings that earlier corrections raised for these customers are not published.
        """
        erase_rows(
            self._corrected,
            col("customer"),
            customers_df.select("customer"),
            f"step-{step}",
        )
        pairs_df = self.pairs.read(before=step).join(
            customers_df, "customer", "left_semi"
        )
        self.correct(
            pairs_df, empty_dataframe(self.spark, string_schema(REQUIRED_COLUMNS)), step
        )

    def _pass_on(
        self, changes_df: DataFrame, batch_no: int, started_at: datetime
    ) -> None:
        """Hook for subclasses to publish the new `register` rows downstream."""

    def _changes_since_last_batch(self, step: int) -> DataFrame:
        correction_steps = takewhile(self._corrected.has_batch, range(step - 1, -1, -1))
        return reduce(
            DataFrame.union,
            map(self._corrected.batch, correction_steps),
            self.register.brought_by(step),
        )

    def _totals_with(self, batch: DataFrame, step: int) -> DataFrame:
        """Return the updated totals for the pairs in `batch`.

        A small batch looks up its pairs by key. A large one is merged with all stored totals in a single shuffle.
        """
        if self.pairs.is_bulk(batch):
            incoming_df, keys_df = to_totals_rows(batch), None
        else:
            incoming_df = materialize(pair_totals(batch))
            keys_df = incoming_df.select(*PAIR_KEY)
        return _merge_totals(
            _mark_touched(incoming_df),
            self.pairs.unmerged(before=step, among=keys_df),
            replacing=False,
        )

    def _totals_anew(
        self, pairs_df: DataFrame, silver_df: DataFrame, step: int
    ) -> DataFrame:
        """Recompute the totals for `pairs_df` from `silver_df`.

        A small set of pairs is looked up by key. Otherwise all pairs are aggregated in a single shuffle and filtered.
        """
        pairs_df = materialize(pairs_df.select(*PAIR_KEY).distinct())
        keys_df = None if self.pairs.is_bulk(pairs_df) else pairs_df
        txns_df = (
            silver_df
            if keys_df is None
            else null_safe_join(silver_df, keys_df, PAIR_KEY, "left_semi")
        )
        incoming_df = to_totals_rows(txns_df).unionByName(
            _mark_touched(pairs_df), allowMissingColumns=True
        )
        return _merge_totals(
            incoming_df, self.pairs.unmerged(before=step, among=keys_df), replacing=True
        )

    def _store_totals(self, compute_totals: Callable[[], DataFrame], step: int) -> None:
        self.pairs.merge_derived(compute_totals, step)
        self.merchants.merge(
            self.pairs.brought_by(step).select("merchant", "gains.*"), step
        )

    def _store_findings(
        self, matches_df: DataFrame, stored_df: DataFrame, step: int
    ) -> None:
        self.register.merge(_diff_findings(matches_df, stored_df), step)

    def _check_all(self) -> tuple[DataFrame, DataFrame]:
        totals_df = self.pairs.read().filter("txn_count > 0").drop("gains")
        return self.rules.matches(materialize(totals_df)), self.register.unmerged()

    def _check_step(
        self, step: int, *, only_added: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Return the current matches and the stored `register` rows for the findings that `step` can affect."""
        rules = self.rules
        pairs_df = self.pairs.brought_by(step)
        merchant_keys_df = self.merchants.keys_of(step)
        merchants_df = materialize(self.merchants.read(among=merchant_keys_df))
        match_dfs = [
            rules.child.matches(_with_means(pairs_df)),
            rules.dei.matches(merchants_df),
        ]
        eligible_df = merchants_df.filter(rules.upgrade.is_eligible()).select(
            "merchant"
        )
        if not eligible_df.isEmpty():
            match_dfs.append(
                rules.upgrade.matches(
                    materialize(_with_means(self.pairs.read(among=eligible_df)))
                )
            )
        matches_df = reduce(
            DataFrame.union, (df.select(*MATCH_COLUMNS) for df in match_dfs)
        )

        stored_df = self.register.unmerged(among=merchant_keys_df)
        # If counts only increased, a pair still below the count threshold has no small-payment finding to withdraw.
        candidates_df = (
            pairs_df.filter(rules.child.is_frequent()) if only_added else pairs_df
        )
        flagged_df = null_safe_join(
            stored_df, _mark_touched(candidates_df.select(*PAIR_KEY)), PAIR_KEY, "left"
        )
        affected_df = flagged_df.filter(
            col("is_touched") | (col("patternid") != rules.child.pattern_id)
        )
        return matches_df, affected_df.drop("is_touched")

    def _count_matches(self, step: int) -> Counter[str]:
        deltas_df = (
            self.register.brought_by(step)
            .groupBy("patternid")
            .agg(expr("sum(if(holds, 1, -1))"))
        )
        counts = Counter(self._match_counts.before(step))
        counts.update(dict(deltas_df.collect()))
        self._match_counts.change_to(dict(counts), step)
        return counts

    def _audit_matches(self, counts: Counter[str], batch_no: int) -> None:
        if self.audit:
            common_fields = {
                "status": SUCCESS,
                "file_path": f"{self.folder}/batch_no={batch_no}",
            }
            pattern_ids = self.rules.pattern_ids
            events = [
                {
                    "job_name": MATCHES_JOB + name,
                    "row_count": counts[name],
                    **common_fields,
                }
                for name in pattern_ids
            ]
            self.audit.log_all(events, key=self.audit.key_for(self.folder, batch_no))


def _diff_findings(matches_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new `register` rows for the findings raised or withdrawn since their latest row in `stored_df`."""
    is_current_match = col("holds").isNull()
    return (
        matches_df.unionByName(stored_df, allowMissingColumns=True)
        .groupBy(*MATCH_COLUMNS)
        .agg(
            bool_or(is_current_match).alias("holds_now"),
            coalesce(max_by("holds", "batch_no"), lit(False)).alias("held"),
            bool_and(is_current_match).alias("is_first"),
        )
        .filter("holds_now != held")
        .withColumnRenamed("holds_now", "holds")
    )


class ChangeFeedJob(DetectionJob):
    """A detection job that also appends raised and withdrawn findings to the change feed `feed`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = Rules(),
        audit: AuditLog | None = None,
    ):
        super().__init__(spark, folder, rules, audit)
        self.feed = BatchTable(
            spark, f"{folder}/feed", f"{_MATCH_SCHEMA}, change_type string"
        )

    def _pass_on(
        self, changes_df: DataFrame, batch_no: int, started_at: datetime
    ) -> None:
        net_changes_df = (
            changes_df.groupBy(*MATCH_COLUMNS)
            .agg(expr("sum(if(holds, 1, -1)) AS sign"))
            .filter("sign != 0")
        )
        change_type = (
            when(col("sign") > 0, RAISED).otherwise(WITHDRAWN).alias("change_type")
        )
        self.feed.append(net_changes_df.select(*MATCH_COLUMNS, change_type), batch_no)


class _ExportJob(DetectionJob):
    """Base class for detection jobs that export findings to gold.

    `passed_on` records the findings each batch exported, whether they were written to a file immediately or queued.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gold: GoldFolder,
        rules: Rules = Rules(),
        audit: AuditLog | None = None,
    ):
        super().__init__(spark, folder, rules, audit)
        self.gold = gold
        self.passed_on = BatchTable(spark, f"{folder}/passed_on", _MATCH_SCHEMA)

    @abstractmethod
    def _to_export(self, changes_df: DataFrame) -> DataFrame:
        """Return the findings to export to gold after this batch."""

    def _pass_on(
        self, changes_df: DataFrame, batch_no: int, started_at: datetime
    ) -> None:
        if self.gold.has_run(batch_no) and not self.passed_on.has_batch(batch_no):
            raise FileExistsError(
                f"run {batch_no} in {self.gold.folder} was exported by another job"
            )
        self.passed_on.append(self._to_export(changes_df), batch_no)
        detections_df = self.passed_on.batch(batch_no).withColumns(
            build_run_timestamps(started_at, detected_at=datetime.now(UTC))
        )
        self.gold.export(
            batch_no, number_parquet_rows(detections_df), started_at=started_at
        )


class ExportAllJob(_ExportJob):
    """Exports a full snapshot of the active findings after each batch, so a finding recurs while it stays active."""

    def _to_export(self, changes_df: DataFrame) -> DataFrame:
        return repartition_small_result(self.findings())


class ExportNewJob(_ExportJob):
    """Exports each finding once, after the batch in which it is first raised."""

    def _to_export(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter("is_first").select(*MATCH_COLUMNS)
