"""Persistent state for findings: which have been seen, when, and which have already been emitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from tillwatch.operators.findings import exclude_known_findings
from tillwatch.schemas import FINDING_KEY, MATCH_COLUMNS, PAIR_KEY, string_schema
from tillwatch.session import shuffle_partition_conf, workload_defaults
from tillwatch.sinks.keyed_tables import TotalsTable, UpsertTable
from tillwatch.sinks.tables import LookupTable


class FindingRegistry:
    """A table with one row per finding, upserted from exported and queued detections.

    A companion table holds one row per finding and reporting run, which makes merging the
    same detections idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        finding_key = (*PAIR_KEY, "patternid")
        run_key = (*finding_key, "starttime")
        seen_ddl = "first_seen string, last_seen string"
        runs_schema = (
            f"{string_schema(run_key)}, {seen_ddl}, exported boolean, queued boolean"
        )
        aggregates = {
            "first_seen": "min",
            "last_seen": "max",
            "exported": "bool_or",
            "queued": "bool_or",
        }
        findings_schema = f"{string_schema(FINDING_KEY)}, {seen_ddl}, run_count bigint, outcome string"
        self._runs = TotalsTable(
            spark, f"{path}/runs", runs_schema, run_key, aggregates
        )
        self._findings = UpsertTable(
            spark, f"{path}/findings", findings_schema, finding_key
        )

    def merge(self, detections: DataFrame, *, queued: bool) -> None:
        """Upsert findings from `detections`. The update is atomic for readers."""
        batch_no = self._runs.next_batch_no()
        incoming = detections.select(
            *FINDING_KEY,
            "starttime",
            col("detectiontime").alias("first_seen"),
            col("detectiontime").alias("last_seen"),
            lit(not queued).alias("exported"),
            lit(queued).alias("queued"),
        )
        self._runs.merge(incoming, batch_no)

        # An interrupted merge also leaves findings outside this batch stale, so recompute all of them in that case.
        is_in_sync = self._findings.next_batch_no() == batch_no
        runs = self._runs.read(
            among=(
                self._runs.keys_of(batch_no).select(*FINDING_KEY)
                if is_in_sync
                else None
            )
        )
        outcome = (
            when(~bool_or("queued"), "kept")
            .when(bool_or("exported"), "updated")
            .otherwise("inserted")
        )
        findings = runs.groupBy(*FINDING_KEY).agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count("*").alias("run_count"),
            outcome.alias("outcome"),
        )
        self._findings.merge(findings, batch_no)

    def read(self) -> DataFrame:
        """Return all findings. `outcome` is the effect of queued detections: inserted, updated or kept (unchanged)."""
        return self._findings.read()


class NewFindingsLedger:
    """Deduplicates findings across runs so that each is emitted only once."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = LookupTable(spark, path, string_schema(MATCH_COLUMNS))

    def admit(
        self, matches: DataFrame, run_no: int, *exclusion_tables: DataFrame
    ) -> DataFrame:
        """Record and return the matches not found in earlier runs or in any of `exclusion_tables`.

        Replaying a run returns its original result, so an interruption cannot lose a finding.
        """
        known_keys = self.table.read(before=run_no).select(*FINDING_KEY)
        for table in exclusion_tables:
            known_keys = known_keys.union(table.select(*FINDING_KEY))
        new_findings = exclude_known_findings(matches, known_keys)
        with workload_defaults(
            new_findings.sparkSession, shuffle_partition_conf(new_findings)
        ):
            self.table.append(new_findings, run_no)
        return self.table.batch(run_no)
