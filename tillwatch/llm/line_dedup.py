"""Line-level deduplication across documents, to remove boilerplate such as menus, notices and copied passages.

Previously seen lines are stored as hashes in sorted runs. Each batch of documents is anti-joined
against those runs, and its new hashes are written as a new run. Runs are compacted into progressively
larger levels, so each batch reads only a logarithmic number of them. The implementation uses only
the DataFrame API.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from tillwatch.folders import Folder
from tillwatch.llm.decisions import join_decisions, unique_column_name, hash_128
from tillwatch.scratch import materialize, scratch_folder, scratch_path, scratch_scope
from tillwatch.session import workload_defaults
from tillwatch.sinks.tables import plan_compaction_runs

# Shorter lines, such as "Yes." or a closing brace, repeat by chance and are never dropped.
MIN_LINE_CHARS = 10

_HASH_COLUMNS = ["hash_a", "hash_b"]
_RUN_SCHEMA = "hash_a bigint, hash_b bigint, doc_id bigint"
_LAYOUT_FILE = "_layout.json"

# Without this setting, Spark re-sorts a run even though its files are already sorted.
SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


def _lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _ascii_lower(text: Column) -> Column:
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def _row_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "text_hash": xxhash64("text")}


def compute_line_hashes(docs: DataFrame, min_chars: int = MIN_LINE_CHARS) -> DataFrame:
    """Return the position and hash of each line that has at least `min_chars` code points after normalisation.

    Normalisation trims leading and trailing ASCII whitespace and lowercases A to Z.
    """
    row_keys = _row_key_columns()
    return (
        docs.select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .withColumns(row_keys)
        .select(*row_keys, posexplode(_lines()).alias("line_no", "line"))
        .withColumn("line", btrim("line", lit(whitespace)))
        .filter(length("line") >= min_chars)
        .withColumn("line", _ascii_lower(col("line")))
        .withColumns(hash_128("line"))
        .drop("line")
    )


def remove_lines(docs: DataFrame, dropped_lines: DataFrame) -> DataFrame:
    """Remove `dropped_lines` (rows from `compute_line_hashes`) from `text`, and set `n_lines` and `n_dropped`."""
    row_keys = _row_key_columns()
    dropped_by_doc = dropped_lines.groupBy(*row_keys).agg(
        collect_set("line_no").alias("line_nos")
    )
    joined, decision_col = join_decisions(docs, dropped_by_doc, row_keys)
    lines_col = unique_column_name(joined, "lines")
    dropped_line_nos = col(decision_col).line_nos
    kept_line_nos = array_except(
        sequence(lit(0), size(lines_col) - 1), dropped_line_nos
    )
    kept_text = array_join(
        transform(kept_line_nos, lambda line_no: col(lines_col)[line_no]), "\n"
    )
    output_columns = {
        "text": when(dropped_line_nos.isNull(), col("text")).otherwise(kept_text),
        "n_lines": size(lines_col).cast("long"),
        "n_dropped": coalesce(array_size(dropped_line_nos), lit(0)).cast("long"),
    }
    return (
        joined.withColumn(lines_col, _lines())
        .withColumns(output_columns)
        .drop(lines_col, decision_col)
    )


class LineIndex:
    """Persistent index under `path` that maps each line hash to the first document containing the line.

    Run r of level l covers `fan_in`^l batches starting at batch r * `fan_in`^l, so the batch number alone
    determines which runs precede it. All runs use the same number of `buckets` and are sorted within each bucket,
    so a sort-merge join neither shuffles nor sorts the history. Both settings are fixed when the index is
    created. Runs are immutable and published by rename, so a batch can safely be retried after a failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self.spark = spark
        self.folder = Folder(spark, path).create()
        if not (self.folder / _LAYOUT_FILE).exists():
            with workload_defaults(spark):
                layout = {
                    "fan_in": fan_in,
                    "buckets": buckets
                    or int(spark.conf.get("spark.sql.shuffle.partitions")),
                }
            self.folder.publish_file(_LAYOUT_FILE, json.dumps(layout).encode())
        layout = json.loads(self.folder.read_file(_LAYOUT_FILE))
        self.fan_in = layout["fan_in"]
        self.buckets = layout["buckets"]

    def deduplicate(
        self, docs: DataFrame, batch_no: int, min_chars: int = MIN_LINE_CHARS
    ) -> DataFrame:
        """Deduplicate one batch like `drop_duplicate_lines`, also dropping lines seen in earlier batches."""
        return remove_lines(
            docs, self.add(materialize(compute_line_hashes(docs, min_chars)), batch_no)
        )

    def add(self, line_hashes: DataFrame, batch_no: int) -> DataFrame:
        """Index a batch of `compute_line_hashes` rows, and return those first seen in another document.

        Batch numbers must be consecutive, starting at 0.
        """
        if batch_no and not self._folder_of(0, batch_no - 1).exists():
            raise ValueError(
                f"batch {batch_no - 1} must be added before batch {batch_no}"
            )
        run_folder = self._folder_of(0, batch_no)
        if not run_folder.exists():
            with scratch_scope():
                self._publish(self.unseen(line_hashes, batch_no), 0, batch_no)
        first_occurrences = self.spark.read.schema(_RUN_SCHEMA).parquet(run_folder.path)
        # Including doc_id in the join key avoids skew when a line occurs in every document.
        return line_hashes.join(
            first_occurrences, [*_HASH_COLUMNS, "doc_id"], "left_anti"
        )

    def unseen(self, line_hashes: DataFrame, batch_no: int) -> DataFrame:
        """Return the hashes not seen in any batch before `batch_no`, each with its smallest `doc_id`."""
        staging_folder = scratch_folder(self.spark, "lines")
        first_occurrences = line_hashes.groupBy(_HASH_COLUMNS).agg(
            F.min("doc_id").alias("doc_id")
        )
        self._write(
            first_occurrences.repartition(self.buckets, *_HASH_COLUMNS), staging_folder
        )
        unseen = self._read(staging_folder)
        for level, run_no in self.runs_before(batch_no):
            unseen = unseen.join(
                self._read(self._compacted(level, run_no)).hint("merge"),
                _HASH_COLUMNS,
                "left_anti",
            )
        return unseen

    def runs_before(self, batch_no: int) -> list[tuple[int, int]]:
        """Return (level, run number) for the smallest set of runs covering all earlier batches, oldest first."""
        return plan_compaction_runs(batch_no, self.fan_in)

    def superseded(self) -> list[str]:
        """Return the paths of runs that are safe to delete because neither the latest nor later batches need them."""
        latest = max((self.folder / "level=0").numbered("run"), default=0)
        required_runs = {
            *self.runs_before(latest),
            *self.runs_before(latest + 1),
            (0, latest - 1),
            (0, latest),
        }
        return [
            self._folder_of(level, run_no).path
            for level in self.folder.numbered("level")
            for run_no in (self.folder / f"level={level}").numbered("run")
            if (level, run_no) not in required_runs
        ]

    def _folder_of(self, level: int, run_no: int) -> Folder:
        return self.folder / f"level={level}" / f"run={run_no}"

    def _compacted(self, level: int, run_no: int) -> Folder:
        """Return a run's folder, building the run on first use by compacting runs from the level below."""
        if level and not self._folder_of(level, run_no).exists():
            child_paths = [
                self._compacted(level - 1, run_no * self.fan_in + i).path
                for i in range(self.fan_in)
            ]
            merged = self.spark.read.schema(_RUN_SCHEMA).parquet(*child_paths)
            self._publish(
                merged.repartition(self.buckets, *_HASH_COLUMNS), level, run_no
            )
        return self._folder_of(level, run_no)

    def _publish(self, hashes: DataFrame, level: int, run_no: int) -> None:
        with (self.folder / f"level={level}").publishing(
            f"run={run_no}"
        ) as staging_folder:
            self._write(hashes, staging_folder)

    def _write(self, hashes: DataFrame, folder: Folder) -> None:
        writer = (
            hashes.write.format("parquet")
            .bucketBy(self.buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with self._table_name() as name, workload_defaults(
            self.spark, SORTED_BUCKET_SCAN_CONF
        ):
            writer.saveAsTable(name, path=folder.uri())

    def _read(self, folder: Folder) -> DataFrame:
        keys = ", ".join(_HASH_COLUMNS)
        location = folder.uri().replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys})"
                f" INTO {self.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name, and drop the table on exit.

        Spark keeps bucketing metadata only in its catalog, so runs are accessed through short-lived external tables.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def _split_id_ranges(line_hashes: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates that split the rows into at most `num_ranges` ascending `doc_id` ranges of similar size."""
    quantiles = [i / num_ranges for i in range(num_ranges)]
    range_starts = (
        line_hashes.agg(percentile_approx("doc_id", quantiles, 1000)).first()[0] or []
    )
    bounds = [-(2**63), *sorted(set(range_starts))[1:], 2**63]
    return [col("doc_id").between(low, high - 1) for low, high in pairwise(bounds)]


def drop_duplicate_lines(
    docs: DataFrame, *, min_chars: int = MIN_LINE_CHARS, batches: int = 4
) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the document with the smallest `doc_id`.

    The corpus is added to a new `LineIndex` in `batches` id ranges; the batch count doesn't affect the result.
    Every row is returned with its remaining `text`, its original line count `n_lines`, and `n_dropped`.

    - Duplicates within the document that keeps a line are preserved. If all lines are dropped, the text is empty.
    - Null or empty text counts as one empty line and is left unchanged. Long texts are never truncated.
    - Rows with the same id count as one document. Rows with a null id are neither indexed nor deduplicated.
    - Other columns pass through unless an output column overwrites them. Empty input gives empty output.
    """
    hashes = materialize(compute_line_hashes(docs, min_chars))
    index = LineIndex(docs.sparkSession, scratch_path(docs.sparkSession, "line-index"))
    dropped = [
        index.add(hashes.filter(in_range), i)
        for i, in_range in enumerate(_split_id_ranges(hashes, batches))
    ]
    return remove_lines(docs, reduce(DataFrame.union, dropped))
