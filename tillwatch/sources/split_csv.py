"""Read CSV files of any size as numbered raw records, splitting each file across tasks.

A task that starts in the middle of a file can't know whether it starts inside a quoted value, nor whether a value
that it leaves open is ever closed. The first pass therefore counts each split's records for all four quote states.
This produces one summary row per split, from which the actual states and record numbers are derived. The second
pass emits the records. Neither pass shuffles or copies the data.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.functions import csv
from tillwatch.session import workload_defaults

Batches = Iterator[pa.RecordBatch]

# All combinations of (split starts inside a quoted value, text after the split would close one).
_QUOTE_STATES = list(product([False, True], repeat=2))

# The checksum is a polynomial hash of the line hashes, so it depends on line order but not on split boundaries.
_BASE, _MODULUS = 1_099_511_628_211, 2**64

_SUMMARY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "split": pa.int64(),
        "lines": pa.int64(),
        "checksum": pa.int64(),
        "first_record": pa.binary(),
        "closes": pa.bool_(),
        "records": pa.list_(pa.int64()),
        "ends_inside": pa.list_(pa.bool_()),
    }
)
_PIECES_SCHEMA = pa.schema(
    {
        "file_no": pa.int64(),
        "row_no": pa.int64(),
        "row_count": pa.int64(),
        "piece_no": pa.int64(),
        "text": pa.binary(),
    }
)


@dataclass(frozen=True)
class CsvFile:
    """A non-empty CSV file, with its `header` and the row numbers of its data records."""

    file: str
    header: str
    rows: range


@dataclass(frozen=True)
class _Split:
    number: int
    file_no: int
    first_row_of_file: int
    row_no: int
    starts_inside: bool
    closed_later: bool


@dataclass
class _RecordSplitter:
    """Finds the record boundaries in one split, assuming one of the `_QUOTE_STATES`."""

    inside: bool
    closed_later: bool
    records: int = 0

    def cut(
        self, lines: pa.RecordBatch, next_quote_closes: bool | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the lines that belong to a record and the lines that end one."""
        has_quote = lines["closes"].is_valid().to_numpy(zero_copy_only=False)
        closes, opens, reopens = (
            lines[name].filter(has_quote).to_numpy(zero_copy_only=False)
            for name in ("closes", "opens", "reopens")
        )
        will_close = np.append(
            closes,
            self.closed_later if next_quote_closes is None else next_quote_closes,
        )[1:]
        transitions = zip(
            (opens & will_close).tolist(), (reopens & will_close).tolist()
        )
        states = np.fromiter(
            accumulate(
                transitions,
                lambda state, transition: transition[state],
                initial=self.inside,
            ),
            bool,
        )
        ends_in_quotes = states[has_quote.cumsum()]
        in_record = ends_in_quotes | ~lines["is_blank"].to_numpy(zero_copy_only=False)
        ends_record = in_record & ~ends_in_quotes
        self.inside, self.records = bool(states[-1]), self.records + int(
            ends_record.sum()
        )
        return in_record, ends_record


def _group_by_split(batches: Batches) -> Iterator[tuple[int, Batches]]:
    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            split_ids = batch["split"].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1, len(batch)]
            ):
                yield int(split_ids[start]), batch[start:stop]

    return (
        (split_id, map(itemgetter(1), group))
        for split_id, group in groupby(iter_slices(), itemgetter(0))
    )


def _with_quote_lookahead(
    slices: Batches,
) -> Iterator[tuple[pa.RecordBatch, bool | None]]:
    """Yield each slice with a flag for whether the next quote in the split closes a value.

    Slices are buffered only while a quoted value may be open.
    """
    buffer, may_be_open = [], None
    for lines in slices:
        if may_be_open is None:
            may_be_open = lines["start"][0].as_py() > 0
        quote_flags = lines.select(["closes", "opens", "reopens"]).filter(
            lines["closes"].is_valid()
        )
        if len(quote_flags):
            yield from (
                (buffered, quote_flags["closes"][0].as_py()) for buffered in buffer
            )
            buffer, may_be_open = (
                [],
                quote_flags["opens"][-1].as_py() or quote_flags["reopens"][-1].as_py(),
            )
        if may_be_open:
            buffer.append(lines)
        else:
            yield lines, None
    yield from ((buffered, None) for buffered in buffer)


def _concat_lines(lines: pa.Array, end_offsets: Sequence[int]) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(np.r_[0, end_offsets].astype(np.int32), lines),
        pa.scalar(b"\n"),
    )


def _summarise_splits(batches: Batches) -> Batches:
    for split_id, slices in _group_by_split(batches):
        splitters = [_RecordSplitter(*state) for state in _QUOTE_STATES]
        summary = {"split": split_id, "lines": 0, "first_record": None, "closes": None}
        checksum = 0
        for lines, next_quote_closes in _with_quote_lookahead(slices):
            (in_record, ends_record), *_ = (
                splitter.cut(lines, next_quote_closes) for splitter in splitters
            )
            if summary["first_record"] is None and ends_record.any():
                first_record_lines = lines["text"][
                    in_record.argmax() : ends_record.argmax() + 1
                ]
                summary["first_record"] = b"\n".join(first_record_lines.to_pylist())
            if summary["closes"] is None:
                summary["closes"] = pc.first(lines["closes"]).as_py()
            powers = np.full(len(lines), _BASE, np.uint64).cumprod()
            checksum += int(lines["hash"].to_numpy().view(np.uint64) @ powers) * pow(
                _BASE, summary["lines"], _MODULUS
            )
            summary["lines"] += len(lines)
            summary |= {name: lines[name][0].as_py() for name in ("file", "start")}
        summary["checksum"] = (checksum + _MODULUS // 2) % _MODULUS - _MODULUS // 2
        summary["records"] = [splitter.records for splitter in splitters]
        summary["ends_inside"] = [splitter.inside for splitter in splitters]
        yield pa.RecordBatch.from_pylist([summary], _SUMMARY_SCHEMA)


def _extract_split_pieces(split: _Split, slices: Batches) -> Batches:
    def build_batch(
        first_row: int, texts: pa.Array, *, is_final: bool
    ) -> pa.RecordBatch:
        row_no = np.arange(first_row, first_row + len(texts))
        is_complete = is_final & ((row_no > split.row_no) | (not split.starts_inside))
        repeat = partial(np.full, len(texts))
        columns = [
            repeat(split.file_no),
            row_no,
            repeat(int(is_final)),
            np.where(is_complete, 0, split.number + 1),
            texts,
        ]
        return pa.record_batch(columns, _PIECES_SCHEMA)[
            max(split.first_row_of_file - first_row, 0) :
        ]

    splitter = _RecordSplitter(split.starts_inside, split.closed_later)
    remainder = pa.array([], pa.binary())
    for lines, next_quote_closes in _with_quote_lookahead(slices):
        first_row = split.row_no + splitter.records
        in_record, ends_record = splitter.cut(lines, next_quote_closes)
        end_offsets = len(remainder) + np.flatnonzero(ends_record[in_record]) + 1
        texts = pa.concat_arrays([remainder, lines["text"].filter(in_record)])
        remainder = texts[end_offsets.max(initial=0) :]
        yield build_batch(first_row, _concat_lines(texts, end_offsets), is_final=True)
    if len(remainder):
        yield build_batch(
            split.row_no + splitter.records,
            _concat_lines(remainder, [len(remainder)]),
            is_final=False,
        )


def _emit_pieces(splits: dict[int, _Split], batches: Batches) -> Batches:
    for split_id, slices in _group_by_split(batches):
        yield from filter(len, _extract_split_pieces(splits[split_id], slices))


def _read_lines_with_fixed_splits(
    spark: SparkSession, paths: Sequence[str]
) -> DataFrame:
    """Read the files as lines, with the same split boundaries on every pass.

    Spark sizes splits by the number of cores available at planning time, so the scan is planned only once.
    """
    with workload_defaults(spark):
        text_df = spark.read.text(list(paths), lineSep="\n")
        lines_df = text_df.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS start",
            "value",
        )
        scan_rdd = lines_df._jdf.queryExecution().toRdd()
    planned_df = DataFrame(
        spark._jsparkSession.internalCreateDataFrame(
            scan_rdd, lines_df._jdf.schema(), False
        ),
        spark,
    )
    line = col("value")
    return planned_df.select(
        "file",
        "start",
        xxhash64("file", "start").alias("split"),
        xxhash64(line).alias("hash"),
        line.cast("binary").alias("text"),
        csv.is_blank_line(line).alias("is_blank"),
        *(flag.alias(name) for name, flag in csv.get_quote_flags(line).items()),
    )


class SplitCsv:
    """Reads the records of the files at `paths`, numbered from 0 in file and line order.

    Record boundaries match those of `csv.split_records`, and the first record of each file is its header. The
    constructor runs the first pass eagerly, so errors surface early, and collects one row per split to the driver.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        self._lines = _read_lines_with_fixed_splits(spark, paths)
        self._splits: dict[int, _Split] = {}
        self.files: list[CsvFile] = []
        self.total = self.checksum = 0

        summaries = (
            self._lines.mapInArrow(
                _summarise_splits, from_arrow_schema(_SUMMARY_SCHEMA)
            )
            .toArrow()
            .to_pylist()
        )
        # Sort by path length first, so that part-100000 follows part-99999.
        summaries.sort(
            key=lambda summary: (
                len(summary["file"]),
                summary["file"],
                summary["start"],
            )
        )
        for summary in reversed(summaries):
            self.checksum = (
                summary["checksum"]
                + self.checksum * pow(_BASE, summary["lines"], _MODULUS)
            ) % _MODULUS
        for file, file_summaries in groupby(summaries, itemgetter("file")):
            self._add_file(file, list(file_summaries))

    def _add_file(self, file: str, summaries: list[dict]) -> None:
        row_no, in_quotes = self.total - 1, False
        for summary, closed_later in zip(
            summaries,
            _compute_closed_later_flags(summary["closes"] for summary in summaries),
        ):
            split = _Split(
                len(self._splits),
                len(self.files),
                self.total,
                row_no,
                in_quotes,
                closed_later,
            )
            self._splits[summary["split"]] = split
            state_index = _QUOTE_STATES.index((in_quotes, closed_later))
            row_no = row_no + summary["records"][state_index]
            in_quotes = summary["ends_inside"][state_index]
        if header := next(
            (
                summary["first_record"]
                for summary in summaries
                if summary["first_record"]
            ),
            None,
        ):
            self.files.append(
                CsvFile(
                    file, header.decode(errors="replace"), range(self.total, row_no)
                )
            )
            self.total = row_no

    def pieces(self) -> DataFrame:
        """Return the raw record bytes as `text`, with `row_no` and `file_no` (an index into `files`).

        A trailing CR is preserved. A record that spans splits is returned as several pieces with `piece_no` > 0,
        which must be concatenated in that order with line feeds. `row_count` is 1 for the final piece of a record
        and 0 for the others.
        """
        return self._lines.drop("file", "hash").mapInArrow(
            partial(_emit_pieces, self._splits), from_arrow_schema(_PIECES_SCHEMA)
        )

    def records(self) -> DataFrame:
        """Return one row per record, with its `file_no`, `row_no` and `text`."""
        pieces_df = self.pieces().withColumn("text", col("text").cast("string"))
        complete_df = pieces_df.where("piece_no = 0").select(
            "file_no", "row_no", "text"
        )
        if not any(split.starts_inside for split in self._splits.values()):
            return complete_df
        merged_text = array_join(
            sort_array(collect_list(struct("piece_no", "text")))["text"], "\n"
        )
        return complete_df.union(
            pieces_df.where("piece_no > 0")
            .groupBy("file_no", "row_no")
            .agg(merged_text)
        )


def _compute_closed_later_flags(closes_flags: Iterable[bool | None]) -> list[bool]:
    """Return, for each split of a file, whether the first quote after that split closes a value."""
    reversed_flags = accumulate(
        reversed(list(closes_flags)),
        lambda acc, flag: acc if flag is None else flag,
        initial=False,
    )
    return list(reversed_flags)[-2::-1]
