"""Write text files with explicit names from Spark tasks.

Spark's built-in writers generate their own file names and fail as a whole. Landing files need specific names, must
appear atomically to the stream that watches them, and must succeed or fail independently.
"""

import os
import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_micros

from tillwatch.folders import Folder
from tillwatch.task_store import get_task_filesystem

Batches = Iterator[pa.RecordBatch]

# Archive subfolder for files that have already been loaded. Streams ignore it.
LOADED_FOLDER = "_loaded"


@dataclass(frozen=True)
class _FileWriter:
    store: fs.FileSystem
    root: str

    def write(
        self, file_name: str, content: bytes, modified_us: int | None = None
    ) -> str:
        """Write a hidden temp file and rename it into place. Return the error message, or "" on success.

        The write is skipped if an identical file exists, so task retries and resumed runs are idempotent.
        """
        path = f"{self.root}/{file_name}"
        parent, name = posixpath.split(path)
        try:
            if not (
                self._holds(path, content)
                or self._holds(f"{self.root}/{LOADED_FOLDER}/{file_name}", content)
            ):
                # Truncate any stale checksum file, or Hadoop would validate the new content against it.
                if (
                    crc_file := self.store.get_file_info(f"{parent}/.{name}.crc")
                ).is_file:
                    self._put(crc_file.path, b"")
                self.store.create_dir(parent)
                self._put(path, content, modified_us)
        except OSError as error:
            return f"{type(error).__name__}: {error}"
        return ""

    def _holds(self, path: str, content: bytes) -> bool:
        if self.store.get_file_info(path).size != len(content):
            return False
        with self.store.open_input_file(path) as file:
            return file.read() == content

    def _put(self, path: str, content: bytes, modified_us: int | None = None) -> None:
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        with self.store.open_output_stream(temp_path) as stream:
            stream.write(content)
        if modified_us is not None and isinstance(self.store, fs.LocalFileSystem):
            os.utime(temp_path, ns=(modified_us * 1_000,) * 2)
        self.store.move(temp_path, path)


def write_text_files(files: DataFrame, folder: str) -> DataFrame:
    """Lazily write each row's `content` to `file_name` under `folder`, returning one `error_message` per row.

    On a local or mounted filesystem, the file's modification time is set to `modified_at` unless it is null.
    """
    writer = _FileWriter(*get_task_filesystem(Folder(files.sparkSession, folder)))

    def write_batches(batches: Batches) -> Batches:
        for batch in batches:
            errors = [
                writer.write(*(value.as_py() for value in row))
                for row in zip(*batch.columns)
            ]
            yield pa.record_batch(
                {"error_message": pa.array(errors, batch["file_name"].type)}
            )

    input_df = files.select(
        "file_name", col("content").cast("binary"), unix_micros("modified_at")
    )
    return input_df.mapInArrow(write_batches, "error_message string")


def _group_contiguous_lines(
    batches: Batches, file_rows: int
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Yield (key, slice) pairs of contiguous lines, keyed by file number, `piece_no` and the count of skipped lines."""
    lines_seen = 0
    for batch in batches:
        row_no = batch["row_no"].to_numpy()
        row_counts = batch["row_count"].to_numpy()
        lines_skipped = row_no + row_counts - row_counts.cumsum() - lines_seen
        group_keys = np.stack(
            [row_no // file_rows, batch["piece_no"].to_numpy(), lines_skipped]
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(group_keys).any(axis=0)) + 1, len(batch)]
        ):
            yield tuple(group_keys[:, start]), batch[start:stop]
        lines_seen += row_counts.sum()


def _concat_lines(lines: pa.RecordBatch) -> dict:
    texts = pa.ListArray.from_arrays([0, len(lines)], lines["text"])
    return {
        "row_no": lines["row_no"][0].as_py(),
        "piece_no": lines["piece_no"][0].as_py(),
        "row_count": pc.sum(lines["row_count"]).as_py(),
        "first_seq_no": pc.min(lines["first_seq_no"]).as_py(),
        "last_seq_no": pc.max(lines["last_seq_no"]).as_py(),
        "text": pc.binary_join(texts, pa.scalar(b"\n", lines["text"].type))[0].as_py(),
    }


def write_numbered_lines(
    segments: DataFrame,
    folder: str,
    *,
    name_format: str,
    header: str,
    file_rows: int,
    total_rows: int,
) -> DataFrame:
    """Lazily write numbered lines to files of `file_rows` lines each, where this is possible without a shuffle.

    Each row of `segments` covers `row_count` lines of one file, starting at `row_no`, with their bytes in `text`
    and their range in `first_seq_no` and `last_seq_no`. A non-zero `piece_no` marks a partial line. Each task
    concatenates its contiguous segments. Segments that form a complete file are written and returned with an
    `error_message` instead of their text. The rest keep their text and can be passed in again after being
    shuffled into the same partition.
    """
    writer = _FileWriter(*get_task_filesystem(Folder(segments.sparkSession, folder)))

    def write_batches(batches: Batches) -> Batches:
        for (file_no, piece_no, _), slices in groupby(
            _group_contiguous_lines(batches, file_rows), key=itemgetter(0)
        ):
            lines = pa.concat_batches([batch_slice for _, batch_slice in slices])
            segment = _concat_lines(lines)
            if not piece_no and segment["row_count"] == min(
                file_rows, total_rows - file_no * file_rows
            ):
                content = b"\n".join([header.encode(), segment.pop("text"), b""])
                segment["error_message"] = writer.write(name_format % file_no, content)
            yield pa.RecordBatch.from_pylist([segment], lines.schema)

    pending = segments.withColumn("error_message", lit(None).cast("string"))
    return pending.mapInArrow(write_batches, pending.schema.toNullable())
