"""Write pages to `.warc.gz` files with deduplicated payloads, and read WARC files into DataFrames."""

import hashlib
import io
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.folders import Folder
from tillwatch.llm.batches import BatchIterator
from tillwatch.llm.decisions import join_decisions
from tillwatch.llm.warc_format import build_gzip_record, read_records
from tillwatch.scratch import materialize, scratch_scope
from tillwatch.session import workload_defaults
from tillwatch.task_store import get_task_filesystem

# Below this payload size, the overhead of a revisit record outweighs the space saved by deduplication.
MIN_REVISIT_BYTES = 100

# Roll over to a new archive file once the current one reaches this size.
ARCHIVE_BYTES = 64 * 1024 * 1024

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 * 1024 * 1024
_FINISHED = "finished"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def _make_record_id(*key_parts: object) -> str:
    """Return a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, repr(key_parts)).urn}>"


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_page_id = page["refers_to"]
    digest = hashlib.sha256(payload).hexdigest()
    http_head = _HTTP_HEADER_TEMPLATE % len(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(date, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original_page_id is None:
        return build_gzip_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(date, original_page_id, digest),
    }
    return build_gzip_record(headers | revisit_headers, http_head)


def _build_warcinfo_record(file_name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return build_gzip_record(
        headers, b"software: tillwatch\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_partition(
    store: FileSystem, root: str, date: str, archive_bytes: int, batches: BatchIterator
) -> BatchIterator:
    """Write a partition to a hidden staging directory and commit it by rename. The first attempt to commit wins."""
    part_name = f"part-{TaskContext.get().partitionId():05d}"
    attempt_dir = f"{root}/_draft-{uuid.uuid4().hex}"
    commit_dir = f"{root}/{_FINISHED}/{part_name}"
    records = (
        _build_page_record(page, date)
        for batch in batches
        for page in batch.to_pylist()
    )
    page_count = 0
    for file_no, first_record in enumerate(records):
        file_name = f"{part_name}-{file_no:04d}.warc.gz"
        store.create_dir(attempt_dir)
        with store.open_output_stream(
            f"{attempt_dir}/{file_name}", compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            archive.write(_build_warcinfo_record(file_name, date))
            for record in chain([first_record], records):
                archive.write(record)
                page_count += 1
                if archive.tell() >= archive_bytes:
                    break
    if page_count:
        with suppress(OSError):
            store.move(attempt_dir, commit_dir)
        if store.get_file_info(commit_dir).type != FileType.Directory:
            raise OSError(f"could not rename {attempt_dir} to {commit_dir}")
    yield pa.record_batch({"pages": pa.array([page_count], pa.int64())})


def _with_refers_to(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to`, the ID of the original page for each duplicate payload.

    Duplicates are found by digest and joined back by ID, so payloads are never shuffled by content.
    """
    digest = unhex(sha2("payload", 256)).alias("digest")
    candidates = pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_revisit_bytes)
    )
    digests = materialize(
        candidates.select("page_id", xxhash64("payload").alias("payload_hash"), digest)
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), count("*").alias("copies")
    )
    revisits = digests.join(materialize(originals.where("copies > 1")), "digest").where(
        "page_id != refers_to"
    )
    join_keys = {"page_id": col("page_id"), "payload_hash": xxhash64("payload")}
    joined, decision_col = join_decisions(
        pages, revisits.select(*join_keys, "refers_to").distinct(), join_keys
    )
    return joined.withColumn("refers_to", col(decision_col).refers_to).drop(
        decision_col
    )


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> int:
    """Write each row's `page_id`, `url` and `html` as a WARC record in the new directory `path`; return the count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is written as a
    response and its duplicates as revisits. All other pages are responses. The directory only appears once the
    write is complete, and excludes output from failed task attempts.

    - Null html becomes an empty payload, and a null URL becomes "about:blank". Payloads are never truncated.
    - Duplicate rows each get a record. A page with a null ID is a response that no revisit references.
    - Other columns are ignored. Empty input produces an empty directory.
    """
    target = Folder(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{target} already exists")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    )
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    parent = Folder(target.spark, target.uri().rpartition("/")[0])
    with scratch_scope(), workload_defaults(
        target.spark
    ), parent.drafting() as staging_dir:
        commit_dir = (staging_dir / _FINISHED).create()
        write_fn = partial(
            _write_partition, *get_task_filesystem(staging_dir), date, archive_bytes
        )
        counts = _with_refers_to(payloads, min_revisit_bytes).mapInArrow(
            write_fn, "pages long"
        )
        page_count = counts.agg(F.sum("pages")).collect()[0][0] or 0
        commit_dir.move_to(target)
    staging_dir.remove()
    return page_count


def _iter_record_rows(
    store: FileSystem | None, files: BatchIterator, payloads: bool
) -> Iterator[dict]:
    for batch in files:
        for file, path, content in zip(*batch.columns):
            source = (
                pa.BufferReader(content.as_buffer())
                if store is None
                else store.open_input_file(path.as_py())
            )
            with io.BufferedReader(source, _BATCH_BYTES) as archive:
                yield from (
                    {"file": file.as_py(), **vars(record)}
                    for record in read_records(archive, payloads)
                )


def _read_partition(
    store: FileSystem | None, payloads: bool, files: BatchIterator
) -> BatchIterator:
    rows, buffered_bytes = [], 0
    for row in _iter_record_rows(store, files, payloads):
        rows.append(row)
        buffered_bytes += row["length"] + len(row["payload"] or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    payloads: bool = True,
    whole_bytes: int = 2 * ARCHIVE_BYTES,
) -> DataFrame:
    """Read the `.warc.gz` files at or under `path`, one row per record. Files are not split across tasks.

    `file`, `offset` and `length` locate the record. Its framing and declared digests are verified, and a
    corrupt byte range becomes a row with an `error`. `payload_digest` is the SHA-256 of the `payload_bytes`
    bytes stored in the record itself. If `payloads` is false, they are hashed and then discarded.

    Spark loads files of up to `whole_bytes` into memory. Tasks stream larger files from the filesystem.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
    )
    with workload_defaults(spark):
        files = reader.load(path).withColumn(
            "store_path", regexp_replace("path", "^[^/]*:(//[^/]*)?", "")
        )

    def parse_files(files_df: DataFrame, store: FileSystem | None) -> DataFrame:
        read_fn = partial(_read_partition, store, payloads)
        return files_df.select("path", "store_path", "content").mapInArrow(
            read_fn, from_arrow_schema(_RECORD_SCHEMA)
        )

    records = parse_files(files.where(col("length") <= whole_bytes), None)
    large_files = files.where(col("length") > whole_bytes).withColumn(
        "content", lit(b"")
    )
    if not large_files.isEmpty():
        records = records.union(
            parse_files(large_files, get_task_filesystem(Folder(spark, path))[0])
        )
    headers = col("headers")
    return records.withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "revisited_id": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "fetched_at": headers["warc-date"].try_cast("timestamp"),
            "page_id": headers["warc-page-id"].try_cast("long"),
        }
    )


def read_pages(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read response and revisit records, resolving each revisit to the payload of the response it references.

    `refers_to` is that response's `page_id`. Some crawlers omit the reference; those revisits resolve to the
    response with the smallest ID that declares the same payload digest. Corrupt byte ranges and revisits whose
    response is missing have an `error`.
    """
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    metadata_cols = ["page_id", "url", "fetched_at", "record_type"]
    is_page_or_error = "record_type IN ('response', 'revisit') OR error IS NOT NULL"
    records = read_warc(spark, path, payloads=payloads).where(is_page_or_error)
    declared_digest = lower(col("headers")["warc-payload-digest"]).alias(
        "declared_digest"
    )
    records = materialize(
        records.select(
            *metadata_cols,
            *payload_cols,
            "error",
            "record_id",
            "revisited_id",
            declared_digest,
        )
    )
    is_revisit = expr("record_type <=> 'revisit' AND error IS NULL")
    revisits = records.where(is_revisit).select(
        *metadata_cols, coalesce("revisited_id", "declared_digest").alias("known_as")
    )
    originals = (
        records.where("record_type = 'response' AND error IS NULL")
        .withColumn("known_as", explode(array("record_id", "declared_digest")))
        .join(
            materialize(revisits.select("known_as").distinct()), "known_as", "left_semi"
        )
        .groupBy("known_as")
        .agg(
            *(any_value(name).alias(name) for name in payload_cols),
            F.min("page_id").alias("refers_to"),
        )
    )
    resolved = revisits.join(materialize(originals), "known_as", "left").select(
        *metadata_cols,
        *payload_cols,
        "refers_to",
        when(col("payload_digest").isNull(), "the revisited response is missing"),
    )
    non_revisits = records.where(~is_revisit).select(
        *metadata_cols,
        *payload_cols,
        lit(None).cast("long").alias("refers_to"),
        "error",
    )
    return non_revisits.union(resolved)
