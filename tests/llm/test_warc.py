import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext

from tests.helpers import collect_sorted_rows, table
from tests.llm.brute_force import with_conflicting_columns
from tillwatch.llm import warc
from tillwatch.llm.queries import archived_pages
from tillwatch.llm.warc import read_pages, read_warc, write_warc
from tillwatch.llm.warc_format import build_gzip_record, read_records

PAGES_SCHEMA = "page_id long, url string, html string"


def compute_expected_pages(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(
        pages, key=lambda page: (page[0] is not None, page[0])
    ):
        payload = (html or "").encode()
        first_id = (
            page_id
            if page_id is None or len(payload) < 100
            else first_id_by_payload.setdefault(payload, page_id)
        )
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
                None,
            )
        )
    return rows


def summary(pages_df) -> list[tuple]:
    return collect_sorted_rows(
        pages_df.select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "error",
        )
    )


def make_gzip_member(headers: str, block: bytes) -> bytes:
    """Build a gzipped WARC/1.0 record from raw headers, simulating a third-party writer."""
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def test_query_matches_brute_force(spark, sample_dir):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    assert summary(archived_pages(spark, sample_dir)) == compute_expected_pages(pages)


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic payload that mimics the boundary between two WARC records.
    boundary_payload = (
        "é" * 30 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00abcd"
    )
    large_payload = random.Random(5).randbytes(2_000_000).hex()
    pages = [
        (None, "http://example.com/no-id", boundary_payload),
        (1, None, None),
        (2, "", ""),
        (3, "http://example.com/a b\r\nWARC-Type: revisit", boundary_payload),
        (3, "http://example.com/twin", boundary_payload),
        (4, "http://example.com/é", boundary_payload),
        (4, "http://example.com/é", boundary_payload),
        (5, "http://example.com/5", "x" * 99),
        (6, "http://example.com/6", "x" * 99),
        (7, "http://example.com/7", large_payload),
        (8, "http://example.com/8", large_payload),
    ]
    assert len(boundary_payload.encode()) == 100
    path = str(tmp_path / "my archives")
    captured_at = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
    pages_df = with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "payload", "digest", "refers_to"
    ).coalesce(2)
    assert write_warc(
        pages_df, path, captured_at=captured_at, archive_bytes=1_000
    ) == len(pages)

    restored_df = read_pages(spark, path)
    assert summary(restored_df) == compute_expected_pages(pages)
    assert collect_sorted_rows(
        restored_df.selectExpr("page_id", "string(payload)")
    ) == [(page[0], page[2] or "") for page in pages]
    assert set(restored_df.toArrow()["fetched_at"].to_pylist()) == {captured_at}

    files = list((tmp_path / "my archives").rglob("*.warc.gz"))
    assert len(files) > 2 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    metadata_columns = [
        "file",
        "offset",
        "length",
        "record_type",
        "payload_digest",
        "error",
    ]
    streamed_rows = collect_sorted_rows(
        read_warc(spark, path, whole_bytes=1_100).select(metadata_columns)
    )
    assert streamed_rows == collect_sorted_rows(
        read_warc(spark, path).select(metadata_columns)
    )
    assert len(streamed_rows) == len(pages) + len(files)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, path)


def test_task_retry_after_write_creates_no_duplicates(spark, tmp_path, monkeypatch):
    write_partition = warc._write_partition

    def write_then_fail_first_attempt(*args):
        yield from write_partition(*args)
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / f"death-{TaskContext.get().partitionId()}").touch()
            raise ConnectionError("executor lost")

    monkeypatch.setattr(warc, "_write_partition", write_then_fail_first_attempt)
    pages = [
        (page_id, "http://example.com/", "<p>" * (page_id % 50))
        for page_id in range(200)
    ]
    assert (
        write_warc(
            table(spark, pages, PAGES_SCHEMA).repartition(3),
            str(tmp_path / "twice"),
            archive_bytes=5_000,
        )
        == 200
    )
    assert summary(
        read_pages(spark, str(tmp_path / "twice"))
    ) == compute_expected_pages(pages)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "death-0",
        "death-1",
        "death-2",
        "twice",
    ]
    # Count records on disk too: unlike Spark, other readers don't skip hidden directories.
    assert (
        sum(
            gzip.decompress(file.read_bytes()).count(b"WARC-Page-ID")
            for file in tmp_path.rglob("*.gz")
        )
        == 200
    )


def test_empty_table(spark, tmp_path):
    assert write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path / "none")) == 0
    assert read_pages(spark, str(tmp_path / "none")).count() == 0


def test_reports_revisit_with_missing_response(spark, tmp_path):
    revisit = build_gzip_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:uuid:0>", "WARC-Page-ID": 9},
        b"",
    )
    (tmp_path / "lone.warc.gz").write_bytes(revisit)
    error = "the revisited response is missing"
    assert summary(read_pages(spark, str(tmp_path))) == [
        (9, None, None, "revisit", None, error)
    ]


def test_resolves_revisit_without_refers_to_by_digest(spark, tmp_path):
    def make_record(record_type: str, page_id: int, payload: bytes) -> bytes:
        digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
        headers = {
            "WARC-Type": record_type,
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": digest,
        }
        return build_gzip_record(headers, payload if record_type == "response" else b"")

    (tmp_path / "first.warc.gz").write_bytes(
        make_record("response", 2, b"body") + make_record("response", 1, b"body")
    )
    (tmp_path / "later.warc.gz").write_bytes(
        make_record("revisit", 3, b"body") + make_record("revisit", 4, b"other")
    )
    pages_df = read_pages(spark, str(tmp_path)).selectExpr(
        "page_id", "string(payload)", "refers_to", "error"
    )
    assert collect_sorted_rows(pages_df) == [
        (1, "body", None, None),
        (2, "body", None, None),
        (3, "body", 1, None),
        (4, None, None, "the revisited response is missing"),
    ]


@given(st.lists(st.binary(max_size=300)), st.integers(1, 200))
def test_arbitrary_blocks_round_trip(blocks, repeats):
    members = [
        build_gzip_record({"WARC-Type": "resource"}, block * repeats)
        for block in blocks
    ]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.error) for record in records] == [
        (block * repeats, None) for block in blocks
    ]
    assert [record.length for record in records] == list(map(len, members))


def test_reads_third_party_record_with_folded_header_and_sha1():
    digest = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    folded_header = "content-type: application/http;\r\n msgtype=response"
    headers = (
        f"{folded_header}\r\nWARC-Payload-Digest: sha1:{digest}\r\nContent-Length: 23"
    )
    (record,) = read_records(
        io.BytesIO(make_gzip_member(headers, b"HTTP/1.0 200 OK\r\n\r\nbody"))
    )
    assert (record.payload, record.error) == (b"body", None)
    assert record.headers["content-type"] == "application/http; msgtype=response"


# One valid record, then deliberately corrupted records keyed by a substring of the expected error.
VALID_RECORD = build_gzip_record({}, random.Random(0).randbytes(30_000))
CORRUPT_RECORDS = {
    "block doesn't match": make_gzip_member(
        "WARC-Block-Digest: sha256:00\r\nContent-Length: 4", b"body"
    ),
    "payload doesn't match": make_gzip_member(
        "WARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 4", b"body"
    ),
    "doesn't end where": make_gzip_member("Content-Length: 3", b"body"),
    "Content-Length says": make_gzip_member("Content-Length: 99", b"body"),
    "no valid Content-Length": make_gzip_member("Content-Length: -4", b"body"),
    "no WARC header": gzip.compress(b"plain text"),
    "incorrect data check": VALID_RECORD[:20_000] + b"?" + VALID_RECORD[20_001:],
    "incorrect header check": b"junk" * 5_000,
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_reports_corrupt_record_and_continues_reading(complaint):
    before, corrupt, after = read_records(
        io.BytesIO(VALID_RECORD + CORRUPT_RECORDS[complaint] + VALID_RECORD)
    )
    assert complaint in corrupt.error and corrupt.payload is None
    assert (before.error, after.error, after.offset) == (
        None,
        None,
        len(VALID_RECORD) + len(CORRUPT_RECORDS[complaint]),
    )


def test_reports_truncated_archive():
    records = read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:-1]))
    assert [record.error for record in records] == [
        None,
        "the archive ends within a record",
    ]


def test_verifies_large_record_with_bounded_memory():
    archive = io.BytesIO(build_gzip_record({}, bytes(60_000_000)))
    tracemalloc.start()
    (record,) = read_records(archive, keep_payloads=False)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (record.payload_bytes, record.error) == (60_000_000, None)
    assert peak_bytes < 10_000_000
