import csv
import gzip
import random
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.helpers import get_file_mtimes, collect_sorted_rows, settings
from tillwatch.errors import (
    SourceChangedError,
    SourceUnavailableError,
    StorageUnreachableError,
)
from tillwatch.folders import Folder
from tillwatch.functions.csv import split_records
from tillwatch.operators.ordering import number_rows
from tillwatch.sinks.audit_log import AuditLog
from tillwatch.sinks.chunks import ChunkExporter, count_failed_chunks, read_chunks
from tillwatch.sources.csv_source import CsvSource, TableSource, load_source

RECORDS = [[str(number * 7 % 23), f" 'C{number}', \"é\" "] for number in range(23)]


@pytest.fixture
def audit(spark, tmp_path):
    return AuditLog(spark, str(tmp_path / "audit"))


def write_csv(path: Path, records, header=(" till ", "customer ")) -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *records])
    return str(path)


def read_csv(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


@pytest.fixture
def exporter(spark, tmp_path, audit):
    source = CsvSource(spark, write_csv(tmp_path / "source.csv", RECORDS))
    return ChunkExporter(source, str(tmp_path / "landing"), audit, chunk_rows=5)


def get_chunk_path(exporter: ChunkExporter, chunk_no: int) -> Path:
    return Path(exporter.landing) / f"chunk_source-{chunk_no:08}" / "payments.csv"


def assert_export_complete(exporter: ChunkExporter):
    files = sorted(get_file_mtimes(Path(exporter.landing)))
    assert [read_csv(file) for file in files] == [
        [["till", "customer"], *RECORDS[i : i + 5]] for i in range(0, 23, 5)
    ]
    success_events = collect_sorted_rows(
        exporter.audit.read()
        .filter("status = 'SUCCESS'")
        .select("file_path", "row_count")
    )
    assert success_events == [
        (str(file.parent), count) for file, count in zip(files, [5, 5, 5, 5, 3])
    ]


def test_source_order_is_preserved_when_files_are_split_and_bin_packed(spark, tmp_path):
    for name, numbers in {
        "part-9": range(5),
        "part-10": range(5, 900),
        "part-11": range(900, 1_000),
    }.items():
        write_csv(
            tmp_path / "source" / f"{name}.csv", [[number, "x"] for number in numbers]
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        source = CsvSource(spark, str(tmp_path / "source"))
    assert source.pieces().selectExpr("spark_partition_id()").distinct().count() > 8
    assert source.checksum == CsvSource(spark, str(tmp_path / "source")).checksum
    assert collect_sorted_rows(source.rows().select("row_no", "till")) == [
        (number, str(number)) for number in range(1_000)
    ]


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(23, 10_000), (400, 3), (100_000, 7)]
)
def test_record_parsing_is_independent_of_split_and_batch_size(
    spark, tmp_path, audit, split_bytes, batch_rows
):
    rng = random.Random(split_bytes)
    tokens = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        " ",
        "é",
        "text",
        ',"a\n\nb",',
        '\n"' + "long\n" * 12 + '"\n',
    ]
    content = "\n \nheader\n" + "".join(
        rng.choices(tokens, k=min(10 * split_bytes, 3_000))
    )
    (tmp_path / "source.csv").write_text(content, encoding="utf-8", newline="")
    _, *expected = spark.range(1).select(split_records(lit(content))).first()[0]

    split_conf = {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes),
    }
    with settings(
        spark,
        {**split_conf, "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)},
    ):
        source = CsvSource(spark, str(tmp_path / "source.csv"))
        assert collect_sorted_rows(source.records().select("row_no", "text")) == list(
            enumerate(expected)
        )
    exporter = ChunkExporter(source, str(tmp_path / "landing"), audit, chunk_rows=3)
    assert count_failed_chunks(exporter.export()) == 0
    for chunk_no in range(exporter.chunk_count):
        records = expected[3 * chunk_no : 3 * chunk_no + 3]
        assert get_chunk_path(exporter, chunk_no).read_bytes().decode() == "\n".join(
            ["header", *records, ""]
        )


def test_export_preserves_non_utf8_bytes_from_compressed_source_with_bom(
    spark, tmp_path, audit
):
    (tmp_path / "source.csv.gz").write_bytes(
        gzip.compress(b"\xef\xbb\xbfname,seq_no\r\ncaf\xe9,7\r\n")
    )
    exporter = ChunkExporter(
        CsvSource(spark, str(tmp_path / "source.csv.gz")),
        str(tmp_path / "landing"),
        audit,
    )
    assert collect_sorted_rows(
        exporter.export().select("first_seq_no", "row_count")
    ) == [(7, 1)]
    assert get_chunk_path(exporter, 0).read_bytes() == b"name,seq_no\ncaf\xe9,7\r\n"


def test_source_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_csv(tmp_path / "source" / "a.csv", [["1", "a"]])
    write_csv(tmp_path / "source" / "b.csv", [["a", "1"]], header=("customer", "till"))
    with pytest.raises(ValueError, match="different headers"):
        CsvSource(spark, str(tmp_path / "source"))


def test_export_fails_fast_when_tasks_cannot_access_storage(
    spark, tmp_path, exporter, monkeypatch
):
    def raise_no_native_client(host: str, port: int, extra_conf: dict[str, str]):
        raise OSError(
            f"no client for {extra_conf['fs.defaultFS']} at {extra_conf[mount_key]}"
        )

    mount_key = "fs.viewfs.mounttable.tills.link./landing"
    monkeypatch.setattr("pyarrow.fs.HadoopFileSystem", raise_no_native_client)
    with settings(spark, {mount_key: tmp_path.as_uri()}), pytest.raises(
        StorageUnreachableError, match="tills at file:"
    ):
        replace(exporter, landing="viewfs://tills/landing").export()


# The last case is a synthetic corrupt primary: it has a .gz extension but is not compressed.
@pytest.mark.parametrize(
    ("name", "content", "first_status"),
    [
        ("a.csv", None, "FAILURE"),
        ("a.csv", "", "SUCCESS"),
        ("a.csv", "till\n", "SUCCESS"),
        ("a.csv.gz", "x", "FAILURE"),
    ],
)
def test_falls_back_to_standby_when_primary_is_unreadable_or_empty(
    spark, tmp_path, audit, name, content, first_status
):
    if content is not None:
        (tmp_path / name).write_text(content)
    source = load_source(
        spark,
        str(tmp_path / name),
        write_csv(tmp_path / "standby.csv", [["1", "a"]]),
        audit=audit,
    )
    assert collect_sorted_rows(source.rows()) == [("1", "a", 0, None)]
    events = audit.read().selectExpr(
        "job_name", "status", "row_count", "error_message != ''"
    )
    assert collect_sorted_rows(events) == [
        ("FALLBACK_READ", "SUCCESS", 1, False),
        ("SOURCE_READ", first_status, 0, first_status == "FAILURE"),
    ]


def test_standby_is_not_read_when_primary_has_records(spark, tmp_path, audit):
    primary = write_csv(tmp_path / "a.csv", [["1", "a"]])
    standby = write_csv(tmp_path / "b.csv", [["2", "b"]])
    assert collect_sorted_rows(
        load_source(spark, primary, standby, audit=audit).rows()
    ) == [("1", "a", 0, None)]
    assert collect_sorted_rows(audit.read().select("job_name")) == [("SOURCE_READ",)]


def test_error_lists_both_paths_when_primary_and_standby_are_unreadable(
    spark, tmp_path, audit
):
    with pytest.raises(SourceUnavailableError, match=r"(?s)first\.csv.*second\.csv"):
        load_source(
            spark,
            str(tmp_path / "first.csv"),
            str(tmp_path / "second.csv"),
            audit=audit,
        )
    assert collect_sorted_rows(audit.read().select("status")) == [
        ("FAILURE",),
        ("FAILURE",),
    ]


def test_chunks_contain_trimmed_header_and_consecutive_records(exporter):
    assert count_failed_chunks(exporter.export()) == 0
    assert_export_complete(exporter)


@pytest.mark.parametrize(("blocks", "chunk_rows"), [(3, 7), (60, 45), (5, 1)])
def test_chunks_are_complete_regardless_of_partitioning(
    spark, tmp_path, audit, blocks, chunk_rows
):
    source = TableSource(number_rows(spark.range(250, numPartitions=blocks)))
    exporter = ChunkExporter(
        source, str(tmp_path / "landing"), audit, chunk_rows=chunk_rows
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        report = collect_sorted_rows(
            exporter.export().select("first_seq_no", "last_seq_no", "row_count")
        )
    expected = [
        range(start, min(start + chunk_rows, 250))
        for start in range(0, 250, chunk_rows)
    ]
    assert report == [(ids[0], ids[-1], len(ids)) for ids in expected]
    for chunk_no, ids in enumerate(expected):
        assert get_chunk_path(exporter, chunk_no).read_text().split("\n") == [
            "id",
            *map(str, ids),
            "",
        ]


def test_export_id_cannot_be_reused_with_different_source_or_chunk_size(
    spark, tmp_path, exporter
):
    exporter.claim().claim()
    reordered = replace(
        exporter,
        source=CsvSource(spark, write_csv(tmp_path / "other.csv", RECORDS[::-1])),
    )
    for changed in (reordered, replace(exporter, chunk_rows=6)):
        with pytest.raises(SourceChangedError, match="export id of its own"):
            changed.claim()
    replace(reordered, export_id="second").claim()


@pytest.mark.parametrize("unfit", [{"export_id": "../up"}, {"chunk_rows": 0}])
def test_invalid_export_options_are_rejected(exporter, unfit):
    with pytest.raises(ValueError):
        replace(exporter, **unfit)


def test_resume_skips_complete_chunks_and_rewrites_incomplete_ones(exporter):
    exporter.export(range(3))
    # Simulate a chunk truncated by a non-atomic copy.
    get_chunk_path(exporter, 2).write_text("till,cust")
    complete_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(Path(exporter.landing)).items()
        if path != get_chunk_path(exporter, 2)
    }
    exporter.export()
    assert_export_complete(exporter)
    assert complete_mtimes.items() <= get_file_mtimes(Path(exporter.landing)).items()


def test_corrupt_chunk_with_expected_size_is_rewritten(exporter):
    exporter.export()
    # Simulate a file whose blocks were never flushed to disk.
    get_chunk_path(exporter, 1).write_bytes(
        bytes(get_chunk_path(exporter, 1).stat().st_size)
    )
    exporter.export()
    assert_export_complete(exporter)


def test_rewritten_chunk_is_not_validated_against_stale_checksums(spark, exporter):
    # Simulate a chunk partially written by a Hadoop tool.
    Folder(spark, str(get_chunk_path(exporter, 0).parent)).write_file(
        "payments.csv", b"till,cust"
    )
    exporter.export()
    assert read_chunks(
        spark, exporter.landing, "till string, customer string"
    ).count() == len(RECORDS)


def test_resume_backfills_missing_audit_rows_without_rewriting_chunks(
    exporter, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(exporter.audit, "append", lambda events: False)
        exporter.export()
    original_mtimes = get_file_mtimes(Path(exporter.landing))
    exporter.export()
    assert_export_complete(exporter)
    assert get_file_mtimes(Path(exporter.landing)) == original_mtimes


def test_failed_chunk_is_audited_and_does_not_block_other_chunks(exporter):
    blocking_file = get_chunk_path(exporter, 1).parent
    blocking_file.parent.mkdir()
    blocking_file.write_text("a file where the folder belongs")
    statuses = [
        status
        for _, status in collect_sorted_rows(
            exporter.export().select("chunk_no", "status")
        )
    ]
    assert statuses == ["SUCCESS", "FAILURE", "SUCCESS", "SUCCESS", "SUCCESS"]
    failure = exporter.audit.read().filter("status = 'FAILURE'").first()
    assert failure.chunk_id == "source-00000001" and failure.error_message

    blocking_file.unlink()
    exporter.export()
    assert_export_complete(exporter)


def test_paced_export_limits_chunks_per_tick(exporter):
    start_time = time.monotonic()
    file_counts = [
        len(get_file_mtimes(Path(exporter.landing)))
        for _ in exporter.export_paced(3, tick_seconds=4)
    ]
    assert file_counts == [3, 5] and time.monotonic() - start_time >= 4
    assert_export_complete(exporter)


def test_resumed_paced_export_processes_existing_chunks_in_one_tick(exporter):
    exporter.export(range(3))
    file_counts = [
        len(get_file_mtimes(Path(exporter.landing)))
        for _ in exporter.export_paced(1, tick_seconds=0)
    ]
    assert file_counts == [3, 4, 5]
    assert_export_complete(exporter)


def test_paced_export_catches_up_after_falling_behind(exporter):
    ticks = exporter.export_paced(1, tick_seconds=0.25)
    next(ticks)
    assert len(get_file_mtimes(Path(exporter.landing))) == 1
    time.sleep(1)
    assert list(ticks) == [0]
    assert_export_complete(exporter)


def test_paced_export_with_speed_up_doubles_total_chunks_each_tick(exporter):
    ticks = exporter.export_paced(1, tick_seconds=0, speed_up=True)
    assert [len(get_file_mtimes(Path(exporter.landing))) for _ in ticks] == [1, 2, 4, 5]
    assert_export_complete(exporter)
