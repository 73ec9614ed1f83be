"""Tests for writing a table as a source CSV."""

import gzip

import pytest

from tests.helpers import LARGE_TABLE_CONF, collect_sorted_rows, settings, table
from tillwatch.functions.csv import WRITE_OPTIONS
from tillwatch.sources.csv_source import CsvSource, write_source

# Synthetic values covering CSV quoting and escaping edge cases.
NOTES = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "#é\t",
]


@pytest.fixture
def payments(spark):
    return table(
        spark,
        [(n * 7 % 900, NOTES[n % len(NOTES)]) for n in range(900)],
        "seq_no bigint, note string",
    )


@pytest.fixture
def stored(spark, payments, tmp_path):
    with settings(spark, LARGE_TABLE_CONF):
        write_source(payments, str(tmp_path / "source"), compressed=True)
    return tmp_path / "source"


def test_compressed_source_matches_spark_csv_writer_output(
    spark, payments, stored, tmp_path
):
    contents = [gzip.decompress(path.read_bytes()) for path in stored.glob("part-*")]
    assert len(contents) > 1 and all(
        content.startswith(b"seq_no,note\n") for content in contents
    )
    payments.orderBy("seq_no").write.options(header="true", **WRITE_OPTIONS).csv(
        str(tmp_path / "plain")
    )
    actual, expected = (
        CsvSource(spark, str(path)).records().drop("file_no")
        for path in (stored, tmp_path / "plain")
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
