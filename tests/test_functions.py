import csv
import io
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_remove, col, transform

from tests.helpers import table
from tillwatch.functions import csv as csv_columns
from tillwatch.functions import text, times

hypothesis_settings = settings(max_examples=12, deadline=None, database=None)


def evaluate_column_function(spark, function, values) -> list:
    df = table(spark, [(value,) for value in values], "value string")
    return [result for (result,) in df.select(function(col("value"))).collect()]


def assert_maps_to_expected(spark, function, expected: dict):
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, expected)))
        == expected
    )


def test_strips_only_ascii_apostrophes(spark):
    assert_maps_to_expected(
        spark,
        text.strip_apostrophes,
        {"'C'1' ": "C1 ", "''": "", "‘C1’": "‘C1’", None: None},
    )


def test_to_number_parses_only_finite_decimals(spark):
    valid_cases = {
        "12.40": 12.4,
        " -1 ": -1.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.24E+01": 12.4,
        "1e-999": 0.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "1,5",
        "€1",
        "'1'",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "١",
    ]
    assert_maps_to_expected(
        spark, text.to_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_to_integer_parses_at_most_eighteen_digits(spark):
    assert_maps_to_expected(
        spark,
        text.to_integer,
        {" +7 ": 7, "-007": -7, "9" * 18: 10**18 - 1, "1" * 19: None, "1.0": None},
    )


def test_error_signature_normalizes_first_line(spark):
    assert_maps_to_expected(
        spark,
        text.error_signature,
        {"  Node 12  DOWN\r\n at 3": "node # down", "É 1.5": "É #.#", None: ""},
    )


def test_event_time_treats_step_as_hours_since_origin(spark):
    valid_cases = {
        "0": date(2025, 1, 1),
        "23": date(2025, 1, 1),
        "024": date(2025, 1, 2),
    }
    invalid_cases = dict.fromkeys(["-1", " 1", "1\n", "1234567", "", None])
    assert_maps_to_expected(
        spark,
        lambda step: times.to_utc_date(times.step_to_event_time(step)),
        valid_cases | invalid_cases,
    )


def test_run_timestamps_are_formatted_in_ist(spark):
    timestamp_columns = times.build_run_timestamps(
        datetime(2025, 3, 31, 18, 29, 59, tzinfo=UTC),
        datetime(2025, 3, 31, 18, 30, tzinfo=UTC),
    )
    row = spark.range(1).withColumns(timestamp_columns).first()
    assert (row.starttime, row.detectiontime) == (
        "2025-03-31_23:59:59",
        "2025-04-01 00:00:00",
    )


@hypothesis_settings
@given(
    st.lists(st.text('ab,,"" é\\', min_size=1, max_size=14), min_size=100, max_size=100)
)
def test_split_fields_matches_stdlib_csv_reader(spark, lines):
    assert evaluate_column_function(spark, csv_columns.split_fields, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_first_record_skips_blank_lines_and_supports_multiline_fields(spark):
    contents = [' \r\n\n"a\nb",c\nd\n', 'a"b\nc"', "only", " \n "]
    assert evaluate_column_function(spark, csv_columns.first_record, contents) == [
        '"a\nb",c',
        'a"b',
        "only",
        "",
    ]
    assert evaluate_column_function(spark, csv_columns.count_records, contents) == [
        2,
        2,
        1,
        0,
    ]


def test_unterminated_quote_does_not_consume_later_records(spark):
    lines = ['1,"cut off', "2,plain", '3,"a,b"', '4,"cut again', '5,""']
    assert evaluate_column_function(
        spark, csv_columns.split_records, ["\n".join(lines)]
    ) == [lines]


def test_split_fields_handles_very_long_quoted_field(spark):
    assert evaluate_column_function(
        spark, csv_columns.split_fields, ['"' + 'a,""' * 50_000 + '",b']
    ) == [['a,"' * 50_000, "b"]]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(*[st.text('a," \n\r\\#é', max_size=5)] * 3), min_size=40, max_size=40
    )
)
def test_csv_lines_round_trip(spark, records):
    df = table(spark, records, "a string, b string, c string")
    content = "".join(
        f"{line}\n"
        for (line,) in df.select(csv_columns.format_csv_line(df.columns)).collect()
    )
    assert list(map(tuple, csv.reader(io.StringIO(content, newline="")))) == records

    def parse_csv(column):
        lines = array_remove(csv_columns.split_records(column), "")
        return transform(
            lines,
            lambda line: csv_columns.split_fields(
                csv_columns.strip_carriage_return(line)
            ),
        )

    assert (
        list(map(tuple, evaluate_column_function(spark, parse_csv, [content])[0]))
        == records
    )
