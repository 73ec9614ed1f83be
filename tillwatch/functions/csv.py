"""Column expressions for parsing and formatting CSV lines.

Spark's CSV reader applies one column order to all files and doesn't report how many fields a line had.
Each landed file has its own header and may contain ragged rows, so its lines are parsed here instead.
"""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    left,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    to_csv,
    transform,
    trim,
    when,
)

# RFC 4180 quoting, with values preserved verbatim. Nulls and empty strings are treated the same.
READ_OPTIONS = {"header": "true", "escape": '"'}
WRITE_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# A quote opens a value only at the start of a field. The closing quote may be missing in a truncated file.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"?'
_COMMA_AND_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"
_QUOTED_PARTS_PATTERN = r'(?s)^"((?:[^"]++|"")*+)"?(.*)'

# A quoted value may span lines only if its closing quote ends the field, so a stray quote can't consume later records.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CLOSED_QUOTE_PATTERN = rf'{_QUOTED_CONTENT_PATTERN}"(?=,|\r?\n|\r?\z)'
_SINGLE_LINE_QUOTE_PATTERN = r'(?:[^"\n]++|"")*+"?'
_RECORD_PATTERN = rf'\G(?: *+\r?\n)*+(?! *+\r?\z)((?:[^"\n]++|(?<![^,\n])"(?:{_CLOSED_QUOTE_PATTERN}|{_SINGLE_LINE_QUOTE_PATTERN})|")*+)\n?'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)


def is_blank_line(line: Column) -> Column:
    return ltrim(line).isin("", "\r")


def split_lines(content: Column) -> Column:
    """Split file content into non-blank lines. Lines that ended in CRLF keep the trailing CR."""
    return F.filter(split(content, "\n"), lambda line: ~is_blank_line(line))


def split_records(content: Column) -> Column:
    """Like `split_lines`, but a line break within a quoted value doesn't end the record."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN))


def count_records(content: Column) -> Column:
    return regexp_count(content, lit(_RECORD_PATTERN))


def first_record(content: Column) -> Column:
    """Return the first record of `split_records`, or an empty string, without parsing the remaining records."""
    return regexp_extract(content, _RECORD_PATTERN, 1)


def get_quote_flags(line: Column) -> dict[str, Column]:
    """Return flags describing how a line affects multiline quoted values.

    `closes` is true if the line validly terminates an already open value, and null if the whole line would fall
    inside that value. `opens` is true if the line leaves a value open when parsed as the start of a record, and
    `reopens` is true if it does so when parsed from inside a quoted value.
    """
    has_quote = line.contains('"')
    return {
        "closes": when(
            has_quote & line.rlike(rf'^{_QUOTED_CONTENT_PATTERN}"'),
            line.rlike(f"^{_CLOSED_QUOTE_PATTERN}"),
        ),
        "opens": has_quote & line.rlike(_UNCLOSED_QUOTE_PATTERN),
        "reopens": has_quote & concat(lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN),
    }


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_extract(field, _QUOTED_PARTS_PATTERN, 1), lit('""'), lit('"')
    )
    return when(
        field.startswith('"'),
        concat(unescaped, regexp_extract(field, _QUOTED_PARTS_PATTERN, 2)),
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into fields, including empty and trailing ones. Only lines with quotes need regex parsing."""
    raw_fields = regexp_extract_all(
        concat(lit(","), line), lit(_COMMA_AND_FIELD_PATTERN)
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def get_field(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or the index is out of range."""
    return nullif(get(fields, index), lit(""))


def column_names(header: Column) -> Column:
    """Return a header's column names, trimmed and lowercased for matching."""
    return transform(split_fields(header), lambda name: lower(trim(name)))


def find_column_index(names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first column called `name`, or -1 if there is none."""
    return (array_position(names, name) - 1).cast("int")


def format_csv_line(values: Sequence[Column | str]) -> Column:
    """Format the values as one CSV record, without a line ending."""
    return to_csv(struct(*values), WRITE_OPTIONS)


def parse_header(header: str) -> list[str]:
    """Parse a header into trimmed column names. A carriage return outside the line ending is an error."""
    return [name.strip() for name in next(csv.reader([header]))]


def format_header(names: Sequence[str]) -> str:
    """Format column names as the header for records produced by `format_csv_line`."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(names)
    return buffer.getvalue().removesuffix("\r\n")
