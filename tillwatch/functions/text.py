"""Column expressions for parsing and cleaning source text. Malformed input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    trim,
    try_url_decode,
    url_encode,
    when,
)

# Stricter than Spark's casts, which also accept "NaN", "1d", "0x1p3" and surrounding tabs.
_DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]{1,18} *+\z"

# Fast path for the common format, which is always finite and so only needs to be parsed once.
_SIMPLE_DECIMAL_PATTERN = r"^[0-9]{1,18}+\.[0-9]++\z"


def strip_apostrophes(text: Column | str) -> Column:
    """Remove every apostrophe (U+0027), including inner ones. Curly quotes, case and spaces are preserved."""
    return replace(text, lit("'"))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is empty or contains only spaces, and null if it is null."""
    return trim(text) == ""


def is_missing(text: Column | str) -> Column:
    """Return true if the text is null or blank."""
    return coalesce(is_blank(text), lit(True))


def to_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    value = text.try_cast("double")
    return when(
        text.rlike(_SIMPLE_DECIMAL_PATTERN)
        | (text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf)),
        value,
    )


def to_integer(text: Column) -> Column:
    """Parse an integer with an optional sign and spaces. The 18-digit limit ensures that it fits in 64 bits."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def escape_path(name: Column | str) -> Column:
    """Percent-encode text for safe use in a file or directory name."""
    return replace(url_encode(name), lit("+"), lit("%20"))


def unescape_path(segment: Column) -> Column:
    """Decode a segment of `_metadata.file_path`, which is encoded twice: once as a name and again in the URI."""
    for _ in range(2):
        segment = coalesce(
            try_url_decode(replace(segment, lit("+"), lit("%2B"))), segment
        )
    return segment


def error_signature(message: Column) -> Column:
    """Drop the stack trace and normalize numbers, case and spacing, so that errors with the same cause match."""
    first_line = regexp_extract(coalesce(message, lit("")), r"^[^\r\n]*", 0)
    lowercased = translate(
        first_line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return trim(regexp_replace(regexp_replace(lowercased, "[0-9]+", "#"), " +", " "))
