"""Classify URL captures against the blocklists and allowlists in effect at fetch time.

Each list is a change log of timestamped entries. An entry is valid until the next entry for the same list and
target, which turns the log into validity intervals. For each capture and each target that matches its URL, an
as-of join then finds the interval containing the fetch time. Only built-in DataFrame operations are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_remove,
    btrim,
    call_function,
    ceil,
    char,
    coalesce,
    col,
    concat_ws,
    conv,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    min_by,
    nullif,
    overlay,
    regexp_extract,
    reverse,
    rtrim,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    transform,
    try_subtract,
    unix_micros,
    upper,
    when,
)

from tillwatch.llm.arrays import bind_once, prefix_scan
from tillwatch.llm.decisions import join_decisions
from tillwatch.operators.ordering import with_running_aggregates
from tillwatch.scratch import materialize

# Entry actions, from lowest to highest precedence. "remove" deletes the target from its list.
ACTIONS = ("remove", "allow", "block")

UNLISTED, INVALID = "unlisted", "invalid"

# Captures the host and path of a URL. Scheme, userinfo and port are optional.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//(?:[^/\\?#@]*+@)*+)?+"
    r"(\[[\p{XDigit}:.]++\]|[^\s/\\?#:@\[\]]++)(?::[0-9]*+)?+([/\\][^?#]*+)?+(?:[?#]|\s*+$)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"

# Unreserved characters are equivalent to their percent-encoded form (RFC 3986, section 2.3).
_UNRESERVED_CHAR_PATTERN = "[A-Za-z0-9._~-]"
_PERCENT_ESCAPE_PATTERN = r"%\p{XDigit}{2}"

# The running minimum over a target's entries is partitioned into time buckets of about a day.
_SECTION_SHIFT = 36

# Sentinel end time for open-ended intervals, in microseconds.
_MAX_TIMESTAMP_MICROS = 2**63 - 1


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the hex digits of all other escapes."""

    def normalize_escape(token: Column) -> Column:
        character = char(conv(substring(token, 2, 2), 16, 10).try_cast("int"))
        replacement = when(
            character.rlike(_UNRESERVED_CHAR_PATTERN), character
        ).otherwise(upper(substring(token, 1, 3)))
        return when(
            token.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"),
            overlay(token, replacement, 1, 3),
        ).otherwise(token)

    return when(
        url.contains("%"),
        array_join(transform(split(url, "(?=%)"), normalize_escape), ""),
    ).otherwise(url)


def _resolve_parent_segments(segments: Column) -> Column:
    """Remove each ".." along with the path segment it cancels.

    Scanning from the end, a segment is kept if the running depth (regular segments minus "..") reaches a new maximum.
    """

    def filter_segments(reversed_segments: Column) -> Column:
        depth_deltas = transform(
            reversed_segments, lambda segment: when(segment == "..", -1).otherwise(1)
        )
        max_depths = bind_once(
            prefix_scan(depth_deltas, lambda acc, x: acc + x),
            lambda depths: prefix_scan(depths, greatest),
        )
        return bind_once(
            max_depths,
            lambda maxima: F.filter(
                reversed_segments,
                lambda _, index: maxima[index] > get_previous_max(maxima, index),
            ),
        )

    def get_previous_max(maxima: Column, index: Column) -> Column:
        return greatest(get(maxima, index - 1), lit(0))

    return reverse(bind_once(reverse(segments), filter_segments))


def _extract_host(url: Column) -> Column:
    return nullif(
        btrim(
            lower(regexp_extract(_normalize_percent_encoding(url), _URL_PATTERN, 1)),
            lit("."),
        ),
        lit(""),
    )


def _extract_path_segments(url: Column) -> Column:
    def resolve_if_needed(segments: Column) -> Column:
        return when(
            array_contains(segments, ".."), _resolve_parent_segments(segments)
        ).otherwise(segments)

    path = rtrim(regexp_extract(_normalize_percent_encoding(url), _URL_PATTERN, 2))
    return array_remove(
        bind_once(array_remove(split(path, r"[/\\]"), "."), resolve_if_needed), ""
    )


def _to_unix_micros(column_name: str) -> Column:
    return unix_micros(col(column_name).cast("timestamp"))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return intervals of `list_name`, `target`, `action`, `valid_from` and `valid_to` (null if open-ended).

    `entries` has `list_name`, `target`, `action` and `listed_at`. A target is a domain (including its subdomains)
    or an IP address, optionally followed by whole path segments. Among entries with the same list, target and
    time, the highest-precedence action wins. Entries with a missing or invalid target, action or time are ignored.
    """
    target = col("target")
    changes_df = (
        entries.filter(
            _extract_host(target).isNotNull()
            & col("action").isin(*ACTIONS)
            & col("listed_at").isNotNull()
        )
        .select(
            "list_name",
            concat_ws("/", _extract_host(target), _extract_path_segments(target)).alias(
                "target"
            ),
            _to_unix_micros("listed_at").alias("start"),
            array_position(lit(list(ACTIONS)), col("action"))
            .cast("int")
            .alias("strength"),
        )
        .groupBy("list_name", "target", "start")
        .agg(element_at(lit(list(ACTIONS)), F.max("strength")).alias("action"))
    )
    latest_first = -col("start")
    intervals_df = with_running_aggregates(
        materialize(changes_df),
        {"stop": col("start")},
        keys=["list_name", "target"],
        position=latest_first,
        section=shiftright(latest_first, _SECTION_SHIFT),
        aggregate=F.min,
        include_current=False,
    )
    return intervals_df.filter("action != 'remove'").selectExpr(
        "list_name",
        "target",
        "action",
        "timestamp_micros(start) AS valid_from",
        "timestamp_micros(stop) AS valid_to",
    )


def _explode_candidate_targets(
    captures: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Explode each URL into one row per domain suffix and path prefix, up to the longest found in any list."""
    labels = when(col("host").rlike(_IP_ADDRESS_PATTERN), array("host")).otherwise(
        split("host", r"\.")
    )
    return (
        captures.withColumns(
            {
                "host": _extract_host(col("url")),
                "segments": _extract_path_segments(col("url")),
            }
        )
        .filter("host IS NOT NULL")
        .withColumn("labels", labels)
        .selectExpr(
            "*", f"explode(sequence(1, least(size(labels), {max_labels}))) AS n_labels"
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, least(size(segments), {max_segments}))) AS n_segments",
        )
        .selectExpr("*", "concat_ws('.', slice(labels, -n_labels, n_labels)) AS domain")
        .selectExpr(
            "*", "concat_ws('/', domain, slice(segments, 1, n_segments)) AS target"
        )
        .select(*captures.columns, "n_labels", "n_segments", "target")
    )


def _join_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each candidate to the intervals for its `target` that contain its `time`.

    Time is binned at several scales, each 16 times coarser than the last. An interval is assigned to the one or two
    bins it overlaps at the scale matching its length, and a candidate probes its bin at every scale its target uses.
    Each candidate is therefore compared with only a few intervals per list, regardless of their number or skew.
    """
    start = _to_unix_micros("valid_from")
    stop = coalesce(_to_unix_micros("valid_to"), lit(_MAX_TIMESTAMP_MICROS))
    time = col("time")
    scale = least(4 * ceil(log2(try_subtract(stop, start)) / 4), lit(63)).cast("int")

    def to_bin(micros: Column) -> Column:
        return call_function("shiftright", micros, col("scale"))

    scaled_df = intervals.withColumn("scale", scale)
    binned_df = scaled_df.withColumn(
        "slot", explode(sequence(to_bin(start), to_bin(stop - 1)))
    )
    return (
        candidates.join(
            materialize(scaled_df.select("target", "scale").distinct()), "target"
        )
        .withColumn("slot", to_bin(time))
        .join(binned_df, ["target", "scale", "slot"])
        .filter((start <= time) & (time < stop))
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a `verdict` for each `url` as of `fetched_at`, along with the matching `build_validity_intervals` row.

    The verdict is "block" or "allow", taken from the active entry with the longest domain, then the longest path.
    Ties go to "block", then to the list name that sorts first. If no active entry matches, it is "unlisted".

    - An entry applies from `listed_at` inclusive. Captures with a null `fetched_at` use the lists' latest state.
    - A URL that is null, empty or has no host is "invalid". Hosts are case-insensitive; paths are case-sensitive.
    - Percent-encoding and "." and ".." segments are normalized first, so they can't be used to bypass a list.
    - Duplicate captures get the same verdict. Either input may be empty.
    - Other columns pass through, except that existing columns with the output names are overwritten.
    """
    intervals_df = materialize(build_validity_intervals(entries))
    max_labels, max_segments = intervals_df.selectExpr(
        "max(size(split(substring_index(target, '/', 1), '[.]')))",
        "max(size(split(target, '/'))) - 1",
    ).first()
    join_keys = {
        "url": col("url"),
        "time": coalesce(_to_unix_micros("fetched_at"), lit(_MAX_TIMESTAMP_MICROS - 1)),
    }
    distinct_keys_df = captures.select(
        *(value.alias(name) for name, value in join_keys.items())
    ).distinct()
    precedence = expr("struct(-n_labels, -n_segments, action != 'block', list_name)")
    best_matches_df = (
        _join_active_entries(
            _explode_candidate_targets(
                distinct_keys_df, max_labels or 1, max_segments or 0
            ),
            intervals_df,
        )
        .groupBy(*join_keys)
        .agg(min_by(struct(*intervals_df.columns), precedence).alias("entry"))
    )
    joined_df, decision_col = join_decisions(captures, best_matches_df, join_keys)
    entry = col(decision_col).entry
    verdict = coalesce(
        entry.action,
        when(_extract_host(col("url")).isNull(), INVALID).otherwise(UNLISTED),
    )
    entry_columns = {
        name: entry[name] for name in ("list_name", "target", "valid_from", "valid_to")
    }
    return joined_df.withColumns({"verdict": verdict, **entry_columns}).drop(
        decision_col
    )
