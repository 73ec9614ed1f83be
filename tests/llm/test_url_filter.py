import posixpath
import random
from datetime import UTC, datetime, timedelta

from tests.helpers import collect_sorted_rows, table
from tests.llm.brute_force import uses_python_udf, with_conflicting_columns
from tillwatch.llm.url_filter import (
    ACTIONS,
    classify_captures,
    build_validity_intervals,
)

CAPTURES_SCHEMA = "capture_id long, url string, fetched_at timestamp"
ENTRIES_SCHEMA = "list_name string, target string, action string, listed_at timestamp"


def day_to_timestamp(day: float) -> datetime:
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day)


def compute_expected_verdict(
    entries: list[tuple], host: str, path: str, fetched_at: datetime
) -> tuple:
    """Replay the change log up to the fetch time and return the most specific active match."""
    state = {}
    for list_name, target, action, listed_at in sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
    ):
        if listed_at <= fetched_at:
            state[list_name, target] = action
    matches = []
    for (list_name, target), action in state.items():
        domain = target.partition("/")[0]
        prefix = target.removeprefix(domain)
        if (
            action != "remove"
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{prefix}/")
        ):
            matches.append(
                (
                    -len(domain),
                    -len(prefix),
                    action != "block",
                    list_name,
                    target,
                    action,
                )
            )
    return min(matches)[3:] if matches else (None, None, "unlisted")


def test_verdicts_match_replay_of_random_change_log(spark):
    rng = random.Random(10)
    hosts = ["test", "a.test", "b.a.test", "c.b.a.test", "ba.test", "other.example"]
    paths = ["", "/x", "/x/y", "/xy", "/x/y/z"]
    targets = [host + path for host in hosts[:-1] for path in paths[:-1]] + [
        "a.test"
    ] * 10
    entries = [
        (
            rng.choice("pq"),
            rng.choice(targets),
            rng.choice([*ACTIONS, "remove"]),
            day_to_timestamp(rng.randrange(100)),
        )
        for _ in range(300)
    ]
    fetches = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            day_to_timestamp(rng.randrange(-10, 230) / 2),
        )
        for _ in range(2_000)
    ]
    captures = [
        (capture_id, f"https://{host}{path}?q=/x", fetched_at)
        for capture_id, (host, path, fetched_at) in enumerate(fetches)
    ]
    classified_df = classify_captures(
        table(spark, captures, CAPTURES_SCHEMA), table(spark, entries, ENTRIES_SCHEMA)
    )
    expected = [
        (capture_id, *compute_expected_verdict(entries, *fetch))
        for capture_id, fetch in enumerate(fetches)
    ]
    assert (
        collect_sorted_rows(
            classified_df.select("capture_id", "list_name", "target", "verdict")
        )
        == expected
    )
    assert {verdict for *_, verdict in expected} == {"block", "allow", "unlisted"}
    assert not uses_python_udf(classified_df)


def test_handles_hot_target_with_clustered_timestamps(spark):
    timestamps_df = spark.range(150_000).selectExpr(
        "id", "timestamp_seconds(if(id = 0, -8000000000, id)) AS time"
    )
    entries_df = timestamps_df.selectExpr(
        "'l'", "'hot.test'", "if(id % 2 = 0, 'block', 'allow')", "time"
    )
    captures_df = timestamps_df.selectExpr(
        "id", "'http://hot.test/' AS url", "time AS fetched_at"
    )
    classified_df = classify_captures(
        captures_df, entries_df.toDF("list_name", "target", "action", "listed_at")
    )
    assert collect_sorted_rows(
        classified_df.selectExpr(
            "id % 2", "verdict", "valid_from = fetched_at"
        ).distinct()
    ) == [
        (0, "block", True),
        (1, "allow", True),
    ]


def test_builds_validity_intervals_from_change_log(spark):
    entries = [
        ("l", "HTTP://A.test./x/", "block", day_to_timestamp(1)),
        ("l", "a.test/x", "remove", day_to_timestamp(3)),
        ("l", "a.test/x", "allow", day_to_timestamp(5)),
        ("l", "a.test/x", "remove", day_to_timestamp(5)),
        ("l", "a.test/x", "unheard of", day_to_timestamp(6)),
        ("l", "a.test/x", None, day_to_timestamp(7)),
        ("l", "a.test/x", "block", None),
        ("l", None, "block", day_to_timestamp(1)),
    ]
    intervals = (
        build_validity_intervals(table(spark, entries, ENTRIES_SCHEMA))
        .toArrow()
        .sort_by("valid_from")
        .to_pylist()
    )
    assert [tuple(interval.values()) for interval in intervals] == [
        ("l", "a.test/x", "block", day_to_timestamp(1), day_to_timestamp(3)),
        ("l", "a.test/x", "allow", day_to_timestamp(5), None),
    ]


def test_dot_segment_resolution_matches_normpath(spark):
    rng = random.Random(3)
    paths = [
        "/" + "/".join(rng.choices(["a", "b", "...", ".", "..", ".."], k=length % 12))
        for length in range(600)
    ]
    entries_df = table(
        spark,
        [(path, f"a.test{path}", "block", day_to_timestamp(0)) for path in paths],
        ENTRIES_SCHEMA,
    )
    targets = dict(
        collect_sorted_rows(
            build_validity_intervals(entries_df).select("list_name", "target")
        )
    )
    assert targets == {
        path: f"a.test{posixpath.normpath(path)}".rstrip("/") for path in paths
    }


# The credentials in these URLs are fake.
VERDICT_CASES = {
    " HTTPS://user:p@ss@WWW.Bad.Test.:8080/a?b#c ": "block",
    "bad.test": "block",
    "//bad.test?x": "block",
    "http://bad.test\\@good.test/": "block",
    "http://" + "a." * 100_000 + "bad.test" + "/b" * 100_000: "block",
    "http://bad.test//open/page": "allow",
    "http://bad.test/Open": "block",
    "http://b%61d%2Etest/": "block",
    "http://bad.test/./%6fpen/100%": "allow",
    "http://bad.test/open%2Fpage": "block",
    "http://bad.test/%256Fpen": "block",
    "http://bad.test/open/%2e%2E/closed": "block",
    "http://bad.test/open//../page?up=/..": "allow",
    "http://bad.test" + "/b" * 50_000 + "/.." * 50_001 + "/open": "allow",
    "http://bad.test/caf%c3%a9": "allow",
    "http://bad.test@good.test/": "unlisted",
    "http://notbad.test/bad.test": "unlisted",
    "http://10.0.2.1/": "unlisted",
    "http://192.0.2.1:80/": "block",
    "http://[2001:DB8::1]:80/": "block",
    "mailto:someone@bad.test": "invalid",
    "http:///path": "invalid",
    "not a url": "invalid",
    "": "invalid",
    None: "invalid",
}


def test_classifies_edge_case_captures(spark):
    far_past = datetime(1700, 1, 1, tzinfo=UTC)
    far_future = datetime(9999, 1, 1, tzinfo=UTC)
    entries = [
        (None, target, "block", far_past)
        for target in ("bad.test", "192.0.2.1", "2.1", "[2001:db8::1]")
    ]
    entries += [("l", "bad.test/open", "allow", day_to_timestamp(0))] * 2 + [
        ("l", "later.test", "block", far_future)
    ]
    entries += [("l", "bad.test/caf%C3%A9", "allow", day_to_timestamp(0))]
    captures = [(1, url, day_to_timestamp(0)) for url in VERDICT_CASES] + [
        (None, "later.test", None)
    ] * 2
    captures_df = with_conflicting_columns(
        table(spark, captures, CAPTURES_SCHEMA),
        "host",
        "time",
        "verdict",
        "target",
        "action",
    )
    classified_df = classify_captures(
        captures_df,
        with_conflicting_columns(
            table(spark, entries, ENTRIES_SCHEMA), "start", "strength"
        ),
    )
    assert (
        dict(
            collect_sorted_rows(
                classified_df.filter("capture_id = 1").select("url", "verdict")
            )
        )
        == VERDICT_CASES
    )
    assert (
        collect_sorted_rows(
            classified_df.filter("capture_id IS NULL").select("verdict", "host")
        )
        == [("block", "extra")] * 2
    )


def test_empty_tables(spark):
    captures = [(1, "a.test", day_to_timestamp(0))]
    entries = [("l", "a.test", "block", day_to_timestamp(0))]
    assert (
        classify_captures(
            table(spark, captures, CAPTURES_SCHEMA), table(spark, [], ENTRIES_SCHEMA)
        )
        .first()
        .verdict
        == "unlisted"
    )
    assert (
        classify_captures(
            table(spark, [], CAPTURES_SCHEMA), table(spark, entries, ENTRIES_SCHEMA)
        ).count()
        == 0
    )
