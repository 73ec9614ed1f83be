"""PII detection tests. All addresses and numbers are synthetic or are published examples of their formats."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import collect_sorted_rows, table
from tests.llm.brute_force import (
    get_executed_plan,
    uses_python_udf,
    with_conflicting_columns,
)
from tillwatch.llm.pii import detect_pii
from tillwatch.llm.queries import personal_data

DOCS_SCHEMA = "doc_id long, text string"


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in "0123456789"]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: 13 <= len(extract_digits(candidate)) <= 19
        and passes_luhn(candidate),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
    ),
}


def assert_matches_reference_rules(spark, data_dir: str) -> None:
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        text = doc["text"] or ""
        spans = [
            [
                f"{pii_type}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        ]
        digest = hashlib.sha256(",".join(sum(spans, [])).encode()).hexdigest()
        expected.append((doc["doc_id"], *map(len, spans), digest))
    assert collect_sorted_rows(
        personal_data(spark, data_dir).drop("spans", "masked_text")
    ) == sorted(expected)
    assert all(any(row[column] for row in expected) for column in range(1, 5))


def test_query_matches_reference_regexes(spark, sample_dir):
    assert_matches_reference_rules(spark, sample_dir)
    assert not uses_python_udf(personal_data(spark, sample_dir))
    assert "Exchange" not in get_executed_plan(personal_data(spark, sample_dir))


def test_fuzzed_texts_match_reference_regexes(spark, tmp_path):
    fragments = [
        *"@.-+_ ()\n0129a😀é٣",
        "a@b.c",
        "1.2.3.4",
        "255",
        "256",
        "000000000001",
    ]
    fragments += ["4111111111111111", "+1 555 010"]
    rng = random.Random(4)
    texts = [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1.1"]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(4_000)
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    assert_matches_reference_rules(spark, str(tmp_path))


MASKING_CASES = {
    "😀 write to ann@example.org.": "😀 write to <email>.",
    "﻿at 192.0.2.1﻿, not 192.0.2.256": "﻿at <ip>﻿, not 192.0.2.256",
    "4111 1111 1111 1111 but 4111 1111 1111 1112": "<card> but 4111 1111 1111 1112",
    "pay 4111111111111111 12 27": "pay <adjoining_card> 12 27",
    "order 4111111111111111 12": "order 4111111111111111 12",
    "to DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432": "to <iban> or <iban>",
    "to GB83WEST12345698765432": "to GB83WEST12345698765432",
    "Call (202) 555-0143": "Call <national_phone>",
    "recalled 202-555-0143": "recalled 202-555-0143",
    "call +1 (202) 555-0143": "call <phone>",
    "078-05-1120 is the SSN": "<ssn> is the SSN",
    "SSN 000-05-1120 or part 078-05-1120": "SSN 000-05-1120 or part 078-05-1120",
    "from 2001:db8::8a2e:370:7334 at 12:30:45": "from <ipv6> at 12:30:45",
    "x+123456789@192.0.2.1 then +123456789": "<email> then <phone>",
}


def test_masking_depends_on_checksums_and_context(spark):
    result = detect_pii(table(spark, list(enumerate(MASKING_CASES)), DOCS_SCHEMA))
    assert (
        dict(collect_sorted_rows(result.select("text", "masked_text"))) == MASKING_CASES
    )


def test_context_adjusts_score_without_dropping_conclusive_spans(spark):
    docs = list(enumerate(["version 1.2.3.4", "see 1.2.3.4", "client 1.2.3.4"]))
    scores_df = detect_pii(table(spark, docs, DOCS_SCHEMA)).selectExpr(
        "doc_id", "spans[0].score"
    )
    assert [score for _, score in collect_sorted_rows(scores_df)] == pytest.approx(
        [0.25, 0.6, 0.95]
    )


def test_long_and_adversarial_texts(spark):
    texts = ["a" * 10**6, "1" * 10**6, "1 " * 10**6, "+1" + " " * 10**6, "a:" * 10**6]
    texts += ["a@b" + ".c" * 10**6, "é a@b.c 12 " * 50_000]
    result = detect_pii(
        table(spark, list(enumerate(texts)), DOCS_SCHEMA).repartition(len(texts))
    )
    rows = collect_sorted_rows(
        result.selectExpr("doc_id", "size(spans)", "masked_text")
    )
    assert [count for _, count, _ in rows] == [0, 0, 0, 0, 0, 1, 50_000]
    assert [text for *_, text in rows] == [
        *texts[:5],
        "<email>",
        "é <email> 12 " * 50_000,
    ]


def test_edge_case_documents(spark):
    docs = [(None, "a@b.c"), (1, None), (2, ""), (3, "a@b.c"), (3, "a@b.c")]
    result = detect_pii(
        with_conflicting_columns(
            table(spark, docs, DOCS_SCHEMA), "spans", "masked_text", "start", "x"
        )
    )
    assert collect_sorted_rows(
        result.selectExpr("doc_id", "size(spans)", "masked_text", "start")
    ) == [
        (None, 1, "<email>", "extra"),
        (1, 0, None, "extra"),
        (2, 0, "", "extra"),
        (3, 1, "<email>", "extra"),
        (3, 1, "<email>", "extra"),
    ]
    assert detect_pii(table(spark, [], DOCS_SCHEMA)).count() == 0
