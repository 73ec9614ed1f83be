"""Generate archive tables with edge-case values. All data, including the corrupted text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwatch.schemas import DETECTION_COLUMNS, SOURCE_FIELDS

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_DETECTION_FIELDS = [(name, pa.string()) for name in DETECTION_COLUMNS]
SCHEMAS = {
    "raw_transactions": [
        ("seq_no", pa.int64()),
        ("load_no", pa.int32()),
        *[(f, pa.string()) for f in SOURCE_FIELDS],
    ],
    "chunk_files": [
        ("chunk_id", pa.string()),
        ("landed_at", _TIMESTAMP_TYPE),
        ("content", pa.string()),
    ],
    "audit_log": [
        *[
            (name, pa.string())
            for name in ("job_name", "status", "chunk_id", "file_path")
        ],
        ("row_count", pa.int32()),
        ("error_message", pa.string()),
        ("inserted_at", _TIMESTAMP_TYPE),
    ],
    "pending_detections": _DETECTION_FIELDS,
    "gold_detections": [
        ("file_name", pa.string()),
        *_DETECTION_FIELDS,
        ("rn", pa.int32()),
    ],
}

LOAD_NUMBERS = (-1, 3, 10)

_IDS = [
    None,
    "",
    "''",
    " ",
    "' '",
    "'X1'",
    "X1",
    "'X'1'",
    "'x1' ",
    "‘X1’",
    "'é'",
    "'é'",
    "'😀'",
    "'￮'",
]
_IDS += [
    'a,"b"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\rand\r\ncrlf\r",
    "\ttab",
    "#hash",
    "null",
    "n" * 3_000,
]
_GENDERS = [None, "", "''", "'M'", "M", "'F'", "F", "'f'", " 'M'", "'B'"]
_AMOUNTS = [
    None,
    "",
    "  ",
    "n/a",
    "12,40",
    "€1",
    "'1.5'",
    " 12.5 ",
    "1.25E+01",
    "+.5",
    "5.",
    "-3",
    "-0",
    "0",
    ".",
]
_AMOUNTS += [
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "1d",
    "1f",
    "0x1p3",
    "\t1",
    "1\n",
    "١٢",
    "1_0",
    "1 2",
    "1e",
]
_STEPS = [None, "", "n/a", "-1", "+3", " 3", "3\n", "1234567", "000007", "٣"]
_HEADER = (
    "step,customer,age,gender,zipcodeOri,merchant,zipMerchant,category,amount,fraud"
)
_RECORD = "1,'C1','2','F','7','M1','7','café',4.50,0"
_CHUNK_CONTENTS = [
    "",
    "\n  \r\n",
    _HEADER,
    f"{_HEADER},onlyNamed\n",
    f"{_HEADER}\n{_RECORD}\n{_RECORD}\n",
    f"{_HEADER}\n{_RECORD}\n{_RECORD}\n",
    f"{_HEADER}\n{_RECORD}\n{_RECORD}\n",
    f"{_HEADER}\r\n{_RECORD}\r\n\r\n   \r\n{_RECORD}",
    f"\n \n{_HEADER}\n{_HEADER}\n\t\n{_RECORD},\n{_RECORD},x,y\n1,'C2'\n,,,,,,,,,\n",
    f'{_HEADER}\n2,"a,b","say ""hi""",x"y,"",lone\rcr,"ab"cd, ,"1,5",?\n3,"cut, off',
    " Amount , MERCHANT,amount,,customer, ,gender\n 1e3 ,'M2',2,x,'C3',y,'M'\n1e999,,3\n",
    '"step","a,b",Channel,channel,chunk_id,odd.`name`\n+7,x,web,shop,y,z\n 8 ,,,till\n1234567890123456789\n',
    "fraud,step,amount\n-1,123456789012345678,.5\n1.0,007,NaN\n",
    "customer\n'C4'\n#1\n",
]


def _generate_payments(rng: random.Random) -> list[tuple]:
    """Return (merchant, customer, gender, amount) rows for a large merchant, rule threshold cases and random noise."""
    payments = []
    for customer_no in range(420):
        gender = "'F'" if customer_no % 5 < 2 else "'M'"
        price = (
            rng.choice([None, "0.10", "0.30"])
            if customer_no % 9 == 0
            else f"{rng.uniform(1, 60):.2f}"
        )
        payments += [("'CHAIN'", f"'C{customer_no}'", gender, price)] * (
            1 + customer_no * 3 // 5
        )
    for customer, count, amount in [
        ("'a'", 79, "1"),
        ("'b'", 80, "22.999999999"),
        ("'c'", 80, "23"),
        ("'d'", 90, ""),
    ]:
        payments += [("'EDGE'", customer, "'F'", amount)] * count
    for merchant, customer in [
        (None, None),
        (None, "'a'"),
        ("'EDGE'", None),
        ("", ""),
        ("''", "'a'"),
        ("'a'", "'b'"),
    ]:
        payments += [
            (merchant, customer, "'M'", rng.choice(["2.10", "7", None]))
            for _ in range(85)
        ]
    payments += [("two\nlines", 'a,"b"', "'F'", "3")] * 81
    noise_choices = (_IDS, _IDS, _GENDERS, _AMOUNTS)
    return payments + [
        tuple(rng.choice(values) for values in noise_choices) for _ in range(1_500)
    ]


def _generate_transactions(rng: random.Random) -> list[tuple]:
    rows = []
    for merchant, customer, gender, amount in _generate_payments(rng):
        load = rng.randrange(len(LOAD_NUMBERS))
        hour = rng.randint(
            0 if rng.random() < 0.1 else load * 240, (240, 481, 722)[load]
        )
        step = rng.choice(_STEPS) if rng.random() < 0.02 else str(hour)
        category = rng.choice(_IDS) if rng.random() < 0.1 else "'café'"
        age = rng.choice([None, "", "'3'"])
        fraud = rng.choice(["0"] * 20 + ["1", "?", None, " 1"])
        rows.append(
            (
                LOAD_NUMBERS[load],
                step,
                customer,
                age,
                gender,
                "'7'",
                merchant,
                None,
                category,
                amount,
                fraud,
            )
        )
    # This customer-merchant pair matches the small-payment rule after the first and third loads, but not the second.
    for load, count, amount in zip(LOAD_NUMBERS, (80, 1, 200), ("1", "4000", "1")):
        rows += [
            (load, "5", "'swing'", None, "'F'", None, "'EDGE'", None, None, amount, "0")
        ] * count
    return [
        (seq_no, *row)
        for seq_no, row in zip(rng.sample(range(-(2**24), 2**26), len(rows)), rows)
    ]


def _generate_chunk_files() -> list[tuple]:
    chunk_ids = [
        "a b",
        "a+b",
        "a%20b",
        "a/b",
        "*?[x]",
        "k=v",
        "É",
        "_x",
        "",
        "A",
        "a",
        "x:y",
        "..",
        "tail ",
    ]
    just_before_first_run = datetime(2025, 2, 12, tzinfo=UTC) - timedelta(
        microseconds=3
    )
    landing_times = [
        just_before_first_run + timedelta(microseconds=i * 5 % 7)
        for i in range(len(chunk_ids))
    ]
    return list(zip(chunk_ids, landing_times, _CHUNK_CONTENTS, strict=True))


def _generate_audit_events(rng: random.Random) -> list[tuple]:
    messages = [
        None,
        "",
        "  Disk  12 FULL\n at line 3",
        "disk 7 full\r\ntrace",
        "\nblank first",
        "İÉ 1.5 ٣",
        "a\tb ",
    ]
    chunk_ids = [None, "", "", "", "", "", "lost", "a b", "A", "É", "_x"]
    midnight = datetime(2025, 1, 2, tzinfo=UTC)
    events = [
        (
            rng.choice(["busy", "busy", "busy", "Busy", "", "quiet"]),
            rng.choice(
                [
                    "STARTED",
                    "STARTED",
                    "SUCCESS",
                    "FAILURE",
                    "FAILURE",
                    "success",
                    "RETRY",
                ]
            ),
            rng.choice(chunk_ids),
            rng.choice([None, "", "/landing/x"]),
            rng.choice([None, 0, 2, 2**31 - 1]),
            rng.choice(messages),
            midnight
            + timedelta(
                seconds=15 * rng.randint(-120, 120),
                microseconds=rng.choice([0, 0, 0, 1]),
            ),
        )
        for _ in range(500)
    ]
    before_epoch = datetime(1969, 12, 31, 23, 59, 20, tzinfo=UTC)
    for seconds, status in [
        (0, "STARTED"),
        (25, "STARTED"),
        (39, "FAILURE"),
        (40, "FAILURE"),
        (200, "SUCCESS"),
    ]:
        chunk_id = "never" if status == "FAILURE" else None
        events.append(
            (
                "old",
                status,
                chunk_id,
                None,
                None,
                None,
                before_epoch + timedelta(seconds=seconds),
            )
        )
    return events + events[:60]


def _generate_detections(rng: random.Random, day: int, count: int) -> list[tuple]:
    patterns = [("PatId1", "UPGRADE"), ("PatId2", "CHILD"), ("PatId2", "UPGRADE")]
    patterns += [("PatId3", "DEI-NEEDED"), ("P9", "?")]
    customers = [None, "", "a", "b", "c", "d", "swing", "C400", "'X1'", "😀", "￮"]
    merchants = [None, "", "EDGE", "EDGE", "CHAIN", "X1", "gone"]
    timestamps = [
        (f"2024-12-{day:02} 10:00:0{second}", f"2024-12-{day:02}_10:00:00")
        for second in range(3)
    ]
    return [
        (
            *rng.choice(patterns),
            rng.choice(customers),
            rng.choice(merchants),
            *rng.choice(timestamps),
        )
        for _ in range(count)
    ]


def _generate_gold_rows(rng: random.Random) -> list[tuple]:
    detections = [
        row
        for day, count in [(1, 49), (2, 1), (3, 230)]
        for row in _generate_detections(rng, day, count)
    ]
    file_names = ["", "a b", "a+b", "a/b:c", "50%25", "_x", "é.parquet"]
    gold_rows = [
        (file_names[i // 45], *row, i if i % 100 == 7 else None)
        for i, row in enumerate(detections)
    ]
    timestamps = ("2024-12-04 10:00:00", "2024-12-04_10:00:00")
    return gold_rows + [
        ("sound", "PatId2", "CHILD", f"C{370 + i}", "CHAIN", *timestamps, None)
        for i in range(50)
    ]


def _write(folder: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, fields in SCHEMAS.items():
        schema = pa.schema(fields)
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    pending = (
        _generate_detections(rng, 3, 40)
        + _generate_detections(rng, 20, 60)
        + _generate_detections(rng, 21, 1) * 133
    )
    rows_by_table = {
        "raw_transactions": _generate_transactions(rng),
        "chunk_files": _generate_chunk_files(),
        "audit_log": _generate_audit_events(rng),
        "pending_detections": pending,
        "gold_detections": _generate_gold_rows(rng),
    }
    return _write(folder, rows_by_table)


def write_empty_tables(folder: Path) -> str:
    return _write(folder, {})
