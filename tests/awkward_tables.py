"""Synthetic tables that sample each column from a few edge cases to produce many ties and nulls.

The CSV records and model responses are deliberately malformed or destructive.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cardlens.sources import tables
from tests.builders import DEFAULT_PAYMENT, csv_line, to_schema_values

# In New York, DST makes the first timestamp nonexistent and the second ambiguous.
_DST_GAP_TIME = datetime(2023, 3, 12, 2, 30)
_DST_OVERLAP_TIME = datetime(2023, 11, 5, 1, 30)

_TIMES = [
    start + timedelta(hours=hours, microseconds=microseconds)
    for start in (_DST_GAP_TIME, _DST_OVERLAP_TIME, datetime(1969, 12, 30, 22))
    for hours in (-24, -1, 0, 1.5, 24, 72, 121, 170)
    for microseconds in (0, 1)
]
_IDS = ["hot"] * 20 + ["", "HOT", "hot "] + [f"id{number}" for number in range(40)]

_PAYMENT_VALUES = {
    "idx": range(-3, 60),
    "trans_date_trans_time": _TIMES,
    "cc_num": [9999999999999999] * 7 + [9999999999999998, *range(-1, 13)],
    "merchant": [
        "",
        " ",
        'Say "hi", Co',
        "l\nf",
        "cr\r\nlf",
        "#1",
        "a\\",
        "😀",
        *"ABCDEFGH",
    ],
    "category": [
        "a_net",
        "a_pos",
        "b_net",
        "_net",
        "_pos",
        "A_NET",
        "",
        " a",
        "ｚ",
        "😀",
    ],
    "amt": [
        "-50.01",
        "-0.01",
        0,
        "0.01",
        10,
        10,
        50,
        50,
        "50.01",
        60,
        "1999.99",
        2000,
        99999999,
    ],
    "gender": ["M", "F", "M", "F", "f", ""],
    "city": ["Alpha", "Beta", ""],
    "state": ["QA", "QB"],
    "lat": ["40.000001", -89, 90],
    "long": [-75, "179.999999"],
    "city_pop": [0, 5, 2**31 - 1],
    "dob": [
        date(year, 2, day) for year in (1964, 1984, 1999, 2024, 2030) for day in (1, 2)
    ],
    "trans_num": _IDS,
    "merch_lat": ["40.000001", 41, 0],
    "merch_long": [-75, -180, 0],
    "is_fraud": [True, False, False],
}

_VALID_CSV_LINES = [
    csv_line(),
    csv_line(amt=" 1.005 ", is_fraud="YES", job='"x, ""y"""', zip='""', city=""),
    csv_line(amt='"-.005"', is_fraud=" t", gender="😀", first="  padded  ", idx="+007"),
    csv_line(
        trans_date_trans_time="2023-03-12 02:30:00",
        lat="999.9999994",
        dob=" 2000-02-29 ",
    ),
    "," * 22,
]
_MALFORMED_CSV_LINES = [
    "",
    "#",
    csv_line() + ",",
    csv_line(job='"open'),
    csv_line(job='mid"quote'),
    csv_line(amt="99999999.995", is_fraud="maybe"),
    csv_line(amt="1e3"),
    csv_line(idx='""'),
    csv_line(city_pop="2147483648"),
    csv_line(gender="MF"),
    csv_line(dob="2023-02-29"),
    csv_line(trans_date_trans_time="2023-01-01 24:00:00"),
]

_REPLIES = [
    "SELECT 1",
    "\u3000```sql\nselect 2;\n```\x1c",
    "```\r\nSELECT 3\r\n```",
    "```SQL\nSELECT 4\n```",
    "\ufeffSELECT 5",
    "SELECT last_update, Last_Update, walter FROM t",
    "SELECT dropped FROM t; delete from t",
    "SELECTRUNCATE",
    "select 'ınsert'",
    "WITH t AS (SELECT 1) SELECT * FROM t",
    "",
]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)

    def sample_nullable_fields(**choices_by_column) -> dict:
        return {
            name: None if rng.random() < 0.07 else rng.choice(choices)
            for name, choices in choices_by_column.items()
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rows[:20] + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def generate_payment() -> dict:
        return {**DEFAULT_PAYMENT, **sample_nullable_fields(**_PAYMENT_VALUES)}

    def generate_score() -> dict:
        probabilities = [
            0.0,
            0.1,
            0.3,
            0.5,
            0.5,
            0.7,
            1.0,
            1.5,
            -0.1,
            float("nan"),
            rng.random(),
        ]
        return {
            "model": rng.choice(["a", "a", "A", "b"]),
            "split": rng.choice(["train", "test", "test", "TEST"]),
            **sample_nullable_fields(
                label=[True, False], prediction=[True, False], scored_at=_TIMES
            ),
            **sample_nullable_fields(
                trans_num=[*_IDS, "unknown"], fraud_probability=probabilities
            ),
        }

    def generate_attempt(log_id: int) -> dict:
        return {
            "log_id": log_id,
            "question_id": rng.randrange(5, 90),
            "attempt": rng.choice([1, 1, 2, 2, 3]),
            "logged_at": _DST_GAP_TIME,
            **sample_nullable_fields(
                response=_REPLIES[:2] * 6 + _REPLIES, error=[None, "", "no such column"]
            ),
        }

    exports = {
        "good.csv": ["any header", *_VALID_CSV_LINES, *_VALID_CSV_LINES],
        "_odd [name]+é/100%.csv": [csv_line(), *_VALID_CSV_LINES],
        "": ["", csv_line()],
        "bad.csv": ["header", *_VALID_CSV_LINES, *_MALFORMED_CSV_LINES],
        "only a header.csv": ["header"],
    }
    single_split_scores = [
        {
            "model": "untested",
            "split": "train",
            "label": True,
            "fraud_probability": 0.2,
        },
        {
            "model": "unlabelled",
            "split": "test",
            "prediction": True,
            "fraud_probability": 0.2,
        },
    ]
    rows_by_table = {
        tables.PAYMENTS: add_duplicates([generate_payment() for _ in range(400)]),
        tables.FEED: [
            {
                "delivery_id": delivery_id,
                "received_at": _DST_GAP_TIME,
                **generate_payment(),
            }
            for delivery_id in rng.sample(range(1000), 70)
        ],
        tables.SCORE_LOG: add_duplicates([generate_score() for _ in range(400)])
        + single_split_scores,
        tables.CSV_LINES: [
            {"file_name": name, "line_no": line_no, "csv_text": text}
            for name, lines in exports.items()
            for line_no, text in enumerate(lines, start=1)
        ],
        tables.QUESTIONS: [
            {
                "question_id": i,
                **sample_nullable_fields(
                    asked_at=_TIMES, question=["", "50% of {it}, $1?"]
                ),
            }
            for i in range(80)
        ],
        tables.ATTEMPTS: add_duplicates(
            [generate_attempt(log_id) for log_id in range(300)]
        ),
    }
    for table, rows in rows_by_table.items():
        write_table(data_dir, table, rows)


def write_table(
    data_dir: Path, table: tables.InputTable, rows: list[dict], files: int = 3
) -> None:
    """Write rows as a Parquet table under ``data_dir``, split across ``files`` part files."""
    records = [
        dict(zip(table.declared.names, to_schema_values(row, table.declared)))
        for row in rows
    ]
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True)
    for file_index in range(files):
        part = pa.Table.from_pylist(
            records[file_index::files], to_arrow_schema(table.declared)
        )
        pq.write_table(part, table_dir / f"part-{file_index}.parquet")
