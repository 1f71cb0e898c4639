"""Builders for small test DataFrames. All people, cards and places are fictional."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StructType

from cardlens import schema
from cardlens.session import create_small_df

RUN_DATE = date(2024, 2, 1)
NOON = datetime(2023, 5, 17, 12)

DEFAULT_PAYMENT = {
    "idx": 0,
    "trans_date_trans_time": NOON,
    "cc_num": 9900000000000001,
    "merchant": "Corner Shop",
    "category": "fuel",
    "amt": "10.00",
    "first": "Testa",
    "last": "Example",
    "gender": "F",
    "street": "1 Sample Way",
    "city": "Exampleton",
    "state": "QA",
    "zip": "01234",
    "lat": "40.000000",
    "long": "-75.000000",
    "city_pop": 1000,
    "job": "Tester",
    "dob": date(1980, 6, 15),
    "trans_num": "t",
    "unix_time": 1684324800,
    "merch_lat": "40.500000",
    "merch_long": "-75.500000",
    "is_fraud": False,
}


def to_schema_values(row: dict, table_schema: StructType) -> list:
    """Return a row's values in schema order; decimals may be given as strings or numbers."""
    assert set(row) <= set(table_schema.names), set(row) - set(table_schema.names)
    return [
        (
            Decimal(str(row[field.name]))
            if isinstance(field.dataType, DecimalType)
            and row.get(field.name) is not None
            else row.get(field.name)
        )
        for field in table_schema
    ]


def table(
    spark: SparkSession, table_schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    return create_small_df(
        spark, [to_schema_values(row, table_schema) for row in rows], table_schema
    )


def _build_payment(index: int, overrides: dict) -> dict:
    overrides = {
        schema.PAID_AT if name == "at" else name: value
        for name, value in overrides.items()
    }
    return {**DEFAULT_PAYMENT, "idx": index, "trans_num": f"t{index}", **overrides}


def payments(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build one numbered default payment per dict of overrides; ``at`` aliases the timestamp."""
    return table(
        spark,
        schema.PAYMENTS,
        (_build_payment(*entry) for entry in enumerate(row_overrides)),
    )


def feed(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build feed rows like :func:`payments`, with delivery ids starting at 0."""
    rows = (
        {"delivery_id": index, "received_at": NOON, **_build_payment(index, overrides)}
        for index, overrides in enumerate(row_overrides)
    )
    return table(spark, schema.FEED, rows)


def scores(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build one score per dict of overrides, defaulting to model ``m`` and the test split."""
    defaults = {"model": "m", "split": "test", "scored_at": NOON}
    return table(
        spark,
        schema.SCORE_LOG,
        ({**defaults, **overrides} for overrides in row_overrides),
    )


def csv_line(**overrides: str) -> str:
    """Return the default payment as a CSV record, with overrides inserted verbatim."""
    return ",".join(str(value) for value in {**DEFAULT_PAYMENT, **overrides}.values())


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*(columns or ["*"])).collect()]


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert rows match in any order: floats within a 1e-9 tolerance, other values exactly."""

    def sort_rows(rows: DataFrame | Iterable) -> list[Sequence]:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        float_indices = {
            i for row in rows for i, value in enumerate(row) if isinstance(value, float)
        }

        def sort_key(row: Sequence) -> list:
            column_order = sorted(range(len(row)), key=float_indices.__contains__)
            return [
                (row[i] is None, 0 if row[i] is None else row[i]) for i in column_order
            ]

        return sorted(rows, key=sort_key)

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            values_match(*pair) for pair in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)} rows"
