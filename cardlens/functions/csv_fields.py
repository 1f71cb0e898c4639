"""Strict parsing and validation of CSV lines and field values.

Spark's CSV reader is permissive: it skips empty lines, repairs malformed quoting and accepts
numbers such as ``1e3``. A bulk load must reject all of those, so lines are validated against
RFC 4180 and values against their type's format before Spark parses and casts them.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from cardlens.schema import PaymentColumn

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Required format for each data type, excluding surrounding spaces.
_TYPE_PATTERNS = {
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)",
    DateType: _DATE_PATTERN,
    TimestampNTZType: _DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    BooleanType: r"(?i:1|0|t|f|true|false|y|n|yes|no)",
}


def lossless_reader_options() -> dict[str, str]:
    """Return CSV reader options that preserve text and distinguish nulls from empty strings."""
    return {
        "escape": '"',
        # If unset, the parser defaults this to the NUL character and strips it from values.
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        # Matching values become null even when quoted, so use a sentinel that never occurs.
        "nullValue": uuid.uuid4().hex,
    }


def has_field_count(line: Column, num_fields: int) -> Column:
    """Check whether the line has exactly ``num_fields`` correctly quoted fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z")


def matches_column_formats(line: Column, columns: Sequence[PaymentColumn]) -> Column:
    """Check whether the line has one field per column, each in its type's required format.

    This is a fast path: most lines pass this single match and can skip the per-field matches.
    """

    def field_pattern(column: PaymentColumn) -> str:
        return (
            _FIELD_PATTERN
            if column.is_text
            else f'(?:{_type_pattern(column)}|"{_type_pattern(column)}"|)'
        )

    return line.rlike(rf"\A{','.join(map(field_pattern, columns))}\z")


def parse_fields(line: Column, columns: Sequence[PaymentColumn]) -> Column:
    """Parse a well-formed line into a struct of strings; unquoted empty fields become null."""
    fields_ddl = ", ".join(f"`{column.name}` string" for column in columns)
    # Prepend a dummy field so the parser cannot treat the first character as a comment marker.
    return F.from_csv(
        F.concat(F.lit(","), line),
        f"_lead string, {fields_ddl}",
        lossless_reader_options(),
    )


def cast_field(
    raw_value: Column, column: PaymentColumn, prevalidated: Column | bool = False
) -> Column:
    """Cast ``raw_value`` to the column's type, returning null if it is null or invalid.

    Strings are unchanged, and decimals are rounded half away from zero to their scale. The format
    check is skipped where ``prevalidated`` is true.
    """
    if column.is_text:
        return F.when(F.length(raw_value) <= column.max_length, raw_value)
    is_castable = F.lit(prevalidated) | raw_value.rlike(rf"\A{_type_pattern(column)}\z")
    return F.when(is_castable, raw_value.try_cast(column.data_type))


def _type_pattern(column: PaymentColumn) -> str:
    return f" *+{_TYPE_PATTERNS[type(column.data_type)]} *+"
