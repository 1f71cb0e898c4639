"""Validate untrusted input and cast it to the payment schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegralType, LongType, StringType

from cardlens import schema
from cardlens.errors import SchemaMismatchError
from cardlens.functions import csv_fields
from cardlens.schema import PAYMENT_COLUMNS, PaymentColumn

HEADER_LINE = 1

VALID_RECORD_SCHEMA = schema.struct_of(
    file_name=StringType(), line_no=LongType(), **schema.PAYMENT_TYPES
)
INVALID_RECORD_SCHEMA = schema.struct_of(
    file_name=StringType(),
    line_no=LongType(),
    reason=StringType(),
    bad_column=StringType(),
    csv_text=StringType(),
)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    return lines.filter(F.col("line_no") != HEADER_LINE)


def validate(lines: DataFrame) -> DataFrame:
    """Validate each ``csv_text`` and add ``reason``, ``bad_column`` and the typed payment columns.

    ``reason`` is null for a valid record, ``shape`` for invalid UTF-8 or a wrong field count, and
    ``value`` if the field in ``bad_column`` is invalid. Only invalid records keep their raw text.
    Materialize the result before filtering it, or Spark repeats the parsing inside the filter.
    """
    line = F.col("csv_text")
    matches_formats = F.col("_spelt")
    raw_fields = F.col("_texts")
    column_names = schema.PAYMENTS.names
    is_well_formed = F.is_valid_utf8(line) & (
        matches_formats | csv_fields.has_field_count(line, len(column_names))
    )
    typed_columns = {
        column.name: csv_fields.cast_field(
            raw_fields[column.name], column, matches_formats
        )
        for column in PAYMENT_COLUMNS
    }
    invalid_columns = (
        F.when(raw_fields[name].isNotNull() & F.col(name).isNull(), name)
        for name in column_names
    )
    first_invalid_column = F.get(
        F.filter(F.array(*invalid_columns), lambda name: name.isNotNull()), 0
    )
    reason = F.when(raw_fields.isNull(), "shape").when(
        F.col("bad_column").isNotNull(), "value"
    )
    return (
        lines.withColumn(
            "_spelt", csv_fields.matches_column_formats(line, PAYMENT_COLUMNS)
        )
        .withColumn(
            "_texts",
            F.when(is_well_formed, csv_fields.parse_fields(line, PAYMENT_COLUMNS)),
        )
        .withColumns(typed_columns)
        .withColumn("bad_column", first_invalid_column)
        .withColumn("reason", reason)
        .withColumn("csv_text", F.when(is_invalid(), line))
        .select(*lines.columns, "reason", "bad_column", *column_names)
    )


def is_invalid() -> Column:
    """Check whether a record failed validation."""
    return F.col("reason").isNotNull()


def select_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records as typed payments, with file name and line number."""
    return validated_df.filter(~is_invalid()).select(*VALID_RECORD_SCHEMA.names)


def bad_records(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the rejected records with their raw text, file name, line number and reason."""
    return validated_df.filter(is_invalid()).select(
        *INVALID_RECORD_SCHEMA.names, *extra_cols
    )


def cast_to_payment_schema(raw_df: DataFrame) -> DataFrame:
    """Cast a table with the payment columns, such as one from a database, to the declared types.

    A malformed, overflowing or over-long value fails the job that reads it. So does a lossy cast,
    such as a fraction in an integer column or a numeric label other than 0 or 1.
    Only decimals are rounded to their scale, as in a CSV load.
    """
    source_types = {name.lower(): data_type for name, data_type in raw_df.dtypes}
    if missing := [name for name in schema.PAYMENTS.names if name not in source_types]:
        raise SchemaMismatchError(f"missing columns: {missing}")
    return raw_df.select(
        *(_cast_column(spec, source_types[spec.name]) for spec in PAYMENT_COLUMNS)
    )


def _cast_column(spec: PaymentColumn, source_type: str) -> Column:
    raw = F.col(spec.name)
    if source_type == "string" or spec.is_text:
        value = csv_fields.cast_field(raw.cast("string"), spec)
    else:
        value = raw.try_cast(spec.data_type)
        if isinstance(spec.data_type, IntegralType | BooleanType | DateType):
            value = F.when(value.try_cast(source_type) == raw, value)
    cast_error = F.raise_error(f"a value does not fit column {spec.name}")
    return F.coalesce(value, F.when(raw.isNotNull(), cast_error)).alias(spec.name)
