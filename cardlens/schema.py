"""Schema definitions for the payments table and related tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cardlens.errors import SchemaMismatchError

PAID_AT = "trans_date_trans_time"


class PaymentColumn(NamedTuple):
    """A payments table column. ``max_length`` is the string length limit in code points."""

    name: str
    data_type: DataType
    meaning: str
    max_length: int | None = None

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)


_TEXT = StringType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()
_DEGREES = DecimalType(9, 6)

# The payment columns, in CSV export order.
PAYMENT_COLUMNS = (
    PaymentColumn("idx", _LONG, "row number in the source, in order of arrival"),
    PaymentColumn(PAID_AT, _TIMESTAMP_NTZ, "wall-clock time of the payment"),
    PaymentColumn("cc_num", _LONG, "card number; a card stands for a customer"),
    PaymentColumn("merchant", _TEXT, "the shop that was paid", 100),
    PaymentColumn(
        "category", _TEXT, "kind of shop; _net is online and _pos in person", 50
    ),
    PaymentColumn("amt", DecimalType(10, 2), "dollars paid; negative for a refund"),
    PaymentColumn("first", _TEXT, "card holder's given name", 50),
    PaymentColumn("last", _TEXT, "card holder's family name", 50),
    PaymentColumn("gender", _TEXT, "card holder's gender, usually M or F", 1),
    PaymentColumn("street", _TEXT, "home street address", 100),
    PaymentColumn("city", _TEXT, "home city", 50),
    PaymentColumn("state", _TEXT, "home state", 5),
    PaymentColumn("zip", _TEXT, "home postal code", 10),
    PaymentColumn("lat", _DEGREES, "home latitude in degrees"),
    PaymentColumn("long", _DEGREES, "home longitude in degrees"),
    PaymentColumn("city_pop", IntegerType(), "inhabitants of the home city"),
    PaymentColumn("job", _TEXT, "card holder's occupation", 100),
    PaymentColumn("dob", DateType(), "card holder's birth date"),
    PaymentColumn("trans_num", _TEXT, "payment id, meant to be unique", 50),
    PaymentColumn("unix_time", _LONG, "time of the payment in seconds since 1970"),
    PaymentColumn("merch_lat", _DEGREES, "latitude of the place of payment"),
    PaymentColumn("merch_long", _DEGREES, "longitude of the place of payment"),
    PaymentColumn(
        "is_fraud", _BOOLEAN, "whether the payment was fraud; null while unknown"
    ),
)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PAYMENT_TYPES = {column.name: column.data_type for column in PAYMENT_COLUMNS}

PAYMENTS = struct_of(**PAYMENT_TYPES)
FEED = struct_of(delivery_id=_LONG, received_at=_TIMESTAMP_NTZ, **PAYMENT_TYPES)
CSV_LINES = struct_of(file_name=_TEXT, line_no=_LONG, csv_text=_TEXT)
SCORE_LOG = struct_of(
    model=_TEXT,
    split=_TEXT,
    trans_num=_TEXT,
    label=_BOOLEAN,
    prediction=_BOOLEAN,
    fraud_probability=DoubleType(),
    scored_at=_TIMESTAMP_NTZ,
)
QUESTIONS = struct_of(question_id=_LONG, asked_at=_TIMESTAMP_NTZ, question=_TEXT)
ATTEMPTS = struct_of(
    log_id=_LONG,
    question_id=_LONG,
    attempt=IntegerType(),
    logged_at=_TIMESTAMP_NTZ,
    response=_TEXT,
    error=_TEXT,
)
MODEL_CALLS = struct_of(call_id=_LONG, question_id=_LONG, outcome=_TEXT, response=_TEXT)
REQUESTS = struct_of(
    request_id=_LONG, question=_TEXT, first_response=_TEXT, repair_response=_TEXT
)
PROMPT_EXAMPLES = struct_of(example_id=_LONG, question=_TEXT, sql_text=_TEXT)


def validate_schema(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return ``df`` with columns in schema order; raise unless names and types match exactly."""
    expected = [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]
    if sorted(df.dtypes) != sorted(expected):
        missing = [" ".join(column) for column in expected if column not in df.dtypes]
        unexpected = [
            " ".join(column) for column in df.dtypes if column not in expected
        ]
        raise SchemaMismatchError(
            f"missing columns: {missing}; unexpected columns: {unexpected}"
        )
    return df.select(*expected_schema.names)
