"""Nulls-last sort keys, so that non-null values come first when breaking ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascending(*col_names: str) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(name) for name in col_names]


def sort_key(*columns: Column) -> Column:
    """Build an ascending, nulls-last composite sort key for ``min_by`` and ``max_by``."""
    fields = [field for column in columns for field in (column.isNull(), column)]
    return F.struct(
        *(field.alias(f"part_{index}") for index, field in enumerate(fields))
    )
