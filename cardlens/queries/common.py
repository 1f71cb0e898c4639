"""Shared query settings, output helpers and SQL fragments."""

from datetime import date

from pyspark.sql import SparkSession

from cardlens import schema
from cardlens.session import make_unique_path
from cardlens.sources.folders import VersionedOutput

# As-of date for ages in the built-in queries. The underlying jobs take it as an argument.
RUN_DATE = date(2024, 2, 1)


def create_output(spark: SparkSession, purpose: str) -> VersionedOutput:
    """Create an empty versioned output at a unique path in shared storage."""
    return VersionedOutput(spark, make_unique_path(spark, purpose))


def percentage_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half up to two decimals, avoiding floating point."""
    hundredths = (
        f"(20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)"
    )
    return f"(({hundredths})::BIGINT * 0.01)::DECIMAL(5, 2)"


def mean_sql(expr: str, scale: int, result_type: str) -> str:
    """Build SQL for a decimal mean rounded half away from zero, avoiding floating point."""
    scaled_sum = f"sum((({expr})::DECIMAL(28, 6) * 1000000)::HUGEINT)"
    denom = f"count({expr}) * {10 ** (6 - scale)}"
    units = f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {denom}) // nullif(2 * {denom}, 0))"
    return f"(({units})::BIGINT * {10**-scale:.{scale}f})::{result_type}"


def miles_sql(lat: str = "lat", long: str = "long") -> str:
    """Build SQL for the haversine distance in miles from a point to the merchant location."""
    haversine = f"""(
        pow(sin((radians(merch_lat) - radians({lat})) / 2), 2)
        + cos(radians({lat})) * cos(radians(merch_lat))
        * pow(sin((radians(merch_long) - radians({long})) / 2), 2))"""
    clamped = (
        f"CASE WHEN {haversine} IS NOT NULL THEN least(greatest({haversine}, 0), 1) END"
    )
    return f"(2 * 3959 * asin(sqrt({clamped})))"


def unpivot_sql(
    report_sql: str, key: str | None, measures: str, value_type: str
) -> str:
    """Build SQL to unpivot comma-separated ``measures`` into (group_key, measure, value) rows."""
    return " UNION ALL ".join(
        f"""SELECT ({key or "NULL"})::VARCHAR AS group_key, '{measure}' AS measure,
                   "{measure}"::{value_type} AS value FROM ({report_sql})"""
        for measure in measures.split(", ")
    )


PAYMENT_COLUMNS_SQL = ", ".join(f'"{name}"' for name in schema.PAYMENTS.names)
FRAUDS_SQL = "count(*) FILTER (is_fraud)"
FRAUD_AMOUNT_SQL = (
    "coalesce(sum(amt) FILTER (is_fraud), 0)::DECIMAL(20, 2) AS fraud_amount"
)
RATE_COLUMNS_SQL = f"""
count(*) AS total, {FRAUDS_SQL} AS fraud_count,
{percentage_sql(FRAUDS_SQL, "count(*)")} AS fraud_rate_pct
"""
