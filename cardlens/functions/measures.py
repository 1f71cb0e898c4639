"""Counts, rates and monetary sums, exact to the reported precision.

Dividing and then rounding causes double rounding, in both floating-point and Spark decimal
division, so quotients are rounded once using integer arithmetic.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM_TYPE = "decimal(20,2)"


def rounded_quotient(dividend: Column, count: Column, scale: int) -> Column:
    """Return ``dividend / count`` rounded half away from zero, or null when ``count`` is 0."""
    numerator = F.abs(dividend) * (2 * 10**scale) + count
    magnitude = F.call_function("div", numerator, F.when(count > 0, count * 2))
    unscaled_value = F.when(dividend < 0, -magnitude).otherwise(magnitude)
    return unscaled_value.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))


def rounded_mean(values: Column, scale: int) -> Column:
    """Average the non-null decimal ``values``, rounding once to ``scale`` decimal places."""
    return rounded_quotient(F.sum(values), F.count(values), scale)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return the percentage to two decimal places, or null when ``denominator`` is 0."""
    return rounded_quotient(numerator * 100, denominator, 2).cast("decimal(5,2)")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 when it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def money_sum(amounts: Column) -> Column:
    """Sum the non-null ``amounts``, returning 0 if there are none."""
    return F.coalesce(F.sum(amounts), F.lit(0)).cast(MONEY_SUM_TYPE)


def total() -> Column:
    """Count all payments, including duplicate and unlabelled rows."""
    return F.count("*").alias("total")


def fraud_count() -> Column:
    """Count the payments labelled as fraud."""
    return F.count_if("is_fraud").alias("fraud_count")


def fraud_amount() -> Column:
    """Sum the amounts of the payments labelled as fraud."""
    return money_sum(F.when(F.col("is_fraud"), F.col("amt"))).alias("fraud_amount")


def fraud_rate_aggregates() -> list[Column]:
    """Return the ``total``, ``fraud_count`` and ``fraud_rate_pct`` aggregates over payments."""
    return _fraud_rate_columns(F.count("*"), F.count_if("is_fraud"))


def fraud_rate_rollup_aggregates() -> list[Column]:
    """Return the fraud rate aggregates over pre-aggregated ``total`` and ``fraud_count``."""
    return _fraud_rate_columns(F.sum("total"), F.sum("fraud_count"))


def _fraud_rate_columns(num_payments: Column, num_frauds: Column) -> list[Column]:
    return [
        num_payments.alias("total"),
        num_frauds.alias("fraud_count"),
        percentage(num_frauds, num_payments).alias("fraud_rate_pct"),
    ]


def lift(exposed_prefix: str, baseline_prefix: str) -> Column:
    """Return the ratio of two fraud rates from ``<prefix>_frauds`` and ``<prefix>_total``."""
    exposed_rate, baseline_rate = (
        F.try_divide(F.col(f"{prefix}_frauds"), F.col(f"{prefix}_total"))
        for prefix in (exposed_prefix, baseline_prefix)
    )
    return F.try_divide(exposed_rate, baseline_rate)
