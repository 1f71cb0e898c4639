"""Amount statistics for fraudulent and legitimate payments."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import amounts
from cardlens.queries.common import RATE_COLUMNS_SQL, mean_sql
from cardlens.sources.tables import PAYMENTS


def amount_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, minimum and maximum amount per label."""
    return amounts.amount_stats(PAYMENTS.read(spark, data_dir))


AMOUNT_STATS_BY_LABEL_SQL = f"""
SELECT is_fraud, {mean_sql("amt", 2, "DECIMAL(10, 2)")} AS avg_amount,
       min(amt) AS min_amount, max(amt) AS max_amount
FROM card_transactions GROUP BY 1
"""


def avg_amount_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean amount per label."""
    return amount_stats_by_label(spark, data_dir).select("is_fraud", "avg_amount")


AVG_AMOUNT_BY_LABEL_SQL = (
    f"SELECT is_fraud, avg_amount FROM ({AMOUNT_STATS_BY_LABEL_SQL})"
)


def fraud_rate_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per $50 amount band."""
    return amounts.fraud_rate_by_band(PAYMENTS.read(spark, data_dir))


FRAUD_RATE_BY_AMOUNT_BAND_SQL = f"""
SELECT (CASE WHEN amt >= 2000 THEN 2000 ELSE floor(amt / 50) * 50 END)::BIGINT AS band_start,
       {RATE_COLUMNS_SQL}
FROM card_transactions GROUP BY 1
"""


def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics per label for amounts below 2000."""
    return amounts.BoxPlot(PAYMENTS.read(spark, data_dir)).stats()


# Quartiles and IQR fences of integer cents are multiples of 1/8, which doubles represent exactly.
_FENCED_SQL = """
SELECT *, cents BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
FROM (
    SELECT *, quantile_cont(cents, 0.25) OVER same_label AS q1,
              quantile_cont(cents, 0.5) OVER same_label AS q2,
              quantile_cont(cents, 0.75) OVER same_label AS q3
    FROM (SELECT *, (amt * 100)::BIGINT::DOUBLE AS cents FROM card_transactions)
    WHERE is_fraud IS NOT NULL AND amt < 2000
    WINDOW same_label AS (PARTITION BY is_fraud)
)
"""

AMOUNT_BOX_STATS_SQL = f"""
SELECT is_fraud, count(*) AS n, min(q1) / 100 AS q1, min(q2) / 100 AS median, min(q3) / 100 AS q3,
       least(min(cents) FILTER (inside), min(q1)) / 100 AS whisker_low,
       greatest(max(cents) FILTER (inside), min(q3)) / 100 AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM ({_FENCED_SQL}) GROUP BY 1
"""


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box plot outliers: payments below 2000 that fall outside the IQR fences."""
    return amounts.BoxPlot(PAYMENTS.read(spark, data_dir)).outliers()


AMOUNT_OUTLIERS_SQL = (
    f"SELECT trans_num, is_fraud, amt FROM ({_FENCED_SQL}) WHERE NOT inside"
)
