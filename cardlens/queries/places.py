"""Fraud metrics by cardholder region and distance from home."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import places
from cardlens.queries.common import RATE_COLUMNS_SQL, mean_sql, miles_sql
from cardlens.sources.tables import PAYMENTS


def location_diff_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean home-to-merchant Manhattan distance in degrees per fraud label."""
    return places.mean_degrees_from_home(PAYMENTS.read(spark, data_dir))


_DEGREES_SQL = "abs(merch_lat - lat) + abs(merch_long - long)"

LOCATION_DIFF_BY_LABEL_SQL = f"""
SELECT is_fraud, {mean_sql(_DEGREES_SQL, 4, "DECIMAL(12, 4)")} AS avg_location_diff
FROM card_transactions GROUP BY 1
"""


def distance_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean home-to-merchant distance in miles per fraud label."""
    return places.mean_miles_from_home(PAYMENTS.read(spark, data_dir))


DISTANCE_BY_LABEL_SQL = f"""
SELECT is_fraud, avg({miles_sql()})::DECIMAL(10, 2) AS avg_distance_miles
FROM card_transactions GROUP BY 1
"""


def fraud_rate_by_distance_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per decile of home-to-merchant distance."""
    return places.fraud_rate_by_distance_decile(PAYMENTS.read(spark, data_dir))


FRAUD_RATE_BY_DISTANCE_DECILE_SQL = f"""
SELECT decile, min(miles) AS min_miles, max(miles) AS max_miles, {RATE_COLUMNS_SQL}
FROM (
    SELECT *, 1 + 10 * (rank() OVER (ORDER BY miles) - 1) // count(*) OVER () AS decile
    FROM (SELECT {miles_sql()}::DECIMAL(10, 2) AS miles, is_fraud FROM card_transactions)
    WHERE miles IS NOT NULL
)
GROUP BY 1
"""


def fraud_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud rates and defrauded card counts per cardholder city, with state subtotals."""
    return places.fraud_by_region(PAYMENTS.read(spark, data_dir))


FRAUD_BY_REGION_SQL = f"""
SELECT CASE grouping(city) WHEN 0 THEN 'city' ELSE 'state' END AS level, state, city,
       {RATE_COLUMNS_SQL},
       count(DISTINCT cc_num) AS cards, count(DISTINCT cc_num) FILTER (is_fraud) AS fraud_cards
FROM card_transactions GROUP BY GROUPING SETS ((state, city), (state))
"""
