"""Payment counts and fraud rates, overall and by dimension."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.functions.clock import hour_of_day
from cardlens.functions.holder import age_group
from cardlens.operators import rates
from cardlens.queries.common import (
    FRAUD_AMOUNT_SQL,
    FRAUDS_SQL,
    RATE_COLUMNS_SQL,
    RUN_DATE,
    percentage_sql,
)
from cardlens.sources.tables import PAYMENTS


def transaction_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all payments."""
    return rates.count_payments(PAYMENTS.read(spark, data_dir))


TRANSACTION_COUNT_SQL = "SELECT count(*) AS total FROM card_transactions"


def fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments labelled as fraud."""
    return rates.count_frauds(PAYMENTS.read(spark, data_dir))


FRAUD_COUNT_SQL = f"SELECT {FRAUDS_SQL} AS fraud_count FROM card_transactions"


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall payment count, fraud count, fraud rate and time range."""
    return rates.overview(PAYMENTS.read(spark, data_dir))


OVERVIEW_KPIS_SQL = f"""
SELECT {RATE_COLUMNS_SQL},
       min(trans_date_trans_time) AS first_ts, max(trans_date_trans_time) AS last_ts
FROM card_transactions
"""


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per merchant category, highest first."""
    return rates.riskiest_first(PAYMENTS.read(spark, data_dir), "category")


FRAUD_RATE_BY_CATEGORY_SQL = f"""
SELECT category, {RATE_COLUMNS_SQL} FROM card_transactions GROUP BY 1
"""


def top_categories_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchant categories by fraud rate."""
    return rates.get_top_categories(PAYMENTS.read(spark, data_dir))


TOP_CATEGORIES_BY_RATE_SQL = f"""
SELECT category, fraud_rate_pct FROM ({FRAUD_RATE_BY_CATEGORY_SQL}) ORDER BY 2 DESC, 1 LIMIT 5
"""


def fraud_rate_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per cardholder age group, highest first."""
    return rates.riskiest_first(PAYMENTS.read(spark, data_dir), age_group(RUN_DATE))


_AGE_GROUP_SQL = f"""
CASE WHEN dob > DATE '{RUN_DATE}' - INTERVAL 25 YEAR THEN 'Under 25'
     WHEN dob > DATE '{RUN_DATE}' - INTERVAL 40 YEAR THEN '25-39'
     WHEN dob > DATE '{RUN_DATE}' - INTERVAL 60 YEAR THEN '40-59'
     ELSE '60+' END
"""

FRAUD_RATE_BY_AGE_GROUP_SQL = f"""
SELECT {_AGE_GROUP_SQL} AS age_group, {RATE_COLUMNS_SQL} FROM card_transactions GROUP BY 1
"""


def fraud_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per gender, without normalizing the stored values."""
    return rates.fraud_rate(PAYMENTS.read(spark, data_dir), "gender")


FRAUD_RATE_BY_GENDER_SQL = (
    f"SELECT gender, {RATE_COLUMNS_SQL} FROM card_transactions GROUP BY 1"
)


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate per hour of day, highest first."""
    return rates.riskiest_first(PAYMENTS.read(spark, data_dir), hour_of_day())


FRAUD_RATE_BY_HOUR_SQL = f"""
SELECT hour(trans_date_trans_time) AS hour_of_day, {RATE_COLUMNS_SQL}
FROM card_transactions GROUP BY 1
"""


def transactions_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per hour of day."""
    return rates.hourly_counts(PAYMENTS.read(spark, data_dir)).drop("fraud_count")


TRANSACTIONS_BY_HOUR_SQL = f"SELECT hour_of_day, total FROM ({FRAUD_RATE_BY_HOUR_SQL})"


def fraud_count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and fraudulent payments per hour of day."""
    return rates.hourly_counts(PAYMENTS.read(spark, data_dir))


FRAUD_COUNT_BY_HOUR_SQL = (
    f"SELECT * EXCLUDE (fraud_rate_pct) FROM ({FRAUD_RATE_BY_HOUR_SQL})"
)


def eda_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the payment columns used by the EDA charts."""
    return rates.select_chart_columns(PAYMENTS.read(spark, data_dir))


EDA_PROJECTION_SQL = """
SELECT category, amt, is_fraud, hour(trans_date_trans_time) AS hour_of_day FROM card_transactions
"""


def eda_hourly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded fraud percentage of labelled payments per hour of day."""
    return rates.hourly_chart_data(eda_projection(spark, data_dir))


EDA_HOURLY_RATE_SQL = f"""
SELECT hour_of_day, 100 * avg(is_fraud::INT) AS fraud_pct
FROM ({EDA_PROJECTION_SQL}) WHERE hour_of_day IS NOT NULL GROUP BY 1
"""


def eda_category_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded fraud percentage of labelled payments per category."""
    return rates.category_chart_data(eda_projection(spark, data_dir))


EDA_CATEGORY_RATE_SQL = """
SELECT category, 100 * avg(is_fraud::INT) AS fraud_pct
FROM card_transactions WHERE category IS NOT NULL GROUP BY 1
"""


def rate_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile report fraud rates with chart rates, which exclude unlabelled payments."""
    return rates.reconcile_fraud_rates(PAYMENTS.read(spark, data_dir))


RATE_CROSS_CHECK_SQL = f"""
WITH keyed AS (
    SELECT 'hour' AS dimension, hour(trans_date_trans_time)::VARCHAR AS group_key, is_fraud
    FROM card_transactions
    UNION ALL SELECT 'category', category, is_fraud FROM card_transactions
), rates AS (
    SELECT dimension, group_key, count(*) AS total, count(*) - count(is_fraud) AS unlabelled,
           {percentage_sql(FRAUDS_SQL, "count(*)")} AS report_pct,
           {percentage_sql(FRAUDS_SQL, "count(is_fraud)")} AS chart_pct
    FROM keyed WHERE group_key IS NOT NULL GROUP BY 1, 2
)
SELECT *, coalesce(report_pct = chart_pct, false) AS agrees FROM rates
"""


def online_vs_in_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate lift of each online category over its in-person counterpart."""
    return rates.online_lift(PAYMENTS.read(spark, data_dir))


ONLINE_VS_IN_PERSON_SQL = f"""
WITH kinds AS (
    SELECT left(category, -4) AS family, right(category, 4) AS kind,
           count(*) AS total, {FRAUDS_SQL} AS frauds
    FROM card_transactions GROUP BY 1, 2
)
SELECT family, net.total AS online_total, net.frauds AS online_frauds,
       pos.total AS in_person_total, pos.frauds AS in_person_frauds,
       (net.frauds / net.total) / nullif(pos.frauds / pos.total, 0) AS lift
FROM kinds AS net JOIN kinds AS pos USING (family)
WHERE net.kind = '_net' AND pos.kind = '_pos'
"""


def night_fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of the night-time to the daytime fraud rate per category."""
    return rates.night_lift(PAYMENTS.read(spark, data_dir))


NIGHT_FRAUD_LIFT_SQL = """
SELECT *, (night_frauds / nullif(night_total, 0)) / (nullif(day_frauds, 0) / day_total) AS lift
FROM (
    SELECT category,
           count(*) FILTER (NOT by_day) AS night_total,
           count(*) FILTER (NOT by_day AND is_fraud) AS night_frauds,
           count(*) FILTER (by_day) AS day_total,
           count(*) FILTER (by_day AND is_fraud) AS day_frauds
    FROM (SELECT *, hour(trans_date_trans_time) BETWEEN 4 AND 21 AS by_day FROM card_transactions)
    WHERE by_day IS NOT NULL GROUP BY 1
)
"""


def daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and rolling seven-day fraud rates."""
    return rates.daily_trend(PAYMENTS.read(spark, data_dir))


DAILY_FRAUD_TREND_SQL = f"""
WITH days AS (
    SELECT trans_date_trans_time::DATE AS day, {RATE_COLUMNS_SQL}
    FROM card_transactions WHERE trans_date_trans_time IS NOT NULL GROUP BY 1
), weeks AS (
    SELECT *, (sum(total) OVER past_week)::BIGINT AS total_7d,
              (sum(fraud_count) OVER past_week)::BIGINT AS fraud_count_7d
    FROM days WINDOW past_week AS (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING)
)
SELECT *, {percentage_sql("fraud_count_7d", "total_7d")} AS fraud_rate_7d_pct FROM weeks
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of fraud rates and amounts by category, hour, gender and age group."""
    return rates.build_dashboard_cube(PAYMENTS.read(spark, data_dir), RUN_DATE)


DASHBOARD_CUBE_SQL = f"""
SELECT grouping(category, hour_of_day, gender, age_group)::BIGINT AS rolled_up,
       category, hour_of_day, gender, age_group, {RATE_COLUMNS_SQL}, {FRAUD_AMOUNT_SQL}
FROM (
    SELECT *, hour(trans_date_trans_time) AS hour_of_day, {_AGE_GROUP_SQL} AS age_group
    FROM card_transactions
)
GROUP BY CUBE (category, hour_of_day, gender, age_group) HAVING count(*) > 0
"""


def merchant_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by fraud amount in each category, including ties."""
    return rates.rank_merchants_by_fraud_amount(PAYMENTS.read(spark, data_dir))


MERCHANT_RISK_RANKING_SQL = f"""
SELECT *, rank() OVER (PARTITION BY category ORDER BY fraud_amount DESC) AS risk_rank
FROM (
    SELECT category, merchant, {RATE_COLUMNS_SQL}, {FRAUD_AMOUNT_SQL}
    FROM card_transactions WHERE merchant IS NOT NULL GROUP BY 1, 2
)
WHERE fraud_count > 0 QUALIFY risk_rank <= 10
"""
