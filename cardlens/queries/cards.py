"""Card rankings and per-card time series queries."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import cards, timelines
from cardlens.queries.common import (
    FRAUD_AMOUNT_SQL,
    FRAUDS_SQL,
    RATE_COLUMNS_SQL,
    miles_sql,
)
from cardlens.sources.tables import PAYMENTS


def card_activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards by transaction count, with their rank and fraud count."""
    return cards.rank_cards_by_activity(PAYMENTS.read(spark, data_dir))


CARD_ACTIVITY_RANK_SQL = f"""
SELECT *, rank() OVER (ORDER BY total_transactions DESC) AS rank_by_activity
FROM (
    SELECT cc_num, count(*) AS total_transactions, {FRAUDS_SQL} AS fraud_count
    FROM card_transactions GROUP BY 1
)
ORDER BY rank_by_activity, cc_num LIMIT 10
"""


def top_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten cards by transaction count."""
    return cards.get_most_active_cards(PAYMENTS.read(spark, data_dir)).drop(
        "fraud_count"
    )


TOP_CARDS_SQL = f"SELECT cc_num, total_transactions FROM ({CARD_ACTIVITY_RANK_SQL})"


def busiest_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card with the most transactions."""
    return cards.get_most_active_cards(PAYMENTS.read(spark, data_dir), count=1).drop(
        "fraud_count"
    )


BUSIEST_CARD_SQL = f"{TOP_CARDS_SQL} ORDER BY 2 DESC, 1 LIMIT 1"


def top_card_by_fraud_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card with the highest total fraud amount."""
    return cards.get_top_cards_by_fraud_amount(PAYMENTS.read(spark, data_dir))


TOP_CARD_BY_FRAUD_AMOUNT_SQL = f"""
SELECT cc_num, {FRAUD_AMOUNT_SQL} FROM card_transactions
WHERE is_fraud AND amt IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1
"""


def card_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per card for fraud investigators."""
    return cards.build_card_profiles(PAYMENTS.read(spark, data_dir))


CARD_PROFILES_SQL = f"""
WITH sums AS (
    SELECT cc_num, count(*) AS total_transactions, {FRAUDS_SQL} AS fraud_count,
           coalesce(sum(amt), 0)::DECIMAL(20, 2) AS total_amount, {FRAUD_AMOUNT_SQL},
           min(trans_date_trans_time) AS first_ts, max(trans_date_trans_time) AS last_ts,
           count(DISTINCT merchant) AS merchants
    FROM card_transactions WHERE cc_num IS NOT NULL GROUP BY 1
), habits AS (
    SELECT cc_num, category AS top_category
    FROM card_transactions WHERE category IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY cc_num ORDER BY count(*) DESC, category) = 1
)
SELECT *, rank() OVER (ORDER BY total_transactions DESC) AS rank_by_activity
FROM sums LEFT JOIN habits USING (cc_num)
"""


def card_amount_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most active card's first 20 payments, each with the previous amount."""
    payments = PAYMENTS.read(spark, data_dir)
    return timelines.get_earliest_payments(
        payments, cards.get_most_active_card_number(payments)
    )


CARD_AMOUNT_LAG_SQL = """
SELECT row_number() OVER history AS position, cc_num, trans_date_trans_time, amt,
       lag(amt) OVER history AS prev_amt
FROM card_transactions
WHERE cc_num = (
    SELECT cc_num FROM card_transactions WHERE cc_num IS NOT NULL
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
WINDOW history AS (ORDER BY trans_date_trans_time, idx, amt)
ORDER BY 1 LIMIT 20
"""


def spending_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest payments that exceed five times the card's previous amount."""
    return timelines.find_largest_spikes(PAYMENTS.read(spark, data_dir))


_PREVIOUS_AMOUNT_SQL = """
SELECT idx, cc_num, trans_date_trans_time, amt, is_fraud, lag(amt) OVER history AS prev_amt
FROM card_transactions
WINDOW history AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, idx, amt, is_fraud)
"""

SPENDING_SPIKES_SQL = f"""
SELECT * FROM ({_PREVIOUS_AMOUNT_SQL}) WHERE amt > 5 * prev_amt
ORDER BY amt DESC, idx, cc_num, trans_date_trans_time, is_fraud, prev_amt LIMIT 20
"""


def spike_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fraud rates of spending spikes and other payments."""
    return timelines.spike_fraud_rate(PAYMENTS.read(spark, data_dir))


SPIKE_FRAUD_RATE_SQL = f"""
SELECT coalesce(amt > 5 * prev_amt, false) AS is_spike, {RATE_COLUMNS_SQL}
FROM ({_PREVIOUS_AMOUNT_SQL}) GROUP BY 1
"""


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the card's rolling 24-hour payment count and total amount at each payment."""
    return timelines.compute_velocity(PAYMENTS.read(spark, data_dir))


CARD_VELOCITY_SQL = """
SELECT idx, cc_num, trans_date_trans_time, is_fraud, count(*) OVER last_day AS payments_24h,
       coalesce(sum(amt) OVER last_day, 0)::DECIMAL(20, 2) AS amount_24h
FROM card_transactions WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
WINDOW last_day AS (
    PARTITION BY cc_num ORDER BY epoch_us(trans_date_trans_time) RANGE 86399999999 PRECEDING
)
"""


def card_travel_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel (over 50 miles at over 500 mph) between a card's payments."""
    return timelines.detect_impossible_travel(PAYMENTS.read(spark, data_dir))


CARD_TRAVEL_JUMPS_SQL = f"""
WITH legs AS (
    SELECT *, lag(merch_lat) OVER route AS from_lat, lag(merch_long) OVER route AS from_long,
           epoch_us(trans_date_trans_time) - epoch_us(lag(trans_date_trans_time) OVER route) AS gap
    FROM card_transactions
    WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
      AND merch_lat IS NOT NULL AND merch_long IS NOT NULL
    WINDOW route AS (
        PARTITION BY cc_num ORDER BY trans_date_trans_time, idx, merch_lat, merch_long, is_fraud
    )
)
SELECT idx, cc_num, trans_date_trans_time, is_fraud,
       {miles_sql("from_lat", "from_long")} AS miles, gap // 1000000 AS gap_seconds
FROM legs WHERE miles > 50 AND miles > 500 * gap_seconds / 3600
"""


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's frauds into episodes with a time range, count and total amount."""
    return timelines.sessionize_frauds(PAYMENTS.read(spark, data_dir))


FRAUD_EPISODES_SQL = f"""
WITH frauds AS (
    SELECT cc_num, trans_date_trans_time AS paid_at, amt, is_fraud,
           lag(paid_at) OVER (PARTITION BY cc_num ORDER BY paid_at) AS previous_at
    FROM card_transactions WHERE is_fraud AND cc_num IS NOT NULL AND paid_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (paid_at > previous_at + INTERVAL 48 HOUR)
              OVER (PARTITION BY cc_num ORDER BY paid_at) AS episode
    FROM frauds
)
SELECT cc_num, min(paid_at) AS started_at, max(paid_at) AS ended_at, count(*) AS fraud_count,
       {FRAUD_AMOUNT_SQL}
FROM numbered GROUP BY cc_num, episode
"""
