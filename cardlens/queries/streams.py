"""Streaming queries. Each replays a full table in three batches, restarting the job in between."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.queries.common import (
    FRAUD_AMOUNT_SQL,
    PAYMENT_COLUMNS_SQL,
    RATE_COLUMNS_SQL,
)
from cardlens.queries.loading import VALIDATED_RECORDS_SQL
from cardlens.queries.models import saved_forest
from cardlens.queries.rates import FRAUD_RATE_BY_CATEGORY_SQL
from cardlens.session import make_unique_path
from cardlens.sources.folders import scratch_folder
from cardlens.sources.tables import CSV_LINES, FEED, PAYMENTS
from cardlens.streaming.ingest import CsvIngest
from cardlens.streaming.job import StreamJob
from cardlens.streaming.rates import CategoryRates, HourlyWindows
from cardlens.streaming.replay import replay
from cardlens.streaming.scoring import FraudScoring
from cardlens.streaming.spikes import SpikeAlerts


def _run_stream_job(
    df: DataFrame, order_col: str, job_class: type[StreamJob], *job_args
) -> DataFrame:
    """Replay ``df`` through a new job using a temporary input folder, and return the result."""
    spark = df.sparkSession
    with scratch_folder(spark, "inbox") as inbox:
        job = job_class(spark, inbox.path, make_unique_path(spark, "stream"), *job_args)
        return replay(df, order_col, job)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV lines through validation and return the valid, typed records."""
    return _run_stream_job(CSV_LINES.read(spark, data_dir), "line_no", CsvIngest)


STREAM_CSV_INGEST_SQL = f"""
SELECT file_name, line_no, {PAYMENT_COLUMNS_SQL} FROM ({VALIDATED_RECORDS_SQL}) WHERE reason IS NULL
"""


def stream_fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return the final fraud rate per category."""
    return _run_stream_job(PAYMENTS.read(spark, data_dir), "idx", CategoryRates)


STREAM_FRAUD_RATE_BY_CATEGORY_SQL = FRAUD_RATE_BY_CATEGORY_SQL


def stream_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return the final aggregates per hourly window."""
    return _run_stream_job(PAYMENTS.read(spark, data_dir), "idx", HourlyWindows)


STREAM_HOURLY_WINDOWS_SQL = f"""
SELECT date_trunc('hour', trans_date_trans_time) AS window_start, {RATE_COLUMNS_SQL},
       {FRAUD_AMOUNT_SQL}
FROM card_transactions WHERE trans_date_trans_time IS NOT NULL GROUP BY 1
"""


def stream_spending_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return the spending spike alerts."""
    return _run_stream_job(FEED.read(spark, data_dir), "delivery_id", SpikeAlerts)


STREAM_SPENDING_SPIKES_SQL = """
WITH accepted AS (
    FROM card_feed WHERE cc_num IS NOT NULL
    QUALIFY trans_date_trans_time
            = max(trans_date_trans_time) OVER (PARTITION BY cc_num ORDER BY delivery_id)
)
SELECT delivery_id, cc_num, trans_num, trans_date_trans_time, amt,
       lag(amt) OVER (PARTITION BY cc_num ORDER BY delivery_id) AS prev_amt
FROM accepted QUALIFY amt > 5 * prev_amt
"""


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and score each payment once with the saved random forest."""
    scorer = saved_forest(spark, data_dir)
    return _run_stream_job(
        FEED.read(spark, data_dir), "delivery_id", FraudScoring, scorer
    )
