"""Approximate monitoring queries for tables where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from cardlens.operators import sketches
from cardlens.sources.tables import PAYMENTS, SCORE_LOG


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six amount percentiles per category and label."""
    return sketches.amount_quantiles(PAYMENTS.read(spark, data_dir))


def approx_distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active and defrauded cards per month and category."""
    return sketches.estimate_monthly_distinct_cards(PAYMENTS.read(spark, data_dir))


def approx_busiest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cards that each account for at least 0.1% of all payments."""
    return sketches.find_heavy_hitter_cards(PAYMENTS.read(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's monthly ROC AUC to detect performance degradation."""
    return sketches.monthly_roc_auc(SCORE_LOG.read(spark, data_dir))
