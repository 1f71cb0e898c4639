"""Fraud metrics by cardholder location and by distance from home to merchant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions import geo, measures
from cardlens.operators.ordered import OrderedGroups

_MILES_TYPE = "decimal(10,2)"


def mean_degrees() -> Column:
    """Return an aggregate for the mean home-to-merchant distance in degrees."""
    mean = measures.rounded_mean(geo.degrees_from_home(), 4)
    return mean.cast("decimal(12,4)").alias("avg_location_diff")


def mean_miles() -> Column:
    """Return an aggregate for the mean home-to-merchant great-circle distance in miles."""
    return F.avg(geo.miles_from_home()).cast(_MILES_TYPE).alias("avg_distance_miles")


def mean_degrees_from_home(payments: DataFrame) -> DataFrame:
    """Compute :func:`mean_degrees` per fraud label."""
    return payments.groupBy("is_fraud").agg(mean_degrees())


def mean_miles_from_home(payments: DataFrame) -> DataFrame:
    """Compute :func:`mean_miles` per fraud label."""
    return payments.groupBy("is_fraud").agg(mean_miles())


def fraud_rate_by_distance_decile(payments: DataFrame) -> DataFrame:
    """Compute the fraud rate per exact decile of distance from home.

    Distances are rounded to 0.01 miles, and equal distances share a decile.
    """
    distance_counts = (
        payments.dropna(subset=["lat", "long", "merch_lat", "merch_long"])
        .groupBy(geo.miles_from_home().cast(_MILES_TYPE).alias("miles"))
        .agg(measures.total(), measures.fraud_count())
    )
    return (
        OrderedGroups.all_large(distance_counts, [], ["miles"])
        .with_running_sums("total")
        .groupBy(F.expr("1 + (10 * total_before) div total_total").alias("decile"))
        .agg(
            F.min("miles").alias("min_miles"),
            F.max("miles").alias("max_miles"),
            *measures.fraud_rate_rollup_aggregates(),
        )
    )


def fraud_by_region(payments: DataFrame) -> DataFrame:
    """Compute fraud rates and exact active and defrauded card counts, per city and per state.

    Payments are pre-aggregated to one row per card and region, so the distinct card count
    becomes a plain count that supports partial aggregation.
    """
    card_counts = payments.groupBy("state", "city", "cc_num").agg(
        measures.total(), measures.fraud_count()
    )
    city_level_df = card_counts.withColumn("level", F.lit("city"))
    state_level_df = (
        card_counts.groupBy("state", "cc_num")
        .agg(F.sum("total").alias("total"), F.sum("fraud_count").alias("fraud_count"))
        .withColumn("level", F.lit("state"))
    )
    return (
        city_level_df.unionByName(state_level_df, allowMissingColumns=True)
        .groupBy("level", "state", "city")
        .agg(
            *measures.fraud_rate_rollup_aggregates(),
            F.count("cc_num").alias("cards"),
            F.count(F.when(F.col("fraud_count") > 0, F.col("cc_num"))).alias(
                "fraud_cards"
            ),
        )
    )
