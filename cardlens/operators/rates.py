"""Fraud counts and rates by category, time and other payment dimensions.

Every operator aggregates before it shuffles, so a skewed category or hour adds no cost.
"""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import clock, measures
from cardlens.functions.holder import age_group
from cardlens.schema import PAID_AT
from cardlens.session import pin

ONLINE_SUFFIX = "_net"
IN_PERSON_SUFFIX = "_pos"


def count_payments(payments: DataFrame) -> DataFrame:
    """Return one row with the number of payments."""
    return payments.agg(measures.total())


def count_frauds(payments: DataFrame) -> DataFrame:
    """Return one row with the number of payments labelled as fraud."""
    return payments.filter("is_fraud").agg(F.count("*").alias("fraud_count"))


def overview(payments: DataFrame) -> DataFrame:
    """Return one row with the payment count, fraud count, fraud rate and time range."""
    return payments.agg(
        *measures.fraud_rate_aggregates(), *_time_range_aggregates(PAID_AT, PAID_AT)
    )


def _time_range_aggregates(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_ts"), F.max(end_col).alias("last_ts")]


def fraud_rate(payments: DataFrame, *by: str | Column) -> DataFrame:
    """Compute counts and fraud rate per group, including null keys and unlabelled payments."""
    return payments.groupBy(*by).agg(*measures.fraud_rate_aggregates())


def riskiest_first(payments: DataFrame, by: str | Column) -> DataFrame:
    """Return :func:`fraud_rate` sorted by rounded rate descending, then by key ascending."""
    return _sort_by_fraud_rate(fraud_rate(payments, by))


def _sort_by_fraud_rate(rates: DataFrame) -> DataFrame:
    return rates.orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_last(rates.columns[0]))


@dataclass(frozen=True)
class RateAggregates:
    """Counts pre-aggregated by category, hour, gender and age group, so reports share one scan."""

    cells: DataFrame

    @classmethod
    def of(cls, payments: DataFrame, run_date: date) -> Self:
        grouped = payments.groupBy(
            "category", clock.hour_of_day(), "gender", age_group(run_date)
        )
        counts = measures.total(), measures.fraud_count()
        return cls(pin(grouped.agg(*counts, *_time_range_aggregates(PAID_AT, PAID_AT))))

    def overview(self) -> DataFrame:
        totals = self.cells.agg(
            *measures.fraud_rate_rollup_aggregates(),
            *_time_range_aggregates("first_ts", "last_ts"),
        )
        return totals.fillna(0, ["total", "fraud_count"])

    def fraud_rate(self, by: str) -> DataFrame:
        return self.cells.groupBy(by).agg(*measures.fraud_rate_rollup_aggregates())

    def riskiest_first(self, by: str) -> DataFrame:
        return _sort_by_fraud_rate(self.fraud_rate(by))


def get_top_categories(payments: DataFrame, limit: int = 5) -> DataFrame:
    """Return the categories with the highest fraud rate."""
    return (
        riskiest_first(payments, "category")
        .limit(limit)
        .select("category", "fraud_rate_pct")
    )


def hourly_counts(payments: DataFrame) -> DataFrame:
    """Count payments and frauds per hour of day, sorted by hour."""
    counts = payments.groupBy(clock.hour_of_day()).agg(
        measures.total(), measures.fraud_count()
    )
    return counts.orderBy(F.asc_nulls_last("hour_of_day"))


def select_chart_columns(payments: DataFrame) -> DataFrame:
    """Select the four columns used by the charts."""
    return payments.select("category", "amt", "is_fraud", clock.hour_of_day())


def labelled_fraud_pct(chart_df: DataFrame, by: str) -> DataFrame:
    """Compute the unrounded fraud rate for charts, excluding unlabelled payments and null keys."""
    fraud_pct = F.try_divide(F.count_if("is_fraud") * 100, F.count("is_fraud"))
    return (
        chart_df.filter(F.col(by).isNotNull())
        .groupBy(by)
        .agg(fraud_pct.alias("fraud_pct"))
    )


def hourly_chart_data(chart_df: DataFrame) -> DataFrame:
    """Return the data for the fraud-by-hour chart, sorted by hour."""
    return labelled_fraud_pct(chart_df, "hour_of_day").orderBy("hour_of_day")


def category_chart_data(chart_df: DataFrame) -> DataFrame:
    """Return the data for the fraud-by-category chart, sorted by fraud rate descending."""
    return labelled_fraud_pct(chart_df, "category").orderBy(
        F.desc("fraud_pct"), "category"
    )


def reconcile_fraud_rates(payments: DataFrame) -> DataFrame:
    """Compare the report and chart fraud rates per hour and per category.

    The two differ only because of unlabelled payments, which reports include and charts exclude.
    """
    counts = payments.groupBy(clock.hour_of_day(), "category").agg(
        measures.total(), measures.fraud_count(), F.count("is_fraud").alias("labelled")
    )
    unpivoted_df = counts.withColumn(
        "hour", F.col("hour_of_day").cast("string")
    ).unpivot(
        ["total", "fraud_count", "labelled"],
        ["hour", "category"],
        "dimension",
        "group_key",
    )
    total = F.sum("total")
    fraud_count = F.sum("fraud_count")
    labelled_count = F.sum("labelled")
    return (
        unpivoted_df.filter(F.col("group_key").isNotNull())
        .groupBy("dimension", "group_key")
        .agg(
            total.alias("total"),
            (total - labelled_count).alias("unlabelled"),
            measures.percentage(fraud_count, total).alias("report_pct"),
            measures.percentage(fraud_count, labelled_count).alias("chart_pct"),
        )
        .withColumn("agrees", F.col("report_pct").eqNullSafe(F.col("chart_pct")))
    )


def _counts_where(condition: Column, prefix: str) -> list[Column]:
    return [
        F.count_if(condition).alias(f"{prefix}_total"),
        F.count_if(condition & F.col("is_fraud")).alias(f"{prefix}_frauds"),
    ]


def online_lift(payments: DataFrame) -> DataFrame:
    """Compute the online to in-person fraud rate ratio per category family with both channels."""
    category = F.col("category")
    is_online = category.endswith(ONLINE_SUFFIX)
    is_in_person = category.endswith(IN_PERSON_SUFFIX)
    suffix_length = F.when(is_online, len(ONLINE_SUFFIX)).otherwise(
        len(IN_PERSON_SUFFIX)
    )
    return (
        payments.filter(is_online | is_in_person)
        .groupBy(F.left(category, F.length(category) - suffix_length).alias("family"))
        .agg(
            *_counts_where(is_online, "online"),
            *_counts_where(is_in_person, "in_person"),
        )
        .filter((F.col("online_total") > 0) & (F.col("in_person_total") > 0))
        .withColumn("lift", measures.lift("online", "in_person"))
    )


def night_lift(payments: DataFrame) -> DataFrame:
    """Compute the night to day fraud rate ratio per category."""
    is_night = clock.is_night()
    return (
        payments.filter(F.col(PAID_AT).isNotNull())
        .groupBy("category")
        .agg(*_counts_where(is_night, "night"), *_counts_where(~is_night, "day"))
        .withColumn("lift", measures.lift("night", "day"))
    )


def daily_trend(payments: DataFrame, days: int = 7) -> DataFrame:
    """Compute the daily fraud rate and the rolling rate over the trailing ``days`` calendar days.

    Each day's counts are exploded into every window containing that day, avoiding a global sort.
    """
    daily_counts = (
        payments.filter(F.col(PAID_AT).isNotNull())
        .groupBy(clock.day_of())
        .agg(measures.total(), measures.fraud_count())
    )
    is_current_day = F.col("days_later") == 0
    day_total, day_frauds = (
        F.max(F.when(is_current_day, F.col(name))) for name in daily_counts.columns[1:]
    )
    trailing_total = F.sum("total")
    trailing_frauds = F.sum("fraud_count")
    return (
        daily_counts.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("day", F.col("days_later")).alias("day"))
        .agg(
            day_total.alias("total"),
            day_frauds.alias("fraud_count"),
            measures.percentage(day_frauds, day_total).alias("fraud_rate_pct"),
            trailing_total.alias(f"total_{days}d"),
            trailing_frauds.alias(f"fraud_count_{days}d"),
            measures.percentage(trailing_frauds, trailing_total).alias(
                f"fraud_rate_{days}d_pct"
            ),
        )
        .filter(F.col("total").isNotNull())
    )


def build_dashboard_cube(payments: DataFrame, run_date: date) -> DataFrame:
    """Compute fraud rate and losses for every combination of the four dashboard dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 8 for category, 4 for hour, 2 for
    gender and 1 for age group. The cube's 16x expansion applies only to pre-aggregated rows.
    """
    dimensions = ["category", "hour_of_day", "gender", "age_group"]
    base_aggregates = payments.groupBy(
        "category", clock.hour_of_day(), "gender", age_group(run_date)
    ).agg(measures.total(), measures.fraud_count(), measures.fraud_amount())
    cube = base_aggregates.cube(*dimensions).agg(
        F.grouping_id().cast("long").alias("rolled_up"),
        *measures.fraud_rate_rollup_aggregates(),
        measures.money_sum(F.col("fraud_amount")).alias("fraud_amount"),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)


def rank_merchants_by_fraud_amount(
    payments: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Return the merchants with the highest fraud losses per category; ties share a rank.

    The rank filter lets Spark prune merchants beyond ``max_rank`` before the window's shuffle.
    """
    rank_window = Window.partitionBy("category").orderBy(F.desc("fraud_amount"))
    return (
        payments.filter(F.col("merchant").isNotNull())
        .groupBy("category", "merchant")
        .agg(*measures.fraud_rate_aggregates(), measures.fraud_amount())
        .filter(F.col("fraud_count") > 0)
        .withColumn("risk_rank", F.rank().over(rank_window))
        .filter(F.col("risk_rank") <= max_rank)
        .withColumn("risk_rank", F.col("risk_rank").cast("long"))
    )
