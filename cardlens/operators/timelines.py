"""What a card's payments show in time order: spikes, bursts, impossible travel and fraud runs.

A company card can hold a large share of all payments, so no operator here gives one task the
whole history of a hot card.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import clock, geo, measures
from cardlens.functions.ordering import ascending
from cardlens.operators.ordered import OrderedGroups
from cardlens.operators.rates import fraud_rate
from cardlens.operators.skew import split_by_hot_keys
from cardlens.schema import PAID_AT
from cardlens.session import get_parallelism

SPIKE_FACTOR = 5

_PAYMENT_COLUMNS = ("idx", "cc_num", PAID_AT, "is_fraud")


def is_spike(factor: int = SPIKE_FACTOR) -> Column:
    """Whether ``amt`` is strictly more than ``factor`` times ``prev_amt``; false if unknown."""
    return F.coalesce(F.col("amt") > F.col("prev_amt") * factor, F.lit(False))


def get_earliest_payments(
    payments: DataFrame, card: int | None, count: int = 20
) -> DataFrame:
    """One card's earliest payments, each beside the amount before it.

    The earliest rows are picked first, so the window only ever sees ``count`` rows.
    """
    order = ascending(PAID_AT, "idx", "amt")
    history = Window.partitionBy("cc_num").orderBy(*order)
    return (
        payments.filter(F.col("cc_num") == F.lit(card))
        .select("cc_num", PAID_AT, "idx", "amt")
        .orderBy(*order)
        .limit(count)
        .select(
            F.row_number().over(history).cast("long").alias("position"),
            "cc_num",
            PAID_AT,
            "amt",
            F.lag("amt").over(history).alias("prev_amt"),
        )
    )


def with_previous_amount(payments: DataFrame) -> DataFrame:
    """Every payment beside its card's previous amount. Payments without a card form one card."""
    narrow = payments.select("idx", "cc_num", PAID_AT, "amt", "is_fraud")
    by_card = OrderedGroups.mostly_small(
        narrow, "cc_num", [PAID_AT, "idx", "amt", "is_fraud"]
    )
    return by_card.with_previous("amt")


def find_largest_spikes(
    payments: DataFrame, factor: int = SPIKE_FACTOR, count: int = 20
) -> DataFrame:
    """The spending spikes with the highest amounts, which need not have the highest ratios."""
    ties = ascending("idx", "cc_num", PAID_AT, "is_fraud", "prev_amt")
    spikes = with_previous_amount(payments).filter(is_spike(factor))
    return spikes.orderBy(F.desc("amt"), *ties).limit(count)


def spike_fraud_rate(payments: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """The fraud rate of all spending spikes beside that of all other payments."""
    return fraud_rate(
        with_previous_amount(payments), is_spike(factor).alias("is_spike")
    )


def detect_impossible_travel(
    payments: DataFrame, min_miles: float = 50, max_mph: float = 500
) -> DataFrame:
    """Payments too far from the card's previous place of payment for the time between them."""
    place = ("merch_lat", "merch_long")
    located = payments.dropna(subset=["cc_num", PAID_AT, *place]).select(
        *_PAYMENT_COLUMNS, *place
    )
    by_card = OrderedGroups.mostly_small(
        located, "cc_num", [PAID_AT, "idx", *place, "is_fraud"]
    )
    legs = by_card.with_previous(PAID_AT, *place).select(
        *_PAYMENT_COLUMNS,
        geo.great_circle_miles(("prev_merch_lat", "prev_merch_long"), place).alias(
            "miles"
        ),
        clock.seconds_between(F.col(f"prev_{PAID_AT}"), F.col(PAID_AT)).alias(
            "gap_seconds"
        ),
    )
    reachable = F.col("gap_seconds") * max_mph / 3600
    return legs.filter(F.col("miles") > F.greatest(reachable, F.lit(min_miles)))


def compute_velocity(payments: DataFrame, hours: int = 24) -> DataFrame:
    """For each payment, how often and how much its card paid in the ``hours`` up to it.

    Payments at the same instant count, and one exactly ``hours`` earlier does not. The work is
    linear however many payments a window holds.
    """
    timed = payments.dropna(subset=["cc_num", PAID_AT]).select(*_PAYMENT_COLUMNS, "amt")
    ordinary, hot = split_by_hot_keys(timed, "cc_num")
    recent = _rolling_totals_by_window(ordinary, hours)
    if hot is not None:
        recent = recent.unionByName(_rolling_totals_by_sweep(hot, hours))
    return recent.select(
        *_PAYMENT_COLUMNS,
        F.col("payments").alias(f"payments_{hours}h"),
        F.col("amount").cast(measures.MONEY_SUM_TYPE).alias(f"amount_{hours}h"),
    )


def _rolling_totals_by_window(payments: DataFrame, hours: int) -> DataFrame:
    """Everything so far minus everything expired; a sliding frame is summed anew for each row."""

    def recent(aggregate: str) -> Column:
        history = (
            f"PARTITION BY cc_num ORDER BY {PAID_AT} RANGE BETWEEN UNBOUNDED PRECEDING"
        )
        so_far, expired = (
            F.expr(f"coalesce({aggregate} OVER ({history} AND {end}), 0)")
            for end in ("CURRENT ROW", f"INTERVAL {hours:d} HOURS PRECEDING")
        )
        return so_far - expired

    return payments.select(
        *_PAYMENT_COLUMNS,
        recent("count(*)").alias("payments"),
        recent("sum(amt)").alias("amount"),
    )


def _rolling_totals_by_sweep(payments: DataFrame, hours: int) -> DataFrame:
    """A running balance to which each instant is added on time and taken off when it expires.

    The payments are sorted in behind the changes of their instant and read the balance there.
    """
    instants = payments.groupBy("cc_num", PAID_AT).agg(
        F.count("*").alias("payments"), F.sum("amt").alias("amount")
    )
    sign, time = F.col("sign"), F.col(PAID_AT)
    changes = instants.withColumn("sign", F.explode(F.lit([1, -1]))).select(
        "cc_num",
        F.when(sign > 0, time).otherwise(time + timedelta(hours=hours)).alias(PAID_AT),
        (F.col("payments") * sign).alias("payments"),
        (F.col("amount") * sign).cast(measures.MONEY_SUM_TYPE).alias("amount"),
        F.lit(False).alias("is_reading"),
    )
    readings = payments.select(*_PAYMENT_COLUMNS, F.lit(True).alias("is_reading"))
    events = changes.unionByName(readings, allowMissingColumns=True)
    slices = get_parallelism(payments.sparkSession)
    return (
        OrderedGroups.all_large(
            events, ["cc_num"], [PAID_AT, "is_reading", "idx"], slices
        )
        .with_running_sums("payments", "amount")
        .filter("is_reading")
        .select(
            *_PAYMENT_COLUMNS,
            F.col("payments_before").alias("payments"),
            F.col("amount_before").alias("amount"),
        )
    )


def sessionize_frauds(payments: DataFrame, quiet_hours: int = 48) -> DataFrame:
    """Each card's runs of frauds; a run ends after more than ``quiet_hours`` without one.

    Frauds within one period of that length always share an episode. They are summed per period
    first, so the calendar and not the card's activity bounds the rows in each window.
    """
    quiet = timedelta(hours=quiet_hours)
    periods = (
        payments.filter("is_fraud")
        .dropna(subset=["cc_num", PAID_AT])
        .groupBy("cc_num", clock.period_number(quiet).alias("period"))
        .agg(
            F.min(PAID_AT).alias("started_at"),
            F.max(PAID_AT).alias("ended_at"),
            measures.fraud_count(),
            measures.fraud_amount(),
        )
    )
    in_time = Window.partitionBy("cc_num").orderBy("period")
    after_quiet = F.col("started_at") > F.lag("ended_at").over(in_time) + quiet
    return (
        periods.withColumn("after_quiet", after_quiet)
        .withColumn("episode", F.count_if("after_quiet").over(in_time))
        .groupBy("cc_num", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("fraud_count").alias("fraud_count"),
            measures.money_sum(F.col("fraud_amount")).alias("fraud_amount"),
        )
        .drop("episode")
    )
