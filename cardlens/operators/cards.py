"""Card rankings and profiles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import measures
from cardlens.operators.ordered import OrderedGroups
from cardlens.operators.skew import skew_aware_join
from cardlens.schema import PAID_AT
from cardlens.session import pin

_ACTIVITY_COL = "total_transactions"


def get_most_active_cards(payments: DataFrame, count: int = 10) -> DataFrame:
    """Return top cards by payment count, with fraud counts. Ties go to the lower card number."""
    return (
        payments.groupBy("cc_num")
        .agg(F.count("*").alias(_ACTIVITY_COL), measures.fraud_count())
        .orderBy(F.desc(_ACTIVITY_COL), F.asc_nulls_last("cc_num"))
        .limit(count)
    )


def get_most_active_card_number(payments: DataFrame) -> int | None:
    """Return the non-null card number with the most payments, or ``None`` if there is none."""
    top_card = (
        get_most_active_cards(payments.filter(F.col("cc_num").isNotNull()), 1)
        .select("cc_num")
        .first()
    )
    return top_card.cc_num if top_card else None


def rank_cards_by_activity(payments: DataFrame, count: int = 10) -> DataFrame:
    """Rank the result of :func:`get_most_active_cards`; ties share a rank and leave a gap after it.

    Any card that outranks a top card is also a top card, so only ``count`` rows need ranking.
    """
    rank = F.rank().over(Window.orderBy(F.desc(_ACTIVITY_COL)))
    return get_most_active_cards(payments, count).withColumn(
        "rank_by_activity", rank.cast("long")
    )


def get_top_cards_by_fraud_amount(payments: DataFrame, count: int = 1) -> DataFrame:
    """Return the cards with the highest total fraud amount."""
    return (
        payments.filter(F.col("is_fraud") & F.col("amt").isNotNull())
        .groupBy("cc_num")
        .agg(measures.fraud_amount())
        .orderBy(F.desc("fraud_amount"), F.asc_nulls_last("cc_num"))
        .limit(count)
    )


def build_card_profiles(payments: DataFrame) -> DataFrame:
    """Summarize activity, spending, fraud, merchants, top category and rank per non-null card."""
    valid_df = payments.filter(F.col("cc_num").isNotNull())
    merchant_counts_df = valid_df.groupBy("cc_num").agg(
        F.count_distinct("merchant").alias("merchants")
    )
    cards_df = pin(_aggregate_spending(valid_df).join(merchant_counts_df, "cc_num"))
    return skew_aware_join(
        cards_df, pin(_build_activity_rank_lookup(cards_df)), _ACTIVITY_COL
    ).select(
        "cc_num",
        _ACTIVITY_COL,
        "fraud_count",
        "total_amount",
        "fraud_amount",
        "first_ts",
        "last_ts",
        "merchants",
        "top_category",
        "rank_by_activity",
    )


def _aggregate_spending(payments: DataFrame) -> DataFrame:
    """Roll up category subtotals per card, which also gives the top category in the same pass."""
    category_totals_df = payments.groupBy("cc_num", "category").agg(
        measures.total(),
        measures.fraud_count(),
        F.sum("amt").alias("total_amount"),
        measures.fraud_amount(),
        F.min(PAID_AT).alias("first_ts"),
        F.max(PAID_AT).alias("last_ts"),
    )
    category_sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("total"), "category")
    )
    return category_totals_df.groupBy("cc_num").agg(
        F.sum("total").alias(_ACTIVITY_COL),
        F.sum("fraud_count").alias("fraud_count"),
        measures.money_sum(F.col("total_amount")).alias("total_amount"),
        measures.money_sum(F.col("fraud_amount")).alias("fraud_amount"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min_by("category", category_sort_key).alias("top_category"),
    )


def _build_activity_rank_lookup(cards: DataFrame) -> DataFrame:
    """Map each distinct payment count to its rank, avoiding a global sort of the cards."""
    card_counts_df = cards.groupBy(_ACTIVITY_COL).agg(F.count("*").alias("cards"))
    more_active_count = F.col("cards_total") - F.col("cards_before") - F.col("cards")
    return (
        OrderedGroups.all_large(card_counts_df, [], [_ACTIVITY_COL])
        .with_running_sums("cards")
        .select(_ACTIVITY_COL, (more_active_count + 1).alias("rank_by_activity"))
    )
