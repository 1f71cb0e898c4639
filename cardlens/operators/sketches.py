"""Approximate monitoring metrics that shuffle fixed-size sketches instead of rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import clock, measures
from cardlens.operators.curves import filter_valid_scores
from cardlens.session import get_parallelism

PERCENTILES = (1, 25, 50, 75, 95, 99)

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# Distinct counts are exact up to 2**14 values and have a standard error of 0.8% beyond that.
_DISTINCT_LOG_SIZE = 14
_ROC_POINTS = 1_000
_SKETCHES_PER_TASK = 4


def _coalesce_partitions(df: DataFrame) -> DataFrame:
    """Coalesce input partitions, without a shuffle, to bound the sketches merged per group."""
    return df.coalesce(_SKETCHES_PER_TASK * get_parallelism(df.sparkSession))


def amount_quantiles(
    payments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate amount percentiles per category and label (observed values, rank error <= 0.05%)."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        _coalesce_partitions(payments.filter(F.col("amt").isNotNull()))
        .groupBy("category", "is_fraud")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("amt", probabilities, _RANK_ACCURACY).alias("amounts"),
        )
        .select("*", F.posexplode("amounts").alias("ordinal", "amount"))
        .withColumn(
            "percentile", F.lit(list(percentiles))[F.col("ordinal")].cast("long")
        )
        .select("category", "is_fraud", "percentile", "n", "amount")
    )


def estimate_monthly_distinct_cards(payments: DataFrame) -> DataFrame:
    """Estimate the number of distinct active and defrauded cards per month and category.

    Theta sketches depend only on the set of cards, not on row order or duplicates.
    """

    def estimate_distinct(column: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(column, _DISTINCT_LOG_SIZE))

    return (
        _coalesce_partitions(payments)
        .groupBy(clock.month_start(), "category")
        .agg(
            measures.total(),
            estimate_distinct(F.col("cc_num")).alias("cards"),
            estimate_distinct(F.when(F.col("is_fraud"), F.col("cc_num"))).alias(
                "fraud_cards"
            ),
        )
    )


def find_heavy_hitter_cards(
    payments: DataFrame, inverse_support: int = 1_000
) -> DataFrame:
    """Find cards with at least ``1 / inverse_support`` of all payments, ignoring null cards.

    A frequent-items sketch yields at most ``2 * inverse_support`` candidates with no false
    negatives. Only the candidates are then counted, which avoids shuffling a row per card.
    """
    cards = payments.select("cc_num").dropna()
    sketch = _coalesce_partitions(cards).freqItems(
        ["cc_num"], support=0.5 / inverse_support
    )
    candidates = sketch.select(F.explode("cc_num_freqItems").alias("cc_num"))
    return (
        cards.join(F.broadcast(candidates), "cc_num", "left_semi")
        .groupBy("cc_num")
        .agg(F.count("*").alias("estimated_transactions"))
        .filter(
            F.col("estimated_transactions") * inverse_support
            >= cards.agg(F.count("*")).scalar()
        )
    )


def monthly_roc_auc(scores: DataFrame) -> DataFrame:
    """Estimate each model's monthly ROC AUC to within 0.002 in a single scan.

    Each class is approximated by evenly spaced quantiles of its scores. The error is
    rank-based, so it does not depend on how tightly the scores are clustered.
    """
    group_cols = ["model", "month"]
    midpoints = ", ".join(
        f"{(point + 0.5) / _ROC_POINTS}D" for point in range(_ROC_POINTS)
    )
    quantiles = F.percentile_approx(
        "fraud_probability", F.expr(f"array({midpoints})"), _RANK_ACCURACY
    )
    quantile_points = (
        _coalesce_partitions(
            filter_valid_scores(scores).filter(F.col("scored_at").isNotNull())
        )
        .groupBy("model", clock.month_start("scored_at"), "label")
        .agg(F.count("*").alias("class_size"), quantiles.alias("scores"))
        .select(*group_cols, "label", "class_size", F.explode("scores").alias("score"))
    )
    is_fraud = F.col("label")
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    cumulative_negatives = F.count_if(~is_fraud).over(score_window)
    tied_negatives = F.count_if(~is_fraud).over(
        Window.partitionBy(*group_cols, "score")
    )

    def get_class_size(is_member: Column) -> Column:
        return F.max(F.when(is_member, F.col("class_size")).otherwise(0))

    auc = F.avg(F.when(is_fraud, F.col("at_most") - F.col("tied") / 2)) / _ROC_POINTS
    return (
        quantile_points.withColumn("at_most", cumulative_negatives)
        .withColumn("tied", tied_negatives)
        .groupBy(*group_cols)
        .agg(
            get_class_size(is_fraud).alias("positives"),
            get_class_size(~is_fraud).alias("negatives"),
            F.when(get_class_size(~is_fraud) > 0, auc).alias("roc_auc"),
        )
    )
