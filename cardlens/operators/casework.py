"""Fraud investigation reports that join scores back to their payments.

Payment ids are not unique, so payments are first deduplicated by id, keeping the highest amount.
This prevents join fan-out and skew from duplicate ids.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import clock, measures
from cardlens.functions.metrics import confusion_counts
from cardlens.functions.ordering import sort_key
from cardlens.operators.curves import has_valid_probability
from cardlens.operators.skew import skew_aware_join
from cardlens.session import pin

_AMOUNT_COL_BY_OUTCOME = {
    "tp": "caught_amount",
    "fn": "missed_amount",
    "fp": "false_alarm_amount",
}


def _deduplicate_payments(payments: DataFrame, detail_col: str) -> DataFrame:
    """Keep the highest ``amt`` per id with its ``detail_col``; ties go to the lowest ``detail_col``."""
    largest_payment = F.min_by(
        F.struct(detail_col, "amt"), sort_key(-F.col("amt"), F.col(detail_col))
    )
    deduplicated_df = payments.groupBy("trans_num").agg(
        largest_payment.alias("payment")
    )
    return deduplicated_df.select("trans_num", "payment.*")


def build_review_queue(
    scores: DataFrame, payments: DataFrame, length: int = 10
) -> DataFrame:
    """Return the highest-scoring payments per model and week, with card number and amount."""
    ranking_window = Window.partitionBy("model", "week_start").orderBy(
        F.desc("fraud_probability"), "trans_num"
    )
    queue_df = pin(
        scores.filter(has_valid_probability())
        .dropna(subset=["trans_num", "scored_at"])
        .groupBy("model", clock.week_start("scored_at"), "trans_num")
        .agg(F.max("fraud_probability").alias("fraud_probability"))
        .withColumn("position", F.row_number().over(ranking_window))
        .filter(F.col("position") <= length)
    )
    queued_payments_df = skew_aware_join(
        payments, queue_df.select("trans_num").distinct(), "trans_num", "left_semi"
    )
    return queue_df.join(
        _deduplicate_payments(queued_payments_df, "cc_num"), "trans_num", "left"
    ).select(
        "model",
        "week_start",
        F.col("position").cast("long"),
        "trans_num",
        "fraud_probability",
        "cc_num",
        "amt",
    )


def errors_by_category(scores: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute test-set confusion counts and their payment amounts per model and category."""
    confusion_df = pin(
        scores.filter(F.col("split") == "test")
        .dropna(subset=["label", "prediction"])
        .groupBy("trans_num", "model")
        .agg(*confusion_counts(F.col("prediction")))
    )
    scored_payments_df = skew_aware_join(
        payments, confusion_df.select("trans_num").distinct(), "trans_num", "left_semi"
    )
    return (
        confusion_df.join(
            _deduplicate_payments(scored_payments_df, "category"), "trans_num"
        )
        .groupBy("model", "category")
        .agg(
            *(F.sum(outcome).alias(outcome) for outcome in ("tp", "fn", "fp", "tn")),
            *(
                measures.money_sum(F.col(outcome) * F.col("amt")).alias(amount_col)
                for outcome, amount_col in _AMOUNT_COL_BY_OUTCOME.items()
            ),
        )
    )
