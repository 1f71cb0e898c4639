"""Ranking metrics and curves for fraud probabilities across all thresholds.

All results are exact. Rows are aggregated to counts per distinct score, and cumulative sums are
computed over score ranges, so the work stays distributed even for a model with billions of scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.metrics import (
    DEFAULT_THRESHOLD,
    class_metrics,
    confusion_counts,
)
from cardlens.operators.ordered import OrderedGroups
from cardlens.operators.skew import skew_aware_join
from cardlens.session import pin


def has_valid_probability() -> Column:
    """Check that ``fraud_probability`` is in [0, 1], which excludes null and NaN."""
    return F.col("fraud_probability").between(0, 1)


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep scores that have a non-null label and a valid probability."""
    return scores.filter(F.col("label").isNotNull() & has_valid_probability())


def _cumulative_class_counts(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Count each group's positives and negatives at each distinct score, below it and in total."""
    counts_df = df.groupBy(*group_cols, score_col).agg(
        F.count_if("label").alias("positives"),
        F.count_if(~F.col("label")).alias("negatives"),
    )
    return OrderedGroups.all_large(
        counts_df, group_cols, [score_col]
    ).with_running_sums("positives", "negatives")


def area_under_roc(
    df: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Compute ROC AUC per group: the probability that a fraud row scores above a legitimate row.

    Ties count as half. The AUC is null if either class is missing.
    """
    # Use decimals because pair counts overflow 64 bits long before row counts do.
    doubled_concordant_pairs = F.col("positives").cast("decimal(19,0)") * (
        2 * F.col("negatives_before") + F.col("negatives")
    )
    total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return (
        _cumulative_class_counts(df, group_cols, score_col)
        .groupBy(*group_cols)
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(
                F.sum(doubled_concordant_pairs).cast("double"), 2 * total_pairs
            ).alias("roc_auc"),
        )
    )


def roc_auc(
    scores: DataFrame, group_cols: Sequence[str] = ("model", "split")
) -> DataFrame:
    """Compute the ROC AUC of the fraud probabilities in each group."""
    return area_under_roc(filter_valid_scores(scores), group_cols, "fraud_probability")


def _confusion_counts_by_threshold(scores: DataFrame, split: str) -> DataFrame:
    """Compute confusion counts per model with each distinct score as an inclusive threshold."""
    split_df = filter_valid_scores(scores).filter(F.col("split") == split)
    return _cumulative_class_counts(split_df, ["model"], "fraud_probability").select(
        "model",
        F.col("fraud_probability").alias("threshold"),
        F.col("negatives_before").alias("tn"),
        (F.col("negatives_total") - F.col("negatives_before")).alias("fp"),
        F.col("positives_before").alias("fn"),
        (F.col("positives_total") - F.col("positives_before")).alias("tp"),
    )


def compute_threshold_curve(scores: DataFrame) -> DataFrame:
    """Compute every point of each model's ROC and precision-recall curves on the test set."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    return _confusion_counts_by_threshold(scores, "test").select(
        "model",
        "threshold",
        tp,
        fp,
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(fp, fp + tn).alias("false_positive_rate"),
    )


def find_best_threshold(scores: DataFrame) -> DataFrame:
    """Select each model's threshold by training F1 and compare it with the default on the test set.

    Ties go to the highest threshold. Models with no fraud in the training set are omitted.
    """
    max_by_f1 = F.max(F.struct(class_metrics()["f1"].alias("train_f1"), "threshold"))
    thresholds_df = pin(
        _confusion_counts_by_threshold(scores, "train")
        .filter(F.col("tp") > 0)
        .groupBy("model")
        .agg(max_by_f1.alias("best"))
        .select("model", "best.threshold", "best.train_f1")
    )
    probability = F.col("fraud_probability")
    test_df = filter_valid_scores(scores).filter(F.col("split") == "test")
    counts_df = (
        skew_aware_join(test_df, thresholds_df, "model", "inner")
        .groupBy("model")
        .agg(
            *confusion_counts(probability >= F.col("threshold")),
            *confusion_counts(probability > DEFAULT_THRESHOLD, prefix="default_"),
        )
    )
    return thresholds_df.join(counts_df, "model", "left").select(
        *thresholds_df.columns,
        *(value.alias(f"test_{metric}") for metric, value in class_metrics().items()),
        class_metrics("default_tp", "default_fp", "default_fn")["f1"].alias(
            "default_test_f1"
        ),
    )


def compute_calibration(scores: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compute predicted and observed fraud rates per model and probability bin on the test set."""
    bin_idx = F.least(F.floor(F.col("fraud_probability") * n_bins), F.lit(n_bins - 1))
    return (
        filter_valid_scores(scores)
        .filter(F.col("split") == "test")
        .groupBy("model", bin_idx.alias("bin"))
        .agg(
            F.count("*").alias("total"),
            F.count_if("label").alias("fraud_count"),
            F.avg("fraud_probability").alias("mean_probability"),
        )
        .withColumn("observed_rate", F.col("fraud_count") / F.col("total"))
    )
