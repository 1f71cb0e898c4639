"""Evaluation metrics for binary classification predictions.

``scores`` has the columns ``model``, ``split``, ``label`` and ``prediction``. Rows with a null
label or prediction are excluded from the metrics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.metrics import class_metrics, confusion_counts
from cardlens.operators.curves import roc_auc


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Compute the confusion matrix and the number of skipped rows per model and split."""
    is_skipped = F.col("label").isNull() | F.col("prediction").isNull()
    return scores.groupBy("model", "split").agg(
        *confusion_counts(F.col("prediction")), F.count_if(is_skipped).alias("skipped")
    )


def train_test_accuracy(scores: DataFrame) -> DataFrame:
    """Compute each model's train and test accuracy; a large gap indicates overfitting."""
    is_correct = F.col("label") == F.col("prediction")
    split_counts, accuracies = [], []
    for split in ("train", "test"):
        is_correct_in_split = F.when(F.col("split") == split, is_correct)
        accuracy = F.try_divide(
            F.count_if(is_correct_in_split), F.count(is_correct_in_split)
        )
        split_counts.append(F.count(is_correct_in_split).alias(f"n_{split}"))
        accuracies.append(accuracy.alias(f"{split}_accuracy"))
    return (
        scores.groupBy("model")
        .agg(*split_counts, *accuracies)
        .withColumn("gap", F.col("train_accuracy") - F.col("test_accuracy"))
    )


def class_report(scores: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus summary rows, by model and split."""
    legitimate_metrics = class_metrics("tn", "fn", "fp")
    fraud_metrics = class_metrics()
    legitimate_support = F.col("tn") + F.col("fp")
    fraud_support = F.col("fn") + F.col("tp")
    total_support = legitimate_support + fraud_support

    def build_row(
        class_name: str, metrics: dict[str, Column], support: Column
    ) -> Column:
        metric_cols = (value.alias(metric) for metric, value in metrics.items())
        return F.struct(
            F.lit(class_name).alias("class"), *metric_cols, support.alias("support")
        )

    def average_metrics(
        legitimate_weight: Column | int, fraud_weight: Column | int
    ) -> dict[str, Column]:
        return {
            metric: (
                legitimate_metrics[metric] * legitimate_weight
                + fraud_metrics[metric] * fraud_weight
            )
            / (legitimate_weight + fraud_weight)
            for metric in fraud_metrics
        }

    report_rows = F.array(
        build_row("legitimate", legitimate_metrics, legitimate_support),
        build_row("fraud", fraud_metrics, fraud_support),
        build_row(
            "accuracy",
            dict.fromkeys(fraud_metrics, (F.col("tn") + F.col("tp")) / total_support),
            total_support,
        ),
        build_row("macro avg", average_metrics(1, 1), total_support),
        build_row(
            "weighted avg",
            average_metrics(legitimate_support, fraud_support),
            total_support,
        ),
    )
    return (
        confusion_matrix(scores)
        .filter(total_support > 0)
        .select("model", "split", F.inline(report_rows))
    )


def evaluate_test_split(scores: DataFrame) -> DataFrame:
    """Compute each model's test confusion counts, fraud class metrics, ROC AUC and rank by F1."""
    test_scores = scores.filter(F.col("split") == "test")
    results = (
        test_scores.groupBy("model")
        .agg(*confusion_counts(F.col("prediction")))
        .withColumns(class_metrics())
        .join(
            roc_auc(test_scores, ["model"]).select("model", "roc_auc"), "model", "left"
        )
    )
    position = F.row_number().over(
        Window.orderBy(F.desc("f1"), "model")
    )  # One row per model.
    return results.withColumn("position", position.cast("long"))


def build_scorecard(scores: DataFrame) -> DataFrame:
    """Rank models by F1 on the test split, with precision, recall and ROC AUC."""
    return evaluate_test_split(scores).drop("tn", "fp", "fn", "tp")
