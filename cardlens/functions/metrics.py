"""Classification metrics from confusion matrix counts. Fraud is the positive class."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.measures import ratio_or_zero

# A payment is flagged when its fraud probability is strictly above this threshold.
DEFAULT_THRESHOLD = 0.5


def confusion_counts(prediction: Column, prefix: str = "") -> list[Column]:
    """Return ``tn``, ``fp``, ``fn`` and ``tp`` aggregates of ``prediction`` against ``label``."""
    label = F.col("label")
    conditions = {
        "tn": ~label & ~prediction,
        "fp": ~label & prediction,
        "fn": label & ~prediction,
        "tp": label & prediction,
    }
    return [
        F.count_if(condition).alias(prefix + name)
        for name, condition in conditions.items()
    ]


def class_metrics(
    tp_col: str = "tp", fp_col: str = "fp", fn_col: str = "fn"
) -> dict[str, Column]:
    """Compute precision, recall and F1 for one class from its counts; undefined metrics are 0."""
    tp = F.col(tp_col)
    fp = F.col(fp_col)
    fn = F.col(fn_col)
    return {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    }
