"""Model evaluation: random holdout, time-based backtesting and tuning on a validation split."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from fractions import Fraction
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import clock, measures
from cardlens.functions.metrics import confusion_counts
from cardlens.models.classifiers import Classifier, TrainingSet, fit_forest
from cardlens.models.depths import score_at_depths
from cardlens.models.features import FeatureEncoder, filter_complete_rows
from cardlens.models.splitting import stratified_split
from cardlens.operators.curves import roc_auc
from cardlens.schema import PAID_AT
from cardlens.session import ensure_parallelism, pin, create_small_df

type Fit = Callable[[TrainingSet], Classifier]


@dataclass(frozen=True)
class Holdout:
    """A fixed train/test split of the encoded payments that have a label and all features."""

    encoder: FeatureEncoder
    rows: DataFrame

    @classmethod
    def of(cls, payments: DataFrame, run_date: date) -> Self:
        encoder = FeatureEncoder.fit(payments, run_date)
        features_df = pin(
            filter_complete_rows(encoder.encode(ensure_parallelism(payments)))
        )
        return cls(encoder, stratified_split(features_df))

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")

    def fit(self, fit_fn: Fit, partitions: int | None = None) -> Classifier:
        """Fit a classifier on the training split only."""
        return fit_fn(TrainingSet.of(self.train, partitions))

    def scores(self, classifier: Classifier) -> DataFrame:
        """Score all training and test rows. The result is empty if no model could be fitted."""
        scored_df = classifier.score(self.rows).filter("scored")
        return scored_df.select(
            "idx", "trans_num", "is_fraud", "split", "fraud_probability", "prediction"
        )

    def for_validation(self) -> Self:
        """Split the training rows again so hyperparameters are tuned without the test set."""
        return type(self)(self.encoder, stratified_split(self.train.drop("split")))


def backtest(
    payments: DataFrame,
    run_date: date,
    cutoff: datetime,
    fit_fn: Fit = fit_forest,
    partitions: int | None = None,
) -> DataFrame:
    """Train on payments before ``cutoff`` and evaluate on the remaining payments by month."""
    encoder = FeatureEncoder.fit(payments, run_date)
    features_df = filter_complete_rows(
        encoder.encode(ensure_parallelism(payments), keep=[PAID_AT])
    )
    is_train = F.col(PAID_AT) < clock.wall_clock(cutoff)
    test_df = fit_fn(TrainingSet.of(features_df.filter(is_train), partitions)).score(
        features_df.filter(~is_train)
    )
    scores_df = pin(
        test_df.filter("scored").select(
            clock.month_start(),
            F.col("is_fraud").alias("label"),
            "fraud_probability",
            "prediction",
        )
    )
    counts_df = scores_df.groupBy("month").agg(
        measures.total(), *confusion_counts(F.col("prediction"))
    )
    return counts_df.join(roc_auc(scores_df, ["month"]), "month").select(
        "month", "total", F.col("positives").alias("fraud_count"), "tp", "fp", "roc_auc"
    )


def tune_forest_depth(
    holdout: Holdout,
    depths: Sequence[int] = (6, 12, 20),
    trees: int = 100,
    partitions: int | None = None,
) -> DataFrame:
    """Evaluate each maximum depth and select the one with the best validation F1.

    Ties go to the smallest depth. The forests share their upper levels, so only the deepest one
    is trained.
    """
    validation = holdout.for_validation()
    training_set = TrainingSet.of(validation.train, partitions)
    spark, candidate_depths, results = (
        holdout.rows.sparkSession,
        sorted(set(depths)),
        {},
    )
    if candidate_depths and training_set.sizes.has_both:
        predictions_df = score_at_depths(
            fit_forest(training_set, trees, candidate_depths[-1]),
            validation.test,
            candidate_depths,
        )
        confusion_struct = F.struct(*confusion_counts(F.col("prediction")))
        results = dict(
            sorted(predictions_df.groupBy("max_depth").agg(confusion_struct).collect())
        )
    f1_by_depth = {
        depth: Fraction(2 * counts.tp, max(1, 2 * counts.tp + counts.fp + counts.fn))
        for depth, counts in results.items()
    }
    best_depth = max(f1_by_depth, key=f1_by_depth.get, default=None)
    rows = [
        (
            depth,
            training_set.sizes.total,
            sum(counts),
            counts.tp + counts.fn,
            counts.tp,
            counts.fp,
            float(f1_by_depth[depth]),
            depth == best_depth,
        )
        for depth, counts in results.items()
    ]
    return create_small_df(
        spark,
        rows,
        "max_depth bigint, n_fit bigint, n_validation bigint, validation_frauds bigint, "
        "tp bigint, fp bigint, f1 double, selected boolean",
    )
