"""Training jobs. Each publishes a version from which a scorer can be loaded."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.models import classifiers
from cardlens.models.classifiers import Classifier, TrainingSet
from cardlens.models.experiments import Fit, Holdout
from cardlens.models.scorer import Scorer
from cardlens.operators import verdicts
from cardlens.plans.reports import union_all
from cardlens.session import run_concurrently, create_small_df
from cardlens.sources.folders import Folder, VersionedOutput

log = logging.getLogger(__name__)

CANDIDATES = (classifiers.fit_logistic, classifiers.fit_forest, classifiers.fit_boosted)

COMPARISON_TABLE = "comparison"
ROW_COUNTS_TABLE = "row_counts"
SCORES_TABLE = "scores"


def train_scorer(
    payments: DataFrame,
    run_date: date,
    output: VersionedOutput,
    fit: Fit = classifiers.fit_forest,
    partitions: int | None = None,
) -> Folder:
    """Fit one model on the training split and publish it with its category indexes and run date."""
    holdout = Holdout.of(payments, run_date)
    training_set = TrainingSet.of(holdout.train, partitions)
    with output.publish() as staging:
        save_scorer(
            Scorer(holdout.encoder, fit(training_set)),
            training_set.sizes.total,
            staging,
        )
    return output.latest()


def save_scorer(scorer: Scorer, n_train: int, folder: Folder) -> None:
    """Save a scorer along with its training row count."""
    scorer.save(folder)
    folder.write(
        ROW_COUNTS_TABLE, create_small_df(folder.spark, [(n_train,)], "n_train bigint")
    )


def train_and_compare(
    payments: DataFrame,
    run_date: date,
    output: VersionedOutput,
    candidates: Sequence[Fit] = CANDIDATES,
    partitions: int | None = None,
) -> Folder:
    """Fit the candidates on the same split and publish the models, scores and evaluation metrics.

    If the training set is missing a class, no models are fitted and evaluation tables are empty.
    """
    spark = payments.sparkSession
    holdout = Holdout.of(payments, run_date)
    training_set = TrainingSet.of(holdout.train, partitions)
    models = run_concurrently(spark, lambda fit: fit(training_set), candidates)
    with output.publish() as staging:
        holdout.encoder.save(staging)
        run_concurrently(
            spark, lambda model: _save_with_explanations(model, staging), models
        )
        scores = staging.write(
            SCORES_TABLE,
            union_all(_build_score_log(holdout, model) for model in models),
        )
        staging.write_all(
            {
                ROW_COUNTS_TABLE: _build_row_counts(payments, holdout, training_set),
                COMPARISON_TABLE: _build_model_comparison(scores, training_set),
                "accuracy": verdicts.train_test_accuracy(scores),
                "confusion_matrix": verdicts.confusion_matrix(scores),
                "class_report": verdicts.class_report(scores),
            }
        )
    return output.latest()


def _save_with_explanations(model: Classifier, staging: Folder) -> None:
    model.save(staging)
    staging.write_all(classifiers.build_explanation_tables(staging.spark, model))


def _build_score_log(holdout: Holdout, model: Classifier) -> DataFrame:
    scores = holdout.scores(model).withColumnRenamed("is_fraud", "label")
    return scores.select(F.lit(model.name).alias("model"), "*")


def _build_row_counts(
    payments: DataFrame, holdout: Holdout, training_set: TrainingSet
) -> DataFrame:
    n_train = training_set.sizes.total
    n_test = holdout.test.count()
    n_excluded = payments.count() - n_train - n_test
    log.info(
        "%d training rows, %d test rows, %d left out as incomplete",
        n_train,
        n_test,
        n_excluded,
    )
    return create_small_df(
        payments.sparkSession,
        [(n_train + n_test, n_excluded, n_train, n_test)],
        "model_rows bigint, left_out bigint, n_train bigint, n_test bigint",
    )


def _build_model_comparison(scores: DataFrame, training_set: TrainingSet) -> DataFrame:
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    return verdicts.evaluate_test_split(scores).select(
        "model",
        F.lit(training_set.sizes.total).cast("long").alias("n_train"),
        (tn + fp + fn + tp).alias("n_test"),
        (fn + tp).alias("test_frauds"),
        tn,
        fp,
        fn,
        tp,
        "precision",
        "recall",
        "f1",
        "roc_auc",
        (F.col("position") == 1).alias("selected"),
    )
