"""Retrain the random forest on new labels and promote it if it outperforms the current model."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions import clock
from cardlens.models.classifiers import (
    IMPORTANCES,
    TrainingSet,
    feature_importances,
    fit_forest,
)
from cardlens.models.features import (
    FEATURE_INPUTS,
    FeatureEncoder,
    filter_complete_rows,
)
from cardlens.models.scorer import Scorer
from cardlens.operators import verdicts
from cardlens.operators.skew import skew_aware_join
from cardlens.plans.feed_merge import upsert_feed
from cardlens.plans.reports import union_all
from cardlens.plans.training import (
    COMPARISON_TABLE,
    ROW_COUNTS_TABLE,
    SCORES_TABLE,
    save_scorer,
)
from cardlens.schema import PAID_AT
from cardlens.session import ensure_parallelism, pin, create_small_df
from cardlens.sources.folders import Folder, VersionedOutput
from cardlens.sources.payments_table import PaymentsTable

log = logging.getLogger(__name__)

CURRENT, CANDIDATE = "current", "candidate"


def retrain_and_promote(
    feed: DataFrame,
    table: PaymentsTable,
    models: VersionedOutput,
    trained_on: int,
    cutoff: datetime,
    run_date: date,
    partitions: int | None = None,
) -> Folder:
    """Upsert ``feed``, retrain on payments before ``cutoff`` and keep the model with the higher F1.

    The latest version of ``models`` is the current model, trained on table version ``trained_on``.
    Both models are evaluated on payments at or after ``cutoff`` whose ids are not in that table
    version; a tie keeps the current model. The selected model is published as the next version
    along with the comparison and the candidate, so scoring loads the previous model until the
    job completes.
    """
    upsert_feed(feed, table)
    payments = table.read()
    current_folder = models.latest()
    is_before_cutoff = F.col(PAID_AT) < clock.wall_clock(cutoff)
    encoder = FeatureEncoder.fit(payments, run_date)
    train_df = pin(
        filter_complete_rows(
            encoder.encode(
                ensure_parallelism(payments).filter(is_before_cutoff), keep=[]
            )
        )
    )
    training_set = TrainingSet.of(train_df, partitions)
    holdout = _filter_unseen_payments(
        payments.filter(~is_before_cutoff), table.read(as_of=trained_on)
    )

    with models.publish() as staging:
        save_scorer(
            Scorer(encoder, fit_forest(training_set)),
            training_set.sizes.total,
            staging / CANDIDATE,
        )
        folders = {CURRENT: current_folder, CANDIDATE: staging / CANDIDATE}
        scorers = {name: Scorer.load(folder) for name, folder in folders.items()}
        n_train = {
            name: folders[name].read(ROW_COUNTS_TABLE).first().n_train
            for name in folders
        }
        score_logs = (
            _build_score_log(name, scorer, holdout) for name, scorer in scorers.items()
        )
        scores = staging.write(SCORES_TABLE, union_all(score_logs))
        all_fitted = all(scorer.classifier.model for scorer in scorers.values())
        selected_name, comparison = _compare_models(
            scores, n_train if all_fitted else {}
        )
        save_scorer(scorers[selected_name], n_train[selected_name], staging)
        importances = feature_importances(
            staging.spark, scorers[selected_name].classifier
        )
        staging.write_all({COMPARISON_TABLE: comparison, IMPORTANCES: importances})
    log.info("the %s forest is in use", selected_name)
    return models.latest()


def _filter_unseen_payments(payments: DataFrame, seen: DataFrame) -> DataFrame:
    """Return labelled payments whose id is non-null and does not appear in ``seen``."""
    required_cols = ["trans_num", "is_fraud"]
    payments = pin(
        payments.dropna(subset=required_cols).select(*required_cols, *FEATURE_INPUTS)
    )
    payment_ids = payments.select("trans_num").distinct()
    seen_ids = skew_aware_join(
        seen.select("trans_num"), payment_ids, "trans_num", "semi"
    )
    return pin(skew_aware_join(payments, pin(seen_ids.distinct()), "trans_num", "anti"))


def _build_score_log(model_name: str, scorer: Scorer, holdout: DataFrame) -> DataFrame:
    scores = scorer.score(holdout, keep=["trans_num"]).filter("scored")
    metadata_cols = {"model": F.lit(model_name), "split": F.lit("test")}
    return scores.withColumnRenamed("is_fraud", "label").withColumns(metadata_cols)


def _compare_models(
    scores: DataFrame, n_train: dict[str, int]
) -> tuple[str, DataFrame]:
    """Return the selected model's name and a comparison table.

    The table has one row per model in ``n_train``, even if the holdout set is empty.
    """
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    metrics = pin(
        create_small_df(
            scores.sparkSession, n_train.items(), "model string, n_train bigint"
        )
        .join(verdicts.evaluate_test_split(scores), "model", "left")
        .fillna(0, ["tn", "fp", "fn", "tp", "f1"])
    )
    f1 = dict(metrics.select("model", "f1").collect())
    selected_name = CANDIDATE if f1 and f1[CANDIDATE] > f1[CURRENT] else CURRENT
    return selected_name, metrics.select(
        "model",
        "n_train",
        (tn + fp + fn + tp).alias("n_holdout"),
        (fn + tp).alias("holdout_frauds"),
        tp,
        fp,
        "f1",
        "roc_auc",
        (F.col("model") == selected_name).alias("in_use"),
    )
