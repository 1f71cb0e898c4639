"""Test the classifiers on holdout data."""

from datetime import datetime
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.models import classifiers, experiments
from cardlens.models.classifiers import TrainingSet
from cardlens.models.experiments import Holdout
from cardlens.models.scorer import Scorer
from cardlens.plans import training
from cardlens.sources.folders import VersionedOutput
from cardlens.sources.tables import FEED, PAYMENTS
from tests.builders import (
    RUN_DATE,
    assert_same_rows,
    collect_column,
    feed,
    payments,
    collect_rows,
)

fit_small_forest = partial(classifiers.fit_forest, trees=10, max_depth=5)


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return PAYMENTS.read(spark, sample_dir)


@pytest.fixture(scope="module")
def holdout(sample):
    return Holdout.of(sample, RUN_DATE)


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    """Train all three models at full size and return the published output."""
    output = VersionedOutput(spark, str(tmp_path_factory.mktemp("models")))
    return training.train_and_compare(sample, RUN_DATE, output)


def test_all_models_exceed_minimum_auc_on_test_set(trained):
    auc_by_model = dict(
        collect_rows(trained.read(training.COMPARISON_TABLE), "model", "roc_auc")
    )
    assert (
        auc_by_model["logistic"] > 0.85
        and auc_by_model["forest"] > 0.85
        and auc_by_model["boosted"] > 0.75
    )


def test_comparison_has_consistent_row_counts_and_selects_best_f1(sample, trained):
    counts, results = trained.read(training.ROW_COUNTS_TABLE).first(), trained.read(
        training.COMPARISON_TABLE
    )
    assert counts.model_rows + counts.left_out == sample.count()
    assert counts.n_test == -(-counts.model_rows // 5)
    results = results.collect()
    for result in results:
        assert (result.n_train, result.n_test) == (counts.n_train, counts.n_test)
        assert result.selected == (result.f1 == max(other.f1 for other in results))


def test_amount_and_hour_have_highest_feature_importance(trained):
    importances_df = trained.read(classifiers.IMPORTANCES).orderBy("position")
    assert collect_column(importances_df, "feature")[:2] == ["amt", "hour_of_day"]
    assert sum(collect_column(importances_df, "importance")) == pytest.approx(1)


@pytest.mark.parametrize("name", ["logistic", "forest", "boosted"])
def test_reloaded_model_reproduces_logged_scores(sample, trained, name):
    rescored_df = Scorer.load(trained, name).score(
        sample.dropna(subset="is_fraud"), keep=["idx"]
    )
    logged_df = trained.read(training.SCORES_TABLE).filter(F.col("model") == name)
    columns = "idx", "fraud_probability", "prediction"
    actual = collect_rows(rescored_df.filter("scored"), *columns)
    assert_same_rows(actual, collect_rows(logged_df, *columns))
    assert all(
        0 <= score <= 1 and prediction == (score > 0.5)
        for _, score, prediction in actual
    )


def test_logistic_regression_reports_convergence(spark, holdout, trained):
    assert trained.read(classifiers.CONVERGENCE).first().converged
    unconverged_model = holdout.fit(partial(classifiers.fit_logistic, max_iterations=2))
    assert collect_rows(classifiers.convergence_report(spark, unconverged_model)) == [
        (2, False)
    ]


@pytest.mark.parametrize("partitions", [None, 5])
def test_forest_is_independent_of_input_partitioning(holdout, partitions):
    input_dfs = holdout.train, holdout.train.repartition(7).sortWithinPartitions("amt")
    training_sets = [TrainingSet.of(df, partitions) for df in input_dfs]
    assert {
        training_set.rows.rdd.getNumPartitions() for training_set in training_sets
    } == {partitions or 1}
    assert_same_rows(
        *(
            holdout.scores(fit_small_forest(training_set))
            for training_set in training_sets
        )
    )


def test_backtest_does_not_leak_future_labels(sample):
    cutoff = datetime(2023, 7, 1)
    label = F.col("is_fraud")
    is_test_period = F.col("trans_date_trans_time") >= "2023-07-01"
    flipped_df = sample.withColumn(
        "is_fraud", F.when(is_test_period, ~label).otherwise(label)
    )
    baseline_metrics, flipped_metrics = (
        experiments.backtest(df, RUN_DATE, cutoff, fit_small_forest)
        .orderBy("month")
        .collect()
        for df in (sample, flipped_df)
    )
    assert [row.month.month for row in baseline_metrics] == [7, 8, 9, 10, 11, 12]
    assert [(row.tp, row.fp) for row in baseline_metrics] == [
        (row.fp, row.tp) for row in flipped_metrics
    ]
    assert np.mean([row.roc_auc for row in baseline_metrics if row.fraud_count]) > 0.8


def test_depth_tuning_uses_training_rows_only(holdout):
    results = experiments.tune_forest_depth(holdout, depths=(6, 1), trees=5).collect()
    assert [result.max_depth for result in results] == [1, 6]
    for result in results:
        assert result.n_fit + result.n_validation == holdout.train.count()
        assert result.f1 == 2 * result.tp / (
            result.tp + result.fp + result.validation_frauds
        )
    assert [result.selected for result in results] == [False, True]


def test_skips_training_and_scoring_without_fraud_examples(spark, output):
    published = training.train_and_compare(payments(spark, *[{}] * 6), RUN_DATE, output)
    assert published.read(training.COMPARISON_TABLE).isEmpty()
    assert published.read(classifiers.IMPORTANCES).isEmpty()
    predictions_df = Scorer.load(published).score(feed(spark, {}), keep=["delivery_id"])
    assert collect_rows(predictions_df) == [(0, False, False, None, None)]


def test_loading_untrained_model_raises(spark, output):
    published = training.train_scorer(payments(spark, {}), RUN_DATE, output)
    with pytest.raises(FileNotFoundError, match="boosted"):
        Scorer.load(published, "boosted")
