"""Tests for the large-scale binned random forest, run on a small synthetic payments dataset."""

import random

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from cardlens.models import classifiers, trees
from cardlens.models.classifiers import Classifier, TrainingSet, fit_forest
from cardlens.models.experiments import Holdout
from cardlens.sources.folders import Folder
from tests.builders import RUN_DATE, payments, collect_rows
from tests.test_forest_depths import generate_noisy_payment


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    payments_df = payments(
        spark, *(generate_noisy_payment(rng) | {"idx": idx} for idx in range(1500))
    )
    return Holdout.of(payments_df, RUN_DATE).rows.coalesce(2).localCheckpoint()


@pytest.fixture(scope="module")
def training(rows):
    return TrainingSet.of(rows.filter("split = 'train'"), 3)


def probabilities(classifier, rows):
    return dict(collect_rows(classifier.score(rows), "idx", "fraud_probability"))


def test_reloaded_forest_preserves_scores_and_returns_null_for_missing_features(
    spark, training, rows, tmp_path
):
    model = fit_forest(training, 5, 4)
    folder = Folder(spark, str(tmp_path))
    model.save(folder)
    with_nulls_df = rows.withColumn("amt", F.when(F.col("idx") > 0, F.col("amt")))
    actual = probabilities(Classifier.load(folder, "forest"), with_nulls_df)
    assert actual == probabilities(model, rows) | {0: None}
