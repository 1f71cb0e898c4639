"""Test classification metrics against hand-computed values, brute force and MLlib."""

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardlens.operators import casework, curves, verdicts
from tests.builders import (
    assert_same_rows,
    collect_column,
    payments,
    collect_rows,
    scores,
)


def build_score_rows(*pairs, **overrides):
    return [
        {"label": label, "fraud_probability": score, **overrides}
        for label, score in pairs
    ]


def test_roc_auc_counts_ties_as_half(spark):
    pairs = (
        (False, 0.1),
        (False, 0.5),
        (True, 0.5),
        (True, 0.9),
        (None, 0.2),
        (True, float("nan")),
    )
    assert collect_rows(curves.roc_auc(scores(spark, *build_score_rows(*pairs)))) == [
        ("m", "test", 2, 2, 0.875)
    ]


def test_roc_auc_is_null_for_single_class(spark):
    assert collect_column(
        curves.roc_auc(scores(spark, *build_score_rows((True, 0.5)))), "roc_auc"
    ) == [None]


def test_roc_auc_matches_brute_force_and_mllib(spark, any_size):
    rng = random.Random(5)
    pairs = [(rng.random() < 0.3, round(rng.random(), 2)) for _ in range(400)]
    scores_df = scores(spark, *build_score_rows(*pairs))
    pairwise_outcomes = [
        (fraud_score > legitimate_score) + (fraud_score == legitimate_score) / 2
        for is_fraud, fraud_score in pairs
        if is_fraud
        for other_is_fraud, legitimate_score in pairs
        if not other_is_fraud
    ]
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="fraud_probability", numBins=0
    )
    auc = curves.roc_auc(scores_df).first().roc_auc
    assert auc == pytest.approx(
        sum(pairwise_outcomes) / len(pairwise_outcomes), abs=1e-12
    )
    assert auc == pytest.approx(
        evaluator.evaluate(scores_df.withColumn("label", F.col("label").cast("double")))
    )


def test_fraud_metrics_are_zero_without_positive_predictions(spark):
    scores_df = scores(
        spark,
        *({"label": label, "prediction": False} for label in [False] * 3 + [True]),
    )
    assert_same_rows(
        verdicts.class_report(scores_df).drop("model", "split"),
        [
            ("legitimate", 0.75, 1.0, 6 / 7, 3),
            ("fraud", 0.0, 0.0, 0.0, 1),
            ("accuracy", 0.75, 0.75, 0.75, 4),
            ("macro avg", 0.375, 0.5, 3 / 7, 4),
            ("weighted avg", 0.5625, 0.75, 9 / 14, 4),
        ],
    )


def test_best_threshold_prefers_higher_value_on_tie(spark):
    train_rows = build_score_rows(
        (True, 0.9), (False, 0.8), (False, 0.7), (True, 0.6), split="train"
    )
    test_rows = build_score_rows((True, 0.9), (False, 0.6))
    assert_same_rows(
        curves.find_best_threshold(scores(spark, *train_rows, *test_rows)),
        [("m", 0.9, 2 / 3, 1.0, 1.0, 1.0, 2 / 3)],
    )


def test_calibration_assigns_probability_one_to_last_bin(spark):
    scores_df = scores(
        spark, *build_score_rows((True, 1.0), (True, 0.3), (True, 0.0), (True, 1.5))
    )
    assert sorted(collect_column(curves.compute_calibration(scores_df), "bin")) == [
        0,
        3,
        9,
    ]


def test_review_queue_deduplicates_payments_and_keeps_unmatched_scores(spark, any_size):
    scores_df = scores(
        spark,
        *build_score_rows((None, 0.2), (None, 0.9), trans_num="twice"),
        *build_score_rows((None, 0.5), trans_num="unknown"),
        *build_score_rows((None, 0.1), trans_num="too low"),
    )
    duplicates = [(None, 1), (5, 3), (5, 2), (5, None), (4, 1)]
    payments_df = payments(
        spark,
        *(
            {"trans_num": "twice", "amt": amt, "cc_num": cc_num}
            for amt, cc_num in duplicates
        ),
    )
    assert_same_rows(
        casework.build_review_queue(scores_df, payments_df, length=2).drop(
            "model", "week_start"
        ),
        [(1, "twice", 0.9, 2, 5), (2, "unknown", 0.5, None, None)],
    )
