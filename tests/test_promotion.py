"""Test random forest promotion, using synthetic payments where large amounts are fraudulent."""

from datetime import timedelta
from functools import partial

import pytest

from cardlens.models import classifiers
from cardlens.models.scorer import Scorer
from cardlens.plans import promotion, training
from cardlens.sources.payments_table import PaymentsTable
from tests.builders import (
    NOON,
    RUN_DATE,
    assert_same_rows,
    feed,
    payments,
    collect_rows,
)

CUTOFF = NOON + timedelta(days=1)
fit_small_forest = partial(classifiers.fit_forest, trees=30, max_depth=2)


def build_alternating_payments(id_prefix, large_is_fraud, count, **overrides):
    """Yield alternating large and small payments that differ in several features."""
    for i in range(count):
        is_large = i % 2 == 0
        features = (
            {"amt": 900, "city_pop": 9, "gender": "M", "lat": 1} if is_large else {}
        )
        label = {"is_fraud": is_large == large_is_fraud}
        yield {"trans_num": f"{id_prefix}{i}"} | label | features | overrides


@pytest.fixture
def retrain(spark, tmp_path, output, monkeypatch):
    """Train an initial forest on inverted labels and return a function to retrain after a feed."""
    monkeypatch.setattr(promotion, "fit_forest", fit_small_forest)
    table = PaymentsTable(spark, str(tmp_path / "table"))
    table.append(payments(spark, *build_alternating_payments("old", False, 40)))
    training.train_scorer(table.read(), RUN_DATE, output, fit_small_forest)

    def run(*deliveries):
        args = feed(spark, *deliveries), table, output, 0, CUTOFF, RUN_DATE
        return promotion.retrain_and_promote(*args).read(training.COMPARISON_TABLE)

    return run


def flags_large_payments(spark, model_versions):
    large_payment_df = payments(spark, *build_alternating_payments("probe", True, 1))
    return (
        Scorer.load(model_versions.latest())
        .score(large_payment_df, keep=[])
        .first()
        .prediction
    )


def test_better_candidate_is_promoted_only_after_successful_run(spark, output, retrain):
    holdout_rows = list(build_alternating_payments("new", True, 10, at=CUTOFF))
    excluded_rows = [
        {"trans_num": "old39"},
        {"trans_num": None},
        {"amt": None},
        {"is_fraud": None},
    ]
    deliveries = [
        *build_alternating_payments("old", True, 40),
        *holdout_rows,
        *({"at": CUTOFF} | row for row in excluded_rows),
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(promotion, "feature_importances", lambda *_: 1 / 0)
        retrain(*deliveries)
    assert not flags_large_payments(spark, output)

    expected_current = ("current", 32, 10, 5, 0, 5, 0.0, 0.0, False)
    expected_candidate = ("candidate", 39, 10, 5, 5, 0, 1.0, 1.0, True)
    assert_same_rows(retrain(*deliveries), [expected_current, expected_candidate])
    assert flags_large_payments(spark, output)


def test_tie_keeps_current_model_and_saves_candidate(spark, output, retrain):
    actual = collect_rows(
        retrain(*build_alternating_payments("old", True, 40)),
        "model",
        "n_holdout",
        "roc_auc",
        "in_use",
    )
    assert_same_rows(
        actual, [("current", 0, None, True), ("candidate", 0, None, False)]
    )
    assert not flags_large_payments(spark, output)
    assert Scorer.load(output.latest() / promotion.CANDIDATE).classifier.model


def test_skips_comparison_when_candidate_has_no_fraud_examples(output, retrain):
    assert retrain(
        *build_alternating_payments("old", True, 40, is_fraud=False)
    ).isEmpty()
    assert Scorer.load(output.latest()).classifier.model
