"""Test that depth tuning reuses one deep forest for smaller depths, using synthetic data."""

import random
from datetime import date

import pytest

from cardlens.models import experiments
from cardlens.models.classifiers import fit_forest
from cardlens.models.experiments import Holdout
from tests.builders import NOON, RUN_DATE, payments, collect_rows


def generate_noisy_payment(rng: random.Random) -> dict:
    amount = rng.randrange(1000)
    return {
        "at": NOON.replace(hour=rng.randrange(24)),
        "dob": date(rng.randrange(1940, 2000), 1, 1),
        "category": rng.choice("abcde"),
        "gender": rng.choice("MF"),
        "city_pop": rng.randrange(10_000),
        "lat": rng.randrange(30, 50),
        "amt": amount,
        "is_fraud": rng.random() < amount / 2000,
    }


@pytest.fixture(scope="module")
def holdout(spark):
    rng = random.Random(5)
    return Holdout.of(
        payments(spark, *(generate_noisy_payment(rng) for _ in range(600))), RUN_DATE
    )


def test_depth_tuning_fits_only_deepest_forest(holdout, monkeypatch):
    fitted_depths = []

    def fit_forest_spy(training, trees, max_depth):
        fitted_depths.append(max_depth)
        return fit_forest(training, trees, max_depth)

    monkeypatch.setattr(experiments, "fit_forest", fit_forest_spy)
    results_df = experiments.tune_forest_depth(holdout, depths=(3, 1, 2), trees=5)
    assert collect_rows(results_df, "max_depth", "n_validation") == [
        (1, 96),
        (2, 96),
        (3, 96),
    ]
    assert fitted_depths == [3]
