"""Test the quality classifier's held-out accuracy and calibration."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.llm.network import best_temperature, fit_calibrated
from cardlens.llm.quality import QualityClassifier
from cardlens.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(count):
    """Yield synthetic (text, label) pairs, about half corrupted by symbols, uppercasing or repetition."""
    rng = random.Random(0)
    corruptions = [
        lambda text: text.replace(" ", "$$$ "),
        lambda text: text.upper(),
        lambda text: " ".join([text[:40]] * 12),
    ]
    for _ in range(count):
        text = generate_random_text(rng, rng.randint(30, 150), 300)
        yield (text, 1) if rng.random() < 0.5 else (rng.choice(corruptions)(text), 0)


@pytest.fixture(scope="module")
def corpus():
    return list(generate_labelled_texts(400))


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    labels = [(doc_id, quality) for doc_id, (_, quality) in enumerate(corpus[:250])]
    labels += [
        (0, None),
        (1, 7),
        (2, 1 - corpus[2][1]),
        (None, 1),
        (10**6, 0),
        labels[3],
    ]
    df = documents(spark, [text for text, _ in corpus] + EDGE_CASE_TEXTS)
    return QualityClassifier.fit(
        df, create_small_df(spark, labels, LABEL_SCHEMA), max_training_rows=200
    )


def test_classifies_held_out_documents_accurately(spark, corpus, classifier):
    texts, labels = zip(*corpus[250:], strict=True)
    predictions = collect_by_doc_id(
        classifier.score(documents(spark, texts)), "predicted"
    )
    assert (
        np.mean(
            [predictions[doc_id] == (quality,) for doc_id, quality in enumerate(labels)]
        )
        >= 0.97
    )


def test_score_depends_only_on_full_text(spark, classifier):
    clean_text = generate_random_text(random.Random(1), 100, 300)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, clean_text + " w1$$$ w2$$$" * 100_000),
    ]
    rows += [(3, text) for text in EDGE_CASE_TEXTS]
    df = create_small_df(spark, rows, "doc_id long, text string")
    scored_rows = classifier.score(
        df.withColumns({"score": F.lit("x"), "lot": F.lit("y")})
    ).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert (
        len({round(row.score, 9) for row in scored_rows if row.text == clean_text}) == 1
    )
    assert {(row.doc_id, row.predicted) for row in scored_rows} >= {
        (1, 1),
        (None, 1),
        (2, 0),
    }
    assert classifier.score(df.limit(0)).count() == 0


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    df = documents(spark, EDGE_CASE_TEXTS)
    model = QualityClassifier.fit(
        df.limit(9 * len(labels)), create_small_df(spark, labels, LABEL_SCHEMA)
    )
    assert [row.score for row in model.score(df).collect()] == pytest.approx(
        [score] * 7
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_network_learns_noisy_xor_with_calibrated_probabilities():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (4_000, 2))
    true_probs = np.where(features.prod(axis=1) > 0, 0.9, 0.1)
    network = fit_calibrated(
        features, (rng.random(len(true_probs)) < true_probs).astype(float)
    )
    assert network.probabilities(features) == pytest.approx(true_probs, abs=0.04)
