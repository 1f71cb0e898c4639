"""Test the language model against brute-force counts, probability invariants and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.llm import parcels, seating
from cardlens.llm.gibbs import ChainConfig
from cardlens.llm.language_model import PitmanYorModel
from cardlens.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    words_of,
)


def tokens_of(text):
    return [*words_of(ascii_lower(text)), None]


def generate_markov_texts(seed, count):
    """Generate texts from a Markov chain in which each word has two likely successors."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [rng.randrange(40)]
        for _ in range(rng.randrange(60)):
            likely_successor = (words[-1] * 7 + rng.randrange(2)) % 40
            words.append(likely_successor if rng.random() < 0.9 else rng.randrange(150))
        texts.append(" ".join(rng.choice("wW") + str(word) for word in words))
    return texts


TRAINING_TEXTS = [*generate_markov_texts(0, 200), *EDGE_CASE_TEXTS, "w1 w7 " * 3_000]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model that broadcasts few words, so most need a lookup as in a large corpus."""
    return PitmanYorModel.fit(documents(spark, TRAINING_TEXTS), common_words=16)


def test_counts_and_base_scores_match_brute_force(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokens_of(text))
    texts = [
        *TRAINING_TEXTS,
        *generate_markov_texts(1, 30),
        "never seen before",
        "w3 " * 300_000,
    ]
    actual = collect_by_doc_id(
        model.score(documents(spark, texts)), "n_tokens", "n_known", "base_score"
    )
    assert (model.franchise.tokens, model.franchise.vocabulary) == (
        counts.total(),
        len(counts),
    )
    for doc_id, tokens in enumerate(map(tokens_of, texts)):
        probs = [
            (counts[token] + 1) / (counts.total() + len(counts) + 1) for token in tokens
        ]
        n_known = sum(token in counts for token in tokens)
        base_score = sum(map(math.log10, probs))
        assert actual[doc_id] == pytest.approx(
            (len(tokens), n_known, base_score), rel=1e-10
        )


def test_model_outperforms_base_distribution_on_held_out_text(spark, model):
    scored_df = model.score(documents(spark, generate_markov_texts(2, 100)))
    score, base_score = scored_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert 0.6 * base_score < score < 0


def test_text_probabilities_sum_to_one(spark):
    training_texts = ["", "", "a", "a", "a a", "a a a", "a", ""] * 5
    model = PitmanYorModel.fit(
        documents(spark, training_texts), ChainConfig(strength=1.0, samples=2)
    )
    texts = [
        " ".join("a" if bitmask >> i & 1 else "unknown" for i in range(length))
        for length in range(13)
        for bitmask in range(2**length)
    ]
    scored_df = model.score(documents(spark, texts))
    assert scored_df.agg(F.sum(F.pow(10, "score"))).first()[0] == pytest.approx(
        1, abs=1e-4
    )


def test_scores_are_independent_of_partitioning_and_shuffle_routing(
    spark, model, monkeypatch
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 1)
    refit_model = PitmanYorModel.fit(
        documents(spark, TRAINING_TEXTS).repartition(7), common_words=16
    )
    df = documents(spark, generate_markov_texts(3, 20))
    expected, actual = (
        sorted(lm.score(df).select("score").collect()) for lm in (model, refit_model)
    )
    assert np.allclose(expected, actual, rtol=1e-12)


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(
    spark, model
):
    rows = [(1, "w1 w7"), (1, "w1 w7"), (2, "w1 w7"), (None, "w1")]
    df = create_small_df(spark, rows, "doc_id long, text string").withColumn(
        "score", F.lit("x")
    )
    actual = collect_by_doc_id(model.score(df), "n_tokens", "score")
    assert actual.keys() == {1, 2} and actual[1] == pytest.approx(actual[2])
    assert model.score(df.limit(0)).count() == 0
    untrained_model = PitmanYorModel.fit(df.limit(0), ChainConfig(burn_in=0, samples=1))
    assert collect_by_doc_id(
        untrained_model.score(df), "n_known", "base_score", "score"
    )[2] == (0, 0, 0)


def enumerate_table_count_distribution(customers, odds, discount):
    """Compute the table count distribution by enumerating all Chinese restaurant process seatings."""
    seatings = [((1,), 1.0)]
    for _ in range(customers - 1):
        new_table_seatings = [
            ((*sizes, 1), weight * odds) for sizes, weight in seatings
        ]
        seatings = new_table_seatings + [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - discount))
            for sizes, weight in seatings
            for i, size in enumerate(sizes)
        ]
    weights = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    return weights / weights.sum()


@pytest.mark.parametrize(("customers", "odds"), [(1, 2.0), (2, 0.1), (7, 1.5)])
def test_sampled_table_counts_match_exact_conditional_distribution(customers, odds):
    rng = np.random.default_rng(0)
    num_samples = 50_000
    table_counts = seating.sample_table_counts(
        np.full(num_samples, customers), np.full(num_samples, odds), 0.7, rng
    )
    observed = np.bincount(table_counts, minlength=customers + 1) / num_samples
    assert observed == pytest.approx(
        enumerate_table_count_distribution(customers, odds, 0.7), abs=0.01
    )


@pytest.mark.parametrize("odds", [0.01, 3.0, 100.0, 5_000.0])
def test_asymptotic_sampler_matches_exact_sampler_at_cutoff(monkeypatch, odds):
    args = np.full(4_000, 512), np.full(4_000, odds), 0.75, np.random.default_rng(0)
    exact_samples = seating.sample_table_counts(*args)
    monkeypatch.setattr(seating, "TABULATED_CUSTOMERS", 511)
    assert seating.sample_table_counts(*args).mean() == pytest.approx(
        exact_samples.mean(), rel=0.03
    )
