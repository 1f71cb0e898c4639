"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.llm import frames, near_dedup
from cardlens.llm.components import connected_components
from cardlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from cardlens.llm.shingles import minhash_signature
from cardlens.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    generate_random_text,
    words_of,
)


def brute_force_near_dedup(texts, threshold_pct):
    def build_shingles(words):
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [build_shingles(words_of(ascii_lower(text))) for text in texts]
    component_ids = list(range(len(texts)))
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        if shingles_a and 100 * len(shingles_a & shingles_b) >= threshold_pct * len(
            shingles_a | shingles_b
        ):
            low, high = sorted([component_ids[a], component_ids[b]])
            component_ids = [low if label == high else label for label in component_ids]
    return {
        i: (len(shingle_sets[i]), label, label == i)
        for i, label in enumerate(component_ids)
    }


def generate_near_duplicates():
    """Generate variants of a few texts, many near the threshold, and a long chain of cumulative edits."""
    rng = random.Random(0)

    def mutate_text(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(0, len(words), 10)] = rng.choice(["x", "y"])
        return " ".join(words)

    texts = [generate_random_text(rng, 100)]
    for _ in range(40):
        texts.append(mutate_text(texts[-1], 1))
    for num_words, num_variants in ((90, 120), (200, 40), (60, 10), (130, 2)):
        original = generate_random_text(rng, num_words)
        texts += [mutate_text(original, rng.randint(1, 4)) for _ in range(num_variants)]
    texts += [generate_random_text(rng, 50) for _ in range(20)] + [
        texts[0].upper().replace(" ", "\n\t")
    ] * 100
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  b c",
        "a b c d",
        "É",
        "é",
        "la " * 5,
        "la " * 9,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "block"), [(85, 16), (80, 512)])
def test_groups_match_brute_force(spark, monkeypatch, percent, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
    texts = generate_near_duplicates()
    result_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(percent / 100)
    )
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, percent)


def test_skips_pairwise_comparison_for_documents_sharing_only_a_template(
    spark, monkeypatch
):
    rng = random.Random(2)
    candidate_dfs = []
    original_verify = near_dedup._verify
    template = generate_random_text(rng, 100)
    texts = [
        f"{template} {generate_random_text(rng, rng.randint(15, 25))}"
        for _ in range(400)
    ]
    texts += [f"{text} twin" for text in texts[:40]] + [
        f"{template} {generate_random_text(rng, 8)}" for _ in "ab"
    ]
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(
        near_dedup,
        "_verify",
        lambda *args: candidate_dfs.append(args[0]) or original_verify(*args),
    )
    result_df = near_duplicate_groups(documents(spark, texts), SimilarityConfig(0.85))
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 85)
    assert sum(df.count() for df in candidate_dfs) < 3 * len(texts)


def test_pairs_just_below_threshold_are_compared_once(spark, monkeypatch):
    rng = random.Random(3)
    candidate_dfs = []
    original_verify = near_dedup._verify
    prefixes = [generate_random_text(rng, 100) for _ in range(30)]
    texts = [
        f"{prefix} {generate_random_text(rng, 12)}" for prefix in prefixes for _ in "ab"
    ]
    monkeypatch.setattr(
        near_dedup,
        "_verify",
        lambda *args: candidate_dfs.append(args[0]) or original_verify(*args),
    )
    result_df = near_duplicate_groups(documents(spark, texts), SimilarityConfig(0.85))
    assert collect_by_doc_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force_near_dedup(texts, 85)
    assert sum(df.count() for df in candidate_dfs) == len(texts)


def test_threshold_is_exact_and_long_texts_are_not_truncated(spark):
    words = generate_random_text(random.Random(1), 200_000, 10**6).split()
    spans = [
        (0, 104),
        (0, 89),
        (200, 304),
        (200, 288),
        (0, 200_000),
        (0, 190_000),
        (0, 100_000),
    ]
    texts = [" ".join(words[start:end]) for start, end in spans]
    actual = collect_by_doc_id(
        near_duplicate_groups(documents(spark, texts), SimilarityConfig(0.85)),
        "component_id",
    )
    assert [actual[doc_id][0] for doc_id in range(7)] == [0, 0, 2, 3, 4, 4, 6]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (2, "a b"),
        (2, "c"),
        (3, "c"),
        (4, None),
    ]
    df = create_small_df(spark, rows, "doc_id long, text string").withColumn(
        "kept", F.lit("mine")
    )
    actual = Counter(
        (row.doc_id, row.kept) for row in drop_near_duplicates(df).collect()
    )
    assert actual == {(1, "mine"): 2, (None, "mine"): 1, (4, "mine"): 1}
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_exact_dedup_and_lsh_banding_run_once_for_edge_case_rows(
    spark, as_if_large, monkeypatch, capsys
):
    original_pin = frames.pin
    monkeypatch.setattr(frames, "pin", lambda df: df.explain() or original_pin(df))
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (2, "a b"),
        (2, "c"),
        (3, "c"),
        (4, None),
    ]
    df = create_small_df(spark, [*rows, (5, ""), (6, " ")], "doc_id long, text string")
    groups = near_duplicate_groups(df).collect()
    actual = Counter((row.doc_id, row.component_id) for row in groups)
    singletons = {(doc_id, doc_id): 1 for doc_id in (None, 4, 5, 6)}
    assert actual == {(1, 1): 2, (2, 1): 2, (3, 1): 1, **singletons}
    plans = capsys.readouterr().out
    assert plans.count("Join [fingerprint") == plans.count("explode(bands") == 1


def test_skewed_band_is_fully_counted_in_separate_branch(spark, as_if_large, capsys):
    rows = [(doc_id, -1) for doc_id in range(5, 105)] + [
        (7, -2),
        (3, -2),
        (9, -3),
        (9, -3),
    ]
    unique_band_rows = [(doc_id, doc_id) for doc_id in range(100)]
    buckets_df = near_dedup._find_band_collisions(
        create_small_df(spark, rows + unique_band_rows, "doc_id long, band long")
    )
    expected = {-1: (100, 5), -2: (2, 3), -3: (2, 9)}
    assert sorted(map(tuple, buckets_df.collect())) == sorted(
        row + expected[row[1]] for row in rows
    )
    buckets_df.explain()
    assert "Union" in capsys.readouterr().out


def test_minhash_match_rate_approximates_jaccard_similarity():
    unions = [np.arange(100) + 1_000 * trial for trial in range(300)]
    matches = np.array(
        [
            minhash_signature(union[:90], 160) == minhash_signature(union[10:], 160)
            for union in unions
        ]
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.reshape(-1, 5, 32).all(axis=1).mean() == pytest.approx(
        0.8**5, abs=0.02
    )


def test_connected_components_on_path_and_star_graphs(spark, as_if_large):
    path = random.Random(0).sample(range(60), 60)
    edges = [sorted(pair, reverse=True) for pair in pairwise(path)]
    edges += [(999, leaf) for leaf in range(100, 200)]
    actual = connected_components(
        create_small_df(spark, edges, "high long, low long")
    ).collect()
    expected = [(node, 0) for node in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 999]
    ]
    assert sorted(map(tuple, actual)) == expected
