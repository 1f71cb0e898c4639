"""Test source mixing against a reference water-filling implementation and check its invariants."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from cardlens.llm.mixing import mix_sources, repeat_documents
from cardlens.session import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, words_of

SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes, weights, budget, max_epochs):
    targets, uncapped = {}, dict(weights)
    while True:
        shares = {
            name: budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        over_cap = [
            name for name in uncapped if shares[name] > max_epochs * sizes[name]
        ]
        if not over_cap:
            return targets | shares
        for name in over_cap:
            targets[name] = max_epochs * sizes[name]
            budget -= targets[name]
            del uncapped[name]


def test_targets_match_water_filling_and_are_met_within_tolerance(spark, any_size):
    rng = random.Random(0)
    names = ["", "B", "a", "hot", "src10", "src2", "void", "～", "🙂", None]
    sources = rng.choices(names, [1, 8, 3, 30, 9, 5, 0, 2, 7, 4], k=1_500)
    rows = [("word " * rng.randrange(40), source) for source in sources]
    rows += [(text, "a") for text in EDGE_CASE_TEXTS] + [(None, "void")]
    sizes = defaultdict(int)
    for text, source in rows:
        sizes[source] += len(words_of(text))
    weights = dict(zip(names, cycle([3, 1, 2])))
    targets = compute_expected_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)

    df = create_small_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA
    )
    mix_rows = mix_sources(df, [3, 1, 2], budget_share=1.5).collect()
    sampled_sizes = Counter()
    assert len(mix_rows) == len(rows)
    for row in mix_rows:
        assert (row.size, row.source_size) == (
            len(words_of(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source]) and 0 <= row.copies <= 2
        sampled_sizes[row.source] += row.size * row.copies
    assert all(abs(sampled_sizes[name] - targets[name]) <= 39 / 2 for name in names)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = create_small_df(
        spark, [(doc_id, "a b", "only") for doc_id in range(200)], SCHEMA
    )
    baseline = collect_by_doc_id(mix_sources(df, [1], 0.5), "copies")
    assert sum(copies for (copies,) in baseline.values()) == 100
    assert (
        collect_by_doc_id(mix_sources(df.repartition(7), [1], 0.5), "copies")
        == baseline
    )
    assert collect_by_doc_id(mix_sources(df, [1], 0.5, seed=1), "copies") != baseline


def test_handles_named_weights_unreachable_budget_and_edge_case_rows(spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (None, "b " * 200_000, None),
        (3, "c", "unlisted"),
    ]
    df = create_small_df(spark, rows, SCHEMA)
    df = df.withColumns({name: F.lit("mine") for name in ("key", "row", "lot", "Size")})
    repeated_df = repeat_documents(
        mix_sources(df, {"x": 1, None: 5}, 10.0, max_epochs=3)
    )
    actual = Counter(map(tuple, repeated_df.select("doc_id", "size", "key").collect()))
    assert actual == {(1, 1, "mine"): 6, (None, 200_000, "mine"): 3}
    assert mix_sources(df.limit(0), [1]).count() == 0
