"""Tests for byte-level and word-level substring deduplication against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from cardlens.llm import parcels, segments, shelves, suffix_dedup
from cardlens.llm.arrays import combine_hashes
from cardlens.llm.substring_dedup import remove_repeated_passages, top_symbols
from cardlens.llm.suffix_dedup import longest_previous_factors, remove_later_copies
from cardlens.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_overlapping_texts,
    generate_random_text,
    words_of,
)


def find_covered_spans(covered):
    spans, start = [], 0
    for is_covered, run in groupby(covered):
        end = start + len(list(run))
        spans += [(start, end)] * is_covered
        start = end
    return spans


def brute_force_later_duplicates(texts, width):
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        content = (text or "").encode()
        covered = [False] * len(content)
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                covered[start : start + width] = [True] * width
            seen.add(content[start : start + width])
        deduped = bytes(
            byte for byte, is_dup in zip(content, covered, strict=True) if not is_dup
        )
        expected[doc_id] = (
            len(content),
            sum(covered),
            find_covered_spans(covered),
            deduped,
        )
    return expected


def brute_force_repeated_passages(texts, width):
    def get_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(ngram for text in texts for ngram in get_ngrams(words_of(text)))
    expected = {}
    for doc_id, words in enumerate(map(words_of, texts)):
        covered = [False] * len(words)
        for start, ngram in enumerate(get_ngrams(words)):
            if counts[ngram] > 1:
                covered[start : start + width] = [True] * width
        deduped = " ".join(
            word for word, is_dup in zip(words, covered, strict=True) if not is_dup
        )
        expected[doc_id] = (
            len(words),
            sum(covered),
            find_covered_spans(covered),
            deduped,
        )
    return expected


@pytest.fixture
def cramped(monkeypatch):
    """Simulate a large corpus: many buckets, indirect routing, small batches and skewed anchors."""
    monkeypatch.setattr(shelves, "BYTES_PER_SHELF", 4_000)
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 1)
    monkeypatch.setattr(segments, "SENDERS_PER_LANE", 6)
    monkeypatch.setattr(suffix_dedup, "SEGMENTS_PER_LANE", 6)
    monkeypatch.setattr(shelves, "_WINDOWS_AT_ONCE", 150)


@pytest.mark.parametrize("width", [1, 7, 100])
def test_remove_later_copies_matches_brute_force(spark, cramped, width):
    texts = generate_overlapping_texts(width, 120) + EDGE_CASE_TEXTS
    result_df = remove_later_copies(documents(spark, texts), width)
    actual = collect_by_doc_id(result_df, "n_bytes", "n_removed", "spans", "kept")
    assert actual == brute_force_later_duplicates(texts, width)


@pytest.mark.parametrize("width", [1, 6, 35])
def test_remove_repeated_passages_matches_brute_force(spark, cramped, width):
    texts = generate_overlapping_texts(width, 150) + EDGE_CASE_TEXTS
    result_df = remove_repeated_passages(documents(spark, texts), width)
    actual = collect_by_doc_id(result_df, "n_words", "n_removed", "spans", "text")
    assert actual == brute_force_repeated_passages(texts, width)


def test_very_long_texts_are_not_truncated(spark):
    long_text = generate_random_text(random.Random(0), 150_000)
    texts = [long_text, long_text[-400:], "a" * 300_000, "la " * 150_000]
    df = documents(spark, texts)
    actual = collect_by_doc_id(
        remove_later_copies(df), "n_bytes", "n_removed", "spans", "kept"
    )
    assert actual == brute_force_later_duplicates(texts, 100)
    actual = collect_by_doc_id(
        remove_repeated_passages(df), "n_words", "n_removed", "spans", "text"
    )
    assert actual == brute_force_repeated_passages(texts, 35)


@pytest.mark.parametrize(
    ("operator", "first_is_kept"),
    [(remove_later_copies, True), (remove_repeated_passages, False)],
)
def test_duplicate_rows_null_ids_column_collisions_and_empty_input(
    spark, operator, first_is_kept
):
    unique_text = generate_random_text(random.Random(1), 50)
    shared_text = generate_random_text(random.Random(2), 50)
    rows = [
        (7, unique_text),
        (7, unique_text),
        (7, " " + unique_text),
        (None, unique_text),
    ]
    rows += [
        (-(2**63), shared_text),
        (2**63 - 1, shared_text),
        (2**63 - 1, shared_text),
    ]
    df = create_small_df(spark, rows, "doc_id long, text string")
    df = df.withColumns(
        {name: F.lit("x") for name in ("bucket", "records", "n_removed")}
    )
    actual = Counter((row.doc_id, row.n_removed == 0) for row in operator(df).collect())
    assert actual == {
        (7, True): 3,
        (None, True): 1,
        (-(2**63), first_is_kept): 1,
        (2**63 - 1, False): 2,
    }
    assert operator(df.limit(0)).count() == 0


@given(st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=60))
@settings(deadline=None, database=None)
def test_longest_previous_factors_match_brute_force(text):
    prefixes = sliding_window_view(np.array(text, np.uint8), 4).copy()
    expected = [
        max(
            (np.cumprod(previous == prefix).sum() for previous in prefixes[:i]),
            default=0,
        )
        for i, prefix in enumerate(prefixes)
    ]
    assert longest_previous_factors(prefixes).tolist() == expected


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=50)] * 3)
@settings(deadline=None, database=None, max_examples=300)
def test_window_top_symbol_is_independent_of_context(prefix, window, suffix):
    _, (expected,) = top_symbols(combine_hashes(np.array(window), 1), len(window))
    starts, symbols = top_symbols(
        combine_hashes(np.array(prefix + window + suffix), 1), len(window)
    )
    assert symbols[np.searchsorted(starts, len(prefix), "right") - 1] == expected
