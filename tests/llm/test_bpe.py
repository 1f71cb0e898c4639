"""Test BPE encoding against tiktoken and check that decoding round-trips exactly."""

import random
from string import ascii_letters

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardlens.llm.bpe import Vocabulary
from cardlens.llm.queries import STANDARD_VOCABULARY
from cardlens.llm.tokenizing import SPLIT_PATTERN, encode_documents, split
from cardlens.session import create_small_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

EDGE_CASE_CHARS = "  \n\t\r'stlreaaA1.!é日🙂\x00\x1c\x85\xa0 　́﻿"
SINGLE_BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(STANDARD_VOCABULARY)


def build_tiktoken_encoder(vocabulary):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **options).encode_ordinary


@pytest.mark.parametrize("common_words", [0, 300, 10**6])
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, common_words):
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks]
    texts = ["".join(rng.choices(tokens, k=60)) for _ in range(150)]
    texts += ["".join(rng.choices(EDGE_CASE_CHARS, k=80)) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "I'LL say we'll",
        "a" * 20_001,
        "so long " * 50_000,
    ]
    texts += [
        "".join(rng.choices(letters, k=60_000))
        for letters in (ascii_letters, "日本語の文字")
    ]
    encoded_df = encode_documents(documents(spark, texts), vocabulary, common_words)
    rows = vocabulary.decode(encoded_df).collect()
    reference_encoder = build_tiktoken_encoder(vocabulary)
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.ids, row.decoded) == (
            reference_encoder(row.text or ""),
            (row.text or "").encode(),
        )


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(
    spark, vocabulary
):
    df = create_small_df(
        spark, [(1, "to be")] * 2 + [(None, "to be")], "id long, text string"
    )
    df = df.withColumns({"ids": F.lit("x"), "word": F.lit("mine")})
    actual = [(row.ids, row.word) for row in encode_documents(df, vocabulary).collect()]
    assert actual == [(build_tiktoken_encoder(vocabulary)("to be"), "mine")] * 3
    assert encode_documents(df.limit(0), vocabulary).collect() == []
    assert encode_documents(documents(spark, [None]), vocabulary).first().ids == []


def test_plan_has_no_shuffle_or_inlined_lookup_tables(spark, vocabulary, capsys):
    df = spark.range(100).select(F.col("id").cast("string").alias("text"))
    vocabulary.decode(encode_documents(df, vocabulary)).explain()
    plan = capsys.readouterr().out
    assert len(plan) < 20_000 and "Exchange" not in plan
    assert plan.count("transform(array(Subquery") == 2 and plan.count("draft(") == 1


def test_rejects_unknown_ids_and_invalid_vocabularies(spark, vocabulary):
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        vocabulary.decode(
            create_small_df(spark, [([10**6],)], "ids array<int>")
        ).collect()
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="ranks before one of its parts"):
        Vocabulary(SINGLE_BYTE_VOCABULARY | {b"abc": 256, b"ab": 257}).encode(
            spark.range(1), F.lit(["abc"])
        )


def test_token_unreachable_by_merges_only_matches_whole_words(spark):
    custom_vocabulary = Vocabulary(
        SINGLE_BYTE_VOCABULARY | {b"aa": 256, b"xyz": 257, b"aaa": 100_000}
    )
    for row in encode_documents(
        documents(spark, ["xyz", "xyzaaaaa"]), custom_vocabulary
    ).collect():
        assert row.ids == build_tiktoken_encoder(custom_vocabulary)(row.text)


@given(st.lists(st.text(EDGE_CASE_CHARS), min_size=1))
@settings(deadline=None, database=None, max_examples=300)
def test_chunked_split_matches_full_text_regex_split(texts):
    words = split(pa.array(texts))
    actual = pa.ListArray.from_arrays(words.offsets, words.distinct.take(words.codes))
    assert actual.to_pylist() == [regex.findall(SPLIT_PATTERN, text) for text in texts]
