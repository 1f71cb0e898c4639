"""Tests for the built-in corpus queries and the pipeline on sample and edge-case tables."""

import hashlib
import re
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path
from textwrap import dedent

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardlens.llm import frames, queries
from cardlens.llm.bpe import Vocabulary
from cardlens.llm.tables import read_documents
from cardlens.session import pin, create_small_df
from cardlens.sources.folders import Folder
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id
from tests.llm.test_bpe import build_tiktoken_encoder
from tests.llm.test_repeats import (
    brute_force_later_duplicates,
    brute_force_repeated_passages,
)


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def quality(sample_dir):
    table = pq.read_table(f"{sample_dir}/labels.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["quality"].to_pylist(), strict=True)
    )


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.line_dedup, queries.LINE_DEDUP_SQL),
        (queries.top_k_inner_products, queries.TOP_K_INNER_PRODUCTS_SQL),
    ],
    ids=["line_dedup", "top_k_inner_products"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    conn = duckdb.connect()
    for name in ("documents", "embeddings"):
        conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
    result_df = query(spark, sample_dir)
    expected = conn.sql(sql)
    assert result_df.columns == expected.columns
    assert sorted(map(tuple, result_df.collect())) == sorted(expected.fetchall())


def test_dedup_digests_match_brute_force(spark, sample_dir, texts):
    expected = brute_force_later_duplicates(list(texts.values()), 100).values()
    assert sorted(
        map(tuple, queries.suffix_array_dedup(spark, sample_dir).collect())
    ) == [
        (doc_id, size, n_removed, len(spans), sha256(deduped))
        for doc_id, (size, n_removed, spans, deduped) in zip(
            texts, expected, strict=True
        )
    ]
    expected = brute_force_repeated_passages(list(texts.values()), 35).values()
    assert sorted(map(tuple, queries.substring_dedup(spark, sample_dir).collect())) == [
        (doc_id, size, n_removed, sha256(deduped))
        for doc_id, (size, n_removed, _, deduped) in zip(texts, expected, strict=True)
    ]


def test_token_digests_match_tiktoken(spark, sample_dir, texts):
    encode = build_tiktoken_encoder(Vocabulary.load(queries.STANDARD_VOCABULARY))
    assert sorted(map(tuple, queries.bpe_round_trip(spark, sample_dir).collect())) == [
        (
            doc_id,
            len(encode(text)),
            sha256(",".join(map(str, encode(text)))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]


def test_quality_scores_are_accurate_on_holdout_set(spark, sample_dir, texts, quality):
    actual = collect_by_doc_id(
        queries.quality_scores(spark, sample_dir), "held_out", "predicted"
    )
    holdout_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert (
        actual.keys() == texts.keys()
        and {i for i in actual if actual[i][0]} == holdout_ids
    )
    is_correct = [
        actual[doc_id][1] == quality[doc_id] for doc_id in holdout_ids & quality.keys()
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_language_model_outperforms_base_model_on_holdout_set(spark, sample_dir, texts):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


@pytest.mark.parametrize("query", [queries.line_dedup, queries.source_mix])
def test_query_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, monkeypatch, query
):
    step_dfs = []
    monkeypatch.setattr(frames, "pin", lambda df: step_dfs.append(df) or pin(df))
    step_dfs.append(query(spark, sample_dir))
    for step_df in step_dfs:
        plan = step_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_queries_run_without_library_installed_on_executors(
    data_root, tmp_path, monkeypatch
):
    script = f"""
        import inspect, sys
        sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
        from cardlens.llm import queries
        from cardlens.session import build_session

        spark = build_session({{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
        for name, query in inspect.getmembers(queries, inspect.isfunction):
            if query.__module__ == queries.__name__ and not name.startswith("_"):
                assert query(spark, {f"{data_root}/sf0.001"!r}).collect()
    """
    monkeypatch.delenv("PYTHONPATH", raising=False)
    subprocess.run(
        [sys.executable, "-c", dedent(script)], cwd=tmp_path, check=True, timeout=600
    )


def test_each_pipeline_stage_takes_effect(spark, sample_dir, quality):
    docs_df = read_documents(spark, sample_dir)
    results = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = pin(stage(spark, docs_df, sample_dir))
        results.append(docs_df.collect())
    filtered, cleaned, deduped, mixed, encoded = (
        Counter(r.doc_id for r in rows) for rows in results
    )
    assert all((doc_id in filtered) == label for doc_id, label in quality.items())
    assert cleaned == filtered and deduped < cleaned and encoded == mixed
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert sum(row.n_chars for row in results[1]) < sum(
        row.n_chars for row in results[0]
    )
    assert mixed.keys() <= deduped.keys() and max(mixed.values()) == 2
    words_in, words_out = (
        sum(len(row.text.split()) for row in rows) for rows in results[2:4]
    )
    assert words_out == pytest.approx(1.5 * words_in, rel=0.03)
    assert all(row.round_trip for row in results[4])


@pytest.mark.parametrize("rows", [0, 100])
def test_pipeline_handles_empty_and_edge_case_tables(spark, tmp_path, rows):
    data = [
        (i, text, None, "s", None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000])
    ]
    data += [data[4], (None, "no id", None, "s", None), (None, None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    colliding_cols = dict.fromkeys(
        ["row", "score", "n_lines", "kept", "copies", "epoch"], F.lit("mine")
    )
    folder = Folder(spark, str(tmp_path))
    folder.write(
        "documents.parquet",
        create_small_df(spark, data[:rows], schema).withColumns(colliding_cols),
    )
    folder.write(
        "labels.parquet", create_small_df(spark, [], "doc_id long, quality int")
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert bool(result) == bool(rows)
    assert all(
        row.round_trip and {row[name] for name in colliding_cols} == {"mine"}
        for row in result
    )
