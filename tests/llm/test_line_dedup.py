"""Test line deduplication against a brute-force reference implementation."""

import random
from collections import Counter

from pyspark.sql import functions as F

from cardlens.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from cardlens.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    generate_random_text,
)

FOOTER = "All rights reserved"


def brute_force_line_dedup(texts):
    first_doc_by_line, expected = {}, {}
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            key = ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id:
                retained_lines.append(line)
        expected[doc_id] = (
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return expected


def test_matches_brute_force(spark, any_size):
    rng = random.Random(0)
    pool = [
        FOOTER,
        f"\x0b {FOOTER.upper()}\r",
        f" {FOOTER}",
        "",
        "123456789",
        "1234567890",
    ]
    pool += ["🙂" * 9, "🙂" * 10, "ÉCOLE PRIMAIRE", "école primaire"]
    pool += [generate_random_text(rng, 3) for _ in range(400)]
    texts = [
        "\n".join(rng.choices(pool, k=rng.randrange(150)) + [FOOTER]) for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, FOOTER, f"{FOOTER}\nshort\n" * 40_000]
    actual = collect_by_doc_id(
        drop_duplicate_lines(documents(spark, texts)), "text", "n_lines", "n_dropped"
    )
    assert actual == brute_force_line_dedup(texts)


def test_bitmaps_only_include_blocks_with_dropped_lines(spark):
    lines = ["x"] * 200
    lines[1] = lines[191] = FOOTER
    bitmaps_df = build_keep_bitmaps(
        documents(spark, [FOOTER, "\n".join(lines), "untouched by anything"])
    )
    assert collect_by_doc_id(bitmaps_df, "n_dropped", "keep") == {
        1: (2, {0: ~0b10, 2: 2**63 - 1})
    }


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, FOOTER),
        (1, FOOTER),
        (None, FOOTER),
        (2, FOOTER),
        (2, FOOTER),
        (2, f"a\n{FOOTER}"),
    ]
    df = create_small_df(spark, rows, "doc_id long, text string")
    df = df.withColumns(
        {name: F.lit("mine") for name in ("keep", "lines", "n_dropped")}
    )
    result_df = drop_duplicate_lines(df).select("doc_id", "text", "n_dropped", "keep")
    assert Counter(map(tuple, result_df.collect())) == {
        (1, FOOTER, 0, "mine"): 2,
        (None, FOOTER, 0, "mine"): 1,
        (2, "", 1, "mine"): 2,
        (2, "a", 1, "mine"): 1,
    }
    assert drop_duplicate_lines(df.limit(0)).count() == 0
