"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from cardlens.session import create_small_df

# Edge cases: null, blank, a single word, non-ASCII scripts, and whitespace that is not a delimiter.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "word",
    "ÄÖÜ İß ſ K 日本語のテキスト 🙂🙂",
    "no break here\x1cor\x85here \x00 nul",
]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ids from 0, split across three partitions."""
    return create_small_df(
        spark, enumerate(texts), "doc_id long, text string"
    ).repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5_000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def generate_overlapping_texts(seed: int, count: int) -> list[str]:
    """Generate texts from random words, substrings of shared passages, runs and repeating patterns."""
    rng = random.Random(seed)
    passages = [generate_random_text(rng, 120).replace("w1", "é") for _ in range(4)]

    def generate_segment() -> str:
        match rng.randrange(5):
            case 0:
                return " ".join(
                    [generate_random_text(rng, rng.randint(1, 4), 3)]
                    * rng.randint(1, 50)
                )
            case 1:
                return generate_random_text(rng, rng.randint(1, 60), 2)
            case 2:
                return generate_random_text(rng, rng.randint(1, 60))
            case _:
                return rng.choice(passages)[rng.randrange(200) :][
                    : rng.randint(20, 500)
                ]

    texts = [
        " ".join(generate_segment() for _ in range(rng.randint(1, 5)))
        for _ in range(count)
    ]
    return texts + rng.choices(texts, k=count // 5)


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, which must be unique."""
    rows = df.collect()
    values_by_doc_id = {
        row.doc_id: tuple(row[name] for name in columns) for row in rows
    }
    assert len(values_by_doc_id) == len(rows)
    return values_by_doc_id
