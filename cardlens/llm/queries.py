"""Queries that run each corpus operator on a full table and return hashes in place of text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.bpe import Vocabulary
from cardlens.llm.frames import checkpoint_table, text_or_empty, word_count
from cardlens.llm.inner_products import top_inner_products
from cardlens.llm.language_model import PitmanYorModel
from cardlens.llm.line_dedup import drop_duplicate_lines
from cardlens.llm.mixing import mix_sources
from cardlens.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from cardlens.llm.neighbours import nearest_neighbours
from cardlens.llm.quality import QualityClassifier
from cardlens.llm.substring_dedup import remove_repeated_passages
from cardlens.llm.suffix_dedup import remove_later_copies
from cardlens.llm.tables import read_documents, read_embeddings, read_labels
from cardlens.llm.tokenizing import encode_documents

# Standard mix settings: weights cycled over the sources, the budget share and the epoch limit.
STANDARD_MIX = {"weights": (3, 1, 2), "budget_share": 1.5, "max_epochs": 2}
STANDARD_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``. Uses CRC32 of its id so any tool can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of the labels for evaluation."""
    documents = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, 3)
    classifier = QualityClassifier.fit(
        documents, read_labels(spark, data_dir).filter(~is_held_out)
    )
    scored = classifier.score(documents.select("doc_id", "text"))
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of substrings of at least 100 bytes and summarise each document."""
    return remove_later_copies(read_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in an earlier document and summarise each document."""
    return drop_duplicate_lines(
        read_documents(spark, data_dir), min_characters=10
    ).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


TOP_K_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS whole
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.whole, v.whole)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def top_k_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-5 inner product search over all vectors, using every 50th as a query."""
    vectors = read_embeddings(spark, data_dir)
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, scale=256.0
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    vocabulary = Vocabulary.load(STANDARD_VOCABULARY)
    token_ids = F.col("ids")
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return vocabulary.decode(encode_documents(documents, vocabulary)).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json(token_ids), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target under the standard mix."""
    size = word_count(text_or_empty()).alias("size")
    doc_sizes = checkpoint_table(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    return mix_sources(doc_sizes, size=F.col("size"), **STANDARD_MIX).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.85."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log probability, holding out a seventh of them from training."""
    documents = read_documents(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    model = PitmanYorModel.fit(documents.filter(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.franchise.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours among all vectors for every 100th vector."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated passages of at least 35 words and summarise each document."""
    return remove_repeated_passages(
        read_documents(spark, data_dir), min_words=35
    ).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
