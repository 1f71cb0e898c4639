"""Convert raw documents to token ids for training: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the previous stage's full output. All but the last preserve their input columns. See each operator's
docstring for how it handles null and empty texts, duplicate rows and empty tables.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm.bpe import Vocabulary
from cardlens.llm.frames import text_or_empty
from cardlens.llm.line_dedup import drop_duplicate_lines
from cardlens.llm.mixing import mix_sources, repeat_documents
from cardlens.llm.near_dedup import drop_near_duplicates
from cardlens.llm.quality import QualityClassifier
from cardlens.llm.queries import STANDARD_MIX, STANDARD_VOCABULARY
from cardlens.llm.tables import read_documents, read_labels
from cardlens.llm.tokenizing import encode_documents
from cardlens.session import build_session, make_unique_path
from cardlens.sources.folders import Folder, scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    classifier = QualityClassifier.fit(docs, read_labels(spark, sf_dir))
    return (
        classifier.score(_nest_row_with_inputs(docs, "text"))
        .filter("predicted = 1")
        .select("row.*")
    )


def strip_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines seen in an earlier document and recompute ``n_chars``. No rows are dropped."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = drop_duplicate_lines(_nest_row_with_inputs(docs, "doc_id", "text"))
    return deduped_df.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard source mix, emitting each document zero, one or two times."""
    mix_df = mix_sources(
        _nest_row_with_inputs(docs, "doc_id", "text", "source"), **STANDARD_MIX
    )
    return repeat_documents(mix_df).select("row.*")


def encode_and_verify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with its token ``ids``, a token count and a round-trip check flag."""
    vocabulary = Vocabulary.load(STANDARD_VOCABULARY)
    checks = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trip": F.col("decoded") == text_or_empty().cast("binary"),
    }
    decoded_df = vocabulary.decode(encode_documents(docs, vocabulary))
    return decoded_df.withColumns(checks).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_repeated_lines),
    ("minhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_and_verify),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to storage.

    The final result is written as ``tokens`` under ``output``, which defaults to a new directory
    in shared storage. Intermediate results are deleted when the run ends.
    """
    docs = read_documents(spark, sf_dir)
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "corpus-stages") as scratch:
        for name, stage in intermediate_stages:
            docs = scratch.write(name, stage(spark, docs, sf_dir))
        target = Folder(spark, output or make_unique_path(spark, "corpus"))
        return target.write("tokens", final_stage(spark, docs, sf_dir))


def _nest_row_with_inputs(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and nest all columns in ``row`` so operators cannot overwrite them."""
    return docs.select(*input_cols, F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder in which the table 'tokens' is created")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
