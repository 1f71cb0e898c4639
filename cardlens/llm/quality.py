"""Classify document quality using random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word vector concatenates the summed index vectors
of the word's neighbours across the corpus with those of its first and last bytes, which still
provide a signal for rare words. Word vectors are pooled per document, and the network is trained
on the pooled vectors of labelled documents.
"""

import pickle
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import (
    TokenizedTexts,
    rebatch_by_text_size,
    bytes_of,
    combine_hashes,
    is_run_start,
)
from cardlens.llm.frames import prepare_for_arrow, broadcast_with_classes, text_or_empty
from cardlens.llm.network import Network, fit_calibrated
from cardlens.llm.parcels import PARCELS, pack_records, unpack_records

MAX_TRAINING_ROWS = 20_000

# Hash words to a fixed number of slots to bound the size of the context vector table.
_HASH_SLOTS = 1 << 16
_CONTEXT_SIZE, _SPELLING_SIZE = 64, 48
_WORD_VECTOR_SIZE = _CONTEXT_SIZE + _SPELLING_SIZE + 1
_SHARDS = 64
_SUM, _COMPONENT = np.dtype("i8"), np.dtype("f2")
_BATCH_BYTES = 2 << 20
_WORD_BATCH_SIZE = 1 << 12


@dataclass(frozen=True)
class QualityClassifier:
    """A classifier that scores document quality from the text alone."""

    contexts: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
        seed: int = 0,
    ) -> Self:
        """Learn word vectors from all ``documents`` and train the classifier on those in ``labels``.

        ``labels`` has ``doc_id`` and ``quality``. The network is fitted on a seeded sample of at
        most ``max_training_rows`` labelled documents. Labels other than 0 and 1, labels without a
        document and ids with conflicting labels are ignored. If none remain, every score is 0.5.
        """
        texts = documents.select("doc_id", text_or_empty().alias("text"))
        contexts = broadcast_with_classes(texts.sparkSession, context_vectors(texts))
        id_hash = F.xxhash64(F.lit(seed), "doc_id")
        sample = (
            labels.filter(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("quality"))
            .filter(F.col("quality").isin(0, 1))
            .join(texts.select("doc_id"), "doc_id", "left_semi")
            .orderBy(id_hash, "doc_id")
            .limit(max_training_rows)
        )

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
                pooled = pa.array(list(mean_pool(batch["text"], contexts.value)))
                yield batch.drop_columns("text").append_column("pooled", pooled)

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                rows = pa.concat_batches(batches)
                features = rows["pooled"].flatten().to_numpy().reshape(len(rows), -1)
                network = fit_calibrated(features, rows["quality"].to_numpy(), seed)
                yield pa.record_batch({"network": [pickle.dumps(astuple(network))]})

        model_rows = (
            prepare_for_arrow(texts)
            .join(F.broadcast(sample), "doc_id")
            .select(id_hash.alias("lot"), "quality", "text")
            .mapInArrow(
                extract_features, "lot bigint, quality double, pooled array<float>"
            )
            .orderBy("lot", "pooled")
            .limit(max_training_rows)
            .mapInArrow(train, "network binary")
            .collect()
        )
        if not model_rows:
            return cls(
                contexts,
                fit_calibrated(np.zeros((0, 2 * _WORD_VECTOR_SIZE)), np.zeros(0)),
            )
        return cls(contexts, Network(*pickle.loads(model_rows[0].network)))

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of high quality) and ``predicted`` to ``documents``.

        Every row is scored on its full text regardless of id, so identical texts get the same
        score. A null or empty text is scored as the zero vector. Other columns pass through unless
        their names collide with an output column. Empty input gives an empty result.
        """
        contexts, network = self.contexts, self.network

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_text_size(
                [pa.record_batch({"text": texts})], _BATCH_BYTES
            )
            pooled = (mean_pool(batch["text"], contexts.value) for batch in batches)
            return pa.array(np.concatenate([[], *map(network.probabilities, pooled)]))

        scored = prepare_for_arrow(documents).withColumn(
            "score", predict_proba(text_or_empty())
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def context_vectors(texts: DataFrame) -> np.ndarray:
    """Return the L2-normalised sum of neighbouring words' index vectors for each hash slot."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(_HASH_SLOTS * _CONTEXT_SIZE, _SUM)
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            _accumulate_context_vectors(sums, TokenizedTexts.of(batch["text"]))
        if sums.any():
            for shard, shard_sums in enumerate(np.split(sums, _SHARDS)):
                yield from pack_records(shard_sums, shard).to_batches()

    def merge_and_normalise(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        packed_rows = (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        )
        sums = sum(
            unpack_records(packed_row, _SUM) for packed_row in packed_rows
        ).reshape(-1, _CONTEXT_SIZE)
        normalised = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
        yield from pack_records(
            normalised.astype(_COMPONENT).reshape(-1), key[0].as_py()
        ).to_batches()

    partial_sums = prepare_for_arrow(texts.select("text")).mapInArrow(
        compute_partial_sums, PARCELS
    )
    shards = (
        partial_sums.groupBy("bucket")
        .applyInArrow(merge_and_normalise, PARCELS)
        .toArrow()
        .sort_by("bucket")
    )
    return np.resize(unpack_records(shards, _COMPONENT), (_HASH_SLOTS, _CONTEXT_SIZE))


def mean_pool(texts: pa.Array, contexts: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, split into first-occurrence and repeated contributions.

    A word counts as repeated if the bigram it ends occurred earlier in the text. A plain mean could
    not distinguish a good sentence from the same sentence repeated a hundred times.
    """
    words = TokenizedTexts.of(texts)
    vectors = _word_vectors(words, contexts)
    pooled = np.zeros((len(texts), 2, _WORD_VECTOR_SIZE), np.float32)
    for text_index, (start, end) in enumerate(pairwise(words.offsets)):
        codes = words.codes[start:end].astype(np.int64)
        _, first_occurrences = np.unique(
            codes + np.append(-1, codes[:-1]) * len(vectors), return_index=True
        )
        pool_weights = np.full((len(codes), 2), [0, 1], np.float32)
        pool_weights[first_occurrences] = [1, 0]
        for chunk_start in range(0, len(codes), _WORD_BATCH_SIZE):
            chunk = slice(chunk_start, chunk_start + _WORD_BATCH_SIZE)
            pooled[text_index] += (
                pool_weights[chunk].T @ vectors.take(codes[chunk], axis=0) / len(codes)
            )
    return pooled.reshape(len(texts), 2 * _WORD_VECTOR_SIZE)


def _index_vectors(hashes: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """Return ``(indices, value)`` for each of the two non-zero components of the index vectors."""
    return [
        (((hashes >> shift) % size).astype(np.int32), value)
        for shift, value in ((20, 1), (40, -1))
    ]


def _accumulate_context_vectors(sums: np.ndarray, words: TokenizedTexts) -> None:
    hashes = words.hashes()
    slot_starts = (hashes % _HASH_SLOTS * _CONTEXT_SIZE).astype(np.int32)
    bigram_ends = np.flatnonzero(~is_run_start(words.text_numbers()))
    left = words.codes[bigram_ends - 1]
    right = words.codes[bigram_ends]
    for indices, value in _index_vectors(hashes, _CONTEXT_SIZE):
        np.add.at(sums, slot_starts[left] + indices[right], value)
        np.add.at(sums, slot_starts[right] + indices[left], value)


def _word_vectors(words: TokenizedTexts, contexts: np.ndarray) -> np.ndarray:
    """Concatenate context, spelling and a constant 1 whose mean is each pool's fraction of words."""
    word_bytes, offsets = bytes_of(words.distinct)
    first, last = offsets[:-1], offsets[1:] - 1
    vectors = np.zeros((len(first), _WORD_VECTOR_SIZE), np.float32)
    vectors[:, :_CONTEXT_SIZE] = contexts[words.hashes() % _HASH_SLOTS]
    vectors[:, -1] = 1
    affix_positions = (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    )
    for affix_index, positions in enumerate(affix_positions):
        for indices, value in _index_vectors(
            combine_hashes(np.arange(256), affix_index), _SPELLING_SIZE
        ):
            vectors[
                np.arange(len(first)), _CONTEXT_SIZE + indices[word_bytes[positions]]
            ] += value
    return vectors
