"""Scores documents with a hierarchical Pitman-Yor language model (Teh, 2006).

Each context word has a Chinese restaurant process whose customers are the words that follow it.
Each table contributes one customer to the shared root restaurant, whose base distribution is uniform
over the vocabulary plus one unknown word. ``gibbs`` samples the seating arrangements, and a word's
probability is the mean of its predictive probabilities over those samples.

The model retains every word and bigram in the corpus and is stored in distributed DataFrames.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import rebatch_by_text_size, combine_hashes
from cardlens.llm.bigrams import (
    BATCH_BYTES,
    END,
    POSTING_DTYPE,
    Lexicon,
    sum_by_key,
    match_sorted_keys,
)
from cardlens.llm.frames import prepare_for_arrow, broadcast_with_classes, text_or_empty
from cardlens.llm.gibbs import ChainConfig, merge_dishes
from cardlens.llm.parcels import (
    PARCELS,
    bucket_count,
    shuffle_to_buckets,
    apply_per_bucket,
    cogroup_buckets,
    make_records,
    route_by_key,
    unpack_records,
)
from cardlens.llm.restaurants import (
    DISH_DTYPE,
    WordStatsLookup,
    Franchise,
    pair_keys,
    filter_by_min_customers,
)

BYTES_PER_BUCKET = 7 << 20
MAX_COMMON_WORDS = 1 << 19

# Maps bigrams to each word's unigram count and its probability given the context.
_Predictor = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

_BATCHES_PER_BUCKET = 8
# A bigram with at least this fraction of a bucket's tokens is a hot key, so each bucket has few.
_SKEW_THRESHOLD = 1 / 16
# Partial scores use fixed-point arithmetic so that totals do not depend on summation order.
_FIXED_POINT_UNITS = {"base_score": 2.0**-32, "score": 2.0**-20}
_PARTIAL_SCORE_DTYPE = np.dtype(
    [
        (name, "i8")
        for name in ("doc_id", "rows", "n_tokens", "n_unknown", *_FIXED_POINT_UNITS)
    ]
)


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted bigram model. Tokens are ASCII-lowercased words plus an end-of-text token."""

    lexicon: Broadcast
    franchise: Franchise
    dishes: DataFrame
    words: DataFrame
    samples: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        chain: ChainConfig = ChainConfig(),
        common_words: int = MAX_COMMON_WORDS,
    ) -> Self:
        """Fit on the full ``text`` of every row, including duplicates. Null is treated as empty.

        ``common_words`` limits the broadcast size, not the model's vocabulary.
        """
        texts = documents.select(text_or_empty().alias("text"))
        num_buckets = bucket_count(texts, BYTES_PER_BUCKET)
        texts = prepare_for_arrow(texts)
        lexicon = broadcast_with_classes(
            texts.sparkSession, Lexicon.of(texts, num_buckets, common_words)
        )

        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, BATCH_BYTES):
                postings = lexicon.value.postings(batch["text"])
                bigrams = make_records(
                    DISH_DTYPE,
                    context=postings["context"],
                    word=postings["word"],
                    customers=postings["times"],
                )
                yield from route_by_key(
                    bigrams, pair_keys(bigrams), num_buckets
                ).to_batches()

        partial_counts = texts.mapInArrow(count_bigrams, PARCELS)
        bigram_counts = apply_per_bucket(
            shuffle_to_buckets(partial_counts, DISH_DTYPE, num_buckets), merge_dishes
        )
        return cls(
            lexicon,
            *chain.run(bigram_counts, num_buckets, lexicon.value.common),
            chain.samples
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per ``doc_id``.

        ``score`` is the model's log10 probability of the full text, and ``base_score`` is that of an
        add-one smoothed unigram baseline. Null or empty text has only the end-of-text token. Rows
        with the same id are averaged, so exact duplicates score the same as a single row. Rows with
        a null id are dropped and other columns are ignored. Empty input returns an empty DataFrame.
        """
        lexicon = self.lexicon
        franchise = self.franchise
        num_buckets = self.franchise.buckets
        word_lookup = WordStatsLookup.of(franchise, self.words, self.samples)
        hot_bigrams = filter_by_min_customers(
            self.dishes, _SKEW_THRESHOLD * franchise.tokens / num_buckets
        )
        hot_bigrams_bc = broadcast_with_classes(
            hot_bigrams.sparkSession, unpack_records(hot_bigrams.toArrow(), DISH_DTYPE)
        )

        def route_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Route postings by bigram. Hot bigrams are broadcast, so salt their keys to avoid skew."""
            for batch in rebatch_by_text_size(batches, BATCH_BYTES):
                postings = lexicon.value.postings(
                    batch["text"], batch["doc_id"].to_numpy()
                )
                keys = pair_keys(postings)
                is_hot_key = np.isin(keys, pair_keys(hot_bigrams_bc.value))
                keys[is_hot_key] = combine_hashes(
                    keys[is_hot_key], postings["doc_id"][is_hot_key]
                )
                yield from route_by_key(postings, keys, num_buckets).to_batches()

        def score_bucket(
            _: int, packed_postings: pa.Table, model_rows: pa.Table
        ) -> pa.Table:
            is_bigram = model_rows["is_dish"].to_numpy()
            bigrams = np.concatenate(
                [
                    unpack_records(model_rows.filter(is_bigram), DISH_DTYPE),
                    hot_bigrams_bc.value,
                ]
            )
            predictor = _build_predictor(
                bigrams, word_lookup, model_rows.filter(~is_bigram)
            )
            batches = packed_postings.to_batches(
                max(1, len(packed_postings) // _BATCHES_PER_BUCKET)
            ) or [packed_postings]
            posting_batches = (
                unpack_records(batch, POSTING_DTYPE) for batch in batches
            )
            partial_scores = np.concatenate(
                [
                    _compute_partial_scores(postings, predictor, franchise)
                    for postings in posting_batches
                ]
            )
            return route_by_key(partial_scores, partial_scores["doc_id"], num_buckets)

        texts = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        postings_df = prepare_for_arrow(texts.filter("doc_id IS NOT NULL")).mapInArrow(
            route_postings, PARCELS
        )
        postings_df = shuffle_to_buckets(postings_df, POSTING_DTYPE, num_buckets)
        word_stats_df = word_lookup.fetch(
            franchise.requests(postings_df, POSTING_DTYPE), self.words
        )
        model_df = self.dishes.withColumn("is_dish", F.lit(True))
        model_df = model_df.union(word_stats_df.withColumn("is_dish", F.lit(False)))
        partial_scores_df = cogroup_buckets(postings_df, model_df, score_bucket)
        return _aggregate_document_scores(
            shuffle_to_buckets(partial_scores_df, _PARTIAL_SCORE_DTYPE, num_buckets)
        )


def _build_predictor(
    bigrams: np.ndarray, word_lookup: WordStatsLookup, word_stats: pa.Table
) -> _Predictor:
    franchise = word_lookup.franchise
    read_stats = word_lookup.reader(word_stats)
    keys, order = np.unique(pair_keys(bigrams), return_index=True)
    mean_tables = 1 + bigrams["extra_tables"] / word_lookup.samples
    discounted_counts = (bigrams["customers"] - franchise.discount * mean_tables)[order]

    def predict(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        context_counts, word_counts, weights = read_stats(postings)
        matched, match_idx = match_sorted_keys(keys, pair_keys(postings))
        weights[matched] += discounted_counts[match_idx]
        return word_counts, weights / (franchise.strength + context_counts)

    return predict


def _compute_partial_scores(
    postings: np.ndarray, predict: _Predictor, franchise: Franchise
) -> np.ndarray:
    """Compute partial per-document counts and scores for a batch of postings."""
    word_counts, probabilities = predict(postings)
    doc_ids, doc_idx = np.unique(postings["doc_id"], return_inverse=True)

    def sum_by_document(token_values: np.ndarray | int) -> np.ndarray:
        return np.rint(np.bincount(doc_idx, postings["times"] * token_values))

    unigram_probabilities = (word_counts + 1) / (
        franchise.tokens + franchise.vocabulary + 1
    )
    return make_records(
        _PARTIAL_SCORE_DTYPE,
        doc_id=doc_ids,
        rows=sum_by_document(postings["word"] == END),
        n_tokens=sum_by_document(1),
        n_unknown=sum_by_document(word_counts == 0),
        base_score=sum_by_document(
            np.log10(unigram_probabilities) / _FIXED_POINT_UNITS["base_score"]
        ),
        score=sum_by_document(np.log10(probabilities) / _FIXED_POINT_UNITS["score"]),
    )


def _aggregate_document_scores(partial_scores: DataFrame) -> DataFrame:
    def aggregate_bucket(_: int, packed_scores: pa.Table) -> pa.Table:
        records = unpack_records(packed_scores, _PARTIAL_SCORE_DTYPE)
        sums = sum_by_key(records, records["doc_id"], *_PARTIAL_SCORE_DTYPE.names[1:])
        num_tokens, num_unknown = (
            sums[name] // sums["rows"] for name in ("n_tokens", "n_unknown")
        )
        counts = {
            "doc_id": sums["doc_id"],
            "n_tokens": num_tokens,
            "n_known": num_tokens - num_unknown,
        }
        scores = {
            name: sums[name] * unit / sums["rows"]
            for name, unit in _FIXED_POINT_UNITS.items()
        }
        return pa.table(counts | scores)

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    return apply_per_bucket(partial_scores, aggregate_bucket, schema).withColumn(
        "perplexity", perplexity
    )
