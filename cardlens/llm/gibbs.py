"""Distributed Gibbs sampling for the language model's Chinese restaurant franchise.

Each sweep first resamples the table counts of all bigrams (the dishes of the context restaurants)
in parallel, conditioned on the previous sweep's totals. Each table then contributes one customer
to the root restaurant, whose table counts are resampled in turn.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.bigrams import sum_by_key
from cardlens.llm.frames import checkpoint_table, checkpoint_to_scratch
from cardlens.llm.parcels import (
    shuffle_to_buckets,
    pack_records,
    apply_per_bucket,
    cogroup_buckets,
    map_packed_rows,
    make_records,
    route_by_key,
    unpack_records,
)
from cardlens.llm.restaurants import (
    DISH_DTYPE,
    SEATING_FIELDS,
    PACKED_WORDS_SCHEMA,
    WordStatsLookup,
    Franchise,
    pack_words,
    pair_keys,
    filter_by_min_customers,
    drop_sum_rows,
    word_dtype,
)
from cardlens.llm.seating import sample_table_counts
from cardlens.sources.folders import scratch_folder

_WORD_DTYPE = word_dtype(samples=1)


@dataclass(frozen=True)
class ChainConfig:
    """Priors and length of the Gibbs chain. If unset, ``discount`` is estimated from the data."""

    strength: float = 10.0
    discount: float | None = None
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def run(
        self, bigrams: DataFrame, num_buckets: int, num_common_words: int
    ) -> tuple[Franchise, DataFrame, DataFrame]:
        """Run the chain on the counts in ``bigrams``, starting from one table per bigram. Return the
        franchise, the bigrams with extra tables summed over samples, and per-sample word statistics.
        """
        with scratch_folder(bigrams.sparkSession, "gibbs") as scratch:
            bigrams = checkpoint_to_scratch(bigrams, scratch)
            initial_totals = checkpoint_to_scratch(
                apply_per_bucket(_word_totals(bigrams, num_buckets), _merge_words),
                scratch,
            )
            franchise = self._measure(
                bigrams, initial_totals, num_buckets, num_common_words
            )
            repeated_bigrams = checkpoint_to_scratch(
                filter_by_min_customers(bigrams, 2), scratch
            )
            requests = checkpoint_to_scratch(
                franchise.requests(repeated_bigrams, DISH_DTYPE), scratch
            )
            words = _sample_root_tables(
                franchise, initial_totals, franchise.vocabulary, (self.seed, 0)
            )
            words, sweep_results = checkpoint_to_scratch(words, scratch), []
            for sweep in range(1, self.burn_in + self.samples + 1):
                prev_stats, seed = WordStatsLookup.of(franchise, words, samples=1), (
                    self.seed,
                    sweep,
                )
                extra_tables = checkpoint_to_scratch(
                    _sample_context_tables(
                        repeated_bigrams,
                        prev_stats.fetch(requests, words),
                        prev_stats,
                        seed,
                    ),
                    scratch,
                )
                prev_stats.common.destroy()
                partial_totals = initial_totals.union(
                    _word_totals(extra_tables, num_buckets)
                )
                words = _sample_root_tables(
                    franchise,
                    partial_totals,
                    prev_stats.root["root_tables"].item(),
                    seed,
                )
                sweep_results.append(
                    (extra_tables, words := checkpoint_to_scratch(words, scratch))
                )
            extra_table_samples, word_samples = zip(
                *sweep_results[-self.samples :], strict=True
            )
            merged_bigrams = apply_per_bucket(
                reduce(DataFrame.union, extra_table_samples, bigrams), merge_dishes
            )
            return (
                franchise,
                checkpoint_table(merged_bigrams),
                checkpoint_table(_merge_samples(word_samples, num_common_words)),
            )

    def _measure(
        self,
        bigrams: DataFrame,
        words: DataFrame,
        num_buckets: int,
        num_common_words: int,
    ) -> Franchise:
        """Compute the corpus size, and the leave-one-out discount from bigrams seen once and twice."""

        def count_bigrams(_: int, batch: pa.RecordBatch) -> pa.Table:
            counts = unpack_records(batch, DISH_DTYPE)["customers"]
            metrics = {"tokens": counts, "once": counts == 1, "twice": counts == 2}
            return pa.table({name: [values.sum()] for name, values in metrics.items()})

        def count_words(_: int, batch: pa.RecordBatch) -> pa.Table:
            return pa.table({"words": [len(unpack_records(batch, _WORD_DTYPE))]})

        bigram_stats = map_packed_rows(
            bigrams, count_bigrams, "tokens bigint, once bigint, twice bigint"
        )
        num_tokens, num_singletons, num_doubletons = (
            total or 0 for total in bigram_stats.groupBy().sum().first()
        )
        vocab_size = (
            map_packed_rows(words, count_words, "words bigint")
            .groupBy()
            .sum()
            .first()[0]
            or 0
        )
        discount = self.discount or (num_singletons + 1) / (
            num_singletons + 2 * num_doubletons + 2
        )
        return Franchise(
            self.strength,
            discount,
            num_tokens,
            vocab_size,
            num_buckets,
            num_common_words,
        )


def merge_dishes(bucket: int, parcels: pa.Table) -> pa.Table:
    """Sum a bucket's counts by bigram and pack them, ordered by context for better compression."""
    bigrams = unpack_records(parcels, DISH_DTYPE)
    bigrams = sum_by_key(bigrams, pair_keys(bigrams), "customers", "extra_tables")
    return pack_records(
        bigrams.take(np.argsort(bigrams["context"].astype(np.uint16), kind="stable")),
        bucket,
    )


def _word_totals(bigrams: DataFrame, num_buckets: int) -> DataFrame:
    """Emit partial totals for both words of each bigram, using its extra tables or 1 if it has none."""

    def aggregate_batch(_: int, batch: pa.RecordBatch) -> pa.Table:
        records = unpack_records(batch, DISH_DTYPE)
        word_ids, inverse = np.unique(
            [records["context"], records["word"]], return_inverse=True
        )
        context_idx, word_idx = inverse.reshape(2, len(records))
        table_counts = np.maximum(records["extra_tables"], 1)
        totals = make_records(
            _WORD_DTYPE,
            word=word_ids,
            count=np.bincount(word_idx, records["customers"], len(word_ids)),
            own_tables=np.bincount(context_idx, table_counts, len(word_ids))[:, None],
            root_customers=np.bincount(word_idx, table_counts, len(word_ids))[:, None],
        )
        return route_by_key(totals, word_ids, num_buckets)

    return shuffle_to_buckets(
        map_packed_rows(bigrams, aggregate_batch), _WORD_DTYPE, num_buckets
    )


def _sum_word_counts(parcels: pa.Table) -> np.ndarray:
    words = unpack_records(parcels, _WORD_DTYPE)
    return sum_by_key(words, words["word"], "count", "own_tables", "root_customers")


def _merge_words(bucket: int, parcels: pa.Table) -> pa.Table:
    return pack_records(_sum_word_counts(parcels), bucket)


def _sample_context_tables(
    bigrams: DataFrame, word_stats: DataFrame, prev_stats: WordStatsLookup, seed: tuple
) -> DataFrame:
    """Sample each bigram's context-level table count, returning only tables beyond the first."""

    def sample_bucket(
        bucket: int, packed_bigrams: pa.Table, packed_words: pa.Table
    ) -> pa.Table:
        records = unpack_records(packed_bigrams, DISH_DTYPE)
        rng = np.random.default_rng([*seed, bucket, 1])
        *_, new_table_weights = prev_stats.reader(packed_words)(records)
        table_counts = sample_table_counts(
            records["customers"], new_table_weights, prev_stats.franchise.discount, rng
        )
        records["extra_tables"], records["customers"] = table_counts - 1, 0
        return pack_records(records[table_counts > 1], bucket)

    return cogroup_buckets(bigrams, word_stats, sample_bucket)


def _sample_root_tables(
    franchise: Franchise, partial_totals: DataFrame, prev_table_count: int, seed: tuple
) -> DataFrame:
    """Sum each word's partial totals and sample its table count in the root restaurant."""
    new_table_weight = franchise.opening(prev_table_count) / (franchise.vocabulary + 1)

    def sample_bucket(bucket: int, parcels: pa.Table) -> pa.Table:
        words = _sum_word_counts(parcels)
        rng = np.random.default_rng([*seed, bucket, 2])
        customers = words["root_customers"][:, 0]
        weights = np.full(len(words), new_table_weight)
        words["root_tables"][:, 0] = sample_table_counts(
            customers, weights, franchise.discount, rng
        )
        return pack_words(words, bucket, franchise.common)

    return apply_per_bucket(partial_totals, sample_bucket, PACKED_WORDS_SCHEMA)


def _merge_samples(samples: tuple[DataFrame, ...], num_common_words: int) -> DataFrame:
    """Merge ``samples`` into one record per word. All samples must contain the same words."""
    num_samples = len(samples)

    def merge_bucket(bucket: int, parcels: pa.Table) -> pa.Table:
        words = unpack_records(parcels.sort_by("sample"), _WORD_DTYPE)
        words = words.take(np.argsort(words["word"], kind="stable")).reshape(
            -1, num_samples
        )
        fields = {name: words[name][:, 0] for name in ("word", "count")}
        fields |= {name: words[name][:, :, 0] for name in SEATING_FIELDS}
        return pack_words(
            make_records(word_dtype(num_samples), **fields), bucket, num_common_words
        )

    indexed_samples = (
        words.withColumn("sample", F.lit(i)) for i, words in enumerate(samples)
    )
    return apply_per_bucket(
        drop_sum_rows(reduce(DataFrame.union, indexed_samples)),
        merge_bucket,
        PACKED_WORDS_SCHEMA,
    )
