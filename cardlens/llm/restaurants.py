"""Partitioning and lookups for the language model's Chinese restaurant franchise.

Bigrams (the franchise's dishes) are bucketed by the hash of the pair to avoid skew from frequent
words. Each bigram also needs aggregates for both of its words. These are broadcast for a bounded
number of common words and fetched through a shuffle for all other words.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import combine_hashes, is_run_start
from cardlens.llm.bigrams import match_sorted_keys
from cardlens.llm.frames import broadcast_with_classes
from cardlens.llm.parcels import (
    shuffle_to_buckets,
    pack_records,
    apply_per_bucket,
    cogroup_buckets,
    map_packed_rows,
    make_records,
    route_records,
    route_by_key,
    unpack_records,
)

# Every dish has at least one table, so only the additional tables are stored.
DISH_DTYPE = np.dtype(
    [("context", "u8"), ("word", "u8"), ("customers", "i8"), ("extra_tables", "i8")]
)
# Per-word seating counts: tables in its own restaurant, and its customers and tables in the root.
SEATING_FIELDS = ("own_tables", "root_customers", "root_tables")

# A word table has up to three packed rows per bucket: rare words, common words and their totals.
PACKED_WORDS_SCHEMA = "bucket int, kind int, records binary"
_RARE, _COMMON, _SUM = range(3)
_REQUEST_DTYPE = np.dtype([("word", "u8"), ("asker", "i4")])


def word_dtype(samples: int) -> np.dtype:
    per_sample_fields = [(name, "i8", (samples,)) for name in SEATING_FIELDS]
    return np.dtype([("word", "u8"), ("count", "i8"), *per_sample_fields])


def pair_keys(pairs: np.ndarray) -> np.ndarray:
    return combine_hashes(pairs["context"], pairs["word"])


def pack_words(words: np.ndarray, bucket: int, num_common: int) -> pa.Table:
    """Pack one bucket's words and their totals into word table rows. ``words`` must be sorted."""
    totals = make_records(
        words.dtype, **{name: [words[name].sum(axis=0)] for name in SEATING_FIELDS}
    )
    kinds = np.append(
        np.where(words["word"] < num_common, _COMMON, _RARE), _SUM
    ).astype(np.uint8)
    packed = pack_records(np.concatenate([words, totals]), kinds).rename_columns(
        ["kind", "records"]
    )
    return packed.add_column(0, "bucket", pa.array([bucket] * len(packed), pa.int32()))


def drop_sum_rows(words: DataFrame) -> DataFrame:
    return words.filter(F.col("kind") != _SUM)


def filter_by_min_customers(dishes: DataFrame, min_customers: float) -> DataFrame:
    def filter_records(bucket: int, packed_row: pa.RecordBatch) -> pa.Table:
        records = unpack_records(packed_row, DISH_DTYPE)
        return pack_records(records[records["customers"] >= min_customers], bucket)

    return map_packed_rows(dishes, filter_records)


@dataclass(frozen=True)
class Franchise:
    """Parameters shared by all restaurants: priors, corpus size and partitioning."""

    strength: float
    discount: float
    tokens: int
    vocabulary: int
    buckets: int
    common: int

    def opening(self, num_tables: np.ndarray | int) -> np.ndarray:
        """Return the unnormalised backoff weight of a restaurant with ``num_tables`` tables."""
        return self.strength + self.discount * num_tables

    def requests(self, pairs: DataFrame, dtype: np.dtype) -> DataFrame:
        """Build each bucket's lookup requests for the distinct rare words in its ``pairs``."""

        def build_requests(bucket: int, packed: pa.Table) -> pa.Table:
            records = unpack_records(packed, dtype)
            codes = np.concatenate([records["context"], records["word"]])
            codes = np.sort(codes[codes >= self.common])
            requested = make_records(
                _REQUEST_DTYPE, word=codes[is_run_start(codes)], asker=bucket
            )
            return route_by_key(requested, requested["word"], self.buckets)

        return shuffle_to_buckets(
            apply_per_bucket(pairs, build_requests), _REQUEST_DTYPE, self.buckets
        )


@dataclass(frozen=True)
class WordStatsLookup:
    """Looks up statistics for a task's bigrams in a word table with one or more samples."""

    franchise: Franchise
    root: dict[str, np.ndarray]
    common: Broadcast

    @classmethod
    def of(cls, franchise: Franchise, words: DataFrame, samples: int) -> Self:
        dtype = word_dtype(samples)
        packed = words.filter(F.col("kind") != _RARE).toArrow()
        bucket_totals, common_words = (
            unpack_records(packed.filter(packed["kind"].to_numpy() == kind), dtype)
            for kind in (_SUM, _COMMON)
        )
        root_totals = {
            name: bucket_totals[name].sum(axis=0)
            for name in ("root_customers", "root_tables")
        }
        common_lookup = np.zeros(franchise.common, dtype)
        common_lookup[common_words["word"]] = common_words
        return cls(
            franchise,
            root_totals,
            broadcast_with_classes(
                words.sparkSession,
                _compute_word_stats(franchise, root_totals, common_lookup),
            ),
        )

    @property
    def samples(self) -> int:
        return len(self.root["root_tables"])

    def fetch(self, requests: DataFrame, words: DataFrame) -> DataFrame:
        """Look up the requested words and shuffle their packed records to the requesting buckets."""
        dtype = word_dtype(self.samples)
        num_buckets = self.franchise.buckets

        def lookup_words(
            _: int, packed_requests: pa.Table, packed_words: pa.Table
        ) -> pa.Table:
            requested = unpack_records(packed_requests, _REQUEST_DTYPE)
            records = unpack_records(packed_words, dtype)
            matched, positions = match_sorted_keys(records["word"], requested["word"])
            return route_records(
                records.take(positions), requested["asker"][matched], num_buckets
            )

        responses = cogroup_buckets(
            requests, words.filter(F.col("kind") == _RARE), lookup_words
        )
        return shuffle_to_buckets(responses, dtype, num_buckets)

    def reader(
        self, fetched: pa.Table
    ) -> Callable[[np.ndarray], tuple[np.ndarray, ...]]:
        """Return a function mapping bigrams to context count, word count and mean new-table odds."""
        dtype = word_dtype(self.samples)
        num_common = self.franchise.common
        rare_words = unpack_records(fetched, dtype)
        rare_words = rare_words.take(np.argsort(rare_words["word"]))
        unknown_and_rare = np.concatenate([np.zeros(1, dtype), rare_words])
        word_stats = self.common.value, _compute_word_stats(
            self.franchise, self.root, unknown_and_rare
        )
        counts, backoff_weights, root_probs = map(
            np.concatenate, zip(*word_stats, strict=True)
        )

        def get_row_indices(codes: np.ndarray) -> np.ndarray:
            row_indices = np.minimum(codes, num_common).astype(np.int64)
            uncommon_indices = np.flatnonzero(row_indices == num_common)
            matched, positions = match_sorted_keys(
                rare_words["word"], codes[uncommon_indices]
            )
            row_indices[uncommon_indices[matched]] += 1 + positions
            return row_indices

        def get_pair_stats(pairs: np.ndarray) -> tuple[np.ndarray, ...]:
            context_rows = get_row_indices(pairs["context"])
            word_rows = get_row_indices(pairs["word"])
            odds = np.einsum(
                "ij,ij->i",
                backoff_weights.take(context_rows, 0),
                root_probs.take(word_rows, 0),
            )
            return (
                counts[context_rows],
                counts[word_rows],
                odds.astype(np.float64) / self.samples,
            )

        return get_pair_stats


def _compute_word_stats(
    franchise: Franchise, root_totals: dict[str, np.ndarray], words: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each word's count and its per-sample backoff weight and root probability."""
    discounted_counts = (
        words["root_customers"] - franchise.discount * words["root_tables"]
    )
    base_mass = franchise.opening(root_totals["root_tables"]) / (
        franchise.vocabulary + 1
    )
    root_probs = (discounted_counts + base_mass) / (
        franchise.strength + root_totals["root_customers"]
    )
    backoff_weights = franchise.opening(words["own_tables"])
    return (
        words["count"].copy(),
        backoff_weights.astype(np.float32),
        root_probs.astype(np.float32),
    )
