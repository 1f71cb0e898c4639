"""Encode texts as compact bigram records for the language model."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import TokenizedTexts, rebatch_by_text_size, runs
from cardlens.llm.parcels import (
    PARCELS,
    shuffle_to_buckets,
    apply_per_bucket,
    make_records,
    route_by_key,
    unpack_records,
)

# End-of-text token, which also serves as the context for the first word of each text.
END = 0
POSTING_DTYPE = np.dtype(
    [("context", "u8"), ("word", "u8"), ("doc_id", "i8"), ("times", "i4")]
)
BATCH_BYTES = 5 << 20

_WORD_COUNT_DTYPE = np.dtype([("hash", "u8"), ("uses", "i8")])


def sum_by_key(records: np.ndarray, keys: np.ndarray, *sum_fields: str) -> np.ndarray:
    """Sum ``sum_fields`` by key, returning one record per key in key order."""
    order = np.argsort(keys)
    starts, _ = runs(keys[order])
    totals = records.take(order[starts])
    for field in sum_fields:
        totals[field] = np.add.reduceat(records[field][order], starts)
    return totals


@dataclass(frozen=True)
class Lexicon:
    """Maps words to 64-bit codes: small ids for frequent words and hashes for the rest."""

    hashes: np.ndarray
    numbers: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, num_buckets: int, max_words: int) -> Self:
        """Count words and assign up to ``max_words`` ids among each bucket's most frequent ones."""
        words_per_bucket = -(-max_words // num_buckets)

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches, BATCH_BYTES):
                words = TokenizedTexts.of(pc.ascii_lower(batch["text"]))
                counts = make_records(
                    _WORD_COUNT_DTYPE,
                    hash=words.hashes(),
                    uses=np.bincount(words.codes),
                )
                yield from route_by_key(
                    counts, counts["hash"], num_buckets
                ).to_batches()

        def select_top_words(_: int, packed_records: pa.Table) -> pa.Table:
            counts = unpack_records(packed_records, _WORD_COUNT_DTYPE)
            counts = sum_by_key(counts, counts["hash"], "uses")
            top_k = counts[
                np.argsort(-counts["uses"], kind="stable")[:words_per_bucket]
            ]
            return pa.table(
                {"hash": top_k["hash"].astype(np.int64), "uses": top_k["uses"]}
            )

        partial_counts = shuffle_to_buckets(
            texts.mapInArrow(count_words, PARCELS), _WORD_COUNT_DTYPE, num_buckets
        )
        candidates = apply_per_bucket(
            partial_counts, select_top_words, "hash bigint, uses bigint"
        )
        top_words = (
            candidates.orderBy(F.desc("uses"), "hash").limit(max_words).toArrow()
        )
        hashes = top_words["hash"].to_numpy().astype(np.uint64)
        order = np.argsort(hashes)
        return cls(hashes[order], order.astype(np.uint32) + END + 1)

    @property
    def common(self) -> int:
        """Exclusive upper bound of the codes for ``END`` and the frequent words."""
        return len(self.hashes) + 1

    def postings(
        self, texts: pa.Array, doc_ids: np.ndarray | None = None
    ) -> np.ndarray:
        """Count each (context, word) bigram, per document if ``doc_ids`` is given."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        codes, local_ids = np.unique(self._codes(words.hashes()), return_inverse=True)
        codes = np.insert(codes, 0, END)
        tokens = np.insert(local_ids[words.codes] + 1, words.offsets[1:], 0)
        if doc_ids is None:
            doc_ids, doc_idx = np.zeros(1, np.int64), 0
        else:
            doc_idx = np.repeat(np.arange(len(texts)), np.diff(words.offsets) + 1)
        shape = (len(codes), len(codes), len(doc_ids))
        keys = np.sort(
            np.ravel_multi_index((np.roll(tokens, 1), tokens, doc_idx), shape)
        )
        starts, counts = runs(keys)
        context_idx, word_idx, doc_idx = np.unravel_index(keys[starts], shape)
        return make_records(
            POSTING_DTYPE,
            context=codes[context_idx],
            word=codes[word_idx],
            doc_id=doc_ids[doc_idx],
            times=counts,
        )

    def _codes(self, hashes: np.ndarray) -> np.ndarray:
        codes = hashes | 1 << 63
        word_indices, lexicon_indices = match_sorted_keys(self.hashes, hashes)
        codes[word_indices] = self.numbers[lexicon_indices]
        return codes


def match_sorted_keys(
    sorted_keys: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys in ``query_keys`` and ``sorted_keys``, respectively."""
    order = np.argsort(query_keys)
    positions = np.searchsorted(sorted_keys, query_keys[order])
    order = order[positions < len(sorted_keys)]
    positions = positions[positions < len(sorted_keys)]
    is_match = sorted_keys[positions] == query_keys[order]
    return order[is_match], positions[is_match]
