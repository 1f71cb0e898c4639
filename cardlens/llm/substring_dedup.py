"""Removes every occurrence of long repeated word sequences, found by recompression.

Recompression rewrites a text level by level: it collapses runs of the same symbol, then partitions
the symbols into left and right sets and merges each left-right pair. A symbol's id and side are
hashes of its content, so they are consistent across tasks without a shared dictionary.

Equal windows are rewritten identically except near their boundaries. The longest symbol unaffected
by the surrounding text is therefore the same wherever a window occurs. Spark groups these symbols
across the corpus, and the windows around shared symbols are verified by 128-bit fingerprints.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cardlens.llm.arrays import (
    TokenizedTexts,
    combine_hashes,
    lengths_to_offsets,
    is_run_start,
    runs,
)
from cardlens.llm.frames import checkpoint_table
from cardlens.llm.parcels import apply_per_bucket, cogroup_buckets, unpack_records
from cardlens.llm.segments import (
    CONTESTED,
    REPEATED,
    VERDICT,
    filter_by_flag,
    classify_segments,
    route_by_anchor,
    explode_windows,
    with_digests,
)
from cardlens.llm.shelves import SPANS, DocumentBucket, bucket_documents

MIN_WORDS = 35

_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS}, text string"
)
_LENGTH_SHIFT, _INDEX_BITS = 44, 24


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove every occurrence of repeated passages of at least ``min_words`` words.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed word ``spans`` and the remaining
    ``text`` for each row. A word is removed if it lies in a window of ``min_words`` words that also
    occurs at another position, including in the same document. Windows are matched against the
    original input. The remaining words are joined by single spaces.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count once and
    all get the same result. If different texts share a ``doc_id``, only the greatest is processed;
    the others, and rows with a null id, keep all their words. Other columns are ignored. Empty
    input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    bucketed_docs, num_buckets = bucket_documents(documents)

    def build_segments(bucket: int, rows: pa.Table) -> pa.Table:
        doc_bucket = DocumentBucket.of(rows, _hash_words, min_words)
        segments = doc_bucket.cut(lambda words: top_symbols(words, min_words))
        return route_by_anchor(with_digests(doc_bucket, segments), bucket, num_buckets)

    def fingerprint_windows(bucket: int, rows: pa.Table, packed: pa.Table) -> pa.Table:
        candidates = filter_by_flag(unpack_records(packed, VERDICT), CONTESTED)
        batches = explode_windows(
            DocumentBucket.of(rows, _hash_words, min_words), candidates
        )
        return pa.concat_tables(
            route_by_anchor(batch, bucket, num_buckets) for batch in batches
        )

    def remove_duplicates(_: int, rows: pa.Table, packed: pa.Table) -> pa.Table:
        duplicates = filter_by_flag(unpack_records(packed, VERDICT), REPEATED)
        return _remove_duplicate_spans(
            DocumentBucket.of(rows, _hash_words, min_words), duplicates
        )

    segment_flags = checkpoint_table(
        classify_segments(apply_per_bucket(bucketed_docs, build_segments), num_buckets)
    )
    window_flags = classify_segments(
        cogroup_buckets(bucketed_docs, segment_flags, fingerprint_windows), num_buckets
    )
    return cogroup_buckets(
        bucketed_docs,
        segment_flags.union(window_flags),
        remove_duplicates,
        _RESULT_SCHEMA,
    )


def top_symbols(words: np.ndarray, window_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and symbol id of each run of windows with the same top symbol.

    A window's interior (symbols ``low`` to ``high``) shrinks whenever a boundary symbol could merge
    with one outside it. The top symbol is the longest symbol in the interior at any level.
    """
    symbols = words
    lengths = np.ones(len(words), np.uint64)
    windows = np.arange(len(words) - window_size + 1)
    low, high = windows, windows + window_size - 1
    anchors = symbols[windows]
    anchor_lengths = lengths[windows]
    level = 0
    while len(windows):
        if level % 2 == 0:
            is_group_start = is_run_start(symbols)
            parent = np.cumsum(is_group_start) - 1
            low, high = parent[low] + 1, parent[high] - 1
        else:
            is_left = combine_hashes(symbols, level) >> 63 == 0
            is_group_start = np.append(True, ~is_left[:-1] | is_left[1:])
            parent = np.cumsum(is_group_start) - 1
            low = parent[low] + ~is_left[low]
            high = parent[high] - is_left[high]
        symbols, lengths = _merge_symbols(
            symbols, lengths, np.flatnonzero(is_group_start)
        )
        if not (has_interior := low <= high).all():
            windows = windows[has_interior]
            low = low[has_interior]
            high = high[has_interior]
        longest = _longest_symbol_in_range(symbols, lengths, low, high)
        to_update = np.flatnonzero(lengths[longest] > anchor_lengths[windows])
        anchors[windows[to_update]] = symbols[longest[to_update]]
        anchor_lengths[windows[to_update]] = lengths[longest[to_update]]
        level += 1
    starts = np.flatnonzero(
        is_run_start(anchors) | _find_periodic_windows(words, anchors, window_size)
    )
    return starts, anchors[starts]


def _merge_symbols(
    symbols: np.ndarray, lengths: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each run or pair into one symbol, hashed from its first symbol, last symbol and size."""
    group_sizes = np.diff(starts, append=len(symbols))
    to_merge = np.flatnonzero(group_sizes > 1)
    first = starts[to_merge]
    count = group_sizes[to_merge]
    new_symbols = symbols[starts]
    new_symbols[to_merge] = combine_hashes(
        symbols[first] + count.astype(np.uint64), symbols[first + count - 1]
    )
    return new_symbols, np.add.reduceat(lengths, starts)


def _longest_symbol_in_range(
    symbols: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the index of the longest symbol in each ``[low, high]`` range, breaking ties by id."""
    if not len(low):
        return low
    symbol_bits = _LENGTH_SHIFT - _INDEX_BITS
    range_sizes = high - low + 1
    sparse_table = np.empty(
        (int(range_sizes.max()).bit_length(), len(symbols)), np.uint64
    )
    sparse_table[0] = (
        lengths << _LENGTH_SHIFT | symbols >> (64 - symbol_bits) << _INDEX_BITS
    )
    sparse_table[0] |= np.arange(len(symbols), dtype=np.uint64)
    for power in range(len(sparse_table) - 1):
        step = 1 << power
        np.maximum(
            sparse_table[power, :-step],
            sparse_table[power, step:],
            out=sparse_table[power + 1, :-step],
        )
    power = (
        np.frexp(np.arange(range_sizes.max() + 1))[1].astype(np.int64)[range_sizes] - 1
    )
    row_offsets = power * len(symbols)
    flat_table = sparse_table.reshape(-1)
    max_keys = np.maximum(
        flat_table[row_offsets + low], flat_table[row_offsets + high + 1 - (1 << power)]
    )
    return (max_keys & (2**_INDEX_BITS - 1)).view(np.int64)


def _find_periodic_windows(
    words: np.ndarray, anchors: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of windows that may have a duplicate in their own run, as in periodic text.

    Each must start a new segment, because windows within a segment are never compared.
    """
    prefix_sums = np.append(np.uint64(0), np.cumsum(words))
    keys = combine_hashes(
        prefix_sums[window_size:] - prefix_sums[:-window_size],
        np.cumsum(is_run_start(anchors)),
    )
    keys += words[: len(keys)]
    order = np.argsort(keys)
    _, group_sizes = runs(keys[order])
    is_candidate = np.zeros(len(keys), bool)
    is_candidate[order] = np.repeat(group_sizes > 1, group_sizes)
    return is_candidate


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts)
    return words.hashes()[words.codes], words.offsets


def _remove_duplicate_spans(
    doc_bucket: DocumentBucket, duplicates: np.ndarray
) -> pa.Table:
    is_covered = doc_bucket.covered(duplicates)
    spans, removed_counts = doc_bucket.spans(is_covered)
    word_counts = np.diff(doc_bucket.offsets)
    words = TokenizedTexts.of(doc_bucket.texts)
    remaining_words = pa.ListArray.from_arrays(
        lengths_to_offsets(word_counts - removed_counts).astype(np.int32),
        words.distinct.take(words.codes[~is_covered]),
    )
    text = pc.binary_join(
        remaining_words, pa.scalar(" ", remaining_words.type.value_type)
    )
    return pa.table(
        {
            "doc_id": doc_bucket.ids,
            "n_words": word_counts,
            "n_removed": removed_counts,
            "spans": spans,
            "text": text,
        }
    )
