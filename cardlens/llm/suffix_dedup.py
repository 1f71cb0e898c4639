"""Deduplicates long byte strings using longest-previous-factor (LPF) arrays.

The longest previous factor of a position is the longest string that starts there and also starts
earlier. In suffix order, that earlier start is the nearest entry before or after the position
that lies earlier in the corpus, so two comparisons per suffix find it.

The suffix array is built in independent partitions. Suffixes are partitioned by the minimizer of
their first ``min_bytes``, so those sharing that prefix are always compared, and those with a unique
minimizer are never sorted. Hashes are only used for partitioning; matches compare the actual bytes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import (
    bytes_of,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from cardlens.llm.frames import checkpoint_table, checkpoint_to_scratch
from cardlens.llm.parcels import (
    PARCELS,
    cast_records,
    shuffle_to_buckets,
    apply_per_bucket,
    cogroup_buckets,
    make_records,
    route_by_key,
    unpack_records,
)
from cardlens.llm.shelves import (
    SEGMENT,
    SPANS,
    STRETCH,
    DocumentBucket,
    merge_adjacent,
    route_to_document_buckets,
    bucket_documents,
)
from cardlens.operators.skew import skew_aware_join
from cardlens.sources.folders import Folder, scratch_folder

MIN_BYTES = 100
# A minimizer with more segments than this is salted into groups ("lanes") of about this size.
SEGMENTS_PER_LANE = 2_000

_RESULT = f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS}, kept binary"
_SHARED_SEGMENT = np.dtype([*SEGMENT.descr, ("lanes", "u4")])
_SUFFIXES_PER_BUCKET = 1 << 19
_AT_ONCE = 1 << 16
# An odd 64-bit multiplier, 2**64 divided by the golden ratio, for hashing eight bytes at a time.
_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_later_copies(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove duplicate substrings of at least ``min_bytes``, keeping the first occurrence.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` and the ``kept`` bytes
    for each row.

    A UTF-8 byte is removed if it lies in a substring of ``min_bytes`` that also starts earlier, in
    a smaller ``doc_id`` or the same document. Substrings may overlap, never cross documents, and
    are matched against the original input. ``kept`` is binary because a span can end mid-character.

    Null text is treated as empty, and long texts are not truncated. Identical rows all get the
    same result. If a ``doc_id`` has several distinct texts, only the greatest is deduplicated; the
    others, and rows with a null id, are left intact. Other columns are ignored. Empty input
    produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    bucketed_docs, num_buckets = bucket_documents(documents)

    def deduplicate_bucket(_: int, rows: pa.Table, packed: pa.Table) -> pa.Table:
        return _remove_duplicate_spans(
            DocumentBucket.of(rows, bytes_of, min_bytes),
            unpack_records(packed, STRETCH),
        )

    with scratch_folder(documents.sparkSession, "suffixes") as scratch:
        segments = _shared_segments(bucketed_docs, min_bytes, scratch)
        duplicates = checkpoint_table(
            _find_duplicate_suffixes(
                bucketed_docs, num_buckets, segments, min_bytes, scratch
            )
        )
    return cogroup_buckets(bucketed_docs, duplicates, deduplicate_bucket, _RESULT)


def _shared_segments(
    bucketed_docs: DataFrame, width: int, scratch: Folder
) -> DataFrame:
    """Return the segments with a repeated minimizer, plus its salt count in ``lanes``."""

    def extract_segments(bucket: int, rows: pa.Table) -> pa.Table:
        segments = DocumentBucket.of(rows, bytes_of, width).cut(
            lambda text: _minimizers(text, width)
        )
        columns = {name: segments[name].astype(np.int64) for name in SEGMENT.names}
        return pa.table(columns | {"bucket": np.full(len(segments), bucket, np.int32)})

    schema = "anchor bigint, doc_id bigint, start bigint, windows bigint, bucket int"
    with scratch_folder(scratch.spark, "minimizers") as temp_folder:
        segments = checkpoint_to_scratch(
            apply_per_bucket(bucketed_docs, extract_segments, schema), temp_folder
        )
        num_salts = F.ceil(F.col("count") / SEGMENTS_PER_LANE).alias("lanes")
        shared = (
            segments.groupBy("anchor")
            .count()
            .filter("count > 1")
            .select("anchor", num_salts)
        )
        return checkpoint_to_scratch(
            skew_aware_join(
                segments, checkpoint_to_scratch(shared, temp_folder), "anchor", "inner"
            ),
            scratch,
        )


def _find_duplicate_suffixes(
    bucketed_docs: DataFrame,
    num_doc_buckets: int,
    segments: DataFrame,
    width: int,
    scratch: Folder,
) -> DataFrame:
    """Return packed records of the suffixes in ``segments`` whose LPF is at least ``width``.

    A minimizer with a single salt is resolved in one round. With several salts, the first
    occurrences in each group go to another round, where they are repartitioned by a hash of their
    full prefix and need far fewer salts.
    """
    dtype = np.dtype(
        [*_SHARED_SEGMENT.descr, ("content", "u1", 2 * width - _gram_bytes(width))]
    )
    num_suffixes = segments.agg(F.sum("windows")).first()[0] or 0
    num_buckets = max(
        scratch.spark.sparkContext.defaultParallelism,
        num_suffixes // _SUFFIXES_PER_BUCKET,
    )

    def salt_and_route(records: np.ndarray) -> pa.Table:
        salt = combine_hashes(records["doc_id"], records["start"]) % records["lanes"]
        records["anchor"] = combine_hashes(records["anchor"], salt)
        return route_by_key(records, records["anchor"], num_buckets)

    def build_records(_: int, rows: pa.Table, bucket_segments: pa.Table) -> pa.Table:
        doc_bucket = DocumentBucket.of(rows, bytes_of, width)
        starts = range(0, len(bucket_segments) + 1, _AT_ONCE)
        bucket_segments = bucket_segments.sort_by(
            [("doc_id", "ascending"), ("start", "ascending")]
        )
        batches = (bucket_segments.slice(start, _AT_ONCE) for start in starts)
        return pa.concat_tables(
            salt_and_route(_with_segment_bytes(doc_bucket, batch, dtype))
            for batch in batches
        )

    def find_duplicates(_: int, packed: pa.Table) -> pa.Table:
        duplicates, unresolved = _factorise(unpack_records(packed, dtype), width)
        parts = [
            route_to_document_buckets(duplicates, STRETCH, num_doc_buckets),
            salt_and_route(unresolved),
        ]
        is_unresolved = np.repeat([False, True], [len(part) for part in parts])
        return pa.concat_tables(parts).append_column("is_open", [is_unresolved])

    pending = cogroup_buckets(bucketed_docs, segments, build_records)
    duplicate_dfs = []
    while not duplicate_dfs or not pending.isEmpty():
        shuffled = shuffle_to_buckets(pending, dtype, num_buckets)
        result = checkpoint_to_scratch(
            apply_per_bucket(shuffled, find_duplicates, f"{PARCELS}, is_open boolean"),
            scratch,
        )
        duplicate_dfs.append(result.filter("NOT is_open"))
        pending = result.filter("is_open")
    return shuffle_to_buckets(
        reduce(DataFrame.union, duplicate_dfs), STRETCH, num_doc_buckets
    )


def longest_previous_factors(prefixes: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each suffix shares with an earlier suffix.

    ``prefixes`` holds the leading bytes of one suffix per row, in text order. Lengths are capped
    at the row width.
    """
    count, width = prefixes.shape
    suffix_array = _build_suffix_array(prefixes)
    factors = np.zeros(count, np.int64)
    for positions in (suffix_array, suffix_array[::-1].copy()):
        nearest = _previous_smaller(positions)
        earlier = np.empty(count, np.int64)
        earlier[positions] = np.where(nearest < 0, -1, positions[nearest])
        mismatches = prefixes != prefixes.take(earlier, axis=0)
        match_lengths = mismatches.argmax(axis=1)
        match_lengths[(match_lengths == 0) & ~mismatches[:, 0]] = width
        np.maximum(factors, match_lengths, out=factors, where=earlier >= 0)
    return factors


def _build_suffix_array(prefixes: np.ndarray) -> np.ndarray:
    """Argsort the rows, presorting their leading bytes as integers to speed up the full sort."""
    count, width = prefixes.shape
    leading_bytes = np.zeros((count, 8), np.uint8)
    leading_bytes[:, :width] = prefixes[:, :8]
    index_bits = count.bit_length()
    keys = leading_bytes.view(">u8")[:, 0] >> index_bits << index_bits | np.arange(
        count, dtype=np.uint64
    )
    presorted = (np.sort(keys) & (2**index_bits - 1)).view(np.int64)
    return presorted[
        np.argsort(
            prefixes.take(presorted, axis=0).view(f"V{width}")[:, 0], kind="stable"
        )
    ]


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1, using pointer jumping."""
    nearest = np.arange(len(values)) - 1
    active = np.arange(1, len(values))
    while len(active):
        active = active[
            (nearest[active] >= 0) & (values[nearest[active]] > values[active])
        ]
        nearest[active] = nearest[nearest[active]]
    return nearest


def _gram_bytes(width: int) -> int:
    """Return the minimizer n-gram size in bytes.

    Shorter n-grams would often repeat by chance, and longer ones would produce more segments.
    """
    return max(1, width // 3) if width < 24 else width // 24 * 8


def _minimizers(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each run of windows sharing a minimizer, and that minimizer's hash.

    Ties go to the leftmost n-gram, so the windows in a run contain it at different offsets and
    are all distinct.
    """
    ngram_size = _gram_bytes(width)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(text), "<u8", padded, strides=1) & (
        2 ** min(64, 8 * ngram_size) - 1
    )
    hashes = np.zeros(len(text) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes ^= hashes >> 32
        hashes += chunks[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    index_bits = len(hashes).bit_length()
    min_keys = hashes >> 32 << index_bits | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    starts, _ = runs(min_keys)
    return starts, hashes[min_keys[starts] & (2**index_bits - 1)]


def _with_segment_bytes(
    doc_bucket: DocumentBucket, segments: pa.Table, dtype: np.dtype
) -> np.ndarray:
    """Return ``segments`` as records with their zero-padded bytes in ``content``."""
    records = make_records(
        dtype, **{name: segments[name] for name in _SHARED_SEGMENT.names}
    )
    (max_length,) = dtype["content"].shape
    padded = np.concatenate([doc_bucket.units, np.zeros(max_length, np.uint8)])
    in_segment = (
        np.arange(max_length) < (records["windows"] + doc_bucket.width - 1)[:, None]
    )
    records["content"] = (
        sliding_window_view(padded, max_length)[doc_bucket.positions(records)]
        * in_segment
    )
    return records


def _factorise(records: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges of duplicate suffixes, and the suffixes that are still unresolved.

    A suffix is unresolved if another salt group might contain an earlier occurrence.
    """
    order = np.argsort(records["anchor"])
    anchor_starts, _ = runs(records["anchor"][order])
    batch_starts, _ = runs(
        lengths_to_offsets(records["windows"][order])[anchor_starts] // _AT_ONCE
    )
    duplicates, unresolved = [], []
    for batch in map(records.take, np.split(order, anchor_starts[batch_starts[1:]])):
        batch = batch.take(np.lexsort([batch["start"], batch["doc_id"]]))
        segment_index = np.repeat(np.arange(len(batch)), batch["windows"])
        offset = concat_ranges(np.zeros(len(batch), np.int64), batch["windows"])
        prefixes = sliding_window_view(batch["content"], width, axis=1)[
            segment_index, offset
        ]
        suffixes = cast_records(batch, _SHARED_SEGMENT).take(segment_index)
        suffixes["start"], suffixes["windows"] = suffixes["start"] + offset, 1
        is_duplicate = longest_previous_factors(prefixes) == width
        duplicates.append(merge_adjacent(suffixes.compress(is_duplicate)))

        is_unresolved = ~is_duplicate & (suffixes["lanes"] > 1)
        pending = cast_records(suffixes.compress(is_unresolved), records.dtype)
        pending["content"][:, :width] = prefixes[is_unresolved]
        pending["anchor"] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, prefixes[is_unresolved]), np.uint64
        )
        pending["lanes"] = (pending["lanes"] - 1) // SEGMENTS_PER_LANE + 1
        unresolved.append(pending)
    return np.concatenate(duplicates), np.concatenate(unresolved)


def _remove_duplicate_spans(
    doc_bucket: DocumentBucket, duplicates: np.ndarray
) -> pa.Table:
    covered = doc_bucket.covered(duplicates)
    spans, num_removed = doc_bucket.spans(covered)
    sizes = np.diff(doc_bucket.offsets)
    offsets = lengths_to_offsets(sizes - num_removed).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(doc_bucket.units[~covered])]
    deduplicated = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
    return pa.table(
        {
            "doc_id": doc_bucket.ids,
            "n_bytes": sizes,
            "n_removed": num_removed,
            "spans": spans,
            "kept": deduplicated,
        }
    )
