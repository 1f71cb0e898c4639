"""Detects duplicate word segments by grouping them on their anchors.

- A segment with a unique anchor shares no window with any other segment.
- Segments with the same 64-bit anchor and 64-bit digest are duplicates in full.
- The rest are flagged ``CONTESTED``. Their windows are then reprocessed as individual segments.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from cardlens.llm.arrays import combine_hashes, lengths_to_offsets, concat_ranges, runs
from cardlens.llm.parcels import (
    cast_records,
    shuffle_to_buckets,
    apply_per_bucket,
    make_records,
    route_by_key,
    unpack_records,
)
from cardlens.llm.shelves import (
    STRETCH,
    DocumentBucket,
    merge_adjacent,
    route_to_document_buckets,
)

VERDICT = np.dtype([*STRETCH.descr, ("findings", "u1")])
# Segment bit flags: has a duplicate, shares its anchor with a different segment, and is
# represented by a canonical copy in later stages.
REPEATED, CONTESTED, _FOLDED = 1, 2, 4

# A passage can occur in every bucket, so limit how many senders one task receives it from.
SENDERS_PER_LANE = 20_000

_DIGESTED = np.dtype([("anchor", "u8"), ("digest", "u8"), *VERDICT.descr])
_WINDOWS_AT_ONCE = 1 << 20


def filter_by_flag(records: np.ndarray, flag: int) -> np.ndarray:
    return records[records["findings"] & flag > 0]


def with_digests(doc_bucket: DocumentBucket, segments: np.ndarray) -> np.ndarray:
    segments, starts = cast_records(segments, _DIGESTED), doc_bucket.positions(segments)
    contents = _iter_segment_bytes(
        doc_bucket, starts, starts + segments["windows"] + doc_bucket.width - 1
    )
    segments["digest"] = np.fromiter(map(xxhash.xxh3_64_intdigest, contents), np.uint64)
    return segments


def explode_windows(
    doc_bucket: DocumentBucket, stretches: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches with one segment per window of ``stretches``, keyed by a 128-bit content hash."""
    stretches = stretches[np.argsort(doc_bucket.positions(stretches))]
    batch_starts, _ = runs(
        lengths_to_offsets(stretches["windows"])[:-1] // _WINDOWS_AT_ONCE
    )
    for batch in np.split(stretches, batch_starts[1:]):
        starts = concat_ranges(doc_bucket.positions(batch), batch["windows"])
        digests = map(
            xxhash.xxh3_128_digest,
            _iter_segment_bytes(doc_bucket, starts, starts + doc_bucket.width),
        )
        digest_halves = np.fromiter(digests, "V16", len(starts)).view(np.uint64)
        yield make_records(
            _DIGESTED,
            anchor=digest_halves[::2],
            digest=digest_halves[1::2],
            doc_id=np.repeat(batch["doc_id"], batch["windows"]),
            start=concat_ranges(batch["start"], batch["windows"]),
            windows=1,
        )


def route_by_anchor(
    segments: np.ndarray, sender: int, num_buckets: int, hop: int = 1
) -> pa.Table:
    """Pack segments for a shuffle by anchor, salting the key when there are very many buckets.

    Duplicates are marked locally first. Non-canonical copies are spread evenly to avoid skew.
    """
    is_duplicate = _fold(segments)["findings"] & _FOLDED > 0
    canonical = segments[~is_duplicate]
    duplicates = segments[is_duplicate]
    duplicates = merge_adjacent(
        duplicates[np.lexsort([duplicates["start"], duplicates["doc_id"]])]
    )
    duplicates["anchor"] = duplicates["digest"] = 0
    num_salts = -(-num_buckets // SENDERS_PER_LANE**hop)
    keys = [
        combine_hashes(canonical["anchor"], sender % num_salts),
        combine_hashes(duplicates["doc_id"], duplicates["start"]),
    ]
    return route_by_key(
        np.concatenate([canonical, duplicates]), np.concatenate(keys), num_buckets
    )


def classify_segments(routed: DataFrame, num_buckets: int) -> DataFrame:
    """Flag the segments from ``route_by_anchor`` and shuffle the results to their document buckets."""

    def reroute(hop: int, bucket: int, packed: pa.Table) -> pa.Table:
        return route_by_anchor(
            unpack_records(packed, _DIGESTED), bucket, num_buckets, hop
        )

    def flag_segments(_: int, packed: pa.Table) -> pa.Table:
        segments = _fold(unpack_records(packed, _DIGESTED))
        segments["findings"][_find_anchor_collisions(segments)] |= CONTESTED
        return route_to_document_buckets(
            segments[segments["findings"] > 0], VERDICT, num_buckets
        )

    hop = 1
    while num_buckets > SENDERS_PER_LANE**hop:
        hop += 1
        routed = apply_per_bucket(
            shuffle_to_buckets(routed, _DIGESTED, num_buckets), partial(reroute, hop)
        )
    return shuffle_to_buckets(
        apply_per_bucket(
            shuffle_to_buckets(routed, _DIGESTED, num_buckets), flag_segments
        ),
        VERDICT,
        num_buckets,
    )


def _fold(segments: np.ndarray) -> np.ndarray:
    """Flag identical segments as repeated in place, with the earliest as the canonical copy."""
    candidates = _find_anchor_collisions(segments)
    sort_fields = ("start", "doc_id", "digest", "anchor")
    candidates = candidates[
        np.lexsort([segments[name][candidates] for name in sort_fields])
    ]
    group_starts, group_sizes = runs(
        segments["anchor"][candidates], segments["digest"][candidates]
    )
    segments["findings"][np.delete(candidates, group_starts)] = REPEATED | _FOLDED
    segments["findings"][candidates[group_starts[group_sizes > 1]]] |= REPEATED
    return segments


def _find_anchor_collisions(segments: np.ndarray) -> np.ndarray:
    """Return the indices of segments that share an anchor, ignoring non-canonical copies."""
    canonical_indices = np.flatnonzero(segments["findings"] & _FOLDED == 0)
    canonical_indices = canonical_indices[
        np.argsort(segments["anchor"][canonical_indices])
    ]
    _, group_sizes = runs(segments["anchor"][canonical_indices])
    return canonical_indices[np.repeat(group_sizes > 1, group_sizes)]


def _iter_segment_bytes(
    doc_bucket: DocumentBucket, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    content = doc_bucket.units.tobytes()
    unit_size = doc_bucket.units.itemsize
    bounds = zip(
        memoryview(starts * unit_size), memoryview(ends * unit_size), strict=True
    )
    return (content[start:end] for start, end in bounds)
