"""Document bucketing and sliding windows shared by byte-level and word-level deduplication.

A window is a fixed number of consecutive units (bytes or words) in one document. Each operator
assigns every window an anchor, a key derived only from its content, so equal windows have equal
anchors. Consecutive windows with the same anchor form a segment, and only segments are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import lengths_to_offsets, is_run_start, concat_ranges, runs
from cardlens.llm.frames import text_or_empty
from cardlens.llm.parcels import bucket_count, cast_records, make_records, route_records

# A stretch is a range of consecutive windows in a document. A segment adds their shared anchor.
STRETCH = np.dtype([("doc_id", "i8"), ("start", "i4"), ("windows", "i4")])
SEGMENT = np.dtype([("anchor", "u8"), *STRETCH.descr])
SPANS = "array<struct<start: bigint, end: bigint>>"

BYTES_PER_SHELF = 4 << 20

_WINDOWS_AT_ONCE = 1 << 17
# Lehmer generator constants, used as a hash that gives identical results in SQL and NumPy.
_MODULUS, _MULTIPLIER = 2**31 - 1, 950_706_376


def bucket_documents(documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the ``doc_id``, ``text`` and assigned ``bucket`` of every row, and the bucket count."""
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    num_buckets = bucket_count(texts, BYTES_PER_SHELF)
    key = F.coalesce("doc_id", F.xxhash64("text"))
    bucket = F.pmod(key, _MODULUS) * _MULTIPLIER % _MODULUS % num_buckets
    return texts.withColumn("bucket", bucket.cast("int")), num_buckets


def route_to_document_buckets(
    records: np.ndarray, dtype: np.dtype, num_buckets: int
) -> pa.Table:
    """Cast ``records`` to ``dtype`` and route each one to its document's bucket."""
    target_buckets = records["doc_id"] % _MODULUS * _MULTIPLIER % _MODULUS % num_buckets
    return route_records(cast_records(records, dtype), target_buckets, num_buckets)


def merge_adjacent(records: np.ndarray) -> np.ndarray:
    """Merge consecutive records whose window ranges are contiguous within a document."""
    if not len(records):
        return records
    shift = records["start"] - lengths_to_offsets(records["windows"])[:-1]
    starts, _ = runs(records["doc_id"], shift)
    merged = records[starts]
    merged["windows"] = np.add.reduceat(records["windows"], starts)
    return merged


@dataclass(frozen=True)
class DocumentBucket:
    """One bucket's documents sorted by id, with their units concatenated into one array.

    When rows share a ``doc_id``, only the one with the greatest text is processed. ``leader`` maps
    each row to the row whose result it uses: itself, or the processed row that it duplicates.
    """

    ids: pa.Array
    texts: pa.Array
    units: np.ndarray
    offsets: np.ndarray
    taking_part: np.ndarray
    leader: np.ndarray
    width: int

    @classmethod
    def of(
        cls,
        rows: pa.Table,
        split: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        window_size: int,
    ) -> Self:
        """Build a bucket with ``window_size``-unit windows. ``split`` returns units and offsets."""
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "descending")])
        ids = rows["doc_id"].combine_chunks()
        texts = rows["text"].combine_chunks()
        canonical_rows, rows_per_id = runs(ids.drop_null().to_numpy())
        first_with_id = np.repeat(canonical_rows, rows_per_id)
        source_rows = np.arange(len(ids))
        for row in np.flatnonzero(first_with_id != source_rows[: len(first_with_id)]):
            if pc.equal(texts[row], texts[first_with_id[row]]).as_py():
                source_rows[row] = first_with_id[row]
        return cls(ids, texts, *split(texts), canonical_rows, source_rows, window_size)

    def cut(
        self, find_anchor_runs: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Split the canonical document of each ``doc_id`` into segments.

        ``find_anchor_runs`` takes a batch of units and returns the start index and anchor of each
        run of windows with the same anchor. Windows that cross a document boundary are dropped here.
        """
        num_windows = len(self.units) - self.width + 1
        if num_windows <= 0:
            return np.zeros(0, SEGMENT)
        run_starts, anchors = [], []
        for batch_start in range(0, num_windows, _WINDOWS_AT_ONCE):
            starts, batch_anchors = find_anchor_runs(
                self.units[batch_start:][: _WINDOWS_AT_ONCE + self.width - 1]
            )
            run_starts.append(starts + batch_start)
            anchors.append(batch_anchors)
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)
        doc_starts = self.offsets[self.taking_part]
        window_limits = np.maximum(
            doc_starts, self.offsets[self.taking_part + 1] - self.width + 1
        )
        first_run = np.searchsorted(run_starts, doc_starts, "right") - 1
        run_count = np.where(
            window_limits > doc_starts,
            np.searchsorted(run_starts, window_limits) - first_run,
            0,
        )
        run_indices = concat_ranges(first_run, run_count)
        starts = np.maximum(run_starts[run_indices], np.repeat(doc_starts, run_count))
        ends = np.minimum(
            np.append(run_starts, num_windows)[run_indices + 1],
            np.repeat(window_limits, run_count),
        )
        return make_records(
            SEGMENT,
            anchor=anchors[run_indices],
            doc_id=np.repeat(self.ids.take(self.taking_part).to_numpy(), run_count),
            start=starts - np.repeat(doc_starts, run_count),
            windows=ends - starts,
        )

    def positions(self, stretches: np.ndarray) -> np.ndarray:
        """Return the start offset in ``units`` of each window range."""
        ids = self.ids.take(self.taking_part).to_numpy()
        rows = self.taking_part[np.searchsorted(ids, stretches["doc_id"])]
        return self.offsets[rows] + stretches["start"]

    def covered(self, stretches: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the units covered by any window in ``stretches``."""
        starts = self.positions(stretches)
        depth = np.zeros(len(self.units) + 1, np.int32)
        np.add.at(depth, starts, np.int32(1))
        np.add.at(depth, starts + stretches["windows"] + self.width - 1, np.int32(-1))
        is_covered = np.cumsum(depth, out=depth)[:-1] > 0
        for row in np.flatnonzero(self.leader != np.arange(len(self.leader))):
            is_covered[self._extent(row)] = is_covered[self._extent(self.leader[row])]
        return is_covered

    def spans(self, is_covered: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return each row's maximal spans of covered units and their total length."""
        is_boundary = np.append(is_run_start(is_covered), True)
        is_boundary[self.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        is_span = is_covered[bounds[:-1]]
        starts = bounds[:-1][is_span]
        ends = bounds[1:][is_span]
        span_offsets = np.searchsorted(starts, self.offsets)
        doc_starts = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        covered_counts = np.diff(lengths_to_offsets(ends - starts)[span_offsets])
        return (
            pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            covered_counts,
        )

    def _extent(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])
