"""Shuffle large numbers of small records, such as one per word.

A Spark row takes several times the bytes of such a record, so each task packs its records for a
bucket into a single row holding a compressed NumPy array. Spark groups the packed rows by bucket,
and the bucket count scales with the input so that each bucket fits in memory.

With very many buckets, a task would have only a record or two for each. Records are then shuffled
in two stages through intermediate buckets, which limits each task's fan-out to the square root of
the bucket count.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import runs, mix64

PARCELS = "bucket int, records binary"
MAX_DIRECT_BUCKETS = 10_000


def bucket_count(texts: DataFrame, bytes_per_bucket: int) -> int:
    """Return the bucket count for ``bytes_per_bucket`` of ``text`` each, at least one per core."""
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("long") + 16)).first()[0] or 0
    )
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, math.ceil(total_bytes / bytes_per_bucket))


def pack_records(records: np.ndarray, bucket_ids: np.ndarray | int) -> pa.Table:
    """Pack records into one compressed row per non-empty bucket, preserving their order."""
    if np.ndim(bucket_ids):
        order = np.argsort(bucket_ids, kind="stable")
        records = records.take(order)
        bucket_ids = bucket_ids[order]
    else:
        bucket_ids = np.full(len(records), bucket_ids)
    # Transpose into byte planes, which compress far better than row-major records.
    planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    compressor = zstandard.ZstdCompressor(level=1)
    starts, lengths = runs(bucket_ids)
    payloads = [
        compressor.compress(np.ascontiguousarray(planes[:, start : start + length]))
        for start, length in zip(starts, lengths, strict=True)
    ]
    return pa.table(
        {
            "bucket": bucket_ids[starts].astype(np.int32),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def route_records(records: np.ndarray, to: np.ndarray, num_buckets: int) -> pa.Table:
    """Pack records so that ``shuffle_to_buckets`` routes them to the destination buckets ``to``."""
    if num_buckets <= MAX_DIRECT_BUCKETS:
        return pack_records(records, to)
    to = to.astype(np.int64)
    fan_out = math.isqrt(num_buckets)
    routed = make_records(_routed_dtype(records.dtype), to=to, record=records)
    # The intermediate bucket chosen within each range must be deterministic across task retries.
    return pack_records(routed, to - to % fan_out + to.sum() % fan_out)


def route_by_key(records: np.ndarray, keys: np.ndarray, num_buckets: int) -> pa.Table:
    """Hash-partition records with ``route_records`` so that equal keys share a bucket."""
    return route_records(
        records,
        (mix64(keys) % num_buckets).astype(np.min_scalar_type(num_buckets)),
        num_buckets,
    )


def shuffle_to_buckets(
    routed_df: DataFrame, dtype: np.dtype, num_buckets: int
) -> DataFrame:
    """Return the output of ``route_records`` keyed by destination bucket, repacking if needed."""

    def repack(_: int, packed_rows: pa.Table) -> pa.Table:
        routed = unpack_records(packed_rows, _routed_dtype(dtype))
        return pack_records(routed["record"], routed["to"])

    return (
        routed_df
        if num_buckets <= MAX_DIRECT_BUCKETS
        else apply_per_bucket(routed_df, repack)
    )


def _routed_dtype(dtype: np.dtype) -> np.dtype:
    return np.dtype([("to", "i4"), ("record", dtype)])


def unpack_records(
    packed_rows: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> np.ndarray:
    """Unpack all records in ``packed_rows``. Row order is not guaranteed after a shuffle."""
    decompressor = zstandard.ZstdDecompressor()
    payloads = packed_rows["records"].to_pylist()
    total_bytes = sum(map(zstandard.frame_content_size, payloads))
    buffer = np.empty((total_bytes // dtype.itemsize, dtype.itemsize), np.uint8)
    offset = 0
    for payload in payloads:
        planes = np.frombuffer(decompressor.decompress(payload), np.uint8)
        chunk = planes.reshape(dtype.itemsize, -1).T
        buffer[offset : offset + len(chunk)] = chunk
        offset += len(chunk)
    return buffer.reshape(-1).view(dtype)


def make_records(dtype: np.dtype, **fields: np.ndarray | float) -> np.ndarray:
    """Build a structured array with the length of the first field. Omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def cast_records(records: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Cast ``records`` to ``dtype``, matching fields by name and zero-filling new ones."""
    names = [name for name in dtype.names if name in records.dtype.names]
    return make_records(dtype, **{name: records[name] for name in names})


def map_packed_rows(
    table: DataFrame,
    func: Callable[[int, pa.RecordBatch], pa.Table],
    schema: str = PARCELS,
) -> DataFrame:
    """Apply ``func(bucket, packed_row)`` to each packed row, without a shuffle."""

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, bucket in enumerate(batch["bucket"].to_pylist()):
                yield from func(bucket, batch.slice(row, 1)).to_batches()

    return table.mapInArrow(map_batches, schema)


def apply_per_bucket(
    table: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str = PARCELS
) -> DataFrame:
    """Apply ``func(bucket, rows)`` to each bucket."""
    grouped = table.groupBy("bucket")
    return grouped.applyInArrow(lambda key, rows: func(key[0].as_py(), rows), schema)


def cogroup_buckets(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str = PARCELS,
) -> DataFrame:
    """Apply ``func(bucket, left_rows, right_rows)`` to each bucket present in either table."""
    cogrouped = left.groupBy("bucket").cogroup(right.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda key, left_rows, right_rows: func(key[0].as_py(), left_rows, right_rows),
        schema,
    )
