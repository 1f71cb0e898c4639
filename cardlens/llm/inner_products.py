"""Exact top-k inner product search with norm buckets, based on LEMP (Teflioudi et al., 2015).

Vectors are sorted by norm into shards, and within each shard into small buckets. Searching the
largest-norm vectors first gives each query a score threshold (the ``bar`` column). Dividing it by
the query norm and a bucket's maximum norm gives the minimum cosine similarity of a better match:

- above 1, the bucket and all lower-norm buckets are pruned, which can skip entire shards;
- if it is high, the query's largest coordinates restrict those of a match to narrow intervals;
- otherwise vectors can only be pruned by norm.

The remaining candidates are verified with exact integer inner products.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import concat_ranges
from cardlens.llm.frames import checkpoint_table
from cardlens.llm.vectors import (
    ROWS_PER_SHARD,
    as_matrix,
    top_k_per_query,
    get_matrix_shape,
    search_shards,
    filter_valid_vectors,
)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_ROWS_PER_BUCKET = 256
_QUERY_BATCH_SIZE = 2048
_FOCUS_COORDINATES = 4
# Bounds are widened by this tolerance so that rounding errors never prune a true match.
_TOLERANCE = 1e-6
_NO_SCORE, _NO_ID = -(2**63) + 1, 2**63 - 1


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256.0,
    rows_per_shard: int = ROWS_PER_SHARD,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs need ``vec_id`` and ``embedding`` columns. Each component ``x`` is quantised to
    ``floor(scale * x)``. A query never matches its own id, ties are broken by the smaller id, and
    a query with fewer than ``k`` candidates returns all of them.

    Only rows that pass ``filter_valid_vectors`` are used. Vectors with fewer dimensions are
    zero-padded, and other columns are ignored. The result is empty if either input is empty.
    Raises ``OverflowError`` if the norms are so large that a score might not fit in 64 bits.
    """
    vectors, queries = (
        checkpoint_table(_quantise(df, scale)) for df in (vectors, queries)
    )
    num_vectors, dim = get_matrix_shape(vectors)
    dim = max(dim, get_matrix_shape(queries)[1])
    shards = checkpoint_table(
        vectors.repartitionByRange(
            num_vectors // rows_per_shard + 1, F.desc("length"), "vec_id"
        ).withColumn("shard", F.spark_partition_id())
    )
    shard_stats = sorted(shards.groupBy("shard").agg(F.max("length")).collect()) or [
        (0, 0.0)
    ]
    shard_ids, max_norms = (
        np.array(column) for column in zip(*shard_stats, strict=True)
    )
    if (
        max_norms[0] * (queries.agg(F.max("length")).first()[0] or 0) * (1 + _TOLERANCE)
        >= 2**63
    ):
        raise OverflowError("scores might not fit in 64 bits; choose a smaller scale")

    def search_shard(shard_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        probes = as_matrix(
            shard_rows.sort_by([("length", "descending"), ("vec_id", "ascending")]), dim
        )
        offsets = range(0, max(len(query_rows), 1), _QUERY_BATCH_SIZE)
        batches = (query_rows.slice(offset, _QUERY_BATCH_SIZE) for offset in offsets)
        return pa.concat_tables(
            _scan_top_k(*probes, *as_matrix(batch, dim), batch["bar"].to_numpy(), k)
            for batch in batches
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each query to the remaining shards whose maximum norm could meet its threshold."""
        for batch in batches:
            min_norms = _min_required_norms(
                batch["bar"].to_numpy(), batch["length"].to_numpy()
            )
            shard_counts = np.searchsorted(-max_norms[1:], -min_norms, "right")
            for rows in np.array_split(
                np.arange(len(batch)), 1 + shard_counts.sum() // ROWS_PER_SHARD
            ):
                shard = pa.array(
                    shard_ids[concat_ranges(np.ones_like(rows), shard_counts[rows])],
                    pa.int32(),
                )
                yield batch.take(np.repeat(rows, shard_counts[rows])).append_column(
                    "shard", shard
                )

    initial_queries = queries.withColumns(
        {"bar": F.lit(_NO_SCORE), "shard": F.lit(shard_stats[0][0])}
    )
    initial_matches = checkpoint_table(
        search_shards(shards, initial_queries, search_shard, _MATCH_SCHEMA)
    )
    thresholds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("bar")
    )
    queries_with_thresholds = queries.join(thresholds, "vec_id", "left").fillna(
        {"bar": _NO_SCORE}
    )
    routed_schema = (
        "vec_id bigint, embedding array<bigint>, length double, bar bigint, shard int"
    )
    remaining_matches = search_shards(
        shards,
        queries_with_thresholds.mapInArrow(route_queries, routed_schema),
        search_shard,
        _MATCH_SCHEMA,
    )
    return top_k_per_query(initial_matches.union(remaining_matches), F.desc("score"), k)


def candidates(
    queries: np.ndarray, thresholds: np.ndarray, bucket: np.ndarray
) -> np.ndarray:
    """Return a mask of (query, bucket vector) pairs whose score may meet the query's threshold."""
    query_norms, query_directions = _norms_and_directions(queries)
    norms, directions = _norms_and_directions(bucket)
    min_norms = _min_required_norms(thresholds, query_norms)
    candidate_mask = norms >= min_norms[:, None]
    min_cosine = min_norms / max(norms.max(), 1)
    # A coordinate interval can only prune if the cone around the query excludes a pole of that axis.
    is_selective = (min_cosine > 0) & (min_cosine <= 1)
    is_selective &= min_cosine**2 + np.abs(query_directions).max(axis=1) ** 2 > 0.5
    query_idx = np.flatnonzero(is_selective)
    radius = np.arccos(min_cosine[query_idx]) + _TOLERANCE
    focus_coordinates = np.argsort(-np.abs(query_directions[query_idx]), axis=1)[
        :, :_FOCUS_COORDINATES
    ]
    for coordinate in focus_coordinates.T:
        angle = np.arccos(np.clip(query_directions[query_idx, coordinate], -1, 1))
        lower_bound = np.cos(np.minimum(angle + radius, math.pi)) - _TOLERANCE
        upper_bound = np.cos(np.maximum(angle - radius, 0)) + _TOLERANCE
        values = directions.T[coordinate]
        candidate_mask[query_idx] &= (values >= lower_bound[:, None]) & (
            values <= upper_bound[:, None]
        )
    return candidate_mask


def _quantise(vectors: DataFrame, scale: float) -> DataFrame:
    quantised = F.transform("embedding", lambda component: F.floor(component * scale))
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    return (
        filter_valid_vectors(vectors)
        .withColumn("embedding", quantised)
        .withColumn("length", F.sqrt(squared_norm))
    )


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the norms and directions of integer vectors, whose norms are 0 or at least 1."""
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.maximum(norms, 1)[:, None]


def _min_required_norms(thresholds: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
    """Return the minimum norm a vector needs to meet each query's threshold."""
    return np.maximum(thresholds, 0) / np.maximum(query_norms, 1) * (1 - _TOLERANCE)


def _exact_inner_products(queries: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float64 arithmetic if sums stay below 2**53."""
    max_abs_values = (
        float(np.abs(matrix).max(initial=0)) for matrix in (queries, probes)
    )
    if math.prod(max_abs_values) * queries.shape[1] >= 2**53:
        return queries @ probes.T
    return (queries.astype(np.float64) @ probes.T.astype(np.float64)).astype(np.int64)


def _scan_top_k(
    probe_ids: np.ndarray,
    probes: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    initial_thresholds: np.ndarray,
    k: int,
) -> pa.Table:
    """Scan ``probes``, sorted by descending norm, for each query's top ``k`` that meet its threshold."""
    top_scores = np.full((len(queries), k), _NO_SCORE)
    top_ids = np.full((len(queries), k), _NO_ID)
    for start in range(0, len(probes), _ROWS_PER_BUCKET):
        thresholds = np.maximum(initial_thresholds, top_scores[:, -1])
        candidate_mask = candidates(
            queries, thresholds, probes[start : start + _ROWS_PER_BUCKET]
        )
        query_idx = np.flatnonzero(candidate_mask.any(axis=1))
        probe_idx = np.flatnonzero(candidate_mask.any(axis=0))
        probe_idx += start
        products = _exact_inner_products(queries[query_idx], probes[probe_idx])
        candidate_ids = probe_ids[probe_idx]
        kth_score = top_scores[query_idx, -1:]
        kth_id = top_ids[query_idx, -1:]
        qualifies = (products > kth_score) | (
            (products == kth_score) & (candidate_ids < kth_id)
        )
        qualifies &= (products >= thresholds[query_idx, None]) & (
            candidate_ids != query_ids[query_idx, None]
        )
        needs_update = qualifies.any(axis=1)
        query_idx = query_idx[needs_update]
        qualifies = qualifies[needs_update]
        merged_scores = np.hstack(
            [
                top_scores[query_idx],
                np.where(qualifies, products[needs_update], _NO_SCORE),
            ]
        )
        merged_ids = np.hstack(
            [top_ids[query_idx], np.where(qualifies, candidate_ids, _NO_ID)]
        )
        order = np.lexsort([merged_ids, -merged_scores])[:, :k]
        top_scores[query_idx] = np.take_along_axis(merged_scores, order, axis=1)
        top_ids[query_idx] = np.take_along_axis(merged_ids, order, axis=1)
    is_match = top_scores > _NO_SCORE
    query_id = np.repeat(query_ids, is_match.sum(axis=1))
    return pa.table(
        {
            "query_id": query_id,
            "vec_id": top_ids[is_match],
            "score": top_scores[is_match],
        }
    )
