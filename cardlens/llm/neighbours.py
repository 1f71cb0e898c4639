"""Approximate nearest neighbour search on a k-means tree, calibrated to a target recall.

The tree is fitted on a bounded sample and every vector is assigned to a leaf. A query probes
leaves in best-bin-first order until it has enough candidates. That number is calibrated by
finding the exact neighbours of sample queries by brute force, then widening the search until it
reaches the target recall.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, takewhile
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrays import lengths_to_offsets, concat_ranges
from cardlens.llm.frames import checkpoint_table, broadcast_with_classes
from cardlens.llm.kmeans_tree import (
    KMeansTree,
    nearest_candidate_mask,
    squared_distances,
    squared_norms,
)
from cardlens.llm.vectors import (
    ROWS_PER_SHARD,
    as_matrix,
    top_k_per_query,
    get_matrix_shape,
    search_shards,
    filter_valid_vectors,
)
from cardlens.session import get_parallelism

MAX_SAMPLE_ROWS = 100_000
MAX_CALIBRATION_QUERIES = 256

_MIN_SAMPLE_PER_LEAF = 8
_WIDENING = 1.25


@dataclass(frozen=True)
class _IndexLayout:
    """The tree and its leaf offsets: leaf ``n`` spans positions ``starts[n]`` to ``starts[n + 1]``.

    A shard spans a fixed number of positions, so it holds many small leaves or part of a large one.
    """

    tree: KMeansTree
    starts: np.ndarray
    rows_per_shard: int

    def visits(self, query: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each non-empty leaf, best bin first, with the number of vectors seen before it."""
        num_seen = 0
        for leaf in self.tree.best_bins(query):
            if size := self.starts.item(leaf + 1) - self.starts.item(leaf):
                yield leaf, num_seen
                num_seen += size

    def shards_of(self, leaf: int) -> range:
        start = self.starts.item(leaf)
        end = self.starts.item(leaf + 1)
        return range(start // self.rows_per_shard, (end - 1) // self.rows_per_shard + 1)

    def leaves_to_search(self, query: np.ndarray, min_candidates: int) -> list[int]:
        """Return the best leaves covering ``min_candidates`` vectors. A full scan skips traversal."""
        if min_candidates >= self.starts[-1]:
            return np.flatnonzero(np.diff(self.starts)).tolist()
        return [
            leaf
            for leaf, _ in takewhile(
                lambda visit: visit[1] < min_candidates, self.visits(query)
            )
        ]

    def seen_before(self, query: np.ndarray, leaves: list[int]) -> list[int]:
        """Count the vectors seen before each of ``leaves``, stopping once all are visited."""
        target_leaves = set(leaves)
        target_visits = (
            visit for visit in self.visits(query) if visit[0] in target_leaves
        )
        seen_by_leaf = dict(islice(target_visits, len(target_leaves)))
        return [seen_by_leaf[leaf] for leaf in leaves]


@dataclass(frozen=True)
class NeighbourIndex:
    """A vector index partitioned by leaf and shard. Inputs have ``vec_id`` and ``embedding``.

    Only non-zero vectors that pass ``filter_valid_vectors`` are indexed or used as queries.
    Shorter vectors are zero-padded, and other columns are ignored.
    """

    rows: DataFrame
    layout: Broadcast
    size: int
    width: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        leaf_size: int = 64,
        branching: int = 16,
        max_sample_rows: int = MAX_SAMPLE_ROWS,
        rows_per_shard: int = ROWS_PER_SHARD,
        seed: int = 0,
    ) -> Self:
        """Index every vector using a tree fitted on a seeded sample of up to ``max_sample_rows``."""
        vectors = checkpoint_table(
            _filter_nonzero_vectors(vectors).withColumn(
                "lot", F.xxhash64(F.lit(seed), "vec_id")
            )
        )
        size, width = get_matrix_shape(vectors)
        _, sample = as_matrix(
            vectors.orderBy("lot").limit(max_sample_rows).toArrow(), width
        )
        samples_per_leaf = max(
            _MIN_SAMPLE_PER_LEAF, leaf_size * len(sample) // max(size, 1)
        )
        spark = vectors.sparkSession
        tree = broadcast_with_classes(
            spark, KMeansTree.fit(sample, samples_per_leaf, branching, seed)
        )

        def assign_leaves(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column(
                    "leaf", tree.value.leaves_of(as_matrix(batch, width)[1])
                )

        schema = "vec_id bigint, embedding array<double>, lot bigint, leaf int"
        with_leaf = checkpoint_table(vectors.mapInArrow(assign_leaves, schema))
        leaf_counts = np.zeros(len(tree.value.children), np.int64)
        for leaf, count in with_leaf.groupBy("leaf").count().collect():
            leaf_counts[leaf] = count
        layout = broadcast_with_classes(
            spark,
            _IndexLayout(tree.value, lengths_to_offsets(leaf_counts), rows_per_shard),
        )

        @F.arrow_udf("int")
        def assign_shard(leaves: pa.Array, id_hashes: pa.Array) -> pa.Array:
            starts, ends = (
                layout.value.starts[leaves.to_numpy() + offset] for offset in (0, 1)
            )
            return pa.array(
                (starts + id_hashes.to_numpy() % (ends - starts)) // rows_per_shard,
                pa.int32(),
            )

        return cls(
            checkpoint_table(
                with_leaf.withColumn("shard", assign_shard("leaf", "lot"))
            ),
            layout,
            size,
            width,
        )

    def search(self, queries: DataFrame, k: int, checks: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id``, ``score`` (the exact distance) and ``leaf``.

        Each query probes leaves until they cover at least ``max(checks, k + 1)`` vectors. A query
        never matches its own id, and ties are broken by the smaller id.
        """
        layout = self.layout
        width = self.width
        min_candidates = max(checks, k + 1)
        queries = checkpoint_table(
            _filter_nonzero_vectors(queries).repartition(
                get_parallelism(self.rows.sparkSession)
            )
        )
        padded_width = max(width, get_matrix_shape(queries)[1])

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, query in enumerate(as_matrix(batch, padded_width)[1]):
                    leaves_by_shard = defaultdict(list)
                    for leaf in layout.value.leaves_to_search(
                        query[:width], min_candidates
                    ):
                        for shard in layout.value.shards_of(leaf):
                            leaves_by_shard[shard].append(leaf)
                    yield (
                        batch.take(np.full(len(leaves_by_shard), row))
                        .append_column(
                            "shard", pa.array(leaves_by_shard.keys(), pa.int32())
                        )
                        .append_column(
                            "leaves",
                            pa.array(leaves_by_shard.values(), pa.list_(pa.int32())),
                        )
                    )

        probe_schema = (
            "vec_id bigint, embedding array<double>, shard int, leaves array<int>"
        )
        matches = search_shards(
            self.rows,
            queries.mapInArrow(route_queries, probe_schema),
            lambda rows, probes: _nearest_in_leaves(rows, probes, padded_width, k),
            "query_id bigint, vec_id bigint, score double, leaf int",
        )
        return top_k_per_query(matches, F.col("score"), k)

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        max_queries: int = MAX_CALIBRATION_QUERIES,
    ) -> int:
        """Return a ``checks`` value that achieves ``recall`` on a sample of ``queries``."""
        layout, width = self.layout, self.width
        sample = checkpoint_table(
            _filter_nonzero_vectors(queries)
            .orderBy(F.xxhash64("vec_id"))
            .limit(max_queries)
        )
        ground_truth = (
            self.search(sample, k, checks=self.size)
            .groupBy(F.col("query_id").alias("vec_id"))
            .agg(F.collect_list("leaf").alias("leaves"))
            .join(
                sample.withColumn("embedding", F.slice("embedding", 1, width)), "vec_id"
            )
            .repartition(min(max_queries, get_parallelism(sample.sparkSession)))
        )

        def compute_search_depths(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for query, leaves in zip(
                    as_matrix(batch, width)[1], batch["leaves"], strict=True
                ):
                    yield pa.record_batch(
                        {"seen": layout.value.seen_before(query, leaves.as_py())}
                    )

        search_depths = (
            ground_truth.mapInArrow(compute_search_depths, "seen bigint")
            .toArrow()["seen"]
            .to_numpy()
        )
        checks = k + 1
        while (search_depths < checks).sum() < min(recall, 1) * len(search_depths):
            checks = int(checks * _WIDENING) + 1
        return checks


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score`` of the approximate top ``k``.

    A query with fewer candidates returns all of them. If either table is empty, so is the result.
    """
    index = NeighbourIndex.build(vectors)
    return index.search(queries, k, index.calibrate(queries, k, recall)).drop("leaf")


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return filter_valid_vectors(
        vectors.filter(F.exists("embedding", lambda component: component != 0))
    )


def _nearest_in_leaves(
    rows: pa.Table, probes: pa.Table, width: int, k: int
) -> pa.Table:
    rows = rows.sort_by("leaf")
    (ids, vectors), row_leaves = as_matrix(rows, width), rows["leaf"].to_numpy()
    query_ids, queries = as_matrix(probes, width)
    sq_norms = squared_norms(vectors)
    matches = []
    scores = []
    for query_id, query, leaves in zip(
        query_ids, queries, probes["leaves"], strict=True
    ):
        starts, ends = _leaf_row_ranges(row_leaves, leaves.values.to_numpy())
        candidates = concat_ranges(starts, ends - starts)
        dot_products = np.concatenate(
            [vectors[a:b] @ query for a, b in zip(starts, ends, strict=True)]
        )
        is_not_self = ids[candidates] != query_id
        candidates = candidates[is_not_self]
        dot_products = dot_products[is_not_self]
        candidates = candidates[
            nearest_candidate_mask(
                sq_norms[candidates] + query @ query, dot_products, width, k
            )
        ]
        distances = np.sqrt(squared_distances(vectors.take(candidates, axis=0), query))
        top_k = np.lexsort([ids[candidates], distances])[:k]
        matches.append(candidates[top_k])
        scores.append(distances[top_k])
    match_indices = np.concatenate([np.zeros(0, np.int64), *matches])
    return pa.table(
        {
            "query_id": np.repeat(query_ids, np.fromiter(map(len, matches), np.int64)),
            "vec_id": ids[match_indices],
            "score": np.concatenate([[], *scores]),
            "leaf": row_leaves[match_indices],
        }
    )


def _leaf_row_ranges(
    row_leaves: np.ndarray, leaves: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of ``leaves`` in sorted ``row_leaves``, merging adjacent ranges."""
    leaves = np.sort(leaves)
    starts = np.searchsorted(row_leaves, leaves)
    ends = np.searchsorted(row_leaves, leaves, "right")
    is_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, is_gap)], ends[np.append(is_gap, True)]
