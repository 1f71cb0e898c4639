"""Tests for inner-product and nearest-neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardlens.llm import kmeans_tree, neighbours
from cardlens.llm import vectors as tiling
from cardlens.llm.arrays import lengths_to_offsets
from cardlens.llm.inner_products import candidates, top_inner_products
from cardlens.llm.kmeans_tree import KMeansTree, squared_distances
from cardlens.llm.neighbours import NeighbourIndex, nearest_neighbours
from cardlens.session import create_small_df

SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTOR_ROWS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [-math.inf]),
    (None, [9.0]),
]


def create_embeddings_df(spark, matrix):
    return create_small_df(
        spark, [*enumerate(matrix.tolist()), *INVALID_VECTOR_ROWS], SCHEMA
    )


def generate_clustered_vectors(n_rows, dim, noise):
    """Generate vectors of varied norms around a few directions; about a third are identical."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(12, dim))[rng.integers(12, size=n_rows)]
    matrix = (matrix + rng.normal(0, noise, matrix.shape)) * rng.lognormal(
        0, 0.4, (n_rows, 1)
    )
    matrix[rng.random(n_rows) < 1 / 3] = matrix[0]
    return matrix


def brute_force_top_k(costs, query_id, k):
    return [i for i in np.argsort(costs, kind="stable").tolist() if i != query_id][:k]


@pytest.mark.parametrize(
    ("scale", "rows_per_shard"), [(256, 700), (1, 150), (2**27, 10**6)]
)
def test_top_inner_products_match_brute_force(
    spark, monkeypatch, scale, rows_per_shard
):
    monkeypatch.setattr(tiling, "QUERIES_PER_TILE", 40)
    matrix = generate_clustered_vectors(2_000, 6, 0.3)
    matrix[20] = 0
    df = create_embeddings_df(spark, matrix)
    quantized = np.floor(matrix * scale).astype(np.int64)
    result_df = top_inner_products(
        df, df.filter("vec_id % 20 <= 0"), 5, scale, rows_per_shard
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (query_id, rank, vec_id, quantized[vec_id] @ quantized[query_id])
        for query_id in range(0, len(quantized), 20)
        for rank, vec_id in enumerate(
            brute_force_top_k(-quantized @ quantized[query_id], query_id, 5), 1
        )
    ]


def test_both_pruning_strategies_exclude_candidates():
    bucket = np.array([[100, 0, 0, 0], [0, 100, 0, 0], [10, 0, 0, 0]])
    queries = np.array([[10, 0, 0, 0], [5, 5, 5, 5], [10, 0, 0, 0], [10, 0, 0, 0]])
    candidate_mask = candidates(queries, np.array([900, 200, 1_001, -5]), bucket)
    assert candidate_mask.tolist() == [[1, 0, 0], [1, 1, 0], [0, 0, 0], [1, 1, 1]]


def test_raises_on_potential_score_overflow(spark):
    df = create_small_df(spark, [(0, [1e9]), (1, [1e9])], SCHEMA)
    with pytest.raises(OverflowError):
        top_inner_products(df, df)


@pytest.mark.parametrize(("noise", "most_checks"), [(0.3, 1_500), (30.0, 4_000)])
def test_calibrated_search_maintains_recall_on_holdout_queries(
    spark, noise, most_checks
):
    matrix = generate_clustered_vectors(3_000, 24, noise)
    df = create_embeddings_df(spark, matrix)
    index = NeighbourIndex.build(
        df, leaf_size=32, max_sample_rows=1_500, rows_per_shard=400
    )
    assert index.rows.count() == len(matrix)
    assert index.rows.groupBy("shard").count().agg(F.max("count")).first()[0] < 500
    checks = index.calibrate(df.filter("vec_id % 20 = 1"), k=10, recall=0.97)
    results = index.search(df.filter("vec_id % 20 <= 0"), 10, checks).collect()
    hits = 0
    for query_id in range(0, len(matrix), 20):
        distances = np.linalg.norm(matrix - matrix[query_id], axis=1)
        matches = sorted(
            (row.score, row.vec_id, row.rank)
            for row in results
            if row.query_id == query_id
        )
        scores, vec_ids, ranks = map(list, zip(*matches, strict=True))
        assert ranks == list(range(1, 11))
        assert scores == pytest.approx(distances[vec_ids], rel=1e-12)
        hits += len(set(vec_ids) & set(brute_force_top_k(distances, query_id, 10)))
    assert len(results) == 1_500 and hits >= 0.9 * len(results) and checks < most_checks


def search_in_leaves(matrix, query_id, leaves, k):
    """Return the top-k matches for one query in a shard where vector ``n`` is in leaf ``n % 10``."""
    ids = np.arange(len(matrix))
    shard_table = pa.table(
        {"vec_id": ids, "embedding": matrix.tolist(), "leaf": ids % 10}
    )
    query_table = shard_table.slice(query_id, 1).append_column("leaves", [[leaves]])
    return neighbours._nearest_in_leaves(
        shard_table, query_table, matrix.shape[1], k
    ).to_pydict()


@pytest.mark.parametrize(
    ("scale", "shift"), [(1, 0), (0.1, 0), (1, 1e8), (1e-162, 0), (1e154, 0)]
)
def test_nearest_neighbours_are_robust_to_rounding_ties_and_overflow(scale, shift):
    matrix = np.random.default_rng(0).integers(-2, 3, (1_500, 4)) * float(scale) + shift
    with np.errstate(all="ignore"):
        sq_dists = np.array(
            [squared_distances(matrix, centroid) for centroid in matrix[:16]]
        )
        assert (
            kmeans_tree._nearest_centroids(matrix, matrix[:16])
            == sq_dists.argmin(axis=0)
        ).all()
        for query_id, k in enumerate([1, 10, 10, 10, 1_000]):
            distances, leaves = np.sqrt(sq_dists[query_id]), [7, 1, 2, 12]
            ranked_ids = brute_force_top_k(distances, query_id, len(matrix))
            expected = [vec_id for vec_id in ranked_ids if vec_id % 10 in leaves][:k]
            actual = search_in_leaves(matrix, query_id, leaves, k)
            assert (actual["vec_id"], actual["score"]) == (
                expected,
                distances[expected].tolist(),
            )


def test_exact_distances_are_computed_only_for_close_candidates(monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(2_000, 8))
    batch_sizes = []
    tree = KMeansTree.fit(matrix, leaf_size=64, branching=16)

    def spy_squared_distances(vectors, point):
        batch_sizes.append(len(vectors))
        return squared_distances(vectors, point)

    for module in (kmeans_tree, neighbours):
        monkeypatch.setattr(module, "squared_distances", spy_squared_distances)
    tree.leaves_of(matrix)
    search_in_leaves(matrix, 0, list(range(10)), 10)
    assert sum(batch_sizes) == 10


def test_tree_traversal_stops_early(monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(2_000, 8))
    tree = KMeansTree.fit(matrix, leaf_size=16, branching=4)
    query = matrix[0]
    sizes = np.bincount(tree.leaves_of(matrix[:300]), minlength=len(tree.children))
    layout = neighbours._IndexLayout(
        tree, lengths_to_offsets(sizes), rows_per_shard=100
    )
    leaves, n_seen = map(list, zip(*layout.visits(query), strict=True))
    assert layout.leaves_to_search(query, n_seen[3]) == leaves[:3]

    order = list(tree.best_bins(query))
    unvisited = iter(order)
    monkeypatch.setattr(KMeansTree, "best_bins", lambda *_: unvisited)
    assert layout.leaves_to_search(query, 300) == sorted(leaves)
    assert layout.seen_before(query, [leaves[4], leaves[0], leaves[4]]) == [
        n_seen[4],
        0,
        n_seen[4],
    ]
    assert list(unvisited) == order[order.index(leaves[4]) + 1 :]


def test_batching_subtree_distances_preserves_bin_order(monkeypatch):
    matrix = generate_clustered_vectors(3_000, 8, 0.3)
    tree = KMeansTree.fit(matrix, leaf_size=4, branching=4)
    batched_orders = [list(tree.best_bins(query)) for query in matrix[:5]]
    monkeypatch.setattr(kmeans_tree, "_NODES_AT_ONCE", 0)
    assert [list(tree.best_bins(query)) for query in matrix[:5]] == batched_orders


def test_edge_case_vectors_column_collisions_and_empty_input(spark):
    rows = [
        (1, [3.0]),
        (1, [3.0]),
        (2, [0.0, -4.0]),
        (3, [0.0, 0.0]),
        (4, []),
        *INVALID_VECTOR_ROWS,
    ]
    df = create_small_df(spark, rows, SCHEMA).withColumns(
        {"shard": F.lit("x"), "rank": F.lit("y")}
    )
    query_df = df.filter("vec_id = 1")
    products_df = top_inner_products(df, query_df, scale=1)
    assert sorted(map(tuple, products_df.collect())) == [
        (1, 1, 2, 0),
        (1, 2, 3, 0),
        (1, 3, 4, 0),
    ]
    neighbours_df = nearest_neighbours(df, df)
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 2, 5.0),
        (2, 1, 1, 5.0),
    ]
    for search in (top_inner_products, nearest_neighbours):
        assert (
            search(df.limit(0), query_df).count()
            == search(df, query_df.limit(0)).count()
            == 0
        )
