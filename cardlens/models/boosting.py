"""Gradient boosting for large datasets, using MLlib's algorithm with one Spark job per tree level.

Each row stores its margin, the cumulative prediction of the trees so far. Tasks build histograms by
leaf, feature and bin, but only for the lower-weight leaf of each sibling pair. The other leaf's
histogram is derived by subtraction from the parent's.
"""

import math
from collections.abc import Iterator

import numpy as np
from pyspark import RDD, StorageLevel

from cardlens.models.features import FEATURES
from cardlens.models.trees import (
    FIELD_BITS,
    NODE_DTYPE,
    TREE_BINS,
    cells,
    children,
    find_leaves,
    build_routing_table,
    get_node_positions,
    split,
)

# Recompute the margins from the input rows after this many rounds. This bounds the lineage that
# Spark would replay after losing an executor, without writing checkpoints.
_MAX_CHAINED_ROUNDS = 20

# Above this many partitions, histograms are pre-aggregated on the executors before collection.
_MAX_COLLECTED_SUMS = 16

# Margins are written in every round and read for every level. They compress poorly, and a
# serialized storage level would add serialization overhead to each access.
_MARGIN_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER


def fit_boosted_trees(
    blocks: RDD, class_weights: np.ndarray, learning_rates: list[float], max_depth: int
) -> list[np.ndarray]:
    """Fit one tree per learning rate.

    The first tree fits labels of -1 and 1; later trees fit the negative gradient of the log loss.
    """
    trees, updates, cached_rdds = [], [], []
    initial_state = state = blocks.map(lambda block: (*block[1], None))
    try:
        for rate in learning_rates:
            if updates:
                reset_lineage = len(updates) % _MAX_CHAINED_ROUNDS == 0
                state = (
                    _update_margins(initial_state, tuple(updates))
                    if reset_lineage
                    else _update_margins(state, (updates[-1],))
                )
                cached_rdds.append(state.persist(_MARGIN_STORAGE))
            tree = _grow_tree(state, class_weights, max_depth)
            trees.append(tree)
            updates.append(
                (build_routing_table(tree), rate * tree["total"] / tree["weight"])
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return trees


def _update_margins(state: RDD, updates: tuple) -> RDD:
    def update_block(block: tuple) -> tuple:
        label, rows, margins = block
        predictions = (
            values.take(find_leaves(rows, routing_table))
            for routing_table, values in updates
        )
        return label, rows, sum(predictions, 0 if margins is None else margins)

    return state.map(update_block)


def _grow_tree(state: RDD, class_weights: np.ndarray, max_depth: int) -> np.ndarray:
    tree = np.zeros(1, NODE_DTYPE)
    leaves = np.zeros(1, int)
    histograms = _compute_histograms(state, tree, leaves)
    for depth in range(1, max_depth + 1):
        features = np.tile(np.arange(len(FEATURES)), (len(leaves), 1))
        tree = split(tree, leaves, features, (histograms * class_weights).sum(axis=-1))
        is_split = tree["left"][leaves] > 0
        if depth == max_depth or not is_split.any():
            break
        siblings = children(tree, leaves[is_split])
        lighter, heavier = np.take_along_axis(
            siblings, tree["weight"][siblings].argsort(axis=1), 1
        ).T
        lighter_hist = _compute_histograms(state, tree, lighter)
        heavier_hist = histograms[is_split] - lighter_hist
        # Zero out the floating-point error that subtraction leaves in empty bins.
        heavier_hist *= heavier_hist[..., :1, :] > 0
        leaves = np.concatenate([lighter, heavier])
        histograms = np.concatenate([lighter_hist, heavier_hist])
    return tree


def _compute_histograms(state: RDD, tree: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Compute the per-label row count and target sum for each leaf, feature and bin."""
    routing_table = build_routing_table(tree)
    node_offsets = get_node_positions(tree, leaves) * TREE_BINS
    num_features = len(FEATURES)
    total_bins = len(leaves) * TREE_BINS
    is_root = len(tree) == 1

    def aggregate_partition(
        partition_id: int, blocks: Iterator[tuple]
    ) -> Iterator[tuple]:
        histograms = np.zeros((2, num_features, total_bins), complex)
        for label, block, margins in blocks:
            selected, offsets = slice(None), 0
            if not is_root:
                offsets = node_offsets.take(find_leaves(block, routing_table))
                selected = np.flatnonzero(offsets < total_bins)
                offsets = offsets.take(selected)
            rows, sign = block[selected], 2.0 * label - 1
            # Pack each row's count and target into a complex number to accumulate both in one step.
            row_stats = np.full(len(rows), complex(1, sign))
            if margins is not None:
                row_stats.imag = 4 * sign / (1 + np.exp(2 * sign * margins[selected]))
            block_histograms = np.zeros((num_features, total_bins), complex)
            for feature, histogram in enumerate(block_histograms):
                np.add.at(
                    histogram, cells(rows, FIELD_BITS * feature, offsets), row_stats
                )
            histograms[label] += block_histograms
        yield partition_id, np.stack([histograms.real, histograms.imag], axis=2)

    parts = state.mapPartitionsWithIndex(aggregate_partition)
    if parts.getNumPartitions() > _MAX_COLLECTED_SUMS:
        num_groups = math.isqrt(parts.getNumPartitions())
        parts = parts.groupBy(
            lambda part: part[0] % num_groups, num_groups, int
        ).mapValues(_sum_in_order)
    histograms = _sum_in_order(parts.collect()).reshape(
        2, num_features, 2, len(leaves), TREE_BINS
    )
    return histograms.transpose(3, 1, 4, 2, 0)


def _sum_in_order(parts: Iterator[tuple]) -> np.ndarray:
    """Sum the arrays of ``(index, array)`` pairs in index order, for deterministic rounding."""
    return sum(
        partial_sum for _, partial_sum in sorted(parts, key=lambda part: part[0])
    )
