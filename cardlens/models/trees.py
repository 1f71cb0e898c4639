"""NumPy routines that tasks run on binned rows and the nodes of a single decision tree.

A binned row is packed into one integer with a bit field per feature: six bits for the bin index
and a zero guard bit above them. A tree is an array of nodes in level order, with each right child
stored directly after its left sibling.
"""

from collections.abc import Sequence

import numpy as np

from cardlens.models.features import FEATURES

# Number of quantile bins per feature used to choose splits.
TREE_BINS = 64

FIELD_BITS = 7
_ROW_BITS = FIELD_BITS * len(FEATURES)
_NON_BIN_MASK = ~sum(
    (TREE_BINS - 1) << shift for shift in range(0, _ROW_BITS, FIELD_BITS)
)

# Maximum number of nodes whose indices fit in the bits above a row's feature fields.
_MAX_INLINE_NODES = 2 ** (63 - _ROW_BITS)

# ``weight`` is the sum of the node's row weights and ``total`` the weighted sum of their targets.
# Rows with a bin index <= ``bin`` go to the child at index ``left``, which is 0 for a leaf.
NODE_DTYPE = np.dtype(
    [
        ("left", np.int32),
        ("feature", np.int8),
        ("bin", np.int8),
        ("gain", float),
        ("weight", float),
        ("total", float),
    ]
)


def pack_binned_rows(
    columns: Sequence[np.ndarray], edges: Sequence[np.ndarray]
) -> np.ndarray:
    """Bin the features and pack each row into an integer. Values on an edge go to the lower bin."""
    rows = np.zeros(len(columns[0]), np.int64)
    for feature, (values, bin_edges) in enumerate(zip(columns, edges, strict=True)):
        rows |= np.searchsorted(bin_edges, values) << FIELD_BITS * feature
    return rows


def cells(
    rows: np.ndarray, shifts: np.ndarray | int, offsets: np.ndarray
) -> np.ndarray:
    """Return each row's histogram index: its offset plus the bin index stored at its bit shift."""
    indices = rows >> shifts
    indices &= TREE_BINS - 1
    indices += offsets
    return indices


def build_routing_table(tree: np.ndarray) -> tuple:
    """Convert ``tree`` to a routing table for :func:`find_leaves`. Leaves route to themselves.

    Adding a node's rule to a row carries into the split feature's guard bit if and only if the row
    goes right. The rule also stores the left child index when it fits, which saves a lookup.
    """
    is_leaf = tree["left"] == 0
    shifts = FIELD_BITS * tree["feature"].astype(np.int64)
    rules = np.where(
        is_leaf, 0, (TREE_BINS - 1 - tree["bin"].astype(np.int64)) << shifts
    )
    left = np.where(is_leaf, np.arange(len(tree)), tree["left"])
    depth = len(get_internal_nodes_by_level(tree))
    if len(tree) > _MAX_INLINE_NODES:
        return rules, left, depth
    return rules | left << _ROW_BITS, None, max(1, depth)


def find_leaves(rows: np.ndarray, routing_table: tuple) -> np.ndarray:
    """Traverse the tree and return the leaf index for each binned row."""
    (rules, left, depth), node = routing_table, 0
    for _ in range(depth):
        step = rows + rules.take(node)
        step &= _NON_BIN_MASK
        # Round up so that any set guard bit adds 1 above the fields, selecting the right child.
        step += 2**_ROW_BITS - 1
        step >>= _ROW_BITS
        node = step if left is None else step + left.take(node)
    return node


def get_internal_nodes_by_level(tree: np.ndarray) -> list[np.ndarray]:
    """Return the indices of the internal nodes at each level, starting from the root."""
    levels, level = [], np.zeros(1, int)
    while len(internal_nodes := level[tree["left"][level] > 0]):
        levels.append(internal_nodes)
        level = children(tree, internal_nodes).ravel()
    return levels


def children(tree: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return tree["left"][parents, None] + np.arange(2)


def get_node_positions(tree: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Map each tree node to its position in ``nodes``, or to ``len(nodes)`` if it is absent."""
    positions = np.full(len(tree), len(nodes))
    positions[nodes] = np.arange(len(nodes))
    return positions


def split(
    tree: np.ndarray, leaves: np.ndarray, features: np.ndarray, histograms: np.ndarray
) -> np.ndarray:
    """Return ``tree`` with the best split applied to each of ``leaves``, if its gain is positive.

    ``histograms`` holds weight and total, indexed by leaf, that leaf's candidate in ``features``
    and bin. Gain is the reduction in squared error. For 0/1 targets, the squared error is half the
    weighted Gini impurity.
    """
    left_sums = histograms[:, :, :-1].cumsum(axis=2)
    right_sums = histograms[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1]
    w_left = left_sums[..., 0]
    w_right = right_sums[..., 0]
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diffs = left_sums[..., 1] / w_left - right_sums[..., 1] / w_right
        gains = np.where(
            w_left * w_right > 0,
            mean_diffs**2 * w_left * w_right / (w_left + w_right),
            0,
        )
    best_splits = gains.reshape(len(leaves), -1).argmax(axis=1)
    leaf_idx, (candidate_idx, split_bin) = np.arange(len(leaves)), np.divmod(
        best_splits, TREE_BINS - 1
    )
    has_gain = gains[leaf_idx, candidate_idx, split_bin] > 0
    split_idx = (leaf_idx[has_gain], candidate_idx[has_gain], split_bin[has_gain])
    parents = leaves[has_gain]

    new_tree = np.concatenate([tree, np.zeros(2 * len(parents), NODE_DTYPE)])
    if len(tree) == 1:
        new_tree["weight"][0], new_tree["total"][0] = histograms[0, 0].sum(axis=0)
    new_tree["left"][parents] = np.arange(len(tree), len(new_tree), 2)
    new_tree["feature"][parents], new_tree["bin"][parents] = (
        features[split_idx[:2]],
        split_idx[2],
    )
    new_tree["gain"][parents] = gains[split_idx]
    child_sums = np.stack(
        [left_sums[split_idx], right_sums[split_idx]], axis=1
    ).reshape(-1, 2)
    new_tree["weight"][len(tree) :], new_tree["total"][len(tree) :] = child_sums.T
    return new_tree
