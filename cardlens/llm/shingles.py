"""Task-local helpers for shingling, circulant MinHash signatures and exact set overlaps."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardlens.llm.arrays import (
    TokenizedTexts,
    combine_hashes,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    runs,
    mix64,
)

_SHINGLE_BATCH_SIZE = 512
_MAX_CELLS_PER_BATCH = 1 << 22


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, lowercasing A-Z.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    starts = lengths_to_offsets(np.maximum(lengths, shingle_size))
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = words.hashes()[words.codes]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_size):
        hashes = mix64(hashes + padded[offset : offset + len(hashes)])
    counts = np.minimum(lengths, np.maximum(1, lengths - shingle_size + 1))
    shingles_per_text = (
        np.sort(hashes[start : start + count])
        for start, count in zip(starts, counts, strict=False)
    )
    return [shingles[is_run_start(shingles)] for shingles in shingles_per_text]


def minhash_signature(
    shingles: np.ndarray, num_hashes: int, seed: int = 0
) -> np.ndarray:
    """Compute a circulant MinHash signature (Li and Li, 2022) using only two permutations.

    The first maps the shingles to 32-bit integers. Coordinate ``k`` is their minimum value
    under the second, shifted circularly by ``k`` positions.
    """
    hashes = combine_hashes(shingles, seed).astype(np.uint32)
    shifts = np.arange(num_hashes, dtype=np.uint32)
    signature = np.full(num_hashes, 2**32 - 1, np.uint32)
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = _permute(
            hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE] - shifts[:, None]
        )
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def _permute(values: np.ndarray) -> np.ndarray:
    """Apply a fixed permutation of the 32-bit integers in place."""
    # The multipliers of the MurmurHash3 finaliser.
    for multiplier in (0x85EBCA6B, 0xC2B2AE35):
        values *= multiplier
        values ^= values >> 15
    return values


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding by band index so keys differ between bands."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for coordinates in np.split(signatures, signatures.shape[1] // num_bands, axis=1):
        keys = combine_hashes(keys, coordinates)
    return keys.view(np.int64)


def intersection_and_union_sizes(
    sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of exact pairwise intersection and union sizes, valid only off the diagonal."""
    sizes = np.array([len(members) for members in sets])
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles)
    _, frequencies = runs(all_shingles[order])
    set_indices = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(frequencies > 1, frequencies)
    ]
    frequencies = frequencies[frequencies > 1]
    offsets = lengths_to_offsets(frequencies)
    batch_size = _MAX_CELLS_PER_BATCH // len(sets)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for batch_start in range(0, len(frequencies), batch_size):
        counts = frequencies[batch_start : batch_start + batch_size]
        incidence = np.zeros((len(counts), len(sets)), np.float32)
        shingle_indices = np.repeat(np.arange(len(counts)), counts)
        incidence[
            shingle_indices,
            set_indices[offsets[batch_start] : offsets[batch_start + len(counts)]],
        ] = 1
        intersections += (incidence.T @ incidence).astype(np.int64)
    return intersections, sizes[:, None] + sizes - intersections


def min_reachable_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's connected component. ``adjacency`` must be symmetric."""
    min_labels = labels.copy()
    unvisited = np.ones(len(labels), bool)
    for start in np.argsort(labels):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            min_labels[frontier], unvisited[frontier] = labels[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return min_labels
