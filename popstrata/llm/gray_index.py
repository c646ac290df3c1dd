"""A hierarchical index over one page of 64-bit fingerprints in Gray order (based on Tang et al., EDBT 2015).

Neighbours in Gray order share most of their leading bits. Each node covers consecutive nodes of the level below,
and stores a ``mask`` of the bits common to all its fingerprints and a ``pattern`` of their values. A child's mask
is a superset of its parent's, so the Hamming distance between two branches never decreases with depth. Once it
exceeds the maximum distance, no fingerprint in one branch can match any in the other, and the pair is pruned.
"""

from typing import NamedTuple

import numpy as np

from popstrata.operators.contraction import label_components

FAN_OUT = 2
# Node pairs are expanded depth-first in chunks of this size to bound the memory used by a search.
_CHUNK_SIZE = 1 << 13


class IndexLevel(NamedTuple):
    """The nodes at one level of the index."""

    mask: np.ndarray
    pattern: np.ndarray


def gray_ranks(fingerprints: np.ndarray) -> np.ndarray:
    """Return the rank of each unsigned fingerprint in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        fingerprints = fingerprints ^ fingerprints >> shift
    return fingerprints


def _reduce_per_parent(reducer: np.ufunc, children: np.ndarray) -> np.ndarray:
    return reducer.reduceat(children, np.arange(0, len(children), FAN_OUT))


def build_levels(fingerprints: np.ndarray) -> list[IndexLevel]:
    """Build the index levels, from the leaves (the fingerprints) up to the root."""
    all_set = fingerprints
    any_set = fingerprints
    levels = []
    while True:
        levels.append(IndexLevel(~(all_set ^ any_set), all_set))
        if len(all_set) <= 1:
            return levels
        all_set = _reduce_per_parent(np.bitwise_and, all_set)
        any_set = _reduce_per_parent(np.bitwise_or, any_set)


def _find_uniform_leaders(leaders: np.ndarray, n_levels: int) -> list[np.ndarray]:
    """Return, per level and node, the leader shared by all its fingerprints, or -1 if their leaders differ."""
    min_leaders = leaders
    max_leaders = leaders
    uniform_leaders = []
    for _ in range(n_levels):
        uniform_leaders.append(np.where(min_leaders == max_leaders, min_leaders, -1))
        min_leaders = _reduce_per_parent(np.minimum, min_leaders)
        max_leaders = _reduce_per_parent(np.maximum, max_leaders)
    return uniform_leaders


def _child_pairs(
    left: np.ndarray, right: np.ndarray, n_children: int
) -> tuple[np.ndarray, np.ndarray]:
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    left = (FAN_OUT * left[:, None] + left_child).ravel()
    right = (FAN_OUT * right[:, None] + right_child).ravel()
    is_valid = (left <= right) & (right < n_children)
    return left[is_valid], right[is_valid]


def find_leaders(
    fingerprints: np.ndarray,
    max_distance: int,
    key_bits: int,
    split_index: int | None = None,
) -> np.ndarray:
    """Return each fingerprint's leader: the index of the first fingerprint in its connected component.

    Two fingerprints share an edge if their leading ``key_bits`` match and at most ``max_distance`` other bits differ.
    If ``split_index`` is given, only edges between fingerprints before that index and the rest are considered.
    Branches that are already connected are skipped, avoiding an all-pairs comparison in clusters of near-duplicates.
    """
    levels = build_levels(fingerprints)
    leaders = np.arange(len(fingerprints))
    uniform_leaders = _find_uniform_leaders(leaders, len(levels))
    non_key_mask = np.uint64((1 << 64 - key_bits) - 1)
    stack = [(len(levels) - 2, leaders[:1], leaders[:1])] if len(levels) > 1 else []
    edges, n_edges = [], 0
    while stack:
        height, left, right = stack.pop()
        mask, pattern = levels[height]
        left, right = _child_pairs(left, right, len(mask))
        diff_bits = (pattern[left] ^ pattern[right]) & mask[left] & mask[right]
        is_near = (diff_bits <= non_key_mask) & (
            np.bitwise_count(diff_bits) <= max_distance
        )
        left, right = left[is_near], right[is_near]
        is_candidate = (
            uniform_leaders[height][left] != uniform_leaders[height][right]
        ) | (uniform_leaders[height][left] < 0)
        if split_index is not None:
            is_candidate &= (left * FAN_OUT**height < split_index) & (
                (right + 1) * FAN_OUT**height > split_index
            )
        pairs = np.stack([left[is_candidate], right[is_candidate]])
        if height:
            stack += [
                (height - 1, *pairs[:, start : start + _CHUNK_SIZE])
                for start in range(0, pairs.shape[1], _CHUNK_SIZE)
            ]
        elif pairs.size:
            edges.append(pairs)
            n_edges += pairs.shape[1]
        if edges and (n_edges >= len(leaders) or not stack):
            leaders = label_components(leaders[np.hstack(edges)], len(leaders))[leaders]
            uniform_leaders = _find_uniform_leaders(leaders, len(levels))
            edges = []
            n_edges = 0
    return leaders
