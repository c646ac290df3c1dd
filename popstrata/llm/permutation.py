"""Pseudorandom permutations evaluated per index, without materializing the full permutation."""

import numpy as np

_FEISTEL_ROUNDS = 6


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a well-mixed unsigned 64-bit value using SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def _feistel(values: np.ndarray, half_bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    half_mask = (np.uint64(1) << half_bits) - np.uint64(1)
    left = values >> half_bits
    right = values & half_mask
    for _ in range(_FEISTEL_ROUNDS):
        keys = splitmix64(keys)
        left, right = right, left ^ splitmix64(right ^ keys) & half_mask
    return left << half_bits | right


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation defined by its size and key. Each index must be less than its size.

    A Feistel network permutes the range up to the next power of four, and is reapplied to out-of-range values
    until they are in range (cycle walking; Black and Rogaway, 2002).
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    pending = np.arange(len(indexes))
    while len(pending):
        values[pending] = _feistel(values[pending], half_bits[pending], keys[pending])
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)
