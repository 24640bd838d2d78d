"""Per-tree Poisson bootstrap counts, determined by the row's values and the seed and identical in SQL and NumPy."""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np

from quickhook.models.forest_settings import ForestSettings

# SQL expression for the row hash from which bootstrap counts are derived.
ROW_HASH = "xxhash64(*)"

# Poisson(1) CDF: the probability that a row appears in a bootstrap sample at most 0, 1, 2, ... times.
POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(n) for n in range(10)))

# Each row gets a 52-bit hash per tree. Its bootstrap count is the number of thresholds at or below that hash.
POISSON_THRESHOLDS = [math.ceil(probability * 2**52) for probability in POISSON_CDF]

# XXH64 primes and Spark's initial hash seed.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_FIRST_SEED = 42


def compute_bootstrap_counts(
    row_hashes: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    """Return bootstrap counts of shape (rows, trees). Tree n uses Spark's `xxhash64(row_hash, n, seed)`."""
    row_seeds = _xxhash64(
        row_hashes.view(np.uint64), 8, np.full(len(row_hashes), _FIRST_SEED, np.uint64)
    )
    seed_bytes = 4 if -(2**31) <= settings.seed < 2**31 else 8
    seed = np.array([settings.seed % 256**seed_bytes], np.uint64)
    thresholds = np.array(POISSON_THRESHOLDS, np.uint64)
    counts = np.empty((len(row_hashes), settings.n_trees), np.int8)
    for tree_index, tree_id in enumerate(
        np.arange(1, settings.n_trees + 1, dtype=np.uint64)[:, None]
    ):
        tree_hashes = (
            _xxhash64(seed, seed_bytes, _xxhash64(tree_id, 8, row_seeds)) >> 12
        )
        counts[:, tree_index] = np.searchsorted(thresholds, tree_hashes, "right")
    return counts


def _xxhash64(values: np.ndarray, n_bytes: int, seeds: np.ndarray) -> np.ndarray:
    """Compute the XXH64 hashes of 4-byte or 8-byte integers."""
    state = seeds + (_P5 + n_bytes)
    if n_bytes == 4:
        state = _rotate_left(state ^ values * _P1, 23) * _P2 + _P3
    else:
        state = (
            _rotate_left(state ^ _rotate_left(values * _P2, 31) * _P1, 27) * _P1 + _P4
        )
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, n_bits: int) -> np.ndarray:
    return values << n_bits | values >> 64 - n_bits
