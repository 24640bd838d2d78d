"""Find 64-bit fingerprints within a small Hamming distance of each other by self-joining a binary trie.

Pairs of nodes at the same depth are traversed together. Each pair tracks the XOR of its two prefixes and is pruned
once their distance exceeds the budget. Spark expands the upper levels until the fingerprints under a pair fit in one
task, so skewed branches just take more distributed rounds. The task traverses the remaining levels locally.

Near-duplicate fingerprints use at most half the budget in one of their two halves. So there are two tries, one starting
with each half, and both allow only half the budget in their upper 32 levels, where nearly all the work is done.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive
from quickhook.llm.components import local_roots
from quickhook.operators.lookup import Lookup
from quickhook.operators.skew import block_rows
from quickhook.sources.scratch import checkpoint

BITS, HALF = 64, 32

# Number of trie levels Spark descends per round below an oversized node pair.
STRIDE = 8

# A node pair is keyed by its trie, the smaller of its two prefixes, and the XOR of the prefixes.
NODE_PAIR_KEY = ["swapped", "node", "flips"]


def find_near_duplicate_edges(fingerprints: Lookup, max_distance: int) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the set of all pairs within `max_distance` bits.

    `fingerprints` must be unique on `fingerprint`. Each task reduces the pairs it finds to one edge per fingerprint.
    """
    rows_per_task = max(block_rows(fingerprints.rows.sparkSession), 2)
    swapped = (
        f"shiftleft(fingerprint, {HALF}) | shiftrightunsigned(fingerprint, {HALF})"
    )
    df = fingerprints.rows.selectExpr(
        f"stack(2, false, fingerprint, true, {swapped}) AS (swapped, path)", "0L flips"
    )
    depth = 0
    stride = (fingerprints.n_rows // rows_per_task).bit_length() + 2
    edges = []
    while True:
        df = _descend(df, depth, stride, max_distance)
        depth = depth + stride
        pairs = aggregate(
            df,
            NODE_PAIR_KEY,
            n="count(*)",
            two_sided="flips = 0 OR min(prefix) != max(prefix)",
        )
        oversized = Lookup.of(pairs.filter(f"n > {rows_per_task}").drop("n"))
        if not oversized.n_rows:
            return reduce(
                DataFrame.union, edges, _link_node_pairs(df, depth, max_distance)
            )
        df = oversized.attach(df, NODE_PAIR_KEY, spread="path")
        edges.append(
            _link_node_pairs(df.filter("two_sided IS NULL"), depth, max_distance)
        )
        df = checkpoint(df.filter("two_sided").select("swapped", "path", "flips"))
        stride = min(STRIDE, BITS - depth)


def _distance_budget(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= HALF else max_distance


def _descend(df: DataFrame, depth: int, stride: int, max_distance: int) -> DataFrame:
    """Explode each path into the node pairs `stride` levels deeper that contain it and are within the distance budget."""
    budget = _distance_budget(depth + stride, max_distance)
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(budget + 1)
        for bits in combinations(range(stride), n)
    ]
    exploded = df.selectExpr(
        "swapped",
        "path",
        "flips",
        f"explode(array({', '.join(f'{m}L' for m in masks)})) mask",
    )
    prefix = f"shiftrightunsigned(path, {BITS - depth - stride})"
    descendants = derive(
        exploded, flips=f"shiftleft(flips, {stride}) | mask", prefix=prefix
    ).drop("mask")
    return derive(
        descendants.filter(f"bit_count(flips) <= {budget}"),
        node="least(prefix, prefix ^ flips)",
    )


def _link_node_pairs(df: DataFrame, depth: int, max_distance: int) -> DataFrame:
    def find_pair_edges(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        swapped, _, flips = (part.as_py() for part in key)
        paths = np.sort(group["path"].to_numpy().view(np.uint64))
        n_left = np.count_nonzero((paths ^ paths[0]) >> (BITS - depth) == 0)
        pairs = np.array([[0, n_left, n_left if flips else 0, len(paths)]])
        a = b = paths[:0]
        for left, right in _traverse_node_pairs(paths, pairs, depth, max_distance):
            a, b = local_roots(np.append(a, left), np.append(b, right))
        edges = np.stack([a[a != b], b[a != b]])
        return pa.table(
            list((edges << HALF | edges >> HALF if swapped else edges).view(np.int64)),
            ["a", "b"],
        )

    return (
        df.select(*NODE_PAIR_KEY, "path")
        .groupBy(*NODE_PAIR_KEY)
        .applyInArrow(find_pair_edges, "a long, b long")
    )


def _traverse_node_pairs(
    paths: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield near-duplicate paths under the node `pairs`. A node is a range of the sorted `paths`; a pair has four bounds.

    Each step is vectorised over a batch of pairs, capped at a small multiple of the path count to bound memory use.
    """
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        pairs = pairs[
            (pairs[:, 0] < pairs[:, 1])
            & (pairs[:, 2] < pairs[:, 3])
            & (pairs[:, 0] <= pairs[:, 2])
        ]
        left = paths[pairs[:, 0]]
        right = paths[pairs[:, 2]]
        is_leaf = (pairs[:, 1] - pairs[:, 0] == 1) & (pairs[:, 3] - pairs[:, 2] == 1)
        is_match = (
            is_leaf & (left != right) & (np.bitwise_count(left ^ right) <= max_distance)
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        to_expand = ~is_leaf & (
            np.bitwise_count((left ^ right) >> (BITS - depth))
            <= _distance_budget(depth, max_distance)
        )
        if to_expand.any():
            sides = [
                _child_ranges(paths, side, depth)
                for side in np.hsplit(pairs[to_expand], 2)
            ]
            children = np.concatenate(
                [np.hstack([lhs, rhs]) for lhs in sides[0] for rhs in sides[1]]
            )
            stack += [
                (depth + 1, batch)
                for batch in np.array_split(
                    children, len(children) // (8 * len(paths)) + 1
                )
            ]


def _child_ranges(
    paths: np.ndarray, ranges: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each range into its 0-bit and 1-bit child ranges. Either may be empty."""
    shift = BITS - depth - 1
    middle = np.searchsorted(paths, (paths[ranges[:, 0]] >> shift | 1) << shift)
    return np.column_stack([ranges[:, 0], middle]), np.column_stack(
        [middle, ranges[:, 1]]
    )
