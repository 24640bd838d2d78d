"""Score Arrow batches against an in-memory forest, using bitvector lookups or vectorised tree traversal."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quickhook.models.inputs import CATEGORIES, FEATURES, NUMBERS, Levels
from quickhook.models.routes import RoutingTable

WORD_BITS = 64

# Rows per chunk, sized so that their bitvectors fit in the CPU cache.
CHUNK_ROWS = 1024

# Takes one array per feature (categoricals as 1-based level indices) and returns predictions summed over all trees.
Scorer = Callable[[Sequence[np.ndarray]], np.ndarray]

# Input expressions for `ForestTraverser`, and the per-row output type: one leaf prediction per requested tree.
TRAVERSER_INPUTS = {
    name: f"{'string' if name in CATEGORIES else 'double'}({name})" for name in FEATURES
}
VOTES_TYPE = "array<struct<tree_number: int, prediction: double>>"


def collect_split_levels(nodes: pa.Table) -> Levels:
    """Return, for each categorical feature, the sorted levels that at least one split sends left."""
    splits = {
        name: nodes.filter(pc.field("feature") == name)["left_levels"]
        for name in CATEGORIES
    }
    return {
        name: sorted(pc.list_flatten(level_lists).unique().to_pylist())
        for name, level_lists in splits.items()
    }


def collect_split_thresholds(nodes: pa.Table) -> Mapping[str, np.ndarray]:
    """Return the distinct split thresholds of each numeric feature in ascending order."""
    return {
        name: np.unique(nodes["threshold"].filter(pc.equal(nodes["feature"], name)))
        for name in NUMBERS
    }


def build_bitvector_scorer(nodes: pa.Table, levels: Levels) -> Scorer:
    """Build a fast scorer for a small forest. Its lookup tables grow quadratically with the node count.

    As in QuickScorer (Lucchese et al., SIGIR 2015), every leaf has a bit, and each feature value selects a bitmask of
    reachable leaves. ANDing the masks of all features gives exactly one leaf per tree. A numeric value's *bin* is the
    number of thresholds below it; a categorical value's bin is its level index.
    """
    thresholds = collect_split_thresholds(nodes)
    leaves = _collect_leaf_conditions(nodes.to_pylist(), levels, thresholds)
    mask_tables = []
    for name, split_values in {**levels, **thresholds}.items():
        bits = np.empty((len(split_values) + 1, len(leaves)), bool)
        for leaf_idx, (_, conditions) in enumerate(leaves):
            bits[:, leaf_idx] = conditions.get(name, True)
        mask_tables.append(np.packbits(bits, axis=1, bitorder="little").view("<u8"))
    # One row of leaf values per word, padded with a 0 that is selected when no bit is set.
    leaf_values = np.pad(
        np.reshape([value for value, _ in leaves], (-1, WORD_BITS)), ((0, 0), (0, 1))
    )
    word_offsets = np.arange(len(leaf_values)) * leaf_values.shape[1]

    def score(columns: Sequence[np.ndarray]) -> np.ndarray:
        bins = [
            np.searchsorted(thresholds[name], x) if name in thresholds else x
            for name, x in zip(FEATURES, columns)
        ]
        total = np.zeros(len(columns[0]))
        for start in range(0, len(total), CHUNK_ROWS):
            chunk = slice(start, start + CHUNK_ROWS)
            words = mask_tables[0].take(bins[0][chunk], axis=0)
            for table, feature_bins in zip(mask_tables[1:], bins[1:]):
                words &= table.take(feature_bins[chunk], axis=0)
            total[chunk] = leaf_values.take(
                word_offsets + np.bitwise_count(words - 1)
            ).sum(axis=1)
        return total

    return score


@dataclass(frozen=True)
class FeatureEncoding:
    """Encodes categorical features as level indices and numeric features as the number of `thresholds` below them.

    This preserves every split decision. Without thresholds, numeric features pass through unchanged.
    """

    levels: Levels
    thresholds: Mapping[str, np.ndarray] | None

    @property
    def n_codes(self) -> int:
        """The maximum number of distinct codes for any feature."""
        return max(map(len, [*self.levels.values(), *self.thresholds.values()])) + 1

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that holds every code."""
        return np.min_scalar_type(self.n_codes) if self.thresholds else np.dtype(float)

    def codes(self, features: Sequence[pa.Array]) -> np.ndarray:
        """Encode Arrow feature arrays as a matrix with one column per feature."""
        level_codes = [
            _encode_levels(values, levels)
            for values, levels in zip(features, self.levels.values())
        ]
        return self.ranked(
            [
                *level_codes,
                *[
                    x.to_numpy(zero_copy_only=False)
                    for x in features[len(CATEGORIES) :]
                ],
            ]
        )

    def ranked(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """The same, from the positions of the levels and the plain numbers."""
        codes = np.empty((len(columns[0]), len(FEATURES)), self.code_type)
        bin_edges = self.thresholds or {}
        for i, (name, values) in enumerate(zip(FEATURES, columns)):
            codes[:, i] = (
                np.searchsorted(bin_edges[name], values)
                if name in bin_edges
                else values
            )
        return codes


@dataclass(frozen=True)
class ForestTraverser:
    """Traverses any subset of a forest level by level for a batch of rows, using arrays of about 60 bytes per node.

    Nodes are indexed in id order. Traversal stops at a leaf, or at a node whose children are outside the subset.
    `roots` is ordered by tree number.
    """

    nodes: pa.Table
    coding: FeatureEncoding
    routes: RoutingTable
    roots: np.ndarray

    @classmethod
    def of(
        cls, nodes: pa.Table, *extra_columns: str, coding: FeatureEncoding | None = None
    ) -> ForestTraverser:
        """Build a traverser from a node table, retaining `extra_columns` in its `nodes`."""
        nodes = nodes.sort_by("node_id").combine_chunks()
        coding = coding or FeatureEncoding(
            collect_split_levels(nodes), collect_split_thresholds(nodes)
        )
        child_idx = [
            pc.index_in(nodes[side], nodes["node_id"]).fill_null(-1)
            for side in ("right_id", "left_id")
        ]
        children = np.column_stack(child_idx)
        feature = (
            pc.index_in(nodes["feature"], pa.array(FEATURES)).fill_null(-1).to_numpy()
        )
        routes = RoutingTable.of(
            np.where(children.min(axis=1) < 0, -1, feature),
            *_build_split_table(nodes, feature, coding),
            children,
        )
        projected_nodes = nodes.select(
            ["node_id", "tree_number", "prediction", *extra_columns]
        )
        roots = np.flatnonzero(nodes["node_depth"].to_numpy() == 0)
        _, root_order = np.unique(
            nodes["tree_number"].to_numpy()[roots], return_index=True
        )
        return cls(projected_nodes, coding, routes, roots[root_order])

    @property
    def tree_numbers(self) -> np.ndarray:
        """The numbers of the trees rooted in this subset, in ascending order."""
        return self.nodes["tree_number"].to_numpy()[self.roots]

    def from_roots(self, features: Sequence[pa.Array], trees: pa.ListArray) -> pa.Table:
        """Return the terminal node for each row and each tree number it lists in `trees`, in row-major order."""
        tree_idx = pc.index_in(trees.flatten(), pa.array(self.tree_numbers)).to_numpy()
        row_idx = np.repeat(np.arange(len(trees)), trees.value_lengths())
        node_idx = np.empty(len(tree_idx), np.intp)
        # Sort by tree so that each tree's nodes stay in the CPU cache.
        order = np.argsort(
            tree_idx.astype(np.min_scalar_type(len(self.roots))), kind="stable"
        )
        node_idx[order] = self.routes.ends(
            self.roots[tree_idx[order]], row_idx[order], self.coding.codes(features)
        )
        return self.nodes.take(node_idx)

    def totals(self, features: Sequence[pa.Array], unit: float) -> np.ndarray:
        """Sum each row's leaf predictions over all trees, in fixed-point multiples of `unit`."""
        codes = self.coding.codes(features)
        predictions = self.nodes["prediction"].to_numpy()
        leaves = (
            self.routes.ends(np.full(len(codes), root), np.arange(len(codes)), codes)
            for root in self.roots
        )
        return sum(
            to_fixed_point(predictions.take(leaf_idx), unit) for leaf_idx in leaves
        )


def fixed_point_unit(max_abs_leaf: float, n_trees: int) -> float:
    """Return the finest unit that keeps the sum over all trees within 64 bits. Integer sums are order-independent."""
    return float(
        np.ldexp(
            1.0,
            max(
                np.frexp(max_abs_leaf)[1] + n_trees.bit_length() - 62,
                np.finfo(float).minexp,
            ),
        )
    )


def to_fixed_point(values: np.ndarray, unit: float) -> np.ndarray:
    """Convert `values` to fixed-point integers, rounding to the nearest multiple of `unit`."""
    return np.rint(values / unit).astype(np.int64)


def to_vote_lists(leaves: pa.Table, trees: pa.ListArray) -> pa.ListArray:
    """Group the leaves from a `ForestTraverser` into per-row vote lists with the same lengths as those in `trees`."""
    votes = leaves.select(["tree_number", "prediction"])
    flat_votes = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in votes.columns], votes.column_names
    )
    return pa.ListArray.from_arrays(
        pc.subtract(trees.offsets, trees.offsets[0]), flat_votes
    )


def _build_split_table(
    nodes: pa.Table, feature: np.ndarray, coding: FeatureEncoding
) -> tuple[np.ndarray, np.ndarray]:
    """Return node offsets and a go-left lookup table indexed by offset plus code. Numeric splits share one segment."""
    n_codes = coding.n_codes
    n_level_codes = max(map(len, coding.levels.values())) + 1
    is_categorical = (feature >= 0) & (feature < len(CATEGORIES))
    threshold = nodes["threshold"].to_numpy()
    offsets = 2 * n_codes + n_level_codes * (np.cumsum(is_categorical) - 1)
    goes_left = np.zeros(2 * n_codes + n_level_codes * is_categorical.sum(), bool)
    goes_left[:n_codes] = True
    for i, name in enumerate(NUMBERS, len(CATEGORIES)):
        splits = threshold[feature == i]
        offsets[feature == i] = n_codes - np.searchsorted(
            coding.thresholds[name], splits, "right"
        ) * ~np.isnan(splits)
    node_idx = pc.list_parent_indices(nodes["left_levels"]).to_numpy()
    levels = pc.list_flatten(nodes["left_levels"])
    for i, known_levels in enumerate(coding.levels.values()):
        uses_feature = feature[node_idx] == i
        goes_left[
            offsets[node_idx[uses_feature]]
            + _encode_levels(levels, known_levels)[uses_feature]
        ] = True
    return offsets, goes_left


def _encode_levels(values: pa.Array, known_levels: Sequence[str]) -> np.ndarray:
    return (
        pc.index_in(values, pa.array(known_levels, pa.string()))
        .fill_null(-1)
        .to_numpy()
        + 1
    )


def _collect_leaf_conditions(
    nodes: list[dict], levels: Levels, thresholds: Mapping[str, np.ndarray]
) -> list[tuple[float, Mapping]]:
    """Return each leaf's prediction and, for every feature tested on its path, a mask of the bins that reach it."""
    nodes_by_id = {node["node_id"]: node for node in nodes}

    def iter_leaves(
        node: Mapping[str, Any], conditions: Mapping[str, np.ndarray]
    ) -> Iterator[tuple[float, Mapping]]:
        if node["kind"] == "leaf":
            yield node["prediction"], conditions
            return
        name = node["feature"]
        if node["kind"] == "number":
            goes_left = np.append(thresholds[name] <= node["threshold"], False)
        else:
            goes_left = np.array(
                [False, *(level in node["left_levels"] for level in levels[name])]
            )
        for child_id, bin_mask in (
            (node["left_id"], goes_left),
            (node["right_id"], ~goes_left),
        ):
            yield from iter_leaves(
                nodes_by_id[child_id],
                {**conditions, name: conditions.get(name, True) & bin_mask},
            )

    leaves = []
    for root in sorted(
        (node for node in nodes if node["node_depth"] == 0),
        key=lambda root: root["tree_number"],
    ):
        leaves += iter_leaves(root, {})
        # Pad each tree to a word boundary with unreachable leaves, so that at most one bit is set per word.
        leaves += [(0.0, {FEATURES[0]: False})] * (-len(leaves) % WORD_BITS)
    return leaves
