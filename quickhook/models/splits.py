"""Histogram-based split finding for regression trees, and local training of subtrees whose rows fit in one task.

A *cell* is one bin of one feature. For each cell, a node's histogram holds the total *weight* of its sampled rows
and their weighted *label sum*.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.functions.expressions import position_in
from quickhook.models.forest_settings import ForestSettings
from quickhook.models.inputs import (
    CATEGORIES,
    FEATURES,
    NUMBERS,
    Levels,
    category_levels,
)
from quickhook.models.node_ids import POSITION_BITS, depths, left_child_ids

# Maximum number of nodes a task processes at once, since split finding needs about 50 KB per node.
NODES_AT_ONCE = 1024


class Splits(NamedTuple):
    """A batch of `nodes`, each with its split `feature` (-1 for a leaf), mask of left bins and child weights."""

    nodes: pa.Table
    feature: np.ndarray
    goes_left: np.ndarray
    side_weights: np.ndarray


@dataclass(frozen=True)
class Splitter:
    """The feature bins of a training set, and the split criterion shared by nodes of all sizes."""

    settings: ForestSettings
    levels: Levels
    thresholds: Mapping[str, Sequence[float]]
    n_bins: int

    @classmethod
    def of(cls, df: DataFrame, settings: ForestSettings) -> Splitter:
        """Build a splitter with one bin per categorical level and quantile bins for numeric features."""
        levels = category_levels(df)
        probs = [n / settings.number_bins for n in range(1, settings.number_bins)]
        if not any(levels.values()):
            raise ValueError("there are no rows to fit the forest on")
        quantiles = df.approxQuantile(list(NUMBERS), probs, 0.001)
        thresholds = {
            name: sorted(set(edges)) for name, edges in zip(NUMBERS, quantiles)
        }
        return cls(
            settings,
            levels,
            thresholds,
            max(settings.number_bins, *map(len, levels.values())),
        )

    def inputs(self) -> list[str]:
        """The features as `bins` takes them: a level as its position, and the plain numbers."""
        index_exprs = [
            f"{position_in(name, levels)} - 1 AS {name}"
            for name, levels in self.levels.items()
        ]
        return [
            *index_exprs,
            *(f"double({name}) AS {name}" for name in self.thresholds),
        ]

    def bins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return each row's bin per feature: the level index, or the number of thresholds below a numeric value."""
        num_bins = [
            np.searchsorted(edges, batch[name].fill_null(-np.inf))
            for name, edges in self.thresholds.items()
        ]
        return np.column_stack([*(batch[name] for name in self.levels), *num_bins])

    @property
    def sample_type(self) -> np.dtype:
        """The structured dtype of a row in one tree's bootstrap sample."""
        bins_field = ("bins", np.min_scalar_type(self.n_bins), len(FEATURES))
        return np.dtype([bins_field, ("weight", np.int8), ("label", np.float64)])

    def row_type(self, n_trees: int) -> np.dtype:
        """Return the dtype of a row with per-tree bootstrap counts. For one tree, its layout matches `sample_type`."""
        return np.dtype(
            [
                ("bins", self.sample_type["bins"]),
                ("draws", np.int8, (n_trees,)),
                ("label", np.float64),
            ]
        )

    def no_histograms(self, n_nodes: int) -> np.ndarray:
        """Allocate zeroed histograms, indexed by node, statistic (weight or label sum), feature and bin."""
        return np.zeros((n_nodes, 2, len(FEATURES), self.n_bins))

    def subtree(self, node_id: int, samples: np.ndarray) -> pa.Table:
        """Grow the subtree rooted at `node_id` from the samples that reach it."""
        bins = samples["bins"].copy()
        weights = samples["weight"].astype(float)
        labels = samples["label"].copy()
        stack = [
            (
                np.array([node_id]),
                np.zeros(len(samples), np.intp),
                np.arange(len(samples)),
            )
        ]
        node_tables = []
        while stack:
            ids, node_idx, row_idx = stack.pop()
            if len(ids) > NODES_AT_ONCE:
                stack += [
                    _filter_nodes(
                        np.arange(len(ids)) % 2 == parity, ids, node_idx, row_idx
                    )
                    for parity in (0, 1)
                ]
                continue
            histograms = self.no_histograms(len(ids))
            splits = self.split(
                ids,
                accumulate_histograms(
                    histograms,
                    node_idx,
                    bins.take(row_idx, axis=0),
                    weights.take(row_idx),
                    labels.take(row_idx),
                ),
            )
            node_tables.append(splits.nodes)
            is_split = splits.feature >= 0
            ids, node_idx, row_idx = _filter_nodes(is_split, ids, node_idx, row_idx)
            row_bins = bins.take(
                row_idx * bins.shape[1] + splits.feature[is_split].take(node_idx)
            )
            node_idx = 2 * node_idx + ~splits.goes_left[is_split].take(
                node_idx * self.n_bins + row_bins
            )
            ids, node_weights = (
                left_child_ids(ids)[:, None] + [0, 1]
            ).ravel(), splits.side_weights[is_split].ravel()
            # Half of all nodes are leaves, and most of them can be identified without building a histogram.
            row_labels = labels.take(row_idx)
            reference_labels = np.zeros(len(ids))
            reference_labels[node_idx] = row_labels
            is_leaf = (
                np.bincount(
                    node_idx[row_labels != reference_labels.take(node_idx)],
                    minlength=len(ids),
                )
                == 0
            )
            is_leaf |= (node_weights < 2 * self.settings.min_leaf_rows) | (
                depths(ids) >= self.settings.max_depth
            )
            if n_leaves := is_leaf.sum():
                means = (
                    np.bincount(node_idx, weights.take(row_idx) * row_labels, len(ids))
                    / node_weights
                )[is_leaf]
                node_tables.append(
                    self._as_nodes(
                        ids[is_leaf],
                        np.full(n_leaves, -1),
                        np.zeros((n_leaves, 0), bool),
                        means,
                    )
                )
            if not is_leaf.all():
                stack.append(_filter_nodes(~is_leaf, ids, node_idx, row_idx))
        return pa.concat_tables(node_tables).combine_chunks()

    def split(self, ids: np.ndarray, histograms: np.ndarray) -> Splits:
        """Find each node's best candidate split that reduces squared error and meets the minimum leaf size."""
        weight = histograms[:, 0]
        label_sum = histograms[:, 1]
        node_idx = np.arange(len(ids))
        categorical = slice(len(CATEGORIES))
        # The optimal categorical split can be found by sorting the levels by mean label and treating them as ordered.
        means = np.full(weight[:, categorical].shape, np.inf)
        np.divide(
            label_sum[:, categorical],
            weight[:, categorical],
            out=means,
            where=weight[:, categorical] > 0,
        )
        order = np.broadcast_to(np.arange(self.n_bins), weight.shape).copy()
        sorted_hists = histograms.copy()
        order[:, categorical] = means.argsort(kind="stable")
        sorted_hists[:, :, categorical] = np.take_along_axis(
            histograms[:, :, categorical], order[:, None, categorical], -1
        )
        left_weight = sorted_hists[:, 0].cumsum(-1)
        left_sum = sorted_hists[:, 1].cumsum(-1)
        right_weight = left_weight[..., -1:] - left_weight
        right_sum = left_sum[..., -1:] - left_sum
        is_valid = (
            np.minimum(left_weight, right_weight) >= self.settings.min_leaf_rows
        ) & self._tried(ids)[..., None]
        gain_numerator = (left_sum * right_weight - right_sum * left_weight) ** 2
        gain = np.divide(
            gain_numerator,
            left_weight * right_weight,
            out=np.zeros(weight.shape),
            where=is_valid,
        )
        best = node_idx, *np.divmod(gain.reshape(len(ids), -1).argmax(1), self.n_bins)
        feature = np.where(gain[best] > 0, best[1], -1)
        goes_left = order[best[:2]].argsort() <= best[2][:, None]
        nodes = self._as_nodes(
            ids, feature, goes_left, label_sum[:, 0].sum(1) / weight[:, 0].sum(1)
        )
        return Splits(
            nodes,
            feature,
            goes_left,
            np.column_stack([left_weight[best], right_weight[best]]),
        )

    def _tried(self, ids: np.ndarray) -> np.ndarray:
        """Return each node's candidate feature mask, determined by the seed and node id and empty at maximum depth."""
        multipliers = np.random.default_rng(self.settings.seed).integers(
            2**64, size=(2, len(FEATURES)), dtype=np.uint64
        )
        hashes = ids.astype(np.uint64)[:, None] * multipliers[0]
        ranks = ((hashes ^ hashes >> 32) * multipliers[1]).argsort().argsort()
        return (ranks < self.settings.features_per_split) & (
            depths(ids) < self.settings.max_depth
        )[:, None]

    def _as_nodes(
        self,
        ids: np.ndarray,
        feature: np.ndarray,
        goes_left: np.ndarray,
        means: np.ndarray,
    ) -> pa.Table:
        feature_names = np.array([*FEATURES, ""])[feature]
        splits = list(zip(feature_names.tolist(), goes_left.tolist()))
        thresholds = [
            self.thresholds[name][sum(mask) - 1] if name in NUMBERS else 0.0
            for name, mask in splits
        ]
        left_levels = [
            list(compress(self.levels.get(name, ()), mask)) for name, mask in splits
        ]
        columns = {
            "node_id": ids,
            "tree_number": (ids >> POSITION_BITS).astype(np.int32),
            "node_depth": depths(ids),
            "kind": np.select(
                [feature < 0, feature < len(CATEGORIES)], ["leaf", "level"], "number"
            ),
            "feature": feature_names,
            "threshold": thresholds,
            "left_levels": pa.array(left_levels, pa.list_(pa.string())),
            "left_id": np.where(feature < 0, ids, left_child_ids(ids)),
            "right_id": np.where(feature < 0, ids, left_child_ids(ids) + 1),
            "prediction": means,
        }
        return pa.table(columns)


def accumulate_histograms(
    histograms: np.ndarray,
    own: np.ndarray,
    bins: np.ndarray,
    weight: np.ndarray,
    label: np.ndarray,
):
    """Add rows to `histograms` in place and return them. `own` holds each row's node index."""
    stride = histograms[0, 0].size
    n_bins = histograms.shape[-1]
    flat_hists = histograms.reshape(-1)
    node_offsets = 2 * stride * own
    weight = weight.astype(float)
    nonzero_idx = np.flatnonzero(label != 0)
    label_updates = (
        node_offsets.take(nonzero_idx) + stride,
        bins.take(nonzero_idx, axis=0),
        (weight * label).take(nonzero_idx),
    )
    for offsets, row_bins, increments in ((node_offsets, bins, weight), label_updates):
        for feature, feature_bins in enumerate(row_bins.T):
            np.add.at(
                flat_hists[feature * n_bins :], offsets + feature_bins, increments
            )
    return histograms


def _filter_nodes(
    mask: np.ndarray, ids: np.ndarray, own: np.ndarray, row_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the node ids selected by `mask`, with their rows' renumbered node indices and original row indices."""
    if mask.all():
        return ids, own, row_idx
    selected_idx = np.flatnonzero(mask.take(own))
    return (
        ids[mask],
        (np.cumsum(mask) - 1).take(own.take(selected_idx)),
        row_idx.take(selected_idx),
    )


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert `matrix` to an Arrow list array with one flattened list per entry along the first axis."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * np.prod(matrix.shape[1:]), matrix.ravel()
    )
