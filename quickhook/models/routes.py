"""Vectorized tree traversal for rows whose features are encoded as small integers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Traversals per batch, sized so that their state fits in the CPU cache.
TRAVERSAL_BATCH_SIZE = 16_384

# Filtering out finished traversals costs about as much as a step, so they self-loop for a few steps between checks.
STEPS_PER_PASS = 3

# Finished traversals are filtered out only once the fraction still active is at or below this threshold.
SHARE_GOING_ON = 0.75


class RoutingTable(NamedTuple):
    """Trees as flat arrays. From node p, a row moves to `children[2 * p + goes_left[test[p] + row[feature[p]]]]`."""

    feature: np.ndarray
    test: np.ndarray
    goes_left: np.ndarray
    children: np.ndarray

    @classmethod
    def of(
        cls,
        feature: np.ndarray,
        split_offsets: np.ndarray,
        goes_left: np.ndarray,
        right_left_children: np.ndarray,
    ) -> RoutingTable:
        """Build a routing table. Nodes with a negative `feature` are terminal and point to themselves."""
        is_internal = feature >= 0
        children = np.where(
            is_internal[:, None], right_left_children, np.arange(len(feature))[:, None]
        )
        return cls(
            (feature * is_internal).astype(np.int8),
            split_offsets * is_internal,
            goes_left.ravel(),
            children.ravel(),
        )

    def ends(
        self, start_nodes: np.ndarray, row_indices: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Return the terminal node reached from each of `start_nodes` by the corresponding row of `codes[row_indices]`."""
        end_nodes = start_nodes.astype(np.intp)
        flat_codes = codes.ravel()
        pending = np.flatnonzero(self.children.take(2 * end_nodes) != end_nodes)
        for start in range(0, len(pending), TRAVERSAL_BATCH_SIZE):
            batch = pending[start : start + TRAVERSAL_BATCH_SIZE]
            nodes = end_nodes.take(batch)
            row_offsets = row_indices.take(batch) * codes.shape[1]
            while len(batch):
                for _ in range(STEPS_PER_PASS):
                    # All indices are in range; "wrap" is used only because it is NumPy's fastest `take` mode.
                    code = flat_codes.take(
                        row_offsets + self.feature.take(nodes, mode="wrap"), mode="wrap"
                    )
                    branch = self.goes_left.take(
                        self.test.take(nodes, mode="wrap") + code, mode="wrap"
                    )
                    nodes = self.children.take(nodes + nodes + branch, mode="wrap")
                is_active = self.children.take(nodes + nodes, mode="wrap") != nodes
                if np.count_nonzero(is_active) <= SHARE_GOING_ON * len(batch):
                    end_nodes[batch], active = nodes, np.flatnonzero(is_active)
                    batch = batch.take(active)
                    nodes = nodes.take(active)
                    row_offsets = row_offsets.take(active)
        return end_nodes
