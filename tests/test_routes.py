"""Tests for batched tree traversal with widely varying path lengths."""

import numpy as np
import pytest

from quickhook.models import routes


@pytest.mark.parametrize("share", [0, 0.75, 1])
def test_traversal_reaches_same_leaves_for_any_compaction_threshold(monkeypatch, share):
    monkeypatch.setattr(routes, "SHARE_GOING_ON", share)
    # A chain of 20 split nodes: node n routes code n to leaf 21 + n, and all other codes to node n + 1.
    node_ids = np.arange(41)
    codes = np.array([*range(21), *[20] * 50], np.uint8)
    children = np.column_stack([node_ids + 1, node_ids + 21])
    routing_table = routes.RoutingTable.of(
        np.where(node_ids < 20, 0, -1), node_ids * 21, np.eye(21, dtype=bool), children
    )
    leaf_ids = routing_table.ends(
        np.zeros(len(codes), int), np.arange(len(codes)), codes[:, None]
    )
    assert leaf_ids.tolist() == np.where(codes < 20, codes + 21, 20).tolist()
