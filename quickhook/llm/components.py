"""Connected components of a graph with 64-bit integer node ids, computed by iterative contraction.

Edges are hash-partitioned into task-sized groups by edge rather than by endpoint, so high-degree nodes cause no skew.
Each task finds the components of its own edges. Every node then takes the minimum label assigned by any task, edges
are relabelled, and self-loops are dropped. The label order is randomised on each iteration, which shrinks even a
long chain by a constant factor (Bögeholz, Brand and Todor, 2020).
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, project
from quickhook.operators.lookup import Lookup
from quickhook.operators.skew import block_rows
from quickhook.sources.scratch import checkpoint

# An edge is only two integers, much narrower than the rows the block size is tuned for, so a task can hold more.
BLOCKS_PER_TASK = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per `node` in `edges` (`a`, `b`), with the `root` node that identifies its component."""
    edges_per_task = BLOCKS_PER_TASK * block_rows(edges.sparkSession)
    rng = random.Random(0)
    remaining = Lookup.of(edges.select("a", "b"))
    roots = None
    while True:
        n_tasks = remaining.n_rows // edges_per_task + 1
        labels = Lookup.of(
            _contract_edges(remaining.rows, n_tasks, order=rng.getrandbits(63))
        )
        roots = (
            labels.rows
            if roots is None
            else checkpoint(_relabel_nodes(roots, "root", labels, spread="node"))
        )
        if n_tasks == 1:
            return roots
        relabelled = _relabel_nodes(
            _relabel_nodes(remaining.rows, "a", labels, spread="b"),
            "b",
            labels,
            spread="a",
        )
        cross_edges = relabelled.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        remaining = Lookup.of(cross_edges.distinct())


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list, and the minimum node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    parent, (left, right) = np.arange(len(nodes)), np.split(endpoints, 2)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return nodes, nodes[parent]


def _contract_edges(edges: DataFrame, n_tasks: int, order: int) -> DataFrame:
    def contract_partition(partition: pa.Table) -> pa.Table:
        return pa.table(
            list(local_roots(partition["a"].to_numpy(), partition["b"].to_numpy())),
            ["node", "root"],
        )

    partitioned = edges.selectExpr(
        f"a ^ {order}L AS a",
        f"b ^ {order}L AS b",
        f"pmod(xxhash64(a, b), {n_tasks}) AS portion",
    )
    local_labels = partitioned.groupBy("portion").applyInArrow(
        contract_partition, "node long, root long"
    )
    min_labels = aggregate(local_labels, ["node"], root="min(root)")
    return min_labels.selectExpr(f"node ^ {order}L AS node", f"root ^ {order}L AS root")


def _relabel_nodes(
    df: DataFrame, column: str, labels: Lookup, spread: str
) -> DataFrame:
    joined = Lookup(labels.rows.toDF(column, "name"), labels.n_rows).attach(
        df, [column], spread
    )
    return project(joined, df.columns, **{column: f"coalesce(name, {column})"})
