"""Node ids that encode tree position, and path reconstruction for node tables that use other ids.

In forests trained by this package, an id holds the tree number in its high bits and the node's *position* in its low
bits. The root has position 1 and the children of position p are 2p and 2p + 1, so the binary digits of a position
encode the path from the root.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from quickhook.functions.expressions import derive
from quickhook.operators.salting import salted_join
from quickhook.sources.scratch import checkpoint

POSITION_BITS = 32


def root_ids(tree_numbers: np.ndarray) -> np.ndarray:
    """Return the root node id of each tree."""
    return (tree_numbers.astype(np.int64) << POSITION_BITS) + 1


def left_child_ids(ids: np.ndarray) -> np.ndarray:
    """Return the id of each node's left child. Add 1 to get the right child's id."""
    return ids + ids % 2**POSITION_BITS


def depths(ids: np.ndarray) -> np.ndarray:
    """Return the depth of each node, with roots at depth 0."""
    return np.frexp(ids % 2**POSITION_BITS)[1] - 1


def with_paths(nodes_df: DataFrame) -> DataFrame:
    """Add each node's `path`, such as `7:1001` for left, left, right in tree 7. Sorting by it keeps subtrees together.

    If the ids don't encode the path, it is rebuilt by pointer jumping: each self-join doubles the distance to the
    linked ancestor.
    """
    position_expr = f"pmod(node_id, {2**POSITION_BITS})"
    child_id_check = f"try_subtract(left_id, node_id) <=> {position_expr} AND try_subtract(right_id, left_id) <=> 1"
    encoding_check = f"every((kind = 'leaf' OR {child_id_check}) AND shiftright({position_expr}, node_depth) = 1)"
    ids_encode_paths, max_depth = nodes_df.selectExpr(
        encoding_check, "max(node_depth)"
    ).first()
    if ids_encode_paths:
        return derive(nodes_df, path=f"tree_number || ':' || bin({position_expr})")
    roots_df = nodes_df.filter("node_depth = 0").selectExpr(
        "bigint(NULL) AS up", "node_id", "tree_number || ':1' AS path"
    )
    links_df = roots_df.union(
        nodes_df.filter("kind != 'leaf'").selectExpr(
            "node_id", "stack(2, left_id, '0', right_id, '1')"
        )
    )
    for _ in range(max_depth.bit_length()):
        ancestors_df = links_df.selectExpr(
            "node_id AS up", "up AS further_up", "path AS way_there"
        )
        joined_df = salted_join(links_df, ancestors_df, ["up"], spread="node_id")
        links_df = checkpoint(
            joined_df.selectExpr(
                "further_up AS up", "node_id", "concat_ws('', way_there, path) AS path"
            )
        )
    return nodes_df.join(links_df.drop("up"), "node_id")
