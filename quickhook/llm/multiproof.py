"""Octopus multiproofs (Aumasson and Endignoux, 2018): build proofs for many leaves from a minimal set of stored nodes.

Paths from adjacent leaves to the root merge quickly. Nodes on a path can be recomputed from their children, so only
off-path siblings need to be fetched, once each. For consecutive leaves, that is a few nodes at each end of every level.

A node's *coordinate* is its tree, its level above the leaves and its position in that level. The root of tree t is
leaf t of tree `TOP_TREE_ID`. This module implements the executor-side logic of `merkle.Manifest`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain

import pyarrow as pa

from quickhook.llm.texts import to_list_array, to_struct_array, sizes_to_offsets

TOP_TREE_ID = -1
HEX_DIGITS = 64

COORDINATE = ["tree", "level", "position"]
PROOF_TYPE = "array<struct<before: string, after: string>>"

Coordinate = tuple[int, int, int]


@dataclass(frozen=True)
class Multiproof:
    """Merkle paths for a batch of `leaves` (`tree`, `position`, tree `width`) in `n_trees` trees of a given `arity`."""

    leaves: pa.Table
    arity: int
    n_trees: int

    def missing(self) -> pa.Table:
        """Return the coordinates of the proof nodes that cannot be computed from the leaves."""
        known, missing = set(self._starts()), []
        for parent, children in self._runs():
            missing += [child for child in children if child not in known]
            known.add(parent)
        columns = [
            pa.array([node[i] for node in missing], pa.int64())
            for i in range(len(COORDINATE))
        ]
        return pa.table(columns, COORDINATE)

    def expand(self, fetched_nodes: pa.Table) -> dict[str, pa.Array]:
        """Compute each leaf's `subroot` and `proof` from the digests of the leaves and the fetched `missing` nodes."""
        leaf_coords = self._starts()
        path_digests = {
            coord: digest.hex()
            for coord, (digest,) in zip(
                leaf_coords, _iter_tuples(self.leaves, ["digest"])
            )
        }
        sibling_digests = {
            tuple(node): digest.hex()
            for *node, digest in _iter_tuples(fetched_nodes, [*COORDINATE, "digest"])
        }
        edges, left_siblings, right_siblings = [], [], []
        for parent, children in self._runs():
            child_digests = "".join(
                path_digests.get(child) or sibling_digests[child] for child in children
            )
            path_digests[parent] = sha256(child_digests.encode()).hexdigest()
            for i, child in enumerate(children):
                if child in path_digests:
                    edges.append((child, parent))
                    left_siblings.append(child_digests[: i * HEX_DIGITS])
                    right_siblings.append(child_digests[(i + 1) * HEX_DIGITS :])
        paths_by_node = defaultdict(list)
        for step_index, (child, parent) in reversed(list(enumerate(edges))):
            paths_by_node[child] = [step_index, *paths_by_node[parent]]
        paths = [paths_by_node[coord] for coord in leaf_coords]
        steps = to_struct_array(
            before=pa.array(left_siblings, pa.string()),
            after=pa.array(right_siblings, pa.string()),
        )
        flat_proofs = steps.take(pa.array(chain.from_iterable(paths), pa.int64()))
        return {
            "subroot": pa.array(
                [
                    path_digests[TOP_TREE_ID, 0, tree]
                    for (tree,) in _iter_tuples(self.leaves, ["tree"])
                ],
                pa.string(),
            ),
            "proof": to_list_array(
                flat_proofs, sizes_to_offsets([len(path) for path in paths])
            ),
        }

    def _starts(self) -> list[Coordinate]:
        leaves = _iter_tuples(self.leaves, ["tree", "position", "width"])
        return [
            _coordinate(tree, 0, position, width) for tree, position, width in leaves
        ]

    def _runs(self) -> Iterator[tuple[Coordinate, list[Coordinate]]]:
        """Yield each inner node on the paths once, with all of its children, in bottom-up order."""
        positions_by_tree = defaultdict(set)
        for tree, position, width in _iter_tuples(
            self.leaves, ["tree", "position", "width"]
        ):
            positions_by_tree[tree, width].add(position)
        positions_by_tree[TOP_TREE_ID, self.n_trees] = {
            tree for tree, _ in positions_by_tree
        }
        for (tree, width), positions in positions_by_tree.items():
            level = 0
            while width > 1:
                positions, parent_width = {
                    position // self.arity for position in positions
                }, -(-width // self.arity)
                for position in positions:
                    child_positions = range(
                        position * self.arity, min((position + 1) * self.arity, width)
                    )
                    yield _coordinate(tree, level + 1, position, parent_width), [
                        (tree, level, child) for child in child_positions
                    ]
                level, width = level + 1, parent_width


def _coordinate(tree: int, level: int, position: int, width: int) -> Coordinate:
    return (
        (TOP_TREE_ID, 0, tree)
        if width == 1 and tree != TOP_TREE_ID
        else (tree, level, position)
    )


def _iter_tuples(table: pa.Table, columns: list[str]) -> Iterator[tuple]:
    return zip(*(table[name].to_numpy().tolist() for name in columns))
