"""Score a forest that is too large to broadcast, using a fixed number of shuffles regardless of its depth.

Nodes are sorted so that every subtree is contiguous, then split into equally sized *shards* (the `bundle` column).
Only the ancestors of a shard boundary have subtrees that span several shards. Together with their children and the
roots they form the *top nodes* (`crown`), which are few enough to broadcast. Each row traverses the top nodes locally
and stops at one node per tree, whose subtree lies entirely in one shard. The row is then shuffled once to each shard
it needs and cogrouped with that shard to finish the traversal.

Rows are shuffled in packed batches, at about one byte per feature. If only the sum of the leaf values is needed, each
shard returns a single number per row, no matter how many trees it holds.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import aggregate, cogroup, derive, project
from quickhook.models.inputs import FEATURES
from quickhook.models.node_ids import with_paths
from quickhook.models.packing import to_records, pack, unpack
from quickhook.models.routes import RoutingTable
from quickhook.models.tree_scorers import (
    VOTES_TYPE,
    TRAVERSER_INPUTS,
    FeatureEncoding,
    ForestTraverser,
    to_fixed_point,
    collect_split_levels,
    collect_split_thresholds,
)
from quickhook.operators.lookup import broadcast_rows
from quickhook.operators.sequence import number_rows
from quickhook.operators.skew import task_rows
from quickhook.session import broadcast
from quickhook.sources.files import find
from quickhook.sources.schemas import MODEL_TREES_SCHEMA, Schema, to_ddl
from quickhook.sources.scratch import checkpoint, checkpoint_with_metrics

# Each shard boundary adds two top nodes per level. Shards exceed their default size only to stay under this limit.
MAX_TOP_NODES = 2_000_000

# Shard size in nodes, as a multiple of the broadcast row limit. Fewer shards mean fewer copies of each row.
SHARD_NODES_PER_ROW = 3

# Maximum number of distinct thresholds to broadcast. Above this, numeric features are shuffled unencoded.
MOST_THRESHOLDS = 500_000

# Maximum number of adjacent rows shuffled as one batch. `_party` is the batch id and `_seat` a row's offset in it.
PARTY_ROWS = 5_000

# A salt bucket (`lane`) unpacks one batch at a time, so it can process this multiple of the per-task row limit.
BATCHES_PER_SALT = 20

# Subfolder of a saved node table that holds the top nodes. Other readers of the table skip it.
_TOP_NODES_FOLDER = "_cut/crown"

_REQUEST_SCHEMA: Schema = {"bundle": "int", "_party": "bigint", "records": "binary"}
_VOTE_DTYPE = np.dtype(
    [("seat", np.uint16), ("tree_number", np.int32), ("prediction", np.float64)]
)
_TOTAL_DTYPE = np.dtype([("seat", np.uint16), ("total", np.int64)])

# For each tree in a shard: its number, the indices of the rows that reach a leaf in the shard, and the leaf values.
_ReachedLeaves = Sequence[tuple[int, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ShardedForest:
    """The materialized `nodes` with their shard ids, the top nodes, and a broadcast `ForestTraverser` for the latter.

    If `is_coded` is true, the traverser's encoding covers the thresholds of all shards and rows are shuffled encoded.
    """

    nodes: DataFrame
    crown_nodes: DataFrame
    crown: Broadcast
    is_coded: bool

    @classmethod
    def of(cls, nodes: DataFrame) -> ShardedForest:
        """Shard a node table using a single sort."""
        sorted_nodes, numbering = number_rows(
            with_paths(nodes).orderBy("path"), "place"
        )
        (max_depth,) = sorted_nodes.selectExpr("max(node_depth)").first()
        default_size = max(
            task_rows(nodes.sparkSession),
            SHARD_NODES_PER_ROW * broadcast_rows(nodes.sparkSession),
        )
        shard_size = max(
            default_size, 2 * max_depth * numbering.n_rows // MAX_TOP_NODES + 1
        )
        sharded = derive(
            sorted_nodes,
            bundle=f"int((place - 1) DIV {shard_size})",
            parent="left(path, length(path) - 1)",
        )
        boundaries = sharded.filter(
            f"(place - 1) % {shard_size} = 0 AND node_depth > 0"
        )
        ancestors_expr = "explode(transform(sequence(1, node_depth), up -> left(path, length(path) - up))) AS parent"
        ancestor_children = sharded.join(
            boundaries.selectExpr(ancestors_expr).hint("broadcast"),
            "parent",
            "left_semi",
        )
        top_nodes = (
            sharded.filter("node_depth = 0")
            .unionByName(ancestor_children)
            .select(*MODEL_TREES_SCHEMA, "bundle")
        )
        return cls._crowned(sharded.select(*MODEL_TREES_SCHEMA, "bundle"), top_nodes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ShardedForest | None:
        """Load a forest written by `save` without sorting it again. Return None if `path` is not fully sharded."""
        if not find(spark, f"{path}/{_TOP_NODES_FOLDER}/_SUCCESS"):
            return None
        reader = spark.read.schema(to_ddl({**MODEL_TREES_SCHEMA, "bundle": "int"}))
        return cls._crowned(
            reader.parquet(path), reader.parquet(f"{path}/{_TOP_NODES_FOLDER}")
        )

    @classmethod
    def _crowned(cls, nodes: DataFrame, top_nodes: DataFrame) -> ShardedForest:
        exploded_levels = nodes.selectExpr("feature", "explode(left_levels) AS level")
        levels = collect_split_levels(
            aggregate(
                exploded_levels, ["feature"], left_levels="collect_set(level)"
            ).toArrow()
        )
        thresholds = (
            nodes.select("feature", "threshold")
            .distinct()
            .limit(MOST_THRESHOLDS + 1)
            .toArrow()
        )
        top_table = top_nodes.toArrow()
        is_encoded = len(thresholds) <= MOST_THRESHOLDS
        traverser = ForestTraverser.of(
            top_table,
            "bundle",
            coding=FeatureEncoding(
                levels,
                collect_split_thresholds(thresholds if is_encoded else top_table),
            ),
        )
        return cls(
            nodes, top_nodes, broadcast(nodes.sparkSession, traverser), is_encoded
        )

    def save(self, path: str) -> None:
        """Overwrite `path` with the sharded nodes and top nodes. The result is still readable as a plain node table."""
        self.nodes.write.mode("overwrite").parquet(path)
        self.crown_nodes.write.parquet(f"{path}/{_TOP_NODES_FOLDER}")

    def with_votes(self, df: DataFrame, trees: str, name: str) -> DataFrame:
        """Add each row's leaf predictions for the trees listed in `trees`, ordered by tree number."""

        def build_votes(offsets: np.ndarray, leaves: _ReachedLeaves) -> np.ndarray:
            return np.concatenate(
                [
                    to_records(_VOTE_DTYPE, offsets[indices], tree, values)
                    for tree, indices, values in leaves
                ]
            )

        def merge_votes(payloads: Sequence[bytes]) -> pa.Array:
            votes = unpack(payloads, _VOTE_DTYPE)
            votes = votes[np.lexsort([votes["tree_number"], votes["seat"]])]
            flat_votes = pa.StructArray.from_arrays(
                [votes[field].copy() for field in _VOTE_DTYPE.names[1:]],
                _VOTE_DTYPE.names[1:],
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(votes["seat"], np.arange(votes["seat"][-1] + 2)),
                flat_votes,
            )

        votes_df = self._with_answers(
            df, trees, build_votes, merge_votes, VOTES_TYPE, name
        )
        return derive(votes_df, **{name: f"coalesce({name}, array())"})

    def with_total(self, df: DataFrame, unit: float, name: str) -> DataFrame:
        """Add the sum of each row's leaf values over all trees, as a fixed-point integer in multiples of `unit`."""

        def build_partial_sums(
            offsets: np.ndarray, leaves: _ReachedLeaves
        ) -> np.ndarray:
            totals = np.zeros(len(offsets), np.int64)
            for _, indices, values in leaves:
                totals[indices] += to_fixed_point(values, unit)
            return to_records(_TOTAL_DTYPE, offsets, totals)

        def merge_partial_sums(payloads: Sequence[bytes]) -> pa.Array:
            partial_sums = unpack(payloads, _TOTAL_DTYPE)
            totals = np.zeros(partial_sums["seat"].max() + 1, np.int64)
            np.add.at(
                totals,
                partial_sums["seat"].astype(np.intp),
                partial_sums["total"].copy(),
            )
            return pa.array(totals)

        return self._with_answers(
            df, None, build_partial_sums, merge_partial_sums, "bigint", name
        )

    def _with_answers(
        self,
        df: DataFrame,
        trees: str | None,
        build_partial: Callable[[np.ndarray, _ReachedLeaves], np.ndarray],
        merge_partials: Callable[[Sequence[bytes]], pa.Array],
        result_type: str,
        name: str,
    ) -> DataFrame:
        """Run `build_partial` for each shard and batch, then reduce to one result per row with `merge_partials`.

        Shards are replicated across salt buckets to spread the batches evenly over tasks.
        """
        spark = df.sparkSession
        traverser_bc = self.crown
        is_encoded = self.is_coded

        def score_shard(requests: pa.Table, bundle: pa.Table) -> pa.Table:
            traversals = (
                _traverse_shard(requests, bundle, traverser_bc.value, is_encoded)
                if len(requests)
                else []
            )
            partials = pa.array(
                [
                    pack(build_partial(offsets, leaves))
                    for offsets, leaves in traversals
                ],
                pa.binary(),
            )
            return pa.table({"_party": requests["_party"], "records": partials})

        def merge_batch_results(partials: pa.Table) -> pa.Table:
            results = merge_partials(partials["records"].to_pylist())
            batch_id = partials["_party"][0].as_py()
            offsets = np.arange(len(results), dtype=np.int32)
            return pa.table(
                {
                    "_party": np.full(len(results), batch_id),
                    "_seat": offsets,
                    "_result": results,
                }
            )

        checkpointed_df, (n_rows,) = checkpoint_with_metrics(
            derive(df, _row="monotonically_increasing_id()"), n_rows="count(*)"
        )
        # The low bits of the id are the row number within its partition.
        batched_df = derive(
            derive(checkpointed_df, _seat=f"int(_row % {2**33} % {PARTY_ROWS})"),
            _party="_row - _seat",
        )
        n_shards = pc.max(traverser_bc.value.nodes["bundle"]).as_py() + 1
        min_salts = n_rows / (BATCHES_PER_SALT * task_rows(spark))
        n_salts = math.ceil(
            max(min_salts, 2 * spark.sparkContext.defaultParallelism / n_shards)
        )
        salted_requests = derive(
            self._visits(batched_df, trees), lane=f"pmod(xxhash64(_party), {n_salts})"
        )
        replicated_shards = derive(
            self._bundles, lane=f"explode(sequence(0L, {n_salts - 1}L))"
        )
        partials_df = cogroup(
            salted_requests, replicated_shards, ["bundle", "lane"]
        ).applyInArrow(score_shard, "_party bigint, records binary")
        results_df = partials_df.groupBy("_party").applyInArrow(
            merge_batch_results, f"_party bigint, _seat int, _result {result_type}"
        )
        # Each result sorts just before its row, which reads it with lag. Unlike a join, this keeps adjacent rows together.
        window = "OVER (PARTITION BY _party ORDER BY _seat, _row NULLS FIRST)"
        result_expr = f"IF(lag(_seat) {window} = _seat, lag(_result) {window}, NULL)"
        scored_df = derive(
            batched_df.unionByName(results_df, allowMissingColumns=True),
            **{name: result_expr},
        )
        return scored_df.filter("_row IS NOT NULL").drop(
            "_row", "_party", "_seat", "_result"
        )

    @cached_property
    def _bundles(self) -> DataFrame:
        """One row per shard, holding the serialized traversal arrays for its own nodes and the top nodes."""
        traverser_bc = self.crown
        is_encoded = self.is_coded

        def serialize_shard(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
            encoding = traverser_bc.value.coding
            shard_id = key[0].as_py()
            thresholds = None if is_encoded else collect_split_thresholds(nodes)
            traverser = ForestTraverser.of(
                nodes,
                "bundle",
                coding=replace(encoding, thresholds=thresholds or encoding.thresholds),
            )
            in_shard = traverser.nodes["bundle"].to_numpy() == shard_id
            tree_numbers = traverser.nodes["tree_number"].to_numpy()
            roots = {
                tree: traverser.roots[tree]
                for tree in np.flatnonzero(
                    np.isin(traverser.tree_numbers, tree_numbers[in_shard])
                )
            }
            # Relative child offsets and leaf-only values compress far better than absolute indices and all values.
            child_offsets = traverser.routes.children - np.arange(len(in_shard)).repeat(
                2
            )
            leaf_values = np.where(
                child_offsets[::2] == 0, traverser.nodes["prediction"].to_numpy(), 0
            )
            serialized = np.frombuffer(
                pickle.dumps(
                    (
                        *traverser.routes[:-1],
                        child_offsets,
                        roots,
                        in_shard,
                        leaf_values,
                        thresholds,
                    )
                ),
                np.uint8,
            )
            return pa.table(
                {
                    "bundle": pa.array([shard_id], pa.int32()),
                    "arrays": [pack(serialized)],
                }
            )

        max_shard_id = pc.max(traverser_bc.value.nodes["bundle"]).as_py()
        replicated_top_nodes = derive(
            self.crown_nodes, holder=f"explode(sequence(0, {max_shard_id}))"
        ).filter("holder != bundle")
        shard_nodes = derive(self.nodes, holder="bundle").unionByName(
            replicated_top_nodes
        )
        return checkpoint(
            shard_nodes.groupBy("holder").applyInArrow(
                serialize_shard, "bundle int, arrays binary"
            )
        )

    def _visits(self, batched_df: DataFrame, trees: str | None) -> DataFrame:
        """Build one request per batch and shard, with the rows routed there by `trees` (all trees if None)."""
        traverser_bc = self.crown
        is_encoded = self.is_coded
        tree_columns = {"trees": trees} if trees else {}

        def build_requests(
            arrow_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for arrow_batch in arrow_batches:
                batch_ids = arrow_batch["_party"].to_numpy()
                for start, end in pairwise(
                    [*np.flatnonzero(np.diff(batch_ids, prepend=-1)), len(arrow_batch)]
                ):
                    if payloads := _route_to_shards(
                        arrow_batch.slice(start, end - start),
                        traverser_bc.value,
                        is_encoded,
                    ):
                        shard_ids = pa.array(payloads.keys(), pa.int32())
                        request_batch_ids = np.full(len(payloads), batch_ids[start])
                        yield pa.record_batch(
                            [
                                shard_ids,
                                request_batch_ids,
                                pa.array(payloads.values(), pa.binary()),
                            ],
                            list(_REQUEST_SCHEMA),
                        )

        inputs_df = project(
            batched_df,
            ["_party", "_seat", *FEATURES, *tree_columns],
            **TRAVERSER_INPUTS,
            **tree_columns,
        )
        return inputs_df.mapInArrow(build_requests, to_ddl(_REQUEST_SCHEMA))


def _shuffle_encoding(traverser: ForestTraverser, is_encoded: bool) -> FeatureEncoding:
    return (
        traverser.coding if is_encoded else replace(traverser.coding, thresholds=None)
    )


def _request_dtype(traverser: ForestTraverser, is_encoded: bool) -> np.dtype:
    """Return the record dtype of a shuffled row. Its `asks` field is a bitmask of the trees to evaluate."""
    codes_field = (
        "codes",
        _shuffle_encoding(traverser, is_encoded).code_type,
        (len(FEATURES),),
    )
    return np.dtype(
        [
            ("seat", np.uint16),
            codes_field,
            ("asks", np.uint8, (math.ceil(len(traverser.roots) / 8),)),
        ]
    )


def _route_to_shards(
    batch: pa.RecordBatch, traverser: ForestTraverser, is_encoded: bool
) -> dict[int, bytes]:
    """Route a batch through the top nodes and return the packed rows for each destination shard."""
    shuffle_codes = _shuffle_encoding(traverser, is_encoded).codes(
        batch.select(FEATURES).columns
    )
    codes = shuffle_codes if is_encoded else traverser.coding.ranked(shuffle_codes.T)
    node_shards = traverser.nodes["bundle"].to_numpy()
    tree_mask = np.full(
        (len(batch), len(traverser.roots)), "trees" not in batch.schema.names
    )
    shard_masks = {}
    if "trees" in batch.schema.names:
        tree_indices = pc.index_in(
            batch["trees"].flatten(), pa.array(traverser.tree_numbers)
        ).to_numpy()
        tree_mask[
            np.repeat(np.arange(len(batch)), batch["trees"].value_lengths()),
            tree_indices,
        ] = True
    for root, uses_tree in zip(traverser.roots, tree_mask.T):
        row_indices = np.flatnonzero(uses_tree)
        shard_ids = node_shards.take(
            traverser.routes.ends(np.full(len(row_indices), root), row_indices, codes)
        )
        for shard_id in np.flatnonzero(np.bincount(shard_ids)).tolist():
            shard_masks.setdefault(shard_id, np.zeros(len(batch), bool))[
                row_indices[shard_ids == shard_id]
            ] = True
    records = to_records(
        _request_dtype(traverser, is_encoded),
        batch["_seat"].to_numpy(),
        shuffle_codes,
        np.packbits(tree_mask, axis=1),
    )
    return {
        shard_id: pack(records.compress(row_mask))
        for shard_id, row_mask in shard_masks.items()
    }


def _traverse_shard(
    requests: pa.Table, bundle: pa.Table, traverser: ForestTraverser, is_encoded: bool
) -> Iterator[tuple[np.ndarray, _ReachedLeaves]]:
    """For each request, yield its rows' batch offsets and the leaves they reach in this shard."""
    *split_arrays, child_offsets, roots, in_shard, leaf_values, thresholds = (
        pickle.loads(unpack(bundle["arrays"].to_pylist(), np.dtype(np.uint8)))
    )
    routes = RoutingTable(
        *split_arrays, child_offsets + np.arange(len(in_shard)).repeat(2)
    )
    shard_encoding = FeatureEncoding(traverser.coding.levels, thresholds)
    for payload in requests["records"]:
        records = unpack([payload.as_py()], _request_dtype(traverser, is_encoded))
        leaves = []
        codes = (
            records["codes"].copy()
            if is_encoded
            else shard_encoding.ranked(records["codes"].T)
        )
        tree_mask = np.unpackbits(records["asks"], axis=1).view(bool)
        for tree, root in roots.items():
            row_indices = np.flatnonzero(tree_mask[:, tree])
            node_indices = routes.ends(
                np.full(len(row_indices), root), row_indices, codes
            )
            ends_in_shard = in_shard.take(node_indices)
            leaves.append(
                (
                    traverser.tree_numbers[tree],
                    row_indices[ends_in_shard],
                    leaf_values.take(node_indices[ends_in_shard]),
                )
            )
        yield records["seat"], leaves
