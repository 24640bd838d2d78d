"""Train a full-depth regression forest directly into a node table.

Such a forest has several nodes per training row, and `pyspark.ml` builds its model in a single process. Here the rows
are checkpointed once, with their bootstrap count for each tree, and are not shuffled while nodes are large:

1. At each level, every task routes its rows through the splits found so far (the *top nodes*, `crown`) and builds
   histograms. Only the histograms are shuffled. For each pair of siblings, the histogram of the smaller one is
   computed and then subtracted from the parent's to get the other.
2. Once every frontier node fits in a task, its rows are shuffled to that task, which grows the whole subtree.
   A row is replicated for every tree that samples it, so each node's rows are packed into a few bytes per row.

Both steps use the same split criterion, so the forest does not depend on task size or cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import derive
from quickhook.models.bootstrap import (
    ROW_HASH,
    POISSON_THRESHOLDS,
    compute_bootstrap_counts,
)
from quickhook.models.forest_settings import ForestSettings
from quickhook.models.node_ids import POSITION_BITS, left_child_ids, root_ids
from quickhook.models.packing import to_records, pack, unpack
from quickhook.models.routes import TRAVERSAL_BATCH_SIZE, RoutingTable
from quickhook.models.splits import (
    Splitter,
    to_list_array,
    to_matrix,
    accumulate_histograms,
)
from quickhook.operators.skew import task_rows
from quickhook.session import broadcast
from quickhook.sources.schemas import MODEL_TREES_SCHEMA, Schema, to_ddl
from quickhook.sources.scratch import checkpoint, checkpoint_with_metrics, new_folder

FULL_DEPTH_SETTINGS = ForestSettings(max_depth=30)

# Memory limit for the histograms that a task builds in one pass. It also bounds the size of the broadcast top nodes.
HISTOGRAM_BYTES = 128 << 20

# Rows packed per batch. Large enough that payloads are worth compressing even when the frontier is wide.
PACK_BATCH_ROWS = 250_000

# Rows scanned per task, as a multiple of the number it may hold in memory at once.
BATCHES_PER_TASK = 16

# Sentinels: the feature of a node that is not yet split, and the wave of a node whose subtree is grown in one task.
UNSPLIT, IN_ONE_TASK = -2, -1

_HISTOGRAM_SCHEMA: Schema = {
    "family": "bigint",
    "node_id": "bigint",
    "histogram": "array<double>",
}
_ROUTING_SCHEMA: Schema = {
    "tested": "bigint",
    "goes_left": "array<boolean>",
    "side_weights": "array<double>",
}
_SAMPLE_SCHEMA: Schema = {"node_id": "bigint", "record": "binary"}
_NODE_SAMPLES_SCHEMA: Schema = {
    "node_id": "bigint",
    "records": "binary",
    "wave": "bigint",
}


def with_bootstrap_counts(df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Add `draws`, the row's count in each tree's bootstrap sample, determined by the row's values and the seed."""
    uniform_expr = (
        f"shiftrightunsigned(xxhash64(mark, before + 1L, {settings.seed}), 12)"
    )
    per_tree_expr = f"transform(array_repeat({ROW_HASH}, {settings.n_trees}), (mark, before) -> {uniform_expr})"
    cases = " ".join(
        f"WHEN ticket < {threshold}L THEN {n}Y"
        for n, threshold in enumerate(POISSON_THRESHOLDS)
    )
    return derive(
        df,
        draws=f"transform({per_tree_expr}, ticket -> CASE {cases} ELSE {len(POISSON_THRESHOLDS)}Y END)",
    )


def grow_forest(
    train_df: DataFrame, settings: ForestSettings = FULL_DEPTH_SETTINGS
) -> DataFrame:
    """Train a forest for `runs_scored` on materialized rows without nulls and return its nodes for `StoredForest`.

    A node is split whenever a candidate split reduces its squared error and leaves enough sampled rows in both children.
    Trees are numbered from 1 and trained on the samples defined by `with_bootstrap_counts`.
    """
    if settings.max_depth >= POSITION_BITS:
        raise ValueError(f"trees must be less than {POSITION_BITS} deep")
    splitter = Splitter.of(train_df, settings)
    roots = root_ids(np.arange(1, settings.n_trees + 1))
    samples, (n_rows,) = checkpoint_with_metrics(
        _encode_samples(train_df, splitter, roots[0]), n_rows="count(*)"
    )
    return reduce(
        DataFrame.union,
        _grow_nodes(
            samples, _TopNodes.of(splitter, roots, np.full(len(roots), n_rows))
        ),
    )


def _encode_samples(df: DataFrame, splitter: Splitter, first_root_id: int) -> DataFrame:
    """Encode each row as one binary record, which is faster than arrays to scan repeatedly."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = splitter.row_type(splitter.settings.n_trees)
        for batch in batches:
            bootstrap_counts = compute_bootstrap_counts(
                batch["mark"].to_numpy(), splitter.settings
            )
            yield _to_sample_batch(
                first_root_id,
                to_records(
                    dtype,
                    splitter.bins(batch),
                    bootstrap_counts,
                    np.array(batch["label"]),
                ),
            )

    inputs_df = derive(df, mark=ROW_HASH).selectExpr(
        *splitter.inputs(), "mark", "double(runs_scored) AS label"
    )
    return inputs_df.mapInArrow(encode, to_ddl(_SAMPLE_SCHEMA))


def _to_sample_batch(node: int, records: np.ndarray) -> pa.RecordBatch:
    values = pa.Array.from_buffers(
        pa.binary(records.itemsize),
        len(records),
        [None, pa.py_buffer(records.tobytes())],
    )
    return pa.record_batch(
        [np.full(len(records), node), values.cast(pa.binary())], list(_SAMPLE_SCHEMA)
    )


def _grow_nodes(samples: DataFrame, crown: _TopNodes) -> Iterator[DataFrame]:
    """Grow the subtrees under the roots of `crown` and yield all their nodes, including the roots.

    A row's bootstrap counts apply to its `node_id` and to the same position in each subsequent tree.

    If a level has too many large nodes for one pass, the rows are shuffled to that level early. Its large nodes are
    then grown in groups (*waves*), each with its own top nodes and only its own rows.
    """
    spark = samples.sparkSession
    splitter = crown.splitter
    max_task_rows = task_rows(spark)
    max_histograms = max(HISTOGRAM_BYTES // splitter.no_histograms(1).nbytes, 1)
    counted = {root: root for root in crown.ids[crown.weight > max_task_rows].tolist()}
    parent_histograms = None
    while counted:
        histograms = _histograms(samples, crown, counted)
        level_nodes = checkpoint(
            _split_sibling_nodes(
                (
                    histograms
                    if parent_histograms is None
                    else histograms.union(parent_histograms)
                ),
                splitter,
            )
        )
        yield level_nodes.select(*MODEL_TREES_SCHEMA)
        splits = level_nodes.select("node_id", *_ROUTING_SCHEMA).toArrow()
        ids, split_features, goes_left, child_weights = (
            column.combine_chunks() for column in splits.columns
        )
        ids = ids.to_numpy()
        split_features = split_features.to_numpy()
        child_weights = to_matrix(child_weights)
        crown = crown.extended(ids, split_features, to_matrix(goes_left), child_weights)
        has_large_child = (split_features >= 0) & (
            child_weights.max(axis=1) > max_task_rows
        )
        smaller_child_ids = left_child_ids(ids) + child_weights.argmin(axis=1)
        counted = (
            dict(
                zip(
                    smaller_child_ids[has_large_child].tolist(),
                    ids[has_large_child].tolist(),
                )
            )
            if has_large_child.sum() <= max_histograms
            else {}
        )
        parent_histograms = level_nodes.filter(
            f"tested >= 0 AND array_max(side_weights) > {max_task_rows}"
        )
        parent_histograms = parent_histograms.selectExpr(
            "node_id AS family", "node_id", "histogram"
        )

    is_large = (crown.feature == UNSPLIT) & (crown.weight > max_task_rows)
    waves = np.where(
        is_large,
        np.cumsum(crown.weight * is_large) // (max_histograms * max_task_rows),
        IN_ONE_TASK,
    ).astype(int)
    node_samples = _members(samples, crown, waves)
    if is_large.any():
        node_samples.write.partitionBy("wave").parquet(
            folder := new_folder(spark, "samples")
        )
        node_samples = spark.read.schema(to_ddl(_NODE_SAMPLES_SCHEMA)).parquet(folder)

    def grow_subtree(group: pa.Table) -> pa.Table:
        records = unpack(group["records"].to_pylist(), splitter.sample_type)
        return splitter.subtree(group["node_id"][0].as_py(), records)

    def unpack_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, payload in zip(
                batch["node_id"].to_pylist(), batch["records"].to_pylist()
            ):
                yield _to_sample_batch(node, unpack([payload], splitter.sample_type))

    # Packed rows are small relative to their compute cost, so Spark must not size these partitions by bytes.
    small_node_weights = crown.weight[(crown.feature == UNSPLIT) & ~is_large]
    small_node_samples = node_samples.filter(f"wave = {IN_ONE_TASK}").drop("wave")
    small_node_samples = small_node_samples.repartition(
        min(_n_tasks(spark, small_node_weights.sum()), len(small_node_weights)) or 1,
        "node_id",
    )
    yield small_node_samples.groupBy("node_id").applyInArrow(
        grow_subtree, to_ddl(MODEL_TREES_SCHEMA)
    )
    for wave in np.unique(waves[is_large]):
        wave_samples = node_samples.filter(f"wave = {wave}").mapInArrow(
            unpack_samples, to_ddl(_SAMPLE_SCHEMA)
        )
        yield from _grow_nodes(
            wave_samples,
            _TopNodes.of(
                splitter, crown.ids[waves == wave], crown.weight[waves == wave]
            ),
        )


def _n_tasks(spark: SparkSession, n_rows: float) -> int:
    """Return the number of tasks needed to scan `n_rows`, rounded up to a multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * math.ceil(n_rows / (n_cores * BATCHES_PER_TASK * task_rows(spark)))


def _histograms(
    samples: DataFrame, crown: _TopNodes, counted: Mapping[int, int]
) -> DataFrame:
    """In one pass, compute each task's partial histograms for the `counted` nodes that its rows reach.

    `counted` maps each node id to its `family` grouping key: the parent's id, or its own id for a root.
    """
    node_ids, group_keys = np.array(list(counted.items())).T
    slots = np.full(len(crown.ids), -1)
    slots[np.searchsorted(crown.ids, node_ids)] = np.arange(len(node_ids))
    state_bc = broadcast(samples.sparkSession, (crown, slots, node_ids, group_keys))

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        crown, slots, node_ids, group_keys = state_bc.value
        histograms = crown.splitter.no_histograms(len(node_ids))
        for node_indices, *columns in crown.route(
            batches, slots >= 0, TRAVERSAL_BATCH_SIZE
        ):
            accumulate_histograms(histograms, slots.take(node_indices), *columns)
        non_empty = np.flatnonzero(histograms[:, 0, 0].any(axis=1))
        yield pa.record_batch(
            [
                group_keys[non_empty],
                node_ids[non_empty],
                to_list_array(histograms[non_empty]),
            ],
            list(_HISTOGRAM_SCHEMA),
        )

    return samples.coalesce(
        _n_tasks(samples.sparkSession, crown.weight.max())
    ).mapInArrow(build_partial_histograms, to_ddl(_HISTOGRAM_SCHEMA))


def _split_sibling_nodes(histograms: DataFrame, splitter: Splitter) -> DataFrame:
    """Merge the partial histograms of a root, or of a parent and one child, then split that root or both children."""

    def merge_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            ids, partials = batch["node_id"].to_numpy(), to_matrix(batch["histogram"])
            sums |= {
                node: sums.get(node, 0) + partials[ids == node].sum(axis=0)
                for node in np.unique(ids)
            }
        if len(sums) == 2:
            parent, child = sorted(sums)
            sums[child ^ 1] = sums.pop(parent) - sums[child]
        merged = np.reshape(
            list(sums.values()), splitter.no_histograms(len(sums)).shape
        )
        nodes, split_features, goes_left, child_weights = splitter.split(
            np.array(list(sums)), merged
        )
        columns = [
            *nodes.columns,
            split_features,
            to_list_array(goes_left),
            to_list_array(child_weights),
            to_list_array(merged),
        ]
        yield from pa.table(columns, list(schema)).to_batches()

    schema = {**MODEL_TREES_SCHEMA, **_ROUTING_SCHEMA, "histogram": "array<double>"}
    return histograms.groupBy("family").applyInArrow(merge_and_split, to_ddl(schema))


def _members(samples: DataFrame, crown: _TopNodes, waves: np.ndarray) -> DataFrame:
    """Pack the in-bag rows that reach each unsplit node."""
    state_bc = broadcast(samples.sparkSession, (crown, waves))

    def pack_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crown, waves = state_bc.value
        for node_indices, *columns in crown.route(
            batches, crown.feature == UNSPLIT, PACK_BATCH_ROWS
        ):
            order = np.argsort(
                node_indices.astype(np.min_scalar_type(len(crown.ids))), kind="stable"
            )
            records = to_records(
                crown.splitter.sample_type,
                *[values.take(order, axis=0) for values in columns],
            )
            group_starts = np.flatnonzero(
                np.diff(node_indices := node_indices.take(order), prepend=-1)
            )
            payloads = pa.array(
                map(pack, np.split(records, group_starts[1:])), pa.binary()
            )
            yield pa.record_batch(
                [
                    crown.ids[node_indices[group_starts]],
                    payloads,
                    waves[node_indices[group_starts]],
                ],
                list(_NODE_SAMPLES_SCHEMA),
            )

    return samples.mapInArrow(pack_by_node, to_ddl(_NODE_SAMPLES_SCHEMA))


def _iter_sample_arrays(
    batches: Iterator[pa.RecordBatch], n_rows: int, splitter: Splitter
) -> Iterator[list[np.ndarray]]:
    """Yield arrays of node ids, bins, bootstrap counts and labels, with at least `n_rows` in all but the last chunk."""
    buffer, n_buffered = [], 0
    for batch in batches:
        record_size = len(batch["record"][0].as_py())
        values = batch["record"].cast(pa.binary(record_size))
        n_trees = record_size - splitter.sample_type.itemsize + 1
        records = np.frombuffer(
            values.buffers()[1],
            splitter.row_type(n_trees),
            len(values),
            values.offset * record_size,
        )
        buffer.append(
            (
                np.array(batch["node_id"]),
                *(records[field].copy() for field in records.dtype.names),
            )
        )
        if (n_buffered := n_buffered + len(records)) >= n_rows:
            columns = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            n_buffered = 0
            yield columns
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


@dataclass(frozen=True)
class _TopNodes:
    """The nodes grown so far, sorted by id, with their sample `weight` and the splits needed to route rows."""

    splitter: Splitter
    ids: np.ndarray
    weight: np.ndarray
    feature: np.ndarray
    goes_left: np.ndarray

    @classmethod
    def of(cls, splitter: Splitter, ids: np.ndarray, weight: np.ndarray) -> _TopNodes:
        return cls(
            splitter,
            ids,
            weight,
            np.full(len(ids), UNSPLIT),
            np.zeros((len(ids), splitter.n_bins), bool),
        )

    def extended(
        self,
        ids: np.ndarray,
        tested: np.ndarray,
        goes_left: np.ndarray,
        child_weights: np.ndarray,
    ) -> _TopNodes:
        """Return a copy with the split results for `ids` recorded and the children of the split nodes added."""
        child_ids = left_child_ids(ids[tested >= 0])[:, None] + [0, 1]
        new_nodes = _TopNodes.of(
            self.splitter, child_ids.ravel(), child_weights[tested >= 0].ravel()
        )
        order = np.argsort(np.append(self.ids, new_nodes.ids))
        merged = [
            np.concatenate(pair)[order]
            for pair in zip(self._arrays(), new_nodes._arrays())
        ]
        top_nodes = _TopNodes(self.splitter, *merged)
        updated_indices = np.searchsorted(merged[0], ids)
        top_nodes.feature[updated_indices], top_nodes.goes_left[updated_indices] = (
            tested,
            goes_left,
        )
        return top_nodes

    def route(
        self, batches: Iterator[pa.RecordBatch], is_target: np.ndarray, n_rows: int
    ) -> Iterator[tuple]:
        """Yield the node indices, bins, weights and labels of the in-bag rows that reach a target node.

        Rows are processed in chunks of about `n_rows`, one tree at a time.
        """
        left = np.searchsorted(self.ids, left_child_ids(self.ids)) * (self.feature >= 0)
        children = np.column_stack([left + (self.feature >= 0), left])
        leads_to_target = is_target
        for _ in range(POSITION_BITS):
            leads_to_target = is_target | (self.feature >= 0) & leads_to_target[
                children
            ].any(axis=1)
        split_offsets = np.arange(len(self.ids)) * self.splitter.n_bins
        routes = RoutingTable.of(
            np.where(leads_to_target, self.feature, -1),
            split_offsets,
            self.goes_left,
            children,
        )
        for node_ids, bins, bootstrap_counts, labels in _iter_sample_arrays(
            batches, n_rows, self.splitter
        ):
            start_ids, start_indices = np.unique(node_ids, return_inverse=True)
            for tree_offset, counts in enumerate(bootstrap_counts.T.copy()):
                in_bag = np.flatnonzero(counts > 0)
                roots = np.searchsorted(
                    self.ids, start_ids + (tree_offset << POSITION_BITS)
                )
                node_indices = routes.ends(
                    roots.take(start_indices.take(in_bag)), in_bag, bins
                )
                if len(matched := np.flatnonzero(is_target.take(node_indices))):
                    row_indices = in_bag.take(matched)
                    yield node_indices.take(matched), bins.take(
                        row_indices, axis=0
                    ), counts.take(row_indices), labels.take(row_indices)

    def _arrays(self) -> tuple[np.ndarray, ...]:
        return self.ids, self.weight, self.feature, self.goes_left
