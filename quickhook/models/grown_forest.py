"""A forest trained by `grow_forest`, with the same interface as `Forest`."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import aggregate, project
from quickhook.models.forest_settings import ForestSettings
from quickhook.models.full_forest import grow_forest
from quickhook.models.inputs import FEATURES, Levels, category_levels
from quickhook.models.stored_forest import StoredForest
from quickhook.sources.files import find
from quickhook.sources.schemas import MODEL_TREES_SCHEMA, Schema, to_ddl
from quickhook.sources.scratch import new_folder, create_small_dataframe
from quickhook.sources.tables import write_table

# Subfolder of a saved node table that holds the settings and levels. Other readers of the table skip it.
_METADATA_FOLDER = "_fit/origin"
_METADATA_SCHEMA: Schema = {"settings": "string", "levels": "string"}

_LEAF_OVERRIDES = {
    "kind": "'leaf'",
    "feature": "''",
    "threshold": "0D",
    "left_levels": "array()",
    "left_id": "node_id",
    "right_id": "node_id",
}


@dataclass(frozen=True)
class GrownForest:
    """The fitted `trees`, their training `settings`, and the category `levels` seen in training."""

    trees: StoredForest
    settings: ForestSettings
    levels: Levels

    @classmethod
    def fit(cls, train_df: DataFrame, settings: ForestSettings) -> GrownForest:
        """Regress `runs_scored` on all features. `train_df` must have no nulls and should be materialized."""
        return cls(
            _store_nodes(grow_forest(train_df, settings)),
            settings,
            category_levels(train_df),
        )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether `path` contains a forest written by `save`."""
        return bool(find(spark, f"{path}/{_METADATA_FOLDER}"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GrownForest:
        """Load a forest written by `save`."""
        settings, levels = map(
            json.loads,
            spark.read.schema(to_ddl(_METADATA_SCHEMA))
            .parquet(f"{path}/{_METADATA_FOLDER}")
            .first(),
        )
        return cls(StoredForest.load(spark, path), ForestSettings(**settings), levels)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest with its settings and category levels, overwriting any existing model."""
        self.trees.save(spark, path)
        metadata = json.dumps(asdict(self.settings)), json.dumps(self.levels)
        create_small_dataframe(spark, [metadata], _METADATA_SCHEMA).write.parquet(
            f"{path}/{_METADATA_FOLDER}"
        )

    @property
    def n_nodes(self) -> int:
        """The total number of nodes in all trees, including leaves."""
        return self.trees.nodes.count()

    @property
    def depth(self) -> int:
        """The maximum node depth, with roots at depth 0."""
        return self.trees.nodes.selectExpr("max(node_depth)").first()[0]

    @property
    def split_importances(self) -> dict[str, float]:
        """Each feature's share of a tree's variance reduction, averaged over the trees that have splits."""
        splits = self.trees.nodes.groupBy("tree_number").applyInArrow(
            _compute_split_fractions, "feature string, share double"
        )
        importances = dict(aggregate(splits, ["feature"], share="sum(share)").collect())
        return {
            name: importances.get(name, 0.0) / (sum(importances.values()) or 1)
            for name in FEATURES
        }

    def cut_back(self, max_depth: int) -> GrownForest:
        """Prune the forest to `max_depth`. This equals training to that depth, as no split depends on deeper levels."""
        if max_depth >= self.settings.max_depth:
            return self
        leaf_exprs = {
            name: f"IF(node_depth = {max_depth}, {value}, {name})"
            for name, value in _LEAF_OVERRIDES.items()
        }
        nodes = project(
            self.trees.nodes.filter(f"node_depth <= {max_depth}"),
            MODEL_TREES_SCHEMA,
            **leaf_exprs,
        )
        return GrownForest(
            _store_nodes(nodes),
            replace(self.settings, max_depth=max_depth),
            self.levels,
        )

    def with_prediction(self, df: DataFrame, name: str) -> DataFrame:
        """Add the mean prediction of the trees, or null if any feature is null."""
        return self.trees.with_prediction(df, name)

    def as_nodes(self, spark: SparkSession) -> DataFrame:
        """Return the node table."""
        return self.trees.nodes


def _store_nodes(nodes: DataFrame) -> StoredForest:
    return StoredForest.from_nodes(
        write_table(nodes, new_folder(nodes.sparkSession, "nodes"))
    )


def _compute_split_fractions(tree: pa.Table) -> pa.Table:
    """Compute each split's fraction of the tree's total variance reduction.

    A node's mean is the weighted average of its children's means, so all node weights can be recovered from the means.
    """
    tree = tree.sort_by("node_id")
    ids, means, depths = (
        tree[name].to_numpy() for name in ("node_id", "prediction", "node_depth")
    )
    left, right = (
        np.searchsorted(ids, tree[side].to_numpy()) for side in ("left_id", "right_id")
    )
    weights = np.ones(len(ids))
    is_split = left != right
    mean_diffs = means[left] - means[right]
    left_fraction = np.divide(
        means - means[right],
        mean_diffs,
        out=np.full(len(ids), 0.5),
        where=mean_diffs != 0,
    ).clip(0, 1)
    for depth in range(depths.max()):
        parents = np.flatnonzero(is_split & (depths == depth))
        weights[left[parents]], weights[right[parents]] = weights[
            parents
        ] * left_fraction[parents], weights[parents] * (1 - left_fraction[parents])
    variance_reduction = (
        weights * left_fraction * (1 - left_fraction) * mean_diffs**2
    )[is_split]
    return pa.table(
        {
            "feature": tree["feature"].filter(is_split),
            "share": variance_reduction / (variance_reduction.sum() or 1),
        }
    )
