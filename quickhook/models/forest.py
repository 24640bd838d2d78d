"""Random forest for expected runs, fitted with `pyspark.ml` when the training set is small."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import derive, literal, project
from quickhook.models.forest_settings import ForestSettings
from quickhook.models.grown_forest import GrownForest
from quickhook.models.inputs import (
    CATEGORIES,
    FEATURES,
    NUMBERS,
    Levels,
    sort_levels,
    null_if_any_missing,
)
from quickhook.models.node_ids import POSITION_BITS, depths, left_child_ids, root_ids
from quickhook.session import run_concurrently
from quickhook.sources.schemas import MODEL_TREES_SCHEMA
from quickhook.sources.scratch import new_folder

_INDEX_COLUMNS = [f"_{category}_index" for category in CATEGORIES]
_VECTOR, _PREDICTION = "_features", "_prediction"

# `pyspark.ml` caches a few hundred bytes of objects per row, and every task builds and shuffles histograms for all
# nodes of a level. Above this row count, the forest is trained on packed rows instead.
MOST_ML_ROWS = 200_000


@dataclass(frozen=True)
class Forest:
    """A fitted forest and its category levels. Rows with levels unseen in training are scored, not dropped."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> Forest | GrownForest:
        """Regress `runs_scored` on all features. `train_df` must have no nulls and should be materialized.

        Large inputs return a `GrownForest`, trained on all rows with the same settings but its own random sampling.
        """
        if train_df.count() > MOST_ML_ROWS:
            return GrownForest.fit(train_df, settings)
        indexer = StringIndexer(
            inputCols=list(CATEGORIES),
            outputCols=_INDEX_COLUMNS,
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ).fit(train_df)
        max_cardinality = max(map(len, indexer.labelsArray))
        if not max_cardinality:
            raise ValueError("there are no rows to fit the forest on")
        assembler = VectorAssembler(
            inputCols=[*_INDEX_COLUMNS, *NUMBERS],
            outputCol=_VECTOR,
            handleInvalid="keep",
        )
        regressor = RandomForestRegressor(
            featuresCol=_VECTOR,
            labelCol="runs_scored",
            predictionCol=_PREDICTION,
            numTrees=settings.n_trees,
            featureSubsetStrategy=str(settings.features_per_split),
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=max(settings.number_bins, max_cardinality + 1),
            seed=settings.seed,
            # Cache each row's node ids to avoid sending the partial trees to every task and traversing from the root.
            cacheNodeIds=True,
        )
        return cls(Pipeline(stages=[indexer, assembler, regressor]).fit(train_df))

    @classmethod
    def fit_each(
        cls, train_df: DataFrame, choices: Sequence[ForestSettings]
    ) -> list[Forest | GrownForest]:
        """Fit a forest for each of `choices`. On large inputs, settings that differ only in depth share one fit."""
        if train_df.count() <= MOST_ML_ROWS:
            return run_concurrently(
                train_df.sparkSession,
                *[partial(cls.fit, train_df, settings) for settings in choices],
            )
        deepest_settings = {
            replace(choice, max_depth=0): choice
            for choice in sorted(choices, key=lambda choice: choice.max_depth)
        }
        fit_jobs = [
            partial(GrownForest.fit, train_df, settings)
            for settings in deepest_settings.values()
        ]
        forests = dict(
            zip(deepest_settings, run_concurrently(train_df.sparkSession, *fit_jobs))
        )
        return [
            forests[replace(settings, max_depth=0)].cut_back(settings.max_depth)
            for settings in choices
        ]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Forest | GrownForest:
        """Load a forest written by `save`."""
        if GrownForest.is_at(spark, path):
            return GrownForest.load(spark, path)
        return cls(PipelineModel.read().session(spark).load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest and its category levels, overwriting any existing model."""
        self.pipeline.write().session(spark).overwrite().save(path)

    @property
    def levels(self) -> Levels:
        """The category levels seen in training."""
        category_labels = zip(CATEGORIES, self.pipeline.stages[0].labelsArray)
        return {
            category: sort_levels(category, levels)
            for category, levels in category_labels
        }

    @property
    def settings(self) -> ForestSettings:
        """The training hyperparameters, which are saved with the trees."""
        model = self.pipeline.stages[-1]
        param_names = (
            "numTrees",
            "featureSubsetStrategy",
            "maxDepth",
            "minInstancesPerNode",
            "maxBins",
            "seed",
        )
        return ForestSettings(*[int(model.getOrDefault(name)) for name in param_names])

    @property
    def n_nodes(self) -> int:
        """The total number of nodes in all trees, including leaves."""
        return self.pipeline.stages[-1].totalNumNodes

    @property
    def depth(self) -> int:
        """The maximum node depth, with roots at depth 0."""
        return max(tree.depth for tree in self.pipeline.stages[-1].trees)

    @property
    def split_importances(self) -> dict[str, float]:
        """Each feature's share of the variance reduction from the forest's splits."""
        return dict(
            zip(
                FEATURES, self.pipeline.stages[-1].featureImportances.toArray().tolist()
            )
        )

    def with_prediction(self, df: DataFrame, name: str) -> DataFrame:
        """Add the mean prediction of the trees, or null if any feature is null."""
        scored_df = derive(
            self.pipeline.transform(df),
            **{name: null_if_any_missing(FEATURES, _PREDICTION)},
        )
        return scored_df.drop(*_INDEX_COLUMNS, _VECTOR, _PREDICTION)

    def as_nodes(self, spark: SparkSession) -> DataFrame:
        """Convert the forest to a node table that depends on neither `pyspark.ml` nor the category indexes."""
        folder = new_folder(spark, "trees")
        self.pipeline.stages[-1].write().session(spark).save(folder)
        saved_nodes = spark.read.parquet(f"{folder}/data").selectExpr(
            "treeID + 1 AS tree_number",
            *[
                f"nodeData.{name}"
                for name in ("id", "leftChild", "rightChild", "prediction")
            ],
            "nodeData.split.featureIndex AS tested",
            "nodeData.split.leftCategoriesOrThreshold AS goes_left",
        )
        schema = derive(
            saved_nodes, node_id="bigint(NULL)", node_depth="int(NULL)"
        ).schema
        levels_sql = ", ".join(
            f"array({', '.join(map(literal, labels))})"
            for labels in self.pipeline.stages[0].labelsArray
        )
        kind_expr = f"CASE WHEN tested < 0 THEN 'leaf' WHEN tested < {len(CATEGORIES)} THEN 'level' ELSE 'number' END"
        return project(
            derive(
                saved_nodes.groupBy("tree_number").applyInArrow(_with_node_ids, schema),
                kind=kind_expr,
            ),
            MODEL_TREES_SCHEMA,
            feature=f"array('', {', '.join(map(literal, FEATURES))})[tested + 1]",
            threshold="IF(kind = 'number', goes_left[0], 0D)",
            left_levels=f"IF(kind = 'level', transform(goes_left, i -> array({levels_sql})[tested][int(i)]), array())",
            left_id=f"IF(kind = 'leaf', node_id, node_id + node_id % {2**POSITION_BITS})",
            right_id=f"IF(kind = 'leaf', node_id, node_id + node_id % {2**POSITION_BITS} + 1)",
        )


def _with_node_ids(tree: pa.Table) -> pa.Table:
    """Add `node_id` and `node_depth` to a saved tree. Assumes parents are numbered before their children."""
    tree = tree.sort_by("id")
    ids = root_ids(tree["tree_number"].to_numpy())
    for parent, (left, right) in enumerate(
        zip(tree["leftChild"].to_numpy(), tree["rightChild"].to_numpy())
    ):
        if left >= 0:
            ids[[left, right]] = left_child_ids(ids[parent]) + np.arange(2)
    return tree.append_column("node_id", pa.array(ids)).append_column(
        "node_depth", pa.array(depths(ids))
    )
