"""Score a forest stored as a node table of any size.

Code generation does not scale to thousands of nodes. A forest within the broadcast limit is sent to the tasks, which
score whole Arrow batches with NumPy. A larger one stays distributed, with rows shuffled to its shards; see `cut_forest`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quickhook.functions.expressions import derive, literal, position_in
from quickhook.models import tree_scorers
from quickhook.models.cut_forest import ShardedForest
from quickhook.models.inputs import FEATURES, NUMBERS, null_if_any_missing
from quickhook.operators.lookup import broadcast_rows
from quickhook.session import broadcast
from quickhook.sources.schemas import MODEL_TREES_SCHEMA, to_ddl

# Node limit for bitvector scoring, which keeps its lookup tables within about 50 MB.
BIT_TABLE_NODES = 40_000

# Scales the broadcast row limit, which assumes rows much wider than a node.
NODES_PER_ROW = 4


@dataclass(frozen=True)
class StoredForest:
    """A `nodes` table, with an `in_memory` copy if it is small enough. The copy affects query plans, never results."""

    nodes: DataFrame
    in_memory: pa.Table | None
    loaded_from: str | None = None

    @classmethod
    def from_nodes(cls, model_trees: DataFrame) -> StoredForest:
        """Build a forest from a DataFrame with one row per node."""
        max_nodes = max(
            BIT_TABLE_NODES, NODES_PER_ROW * broadcast_rows(model_trees.sparkSession)
        )
        n_nodes = model_trees.count()
        if not n_nodes:
            raise ValueError("a stored forest must have nodes")
        return cls(
            model_trees,
            model_trees.toArrow().combine_chunks() if n_nodes <= max_nodes else None,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoredForest:
        """Load a forest from the Parquet table at `path`."""
        return replace(
            cls.from_nodes(spark.read.schema(to_ddl(MODEL_TREES_SCHEMA)).parquet(path)),
            loaded_from=path,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the forest at `path`. A large forest is sharded on write so later jobs can reuse the shards."""
        if self.in_memory is None:
            self._cut.save(path)
        else:
            self.nodes.write.mode("overwrite").parquet(path)

    def as_nodes(self, spark: SparkSession) -> DataFrame:
        """Return the node table."""
        return self.nodes

    @cached_property
    def tree_numbers(self) -> list[int]:
        """All tree numbers in ascending order."""
        local_nodes = (
            self._cut.crown.value.nodes if self.in_memory is None else self.in_memory
        )
        return sorted(pc.unique(local_nodes["tree_number"]).to_pylist())

    @property
    def all_trees(self) -> str:
        """All tree numbers as a SQL array expression."""
        return f"array({', '.join(map(str, self.tree_numbers))})"

    def with_prediction(self, df: DataFrame, name: str) -> DataFrame:
        """Add the mean prediction over all trees, or null if any feature is null. Unseen category levels go right."""
        if self.in_memory is not None and len(self.in_memory) <= BIT_TABLE_NODES:
            return self._by_bit_tables(df, name)
        unit, n_trees = self._unit, len(self.tree_numbers)
        if self.in_memory is None:
            totals_df = self._cut.with_total(df, unit, name)
        else:
            traverser = self._walker

            def sum_predictions(*features: pa.Array) -> pa.Array:
                return pa.array(traverser.value.totals(features, unit))

            inputs = map(F.expr, tree_scorers.TRAVERSER_INPUTS.values())
            totals_df = df.withColumn(
                name, F.arrow_udf(sum_predictions, "bigint")(*inputs)
            )
        return derive(
            totals_df,
            **{
                name: null_if_any_missing(
                    FEATURES, f"{name} / {n_trees} * {literal(unit)}"
                )
            },
        )

    def with_votes(self, df: DataFrame, trees: str, name: str) -> DataFrame:
        """Add the `tree_number` and `prediction` of each tree in the ascending SQL array `trees`, which may vary
        by row. Rows with a null feature get an empty array.
        """
        trees_expr = f"coalesce({null_if_any_missing(FEATURES, trees)}, array())"
        if self.in_memory is None:
            return self._cut.with_votes(df, trees_expr, name)
        traverser = self._walker

        def predict_votes(tree_numbers: pa.Array, *features: pa.Array) -> pa.Array:
            return tree_scorers.to_vote_lists(
                traverser.value.from_roots(features, tree_numbers), tree_numbers
            )

        inputs = map(F.expr, [trees_expr, *tree_scorers.TRAVERSER_INPUTS.values()])
        return df.withColumn(
            name, F.arrow_udf(predict_votes, tree_scorers.VOTES_TYPE)(*inputs)
        )

    @cached_property
    def _cut(self) -> ShardedForest:
        saved = self.loaded_from and ShardedForest.load(
            self.nodes.sparkSession, self.loaded_from
        )
        return saved or ShardedForest.of(self.nodes)

    @cached_property
    def _unit(self) -> float:
        (max_abs_leaf,) = (
            self.nodes.filter("kind = 'leaf'")
            .selectExpr("coalesce(max(abs(prediction)), 0)")
            .first()
        )
        return tree_scorers.fixed_point_unit(max_abs_leaf, len(self.tree_numbers))

    @cached_property
    def _walker(self) -> Broadcast:
        return broadcast(
            self.nodes.sparkSession, tree_scorers.ForestTraverser.of(self.in_memory)
        )

    def _by_bit_tables(self, df: DataFrame, name: str) -> DataFrame:
        levels = tree_scorers.collect_split_levels(self.in_memory)
        n_trees = len(self.tree_numbers)
        score = tree_scorers.build_bitvector_scorer(self.in_memory, levels)

        def predict(*columns: pa.Array) -> pa.Array:
            null_mask = np.any(
                [column.is_null().to_numpy(zero_copy_only=False) for column in columns],
                axis=0,
            )
            return pa.array(
                score([column.fill_null(0).to_numpy() for column in columns]) / n_trees,
                mask=null_mask,
            )

        inputs = [
            *(
                position_in(category, known_levels)
                for category, known_levels in levels.items()
            ),
            *NUMBERS,
        ]
        return df.withColumn(name, F.arrow_udf(predict, "double")(*map(F.expr, inputs)))
