"""Tests for fitting forests on datasets above the row threshold for using `pyspark.ml`."""

from collections import Counter

import numpy as np
import pytest
from quickhook.models import forest
from quickhook.models.bundle import load_forest
from quickhook.models.forest import Forest, ForestSettings
from quickhook.models.full_forest import grow_forest, with_bootstrap_counts
from quickhook.models.inputs import FEATURES
from tests.support import assert_same_rows

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=2, max_depth=4)


@pytest.fixture
def rows(spark, league_sql, monkeypatch):
    monkeypatch.setattr(forest, "MOST_ML_ROWS", 10)
    monkeypatch.delattr(forest, "RandomForestRegressor")
    return (
        spark.createDataFrame(league_sql.defined("training_table_build"))
        .dropna()
        .checkpoint()
    )


def test_split_importances_match_variance_reduction_on_bootstrap_samples(spark, rows):
    fitted = Forest.fit(rows, SMALL_FOREST_SETTINGS)
    bootstrap_rows = (
        with_bootstrap_counts(rows, SMALL_FOREST_SETTINGS).toArrow().to_pylist()
    )
    expected = Counter()
    nodes = {node.node_id: node for node in fitted.as_nodes(spark).collect()}

    def compute_feature_gains(node, samples):
        if node.kind == "leaf":
            return Counter()
        left, right = [], []
        for row in samples:
            value = row[node.feature]
            goes_left = (
                value <= node.threshold
                if node.kind == "number"
                else str(value) in node.left_levels
            )
            (left if goes_left else right).append(row)
        parent_sse, *child_sses = (
            len(subset) * np.var([row["runs_scored"] for row in subset])
            for subset in (samples, left, right)
        )
        subtree_gains = compute_feature_gains(
            nodes[node.left_id], left
        ) + compute_feature_gains(nodes[node.right_id], right)
        return Counter({node.feature: parent_sse - sum(child_sses)}) + subtree_gains

    for root in (node for node in nodes.values() if node.node_depth == 0):
        gains = compute_feature_gains(
            root,
            [
                row
                for row in bootstrap_rows
                for _ in range(row["draws"][root.tree_number - 1])
            ],
        )
        expected.update(
            {
                name: gain / gains.total() / SMALL_FOREST_SETTINGS.n_trees
                for name, gain in gains.items()
            }
        )
    assert fitted.split_importances == pytest.approx(
        {name: expected[name] for name in FEATURES}
    )


def test_save_and_load_preserve_settings_levels_and_predictions(spark, rows, tmp_path):
    fitted = Forest.fit(rows.filter("inning < 9"), SMALL_FOREST_SETTINGS)
    for _ in range(2):
        fitted.save(spark, f"{tmp_path}/runs")
    for loaded in (
        Forest.load(spark, f"{tmp_path}/runs"),
        load_forest(spark, f"{tmp_path}/runs"),
    ):
        assert (loaded.settings, loaded.levels, loaded.levels["inning"]) == (
            SMALL_FOREST_SETTINGS,
            fitted.levels,
            list("12345678"),
        )
    scored_df = loaded.with_prediction(rows, "runs")
    assert_same_rows(scored_df, fitted.with_prediction(rows, "runs"), tolerance=0)
    assert scored_df.filter("runs IS NULL").isEmpty()
