"""Tests for shuffling rows to the shards (bundles) of a forest that is too large to broadcast."""

import pytest

from quickhook.models import cut_forest, stored_forest
from quickhook.models.stored_forest import StoredForest
from quickhook.operators.lookup import BROADCAST_ROWS_SETTING
from quickhook.operators.skew import BLOCK_ROWS_SETTING
from quickhook.sources.schemas import PITCH_KEY
from tests.support import assert_same_rows, record_calls, settings


@pytest.mark.parametrize("most_thresholds", [10**6, 0], ids=["coded", "plain numbers"])
def test_sharded_scoring_batches_rows_and_matches_in_memory_scoring(
    league, league_sql, monkeypatch, most_thresholds
):
    training_df = league.spark.createDataFrame(
        league_sql.defined("training_table_build")
    ).repartition(2)
    cogroup_calls = []
    monkeypatch.setattr(stored_forest, "BIT_TABLE_NODES", 0)
    monkeypatch.setattr(cut_forest, "MOST_THRESHOLDS", most_thresholds)
    monkeypatch.setattr(cut_forest, "PARTY_ROWS", 300)
    monkeypatch.setattr(
        cut_forest, "cogroup", record_calls(cut_forest.cogroup, cogroup_calls)
    )
    in_memory_forest = StoredForest.from_nodes(league["model_trees"])
    sharded_forest = StoredForest(league["model_trees"], None)
    tree_subset_expr = f"filter({in_memory_forest.all_trees}, tree -> (tree + at_bat_number) % 3 = 0 AND inning > 1)"
    with settings(league.spark, {BROADCAST_ROWS_SETTING: 0, BLOCK_ROWS_SETTING: 8}):
        assert_same_rows(
            sharded_forest.with_prediction(training_df, "runs"),
            in_memory_forest.with_prediction(training_df, "runs"),
            tolerance=0,
        )
        actual_df, expected_df = (
            forest.with_votes(training_df, tree_subset_expr, "votes").select(
                *PITCH_KEY, "votes"
            )
            for forest in (sharded_forest, in_memory_forest)
        )
        assert sorted(actual_df.collect()) == sorted(expected_df.collect())
    (batches_df, *_), _ = cogroup_calls[0]
    batches_per_shard = [
        n_batches for _, n_batches in batches_df.groupBy("bundle").count().collect()
    ]
    assert (
        len(batches_per_shard) > 1
        and max(batches_per_shard) <= training_df.count() // 300 + 2
    )
