"""Tests for releasing a forest that is too large to broadcast."""

import pytest

from quickhook.models import stored_forest
from quickhook.models.bundle import Models, list_releases
from quickhook.models.cut_forest import ShardedForest
from quickhook.models.stored_forest import StoredForest
from quickhook.operators.lookup import BROADCAST_ROWS_SETTING
from quickhook.operators.skew import BLOCK_ROWS_SETTING
from quickhook.sources.schemas import PITCH_KEY
from tests.support import assert_same_rows, settings

BATCHED_SCORING_SETTINGS = {BROADCAST_ROWS_SETTING: 0, BLOCK_ROWS_SETTING: 8}


@pytest.fixture
def predictions(spark, league_sql, monkeypatch):
    monkeypatch.setattr(stored_forest, "BIT_TABLE_NODES", 0)
    df = spark.createDataFrame(league_sql.defined("training_table_build").slice(0, 300))
    return (
        lambda forest: forest.with_prediction(df, "runs")
        .select(*PITCH_KEY, "runs")
        .toArrow()
    )


def test_forest_is_sharded_at_release_not_on_every_load(
    league, predictions, tmp_path, monkeypatch
):
    spark = league.spark
    models_dir = str(tmp_path)
    expected = predictions(Models.from_feeds(league).runs)
    with settings(spark, BATCHED_SCORING_SETTINGS):
        Models.from_feeds(league).release(spark, models_dir)
        monkeypatch.delattr(ShardedForest, "of")
        assert_same_rows(predictions(Models.load(spark, models_dir).runs), expected)
    assert_same_rows(predictions(Models.load(spark, models_dir).runs), expected)
    nodes_df = spark.read.parquet(f"{list_releases(spark, models_dir)[0]}/runs")
    assert (
        nodes_df.count() == league["model_trees"].count()
        and nodes_df.select("bundle").distinct().count() > 1
    )


def test_forest_saved_unsharded_is_sharded_when_too_large_to_broadcast(
    league, predictions, tmp_path
):
    forest = StoredForest.from_nodes(league["model_trees"])
    forest.save(league.spark, f"{tmp_path}/runs")
    with settings(league.spark, BATCHED_SCORING_SETTINGS):
        loaded = StoredForest.load(league.spark, f"{tmp_path}/runs")
        assert loaded.in_memory is None
        assert_same_rows(predictions(loaded), predictions(forest))
