"""Tests for forests stored as node tables of any size, and for model selection, evaluation and release jobs."""

import re
import shutil
import subprocess
import sys
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quickhook.features.training import build_leakage_comparison_sets
from quickhook.functions.expressions import derive
from quickhook.jobs import promotion, train
from quickhook.models import full_forest, splits, stored_forest
from quickhook.models.bundle import Models, list_releases
from quickhook.models.forest import Forest, ForestSettings
from quickhook.models.full_forest import (
    FULL_DEPTH_SETTINGS,
    grow_forest,
    with_bootstrap_counts,
)
from quickhook.models.inputs import FEATURES, NUMBERS
from quickhook.models.linear import LinearModel
from quickhook.models.out_of_bag import out_of_bag_votes
from quickhook.models.stored_forest import StoredForest
from quickhook.operators.skew import BLOCK_ROWS_SETTING, BLOCKS_PER_TASK
from quickhook.plans import models as queries
from quickhook.reports.serving_skew import COMPARED_FEATURES
from quickhook.sources.journal import Journal
from quickhook.sources.schemas import MODEL_TREES_SCHEMA, PITCH_KEY
from tests.league import CATEGORICAL_LEVELS, NUMERIC_RANGES, write_feed
from tests.support import (
    DuckDbFeeds,
    assert_same_rows,
    get_physical_plan,
    record_calls,
    settings,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=3, max_depth=3)
KEY_COLUMNS = list(PITCH_KEY)


@pytest.fixture(scope="module")
def table(spark, league_sql):
    return spark.createDataFrame(
        league_sql.defined("training_table_build")
    ).checkpoint()


def make_random_nodes(n_trees, depth):
    """Build a node table of complete binary trees with random splits. Position p has children 2p and 2p + 1."""
    rng = np.random.default_rng(0)
    ids_per_tree = 2 ** (depth + 1)
    tree = np.repeat(np.arange(n_trees), ids_per_tree - 1)
    position = np.tile(np.arange(1, ids_per_tree), n_trees)
    feature = np.where(
        2 * position < ids_per_tree, rng.choice(FEATURES, len(position)), ""
    )
    nodes = {
        "node_id": tree * ids_per_tree + position,
        "tree_number": tree,
        "node_depth": np.log2(position).astype(int),
        "kind": np.select(
            [feature == "", np.isin(feature, NUMBERS)], ["leaf", "number"], "level"
        ),
        "feature": feature,
        "threshold": [
            round(rng.uniform(*NUMERIC_RANGES.get(name, (0, 0))), 1)
            for name in feature.tolist()
        ],
        "left_levels": [
            CATEGORICAL_LEVELS.get(name, [])[::2] for name in feature.tolist()
        ],
        "left_id": tree * ids_per_tree
        + np.where(feature == "", position, 2 * position),
        "right_id": tree * ids_per_tree
        + np.where(feature == "", position, 2 * position + 1),
        "prediction": rng.random(len(position)),
    }
    return pa.table(nodes)


def traverse_tree(nodes, node, row):
    while node["kind"] != "leaf":
        value = row[node["feature"]]
        goes_left = (
            value <= node["threshold"]
            if node["kind"] == "number"
            else str(value) in node["left_levels"]
        )
        node = nodes[node["left_id" if goes_left else "right_id"]]
    return node["prediction"]


def test_forest_with_over_200_000_nodes_matches_reference_traversal(
    spark, table, tmp_path
):
    nodes = {
        node["node_id"]: node
        for node in make_random_nodes(n_trees=7, depth=14).to_pylist()
    }
    roots = [node for node in nodes.values() if node["node_depth"] == 0]
    write_feed(list(nodes.values()), "model_trees", tmp_path / "nodes.parquet")
    forest = StoredForest.load(spark, str(tmp_path))
    assert len(nodes) > 200_000
    for row in forest.with_prediction(table, "runs").toArrow().to_pylist():
        has_all_features = all(row[name] is not None for name in FEATURES)
        expected = (
            np.mean([traverse_tree(nodes, root, row) for root in roots])
            if has_all_features
            else None
        )
        assert row["runs"] == pytest.approx(expected)


def test_forest_too_large_to_broadcast_gives_same_predictions_when_sharded(
    league, table, as_if_large, monkeypatch
):
    expected_df = StoredForest.from_nodes(league["model_trees"]).with_prediction(
        table, "runs"
    )
    monkeypatch.setattr(stored_forest, "BIT_TABLE_NODES", 0)
    forest = StoredForest.from_nodes(league["model_trees"])
    assert forest.in_memory is None
    assert_same_rows(forest.with_prediction(table, "runs"), expected_df)


def test_sharded_scoring_has_constant_step_count_and_matches_in_memory_scoring(
    spark, table, as_if_large, monkeypatch
):
    def check_scoring_and_count_steps(depth):
        nodes_df = grow_forest(
            table.dropna(), ForestSettings(n_trees=12, max_depth=depth, min_leaf_rows=2)
        ).checkpoint()
        sharded_forest = StoredForest(nodes_df, in_memory=None)
        checkpoint_calls = []
        with monkeypatch.context() as patch:
            patch.setattr(
                type(nodes_df),
                "checkpoint",
                record_calls(type(nodes_df).checkpoint, checkpoint_calls),
            )
            scored_df = sharded_forest.with_prediction(table, "runs")
        expected_df = StoredForest.from_nodes(nodes_df).with_prediction(table, "runs")
        assert_same_rows(scored_df.select("*"), expected_df, tolerance=0)
        assert (
            12
            <= len(sharded_forest._cut.crown.value.nodes)
            <= max(nodes_df.count() / 10, 12)
        )
        return (
            len(checkpoint_calls),
            get_physical_plan(scored_df).count("Exchange hashpartitioning"),
            get_physical_plan(scored_df).count("CoGroups"),
        )

    monkeypatch.setattr(stored_forest, "BIT_TABLE_NODES", 0)
    monkeypatch.setattr(stored_forest, "broadcast_rows", lambda _: 10**6)
    assert (
        check_scoring_and_count_steps(depth=2)
        == check_scoring_and_count_steps(depth=30)
        == (3, 4, 1)
    )


def test_broadcast_forest_unpickles_without_quickhook_installed(league):
    broadcast_forest = StoredForest.from_nodes(league["model_trees"])._walker
    script = "import pickle, sys; sys.modules['quickhook'] = None; pickle.load(open(sys.argv[1], 'rb')).from_roots"
    subprocess.run([sys.executable, "-c", script, broadcast_forest._path], check=True)


def test_node_table_predictions_match_fitted_forest(spark, table):
    forest = Forest.fit(
        table.dropna().where("inning != 2"), ForestSettings(n_trees=4, max_depth=6)
    )
    nodes_df = forest.as_nodes(spark).checkpoint()
    assert (
        nodes_df.dtypes == list(MODEL_TREES_SCHEMA.items())
        and nodes_df.count() == forest.n_nodes
    )
    assert_same_rows(
        StoredForest.from_nodes(nodes_df).with_prediction(table, "x"),
        forest.with_prediction(table, "x"),
    )


def test_tree_stops_splitting_once_leaves_are_pure(table):
    training_df = derive(
        table.dropna(), runs_scored="3 * int(inning IN (2, 5)) + int(score_diff > 0)"
    ).where("inning < 7")
    nodes_df = grow_forest(
        training_df, ForestSettings(n_trees=3, features_per_split=14, max_depth=30)
    ).checkpoint()
    assert nodes_df.dtypes == list(MODEL_TREES_SCHEMA.items())
    node_counts = nodes_df.groupBy("node_depth", "kind", "feature").count().collect()
    assert sorted(node_counts) == [
        (0, "level", "inning", 3),
        (1, "number", "score_diff", 6),
        (2, "leaf", "", 12),
    ]
    assert (
        StoredForest.from_nodes(nodes_df)
        .with_prediction(training_df, "runs")
        .where("runs != runs_scored")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "histogram_bytes",
    [full_forest.HISTOGRAM_BYTES, 15_000],
    ids=["one crown", "in waves"],
)
def test_distributed_node_splitting_matches_task_local_training(
    spark, table, monkeypatch, histogram_bytes
):
    forest_settings = replace(FULL_DEPTH_SETTINGS, n_trees=2)
    members_calls = []
    local_nodes = grow_forest(table.dropna(), forest_settings).toArrow()
    monkeypatch.setattr(full_forest, "HISTOGRAM_BYTES", histogram_bytes)
    monkeypatch.setattr(
        full_forest, "_members", record_calls(full_forest._members, members_calls)
    )
    monkeypatch.setattr(splits, "NODES_AT_ONCE", 3)
    with settings(spark, {BLOCK_ROWS_SETTING: 300 // BLOCKS_PER_TASK}):
        distributed_nodes = grow_forest(table.dropna(), forest_settings).toArrow()
    assert (
        distributed_nodes.sort_by("node_id").to_pylist()
        == local_nodes.sort_by("node_id").to_pylist()
    )
    assert (len(members_calls) > 1) == (histogram_bytes == 15_000)
    n_leaves = local_nodes["kind"].to_pylist().count("leaf")
    assert 100 < n_leaves < 2 * table.count() / FULL_DEPTH_SETTINGS.min_leaf_rows


def test_upper_tree_levels_checkpoint_rows_once_and_shuffle_only_histograms(
    spark, table, monkeypatch
):
    checkpoint_calls = []
    histogram_calls = []
    training_df = table.dropna().repartition(2)
    monkeypatch.setattr(
        type(training_df),
        "checkpoint",
        record_calls(type(training_df).checkpoint, checkpoint_calls),
    )
    monkeypatch.setattr(
        full_forest,
        "_histograms",
        record_calls(full_forest._histograms, histogram_calls),
    )
    with settings(spark, {BLOCK_ROWS_SETTING: 1}):
        grow_forest(training_df, SMALL_FOREST_SETTINGS)
    samples_df, *level_dfs = [args[0] for args, _ in checkpoint_calls]
    assert (
        samples_df.count() == training_df.count()
        and len(level_dfs) == SMALL_FOREST_SETTINGS.max_depth + 1
    )
    for depth, (level_df, (_, histograms_df)) in enumerate(
        zip(level_dfs, histogram_calls)
    ):
        assert set(re.findall(r"Exchange \w+\((\w+)", get_physical_plan(level_df))) == {
            "family"
        }
        assert level_df.count() == histograms_df.select(
            "node_id"
        ).distinct().count() * (2 if depth else 1)
        assert histograms_df.count() <= 2 * level_df.count()


def test_out_of_bag_votes_and_errors_match_brute_force(spark, table, tmp_path):
    forest_settings = ForestSettings(n_trees=5, max_depth=4)
    error_curve = (
        train.out_of_bag_error(table, str(tmp_path), forest_settings)
        .orderBy("n_trees")
        .collect()
    )
    nodes = {
        node["node_id"]: node for node in pq.read_table(tmp_path / "runs").to_pylist()
    }
    roots = {
        node["tree_number"]: node for node in nodes.values() if node["node_depth"] == 0
    }
    rows = with_bootstrap_counts(table.dropna(), forest_settings).toArrow().to_pylist()
    labels_by_leaf = defaultdict(list)
    for row in rows:
        leaves = [
            (tree, traverse_tree(nodes, roots[tree], row)) for tree in range(1, 6)
        ]
        row["votes"] = [
            leaf for leaf, n_draws in zip(leaves, row["draws"]) if not n_draws
        ]
        for leaf, n_draws in zip(leaves, row["draws"]):
            labels_by_leaf[leaf] += [row["runs_scored"]] * n_draws
    assert [np.mean(labels) for labels in labels_by_leaf.values()] == pytest.approx(
        [value for _, value in labels_by_leaf]
    )
    expected = {tuple(row[name] for name in KEY_COLUMNS): row["votes"] for row in rows}
    sharded_votes_df = out_of_bag_votes(
        table.dropna(),
        StoredForest(spark.read.parquet(f"{tmp_path}/runs"), None),
        forest_settings,
    )
    for votes_df in (spark.read.parquet(f"{tmp_path}/out_of_bag"), sharded_votes_df):
        assert {
            row[:-1]: row.votes
            for row in votes_df.select(*KEY_COLUMNS, "votes").collect()
        } == expected
    variance = np.var([row["runs_scored"] for row in rows])
    for n_trees, actual in enumerate(error_curve, 1):
        votes = [
            (
                [value for tree, value in row["votes"] if tree <= n_trees],
                row["runs_scored"],
            )
            for row in rows
        ]
        squared_errors = [
            (np.mean(values) - label) ** 2 for values, label in votes if values
        ]
        mse = np.mean(squared_errors)
        assert actual == pytest.approx(
            (
                n_trees,
                len(rows),
                len(squared_errors),
                mse,
                variance,
                100 * mse / variance,
            )
        )


def test_out_of_bag_row_counts_match_bootstrap_expectation(league):
    error_curve = (
        queries.forest_oob_error(league.spark, league.folder)
        .toPandas()
        .sort_values("n_trees")
    )
    expected = error_curve.n_rows * (1 - (1 - 1 / np.e) ** error_curve.n_trees)
    assert (
        list(error_curve.n_trees) == list(range(1, 41))
        and error_curve.n_oob.is_monotonic_increasing
    )
    assert ((error_curve.n_oob - expected).abs() < 3 * error_curve.n_rows**0.5).all()
    assert error_curve.oob_mse.iloc[-1] < error_curve.oob_mse.iloc[0]


def test_full_forest_scores_every_candidate_without_nulls(league, league_sql):
    scored = (
        queries.full_forest_scoring(league.spark, league.folder)
        .toPandas()
        .set_index([*KEY_COLUMNS, "person_id"])
    )
    candidates = (
        league_sql.defined("candidate_features")
        .to_pandas()
        .set_index([*KEY_COLUMNS, "person_id"])
    )
    assert scored.pred_runs.isna().to_dict() == candidates.isna().any(axis=1).to_dict()
    assert (
        scored.pred_runs.dropna().between(-1, 3).all()
        and scored.n_nodes.min() > 40 * 100
    )


def test_promotes_only_improved_models_and_retains_previous_release(
    league, tmp_path, monkeypatch
):
    live_models = Models.from_feeds(league)
    models_dir = f"{tmp_path}/models"
    original_fit = train.fit_models
    always_change_model = LinearModel({"intercept": 9.0}, logistic=True)
    monkeypatch.setattr(
        train,
        "fit_models",
        lambda *args: replace(original_fit(*args), change=always_change_model),
    )
    results = promotion.promote_models(
        league, str(tmp_path), 2023, live_models, SMALL_FOREST_SETTINGS
    ).collect()
    assert [result.model_name for result in results if result.promoted] == [
        "win",
        "runs",
    ]
    for result in results:
        assert result.promoted == (result.fresh_loss < result.live_loss)
        assert result.released_loss == pytest.approx(
            min(result.fresh_loss, result.live_loss)
        )
    with pytest.raises(OSError, match="stopped"), Journal(
        league.spark, models_dir
    ).filing("release"):
        raise OSError("stopped part way")
    _, previous_release = list_releases(league.spark, models_dir)
    assert (
        Models.load(league.spark, previous_release).win.estimates
        == live_models.win.estimates
    )


def test_promotion_query_losses_match_stored_predictions(league, tmp_path, monkeypatch):
    original_fit = train.fit_models
    monkeypatch.setattr(queries, "new_folder", lambda *_: str(tmp_path))
    monkeypatch.setattr(
        train,
        "fit_models",
        lambda training_df, _: original_fit(training_df, SMALL_FOREST_SETTINGS),
    )
    results = (
        queries.model_promotion(league.spark, league.folder)
        .toPandas()
        .set_index("model_name")
    )
    for model_set in ("live", "fresh", "released"):
        scored = pd.read_parquet(tmp_path / "predictions" / f"models={model_set}")
        expected = {
            "win": -np.log(
                scored.pred_wp.where(scored.win == 1, 1 - scored.pred_wp)
            ).mean(),
            "runs": ((scored.pred_runs - scored.runs_scored) ** 2).mean() ** 0.5,
            "change": -np.log(
                scored.pred_new_pitcher.where(
                    scored.new_pitcher == 1, 1 - scored.pred_new_pitcher
                )
            ).mean(),
        }
        assert results[f"{model_set}_loss"].to_dict() == pytest.approx(
            expected
        ) and set(results.n_rows) == {len(scored)}


def test_leak_free_features_match_brute_force_over_prior_plays(sample, sample_sql):
    play_order = (
        sample_sql.defined("ordered_plays")
        .select([*KEY_COLUMNS, "play_index", "woba_value"])
        .to_pandas()
    )
    plays = (
        sample_sql.defined("training_table_build")
        .to_pandas()
        .merge(play_order)
        .sort_values("play_index")
    )
    woba_values = plays.woba_value.fillna(0).to_numpy()
    plays["avg_woba"] = [
        np.nan,
        *(woba_values[max(i - 5000, 0) : i].mean() for i in range(1, len(plays))),
    ]
    for role in ("pitcher", "batter"):
        player_woba = plays.groupby(role).woba_value.transform(
            lambda values: values.shift().rolling(100, 1).mean()
        )
        plays[f"{role}_woba"] = player_woba.where(
            plays[f"{role}_n_app"] > 15, plays.avg_woba
        )
    assert (plays.batter_n_app.iloc[5001:] <= 15).any()
    compared_columns = [*KEY_COLUMNS, "avg_woba", "pitcher_woba", "batter_woba"]
    expected = pa.Table.from_pandas(
        plays.drop(columns="woba_value").dropna()[compared_columns],
        preserve_index=False,
    )
    assert_same_rows(
        build_leakage_comparison_sets(sample)["leak_free"].select(*compared_columns),
        expected,
    )


def test_play_outcome_does_not_affect_its_own_leak_free_features(league):
    original_sets = build_leakage_comparison_sets(league)
    (play,) = (
        original_sets["leak_free"]
        .orderBy("pitcher_n_app", *KEY_COLUMNS)
        .select(*KEY_COLUMNS)
        .tail(1)
    )
    play_filter = " AND ".join(
        f"{name} = {value}" for name, value in play.asDict().items()
    )
    pitches_df = derive(
        league["pitches"], woba_value=f"IF({play_filter}, 99, woba_value)"
    )
    modified_sets = build_leakage_comparison_sets(league.using(pitches=pitches_df))
    is_unchanged = {
        name: original_sets[name].where(play_filter).first()
        == modified_sets[name].where(play_filter).first()
        for name in original_sets
    }
    assert is_unchanged == {"published": False, "leak_free": True}


def test_runs_models_have_higher_rmse_without_target_leakage(sample):
    published, leak_free = queries.leak_free_holdout(
        sample.spark, sample.folder
    ).collect()
    assert published[1:4] == pytest.approx(leak_free[1:4])
    assert published.forest_rmse < leak_free.forest_rmse < leak_free.baseline_rmse
    assert published.linear_rmse < leak_free.linear_rmse < leak_free.baseline_rmse


def test_training_serving_skew_matches_brute_force(league, league_sql):
    serving_pdf = (
        league_sql.defined("candidate_features")
        .to_pandas()
        .query("is_pitching == 1")
        .set_index(KEY_COLUMNS)
    )
    pitcher_rest_pdf = (
        DuckDbFeeds(league.folder, "game_year BETWEEN 2021 AND 2023")
        .defined("pitcher_rest")
        .to_pandas()
    )
    training_pdf = (
        league_sql.defined("serving_features")
        .to_pandas()
        .merge(pitcher_rest_pdf)
        .set_index(KEY_COLUMNS)
        .loc[serving_pdf.index]
    )
    for role in ("pitcher", "batter"):
        training_pdf[f"{role}_woba"] = training_pdf[f"{role}_woba"].where(
            training_pdf[f"{role}_n_app"] > 15, training_pdf.avg_woba
        )
    training_pdf["platoon"] = serving_pdf.stand.eq(serving_pdf.p_throws).astype(int)
    training_pdf["woba_diff"] = training_pdf.pitcher_woba - training_pdf.batter_woba
    nodes = {
        node["node_id"]: node for node in league["model_trees"].toArrow().to_pylist()
    }
    roots = [node for node in nodes.values() if node["node_depth"] == 0]

    def predict(features_pdf):
        complete_pdf = features_pdf.dropna()
        predictions = [
            np.mean([traverse_tree(nodes, root, row) for root in roots])
            for row in complete_pdf.to_dict("records")
        ]
        return pd.Series(predictions, complete_pdf.index)

    actual = {
        row.feature: row[1:]
        for row in queries.training_serving_skew(league.spark, league.folder).collect()
    }
    for name in COMPARED_FEATURES:
        training_values = training_pdf[name]
        serving_values = serving_pdf[name]
        abs_diff = (training_values - serving_values).abs().dropna()
        counts = (
            len(serving_pdf),
            (training_values.isna() != serving_values.isna()).sum(),
            (abs_diff > 1e-9).sum(),
        )
        prediction_shift = (
            (
                predict(serving_pdf.assign(**{name: training_values}))
                - predict(serving_pdf)
            )
            .abs()
            .mean()
        )
        assert actual[name] == pytest.approx(
            (
                *counts,
                training_values[abs_diff.index].mean(),
                serving_values[abs_diff.index].mean(),
                abs_diff.mean(),
                prediction_shift,
            )
        )
