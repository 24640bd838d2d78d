"""Tests comparing per-tree votes on a pitching change with hand-computed values and reference SQL."""

import pytest

from quickhook.models import stored_forest
from quickhook.models.inputs import FEATURES
from quickhook.models.stored_forest import StoredForest
from quickhook.scoring.confidence import count_tree_votes
from quickhook.sources.schemas import MODEL_TREES_SCHEMA, PITCH_KEY
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    create_dataframe,
    get_physical_plan,
    settings,
)


def make_stump_forest(spark, *leaf_pairs):
    """Build a forest with one stump per (left, right) pair of predictions, splitting on `pitcher_woba` <= 0.3."""

    def make_node(tree_number, node_index, kind="leaf", prediction=0.0):
        node_id = 10 * tree_number + node_index
        is_root = node_index == 0
        id_fields = {
            "node_id": node_id,
            "left_id": node_id + is_root,
            "right_id": node_id + 2 * is_root,
        }
        split_fields = {
            "kind": kind,
            "feature": "pitcher_woba" * is_root,
            "threshold": 0.3,
            "left_levels": ["unused"],
        }
        fields = {
            **id_fields,
            **split_fields,
            "tree_number": tree_number,
            "node_depth": 1 - is_root,
            "prediction": prediction,
        }
        return [fields[name] for name in MODEL_TREES_SCHEMA]

    nodes = []
    for tree_number, (left, right) in enumerate(leaf_pairs, 1):
        nodes += [
            make_node(tree_number, 0, "number"),
            make_node(tree_number, 1, prediction=left),
            make_node(tree_number, 2, prediction=right),
        ]
    return StoredForest.from_nodes(create_dataframe(spark, nodes, **MODEL_TREES_SCHEMA))


@pytest.fixture
def candidates(spark):
    """Synthetic plays: one with a better and a worse reliever, one with no reliever, one with a null pitcher wOBA."""
    rows = [
        (1, 5, 1, 0.4),
        (1, 6, 0, 0.2),
        (1, 7, 0, 0.5),
        (2, 5, 1, 0.4),
        (3, 5, 1, None),
        (3, 6, 0, 0.2),
    ]
    df = create_dataframe(
        spark,
        rows,
        game_pk="bigint",
        person_id="bigint",
        is_pitching="int",
        pitcher_woba="double",
    )
    return df.selectExpr(
        "*",
        *[f"1 AS {name}" for name in (*PITCH_KEY, *FEATURES) if name not in df.columns],
    )


def test_votes_are_paired_per_tree_without_extra_shuffle(spark, candidates):
    votes_df = count_tree_votes(
        candidates,
        make_stump_forest(spark, (0.0, 4.0), (9.0, 10.0), (5.0, 5.0), (2.0, 1.0)),
    )
    assert get_physical_plan(votes_df).count("Exchange") == 1
    (play,) = votes_df.collect()
    assert tuple(play) == pytest.approx(
        (1, 1, 1, 5, 6, 1.0, 4, 2, 1, (14 / 3 / 4) ** 0.5)
    )


def test_standard_error_is_null_for_single_tree(spark, candidates):
    (play,) = count_tree_votes(
        candidates, make_stump_forest(spark, (0.0, 4.0))
    ).collect()
    assert (play.n_for_switch, play.standard_error) == (1, None)


def test_distributed_forest_votes_match_sql(league, league_sql, monkeypatch):
    monkeypatch.setattr(stored_forest, "BIT_TABLE_NODES", 0)
    candidates = league.spark.createDataFrame(league_sql.defined("candidate_features"))
    with settings(league.spark, LARGE_DATA_SETTINGS):
        forest = StoredForest.from_nodes(league["model_trees"])
        assert forest.in_memory is None
        assert_same_rows(
            count_tree_votes(candidates, forest),
            league_sql.defined("switch_confidence"),
        )
