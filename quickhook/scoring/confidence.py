"""Estimate the forest's confidence that the best reliever would have outperformed the actual pitcher."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.functions.expressions import derive
from quickhook.models.inputs import FEATURES
from quickhook.models.stored_forest import StoredForest
from quickhook.scoring.regret import find_best_alternatives
from quickhook.sources.schemas import PITCH_KEY

_SWITCH_COLUMNS = (*PITCH_KEY, "pitcher", "best_person_id", "runs_saved")


def count_tree_votes(candidates: DataFrame, forest: StoredForest) -> DataFrame:
    """Count the trees voting for and against a pitching change, for each play that has a best alternative.

    `runs_saved` is a mean over the trees. Its `standard_error` estimates the variation from retraining with another
    seed, and is null for a single tree. Each tree scores both pitchers, so shared situation effects cancel out.
    Per-tree votes are computed only for these two candidates, regardless of forest size.
    """
    pairs = find_best_alternatives(
        forest.with_prediction(candidates, "pred_runs"), details=FEATURES
    )
    votes = pairs.filter("runs_saved IS NOT NULL").select(
        *_SWITCH_COLUMNS, "actual", "alternative"
    )
    for side in ("actual", "alternative"):
        with_features = votes.select("*", f"{side}.*").drop(side)
        votes = forest.with_votes(
            with_features, forest.all_trees, f"{side}_votes"
        ).drop(*FEATURES)
    savings_expr = "zip_with(actual_votes, alternative_votes, (stays, enters) -> stays.prediction - enters.prediction)"
    sum_squares_expr = (
        "aggregate(savings, 0D, (total, saved) -> total + pow(saved - runs_saved, 2))"
    )
    return derive(votes, savings=savings_expr, n_trees="size(actual_votes)").selectExpr(
        *_SWITCH_COLUMNS,
        "n_trees",
        "size(filter(savings, saved -> saved > 0)) AS n_for_switch",
        "size(filter(savings, saved -> saved < 0)) AS n_against_switch",
        f"sqrt(try_divide({sum_squares_expr} / n_trees, n_trees - 1)) AS standard_error",
    )
