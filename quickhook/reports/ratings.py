"""Opponent-adjusted season ratings for pitchers and batters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.features.form import ROLES, SMALL_SAMPLE_THRESHOLD
from quickhook.features.plays import plate_appearances
from quickhook.operators.effects import fit_crossed_effects


def opponent_adjusted(
    pitches: DataFrame, shrinkage: float = SMALL_SAMPLE_THRESHOLD
) -> DataFrame:
    """Compute each player's raw and opponent-adjusted wOBA per season and role.

    `shrinkage` is a pseudo-count of plays at the league mean, which shrinks small samples towards that mean.
    """
    plays = plate_appearances(
        pitches.filter("woba_value IS NOT NULL"), ["game_year", *ROLES, "woba_value"]
    )
    return fit_crossed_effects(
        plays, "game_year", ROLES, "woba_value", shrinkage
    ).selectExpr(
        "game_year",
        "factor AS player_role",
        "level AS person_id",
        "n_rows",
        "level_mean AS raw_woba",
        "group_mean + effect AS adjusted_woba",
    )
