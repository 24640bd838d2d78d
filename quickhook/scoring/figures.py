"""Aggregate decisions into per-game and per-season metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.functions.aggregates import rounded_sum, null_propagating_agg
from quickhook.functions.expressions import aggregate
from quickhook.scoring.regret import TIE_DECIMALS
from quickhook.sources.schemas import PITCH_KEY

# A pitcher must face this many batters, so keeping them in until then is not a discretionary decision.
MANDATORY_BATTERS = 3


def filter_discretionary_decisions(decisions: DataFrame) -> DataFrame:
    """Return the decisions where the pitcher could have been replaced."""
    return decisions.filter(f"n_batters > {MANDATORY_BATTERS}")


def game_totals(decisions: DataFrame) -> DataFrame:
    """Return the percentile baseline: each team's unrounded `total` per matchup, null if any input value is null."""
    return aggregate(
        decisions,
        ["game_id", "pitching_team", "game_date"],
        n_decisions="count(*)",
        n_null="count_if(runs_diff_adj IS NULL)",
        total=null_propagating_agg("sum", "runs_diff_adj"),
    )


def aggregate_game_metrics(decisions: DataFrame, /, **extra_aggs: str) -> DataFrame:
    """Compute the published `runs_lost` per team and game, plus any `extra_aggs` over the same decisions."""
    return aggregate(
        filter_discretionary_decisions(decisions),
        ["game_id", "game_pk", "pitching_team", "game_date"],
        n_decisions="count(*)",
        runs_lost=rounded_sum("runs_diff_adj", 2),
        **extra_aggs,
    )


def aggregate_season_totals(decisions: DataFrame) -> DataFrame:
    """Sum the win probability and expected runs that each team lost on discretionary decisions."""
    return aggregate(
        filter_discretionary_decisions(decisions),
        ["pitching_team"],
        n_games="count(DISTINCT game_pk)",
        n_decisions="count(*)",
        wp_diff_total=rounded_sum("wp_diff", 3),
        runs_lost_total=rounded_sum("runs_diff_adj", 3),
    )


def get_costliest_plays(decisions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each team's `top_n` plays where leaving the pitcher in cost most. Tasks apply the limit pre-shuffle."""
    order_by = f"round(runs_diff_adj, {TIE_DECIMALS}) DESC, {', '.join(PITCH_KEY)}"
    costly_plays = filter_discretionary_decisions(decisions).filter("runs_diff_adj > 0")
    ranked = costly_plays.selectExpr(
        "pitching_team",
        f"row_number() OVER (PARTITION BY pitching_team ORDER BY {order_by}) AS place",
        *PITCH_KEY,
        "person_id",
        "game_date",
        "situation_id",
        "runs_diff",
        "runs_diff_adj",
    )
    return ranked.filter(f"place <= {top_n}")
