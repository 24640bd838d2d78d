"""Bullpen usage reports by team."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.features.plays import PLAY_ORDER
from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.functions.scalars import flag
from quickhook.scoring.figures import filter_discretionary_decisions
from quickhook.scoring.regret import find_best_alternatives
from quickhook.sources.schemas import PITCH_KEY
from quickhook.sources.scratch import checkpoint_with_metrics


def hook_tendencies(scored_candidates: DataFrame, plays: DataFrame) -> DataFrame:
    """Compare each team's pitching changes on the scored plays with the number predicted by the change model.

    `z_score` is the difference in standard deviations: high for a team that changes pitchers more often than expected,
    low for one that leaves them in. Changes are detected per game across all `plays`. The `new_pitcher` feature can't
    be reused because it compares the interleaved plays of a doubleheader's two games.
    """
    team_game_window = (
        f"OVER (PARTITION BY game_pk, pitching_team ORDER BY {', '.join(PLAY_ORDER)})"
    )
    changes = plays.selectExpr(
        *PITCH_KEY,
        f"coalesce({flag(f'pitcher <> lag(pitcher) {team_game_window}')}, 0) AS changed",
    )
    actual_pitchers = scored_candidates.filter(
        "is_pitching = 1 AND pred_new_pitcher IS NOT NULL"
    )
    prob_column = "pred_new_pitcher"
    return aggregate(
        actual_pitchers.join(changes, list(PITCH_KEY)),
        ["pitching_team"],
        n_decisions="count(*)",
        n_changes="sum(changed)",
        expected_changes=f"sum({prob_column})",
        z_score=f"try_divide(sum(changed - {prob_column}), sqrt(sum({prob_column} * (1 - {prob_column}))))",
    )


def overlooked_relievers(scored_candidates: DataFrame) -> DataFrame:
    """Aggregate, per team and reliever, the discretionary decisions where they were the best option but went unused."""
    missed_changes = find_best_alternatives(
        filter_discretionary_decisions(scored_candidates), ["pitching_team"]
    ).filter("runs_saved > 0")
    return aggregate(
        missed_changes.withColumnRenamed("best_person_id", "person_id"),
        ["pitching_team", "person_id"],
        n_games="count(DISTINCT game_pk)",
        n_plays="count(*)",
        runs_saved="sum(runs_saved)",
    )


def runs_lost_significance(game_metrics: DataFrame) -> DataFrame:
    """Return each team's mean runs lost per game and `z_score`, its distance from the league mean in standard errors.

    Between about -2 and 2, a team's rank may be due to chance. `z_score` is null with fewer than two distinct values.
    """
    team_stats = aggregate(
        derive(game_metrics, runs_lost="double(runs_lost)"),
        ["pitching_team"],
        n_games="count(*)",
        mean_runs_lost="avg(runs_lost)",
        standard_error="stddev(runs_lost) / sqrt(count(*))",
    )
    team_stats, league_stats = checkpoint_with_metrics(
        team_stats, mean="coalesce(sum(n_games * mean_runs_lost) / sum(n_games), 0D)"
    )
    return derive(
        team_stats,
        z_score=f"try_divide(mean_runs_lost - ({literal(league_stats.mean)}), standard_error)",
    )
