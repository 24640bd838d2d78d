"""Build win labels by joining plays to the game log on date and clubs, since the log has no game key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.features.plays import MATCHUP
from quickhook.functions.expressions import aggregate, derive
from quickhook.functions.scalars import flag
from quickhook.operators.lookup import Lookup, replace_codes


def logged_games(game_log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map the game log's club codes to the feed's, and add `winner` and `is_doubleheader`.

    A doubleheader is exactly two games with the same date and raw club codes. A tie counts as an away win.
    """
    games = derive(
        game_log,
        home_team="hm_tm",
        away_team="vis_tm",
        is_doubleheader="count(*) OVER (PARTITION BY game_date, hm_tm, vis_tm) = 2",
    )
    games = replace_codes(games, aliases, "home_team", "away_team")
    return derive(games, winner="IF(hm_runs > vis_runs, home_team, away_team)")


def game_winners(game_log: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the winner of each logged game, excluding doubleheaders because both games share the same join key."""
    games = logged_games(game_log, aliases).filter("NOT is_doubleheader")
    return games.select(
        "game_date", "game_number", "hm_tm", "home_team", "away_team", "winner"
    )


def with_win_label(plays: DataFrame, winners: DataFrame) -> DataFrame:
    """Keep plays that match exactly one game in `winners`, and add `winner` and `win` (1 if the pitching club won)."""
    matchups = aggregate(winners, MATCHUP, winner="min(winner)", n_games="count(*)")
    labelled = plays.join(
        Lookup.of(matchups.filter("n_games = 1").drop("n_games")).sized(), list(MATCHUP)
    )
    return derive(labelled, win=flag("winner = pitching_team"))
