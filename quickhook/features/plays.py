"""Plate appearances ("plays"): the final pitch to each batter, along with the game situation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from quickhook.functions.expressions import project
from quickhook.functions.scalars import flag, game_id
from quickhook.operators.lookup import replace_codes
from quickhook.sources.schemas import PITCH_KEY

# Evaluates to null when `events` is null, so filtering on it drops those rows too.
IS_PLAY_END = "events <> ''"

# Extra innings are rare, so the inning number is capped at this value.
LAST_INNING = 10

# A matchup is all games between the same two clubs on one date. They share a `game_id`, and their plays interleave.
MATCHUP = ("game_date", "home_team", "away_team")
WITHIN_MATCHUP = ("at_bat_number", "game_pk", "pitch_number")

# Sort key that defines a total ordering of plays.
PLAY_ORDER = (*MATCHUP, *WITHIN_MATCHUP)

PLAY_COLUMNS = (
    *PITCH_KEY,
    "game_date",
    "game_year",
    "game_month",
    "game_id",
    "home_team",
    "away_team",
    "pitching_team",
    "pitcher",
    "batter",
    "stand",
    "p_throws",
    "inning",
    "inning_topbot",
    "state",
    "bat_score",
    "fld_score",
    "score_diff",
    "platoon",
    "runs_scored",
    "woba_value",
)

# Source columns needed to derive plays, in addition to the key and the date.
PLAY_INPUTS = (
    "game_year",
    "home_team",
    "away_team",
    "pitcher",
    "batter",
    "events",
    "stand",
    "p_throws",
    "inning",
    "inning_topbot",
    "outs_when_up",
    "on_1b",
    "on_2b",
    "on_3b",
    "bat_score",
    "fld_score",
    "post_bat_score",
    "woba_value",
)

_BASES = ", ".join(
    f"IF({base} IS NULL, '0', '1')" for base in ("on_1b", "on_2b", "on_3b")
)

_DERIVED = {
    "game_month": "month(game_date)",
    "game_id": game_id("game_date", "home_team", "away_team"),
    "pitching_team": "IF(inning_topbot = 'Top', home_team, away_team)",
    "inning": f"least(inning, {LAST_INNING})",
    "uncapped_inning": "inning",
    "state": f"concat(CAST(outs_when_up AS STRING), {_BASES})",
    "score_diff": "fld_score - bat_score",
    "platoon": flag("stand = p_throws"),
    "runs_scored": "post_bat_score - bat_score",
}


def with_clean_clubs(pitches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Normalize the home and away club codes using the alias table."""
    return replace_codes(pitches, aliases, "home_team", "away_team")


def plate_appearances(
    pitches: DataFrame, columns: Iterable[str] = PLAY_COLUMNS
) -> DataFrame:
    """Return deduplicated play-ending pitches with their key and the requested source or derived `columns`.

    `state` is the number of outs followed by a 0 or 1 for each base. Requesting fewer columns shrinks both the scan
    and the deduplication shuffle. Apply `with_clean_clubs` first if normalized club codes are needed.
    """
    return plays_with_duplicates(pitches, columns).distinct()


def plays_with_duplicates(pitches: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the same rows as `plate_appearances`, without deduplication."""
    return project(
        pitches.filter(IS_PLAY_END), dict.fromkeys([*PITCH_KEY, *columns]), **_DERIVED
    )
