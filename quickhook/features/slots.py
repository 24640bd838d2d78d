"""Slots: one row per game, team and pitching staff member, with that pitcher's features going into the game.

Each slot expands to about forty candidate rows. Computing form and rest at this grain avoids shuffling the
candidate rows by person.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quickhook.features.rest import with_carried_rest
from quickhook.functions.expressions import aggregate, derive
from quickhook.operators.carry import (
    latest_before,
    partition_min,
    fill_forward_then_backward,
    boundary_observation,
)
from quickhook.operators.lookup import Lookup
from quickhook.operators.skew import block_rows, apply_with_skew_handling, find_hot_keys
from quickhook.sources.scratch import checkpoint

CLUB_DAY = ("game_date", "pitching_team")
SIDE = ("game_pk", *CLUB_DAY, "matchup_start")

# A hot key's slots are split into ranges of this many play blocks, since there are far fewer slots than plays.
BLOCKS_PER_RANGE = 20

_SLOT_COLUMNS = (
    *SIDE,
    "person_id",
    "pos",
    "throws",
    "enters_at",
    "faced_before",
    "is_used",
    "in_several_games",
    "IF(debut <= game_date, carried.value, NULL) AS carried_woba",
    "debut",
    "debut_woba",
    "days_rest",
    "n_games_last_5",
    "n_faced",
    "pitched",
    "last_form",
)


def members(staff: DataFrame) -> DataFrame:
    """Rename the staff's club and date columns to match the plays schema, if they don't already."""
    return staff.withColumnsRenamed(
        {"team": "pitching_team", "roster_date": "game_date"}
    )


@dataclass(frozen=True)
class Staffs:
    """Materialized pitching staffs and their hot keys: person IDs with too many rows for a single task."""

    members: Lookup
    hot: Lookup | None

    @classmethod
    def of(cls, staff: DataFrame) -> Staffs:
        """Materialize the result of `pitching_staff` and detect hot keys."""
        lookup = Lookup.of(members(staff))
        may_be_skewed = lookup.n_rows > block_rows(staff.sparkSession)
        return cls(
            lookup,
            (
                find_hot_keys(lookup.rows, ["person_id"])["person_id"]
                if may_be_skewed
                else None
            ),
        )


def slots(
    plays: DataFrame, staffs: Staffs, prior_slots: DataFrame | None = None
) -> DataFrame:
    """Build the slots for all games in `plays`, continuing from optional `prior_slots` that summarize earlier games.

    - `is_used`: whether the pitcher has entered any of the matchup's games by the end of the matchup.
    - `in_several_games`: whether they have slots in more than one of those games.
    - `enters_at`: the `play_index` of their first play in this game.
    - `faced_before`: batters faced in this game during earlier matchups, if the game was resumed on another date.
    - `debut`, `debut_woba`: the date and value of their first form observation.
    - `carried_woba`: their latest form before the matchup, falling back to their first form on their debut date.
    - `days_rest`, `n_games_last_5`: the rest features of their latest outing among `in_season` plays.
    - `n_faced`, `pitched`, `last_form`: statistics for their appearance in this slot, if any.
    """
    listings = (
        plays.selectExpr(*SIDE).distinct().join(staffs.members.sized(), list(CLUB_DAY))
    )
    appearances = aggregate(
        plays.withColumnRenamed("pitcher", "person_id"),
        [*SIDE, "person_id"],
        n_faced="count(*)",
        first_play="min(play_index)",
        pitched="bool_or(in_season)",
        first_form=boundary_observation("min", "pitcher_woba", "play_index"),
        last_form=boundary_observation("max", "pitcher_woba", "play_index"),
    )
    # Appearances without a staff listing don't count. Dropping them keeps rows per person within the staff estimate.
    listed_appearances = appearances.join(
        staffs.members.sized(), [*CLUB_DAY, "person_id"], "left_semi"
    )
    records = listings.unionByName(listed_appearances, allowMissingColumns=True)
    if prior_slots is not None:
        records = records.unionByName(prior_slots, allowMissingColumns=True)
    return apply_with_skew_handling(
        records, "person_id", staffs.hot, _build_unsalted_slots, _split
    )


def _build_unsalted_slots(records: DataFrame) -> DataFrame:
    """Build slots with a single shuffle on `person_id` that every step reuses."""
    slots_df = derive(
        _merge_game_appearances(records.repartition("person_id")),
        **_matchup_usage_exprs("person_id"),
    )
    return _with_history(slots_df).selectExpr(*_SLOT_COLUMNS)


def _split(records: DataFrame) -> DataFrame:
    """Build slots for hot keys: compute history over one summary per day and range, then forward-fill within each."""
    range_size = BLOCKS_PER_RANGE * block_rows(records.sparkSession)
    slots_df = checkpoint(
        derive(
            _merge_game_appearances(records), stretch=f"matchup_start DIV {range_size}"
        )
    )
    keys = ["person_id", "game_date", "stretch"]
    summaries = aggregate(
        slots_df,
        keys,
        matchup_start="min(matchup_start)",
        pitched="bool_or(pitched)",
        first_form="min(first_form)",
        last_form="max(last_form)",
    )
    history = _with_history(summaries).select(
        *keys, "carried", "debut", "debut_woba", "days_rest", "n_games_last_5"
    )
    partition_by = ", ".join(keys)
    carried_expr = f"coalesce({latest_before('last_form', partition_by, 'matchup_start')}, carried)"
    enriched = derive(
        slots_df.join(history, keys),
        carried=carried_expr,
        **_matchup_usage_exprs(partition_by),
    )
    return enriched.selectExpr(*_SLOT_COLUMNS)


def _merge_game_appearances(records: DataFrame) -> DataFrame:
    """Merge each staff listing with the pitcher's appearance for the same game and team."""
    keys = [*SIDE, "person_id"]
    merged = aggregate(
        records,
        keys,
        **{name: f"max({name})" for name in records.columns if name not in keys},
    )
    game_window = "PARTITION BY game_pk, person_id ORDER BY matchup_start RANGE BETWEEN UNBOUNDED PRECEDING AND"
    return derive(
        merged,
        enters_at=f"min(first_play) OVER ({game_window} CURRENT ROW)",
        faced_before=f"coalesce(sum(n_faced) OVER ({game_window} 1 PRECEDING), 0)",
    )


def _matchup_usage_exprs(partition_by: str) -> dict[str, str]:
    matchup_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY matchup_start RANGE CURRENT ROW)"
    )
    return {
        "is_used": f"count(enters_at) {matchup_window} > 0",
        "in_several_games": f"min(game_pk) {matchup_window} < max(game_pk) {matchup_window}",
    }


def _with_history(df: DataFrame) -> DataFrame:
    window_cols = ("person_id", "matchup_start")
    history = derive(
        df,
        carried=fill_forward_then_backward("first_form", "last_form", *window_cols),
        debut=partition_min("IF(first_form IS NULL, NULL, game_date)", *window_cols),
        debut_woba=f"({partition_min('first_form', *window_cols)}).value",
    )
    return with_carried_rest(history)
