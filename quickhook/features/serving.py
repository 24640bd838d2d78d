"""Build the scoring features from the source feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.features import clubs
from quickhook.features.candidates import candidate_features
from quickhook.features.form import FORM_INPUTS, with_form
from quickhook.features.plays import plays_with_duplicates, with_clean_clubs
from quickhook.features.slots import Staffs
from quickhook.functions.expressions import derive
from quickhook.operators.lookup import Lookup
from quickhook.seasons import form_seasons_filter
from quickhook.session import run_concurrently
from quickhook.sources.feeds import Feeds
from quickhook.sources.scratch import checkpoint

# Play columns required for scoring, in addition to the form features.
SITUATION_COLUMNS = (
    "game_id",
    "stand",
    "p_throws",
    "inning",
    "inning_topbot",
    "state",
    "bat_score",
    "fld_score",
    "score_diff",
    "runs_scored",
)


def clean_pitches(feeds: Feeds) -> DataFrame:
    """Return the pitch feed with normalized club codes."""
    return with_clean_clubs(feeds["pitches"], feeds["team_aliases"])


def load_major_league_clubs(feeds: Feeds) -> DataFrame:
    """Load the major league clubs."""
    return clubs.major_league_clubs(feeds["teams"], feeds["team_aliases"])


def load_roster_entries(feeds: Feeds) -> DataFrame:
    """Load the cleaned active rosters of the major league clubs."""
    return clubs.roster_entries(
        feeds["active_rosters"], Lookup.of(load_major_league_clubs(feeds)).sized()
    )


def load_pitcher_listings(feeds: Feeds) -> DataFrame:
    """Load the cleaned starter and reliever listings."""
    return clubs.pitcher_listings(feeds["roster_positions"], feeds["team_aliases"])


def load_pitching_staff(
    feeds: Feeds, roster_history: DataFrame | None = None
) -> DataFrame:
    """Load each club's pitchers per day, joined to `roster_history` if given, otherwise to `load_roster_entries`."""
    return clubs.pitching_staff(
        load_pitcher_listings(feeds),
        load_roster_entries(feeds) if roster_history is None else roster_history,
    )


def load_schedule(feeds: Feeds) -> DataFrame:
    """Load the scheduled games with club codes and final scores."""
    return clubs.schedule_scores(feeds["game_schedule"], load_major_league_clubs(feeds))


def serving_features(feeds: Feeds, season: int) -> DataFrame:
    """Return the plays of `season` and its warm-up seasons with all rolling and cumulative features."""
    feeds = feeds.with_pitches(form_seasons_filter(season))
    return with_form(
        plays_with_duplicates(clean_pitches(feeds), [*FORM_INPUTS, "game_id"]),
        feeds["pitches"],
    )


def scoring_plays(feeds: Feeds, season: int, days: str = "true") -> DataFrame:
    """Checkpoint the plays of `season` and its warm-up seasons in the input schema for candidate expansion."""
    return checkpoint(
        select_expansion_inputs(with_form(*form_inputs(feeds, season, days)), season)
    )


def form_inputs(feeds: Feeds, season: int, days: str) -> tuple[DataFrame, DataFrame]:
    """Return the plays and pitches to pass to `with_form` for scoring.

    The `situation` struct is populated only for the plays to be scored: those in `season` that match the SQL
    predicate `days`. It is null for all other plays to reduce shuffle size.
    """
    feeds = feeds.with_pitches(form_seasons_filter(season))
    struct_cols = ", ".join(SITUATION_COLUMNS)
    plays = plays_with_duplicates(
        clean_pitches(feeds), [*FORM_INPUTS, *SITUATION_COLUMNS]
    ).selectExpr(
        f"* EXCEPT ({struct_cols})",
        f"IF(game_year = {season} AND ({days}), struct({struct_cols}), NULL) AS situation",
    )
    return plays, feeds["pitches"]


def select_expansion_inputs(plays_with_form: DataFrame, season: int) -> DataFrame:
    """Select the candidate expansion inputs. `matchup_start` identifies a matchup by the number of preceding plays."""
    enriched = derive(
        plays_with_form,
        matchup_start="play_index - place_in_matchup",
        in_season=f"game_year = {season}",
        matchup_in_season=f"matchup_season = {season}",
    )
    unused_cols = (
        "game_year",
        "batter",
        "previous_pitcher",
        "pitcher_game_woba",
        "place_in_matchup",
        "matchup_season",
    )
    return enriched.drop(*unused_cols)


def plays_and_staffs(
    feeds: Feeds, season: int, days: str = "true"
) -> tuple[DataFrame, Staffs]:
    """Compute the two inputs to candidate expansion concurrently."""
    plays, staffs = run_concurrently(
        feeds.spark,
        lambda: scoring_plays(feeds, season, days),
        lambda: Staffs.of(load_pitching_staff(feeds)),
    )
    return plays, staffs


def season_candidates(feeds: Feeds, season: int, days: str = "true") -> DataFrame:
    """Build model inputs for every available candidate at each play in `season` matching the date predicate `days`."""
    return candidate_features(*plays_and_staffs(feeds, season, days)).filter(days)
