"""Build the model training data from the source feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quickhook.features.form import (
    FORM_INPUTS,
    PRIOR_FORM,
    ROLES,
    form_with_league_fallback,
    with_form,
)
from quickhook.features.labels import game_winners, with_win_label
from quickhook.features.plays import (
    PLAY_COLUMNS,
    plays_with_duplicates,
    with_clean_clubs,
)
from quickhook.features.rest import REST_FEATURES, rest_frames
from quickhook.functions.expressions import is_in, project
from quickhook.functions.scalars import difference_with_tolerance
from quickhook.seasons import TRAINING_SEASONS
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import PITCH_KEY
from quickhook.sources.scratch import checkpoint

TRAINING_COLUMNS = (
    *PITCH_KEY,
    "game_date",
    "game_year",
    "game_id",
    "pitching_team",
    "pitcher",
    "batter",
    "stand",
    "p_throws",
    "inning",
    "inning_topbot",
    "state",
    "score_diff",
    "platoon",
    "pitcher_n_app",
    "batter_n_app",
    "n_batters",
    "pitcher_game_woba",
    "avg_woba",
    "pitcher_woba",
    "batter_woba",
    "woba_diff",
    "days_rest",
    "n_games_last_5",
    "new_pitcher",
    "runs_scored",
    "win",
)


def training_rows(
    feeds: Feeds, seasons: Sequence[int] | None = TRAINING_SEASONS
) -> DataFrame:
    """Return the plays in `seasons` (None for all) that have a known winner, with all features and the three labels.

    Features are computed over these plays only: other seasons and games without a winner contribute no history.
    """
    feeds = (
        feeds if seasons is None else feeds.with_pitches(is_in("game_year", seasons))
    )
    return with_training_features(
        labelled_plays(feeds, with_repeats=True), feeds["pitches"]
    )


def unlabelled_plays(feeds: Feeds, with_repeats: bool = False) -> DataFrame:
    """Return all plays with the columns needed to compute the training features.

    Set `with_repeats` to keep duplicates. This saves a shuffle before `with_training_features`, which deduplicates.
    """
    columns = [
        *FORM_INPUTS,
        *(name for name in TRAINING_COLUMNS if name in PLAY_COLUMNS),
    ]
    plays = plays_with_duplicates(
        with_clean_clubs(feeds["pitches"], feeds["team_aliases"]), columns
    )
    return plays if with_repeats else plays.distinct()


def labelled_plays(feeds: Feeds, with_repeats: bool = False) -> DataFrame:
    """Return the rows of `unlabelled_plays` that have a known winner, with the `win` label added."""
    winners = game_winners(feeds["game_log"], feeds["team_aliases"])
    return with_win_label(unlabelled_plays(feeds, with_repeats), winners).drop("winner")


def with_training_features(
    plays: DataFrame, pitches: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate `plays`, which must have a `win` column, and compute `TRAINING_COLUMNS` over these plays only.

    Any `extra_cols` from `with_form` are appended to the output.
    """
    form = {
        f"{role}_woba": form_with_league_fallback(role, f"{role}_woba")
        for role in ROLES
    }
    plays_with_form = with_form(plays, pitches, extra_cols, **rest_frames())
    columns = [*TRAINING_COLUMNS, *extra_cols]
    return project(
        plays_with_form,
        columns,
        **form,
        woba_diff=difference_with_tolerance(*form.values()),
        **REST_FEATURES,
    )


def build_leakage_comparison_sets(
    feeds: Feeds, seasons: Sequence[int] = TRAINING_SEASONS
) -> dict[str, DataFrame]:
    """Build the `published` training set and a `leak_free` version that uses only form known before each play.

    Both read from one checkpoint and contain the same plays: those with no nulls in either version.
    """
    feeds = feeds.with_pitches(is_in("game_year", seasons))
    form = {
        f"{role}_woba": form_with_league_fallback(
            role, f"prior_{role}_woba", "prior_avg"
        )
        for role in ROLES
    }
    woba_diff = difference_with_tolerance(*form.values())
    overrides = {
        **form,
        "pitcher_game_woba": "prior_game_woba",
        "avg_woba": "prior_avg",
        "woba_diff": woba_diff,
    }
    features = with_training_features(
        labelled_plays(feeds, with_repeats=True), feeds["pitches"], PRIOR_FORM
    )
    valid = checkpoint(
        features.dropna(subset=list(TRAINING_COLUMNS)).filter(
            f"{woba_diff} IS NOT NULL"
        )
    )
    return {
        "published": valid.select(*TRAINING_COLUMNS),
        "leak_free": project(valid, TRAINING_COLUMNS, **overrides),
    }
