"""Rolling and cumulative play features: pitcher, batter and league form, and in-game state.

Form is the mean `woba_value`, the value of an outcome to the batter. Per-game windows are bounded by the game's
length. Per-player and league-wide windows are unbounded, so they use operators that split them across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from quickhook.features.plays import IS_PLAY_END, MATCHUP, PLAY_ORDER, WITHIN_MATCHUP
from quickhook.functions.expressions import derive
from quickhook.functions.scalars import flag
from quickhook.operators.sequence import RowNumbering, number_rows
from quickhook.operators.skew import Transform, block_rows, find_hot_keys, task_rows
from quickhook.operators.trailing import Frame, LastDays, LastRows, LaterRow, Series
from quickhook.session import run_concurrently
from quickhook.sources.scratch import checkpoint

ROLES = ("pitcher", "batter")

# Window sizes: preceding plays for player and league form, and days for a player's sample size.
PLAYER_FORM_PLAYS = 100
LEAGUE_FORM_PLAYS = 5000
SAMPLE_DAYS = 100

# Players with at most this many plays in the sample fall back to league form.
SMALL_SAMPLE_THRESHOLD = 15

PLAYER_FORM = LastRows("avg(woba_value)", PLAYER_FORM_PLAYS)
PRIOR_PLAYER_FORM = LastRows(
    "avg(woba_value)", PLAYER_FORM_PLAYS, include_current=False
)
FORM_VALUE_COUNT = LastRows("count(woba_value)", PLAYER_FORM_PLAYS)
SAMPLE_SIZE = LastDays("count(*)", SAMPLE_DAYS, combine="sum")

# Input columns required by `with_form`.
FORM_INPUTS = (*PLAY_ORDER, "game_year", "pitching_team", *ROLES, "woba_value")

# Optional `with_form` columns: the `play_index` at which a play leaves each player's rolling window, and its clubs.
FRAME_EXITS = (*(f"{role}_exit" for role in ROLES), *MATCHUP[1:])

# Optional `with_form` columns for form just before a play: each player's, the pitcher's in the game, and the league's.
PRIOR_FORM = (*(f"prior_{name}_woba" for name in (*ROLES, "game")), "prior_avg")

# Sort order for plays once `play_index` is assigned.
_INDEX_ORDER = ("game_date", "play_index")

# League form treats nulls as 0, whereas player form ignores them.
_WOBA_OR_ZERO = "coalesce(woba_value, 0)"

_LEAGUE_MEANS = ("avg_woba", "prior_avg")

_MATCHUP_WINDOW = (
    f"PARTITION BY {', '.join(MATCHUP)} ORDER BY {', '.join(WITHIN_MATCHUP)}"
)


def player_series(
    pitches: DataFrame, roles: Sequence[str] = ROLES, order: Sequence[str] = PLAY_ORDER
) -> Mapping[str, Series]:
    """Build a `Series` per role that orders each player's plays. Scans the id columns of `pitches` for hot keys."""
    hot_keys = find_hot_keys(pitches.filter(IS_PLAY_END), roles)
    return {role: Series(role, order[0], order[1:], hot_keys[role]) for role in roles}


def with_form(
    plays: DataFrame,
    pitches: DataFrame,
    extra_cols: Sequence[str] = (),
    /,
    **extra_pitcher_frames: Frame,
) -> DataFrame:
    """Add `play_index`, all rolling and cumulative features that the models use, and any `extra_cols`.

    `pitches`, the raw source of `plays`, is scanned only for its row count and hot keys. Plays are deduplicated.
    They are shuffled by matchup and then by league block. In between, small inputs are also shuffled by pitcher and
    batter; large inputs shuffle only the columns the player windows need, and the results are rejoined in each block.
    """
    (plays, numbering), series = run_concurrently(
        plays.sparkSession,
        partial(_index_plays, plays, pitches),
        lambda: player_series(pitches, order=_INDEX_ORDER),
    )
    frames = {role: _get_role_frames(role, extra_cols) for role in ROLES}
    frames["pitcher"] |= extra_pitcher_frames
    league_means = {
        name: numbering.trailing_mean(
            _WOBA_OR_ZERO, LEAGUE_FORM_PLAYS, name == "avg_woba"
        )
        for name in _LEAGUE_MEANS
    }

    def with_pitcher_workload(df: DataFrame) -> DataFrame:
        return _with_prior_game_load(with_game_load(df, _INDEX_ORDER), _INDEX_ORDER)

    if numbering.n_rows <= block_rows(plays.sparkSession):
        plays, feature_dfs = (
            _with_player_frames(plays, series, frames, with_pitcher_workload),
            [],
        )
    else:
        pitcher_features = series["pitcher"].with_trailing(
            plays, with_pitcher_workload, **frames["pitcher"]
        )
        batter_features = series["batter"].with_trailing(plays, **frames["batter"])
        feature_dfs = [
            df.drop(*set(plays.columns) - {"play_index"})
            for df in (pitcher_features, batter_features)
        ]
    enriched_plays = numbering.in_blocks(
        plays, LEAGUE_FORM_PLAYS, partial(derive, **league_means), beside=feature_dfs
    )
    ordered_cols = dict.fromkeys(
        name for df in (plays, *feature_dfs, enriched_plays) for name in df.columns
    )
    excluded_cols = {*FRAME_EXITS, *PRIOR_FORM}.difference(extra_cols)
    return enriched_plays.selectExpr(
        *(f"`{name}`" for name in ordered_cols if name not in excluded_cols)
    )


def with_league_form(plays: DataFrame, include_current: bool = True) -> DataFrame:
    """Sort all plays globally, and add the row number `play_index` and the rolling league form `avg_woba`."""
    return _with_league_mean(
        *number_rows(plays.orderBy(*PLAY_ORDER), "play_index"), include_current
    )


def with_game_load(plays: DataFrame, order: Sequence[str] = PLAY_ORDER) -> DataFrame:
    """Add `n_batters` and `pitcher_game_woba`: the running play count and `woba_value` sum per game and pitcher."""
    running_window = f"OVER (PARTITION BY game_pk, pitcher ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    return derive(
        plays,
        n_batters=f"count(*) {running_window}",
        pitcher_game_woba=f"sum(coalesce(woba_value, 0)) {running_window}",
    )


def with_pitching_change(plays: DataFrame) -> DataFrame:
    """Add the club's `previous_pitcher` in the matchup and a `new_pitcher` flag that is 1 if the pitcher changed."""
    # Both clubs share one window, so no sort other than play order is needed.
    preceding_window = (
        f"OVER ({_MATCHUP_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    last_home_pitcher, last_away_pitcher = (
        f"last(IF(pitching_team = {team_col}, pitcher, NULL), true) {preceding_window}"
        for team_col in MATCHUP[1:]
    )
    plays = derive(
        plays,
        previous_pitcher=f"IF(pitching_team = home_team, {last_home_pitcher}, {last_away_pitcher})",
    )
    return derive(
        plays, new_pitcher=f"coalesce({flag('pitcher <> previous_pitcher')}, 0)"
    )


def with_sample_sizes(plays: DataFrame, pitches: DataFrame) -> DataFrame:
    """Add `pitcher_n_app` and `batter_n_app`: play counts over the last `SAMPLE_DAYS`, including the full current day."""
    frames = {role: {f"{role}_n_app": SAMPLE_SIZE} for role in ROLES}
    return _with_player_frames(
        plays, player_series(pitches, order=["game_date"]), frames
    )


def with_prior_form(plays: DataFrame, pitches: DataFrame) -> DataFrame:
    """Add form as of just before each play, so that a play's outcome can't leak into its features."""
    frames = {role: {f"prior_{role}_woba": PRIOR_PLAYER_FORM} for role in ROLES}
    return _with_player_frames(
        plays, player_series(pitches), frames, per_pitcher=_with_prior_game_load
    )


def form_with_league_fallback(
    role: str, player_form: str, league_form: str = "avg_woba"
) -> str:
    """Return SQL for `player_form`, falling back to `league_form` if the play's pitcher or batter has a small sample."""
    return f"IF({role}_n_app <= {SMALL_SAMPLE_THRESHOLD}, {league_form}, {player_form})"


def _index_plays(
    plays: DataFrame, pitches: DataFrame
) -> tuple[DataFrame, RowNumbering]:
    """Deduplicate plays, and add `play_index` and all columns computed per matchup."""
    spark = plays.sparkSession
    n_partitions = pitches.filter(IS_PLAY_END).count() // task_rows(spark)
    # Spark would size partitions by shuffle bytes, but plays take ten times as much memory while being sorted.
    repartition_args = (
        [n_partitions] if n_partitions > spark.sparkContext.defaultParallelism else []
    )
    by_matchup = with_pitching_change(
        _with_matchup_context(
            _deduplicate_plays(plays.repartitionByRange(*repartition_args, *MATCHUP))
        )
    )
    return number_rows(by_matchup.sortWithinPartitions(*PLAY_ORDER), "play_index")


def _get_role_frames(role: str, extra_cols: Sequence[str]) -> dict[str, Frame]:
    optional_frames = {
        f"{role}_exit": LaterRow("play_index", PLAYER_FORM_PLAYS),
        f"prior_{role}_woba": PRIOR_PLAYER_FORM,
    }
    requested_frames = {
        name: frame for name, frame in optional_frames.items() if name in extra_cols
    }
    return {
        f"{role}_woba": PLAYER_FORM,
        f"{role}_n_app": SAMPLE_SIZE,
        **requested_frames,
    }


def _with_prior_game_load(
    plays: DataFrame, order: Sequence[str] = PLAY_ORDER
) -> DataFrame:
    game_window = f"PARTITION BY game_pk, pitcher ORDER BY {', '.join(order)}"
    prior_woba_sum = f"coalesce(sum(woba_value) OVER ({game_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    return derive(plays, prior_game_woba=prior_woba_sum)


def _with_player_frames(
    plays: DataFrame,
    series: Mapping[str, Series],
    frames: Mapping[str, Mapping[str, Frame]],
    per_pitcher: Transform = lambda plays: plays,
) -> DataFrame:
    """Add each role's window aggregates. The extra `per_pitcher` transform reuses the shuffle by pitcher."""
    plays = series["pitcher"].with_trailing(plays, per_pitcher, **frames["pitcher"])
    return series["batter"].with_trailing(
        checkpoint(plays) if series["batter"].hot else plays, **frames["batter"]
    )


def _with_league_mean(
    plays: DataFrame, numbering: RowNumbering, include_current: bool = True
) -> DataFrame:
    return numbering.with_trailing_mean(
        plays, _WOBA_OR_ZERO, LEAGUE_FORM_PLAYS, "avg_woba", include_current
    )


def _deduplicate_plays(plays: DataFrame) -> DataFrame:
    """Drop duplicate plays. Sorting within a matchup makes duplicates adjacent, which avoids an extra shuffle."""
    compare_cols = ", ".join(
        [
            *WITHIN_MATCHUP,
            *(f"`{name}`" for name in plays.columns if name not in PLAY_ORDER),
        ]
    )
    previous_row = f"lag(struct({compare_cols})) OVER (PARTITION BY {', '.join(MATCHUP)} ORDER BY {compare_cols})"
    return (
        derive(plays, _repeats=f"{previous_row} <=> struct({compare_cols})")
        .filter("NOT _repeats")
        .drop("_repeats")
    )


def _with_matchup_context(plays: DataFrame) -> DataFrame:
    """Add the matchup columns needed for candidate expansion while the plays are already partitioned by matchup."""
    full_window = f"OVER ({_MATCHUP_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    row_number_expr = f"row_number() OVER ({_MATCHUP_WINDOW})"
    return derive(
        plays,
        place_in_matchup=row_number_expr,
        matchup_season=f"max(game_year) {full_window}",
    )
