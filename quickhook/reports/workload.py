"""Pitcher workload and pitch speed reports by day, game and stint."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quickhook.features.plays import IS_PLAY_END, PLAY_ORDER
from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.operators import day_frames
from quickhook.operators.trailing import Frame, LastDays, LastRows, Series
from quickhook.sources.schemas import PITCH_KEY

# Pitchers rarely face a batter more often than this in a game, so higher counts are capped at this value.
MAX_TIMES_THROUGH_ORDER = 4

WORKLOAD_FRAMES: Mapping[str, Frame] = {
    "sum_5_days": LastDays("sum(n_pitches)", 5),
    "median_100_days": LastDays("percentile(n_pitches, 0.5)", 100),
    "max_6_outings": LastRows("max(n_pitches)", 5),
}

# Trim the lowest and highest 10% of values (count rounded down) to exclude measurement errors.
trimmed_mean = day_frames.MeanOfRanks(lambda n: (n // 10, n - n // 10))

SPEED_SUMMARIES: Mapping[str, day_frames.Summary] = {
    "mean_speed": day_frames.mean,
    "median_speed": day_frames.median,
    "trimmed_speed": trimmed_mean,
}

SPEED_SCATTER: Mapping[str, day_frames.Summary] = {
    "mean_speed": day_frames.mean,
    "speed_deviation": day_frames.standard_deviation,
    "lower_quartile": day_frames.quantile(0.25),
    "upper_quartile": day_frames.quantile(0.75),
}

# A standard deviation below this threshold is floating-point noise from identical readings.
MIN_STD_DEV = 1e-9


def speed_trend(
    pitches: DataFrame,
    summaries: Mapping[str, day_frames.Summary] = SPEED_SUMMARIES,
    key: Sequence[str] = ("pitcher", "pitch_type"),
    n_days: int = 100,
) -> DataFrame:
    """Compute the daily mean speed per `key`, with `summaries` of its readings over an `n_days` lookback window."""
    readings = pitches.select(
        *dict.fromkeys([*PITCH_KEY, *key, "game_date", "release_speed"])
    ).distinct()
    trend = day_frames.summarise_last_days(
        readings, key, "game_date", "release_speed", n_days, summaries
    )
    return trend.withColumnRenamed("day_mean", "day_speed")


def speed_dips(
    pitches: DataFrame,
    key: Sequence[str] = ("pitcher", "pitch_type"),
    n_days: int = 100,
) -> DataFrame:
    """Compare daily mean speed with its trailing window, to distinguish real speed loss from normal variation.

    `z_score` is the daily mean minus the window mean in standard errors, treating the day's readings as a random
    sample of the window, which includes them. It is null if the window contains no other day or has zero variance.
    """
    standard_error = "speed_deviation * sqrt((n_frame - n_day) / (n_frame - 1) / n_day)"
    is_defined = f"n_frame > n_day AND speed_deviation > {literal(MIN_STD_DEV)}"
    z_score = f"IF({is_defined}, (day_speed - mean_speed) / ({standard_error}), NULL)"
    return derive(speed_trend(pitches, SPEED_SCATTER, key, n_days), z_score=z_score)


def daily_workload(
    pitches: DataFrame, frames: Mapping[str, Frame] = WORKLOAD_FRAMES
) -> DataFrame:
    """Count distinct pitches per pitcher and day as `n_pitches`, and add the trailing aggregates in `frames`.

    Each pitcher has at most one row per day, which bounds the window partition size and avoids hot keys.
    """
    distinct_pitches = pitches.select(*PITCH_KEY, "pitcher", "game_date").distinct()
    daily_counts = aggregate(
        distinct_pitches, ["pitcher", "game_date"], n_pitches="count(*)"
    )
    return Series("pitcher", "game_date").with_trailing(daily_counts, **frames)


def pitcher_lines(distinct_pitches: DataFrame) -> DataFrame:
    """Aggregate pitches, batters faced, wOBA value and runs allowed per game, pitcher and date."""
    return aggregate(
        distinct_pitches,
        ["game_pk", "pitcher", "game_date"],
        n_pitches="count(*)",
        n_batters=f"count_if({IS_PLAY_END})",
        pitcher_game_woba=f"sum(IF({IS_PLAY_END}, coalesce(woba_value, 0), 0))",
        runs_allowed=f"sum(IF({IS_PLAY_END}, post_bat_score - bat_score, 0))",
        last_inning="max(inning)",
    )


def stints(plays: DataFrame) -> DataFrame:
    """Group a pitcher's consecutive plays in a game into stints, with entry situation, batters faced and outcomes."""
    team_game_window = (
        f"PARTITION BY game_pk, pitching_team ORDER BY {', '.join(PLAY_ORDER)}"
    )
    flagged_plays = derive(
        plays, enters=f"pitcher IS DISTINCT FROM lag(pitcher) OVER ({team_game_window})"
    )
    stint_plays = derive(
        flagged_plays,
        stint_number=f"CAST(count_if(enters) OVER ({team_game_window} ROWS UNBOUNDED PRECEDING) AS INT)",
    )
    return aggregate(
        stint_plays,
        ["game_pk", "pitching_team", "stint_number", "pitcher"],
        **{
            f"entry_{name}": f"max({name}) FILTER (WHERE enters)"
            for name in ("inning", "state", "score_diff")
        },
        n_batters="count(*)",
        runs_allowed="sum(runs_scored)",
        mean_woba="avg(woba_value)",
    )


def times_through_order(plays: DataFrame) -> DataFrame:
    """Compute wOBA by season and `turn`, the number of times the batter has faced the pitcher in the game.

    Better pitchers stay in longer, so survivorship bias hides the penalty. `excess_woba` corrects for this by comparing
    each play with its pitcher's season mean. Plays are pre-aggregated per season, pitcher and turn to avoid hot keys.
    """
    matchup_window = f"OVER (PARTITION BY game_pk, pitching_team, pitcher, batter ORDER BY {', '.join(PLAY_ORDER)})"
    plays_with_turn = derive(
        plays, turn=f"least(row_number() {matchup_window}, {MAX_TIMES_THROUGH_ORDER})"
    )
    agg_exprs = {
        "n_plays": "count(*)",
        "n_valued": "count(woba_value)",
        "worth": "sum(woba_value)",
    }
    season_window = "OVER (PARTITION BY game_year, pitcher)"
    expected_woba_sum = f"n_valued * try_divide(sum(worth) {season_window}, sum(n_valued) {season_window})"
    return aggregate(
        derive(
            aggregate(plays_with_turn, ["game_year", "pitcher", "turn"], **agg_exprs),
            usual=expected_woba_sum,
        ),
        ["game_year", "turn"],
        n_plays="sum(n_plays)",
        mean_woba="try_divide(sum(worth), sum(n_valued))",
        excess_woba="try_divide(sum(worth - usual), sum(n_valued))",
    )
