"""Queries for player form, rest and workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quickhook.features import form, rest, serving
from quickhook.features.plays import PLAY_ORDER, plate_appearances
from quickhook.reports import ratings, run_expectancy, workload
from quickhook.seasons import CURRENT_SEASON
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import PITCH_KEY


def pitcher_rolling_woba(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pitcher's rolling wOBA at each play, including the current play."""
    return _rolling_woba(spark, folder, "pitcher")


def batter_rolling_woba(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batter's rolling wOBA at each play, including the current play."""
    return _rolling_woba(spark, folder, "batter")


def trailing_appearance_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the pitcher's and the batter's plate appearances over the trailing 100 days at each play."""
    pitches = Feeds(spark, folder)["pitches"]
    return form.with_sample_sizes(
        plate_appearances(pitches, ["game_date", *form.ROLES]), pitches
    )


def pitcher_game_running(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pitcher's in-game running totals of batters faced and wOBA value allowed at each play."""
    plays = form.with_game_load(_ordered_plays(spark, folder, "pitcher", "woba_value"))
    return plays.select(*PITCH_KEY, "pitcher", "n_batters", "pitcher_game_woba")


def league_rolling_woba(spark: SparkSession, folder: str) -> DataFrame:
    """Return each play's global index and the league-wide rolling wOBA at that play."""
    plays = form.with_league_form(_ordered_plays(spark, folder, "woba_value"))
    return plays.select(*PITCH_KEY, "play_index", "avg_woba")


def pitching_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each play with the team's previous pitcher and a pitching-change flag."""
    output_columns = ["game_id", "pitching_team", "pitcher"]
    plays = form.with_pitching_change(_ordered_plays(spark, folder, *output_columns))
    return plays.select(*PITCH_KEY, *output_columns, "previous_pitcher", "new_pitcher")


def pitcher_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Return days of rest and the number of outings in the previous five days, per pitcher and game date."""
    outings = rest.pitcher_rest(
        plate_appearances(Feeds(spark, folder)["pitches"], ["pitcher", "game_date"])
    )
    return outings.select(
        "pitcher", "game_date", "n_batters_day", "days_rest", "n_games_last_5"
    )


def serving_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return all rolling and cumulative features for the current season and its warm-up seasons."""
    plays = serving.serving_features(Feeds(spark, folder), CURRENT_SEASON)
    features = [
        "pitcher_woba",
        "batter_woba",
        "pitcher_n_app",
        "batter_n_app",
        "n_batters",
        "pitcher_game_woba",
    ]
    output_columns = [
        "game_date",
        "game_id",
        "pitching_team",
        *form.ROLES,
        *features,
        "avg_woba",
        "new_pitcher",
    ]
    return plays.select(*PITCH_KEY, *output_columns)


def form_before_play(spark: SparkSession, folder: str) -> DataFrame:
    """Return point-in-time pitcher, batter and in-game wOBA features, excluding the current play."""
    plays = _ordered_plays(spark, folder, *form.ROLES, "woba_value")
    plays = form.with_prior_form(plays, Feeds(spark, folder)["pitches"])
    return plays.select(
        *PITCH_KEY,
        *form.ROLES,
        "prior_pitcher_woba",
        "prior_batter_woba",
        "prior_game_woba",
    )


def sliding_workload_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pitcher's daily pitch count with its rolling 5-day sum, 100-day median and 6-outing maximum."""
    return workload.daily_workload(Feeds(spark, folder)["pitches"])


def pitch_speed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily speed per pitcher and pitch type with the trailing 100 days, to detect fatigue."""
    return workload.speed_trend(Feeds(spark, folder)["pitches"])


def pitch_speed_dips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pitcher's daily speed z-score with the trailing 100-day quartiles and standard deviation."""
    return workload.speed_dips(Feeds(spark, folder)["pitches"])


def pitching_stints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each continuous pitching stint with the game situation on entry and the runs allowed."""
    columns = [
        "pitching_team",
        "pitcher",
        "inning",
        "state",
        "score_diff",
        "runs_scored",
        "woba_value",
    ]
    return workload.stints(_ordered_plays(spark, folder, *columns))


def times_through_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the times-through-the-order penalty per season: the extra wOBA allowed on facing a batter again."""
    plays = _ordered_plays(
        spark, folder, "game_year", "pitching_team", *form.ROLES, "woba_value"
    )
    return workload.times_through_order(plays)


def staff_rest_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staff pitcher's actual rest and recent workload as of the start of each roster date."""
    feeds = Feeds(spark, folder)
    staff = serving.load_pitching_staff(feeds).select(
        "team", "roster_date", "person_id"
    )
    staff_with_rest = rest.staff_rest(
        staff, plate_appearances(feeds["pitches"], ["pitcher", "game_date"])
    )
    return staff_with_rest.select(
        *staff.columns, "last_outing", "days_rest", "n_games_last_5", "n_batters_last_5"
    )


def state_run_expectancy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected runs from each base-out state to the end of the half-inning, per season."""
    return run_expectancy.run_expectancy(Feeds(spark, folder)["pitches"])


def opponent_adjusted_woba(spark: SparkSession, folder: str) -> DataFrame:
    """Return pitcher and batter wOBA per season, adjusted for opponent strength."""
    return ratings.opponent_adjusted(Feeds(spark, folder)["pitches"])


def _ordered_plays(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return plate_appearances(
        serving.clean_pitches(Feeds(spark, folder)), [*PLAY_ORDER, *columns]
    )


def _rolling_woba(spark: SparkSession, folder: str, role: str) -> DataFrame:
    frames = {"n_values": form.FORM_VALUE_COUNT, f"{role}_woba": form.PLAYER_FORM}
    series = form.player_series(Feeds(spark, folder)["pitches"], [role])[role]
    plays = series.with_trailing(
        _ordered_plays(spark, folder, role, "woba_value"), **frames
    )
    return plays.select(*PITCH_KEY, role, *frames)
