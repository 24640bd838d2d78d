"""Queries for candidates: the pitchers who could have been used on each play."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quickhook.features import candidates, serving
from quickhook.features.plays import plate_appearances
from quickhook.functions.expressions import literal
from quickhook.jobs.warehouse import Warehouse
from quickhook.seasons import CURRENT_SEASON, form_seasons_filter
from quickhook.sources.feeds import Feeds, latest_day
from quickhook.sources.schemas import PITCH_KEY
from quickhook.sources.scratch import new_folder

CANDIDATE_KEY = (*PITCH_KEY, "person_id")


def candidate_expansion(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each play to one row per pitcher on the fielding team's staff that day."""
    feeds = Feeds(spark, folder)
    output_cols = ["game_date", "pitching_team", "pitcher"]
    plays = plate_appearances(
        serving.clean_pitches(feeds).filter(form_seasons_filter(CURRENT_SEASON)),
        [*output_cols, "stand"],
    )
    expanded = candidates.expand(plays, serving.load_pitching_staff(feeds))
    return expanded.select(
        *CANDIDATE_KEY, *output_cols, "pos", "is_pitching", "platoon"
    )


def candidate_form_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate's form (wOBA), forward-filled and then back-filled from their own known values."""
    return _build_tracked_plays(Feeds(spark, folder)).select(
        *CANDIDATE_KEY, "own_woba", "filled_woba"
    )


def candidate_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each candidate's availability and in-game workload at each play."""
    output_cols = ["is_pitching", "n_batters_tot", "available", "pitcher_game_woba"]
    return _build_tracked_plays(Feeds(spark, folder)).select(
        *CANDIDATE_KEY, *output_cols
    )


def candidate_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rest features from each candidate's latest outing, for each day of the current season."""
    feeds = Feeds(spark, folder)
    pitches = serving.clean_pitches(feeds).filter(f"game_year = {CURRENT_SEASON}")
    plays = plate_appearances(pitches, ["game_date", "pitching_team", "pitcher"])
    return candidates.candidate_rest(plays, serving.load_pitching_staff(feeds))


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build model features for the actual pitcher and every available reliever at each play of the current season."""
    return serving.season_candidates(Feeds(spark, folder), CURRENT_SEASON).drop(
        "fld_score", "bat_score", "runs_scored"
    )


def daily_candidates(
    spark: SparkSession, folder: str, day: date | None = None
) -> DataFrame:
    """Build the candidates for `day` (the latest by default) and write them to a candidate history table."""
    feeds = Feeds(spark, folder)
    day = day or latest_day(feeds["pitches"])
    history = Warehouse.at(spark, new_folder(spark, "warehouse")).candidates
    history.replace(
        serving.season_candidates(feeds, CURRENT_SEASON, f"game_date = {literal(day)}"),
        [day],
    )
    feature_cols = [
        "platoon",
        "pitcher_woba",
        "batter_woba",
        "pitcher_game_woba",
        "woba_diff",
        "days_rest",
        "n_games_last_5",
    ]
    return history.read([day]).select(
        *CANDIDATE_KEY, "game_date", "is_pitching", *feature_cols
    )


def _build_tracked_plays(feeds: Feeds) -> DataFrame:
    """Build the tracked candidates. No dates are scored, so plays don't need their game situation features."""
    return candidates.tracked_candidates(
        *serving.plays_and_staffs(feeds, CURRENT_SEASON, days="false")
    )
