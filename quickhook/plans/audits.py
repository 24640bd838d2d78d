"""Queries that audit the feeds and monitor the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quickhook.features import candidates, labels, serving
from quickhook.features.form import with_game_load
from quickhook.features.plays import MATCHUP, plate_appearances
from quickhook.features.training import training_rows
from quickhook.jobs.season import season_decisions
from quickhook.models.inputs import FEATURES
from quickhook.models.linear import LinearModel
from quickhook.operators.profile import null_profile
from quickhook.reports import audits, monitoring
from quickhook.seasons import CURRENT_SEASON, form_seasons_filter
from quickhook.session import run_concurrently
from quickhook.sources.feeds import Feeds


def pitch_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls and empty strings in each column of the raw pitch feed, by season."""
    pitches = Feeds(spark, folder)["pitches"]
    profile = null_profile(pitches, ["game_year"], pitches.columns)
    return profile.select("game_year", "column_name", "n_rows", "n_null", "n_empty")


def candidate_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing feature values in the scoring input, by game date."""
    profile = null_profile(
        serving.season_candidates(Feeds(spark, folder), CURRENT_SEASON),
        ["game_date"],
        FEATURES,
    )
    return profile.selectExpr(
        "game_date", "column_name AS feature", "n_rows", "n_null", "n_incomplete"
    )


def stage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the row count and latest date after each stage of the serving feature pipeline."""
    feeds = Feeds(spark, folder)
    plays, staffs = serving.plays_and_staffs(feeds, CURRENT_SEASON)
    stages = {
        "pitches": feeds["pitches"],
        "plate_appearances": plate_appearances(feeds["pitches"], ["game_date"]),
        "serving_features": plays,
        "pitcher_list_load": serving.load_pitcher_listings(feeds),
        "roster_history_update": serving.load_roster_entries(feeds),
        "candidate_expansion": candidates.with_staff(plays, staffs.members.rows),
        "candidate_features": candidates.candidate_features(plays, staffs),
    }
    return audits.stage_counts(stages)


def training_label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which matchups have a winner label for training, and why the rest are unlabelled."""
    feeds = Feeds(spark, folder)
    plays = plate_appearances(serving.clean_pitches(feeds), MATCHUP)
    return audits.label_coverage(
        plays, labels.logged_games(feeds["game_log"], feeds["team_aliases"])
    )


def roster_match_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how well the two roster sources match on jersey number, by team and day."""
    feeds = Feeds(spark, folder)
    return audits.roster_matches(
        serving.load_pitcher_listings(feeds), serving.load_roster_entries(feeds)
    )


def final_score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each played game's final score with the last score in its pitch feed."""
    feeds = Feeds(spark, folder)
    return audits.score_reconciliation(feeds["pitches"], feeds["game_schedule"])


def feed_delay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the days until a game's data is complete, by season, to show how long the daily job should wait."""
    return audits.feed_delays(Feeds(spark, folder)["pitches"])


def scorecard_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each team in each of the season's scheduled games can be scored, or which input is missing."""
    feeds = Feeds(spark, folder)
    pitches = serving.clean_pitches(feeds).filter(form_seasons_filter(CURRENT_SEASON))
    plays = plate_appearances(
        pitches,
        [*MATCHUP, "game_year", "game_id", "pitching_team", "pitcher", "woba_value"],
    )
    return audits.scorecard_readiness(
        serving.load_schedule(feeds).filter(f"year(game_date) = {CURRENT_SEASON}"),
        with_game_load(plays).filter(f"game_year = {CURRENT_SEASON}"),
        serving.load_pitching_staff(feeds),
    )


def category_level_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List the category levels seen in training and those that appear only at scoring time."""
    feeds = Feeds(spark, folder)
    return audits.category_drift(
        *run_concurrently(
            spark,
            lambda: training_rows(feeds),
            lambda: serving.season_candidates(feeds, CURRENT_SEASON),
        )
    )


def approx_season_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of games, pitchers, batters and pitcher-batter pairs, per season and overall."""
    return audits.season_coverage(Feeds(spark, folder)["pitches"])


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the trailing features by season, to detect drift from the training data."""
    return monitoring.feature_quantiles(
        serving.serving_features(Feeds(spark, folder), CURRENT_SEASON)
    )


def stored_model_monitoring(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly prediction errors for the stored runs and change models."""
    return monitoring.monthly_errors(
        season_decisions(Feeds(spark, folder), CURRENT_SEASON)
    )


def stored_win_model_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stored win model's confusion matrix, by season and inning."""
    feeds = Feeds(spark, folder)
    return monitoring.win_confusion(
        training_rows(feeds), LinearModel.from_terms(feeds["model_terms"], "win")
    )


def change_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored change model's predicted probabilities with observed pitching change rates."""
    feeds = Feeds(spark, folder)
    return monitoring.change_calibration(
        training_rows(feeds), LinearModel.from_terms(feeds["model_terms"], "change")
    )
