"""Queries that score the current season's pitching decisions with the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quickhook.features import serving
from quickhook.features.plays import PLAY_ORDER, plate_appearances
from quickhook.jobs.season import scored_candidates, season_decisions
from quickhook.models.stored_forest import StoredForest
from quickhook.reports import managers
from quickhook.scoring import figures, percentiles, regret, scorecards
from quickhook.scoring.attribution import attribute_runs_saved
from quickhook.scoring.confidence import count_tree_votes
from quickhook.seasons import CURRENT_SEASON, form_seasons_filter
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import PITCH_KEY
from quickhook.sources.scratch import checkpoint, new_folder
from quickhook.sources.tables import write_table

_CANDIDATE_COLUMNS = (*PITCH_KEY, "person_id", "is_pitching")
_TEAM_GAME_KEY = ("game_id", "game_pk", "pitching_team")
_RANK_COLUMNS = ("runs_lost", "n_history", "n_greater", "percentile")


def score_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted win and pitching-change probabilities for each candidate."""
    return _scored_candidates(spark, folder).select(
        *_CANDIDATE_COLUMNS, "pred_wp", "pred_new_pitcher"
    )


def score_expected_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected runs for each play and candidate pitcher."""
    return _scored_candidates(spark, folder).select(*_CANDIDATE_COLUMNS, "pred_runs")


def best_alternative(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available reliever with the lowest expected runs at each play, and the runs a switch would save."""
    return regret.find_best_alternatives(_scored_candidates(spark, folder))


def runs_saved_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute the best reliever's expected runs saved at each play to form, matchup, workload and rest."""
    feeds = Feeds(spark, folder)
    forest = StoredForest.from_nodes(feeds["model_trees"])
    return attribute_runs_saved(
        serving.season_candidates(feeds, CURRENT_SEASON), forest
    )


def switch_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of trees voting for the best reliever at each play, and the uncertainty of the runs saved."""
    feeds = Feeds(spark, folder)
    return count_tree_votes(
        serving.season_candidates(feeds, CURRENT_SEASON),
        StoredForest.from_nodes(feeds["model_trees"]),
    )


def overlooked_relievers(spark: SparkSession, folder: str) -> DataFrame:
    """Return how often each reliever was the team's best option but went unused, and the cost in expected runs."""
    return managers.overlooked_relievers(_scored_candidates(spark, folder))


def hook_tendencies(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each team's pitching changes with the number predicted by the stored change model."""
    pitches = serving.clean_pitches(Feeds(spark, folder)).filter(
        form_seasons_filter(CURRENT_SEASON)
    )
    plays = plate_appearances(pitches, [*PLAY_ORDER, "pitching_team", "pitcher"])
    return managers.hook_tendencies(_scored_candidates(spark, folder), plays)


def situation_regret(spark: SparkSession, folder: str) -> DataFrame:
    """Return each decision's regret: actual versus best available pitcher, weighted by the change probability."""
    return season_decisions(Feeds(spark, folder), CURRENT_SEASON).drop("runs_scored")


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Sum all decisions per team and matchup, giving the historical distribution used to rank game metrics."""
    return figures.game_totals(situation_regret(spark, folder))


def team_game_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published expected-runs-lost metric per team and game."""
    return figures.aggregate_game_metrics(situation_regret(spark, folder))


def team_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's season totals of win probability and expected runs lost to its decisions."""
    return figures.aggregate_season_totals(situation_regret(spark, folder))


def runs_lost_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each team's mean expected runs lost per game differs significantly from the league mean."""
    return managers.runs_lost_significance(team_game_scores(spark, folder))


def costliest_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's top ten plays by expected runs lost from leaving the pitcher in."""
    return figures.get_costliest_plays(situation_regret(spark, folder))


def score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact percentile of each team's game metric against the full history."""
    game_metrics, totals = _figures_and_totals(spark, folder)
    return percentiles.with_percentile(
        game_metrics, percentiles.build_histogram(totals)
    ).select(*_TEAM_GAME_KEY, *_RANK_COLUMNS)


def score_percentiles_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentile of each team's game metric against the history as of the game date."""
    game_metrics, totals = _figures_and_totals(spark, folder)
    ranked = percentiles.with_percentile_as_of(
        game_metrics, percentiles.build_daily_histograms(totals)
    )
    return ranked.select(*_TEAM_GAME_KEY, "game_date", *_RANK_COLUMNS)


def approx_score_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the percentile of each team's game metric from a compact stored histogram of the history."""
    game_metrics, totals = _figures_and_totals(spark, folder)
    ranked = percentiles.with_percentile(
        game_metrics, percentiles.write_histogram(totals, new_folder(spark, "summary"))
    )
    return ranked.selectExpr(
        *_TEAM_GAME_KEY, "runs_lost", "share_greater AS approx_percentile"
    )


def game_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a scorecard per scheduled game of the season with the final score and each team's metric and percentile."""
    schedule = serving.load_schedule(Feeds(spark, folder)).filter(
        f"year(game_date) = {CURRENT_SEASON}"
    )
    return scorecards.scorecards(schedule, score_percentiles(spark, folder))


def scorecard_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Render each scorecard, or its data-error notice, as a short message and write the messages to a table."""
    return write_table(
        scorecards.messages(game_scorecards(spark, folder)),
        new_folder(spark, "messages"),
    )


def _scored_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score the current season's candidates. Spark evaluates only the models whose predictions are used downstream."""
    return scored_candidates(Feeds(spark, folder), CURRENT_SEASON)


def _figures_and_totals(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    decisions = checkpoint(
        situation_regret(spark, folder).select(
            *_TEAM_GAME_KEY, "game_date", "n_batters", "runs_diff_adj"
        )
    )
    return figures.aggregate_game_metrics(decisions), figures.game_totals(decisions)
