"""Tests for reports with no SQL equivalent, against brute-force results and documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from quickhook.plans import audits, form


def test_run_expectancy_matches_fixed_point_iteration(league, league_sql):
    league_sql.defined("plate_appearances")
    plays_pdf = league_sql("""
        SELECT p.game_year, state, runs_scored, lead(state) OVER (
            PARTITION BY p.game_year, game_pk, p.inning_topbot, raw.inning ORDER BY at_bat_number, pitch_number
        ) AS successor
        FROM plate_appearances p JOIN (SELECT DISTINCT * FROM pitches) raw USING (game_pk, at_bat_number, pitch_number)
        """).to_pandas()
    states = [plays_pdf.game_year, plays_pdf.state]
    successors = pd.MultiIndex.from_frame(plays_pdf[["game_year", "successor"]])
    expected = plays_pdf.runs_scored.groupby(states).agg(
        n_rows="size", mean_runs="mean", run_expectancy="mean"
    )
    for _ in range(300):
        successor_expectancy = (
            expected.run_expectancy.reindex(successors).fillna(0).to_numpy()
        )
        expected["run_expectancy"] = (
            (plays_pdf.runs_scored + successor_expectancy).groupby(states).mean()
        )
    actual = (
        form.state_run_expectancy(league.spark, league.folder)
        .toPandas()
        .set_index(["game_year", "state"])
    )
    pd.testing.assert_frame_equal(actual.sort_index(), expected, rtol=1e-9)


def test_adjusted_ratings_match_per_season_ridge_solution(league, league_sql):
    expected = {}
    for season, plays_pdf in (
        league_sql.defined("plate_appearances")
        .to_pandas()
        .dropna()
        .groupby("game_year")
    ):
        design = pd.get_dummies(
            plays_pdf[["pitcher", "batter"]].astype(str), dtype=float
        )
        woba = plays_pdf.woba_value
        penalised_gram = design.T @ design + 15 * np.eye(design.shape[1])
        effects = np.linalg.solve(penalised_gram, design.T @ (woba - woba.mean()))
        for player, effect in zip(design, effects):
            player_woba = woba[design[player] == 1]
            expected[season, player] = pytest.approx(
                [len(player_woba), player_woba.mean(), woba.mean() + effect], abs=1e-9
            )
    ratings = form.opponent_adjusted_woba(league.spark, league.folder).collect()
    assert {
        (season, f"{role}_{person_id}"): metrics
        for season, role, person_id, *metrics in ratings
    } == expected


def test_approx_distinct_counts_are_within_five_percent(sample, sample_sql):
    exact_pdf = sample_sql("""
        SELECT coalesce(game_year::VARCHAR, 'all'), count(*), count(DISTINCT game_pk), count(DISTINCT pitcher),
               count(DISTINCT batter), count(DISTINCT (pitcher, batter))
        FROM pitches GROUP BY ROLLUP (game_year)
        """).to_pandas()
    expected = {
        season: (n_rows, pytest.approx(counts, rel=0.05, abs=2))
        for season, n_rows, *counts in exact_pdf.values
    }
    actual = audits.approx_season_counts(sample.spark, sample.folder).collect()
    assert {season: (n_rows, counts) for season, n_rows, *counts in actual} == expected


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    sample, sample_sql
):
    plays_pdf = sample_sql.defined("serving_plays").to_pandas()
    actual = audits.approx_feature_quantiles(sample.spark, sample.folder).collect()
    assert len(actual) == 3 * 4 * 7
    for season, feature, percentile, n_values, value in actual:
        values = plays_pdf[plays_pdf.game_year == season][feature].dropna()
        lower_rank = (values < value - 1e-9).mean()
        upper_rank = (values <= value + 1e-9).mean()
        assert n_values == len(values)
        assert (
            lower_rank < upper_rank
            and 100 * lower_rank <= percentile + 1
            and 100 * upper_rank >= percentile - 1
        )
