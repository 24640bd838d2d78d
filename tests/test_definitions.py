"""Check that every query with a SQL definition returns the same rows as that definition."""

import pytest

from quickhook.cli import QUERIES
from quickhook.features import serving
from quickhook.plans.definitions import list_definitions, load_definition
from tests.support import (
    LARGE_DATA_SETTINGS,
    DuckDbFeeds,
    assert_same_rows,
    get_selected_param_values,
    settings,
    run_cases_concurrently,
)

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in list_definitions()]

# These queries cover every step that switches to a different plan for large inputs.
SIZE_DEPENDENT_QUERIES = [
    "pitcher_rolling_woba",
    "batter_rolling_woba",
    "trailing_appearance_counts",
    "form_before_play",
    "training_table_build",
    "candidate_form_fill",
    "candidate_availability",
    "candidate_features",
]

END_TO_END_QUERIES = [
    "league_rolling_woba",
    "training_table_build",
    "candidate_features",
    "situation_regret",
    "scorecard_messages",
]


def run_queries_concurrently(request, feeds):
    return run_cases_concurrently(
        lambda name: QUERIES[name](feeds.spark, feeds.folder).toArrow(),
        get_selected_param_values(request, "name"),
    )


@pytest.fixture(scope="module")
def on_dirty_feeds(request, league):
    return run_queries_concurrently(request, league)


@pytest.fixture(scope="module")
def with_large_plans(request, league):
    with settings(league.spark, LARGE_DATA_SETTINGS):
        return run_queries_concurrently(request, league)


@pytest.fixture(scope="module")
def on_sample_feeds(request, sample):
    return run_queries_concurrently(request, sample)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_dirty_feeds(on_dirty_feeds, league_sql, name):
    assert league_sql.defined(name).num_rows > 0
    assert_same_rows(on_dirty_feeds[name].result(), league_sql.defined(name))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_input_plans(with_large_plans, league_sql, name):
    assert_same_rows(with_large_plans[name].result(), league_sql.defined(name))


@pytest.mark.parametrize("name", END_TO_END_QUERIES)
def test_query_matches_sql_on_sample_feeds(on_sample_feeds, sample_sql, name):
    assert_same_rows(on_sample_feeds[name].result(), sample_sql.defined(name))


def test_pitcher_listings_match_sql(league, league_sql):
    assert_same_rows(
        serving.load_pitcher_listings(league), league_sql.defined("pitcher_listings")
    )


def test_sql_definition_is_self_contained(league, league_sql):
    assert_same_rows(
        DuckDbFeeds(league.folder)(load_definition("game_scorecards")),
        league_sql.defined("game_scorecards"),
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("candidate_features", "platoon IS NULL"),
        ("candidate_features", "batter_woba IS NULL"),
        ("candidate_features", "is_pitching = 0 AND pitcher_game_woba > 0"),
        ("candidate_form_fill", "filled_woba IS NULL"),
        ("training_table_build", "woba_diff IS NULL"),
        ("score_expected_runs", "pred_runs < 0"),
        ("score_distribution", "total IS NULL"),
        ("game_scorecards", "status = 'ok'"),
        ("training_label_coverage", "status = 'ambiguous'"),
    ],
)
def test_dirty_feeds_cover_edge_cases(league_sql, name, condition):
    league_sql.defined(name)
    assert league_sql(f"FROM {name} WHERE {condition}").num_rows > 0
