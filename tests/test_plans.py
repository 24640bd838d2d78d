"""Tests for the physical plan properties that determine whether queries scale to large inputs."""

import re

import pytest

from quickhook.features import serving
from quickhook.features.candidates import candidate_features, tracked_candidates
from quickhook.features.form import player_series
from quickhook.features.slots import slots
from quickhook.operators import effects
from quickhook.plans import feeds, form
from tests.league import LAST_DAY, SHARED_ID
from tests.support import column, settings


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_narrow_query_prunes_columns_and_pushes_down_filters(league, plan_of):
    plan = plan_of(form.pitcher_rest(league.spark, league.folder))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "game_pk",
        "at_bat_number",
        "pitch_number",
        "game_date",
        "pitcher",
        "events",
    ]
    assert "PushedFilters: [IsNotNull(events), Not(EqualTo(events,))]" in plan


def test_serving_features_add_three_shuffles_and_no_python_udfs(league, plan_of):
    plan = plan_of(form.serving_features(league.spark, league.folder))
    assert plan.count("Exchange") == 3
    assert "SinglePartition" not in plan and "Python" not in plan


def test_hot_key_is_excluded_from_per_pitcher_window(league, as_if_large, plan_of):
    plan = plan_of(form.pitcher_rolling_woba(league.spark, league.folder))
    assert "Filter isnull(_is_hot)" in plan
    assert SHARED_ID in column(
        player_series(league["pitches"])["pitcher"].hot.rows, "pitcher"
    )
    assert "windowspecdefinition(_block, _lane, pitcher" in plan


@pytest.mark.parametrize(
    "query",
    [feeds.labelled_plate_appearances, feeds.pitching_staff, feeds.schedule_scores],
)
def test_unbounded_tables_are_not_broadcast(league, as_if_large, plan_of, query):
    plan = plan_of(query(league.spark, league.folder))
    assert "Broadcast" not in plan and "CartesianProduct" not in plan


def test_single_day_candidates_broadcast_only_daily_means_and_push_down_date_filter(
    league, as_if_large, plan_of
):
    inputs = serving.plays_and_staffs(league, 2023)
    plan = plan_of(candidate_features(*inputs).filter(f"game_date = '{LAST_DAY}'"))
    expansion_plan, daily_means_plan = plan.split("BroadcastExchange")
    filters = re.findall(r"(.*)\n.*Scan ExistingRDD", expansion_plan)
    assert len(filters) == 3 and all(
        f"game_date = {LAST_DAY}" in condition for condition in filters
    )
    assert (
        expansion_plan.count("SortMergeJoin") == 1
        and "NestedLoop" not in expansion_plan
    )
    assert "typical_woba" in daily_means_plan and "Join" not in daily_means_plan


def test_roster_semi_join_runs_before_shuffle_by_person(league, plan_of):
    plan = plan_of(slots(*serving.plays_and_staffs(league, 2023)))
    assert "LeftSemi" in plan.partition("Exchange hashpartitioning(person_id, 4)")[2]


def test_ratings_iteration_does_not_reshuffle_salted_pairs(
    league, as_if_large, plan_of, monkeypatch
):
    captured = {}

    def capture_iteration(state_df, with_product, _):
        captured["lanes"] = column(state_df, "n_lanes")
        captured["plan"] = plan_of(
            with_product(
                state_df.withColumn("direction", state_df.residual).checkpoint()
            )
        )
        return state_df

    monkeypatch.setattr(effects, "_conjugate_gradients", capture_iteration)
    effects.fit_crossed_effects(
        league["pitches"].fillna(0),
        "game_year",
        ("batter", "pitcher"),
        "woba_value",
        penalty=15,
    )
    pair_subplans = re.findall(
        r"Join \[\w, lane\]((?:.*\n)*?.*InMemoryTableScan)", captured["plan"]
    )
    assert len(pair_subplans) == 2 and not any(
        "Exchange" in subplan for subplan in pair_subplans
    )
    assert max(captured["lanes"]) > 1


def test_tracked_candidates_partition_count_scales_with_play_count(
    league, as_if_large, plan_of
):
    plays_df, staffs_df = serving.plays_and_staffs(league, 2023)
    plan = plan_of(tracked_candidates(plays_df, staffs_df))
    partition_counts = re.findall(
        r"hashpartitioning\(matchup_start, game_date, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert partition_counts and all(
        plays_df.count() / int(n_partitions) < 200 for n_partitions in partition_counts
    )
