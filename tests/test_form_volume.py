"""Tests for shuffle volume when computing rolling form and lead values on large inputs."""

import re
from datetime import date

from quickhook.features import form, serving
from quickhook.operators.skew import find_hot_keys
from quickhook.operators.trailing import LaterRow, Series
from quickhook.sources.feeds import latest_day
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    column,
    create_dataframe,
    get_physical_plan,
    settings,
)


def test_large_input_plan_shuffles_full_rows_only_by_block_and_matches_default_plan(
    league,
):
    expected = serving.serving_features(league, 2023).toArrow()
    with settings(league.spark, LARGE_DATA_SETTINGS):
        assert_same_rows(serving.serving_features(league, 2023), expected)
        plan = get_physical_plan(serving.serving_features(league, 2023))
    assert (
        len(re.findall(r"SortMergeJoin \[_block", plan)) == 2
        and "hashpartitioning(_block" not in plan
    )
    assert (
        "game_id"
        not in plan.partition("Exchange hashpartitioning(batter")[2].splitlines()[1]
    )


def test_lead_crosses_hot_key_block_boundaries(spark, as_if_large):
    df = create_dataframe(
        spark,
        [(n // 450, date(2023, 4, 1), n) for n in range(500)],
        key="int",
        day="date",
        n="int",
    )
    series = Series("key", "day", ["n"], find_hot_keys(df, ["key"])["key"])
    expected = [n + 30 if n < 420 or 450 <= n < 470 else None for n in range(500)]
    assert (
        series.hot
        and column(series.with_trailing(df, later=LaterRow("n", 30)), "later", "n")
        == expected
    )
