"""Tests for the shuffles and window frames used to compute play features."""

from datetime import date, timedelta

import pytest

from quickhook.features import form
from quickhook.features.training import training_rows
from quickhook.operators.trailing import LastDays, Series
from tests.support import assert_same_rows, create_dataframe, get_physical_plan


def test_plays_are_labelled_deduplicated_and_sorted_in_one_shuffle(
    league, league_sql, monkeypatch
):
    def number_rows_spy(df, index, number_rows=form.number_rows):
        plans.append(get_physical_plan(df))
        return number_rows(df, index)

    plans = []
    feeds_with_duplicates = league.using(
        pitches=league["pitches"].union(league["pitches"])
    )
    monkeypatch.setattr(form, "number_rows", number_rows_spy)
    assert_same_rows(
        training_rows(feeds_with_duplicates), league_sql.defined("training_table_build")
    )
    assert (
        plans[0].count("Exchange rangepartitioning") == 1
        and "Exchange hashpartitioning" not in plans[0]
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_counts_match_sliding_range_window(spark, include_current):
    days = [
        None,
        None,
        *(date(2023, 4, 1) + timedelta(n) for n in (0, 0, 1, 3, 4, 4, 8, 20)),
    ]
    df = create_dataframe(
        spark, [(key, day) for key in (1, None) for day in days], key="int", day="date"
    )
    running_df, sliding_df = (
        Series("key", "day").with_trailing(df, n=LastDays(agg_expr, 3, include_current))
        for agg_expr in ("count(*)", "count(1)")
    )
    assert "RangeFrame, -3" in get_physical_plan(
        sliding_df
    ) and "RangeFrame, -3" not in get_physical_plan(running_df)
    assert_same_rows(running_df, sliding_df)
