"""Tests for regret, percentiles and messages against hand-computed cases."""

from datetime import date
from decimal import Decimal

import pytest

from quickhook.features.clubs import pitching_staff
from quickhook.scoring import percentiles, regret
from quickhook.sources.schemas import CANDIDATES_SCHEMA
from tests.support import assert_same_rows, column, create_dataframe

DAY = date(2023, 10, 1)
GAME_ID = "20231001_NYM_ATL"


def create_scored_df(spark, *candidates):
    schema = {
        **CANDIDATES_SCHEMA,
        "pred_wp": "double",
        "pred_runs": "double",
        "pred_new_pitcher": "double",
    }
    situation = dict(zip(regret.SITUATION_COLUMNS, (GAME_ID, "Top", 7, "1100", 2, 1)))
    defaults = {
        **situation,
        "at_bat_number": 1,
        "new_pitcher": 0,
        "pred_wp": 0.5,
        "pred_new_pitcher": 0.2,
    }
    rows = [
        {**defaults, "person_id": person_id, **candidate}
        for person_id, candidate in enumerate(candidates)
    ]
    return create_dataframe(
        spark, [[row.get(name) for name in schema] for row in rows], **schema
    )


@pytest.mark.parametrize(("new_pitcher", "adjusted"), [(0, 0.12), (1, -0.48)])
def test_regret_is_weighted_by_probability_of_opposite_decision(
    spark, new_pitcher, adjusted
):
    options = [(1, 0.6), (0, 0.4), (0, -0.1)]
    candidates = [
        {"is_pitching": is_pitching, "pred_runs": runs, "new_pitcher": new_pitcher}
        for is_pitching, runs in options
    ]
    (decision,) = regret.decisions(create_scored_df(spark, *candidates)).collect()
    assert decision.situation_id == "20231001_NYM_ATL_Top_7_1100_2_1"
    assert (
        decision.min_runs,
        decision.runs_diff,
        decision.runs_diff_adj,
    ) == pytest.approx((0, -0.6, adjusted))


def test_situation_spans_plays_and_null_prediction_propagates_to_best_value(spark):
    actual_pitcher = {"is_pitching": 1, "pred_runs": 0.3}
    other_play_candidate = {
        "at_bat_number": 2,
        "is_pitching": 0,
        "pred_wp": 0.75,
        "pred_runs": None,
    }
    (decision,) = regret.decisions(
        create_scored_df(spark, actual_pitcher, other_play_candidate)
    ).collect()
    assert (
        decision.wp_diff,
        decision.pred_runs,
        decision.min_runs,
        decision.runs_diff_adj,
    ) == (-0.25, 0.3, None, None)


def test_alternatives_within_tolerance_break_ties_by_lowest_id(spark):
    options = [(1, 0.1), (0, 0.25 + 1e-12), (0, 0.25), (0, None)]
    candidates = [
        {"is_pitching": is_pitching, "pred_runs": runs} for is_pitching, runs in options
    ]
    (play,) = regret.find_best_alternatives(
        create_scored_df(spark, *candidates)
    ).collect()
    assert (play.n_alternatives, play.best_person_id, play.runs_saved) == pytest.approx(
        (2, 1, -0.15)
    )


@pytest.mark.parametrize(
    ("history", "expected"),
    [
        ([0.1, 0.2, 0.2, 0.5, None], [75, 25, 0]),
        ([0.0] * 5 + [0.2, 0.2, 0.3], [38, 12, 0]),
        ([None], [None, None, None]),
    ],
)
def test_percentiles_count_strictly_greater_totals_and_round_half_to_even(
    spark, history, expected
):
    histogram_df = percentiles.build_histogram(
        create_dataframe(spark, zip(history), total="double")
    )
    runs_lost_df = create_dataframe(
        spark, zip(map(Decimal, ["0.15", "0.20", "0.50"])), runs_lost="decimal(18,2)"
    )
    assert (
        column(
            percentiles.with_percentile(runs_lost_df, histogram_df),
            "percentile",
            "runs_lost",
        )
        == expected
    )


def test_new_totals_merge_into_stored_histogram(spark, tmp_path):
    earlier_df, later_df = (
        create_dataframe(spark, zip(totals), total="double")
        for totals in ([0.101, 0.109, -0.3], [0.11, 0.5])
    )
    percentiles.write_histogram(earlier_df, f"{tmp_path}/monday")
    merged_df = percentiles.write_histogram(
        later_df, f"{tmp_path}/tuesday", f"{tmp_path}/monday"
    )
    assert dict(merged_df.collect()) == {-30: 1, 11: 3, 50: 1}
    assert_same_rows(merged_df, percentiles.build_histogram(earlier_df.union(later_df)))


@pytest.mark.parametrize(
    ("match_missing", "persons"), [(False, [1, 2]), (True, [1, 2, 3])]
)
def test_players_sharing_jersey_number_each_get_top_ranked_listing(
    spark, match_missing, persons
):
    join_key_schema = {"team": "string", "roster_date": "date", "jersey": "int"}
    listings = [(7, "SP", "L"), (7, "RP", None), (7, "RP", "R"), (None, "RP", "R")]
    listing_rows = [("NYM", DAY, *listing) for listing in listings]
    entries_df = create_dataframe(
        spark,
        [("NYM", DAY, 7, 1), ("NYM", DAY, 7, 2), ("NYM", DAY, None, 3)],
        **join_key_schema,
        person_id="bigint",
    )
    staff_df = pitching_staff(
        create_dataframe(
            spark, listing_rows, **join_key_schema, pos="string", throws="string"
        ),
        entries_df,
        match_missing,
    )
    assert sorted(staff_df.select("person_id", "pos", "throws").collect()) == [
        (person_id, "RP", "R") for person_id in persons
    ]
