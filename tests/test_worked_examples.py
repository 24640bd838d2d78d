"""Test feature and report logic against hand-calculated values. All play data is synthetic."""

from datetime import date, timedelta

import pytest

from quickhook.features import form, labels, rest, serving
from quickhook.features.candidates import CandidateExpansion
from quickhook.features.plays import plate_appearances
from quickhook.features.slots import Staffs
from quickhook.functions.expressions import derive
from quickhook.reports import audits, managers, workload
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import (
    GAME_LOG_SCHEMA,
    PITCH_KEY_SCHEMA,
    PITCHES_SCHEMA,
    TEAM_ALIASES_SCHEMA,
)
from tests.support import column, create_dataframe

STARTER = 1
RELIEVER = 2
NEWCOMER = 3
IDLE_STARTER = 4

PITCH_DEFAULTS = {
    **dict.fromkeys(["pitch_number", "inning"], 1),
    **dict.fromkeys(["outs_when_up", "bat_score", "fld_score", "post_bat_score"], 0),
    **dict.fromkeys(["stand", "p_throws"], "R"),
    **{
        "game_year": 2023,
        "batter": 9,
        "events": "out",
        "home_team": "H",
        "away_team": "V",
        "inning_topbot": "Top",
    },
}


def day(offset):
    return date(2023, 4, 1) + timedelta(offset)


def create_pitches_df(spark, *games):
    """Build pitches from (day offset, plays) tuples. Each play is a home pitcher ID or (ID, wOBA value)."""
    rows = []
    for game_pk, (offset, plays) in enumerate(games, 1):
        for at_bat, play in enumerate(plays, 1):
            pitcher, woba_value = play if isinstance(play, tuple) else (play, 0.0)
            overrides = {
                "game_pk": game_pk,
                "at_bat_number": at_bat,
                "pitcher": pitcher,
                "woba_value": woba_value,
            }
            rows.append(
                [
                    (PITCH_DEFAULTS | overrides | {"game_date": day(offset)}).get(name)
                    for name in PITCHES_SCHEMA
                ]
            )
    return create_dataframe(spark, rows, **PITCHES_SCHEMA)


def test_pitcher_rest_caps_at_five_days_and_counts_outings_in_prior_five_days(spark):
    pitches_df = create_pitches_df(
        spark, *[(offset, [RELIEVER]) for offset in (0, 1, 1, 3, 6, 20)]
    )
    outings_df = rest.pitcher_rest(plate_appearances(pitches_df)).orderBy("game_date")
    expected = [(1, 5, 0), (2, 1, 1), (1, 2, 2), (1, 3, 2), (1, 5, 0)]
    assert (
        outings_df.select("n_batters_day", "days_rest", "n_games_last_5").collect()
        == expected
    )


def test_pitching_change_flag_follows_interleaved_plays_within_matchup(spark):
    pitches_df = create_pitches_df(spark, (0, [1, 1, 2, 1]), (1, [1, 1]), (1, [4, 4]))
    flagged_df = form.with_pitching_change(plate_appearances(pitches_df))
    assert column(flagged_df, "new_pitcher", "game_pk", "at_bat_number") == [
        0,
        0,
        1,
        1,
    ] + [0, 1] + [1, 1]


@pytest.mark.parametrize(
    ("second_game", "n_changes"), [([4, 4, 4, 4], 0), ([4, 4, 2, 2], 1)]
)
def test_hook_tendencies_count_only_in_game_changes_in_doubleheader(
    spark, second_game, n_changes
):
    plays_df = plate_appearances(
        create_pitches_df(spark, (0, [1, 1, 1, 1]), (0, second_game))
    )
    scored_df = derive(plays_df, is_pitching="1", pred_new_pitcher="0.5D").checkpoint()
    expected = ("H", 8, n_changes, 4.0, pytest.approx((n_changes - 4) / 2**0.5))
    assert managers.hook_tendencies(scored_df, plays_df).collect() == [expected]


def test_win_label_treats_ties_as_away_wins_and_excludes_doubleheaders(spark):
    games = [
        (0, 0, "OLD", 3, 2),
        (1, 0, "H", 2, 2),
        (2, 1, "H", 1, 0),
        (2, 2, "H", 0, 1),
        (3, 0, "H", 0, 5),
    ]
    game_log_df = create_dataframe(
        spark,
        [(day(offset), n, home, "V", *runs) for offset, n, home, *runs in games],
        **GAME_LOG_SCHEMA,
    )
    winners_df = labels.game_winners(
        game_log_df, create_dataframe(spark, [("OLD", "H")], **TEAM_ALIASES_SCHEMA)
    )
    labelled_df = labels.with_win_label(
        plate_appearances(create_pitches_df(spark, *[(n, [1]) for n in range(5)])),
        winners_df,
    )
    assert sorted(labelled_df.select("game_date", "win").collect()) == [
        (day(0), 1),
        (day(1), 0),
        (day(3), 0),
    ]


def test_overlooked_relievers_returns_best_unused_candidate_after_third_batter(spark):
    plays = [
        (3, 0.9, 0.1, 0.2),
        (4, 0.5, 0.25, 0.3),
        (5, 0.5, 0.6, 0.7),
        (6, 1.0, 0.5, 0.5),
    ]
    rows = [
        (1, n, 1, "H", n, person_id, int(person_id == 1), runs[person_id - 1])
        for n, *runs in plays
        for person_id in (1, 2, 3)
    ]
    schema = {
        "pitching_team": "string",
        "n_batters": "int",
        "person_id": "int",
        "is_pitching": "int",
    }
    scored_df = create_dataframe(
        spark, rows, **PITCH_KEY_SCHEMA, **schema, pred_runs="double"
    )
    assert managers.overlooked_relievers(scored_df).collect() == [
        ("H", RELIEVER, 1, 2, 0.75)
    ]


def test_feed_delays_use_latest_posted_pitch_per_game(spark):
    delay_expr = "IF(game_pk = 3 AND at_bat_number = 2, 4, 1)"
    posted_at_expr = (
        f"timestamp_seconds((unix_date(game_date) + {delay_expr}) * 86400L)"
    )
    posted_df = derive(
        create_pitches_df(spark, *[(0, [1, 1])] * 4), posted_at=posted_at_expr
    )
    assert sorted(audits.feed_delays(posted_df).collect()) == [
        (2023, 1, 3, 0, 0.75),
        (2023, 4, 1, 1, 1.0),
    ]


def test_scorecard_readiness_reports_first_missing_input(spark):
    plays_df = form.with_game_load(
        plate_appearances(
            create_pitches_df(spark, (0, [1] * 4), (1, [1] * 3), (2, [1] * 4))
        )
    )
    games = [
        (offset + 1, day(offset), f"2023040{offset + 1}_H_V", "H", "V")
        for offset in range(4)
    ]
    schema = {
        "game_pk": "bigint",
        "game_date": "date",
        "game_id": "string",
        "home_team": "string",
    }
    schedule_df = create_dataframe(
        spark, [*games, (5, day(4), None, None, "V")], **schema, away_team="string"
    )
    staff_df = create_dataframe(
        spark,
        [("H", day(0), 1), ("H", day(1), 1)],
        team="string",
        roster_date="date",
        person_id="bigint",
    )
    statuses = column(
        audits.scorecard_readiness(schedule_df, plays_df, staff_df).filter(
            "side = 'home'"
        ),
        "status",
        "game_pk",
    )
    assert statuses == ["ready", "no_decisions", "no_staff", "no_plays", "unknown_club"]


@pytest.fixture(scope="module")
def three_games(spark):
    """Build a three-game expansion. wOBA allowed: starter 0.5, then reliever 1.0 (day 1) or newcomer 2.0 (day 2)."""
    starter_plays = [(STARTER, 0.5)] * 16
    pitches_df = create_pitches_df(
        spark,
        (0, starter_plays),
        (1, starter_plays + [(RELIEVER, 1.0)] * 16),
        (2, starter_plays + [(NEWCOMER, 2.0)] * 16),
    )
    roles = {STARTER: "SP", RELIEVER: "RP", NEWCOMER: "RP", IDLE_STARTER: "SP"}
    roster_rows = [
        ("H", day(offset), person_id, pos, "R")
        for offset in range(3)
        for person_id, pos in roles.items()
    ]
    staff_df = create_dataframe(
        spark,
        roster_rows,
        team="string",
        roster_date="date",
        person_id="bigint",
        pos="string",
        throws="string",
    )
    feeds = Feeds(spark, "").using(
        pitches=pitches_df,
        team_aliases=create_dataframe(spark, [], **TEAM_ALIASES_SCHEMA),
    )
    return CandidateExpansion.of(
        serving.scoring_plays(feeds, 2023), Staffs.of(staff_df)
    )


def collect_pitcher_forms(expansion, hindsight):
    candidates_df = expansion.candidates(expansion.form_sums(), hindsight)
    count_rows = (
        candidates_df.groupBy("game_pk", "person_id", "pitcher_woba").count().collect()
    )
    return {
        (game_pk - 1, person_id): (n_plays, pytest.approx(woba))
        for game_pk, person_id, woba, n_plays in count_rows
    }


def test_relievers_are_available_until_used_and_first_form_is_backfilled(three_games):
    assert collect_pitcher_forms(three_games, hindsight=True) == {
        **{(offset, STARTER): (16, 0.5) for offset in range(3)},
        **{
            (0, RELIEVER): (16, 1.0),
            (1, RELIEVER): (32, 1.0),
            (2, RELIEVER): (32, 1.0),
        },
        **{
            (0, NEWCOMER): (16, 2.0),
            (1, NEWCOMER): (32, 2.0),
            (2, NEWCOMER): (32, 2.0),
        },
    }


def test_missing_pitcher_form_is_imputed_with_point_in_time_mean_or_zero(three_games):
    forms = collect_pitcher_forms(three_games, hindsight=False)
    assert forms[0, RELIEVER] == (16, 0.0) and forms[0, NEWCOMER] == (16, 0.0)
    assert forms[1, RELIEVER] == (32, 1.0) and forms[1, NEWCOMER] == (
        32,
        (0.5 + 1.0) / 2,
    )


def test_times_through_order_compares_woba_to_pitcher_mean(spark):
    starter_plays = [(STARTER, woba_value) for woba_value in (0.0, None, 1.0, 1.0, 2.0)]
    plays_df = plate_appearances(
        create_pitches_df(
            spark, (0, [*starter_plays, (RELIEVER, 2.0)]), (1, [(NEWCOMER, None)])
        )
    )
    turns_df = workload.times_through_order(plays_df).orderBy("turn").drop("game_year")
    assert turns_df.collect() == [
        (1, 3, 1.0, -0.5),
        (2, 1, None, None),
        (3, 1, 1.0, 0.0),
        (4, 2, 1.5, 0.5),
    ]


def test_runs_lost_significance_scales_difference_from_league_by_team_standard_error(
    spark,
):
    games = [("A", 1.0), ("A", 3.0), ("B", 0.5), ("B", 0.5), ("C", 0.0)]
    runs_lost_df = create_dataframe(
        spark, games, pitching_team="string", runs_lost="double"
    )
    expected = [
        ("A", 2, 2.0, 1.0, 1.0),
        ("B", 2, 0.5, 0.0, None),
        ("C", 1, 0.0, None, None),
    ]
    assert sorted(managers.runs_lost_significance(runs_lost_df).collect()) == expected
    assert (
        managers.runs_lost_significance(runs_lost_df.filter("runs_lost > 9")).count()
        == 0
    )
