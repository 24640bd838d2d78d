"""Check mergeable and composite summaries against NumPy results over full window frames."""

import random
from datetime import date, timedelta

import numpy as np
import pytest

from quickhook.operators import day_frames
from quickhook.operators.day_frames import (
    CompositeSummary,
    summary_from_values,
    quantile,
    standard_deviation,
    summarise_last_days,
)
from quickhook.operators.frame_states import MergeableSummary
from quickhook.operators.skew import BLOCK_ROWS_SETTING
from quickhook.plans import form
from quickhook.reports.workload import speed_dips
from tests.support import (
    assert_same_rows,
    column,
    create_dataframe,
    get_physical_plan,
    settings,
)

FIRST_DAY = date(1969, 12, 20)

interquartile_range = CompositeSummary(
    lambda n, q1, q3: q3 - q1, [quantile(0.25), quantile(0.75)]
)
n_positive = MergeableSummary(
    lambda values, counts: [counts[values > 0].sum()],
    lambda states: states.sum(axis=0),
    sum,
)

# Each summary is paired with a reference implementation that takes all values in the window.
SUMMARIES = {
    "deviation": (standard_deviation, np.std),
    "n_positive": (n_positive, lambda values: np.sum(values > 0)),
    "lowest": (quantile(0), np.min),
    "ninth_decile": (quantile(0.9), lambda values: np.quantile(values, 0.9)),
    "highest": (quantile(1), np.max),
    "nested": (
        CompositeSummary(
            lambda n, iqr, stddev: (iqr + stddev) / n,
            [interquartile_range, standard_deviation],
        ),
        lambda values: (np.ptp(np.quantile(values, [0.25, 0.75])) + np.std(values))
        / len(values),
    ),
}


@pytest.mark.parametrize(("block", "preceding"), [(2, 0), (9, 5), (10_000, 30)])
def test_summaries_match_numpy_for_hot_and_regular_keys(spark, block, preceding):
    rng = random.Random(block)
    records = [
        (
            rng.choice((None, None, "a", "a", rng.choice("bcdefghijklmnopq"))),
            rng.choice(
                (None, *[FIRST_DAY + timedelta(day) for day in (*range(12), 33, 90)])
            ),
            rng.choice((None, 0.0, 5.0, rng.gauss(0, 3))),
        )
        for _ in range(700)
    ]
    df = create_dataframe(spark, records, part="string", state="date", series="double")
    summaries = {name: summary for name, (summary, _) in SUMMARIES.items()}
    with settings(spark, {BLOCK_ROWS_SETTING: block}):
        actual = summarise_last_days(
            df, ["part"], "state", "series", preceding, summaries
        ).collect()
    valid_records = [record for record in records if None not in record[1:]]
    assert len(actual) == len({record[:2] for record in valid_records})
    for row in actual:
        values = np.array(
            [
                x
                for key, day, x in valid_records
                if key == row.part and 0 <= (row.state - day).days <= preceding
            ]
        )
        assert [row[name] for name in SUMMARIES] == pytest.approx(
            [reference_fn(values) for _, reference_fn in SUMMARIES.values()]
        )


def test_skewed_day_is_aggregated_in_blocks_and_keeps_precision_with_large_offset(
    spark,
):
    max_block_size = MergeableSummary(
        lambda values, counts: [len(values)], lambda states: states.max(axis=0), max
    )
    summaries = {"deviation": standard_deviation, "largest_piece": max_block_size}
    df = spark.range(200_000).selectExpr(
        "7 AS key", "date_from_unix_date(int(id % 2)) AS day", "1e8 + sin(id) AS x"
    )
    with settings(spark, {BLOCK_ROWS_SETTING: 500}):
        last_row = (
            summarise_last_days(df, ["key"], "day", "x", 100, summaries)
            .orderBy("day")
            .collect()[-1]
        )
    assert (last_row.n_frame, last_row.largest_piece) == (200_000, 500)
    assert last_row.deviation == pytest.approx(
        np.sin(np.arange(200_000)).std(), rel=1e-7
    )


def test_non_mergeable_component_receives_all_window_values(spark):
    distinct_count = summary_from_values(lambda values: len(set(values)))
    summaries = {
        "mixed": CompositeSummary(
            lambda n, n_distinct, median: n_distinct + median,
            [distinct_count, day_frames.median],
        )
    }
    df = spark.range(99).selectExpr(
        "7 AS key", "DATE'2023-07-01' AS day", "id % 9 AS x"
    )
    with settings(spark, {BLOCK_ROWS_SETTING: 2}):
        assert column(
            summarise_last_days(df, ["key"], "day", "x", 3, summaries), "mixed"
        ) == [13]


def test_quantile_rejects_out_of_range_probability():
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantile(1.5)


def test_speed_dip_matches_hand_computed_values(spark):
    speeds = [(0, 96.0), (0, 96.0), (0, 96.0), (1, 92.0), (200, 95.0), (201, 95.0)]
    records = [
        (game_pk, FIRST_DAY + timedelta(day), speed)
        for game_pk, (day, speed) in enumerate(speeds)
    ]
    pitches_df = create_dataframe(
        spark, records * 2, game_pk="bigint", game_date="date", release_speed="double"
    )
    dips_df = speed_dips(
        pitches_df.selectExpr(
            "*", "1 at_bat_number", "1 pitch_number", "7 pitcher", "'FF' pitch_type"
        )
    )
    first_row, dip_row, *steady_rows = dips_df.orderBy("game_date").collect()
    assert dip_row[3:] == pytest.approx((1, 92, 4, 95, 3**0.5, 95, 96, -(3**0.5)))
    assert [row.z_score for row in (first_row, *steady_rows)] == [None] * 3


def test_speed_dips_match_sql_for_hot_keys(league, league_sql):
    with settings(league.spark, {BLOCK_ROWS_SETTING: 20}):
        dips_df = form.pitch_speed_dips(league.spark, league.folder)
    assert "MapInArrow" in get_physical_plan(dips_df)
    assert_same_rows(dips_df, league_sql.defined("pitch_speed_dips"))
