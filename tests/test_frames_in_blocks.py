"""Tests for batched window aggregation over non-skewed keys."""

from datetime import date, timedelta

import numpy as np
import pytest

from quickhook.operators import day_frames
from tests.support import create_dataframe, get_physical_plan, settings


def test_windows_spanning_blocks_and_batches_match_brute_force_without_collect_list(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    keys, days, values = (
        rng.integers(3, size=400),
        rng.integers(-20, 20, size=400),
        rng.integers(9, size=400) / 2,
    )
    days = [date(1970, 1, 1) + timedelta(day) for day in days.tolist()]
    rows = [
        (["a", "b", None][key], day, value)
        for key, day, value in zip(keys, days, values.tolist())
    ]
    summaries = {
        "median": day_frames.median,
        "upper": day_frames.quantile(0.75),
        "span": day_frames.summary_from_values(np.ptp),
    }
    monkeypatch.setattr(day_frames, "ENTRIES_AT_ONCE", 30)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        df = create_dataframe(spark, rows, key="string", day="date", x="double")
        summary_df = day_frames.summarise_last_days(
            df, ["key"], "day", "x", 3, summaries
        )
        actual = summary_df.collect()
    assert "collect_list" not in get_physical_plan(summary_df) and len(actual) == len(
        {row[:2] for row in rows}
    )
    for key, day, *metrics in actual:
        day_values, window_values = (
            [x for k, d, x in rows if k == key and 0 <= (day - d).days <= lookback_days]
            for lookback_days in (0, 3)
        )
        expected = [
            len(day_values),
            np.mean(day_values),
            len(window_values),
            np.median(window_values),
            np.quantile(window_values, 0.75),
            np.ptp(window_values),
        ]
        assert metrics == pytest.approx(expected)
