"""Pitcher rest and recent workload features.

Except where a skew-aware `Series` is used, these windows run over day-level rather than play-level rows.
The number of calendar days bounds their size, even for a hot ID shared by many pitchers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive
from quickhook.operators.trailing import LastDays, Series

# Cap on days of rest, and the lookback period in days for recent workload.
FULL_REST = 5

# Days since the last outing and the number of recent outings, derived from the `rest_frames` columns.
REST_FEATURES = {
    "days_rest": f"coalesce(datediff(game_date, recent_outing), {FULL_REST})",
    "n_games_last_5": "coalesce(bit_count(recent_days), 0)",
}

_PERSON_DAYS = Series("person_id", "game_date")


def rest_frames(pitched_condition: str = "true") -> dict[str, LastDays]:
    """Return trailing window aggregates over rows matching `pitched_condition`, excluding the current day."""
    outing_date = f"IF({pitched_condition}, game_date, NULL)"
    # Map each day in the window frame to its own bit, so a day with multiple rows counts once.
    day_bit = f"shiftleft(1, pmod(unix_date({outing_date}), {FULL_REST}))"
    return {
        "recent_outing": LastDays(
            f"max({outing_date})", FULL_REST, include_current=False, combine="max"
        ),
        "recent_days": LastDays(
            f"bit_or({day_bit})", FULL_REST, include_current=False, combine="bit_or"
        ),
    }


def outings(plays: DataFrame) -> DataFrame:
    """Aggregate plays by pitcher and date, with the play count as `n_batters_day`."""
    return aggregate(plays, ["pitcher", "game_date"], n_batters_day="count(*)")


def pitcher_rest(plays: DataFrame) -> DataFrame:
    """Return each outing with `days_rest` since the previous one and the recent outing count `n_games_last_5`."""
    frames = rest_frames()
    return derive(
        Series("pitcher", "game_date").with_trailing(outings(plays), **frames),
        **REST_FEATURES,
    ).drop(*frames)


def with_carried_rest(person_days: DataFrame) -> DataFrame:
    """Forward-fill rest features and `outing_date` from the person's latest outing on or before each row's date.

    The input needs `person_id`, `game_date` and a boolean `pitched`, and may have multiple rows per day. These are
    the values passed to the models. A person with no outings yet is treated as fully rested.
    """

    def forward_fill(expression: str) -> str:
        return f"last(IF(pitched, {expression}, NULL), true) {_cumulative_day_window('CURRENT ROW')}"

    return derive(
        _PERSON_DAYS.with_trailing(person_days, **rest_frames("pitched")),
        outing_date=forward_fill("game_date"),
        days_rest=f"coalesce({forward_fill(REST_FEATURES['days_rest'])}, {FULL_REST})",
        n_games_last_5=f"coalesce({forward_fill(REST_FEATURES['n_games_last_5'])}, 0)",
    )


def staff_rest(staff: DataFrame, plays: DataFrame) -> DataFrame:
    """Add each person's actual rest and recent workload to `staff`, as of the start of the roster date."""
    roster_days = staff.selectExpr(
        "person_id", "roster_date AS game_date", "0 AS n_batters"
    )
    batters_faced = plays.selectExpr(
        "pitcher AS person_id", "game_date", "1 AS n_batters"
    )
    daily_workload = _PERSON_DAYS.with_trailing(
        aggregate(
            roster_days.unionByName(batters_faced),
            ["person_id", "game_date"],
            n_batters="sum(n_batters)",
        ),
        **rest_frames("n_batters > 0"),
        recent_batters=LastDays("sum(n_batters)", FULL_REST, include_current=False),
    )
    daily_rest = daily_workload.selectExpr(
        "person_id",
        "game_date AS roster_date",
        f"max(IF(n_batters > 0, game_date, NULL)) {_cumulative_day_window('1 PRECEDING')} AS last_outing",
        *[f"{expression} AS {name}" for name, expression in REST_FEATURES.items()],
        "coalesce(recent_batters, 0) AS n_batters_last_5",
    )
    return staff.join(daily_rest, ["person_id", "roster_date"])


def _cumulative_day_window(end: str) -> str:
    return f"OVER (PARTITION BY person_id ORDER BY unix_date(game_date) RANGE BETWEEN UNBOUNDED PRECEDING AND {end})"
