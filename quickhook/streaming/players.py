"""Streaming jobs that maintain one current record per player."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quickhook.features.form import PLAYER_FORM_PLAYS, SAMPLE_DAYS
from quickhook.features.plays import IS_PLAY_END, PLAY_ORDER, with_clean_clubs
from quickhook.features.rest import FULL_REST, outings
from quickhook.functions.expressions import aggregate, derive
from quickhook.sources.schemas import PITCH_KEY, PITCHES_SCHEMA, Schema
from quickhook.sources.tables import KeyedTable
from quickhook.streaming.job import StreamJob

CURRENT_ROSTER_SCHEMA: Schema = {
    "team_id": "bigint",
    "person_id": "bigint",
    "first_date": "date",
    "last_date": "date",
    "person_full_name": "string",
    "jersey_number": "string",
}

_RECENT_PLAY_COLUMNS = (*PLAY_ORDER, "woba_value")

PITCHER_FORM_SCHEMA: Schema = {
    "pitcher": "bigint",
    "last_game_date": "date",
    "pitcher_woba": "double",
    "pitcher_n_app": "bigint",
    "days_rest": "int",
    "recent_plays": f"array<struct<{', '.join(f'{name}: {PITCHES_SCHEMA[name]}' for name in _RECENT_PLAY_COLUMNS)}>>",
    "recent_outings": "array<struct<game_date: date, n_batters_day: bigint>>",
}


class RosterUpsert(StreamJob):
    """Maintains one record per club and player, with first and last roster dates and the latest name and jersey.

    Duplicates and arrival order don't affect these aggregates, so they use Spark's state store, one entry per record.
    """

    output_mode = "update"

    def source(self) -> DataFrame:
        records = aggregate(
            self._feed("active_rosters"),
            ["team_id", "person_id"],
            first_date="min(roster_date)",
            latest="max(struct(roster_date AS last_date, person_full_name, jersey_number))",
        )
        return records.selectExpr("team_id", "person_id", "first_date", "latest.*")

    def update(self, batch_df: DataFrame) -> None:
        self._records().upsert(batch_df)

    def current(self) -> DataFrame:
        records = self._records().read()
        latest_roster_dates = aggregate(
            records, ["team_id"], latest_list="max(last_date)"
        )
        return derive(
            records.join(latest_roster_dates, "team_id"),
            is_current="last_date = latest_list",
        ).drop("latest_list")

    def _records(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.folder}/roster",
            CURRENT_ROSTER_SCHEMA,
            ["team_id", "person_id"],
        )


@dataclass(frozen=True)
class PitcherForm(StreamJob):
    """Maintains each pitcher's form (rolling wOBA), sample size and days of rest as of their latest outing.

    Each record also stores the plays and daily counts in its two rolling windows, about 100 of each. A play that
    leaves a window never re-enters it, so a batch needs only this state and its own dates, not the full history.
    """

    aliases: DataFrame

    def update(self, batch_df: DataFrame) -> None:
        pitches_table = self._seen_pitches(
            ["pitcher", "home_team", "away_team", "woba_value"]
        )
        days = pitches_table.merge(
            with_clean_clubs(batch_df.filter(IS_PLAY_END), self.aliases), PITCH_KEY
        )
        plays = pitches_table.read(days)
        state_df = (
            self._records()
            .read()
            .join(plays.select("pitcher").distinct(), "pitcher", "left_semi")
        )
        form = _compute_form(
            plays.select("pitcher", *_RECENT_PLAY_COLUMNS).union(
                state_df.selectExpr("pitcher", "inline(recent_plays)")
            )
        )
        workload = _compute_workload(
            outings(plays).union(
                state_df.selectExpr("pitcher", "inline(recent_outings)")
            )
        )
        self._records().upsert(form.join(workload, "pitcher"))

    def current(self) -> DataFrame:
        return self._records().read().drop("recent_plays", "recent_outings")

    def _records(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/form", PITCHER_FORM_SCHEMA, ["pitcher"]
        )


def _compute_form(plays: DataFrame) -> DataFrame:
    """Return each pitcher's latest plays and their mean wOBA. Each task applies the rank limit before the shuffle."""
    order_by = ", ".join(f"{name} DESC" for name in PLAY_ORDER)
    ranked_plays = derive(
        plays, recency=f"dense_rank() OVER (PARTITION BY pitcher ORDER BY {order_by})"
    )
    recent_plays = ranked_plays.filter(f"recency <= {PLAYER_FORM_PLAYS + 1}").distinct()
    collect_expr = f"collect_list(struct({', '.join(_RECENT_PLAY_COLUMNS)}))"
    return aggregate(
        recent_plays,
        ["pitcher"],
        pitcher_woba="avg(woba_value)",
        recent_plays=collect_expr,
    )


def _compute_workload(batter_counts: DataFrame) -> DataFrame:
    """Return each pitcher's outings and workload in the sample window. Daily counts only grow, so the max is current."""
    daily_counts = aggregate(
        batter_counts, ["pitcher", "game_date"], n_batters_day="max(n_batters_day)"
    )
    counts_with_age = derive(
        daily_counts,
        age="datediff(max(game_date) OVER (PARTITION BY pitcher), game_date)",
    )
    return aggregate(
        counts_with_age.filter(f"age <= {SAMPLE_DAYS}"),
        ["pitcher"],
        last_game_date="max(game_date)",
        pitcher_n_app="sum(n_batters_day)",
        days_rest=f"least(min(nullif(age, 0)), {FULL_REST})",
        recent_outings="collect_list(struct(game_date, n_batters_day))",
    )
