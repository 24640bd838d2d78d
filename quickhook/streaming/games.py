"""Streaming jobs that process each game independently, so a micro-batch updates only the affected dates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quickhook.features.form import with_pitching_change
from quickhook.features.plays import (
    IS_PLAY_END,
    PLAY_INPUTS,
    PLAY_ORDER,
    plate_appearances,
    with_clean_clubs,
)
from quickhook.functions.expressions import aggregate, derive
from quickhook.functions.scalars import flag
from quickhook.reports.workload import pitcher_lines
from quickhook.session import run_concurrently
from quickhook.sources.schemas import (
    PITCH_KEY,
    PITCH_KEY_SCHEMA,
    PITCHES_SCHEMA,
    Schema,
)
from quickhook.streaming.job import StreamJob

PITCHER_LINES_SCHEMA: Schema = {
    "game_pk": "bigint",
    "pitcher": "bigint",
    "game_date": "date",
    "n_pitches": "bigint",
    "n_batters": "bigint",
    "pitcher_game_woba": "double",
    "runs_allowed": "bigint",
    "last_inning": "int",
}

PITCHING_CHANGES_SCHEMA: Schema = {
    **PITCH_KEY_SCHEMA,
    "game_date": "date",
    "game_id": "string",
    "pitching_team": "string",
    "pitcher": "bigint",
    "previous_pitcher": "bigint",
    "inning": "int",
    "state": "string",
    "score_diff": "int",
}

GAME_RESULTS_SCHEMA: Schema = {
    "game_pk": "bigint",
    "game_date": "date",
    "final_home_score": "int",
    "final_away_score": "int",
}

LABELLED_PLAYS_SCHEMA: Schema = {
    **PITCH_KEY_SCHEMA,
    **GAME_RESULTS_SCHEMA,
    "win": "int",
}


class PitchIngest(StreamJob):
    """Ingests the raw pitch history, storing each pitch exactly once."""

    def update(self, batch_df: DataFrame) -> None:
        self._seen_pitches(PITCHES_SCHEMA).merge(batch_df, PITCH_KEY)

    def current(self) -> DataFrame:
        return self._seen_pitches(PITCHES_SCHEMA).read()

    def games(self) -> DataFrame:
        """Return each game's stored pitch and plate appearance counts, and its first and last publication times."""
        return aggregate(
            self.current(),
            ["game_pk", "game_date"],
            n_pitches="count(*)",
            n_plate_appearances=f"count_if({IS_PLAY_END})",
            first_posted="min(posted_at)",
            last_posted="max(posted_at)",
        )


class PitcherLines(StreamJob):
    """Maintains each pitcher's stat line per game. A game resumed on a later date has partial aggregates per date."""

    def update(self, batch_df: DataFrame) -> None:
        pitches_table = self._seen_pitches(
            ["pitcher", "events", "inning", "woba_value", "bat_score", "post_bat_score"]
        )
        days = pitches_table.merge(batch_df, PITCH_KEY)
        self._table("lines", PITCHER_LINES_SCHEMA).replace(
            pitcher_lines(pitches_table.read(days))
        )

    def current(self) -> DataFrame:
        sum_exprs = {
            name: f"sum({name})"
            for name in ("n_pitches", "n_batters", "pitcher_game_woba", "runs_allowed")
        }
        daily_lines = self._table("lines", PITCHER_LINES_SCHEMA).read()
        return aggregate(
            daily_lines,
            ["game_pk", "pitcher"],
            **sum_exprs,
            last_inning="max(last_inning)",
        )


@dataclass(frozen=True)
class PitchingChanges(StreamJob):
    """Maintains the plays at which a club changed pitchers, correcting them when late-arriving rows fill a gap."""

    aliases: DataFrame

    def update(self, batch_df: DataFrame) -> None:
        pitches_table = self._seen_pitches(PLAY_INPUTS)
        days = pitches_table.merge(batch_df.filter(IS_PLAY_END), PITCH_KEY)
        columns = [
            *PLAY_ORDER,
            *(name for name in PITCHING_CHANGES_SCHEMA if name != "previous_pitcher"),
        ]
        plays = plate_appearances(
            with_clean_clubs(pitches_table.read(days), self.aliases), columns
        )
        # New rows can move a pitching change but never remove all of a day's changes, so no partition needs truncating.
        self._table("changes", PITCHING_CHANGES_SCHEMA).replace(
            with_pitching_change(plays).filter("new_pitcher = 1")
        )

    def current(self) -> DataFrame:
        return self._table("changes", PITCHING_CHANGES_SCHEMA).read().drop("game_date")


class ResultJoin(StreamJob):
    """Labels each play with its game's final score and winner, whether the play or the result arrives first."""

    def source(self) -> DataFrame:
        plays = (
            self._feed("pitches")
            .filter(IS_PLAY_END)
            .selectExpr(*PITCH_KEY, "game_date", "inning_topbot")
        )
        results = self._feed("game_schedule").selectExpr(
            "game_pk",
            "game_date",
            "teams_home_score AS final_home_score",
            "teams_away_score AS final_away_score",
        )
        return plays.unionByName(results.dropna(), allowMissingColumns=True)

    def update(self, batch_df: DataFrame) -> None:
        plays_table = self._seen_pitches(["inning_topbot"])
        results_table = self._archive("results", GAME_RESULTS_SCHEMA)
        play_days, result_days = run_concurrently(
            self.spark,
            lambda: plays_table.merge(
                batch_df.filter("final_home_score IS NULL"), PITCH_KEY
            ),
            lambda: results_table.merge(
                batch_df.filter("final_home_score IS NOT NULL"),
                ["game_pk", "game_date"],
            ),
        )
        days = sorted({*play_days, *result_days})
        joined_df = plays_table.read(days).join(
            results_table.read(days), ["game_pk", "game_date"]
        )
        # The home team pitches in the top of the inning, and a tie counts as an away win.
        labelled_df = derive(
            joined_df,
            win=flag("(inning_topbot = 'Top') = (final_home_score > final_away_score)"),
        )
        self._archive("labelled", LABELLED_PLAYS_SCHEMA).merge(
            labelled_df, PITCH_KEY, days
        )

    def current(self) -> DataFrame:
        return self._archive("labelled", LABELLED_PLAYS_SCHEMA).read()
