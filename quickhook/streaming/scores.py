"""Streaming job that scores pitching decisions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from quickhook.features import serving
from quickhook.features.handover import Continuation
from quickhook.features.plays import IS_PLAY_END, PLAY_INPUTS
from quickhook.features.slots import Staffs
from quickhook.functions.expressions import literal
from quickhook.jobs.handovers import Handovers
from quickhook.models.bundle import Models
from quickhook.scoring.figures import aggregate_game_metrics
from quickhook.scoring.regret import decisions
from quickhook.seasons import form_seasons_filter
from quickhook.session import run_concurrently
from quickhook.sources.feeds import Feeds, latest_day
from quickhook.sources.schemas import PITCH_KEY, Schema
from quickhook.streaming.job import StreamJob

GAME_METRICS_SCHEMA: Schema = {
    "game_id": "string",
    "game_pk": "bigint",
    "pitching_team": "string",
    "game_date": "date",
    "n_decisions": "bigint",
    "runs_lost": "decimal(18,2)",
}


@dataclass(frozen=True)
class TeamGameScores(StreamJob):
    """Maintains metrics per club and game for `season`, matching a batch run over the pitches received so far.

    A late-arriving pitch changes the form features of every later play, so metrics are recomputed from the earliest
    date it can affect, resuming from the latest state snapshot (handover) before that date. Rosters, clubs and aliases
    are static inputs from `feeds`.
    """

    feeds: Feeds
    models: Models
    season: int

    @cached_property
    def staffs(self) -> Staffs:
        """The pitching staffs, shared across all micro-batches."""
        return Staffs.of(serving.load_pitching_staff(self.feeds))

    def update(self, batch_df: DataFrame) -> None:
        pitches_table = self._seen_pitches(PLAY_INPUTS)
        days = pitches_table.merge(
            batch_df.filter(f"{IS_PLAY_END} AND {form_seasons_filter(self.season)}"),
            PITCH_KEY,
        )
        if not days:
            return
        self._handovers().discard_from(days[0])
        season_pitches = pitches_table.read_after(days[0] - timedelta(days=1)).filter(
            f"game_year = {self.season}"
        )
        if season_pitches.isEmpty() and self.current().isEmpty():
            return
        features = self._features_from(days[0])
        # New pitches affect earlier dates only when a player's first known form value is backfilled to those dates.
        start_date = min(
            days[0], features.first_day_awaiting_debuts(since=days[0]) or days[0]
        )
        if features.earlier and start_date <= features.earlier.day:
            features = self._features_from(start_date)
        candidates = features.candidates(hindsight=True).filter(
            f"game_date >= {literal(start_date)}"
        )
        # New pitches never remove a decision, so no partition needs truncating.
        game_metrics = aggregate_game_metrics(decisions(self.models.score(candidates)))
        run_concurrently(
            self.spark,
            lambda: self._table("figures", GAME_METRICS_SCHEMA).replace(game_metrics),
            lambda: self._handovers().advance(
                self.season, features, days[0], latest_day(features.plays)
            ),
        )

    def current(self) -> DataFrame:
        return self._table("figures", GAME_METRICS_SCHEMA).read()

    def _handovers(self) -> Handovers:
        return Handovers(self.spark, f"{self.folder}/handovers")

    def _features_from(self, start_date: date) -> Continuation:
        snapshot_date = self._handovers().latest_day(self.season, before=start_date)
        pitches = self._seen_pitches(PLAY_INPUTS).read_after(snapshot_date)
        snapshot = (
            self._handovers().read(snapshot_date, pitches) if snapshot_date else None
        )
        return Continuation.of(
            snapshot,
            self.feeds.using(pitches=pitches),
            self.season,
            "true",
            lambda: self.staffs,
        )
