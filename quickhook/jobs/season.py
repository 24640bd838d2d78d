"""Batch-score a full season, for example to backfill after a model change."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from quickhook.features.plays import IS_PLAY_END
from quickhook.features.serving import season_candidates
from quickhook.functions.expressions import derive, literal
from quickhook.jobs.warehouse import DecisionTable, days_from
from quickhook.models.bundle import Models
from quickhook.scoring.figures import filter_discretionary_decisions
from quickhook.scoring.regret import decisions, compute_buckets_per_day
from quickhook.session import run_concurrently
from quickhook.sources.feeds import Feeds

# A model bundle, a factory called while the candidates are being built, or None to load the models from the feeds.
ModelSource = Models | Callable[[], Models] | None


def scored_candidates(
    feeds: Feeds, season: int, models: Models | None = None
) -> DataFrame:
    """Score every available candidate in `season` with `models`, defaulting to the models stored with the feeds."""
    candidates, bundle = _load_candidates_and_models(feeds, season, models)
    return bundle.score(candidates)


def season_decisions(
    feeds: Feeds, season: int, models: Models | None = None
) -> DataFrame:
    """Compute every decision in `season` from the raw feeds."""
    return decisions(scored_candidates(feeds, season, models))


def rescore_season(
    feeds: Feeds,
    season: int,
    history: DecisionTable,
    models: ModelSource = None,
    all_decisions: bool = True,
) -> None:
    """Rescore `season` and overwrite its decisions in `history`, leaving other seasons unchanged.

    If `all_decisions` is False, only discretionary decisions are written. This shifts the percentiles of any daily
    job that extends this history, because it ranks games against the totals of the stored decisions.
    """
    candidates, bundle = _load_candidates_and_models(feeds, season, models)
    buckets_per_day = compute_buckets_per_day(
        feeds["pitches"].filter(f"game_year = {season} AND {IS_PLAY_END}")
    )
    rescored = derive(
        decisions(bundle.score(candidates), buckets_per_day),
        release_name=literal(bundle.release_name),
    )
    season_dates = days_from(date(season, 1, 1), date(season, 12, 31))
    history.replace(
        rescored if all_decisions else filter_discretionary_decisions(rescored),
        season_dates,
    )


def _load_candidates_and_models(feeds: Feeds, season: int, models: ModelSource) -> list:
    get_models = (
        models if callable(models) else lambda: models or Models.from_feeds(feeds)
    )
    return run_concurrently(
        feeds.spark, lambda: season_candidates(feeds, season), get_models
    )
