"""Percentile ranks for game metrics: the percentage of historical game totals that were worse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.functions.expressions import derive
from quickhook.operators.ranking import (
    histogram,
    merge_histograms,
    with_history_rank,
    with_history_rank_as_of,
)
from quickhook.sources.schemas import Schema, to_ddl
from quickhook.sources.tables import write_table

SUMMARY_SCHEMA: Schema = {"hundredths": "bigint", "n_totals": "bigint"}

_SHARE_GREATER_EXPR = "try_divide(100 * n_greater, n_history)"
_PERCENTILE_EXPR = f"CAST(rint({_SHARE_GREATER_EXPR}) AS INT)"


def build_histogram(totals: DataFrame) -> DataFrame:
    """Build a histogram of game totals that stays small as the history grows and still gives exact ranks."""
    return histogram(totals, "total")


def build_daily_histograms(totals: DataFrame) -> DataFrame:
    """Build one histogram of game totals per `game_date`."""
    return histogram(totals, "total", ["game_date"])


def write_histogram(
    totals: DataFrame, path: str, previous_path: str | None = None
) -> DataFrame:
    """Write the histogram of `totals`, merged with any earlier one at `previous_path`, which is left unchanged."""
    histogram_df = build_histogram(totals)
    if previous_path:
        histogram_df = merge_histograms(
            histogram_df,
            totals.sparkSession.read.schema(to_ddl(SUMMARY_SCHEMA)).parquet(
                previous_path
            ),
        )
    return write_table(histogram_df, path)


def with_percentile(game_metrics: DataFrame, histogram_df: DataFrame) -> DataFrame:
    """Add `share_greater`, the percentage of historical totals above `runs_lost`, and its rounded `percentile`."""
    return derive(
        with_history_rank(game_metrics, "runs_lost", histogram_df),
        share_greater=_SHARE_GREATER_EXPR,
        percentile=_PERCENTILE_EXPR,
    )


def with_percentile_as_of(
    game_metrics: DataFrame, daily_histograms: DataFrame
) -> DataFrame:
    """Add a point-in-time `percentile` that ranks each row against the totals up to its `game_date`."""
    return derive(
        with_history_rank_as_of(
            game_metrics, "runs_lost", daily_histograms, "game_date"
        ),
        percentile=_PERCENTILE_EXPR,
    )
