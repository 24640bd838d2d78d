"""Exact ranking of two-decimal values against a history of unrounded totals.

A total exceeds such a value if and only if it still does when rounded up to two decimals. The history can therefore
be stored as a histogram with bins of width 0.01 without affecting the ranks. A histogram's size depends on the range
of the totals rather than the row count, and histograms merge by summing their counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive


def histogram(
    history: DataFrame, total_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Count non-null totals (`n_totals`) by `keys` and `hundredths`, the total rounded up to whole hundredths."""
    rounded = f"rint({total_col} * 100)"
    ceiling = f"CAST({rounded} AS BIGINT) + CAST({rounded} / 100 < {total_col} AS INT)"
    binned = derive(history.filter(f"{total_col} IS NOT NULL"), hundredths=ceiling)
    return aggregate(binned, [*keys, "hundredths"], n_totals="count(*)")


def merge_histograms(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two histograms by summing the counts in each bin."""
    bin_keys = [column for column in left.columns if column != "n_totals"]
    return aggregate(left.unionByName(right), bin_keys, n_totals="sum(n_totals)")


def with_history_rank(df: DataFrame, value_col: str, bins: DataFrame) -> DataFrame:
    """Add `n_history`, the number of totals in the histogram `bins`, and `n_greater`, the number above `value_col`."""
    df = _with_hundredths(df, value_col)
    grid = merge_histograms(bins, df.selectExpr("hundredths", "0L AS n_totals"))
    # Broadcast the grid to avoid a skewed join: values cluster in a few bins, and the grid has only one row per bin.
    return df.join(_ranks(grid, "").hint("broadcast"), "hundredths").drop("hundredths")


def with_history_rank_as_of(
    df: DataFrame, value_col: str, daily_bins: DataFrame, date_col: str
) -> DataFrame:
    """Add point-in-time ranks: like `with_history_rank`, but using only bins dated on or before each row's date.

    Each bin's cumulative count is forward-filled until it next changes. The size of the resulting grid is bounded by
    the date range and the range of the totals.
    """
    df = _with_hundredths(df, value_col)
    deltas = merge_histograms(
        daily_bins, df.selectExpr(date_col, "hundredths", "0L AS n_totals")
    )
    bin_window = f"OVER (PARTITION BY hundredths ORDER BY {date_col})"
    intervals = derive(
        derive(deltas, _end=f"max({date_col}) OVER ()"),
        n_totals=f"sum(n_totals) {bin_window}",
        _end=f"coalesce(date_sub(lead({date_col}) {bin_window}, 1), _end)",
    )
    grid = intervals.selectExpr(
        f"explode(sequence({date_col}, _end)) AS {date_col}", "hundredths", "n_totals"
    )
    return df.join(
        _ranks(grid, f"PARTITION BY {date_col}"), [date_col, "hundredths"]
    ).drop("hundredths")


def _with_hundredths(df: DataFrame, value_col: str) -> DataFrame:
    return derive(df, hundredths=f"CAST({value_col} * 100 AS BIGINT)")


def _ranks(grid: DataFrame, partition: str) -> DataFrame:
    """Compute rank counts per bin. The window scans only bins (100 per unit of range), never the raw totals."""
    window_prefix = (
        f"{partition} ORDER BY hundredths DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return derive(
        grid,
        n_history=f"sum(n_totals) OVER ({window_prefix} UNBOUNDED FOLLOWING)",
        n_greater=f"sum(n_totals) OVER ({window_prefix} CURRENT ROW) - n_totals",
    ).drop("n_totals")
