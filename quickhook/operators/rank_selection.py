"""Exact order statistics for data too large for one task, over a whole column or over trailing windows of days."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, cogroup, derive, is_in
from quickhook.operators.lookup import Lookup
from quickhook.operators.sequence import number_rows
from quickhook.operators.skew import block_rows
from quickhook.sources.scratch import checkpoint

_RANGE_KEY = ["series", "value_range"]
_PARTIAL_SUM_COLUMNS = ["series", "day", "span", "skipped", "end", "total"]


def exact_quantiles(
    df: DataFrame, value_expr: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return linearly interpolated quantiles of the non-null values, or None for each if there are no values.

    A distributed sort ranks the values, spreading ties across tasks. Only the values adjacent to each quantile are
    collected to the driver.
    """
    values = df.selectExpr(f"double({value_expr}) AS value").filter("value IS NOT NULL")
    checkpointed = checkpoint(derive(values, serial="monotonically_increasing_id()"))
    numbered, numbering = number_rows(checkpointed.orderBy("value", "serial"), "rank")
    if not numbering.n_rows:
        return [None] * len(probabilities)
    positions = 1 + np.array(probabilities) * (numbering.n_rows - 1)
    rank_filter = is_in("rank", map(int, {*np.floor(positions), *np.ceil(positions)}))
    return np.interp(
        positions,
        *zip(*sorted(numbered.filter(rank_filter).select("rank", "value").collect())),
    ).tolist()


def sum_of_ranks(values: np.ndarray, counts: np.ndarray, start: int, end: int) -> float:
    """Sum the values at zero-based ranks [`start`, `end`), given ascending `values` and their frequencies `counts`."""
    cumulative_counts = np.cumsum(counts)
    return values @ np.maximum(
        np.minimum(cumulative_counts, end)
        - np.maximum(cumulative_counts - counts, start),
        0,
    )


def frame_rank_means(
    value_counts: DataFrame, frames: DataFrame, preceding: int
) -> DataFrame:
    """Compute the `mean` of each rank span of each window frame, keyed by `series`, `day` and `span` index.

    `value_counts` holds the frequency `n` of each `value` per `series` and integer `day`. Each frame covers its own
    day and the `preceding` days, and lists its rank `spans` as (`skipped`, `end`) pairs.

    Each series is sorted by value across all days and split into block-sized ranges. A frame's count and sum per
    range are derived from daily aggregates. Cumulative counts then show which ranges a span covers fully and which
    only partially. Only the few partial ranges are scanned, each by one task for all frames, so a full frame is
    never materialized.
    """
    numbered, _ = number_rows(value_counts.orderBy("series", "value", "day"), "place")
    bucketed = derive(
        numbered, value_range=f"place DIV {block_rows(value_counts.sparkSession)}"
    )
    rank_offset = "sum(n) OVER (PARTITION BY series, day ORDER BY value_range) - n"
    frame_ranges = derive(
        _frames_by_range(bucketed, preceding), before=rank_offset
    ).join(frames, ["series", "day"])
    spans = frame_ranges.selectExpr(
        "* EXCEPT (spans)", "posexplode(spans) AS (span, ranks)"
    )
    clipped = derive(
        spans,
        skipped="greatest(ranks.skipped - before, 0)",
        end="least(ranks.end - before, n)",
    )
    overlaps = checkpoint(
        clipped.filter("skipped < end").selectExpr(
            *_PARTIAL_SUM_COLUMNS, "value_range", "end - skipped = n AS whole"
        )
    )
    partial_overlaps = Lookup.of(overlaps.filter("NOT whole"))

    def sum_partial_overlaps(requests: pa.Table, range_rows: pa.Table) -> pa.Table:
        values, counts, days = (
            column.to_numpy()
            for column in range_rows.sort_by("place").select(["value", "n", "day"])
        )
        totals = [
            sum_of_ranks(
                values, counts * ((day - preceding <= days) & (days <= day)), start, end
            )
            for day, start, end in zip(
                *(requests[name].to_numpy() for name in ("day", "skipped", "end"))
            )
        ]
        return requests.select(_PARTIAL_SUM_COLUMNS[:-1]).append_column(
            "total", pa.array(totals, pa.float64())
        )

    cogrouped = cogroup(
        partial_overlaps.rows,
        bucketed.join(partial_overlaps.sized(), _RANGE_KEY, "left_semi"),
        _RANGE_KEY,
    )
    full_range_sums = overlaps.filter("whole").select(*_PARTIAL_SUM_COLUMNS)
    range_sums = full_range_sums.union(
        cogrouped.applyInArrow(
            sum_partial_overlaps, full_range_sums.schema.toNullable()
        )
    )
    return aggregate(
        range_sums, ["series", "day", "span"], mean="sum(total) / sum(end - skipped)"
    )


def _frames_by_range(bucketed: DataFrame, preceding: int) -> DataFrame:
    """Compute the count `n` and sum `total` per value range for each day whose frame has values in that range."""
    daily = aggregate(
        bucketed, [*_RANGE_KEY, "day"], n="sum(n)", total="sum(n * value)"
    )
    window_spec = f"PARTITION BY {', '.join(_RANGE_KEY)} ORDER BY day"
    intervals = derive(
        daily, last_day=f"least(lead(day) OVER ({window_spec}) - 1, day + {preceding})"
    )
    gap_filled = intervals.selectExpr(
        *_RANGE_KEY, "n", "total", "posexplode(sequence(day, last_day)) AS (age, day)"
    )
    trailing_window = f"OVER ({window_spec} RANGE {preceding} PRECEDING)"
    return derive(
        gap_filled,
        **{
            name: f"sum(IF(age = 0, {name}, 0)) {trailing_window}"
            for name in ("n", "total")
        },
    ).drop("age")
