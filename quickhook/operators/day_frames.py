"""Compute arbitrary NumPy summary statistics per key over a rolling window of days."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quickhook.functions.expressions import aggregate, derive, project
from quickhook.operators.frame_states import MergeableSummary, merge_frame_states
from quickhook.operators.lookup import Lookup
from quickhook.operators.rank_selection import frame_rank_means, sum_of_ranks
from quickhook.operators.skew import block_rows
from quickhook.sources.scratch import checkpoint

# Takes a window frame's values in ascending order and the count of each entry. A value may appear in several entries.
Summary = Callable[[np.ndarray, np.ndarray], float]

# Each key's days are split into blocks of this many frame lengths, which separate tasks can process.
FRAMES_PER_BLOCK = 2

# Adjacent frames are sorted and summarised together in batches of about this many entries.
ENTRIES_AT_ONCE = 50_000


@dataclass(frozen=True)
class MeanOfRanks:
    """The mean of `values[start:end]` over ascending values, where `ranks(n)` returns the bounds for n values.

    Covers medians, trimmed means, quantiles and extrema, and can be computed without collecting a frame in one task.
    """

    ranks: Callable[[int], tuple[int, int]]

    def __call__(self, values: np.ndarray, counts: np.ndarray) -> float:
        start, end = self.span(int(counts.sum()))
        return sum_of_ranks(values, counts, start, end) / (end - start)

    def span(self, n_values: int) -> tuple[int, int]:
        """Return the rank range for `n_values`, raising `ValueError` if it is empty or out of bounds."""
        start, end = self.ranks(n_values)
        if not 0 <= start < end <= n_values:
            raise ValueError(
                f"the ranks {start} to {end} select nothing of {n_values} values, or too much"
            )
        return start, end


@dataclass(frozen=True)
class CompositeSummary:
    """Applies `function` to a frame's value count followed by the results of `parts`, which can be any summaries."""

    function: Callable[..., float]
    parts: Sequence[Summary]

    def __call__(self, values: np.ndarray, counts: np.ndarray) -> float:
        return self.function(
            int(counts.sum()), *(part(values, counts) for part in self.parts)
        )


def _moments(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the count, mean and sum of squared deviations. Unlike a raw sum of squares, these merge stably."""
    weighted_mean = values @ counts / counts.sum()
    return np.array(
        [counts.sum(), weighted_mean, (values - weighted_mean) ** 2 @ counts]
    )


def _merge_moments(states: np.ndarray) -> np.ndarray:
    counts, means, squared_deviations = states.T
    return _moments(means, counts) + [0, 0, squared_deviations.sum()]


mean = MeanOfRanks(lambda n: (0, n))
median = MeanOfRanks(lambda n: ((n - 1) // 2, n // 2 + 1))
standard_deviation = MergeableSummary(
    _moments, _merge_moments, lambda state: np.sqrt(state[2] / state[0])
)


def quantile(share: float) -> CompositeSummary:
    """Build a summary for the quantile at `share` (0 to 1), interpolating linearly between adjacent values."""
    if not 0 <= share <= 1:
        raise ValueError("a quantile's share lies between 0 and 1")

    def order_statistic(round_func: Callable[[float], float]) -> MeanOfRanks:
        return MeanOfRanks(
            lambda n: (rank := int(round_func(share * (n - 1))), rank + 1)
        )

    bounds = [order_statistic(np.floor), order_statistic(np.ceil)]
    return CompositeSummary(
        lambda n, lower, upper: lower + share * (n - 1) % 1 * (upper - lower), bounds
    )


def summary_from_values(function: Callable[[np.ndarray], float]) -> Summary:
    """Wrap a function of raw ascending values as a summary. The fully expanded frame must fit in memory."""
    return lambda values, counts: function(np.repeat(values, counts))


def summarise_last_days(
    df: DataFrame,
    key: Sequence[str],
    day: str,
    value: str,
    preceding: int,
    summaries: Mapping[str, Summary],
) -> DataFrame:
    """Return `n_day`, `day_mean`, `n_frame` and the `summaries` per `key` and `day`, ignoring null days and values.

    A frame covers the current day and the `preceding` days. Null keys are grouped like any other. Duplicate values
    per day are pre-aggregated before the shuffle. If every summary is a `MeanOfRanks`, a `MergeableSummary` or a
    `CompositeSummary` of those, hot keys (over one block of entries) have their frames computed across tasks.
    Any other function needs each frame in a single task.
    """
    valid_df = df.dropna(subset=[day]).filter(f"{value} IS NOT NULL")
    columns = {
        "key": f"struct({', '.join(key)})",
        "day": f"unix_date({day})",
        "value": f"double({value})",
    }
    entries = aggregate(
        project(valid_df, columns, **columns), list(columns), n="count(*)"
    )
    can_split = all(
        isinstance(part, MeanOfRanks | MergeableSummary)
        for part in _flatten_summaries(summaries.values())
    )
    result = (_split_by_size if can_split else _summarise_in_blocks)(
        entries, preceding, summaries
    )
    return result.selectExpr(
        "key.*",
        f"date_from_unix_date(day) AS {day}",
        "n_day",
        "day_mean",
        "n_frame",
        "results.*",
    )


def _flatten_summaries(summaries: Iterable[Summary]) -> Iterator[Summary]:
    for summary in summaries:
        yield from (
            _flatten_summaries(summary.parts)
            if isinstance(summary, CompositeSummary)
            else [summary]
        )


def _evaluate_summary(
    summary: Summary, n_values: int, part_results: Mapping[Summary, float]
) -> float:
    if isinstance(summary, CompositeSummary):
        return summary.function(
            n_values,
            *(
                _evaluate_summary(part, n_values, part_results)
                for part in summary.parts
            ),
        )
    return part_results[summary]


def _split_by_size(
    entries: DataFrame, preceding: int, summaries: Mapping[str, Summary]
) -> DataFrame:
    entries = checkpoint(entries)
    hot_keys = aggregate(entries, ["key"], size="count(*)").filter(
        f"size > {block_rows(entries.sparkSession)}"
    )
    hot_key_lookup = Lookup.of(
        hot_keys.selectExpr("key", "monotonically_increasing_id() AS series")
    )
    if not hot_key_lookup.n_rows:
        return _summarise_in_blocks(entries, preceding, summaries)
    tagged_df = hot_key_lookup.attach(entries, ["key"], spread="day, value")
    regular_results = _summarise_in_blocks(
        tagged_df.filter("series IS NULL"), preceding, summaries
    )
    hot_results = _summarise_distributed(
        tagged_df.filter("series IS NOT NULL"), preceding, summaries
    )
    return regular_results.union(hot_results.select(*regular_results.columns))


def _summarise_in_blocks(
    entries: DataFrame, preceding: int, summaries: Mapping[str, Summary]
) -> DataFrame:
    """Summarise blocks sorted by day. Each frame is a contiguous slice, so Spark need not copy entries per frame."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for blocks in _iter_complete_blocks(batches):
            yield from _summarise_blocks(blocks, preceding, summaries).to_batches()

    size = FRAMES_PER_BLOCK * (preceding + 1)
    exploded_df = derive(
        entries,
        block=f"explode(sequence(floor(day / {size}), floor((day + {preceding}) / {size})))",
    )
    start_flag = "row_number() OVER (PARTITION BY xxhash64(key, block), key, block ORDER BY day) = 1 AS opens_block"
    sorted_df = exploded_df.selectExpr(
        "key", "day", "value", "n", start_flag, f"block = floor(day / {size}) AS is_own"
    )
    ddl = f"day int, n_day bigint, day_mean double, n_frame bigint, results struct<{_result_schema(summaries)}>"
    return sorted_df.mapInArrow(
        summarise_partition,
        StructType([entries.schema["key"], *StructType.fromDDL(ddl)]),
    )


def _iter_complete_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables that are split only at block boundaries."""
    buffer = []
    for batch in batches:
        if len(
            block_starts := np.flatnonzero(
                batch["opens_block"].to_numpy(zero_copy_only=False)
            )
        ):
            if buffer or block_starts[-1]:
                yield pa.Table.from_batches([*buffer, batch.slice(0, block_starts[-1])])
            buffer, batch = [], batch.slice(block_starts[-1])
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _summarise_blocks(
    blocks: pa.Table, preceding: int, summaries: Mapping[str, Summary]
) -> pa.Table:
    """Return one summary row per day in each block, excluding lookback days copied from the previous block."""
    days, values, counts, is_block_start, is_own = (
        column.to_numpy() for column in blocks.columns[1:]
    )
    # Offset the blocks along one time axis, with gaps wide enough that no frame spans two of them.
    times = (
        np.cumsum(is_block_start) * (int(days.max()) - int(days.min()) + preceding + 1)
        + days
    )
    day_idx = np.flatnonzero(is_day_start := np.diff(times, prepend=times[0] - 1) > 0)
    daily_sums = np.add.reduceat(counts, day_idx), np.bincount(
        np.cumsum(is_day_start) - 1, values * counts
    )
    n_day, total = (sums[is_own[day_idx]] for sums in daily_sums)
    day_idx, cum_counts = day_idx[is_own[day_idx]], np.append(0, np.cumsum(counts))
    starts = np.searchsorted(times, times[day_idx] - preceding)
    ends = np.searchsorted(times, times[day_idx], "right")
    value_order = np.argsort(values, kind="stable")
    sizes = cum_counts[ends] - cum_counts[starts]
    ranks = np.argsort(value_order)
    results = np.empty((len(summaries), len(day_idx)))
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(ends - starts) // ENTRIES_AT_ONCE, prepend=-1)
    )
    for batch in starmap(slice, pairwise([*batch_starts, len(day_idx)])):
        lengths = ends[batch] - starts[batch]
        offsets = np.cumsum(lengths) - lengths
        frame_keys = np.repeat(np.arange(len(lengths)) * len(values), lengths)
        entry_idx = np.arange(len(frame_keys)) + np.repeat(
            starts[batch] - offsets, lengths
        )
        order = value_order[np.sort(frame_keys + ranks[entry_idx]) - frame_keys]
        for result, summary in zip(results, summaries.values()):
            result[batch] = _summarise_frames(
                summary, values[order], counts[order], offsets, sizes[batch]
            )
    columns = {
        "key": blocks["key"].take(day_idx),
        "day": days[day_idx],
        "n_day": n_day,
        "day_mean": total / n_day,
    }
    return pa.table(
        columns
        | {
            "n_frame": sizes,
            "results": pa.StructArray.from_arrays(list(results), list(summaries)),
        }
    )


def _summarise_frames(
    summary: Summary,
    values: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
):
    """Evaluate `summary` on concatenated frames of ascending entries, starting at `offsets` with `sizes` values each."""
    if isinstance(summary, CompositeSummary):
        part_results = [
            _summarise_frames(part, values, counts, offsets, sizes)
            for part in summary.parts
        ]
        return list(map(summary.function, sizes.tolist(), *part_results))
    bounds = pairwise([*offsets.tolist(), len(values)])
    if not isinstance(summary, MeanOfRanks):
        return [summary(values[start:end], counts[start:end]) for start, end in bounds]
    unique_sizes, inverse = np.unique(sizes, return_inverse=True)
    spans = np.array([summary.span(size) for size in unique_sizes.tolist()])[inverse].T
    rank_start, rank_end = np.repeat(
        spans + np.cumsum(sizes) - sizes, np.diff(offsets, append=len(values)), axis=1
    )
    cum_counts = np.cumsum(counts)
    weights = np.maximum(
        np.minimum(cum_counts, rank_end) - np.maximum(cum_counts - counts, rank_start),
        0.0,
    )
    totals = [values[start:end].dot(weights[start:end]) for start, end in bounds]
    return totals / (spans[1] - spans[0])


def _summarise_distributed(
    entries: DataFrame, preceding: int, summaries: Mapping[str, Summary]
) -> DataFrame:
    """Compute each distinct base summary once, without collecting any frame in one task, and combine the results."""
    distinct = dict.fromkeys(_flatten_summaries(summaries.values()))
    rank_based, mergeable = (
        [part for part in distinct if isinstance(part, kind)]
        for kind in (MeanOfRanks, MergeableSummary)
    )

    def combine_results(sizes: pa.Array, parts: pa.Array) -> pa.Array:
        results = np.empty((len(summaries), len(sizes)))
        for i, (size, values) in enumerate(
            zip(sizes.to_pylist(), parts.to_numpy(zero_copy_only=False))
        ):
            part_results = dict(zip([*rank_based, *mergeable], values))
            results[:, i] = [
                _evaluate_summary(summary, size, part_results)
                for summary in summaries.values()
            ]
        return pa.StructArray.from_arrays(list(results), list(summaries))

    n_frame = f"sum(n_day) OVER (PARTITION BY series ORDER BY day RANGE {preceding} PRECEDING)"
    days = checkpoint(
        derive(_aggregate_daily(entries, series="max(series)"), n_frame=n_frame)
    )
    part_dfs = (
        [_compute_rank_means(entries.drop("key"), days, rank_based, preceding)]
        if rank_based
        else []
    )
    if mergeable:
        part_dfs.append(
            derive(
                merge_frame_states(entries, mergeable, preceding),
                part=f"part + {len(rank_based)}",
            )
        )
    sorted_results = "sort_array(collect_list(struct(part, result))).result"
    daily_parts = aggregate(
        reduce(DataFrame.union, part_dfs), ["series", "day"], parts=sorted_results
    )
    results = F.arrow_udf(combine_results, _result_schema(summaries))(
        "n_frame", "parts"
    )
    return days.join(daily_parts, ["series", "day"]).withColumn("results", results)


def _compute_rank_means(
    entries: DataFrame, days: DataFrame, parts: Sequence[MeanOfRanks], preceding: int
) -> DataFrame:
    """Derive each part's rank range from the frame size, and compute the means of only those ranges."""

    def compute_spans(sizes: pa.Array) -> pa.Array:
        bounds = [[part.span(size) for part in parts] for size in sizes.to_pylist()]
        return pa.array(
            bounds, pa.list_(pa.struct({"skipped": pa.int64(), "end": pa.int64()}))
        )

    spans_col = F.arrow_udf(
        compute_spans, "array<struct<skipped: bigint, end: bigint>>"
    )("n_frame").alias("spans")
    means = frame_rank_means(
        entries, days.select("series", "day", spans_col), preceding
    )
    return means.withColumnsRenamed({"span": "part", "mean": "result"})


def _result_schema(summaries: Mapping[str, Summary]) -> str:
    return ", ".join(f"{name} double" for name in summaries)


def _aggregate_daily(df: DataFrame, **extra_aggs: str) -> DataFrame:
    return aggregate(
        df,
        ["key", "day"],
        n_day="sum(n)",
        day_mean="sum(value * n) / sum(n)",
        **extra_aggs,
    )
