"""Arbitrary aggregates over trailing row-based or date-based window frames, with one time series per key.

An aggregate is any SQL call such as `avg(x)`, including aggregate pandas UDFs registered with `spark.udf.register`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quickhook.functions.expressions import aggregate, derive
from quickhook.operators.lookup import Lookup
from quickhook.operators.sequence import BLOCK_KEY, number_rows
from quickhook.operators.skew import Transform, apply_with_skew_handling


@dataclass(frozen=True)
class LastRows:
    """A frame that applies `function` to the `preceding` rows and, optionally, the current row."""

    function: str
    preceding: int
    include_current: bool = True


@dataclass(frozen=True)
class LastDays:
    """A frame that applies `function` to the `preceding` days and, optionally, all rows on the current row's date.

    `combine` optionally names the aggregate that merges daily partial results: "sum" for a count or a sum, "max" for
    a maximum. A hot key's rows are then processed once, instead of once per frame that contains them.
    """

    function: str
    preceding: int
    include_current: bool = True
    combine: str | None = None


@dataclass(frozen=True)
class LaterRow:
    """`lead(value, offset)`: `value` from the row that evicts the current row from a window of `offset` rows."""

    value: str
    offset: int


Frame = LastRows | LastDays | LaterRow


@dataclass(frozen=True)
class Series:
    """A time series partitioned by `key`, ordered by the date column `day` and then by `order`.

    Null is treated like any other key. Rows with a null date sort first, and their date-based frames contain only
    null-dated rows. The keys in `hot` (see `find_hot_keys`) are distributed across many tasks, which affects the plan,
    never the result.
    """

    key: str
    day: str
    order: Sequence[str] = ()
    hot: Lookup | None = None

    def with_trailing(
        self,
        df: DataFrame,
        post_transform: Transform = lambda df: df,
        /,
        **frames: Frame,
    ) -> DataFrame:
        """Add one column per frame. If there are hot keys, `df` is scanned twice.

        `post_transform` is an additional per-key step. It runs while non-skewed rows are still partitioned by key.
        """
        return apply_with_skew_handling(
            df,
            self.key,
            self.hot,
            lambda regular_df: post_transform(
                self._windows(regular_df, [self.key], frames)
            ),
            lambda skewed_df: post_transform(self._split(skewed_df, frames)),
        )

    def _windows(
        self, df: DataFrame, partition: Sequence[str], frames: Mapping[str, Frame]
    ) -> DataFrame:
        def build_window_expr(frame: Frame) -> str:
            frame_type, tiebreakers = (
                ("RANGE", ()) if isinstance(frame, LastDays) else ("ROWS", self.order)
            )
            order_by = ", ".join([f"unix_date({self.day})", *tiebreakers])
            window_spec = f"PARTITION BY {', '.join(partition)} ORDER BY {order_by}"
            if isinstance(frame, LaterRow):
                return f"lead({frame.value}, {frame.offset}) OVER ({window_spec})"
            window_prefix = f"{frame.function} OVER ({window_spec} {frame_type} BETWEEN"
            frame_end = "CURRENT ROW" if frame.include_current else "1 PRECEDING"
            if isinstance(frame, LastDays) and frame.function == "count(*)":
                # Spark recomputes a sliding frame whenever it moves. Two running counts each read a row only once.
                expired_count = f"{window_prefix} UNBOUNDED PRECEDING AND {frame.preceding + 1} PRECEDING)"
                return f"{window_prefix} UNBOUNDED PRECEDING AND {frame_end}) - IF({self.day} IS NULL, 0, {expired_count})"
            return f"{window_prefix} {frame.preceding} PRECEDING AND {frame_end})"

        return derive(
            df, **{name: build_window_expr(frame) for name, frame in frames.items()}
        )

    def _split(self, df: DataFrame, frames: Mapping[str, Frame]) -> DataFrame:
        row_frames = {
            name: frame
            for name, frame in frames.items()
            if not isinstance(frame, LastDays)
        }
        day_frames = {
            name: frame for name, frame in frames.items() if isinstance(frame, LastDays)
        }
        result = df
        if row_frames:
            df, numbering = number_rows(
                df.orderBy(self.key, self.day, *self.order), "_place"
            )
            lookback = max(
                (
                    frame.preceding
                    for frame in row_frames.values()
                    if isinstance(frame, LastRows)
                ),
                default=0,
            )
            lookahead = max(
                (
                    frame.offset
                    for frame in row_frames.values()
                    if isinstance(frame, LaterRow)
                ),
                default=0,
            )
            apply_windows = partial(
                self._windows, partition=[*BLOCK_KEY, self.key], frames=row_frames
            )
            result = numbering.in_blocks(df, lookback, apply_windows, lookahead).drop(
                "_place"
            )
        if combinable := {
            name: frame for name, frame in day_frames.items() if frame.combine
        }:
            result = self._joined(result, self._from_daily_values(df, combinable))
        for name in [name for name in day_frames if name not in combinable]:
            result = self._joined(
                result, self._frame_by_frame(df, name, day_frames[name])
            )
        return result

    def _joined(self, df: DataFrame, daily_df: DataFrame) -> DataFrame:
        """Join `daily_df` on key and day, wrapped in a struct to make the join null-safe."""
        join_key = f"struct({self.key}, {self.day})"
        daily_lookup = Lookup.of(
            derive(daily_df, _key_day=join_key).drop(self.key, self.day)
        )
        return daily_lookup.attach(
            derive(df, _key_day=join_key), ["_key_day"], spread="*"
        ).drop("_key_day")

    def _from_daily_values(
        self, df: DataFrame, frames: Mapping[str, LastDays]
    ) -> DataFrame:
        daily_df = aggregate(
            df,
            [self.key, self.day],
            **{name: frame.function for name, frame in frames.items()},
        )
        combine_frames = {
            name: LastDays(f"{f.combine}({name})", f.preceding, f.include_current)
            for name, f in frames.items()
        }
        return self._windows(daily_df, [self.key], combine_frames)

    def _frame_by_frame(self, df: DataFrame, name: str, frame: LastDays) -> DataFrame:
        """Aggregate each day's frame as a separate group. Built-in aggregates combine map-side before the shuffle."""
        frame_keys = df.selectExpr(
            f"struct({self.key}, {self.day} AS _frame_day) AS _frame"
        ).distinct()
        frame_day_expr = f"explode_outer(sequence({self.day}, date_add({self.day}, {frame.preceding})))"
        exploded = derive(
            derive(df, _frame_day=frame_day_expr),
            _frame=f"struct({self.key}, _frame_day)",
        )
        frame_rows = (
            exploded
            if frame.include_current
            else exploded.where(f"coalesce(_frame_day > {self.day}, true)")
        )
        aggregated = derive(
            aggregate(frame_rows, ["_frame"], **{name: frame.function}),
            _has_rows="true",
        )
        # Get the result for an empty frame by evaluating a single dated row. Only frames that exclude the current day
        # can be empty, and such a frame is always empty for a single row.
        default_row = self._windows(
            df.dropna(subset=[self.day]).limit(1), [self.key], {name: frame}
        ).first()
        value = F.when(F.col("_has_rows"), F.col(name)).otherwise(
            F.lit(default_row and default_row[name])
        )
        return (
            frame_keys.join(aggregated, "_frame", "left")
            .select("_frame.*", value)
            .toDF(self.key, self.day, name)
        )
