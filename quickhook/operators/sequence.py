"""Row numbering and window functions for ordered data too large for one task.

Rows are numbered by a distributed sort. A trailing frame depends only on the immediately preceding rows,
so the sequence is split into overlapping blocks, each with a copy of the preceding rows it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive
from quickhook.operators.skew import Transform, block_rows
from quickhook.sources.scratch import checkpoint

# Windows used with `RowNumbering.in_blocks` must be partitioned by these columns.
BLOCK_KEY = ("_block", "_lane")


@dataclass(frozen=True)
class RowNumbering:
    """A row numbering: column `index` runs from 1 to `n_rows` without gaps, processed in `n_partitions` partitions."""

    index: str
    n_rows: int
    n_partitions: int

    def in_blocks(
        self,
        df: DataFrame,
        lookback: int,
        transform: Transform,
        lookahead: int = 0,
        beside: Sequence[DataFrame] = (),
    ) -> DataFrame:
        """Apply a window `transform` to overlapping blocks, then drop the overlap rows.

        Its windows may read at most `lookback` preceding and `lookahead` following rows.
        Blocks are partitioned round-robin, because hashing would give some tasks twice the average load.
        Each table in `beside` has the index and extra columns for every row, and is joined within each block.
        """
        block_size = max(
            min(block_rows(df.sparkSession), self.n_rows // self.n_partitions + 1),
            lookback,
            lookahead,
        )
        primary_block = f"{self.index} DIV {block_size}"
        target_blocks = f"sequence(({self.index} - {lookahead}) DIV {block_size}, ({self.index} + {lookback}) DIV {block_size})"

        def partition_by_block(table: DataFrame, block_expr: str) -> DataFrame:
            assigned = derive(
                derive(table, _block=block_expr),
                _lane=f"int(_block % {self.n_partitions})",
            )
            return assigned.repartitionById(self.n_partitions, "_lane")

        result = transform(partition_by_block(df, f"explode({target_blocks})")).filter(
            f"_block = {primary_block}"
        )
        for table in beside:
            result = result.join(
                partition_by_block(table, primary_block).hint("merge"),
                [*BLOCK_KEY, self.index],
                "left",
            )
        return result.drop(*BLOCK_KEY)

    def trailing_mean(
        self, value_expr: str, preceding: int, include_current: bool = True
    ) -> str:
        """Build the SQL for a rolling mean over up to `preceding` earlier rows and, optionally, the current row.

        For use with `in_blocks`. `value_expr` must never be null.
        The frame's sum is the difference of two running sums, so the cost doesn't grow with the frame's width.
        If the current row is excluded, the first row's mean is null.
        """
        window_spec = f"PARTITION BY {', '.join(BLOCK_KEY)} ORDER BY {self.index}"
        running_sum_prefix = f"sum({value_expr}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
        frame_end = "CURRENT ROW" if include_current else "1 PRECEDING"
        frame_sum = f"{running_sum_prefix} {frame_end}) - coalesce({running_sum_prefix} {preceding + 1} PRECEDING), 0)"
        return f"try_divide({frame_sum}, least({self.index} - 1, {preceding}) + {int(include_current)})"

    def with_trailing_mean(
        self,
        df: DataFrame,
        value_expr: str,
        preceding: int,
        output_col: str,
        include_current: bool = True,
    ) -> DataFrame:
        """Add the `trailing_mean` of `value_expr` as `output_col`."""
        mean_expr = self.trailing_mean(value_expr, preceding, include_current)
        return self.in_blocks(
            df, preceding, lambda blocks: derive(blocks, **{output_col: mean_expr})
        )


def number_rows(sorted_rows: DataFrame, index: str) -> tuple[DataFrame, RowNumbering]:
    """Add a global row number as column `index`. The input must be range-partitioned and sorted.

    The rows are checkpointed, which freezes the sort's partitioning and makes the result cheap to reuse.
    Only one count per partition is collected to the driver.
    """
    checkpointed = checkpoint(
        derive(
            sorted_rows,
            _part="spark_partition_id()",
            _id="monotonically_increasing_id()",
        )
    )
    partition_stats = aggregate(
        checkpointed, ["_part"], first_id="min(_id)", size="count(*)"
    ).collect()
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    n_rows = 0
    for partition_id, first_id, size in sorted(partition_stats):
        offsets[partition_id] = n_rows + 1 - first_id
        n_rows += size
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    numbered = checkpointed.selectExpr(
        "* EXCEPT (_part, _id)", f"_id + array({offsets_sql})[_part] AS {index}"
    )
    return numbered, RowNumbering(
        index,
        n_rows,
        max(len(offsets), checkpointed.sparkSession.sparkContext.defaultParallelism),
    )
