"""Compute rolling summaries by merging small aggregation states, so no task needs all of a window frame's values."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quickhook.functions.expressions import derive
from quickhook.operators.skew import block_rows
from quickhook.sources.schemas import Schema, to_ddl

_STATE_SCHEMA: Schema = {
    "series": "bigint",
    "day": "int",
    "part": "int",
    "state": "array<double>",
}
_STATE_ARROW_SCHEMA = pa.schema(
    zip(_STATE_SCHEMA, [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.float64())])
)


@dataclass(frozen=True)
class MergeableSummary:
    """A summary computed from a mergeable aggregation *state*, which is a fixed-length vector of floats.

    `start` builds a state from ascending values and their counts. `merge` combines a matrix of states, one per row,
    into a single state and must be order-independent. `finish` converts a state to the result.
    """

    start: Callable[[np.ndarray, np.ndarray], Sequence[float]]
    merge: Callable[[np.ndarray], Sequence[float]]
    finish: Callable[[Sequence[float]], float]

    def __call__(self, values: np.ndarray, counts: np.ndarray) -> float:
        return self.finish(self.start(values, counts))


def merge_frame_states(
    entries: DataFrame, parts: Sequence[MergeableSummary], preceding: int
) -> DataFrame:
    """Return a `result` per `series`, `day` and `part` (an index into `parts`) over that day and the `preceding` days.

    `entries` holds the count `n` of each `value` per series and day number. Each entry is processed once, in a chunk of
    at most one block. Chunk states are merged by day, so each frame reads only one state per day.
    """
    chunk_rows = block_rows(entries.sparkSession)

    def build_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series, days, values, counts = (
                column.to_numpy() for column in batch.columns
            )
            group_starts = np.flatnonzero(np.diff([series, days]).any(axis=0)) + 1
            chunk_bounds = [
                *np.union1d(group_starts, np.arange(0, len(batch), chunk_rows)),
                len(batch),
            ]
            yield _to_record_batch(
                [
                    (
                        series[start],
                        days[start],
                        part_idx,
                        part.start(values[start:end], counts[start:end]),
                    )
                    for start, end in pairwise(chunk_bounds)
                    for part_idx, part in enumerate(parts)
                ]
            )

    def merge_states(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (series, day, part_idx), acc = (field.as_py() for field in key), []
        for batch in batches:
            acc = [parts[part_idx].merge(np.array([*acc, *batch["state"].to_pylist()]))]
        yield _to_record_batch([(series, day, part_idx, *acc)])

    def finalise(part_indices: pa.Array, frames: pa.Array) -> pa.Array:
        row_parts = (parts[part_idx] for part_idx in part_indices.to_pylist())
        results = [
            part.finish(part.merge(np.array(states.as_py())))
            for part, states in zip(row_parts, frames)
        ]
        return pa.array(results, pa.float64())

    sorted_df = entries.select("series", "day", "value", "n").orderBy(
        "series", "day", "value"
    )
    daily_df = (
        sorted_df.mapInArrow(build_states, to_ddl(_STATE_SCHEMA))
        .groupBy("series", "day", "part")
        .applyInArrow(merge_states, to_ddl(_STATE_SCHEMA))
    )
    window = (
        f"OVER (PARTITION BY series, part ORDER BY day RANGE {preceding} PRECEDING)"
    )
    frames_df = derive(daily_df, states=f"collect_list(state) {window}")
    return frames_df.select(
        "series",
        "day",
        "part",
        F.arrow_udf(finalise, "double")("part", "states").alias("result"),
    )


def _to_record_batch(states: Sequence[tuple]) -> pa.RecordBatch:
    *keys, vectors = zip(*states)
    return pa.record_batch(
        [*map(list, keys), [np.asarray(vector, float) for vector in vectors]],
        schema=_STATE_ARROW_SCHEMA,
    )
