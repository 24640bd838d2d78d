"""Count text events, such as words or byte n-grams, and sum event values per document.

The value table grows with the corpus and is too large to broadcast. Only the most frequent events, which cover nearly
all occurrences, are broadcast and looked up map-side. The remaining rare events are counted per text, shuffled and
joined, so nothing is pruned or approximated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quickhook.functions.expressions import aggregate, derive
from quickhook.llm.texts import (
    TEXT,
    TextBatch,
    to_list_array,
    to_struct_array,
    limit_arrow_batch_size,
    sizes_to_offsets,
    apply_text_kernel,
    sum_segments,
)
from quickhook.operators.lookup import broadcast_rows
from quickhook.operators.salting import salted_join
from quickhook.sources.scratch import checkpoint

# A task merges its buffered counts above this many rows, and flushes them to Spark if over half this many remain.
MAX_PENDING_COUNTS = 1 << 20

# Longer events are never broadcast, which bounds the broadcast size in bytes as well as rows.
FREQUENT_EVENT_BYTES = 64

# Integer events are first looked up in a hash table of 2^22 slots, using Fibonacci hashing.
SLOT_BITS = 22
FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class EventExtractor:
    """Extracts one type of event. `find` yields a batch's events in chunks, each paired with per-text offsets."""

    sql_type: str
    find: Callable[[TextBatch], Iterator[tuple[pa.Array, np.ndarray]]]


@dataclass(frozen=True)
class EventValues:
    """Maps events to values. `known` has columns `event`, `n` and `value`; `estimate` optionally scores unseen events."""

    events: EventExtractor
    known: DataFrame
    estimate: Callable[[DataFrame], DataFrame] | None = None


def count_events(docs: DataFrame, events: EventExtractor) -> DataFrame:
    """Return each distinct `event` in the corpus with its occurrence count `n`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for block in (
            block
            for batch in batches
            for block in TextBatch.of(batch.column(0)).blocks()
        ):
            for chunk, _ in events.find(block):
                pending.append(_count_distinct_events(chunk))
                if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                    pending = [_merge_counts(pending)]
                    if len(pending[0]) > MAX_PENDING_COUNTS // 2:
                        yield from pending.pop().to_batches()
        if pending:
            yield from _merge_counts(pending).to_batches()

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.selectExpr(f"{TEXT} AS text").mapInArrow(
        count_partition, f"event {events.sql_type}, n long"
    )
    return aggregate(partial_counts, ["event"], n="sum(n)")


def sum_event_values(docs: DataFrame, models: Mapping[str, EventValues]) -> DataFrame:
    """Return each document's `doc_id` and, per named model, a struct of `n_events`, `n_valued` and the `total` value.

    Texts are read once and are not shuffled.
    """
    sc = docs.sparkSession.sparkContext
    scorers = {
        name: _FrequentEventScorer(
            model.events, sc.broadcast(_collect_frequent_events(model.known))
        )
        for name, model in models.items()
    }
    field_template = "{} struct<n_events: bigint, n_rare: bigint, total: double, rare: array<struct<event: {}, n: int>>>"
    result_type = ", ".join(
        field_template.format(name, scorer.events.sql_type)
        for name, scorer in scorers.items()
    )
    scores = apply_text_kernel(
        lambda texts: to_struct_array(
            **{name: scorer(texts) for name, scorer in scorers.items()}
        ),
        result_type,
    )
    rows = docs.select("doc_id", scores.alias("found")).select("doc_id", "found.*")
    # Checkpoint to keep the generated row IDs stable. `doc_id` may be null or duplicated, so it can't be the join key.
    rows = checkpoint(derive(rows, place="monotonically_increasing_id()"))
    rare_totals = [
        _join_rare_event_values(rows, name, model) for name, model in models.items()
    ]
    total_exprs = [
        f"struct({name}.n_events, {name}.n_events - {name}.n_rare + coalesce({name}_valued, 0) AS n_valued,"
        f" {name}.total + coalesce({name}_total, 0) AS total) AS {name}"
        for name in models
    ]
    frequent_totals = derive(
        rows,
        **{
            name: f"struct({name}.n_events, {name}.n_rare, {name}.total)"
            for name in models
        },
    )
    return reduce(
        lambda left, right: left.join(right, "place", "left"),
        rare_totals,
        frequent_totals,
    ).selectExpr("doc_id", *total_exprs)


def _count_distinct_events(events: pa.Array) -> pa.Table:
    """Count occurrences of each event. Integers use sort-based aggregation, which beats hashing at high cardinality."""
    if events.type == pa.int64():
        return pa.table(
            list(np.unique(events.to_numpy(), return_counts=True)), ["event", "n"]
        )
    return pa.table(events.value_counts().flatten(), ["event", "n"])


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(counts)
    if combined["event"].type == pa.int64():
        events, n = (column.to_numpy() for column in combined.columns)
        order = np.argsort(events, kind="stable")
        events = events[order]
        group_starts = np.flatnonzero(np.diff(events, prepend=~events[:1]))
        return pa.table(
            {
                "event": events[group_starts],
                "n": np.add.reduceat(n[order], group_starts),
            }
        )
    summed = combined.group_by("event", use_threads=False).aggregate([("n", "sum")])
    return summed.select(["event", "n_sum"]).rename_columns(["event", "n"])


def _collect_frequent_events(known_events: DataFrame) -> pa.Table:
    """Collect the top events, most frequent last, using a histogram of counts to stay within the broadcast limit."""
    short_events = known_events.where(
        f"octet_length(string(event)) <= {FREQUENT_EVENT_BYTES}"
    )
    banded = derive(short_events, band="floor(8 * log2(n))")
    row_budget = broadcast_rows(known_events.sparkSession)
    min_band = None
    for band, n_events in sorted(
        aggregate(banded, ["band"], n_events="count(*)").collect(), reverse=True
    ):
        row_budget -= n_events
        min_band = band if row_budget >= 0 else min_band
    frequent_events = (
        banded.where(F.col("band") >= F.lit(min_band))
        .select("event", "value", "band")
        .toArrow()
    )
    return frequent_events.sort_by("band").drop_columns("band").combine_chunks()


@dataclass
class _FrequentEventScorer:
    """Sums the values of each text's frequent events and lists its rare events with their counts, once per chunk."""

    events: EventExtractor
    table: Broadcast

    def __call__(self, texts: TextBatch) -> pa.StructArray:
        n_events = 0
        n_rare = 0
        n_rare_entries = 0
        total = 0.0
        rare_chunks = []
        for chunk, offsets in self.events.find(texts):
            indices = self._places(chunk)
            misses = np.flatnonzero(indices < 0)
            text_ids = np.searchsorted(offsets, misses, side="right") - 1
            encoded = chunk.take(misses).dictionary_encode()
            pairs, counts = np.unique(
                text_ids << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            rare_chunks.append(
                to_struct_array(
                    event=encoded.dictionary.take(pairs & 0xFFFFFFFF),
                    n=counts.astype(np.int32),
                )
            )
            n_rare_entries = n_rare_entries + np.bincount(
                pairs >> 32, minlength=len(texts)
            )
            n_events = n_events + np.diff(offsets)
            n_rare = n_rare + np.bincount(text_ids, minlength=len(texts))
            total = total + sum_segments(self._values.take(indices), offsets)
        rare_by_text = to_list_array(
            pa.concat_arrays(rare_chunks), sizes_to_offsets(n_rare_entries)
        )
        return to_struct_array(
            n_events=n_events, n_rare=n_rare, total=total, rare=rare_by_text
        )

    def _places(self, events: pa.Array) -> np.ndarray:
        """Return each event's index in the broadcast table, or -1 if it is missing."""
        if events.type != pa.int64():
            encoded = events.dictionary_encode()
            indices = self._index.get_indexer(
                encoded.dictionary.to_numpy(zero_copy_only=False)
            )
            return indices.take(encoded.indices.to_numpy())
        keys, (hash_table, table_events) = events.to_numpy(), self._slots
        indices = hash_table.take(_hash_slots(keys))
        misses = np.flatnonzero(table_events.take(indices) != keys)
        indices[misses] = self._index.get_indexer(keys[misses])
        return indices

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.table.value["event"].to_numpy())

    @cached_property
    def _values(self) -> np.ndarray:
        """Event values, with a trailing 0 as the sentinel for index -1."""
        return np.append(self.table.value["value"].to_numpy(), 0.0)

    @cached_property
    def _slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The index of each hash slot's most frequent event (-1 if empty), and the events with a sentinel at index -1."""
        events = self._index.to_numpy()
        hash_table = np.full(1 << SLOT_BITS, -1, np.int32)
        hash_table[_hash_slots(events)] = np.arange(len(events))
        return hash_table, np.append(events, 0)


def _hash_slots(keys: np.ndarray) -> np.ndarray:
    return (
        keys.view(np.uint64) * FIBONACCI_HASH_MULTIPLIER >> np.uint64(64 - SLOT_BITS)
    ).view(np.int64)


def _join_rare_event_values(
    rows: DataFrame, name: str, model: EventValues
) -> DataFrame:
    """Sum rare event values per row. Skewed keys are salted, as an event rare in training may dominate scored texts."""
    occurrences = rows.selectExpr("place", f"inline({name}.rare)")
    values = model.known.select("event", "value")
    if model.estimate:
        unseen = checkpoint(
            occurrences.select("event").distinct().join(values, "event", "left_anti")
        )
        values = values.unionByName(model.estimate(unseen))
    matched = salted_join(occurrences, values, ["event"], spread="place").where(
        "value IS NOT NULL"
    )
    return aggregate(
        matched,
        ["place"],
        **{f"{name}_valued": "sum(n)", f"{name}_total": "sum(n * value)"},
    )
