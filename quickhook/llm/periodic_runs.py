"""Detect consecutively repeated passages, such as those produced by a looping generator or a broken template.

A *run* is a maximal periodic span of words that meets a minimum length and repeat count. Every word in a run occurs
at least once per repeat, so a word that is rarer than that within a segment cannot be part of a run. Splitting the
segment at such words makes more words rare, and ordinary prose is pruned entirely within a few iterations. Only the
segments that cannot be split further are scanned for periods, by testing every lag.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quickhook.llm.texts import (
    TextBatch,
    TokenizedTexts,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    apply_text_kernel,
    offsets_to_segment_ids,
    sum_segments,
)

RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"

# Search each new segment for rare words from both ends with an exponentially growing radius. This keeps the cost of
# a split roughly proportional to its smaller side, even if only one word is pruned per iteration.
INITIAL_SEARCH_RADIUS = 32
SEARCH_RADIUS_GROWTH = 8


def find_runs(docs: DataFrame, min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs` (sorted by start, then period) and the `collapsed` text for each row.

    Words are split on ASCII whitespace and indexed from 0. Each run has a `start`, its smallest `period` and a
    `length` of at least `min_words` words and `min_repeats` periods. All runs are found regardless of text length,
    including overlapping and nested ones. Collapsing removes the words after the first period of each run and joins
    the rest with spaces. Null and empty texts have no runs and collapse to an empty string. Requires no shuffle.
    """
    return docs.select(
        "doc_id", RunFinder(min_words, min_repeats).column().alias("found")
    ).select("doc_id", "found.*")


def collapse_runs(
    docs: DataFrame,
    min_words: int = 24,
    min_repeats: int = 3,
    keep_layout: bool = False,
) -> DataFrame:
    """Collapse the runs in `text`, preserving all other columns. Texts without runs, including nulls, are unchanged.

    With `keep_layout`, only dropped words and their leading whitespace are removed, so line breaks and indentation
    elsewhere are preserved.
    """
    finder = RunFinder(min_words, min_repeats, keep_layout)
    runs_df = docs.select(F.struct("*").alias("whole"), finder.column().alias("found"))
    text_col = F.expr("IF(size(found.runs) > 0, found.collapsed, whole.text)")
    return runs_df.select(
        F.col("whole").withField("text", text_col).alias("whole")
    ).select("whole.*")


def most_repeated_run(runs_expr: str) -> str:
    """Return SQL for the first run with the highest length/period ratio (compared exactly), or null if none exist."""
    has_more_repeats = "run.length * best.period > best.length * run.period"
    return f"aggregate({runs_expr}, get({runs_expr}, 0), (best, run) -> IF({has_more_repeats}, run, best))"


@dataclass(frozen=True)
class RunFinder:
    """Kernel that finds and collapses runs in a batch of texts, using a flat array of word IDs."""

    min_words: int
    min_repeats: int
    keep_layout: bool = False

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError("a run has at least one word and two periods")

    def column(self) -> Column:
        """Return a struct column of `n_words`, `runs` and `collapsed`, computed from the `text` column."""
        return apply_text_kernel(
            self, f"n_words bigint, runs {RUNS_TYPE}, collapsed string"
        )

    def __call__(self, texts: TextBatch) -> pa.StructArray:
        words = texts.words()
        ids = words.strings.distinct()[1].astype(np.int64)
        start, end, period = self.scan_lags(
            ids, *self.stable_segments(ids, words.bounds)
        )
        keep_mask = _uncovered_mask(start + period, end, len(ids))
        run_offsets = np.searchsorted(start, words.bounds)
        runs = to_struct_array(
            start=start - words.bounds[offsets_to_segment_ids(run_offsets)],
            length=end - start,
            period=period,
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            runs=to_list_array(runs, run_offsets),
            collapsed=(
                _remove_words(texts, words, ~keep_mask)
                if self.keep_layout
                else _joined(words, keep_mask)
            ),
        )

    def stable_segments(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split the texts at rare words until no segment contains one, and return the segment starts and ends."""
        occurrences = _Occurrences(ids, self.min_repeats)
        segments = np.stack([offsets[:-1], offsets[1:], np.diff(offsets)])
        stable = [np.empty((2, 0), np.int64)]
        while (
            segments := segments[:, segments[1] - segments[0] >= self.min_words]
        ).size:
            low, high, radius = segments
            n_skipped = np.maximum(high - low - 2 * radius, 0)
            segment_ids, local_indices = _enumerate_groups(high - low - n_skipped)
            positions = (
                low[segment_ids]
                + local_indices
                + (local_indices >= radius[segment_ids]) * n_skipped[segment_ids]
            )
            is_rare = occurrences.are_rare(
                positions, low[segment_ids], high[segment_ids]
            )
            split_points = positions[is_rare]
            is_split = np.bincount(segment_ids[is_rare], minlength=len(low)) > 0
            stable.append(segments[:2, ~is_split & (n_skipped == 0)])
            pending = segments[:, ~is_split & (n_skipped > 0)] * [
                [1],
                [1],
                [SEARCH_RADIUS_GROWTH],
            ]
            starts = np.sort(np.append(low[is_split], split_points + 1))
            ends = np.sort(np.append(split_points, high[is_split]))
            segments = np.hstack(
                [[starts, ends, np.full(len(starts), INITIAL_SEARCH_RADIUS)], pending]
            )
        return np.hstack(stable)

    def scan_lags(
        self, ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the starts, ends and periods of all runs in the segments, sorted by start, then period."""
        segments = _Segments(ids, low, high)
        runs_by_band = [np.empty((3, 0), np.int64)]
        for level in range(
            int(segments.sizes.max(initial=0) // self.min_repeats).bit_length()
        ):
            runs_by_band.append(self._scan_band(segments, level))
        runs = np.hstack(runs_by_band)
        # A run is also detected at every multiple of its period that fits. Deduplicate, keeping the smallest lag.
        runs = runs[:, np.lexsort(runs[::-1])]
        runs = runs[:, np.diff(runs[:2], prepend=-1).any(axis=0)]
        return runs[:, np.lexsort([runs[2], runs[0]])]

    def _scan_band(self, segments: _Segments, level: int) -> np.ndarray:
        """Find runs with a lag in [2^level, 2^(level + 1)), using probes of 2^level words.

        A run has enough consecutive words matching the word one lag later that probes spaced `stride` apart cannot
        miss it. The first probe inside the run is then extended in both directions.
        """
        probe_size, sizes = 1 << level, segments.sizes
        segment_ids, lag = _enumerate_groups(
            np.clip(sizes // self.min_repeats - probe_size + 1, 0, probe_size)
        )
        lag += probe_size
        min_length = np.maximum(self.min_words, self.min_repeats * lag)
        stride = min_length - lag - probe_size + 1
        candidate_ids, probe_indices = _enumerate_groups(
            (sizes[segment_ids] - lag - probe_size) // stride + 1
        )
        positions = (
            segments.bounds[segment_ids[candidate_ids]]
            + probe_indices * stride[candidate_ids]
        )
        matches = (
            segments.names[level][positions]
            == segments.names[level][positions + lag[candidate_ids]]
        )
        candidate_ids, positions = candidate_ids[matches], positions[matches]
        left_extension = segments.agreement(
            positions,
            lag[candidate_ids],
            (probe_indices[matches] > 0) * stride[candidate_ids],
            backwards=True,
        )
        candidate_ids, positions, left_extension = (
            values[left_extension < stride[candidate_ids]]
            for values in (candidate_ids, positions, left_extension)
        )
        lag = lag[candidate_ids]
        length = (
            left_extension
            + lag
            + segments.agreement(
                positions,
                lag,
                segments.bounds[segment_ids[candidate_ids] + 1] - positions - lag,
            )
        )
        start = segments.origins[positions - left_extension]
        return np.stack([start, start + length, lag])[
            :, length >= min_length[candidate_ids]
        ]


class _Occurrences:
    """Positional index sorted by word ID, then position, so consecutive occurrences of a word are adjacent."""

    def __init__(self, ids: np.ndarray, min_count: int):
        self._words, self._needed = ids << 32, min_count
        keys = np.sort(self._words | np.arange(len(ids)))
        self._ranks = np.empty(len(ids), np.int64)
        self._ranks[keys & 0xFFFFFFFF] = np.arange(len(ids)) + min_count
        self._keys = np.concatenate(
            [np.full(min_count, -1), keys, np.full(min_count, np.iinfo(np.int64).max)]
        )

    def are_rare(
        self, positions: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return whether the word at each position occurs fewer than `min_count` times in [`low`, `high`)."""
        rank = self._ranks[positions]
        word = self._words[positions]
        count = np.ones(len(positions), np.int32)
        for distance in range(1, self._needed):
            count += self._keys[rank - distance] >= word + low
            count += self._keys[rank + distance] < word + high
        return count < self._needed


class _Segments:
    """Concatenated segments, longest first. `origins` maps each word to its original position in the batch.

    `names[k]` holds an ID for the span of 2^k words at each position, with equal spans sharing an ID (Karp, Miller and
    Rosenberg, 1972). This allows long spans to be compared exactly in a few steps, however repetitive they are.
    """

    def __init__(self, ids: np.ndarray, low: np.ndarray, high: np.ndarray):
        order = np.argsort(low - high)
        self.sizes = (high - low)[order]
        self.bounds = sizes_to_offsets(self.sizes)
        segment_ids, local_indices = _enumerate_groups(self.sizes)
        self.origins = low[order][segment_ids] + local_indices
        self.names = [ids[self.origins]]
        while n_words := self.sizes[self.sizes > (1 << len(self.names))].sum():
            half_span_ids = self.names[-1][:n_words].astype(np.int64)
            pair_keys = half_span_ids << 32 | np.roll(
                half_span_ids, -(1 << (len(self.names) - 1))
            )
            self.names.append(
                np.unique(pair_keys, return_inverse=True)[1].astype(np.int32)
            )

    def agreement(
        self,
        positions: np.ndarray,
        lag: np.ndarray,
        limit: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Count the consecutive words that match the word `lag` later (longest common extension), up to `limit`.

        Counts forward from each position, or backward from the preceding word if `backwards` is set.
        """
        match_lengths = np.zeros(len(positions), np.int64)
        for level, span_ids in reversed(list(enumerate(self.names))):
            active = np.flatnonzero(match_lengths + (1 << level) <= limit)
            span_starts = (
                positions[active] - match_lengths[active] - (1 << level)
                if backwards
                else positions[active] + match_lengths[active]
            )
            match_lengths[
                active[span_ids[span_starts] == span_ids[span_starts + lag[active]]]
            ] += (1 << level)
        return match_lengths


def _joined(words: TokenizedTexts, keep_mask: np.ndarray) -> pa.Array:
    remaining_words = words.strings.to_arrow().filter(keep_mask).cast(pa.string())
    return pc.binary_join(
        to_list_array(
            remaining_words, sizes_to_offsets(sum_segments(keep_mask, words.bounds))
        ),
        " ",
    )


def _remove_words(
    texts: TextBatch, words: TokenizedTexts, drop_mask: np.ndarray
) -> pa.Array:
    """Remove the masked words and their leading whitespace. Assumes a text's first word is never dropped."""
    word_ends = words.starts + np.diff(words.strings.bounds)
    drop_indices = np.flatnonzero(drop_mask)
    keep_mask = _uncovered_mask(
        word_ends[drop_indices - 1], word_ends[drop_indices], len(texts.data)
    )
    return (
        TextBatch(
            texts.data[keep_mask],
            sizes_to_offsets(sum_segments(keep_mask, texts.bounds)),
        )
        .to_arrow()
        .cast(pa.string())
    )


def _uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions outside all intervals. Intervals may overlap."""
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=size + 1) for endpoints in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] == 0


def _enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group ID and its index within that group, given the group sizes."""
    offsets = sizes_to_offsets(sizes)
    group_ids = offsets_to_segment_ids(offsets)
    return group_ids, np.arange(len(group_ids)) - offsets[group_ids]
