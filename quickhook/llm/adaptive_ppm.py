"""Adaptive prediction by partial matching (PPM): each text is scored by a trie learned from that text alone.

A pretrained model measures similarity to the corpus. This one needs no training and measures self-similarity, in any
language: templates and repeated content cost a fraction of a bit per symbol, and noise costs more than prose.

Escapes and exclusions follow `ppm`. The trie is never materialised: its state at each symbol is the number of earlier
occurrences of the same path and context, and a single sort yields these counts for all symbols at once.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.functions.expressions import derive
from quickhook.llm.ppm import N_SYMBOLS, SYMBOL_BITS, path_events
from quickhook.llm.tallies import EventExtractor
from quickhook.llm.texts import (
    TextBatch,
    to_struct_array,
    sizes_to_offsets,
    apply_text_kernel,
    offsets_to_segment_ids,
    sum_segments,
)


def score_adaptively(docs: DataFrame, order: int = 4) -> DataFrame:
    """Return `doc_id`, `n_symbols`, `score` (log10 probability) and `bits_per_symbol` for each document.

    A text without words has only the end-of-text symbol, one of 257 equally likely symbols. Requires no shuffle.
    """
    score_col = apply_text_kernel(
        partial(_score_texts, events=path_events(order), order=order),
        "n_symbols long, score double",
    )
    scores = docs.select("doc_id", score_col.alias("coded")).select("doc_id", "coded.*")
    return derive(scores, bits_per_symbol="-score / log10(2) / n_symbols")


class _Occurrences:
    """Index of each key's positions within its text. `places` holds the positions grouped by key, in text order."""

    def __init__(self, keys: np.ndarray, text_ids: np.ndarray) -> None:
        self._size = len(keys)
        self._ids = pd.factorize(pd.factorize(keys)[0] + text_ids * self._size)[0]
        self._sorted = np.sort(self._ids * self._size + np.arange(self._size))
        self._starts = sizes_to_offsets(np.bincount(self._ids))
        self.places = self._sorted % self._size

    def sum_before(self, values: np.ndarray) -> np.ndarray:
        """Return, for each position, the sum of `values` over earlier occurrences of the same key."""
        prefix_sums = sizes_to_offsets(values[self.places])
        sums = np.empty(self._size, np.int64)
        sums[self.places] = prefix_sums[:-1]
        return sums - prefix_sums[self._starts[self._ids]]

    def count_before(self, key_positions: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count occurrences of the key at each of `key_positions` before the corresponding position in `ends`."""
        ids = self._ids[key_positions]
        return (
            np.searchsorted(self._sorted, ids * self._size + ends) - self._starts[ids]
        )


def _score_texts(
    texts: TextBatch, events: EventExtractor, order: int
) -> pa.StructArray:
    chunks, chunk_bounds = zip(*events.find(texts))
    bounds = sum(chunk_bounds)
    probs = _symbol_probabilities(
        pa.concat_arrays(chunks).to_numpy(), offsets_to_segment_ids(bounds), order
    )
    return to_struct_array(
        n_symbols=np.diff(bounds), score=sum_segments(np.log10(probs), bounds)
    )


def _symbol_probabilities(
    paths: np.ndarray, text_ids: np.ndarray, order: int
) -> np.ndarray:
    """Return each symbol's probability. `pending` symbols escaped all longer contexts, which saw `n_excluded` others."""
    probs = np.ones(len(paths))
    ones = np.ones(len(paths), bool)
    pending = np.arange(len(paths))
    n_excluded = np.zeros(len(paths), np.int16)
    for depth in range(order, -1, -1):
        paths = paths & ((1 << SYMBOL_BITS * (depth + 1)) - 1)
        symbols = _Occurrences(paths, text_ids)
        contexts = _Occurrences(paths >> SYMBOL_BITS, text_ids)
        n = symbols.sum_before(ones)
        n_distinct = contexts.sum_before(n == 0)
        mass = (contexts.sum_before(ones) + n_distinct)[pending] - _exclusion_counts(
            symbols, pending, n_excluded
        )
        # A previously unseen context has zero mass and is skipped with no escape cost.
        probs[pending] *= np.where(n > 0, n, n_distinct)[pending].clip(
            min=1
        ) / mass.clip(min=1)
        pending = contexts.places[n[contexts.places] == 0]
        n_excluded = n_distinct[pending]
    probs[pending] /= N_SYMBOLS - n_excluded
    return probs


def _exclusion_counts(
    symbols: _Occurrences, pending: np.ndarray, n_excluded: np.ndarray
) -> np.ndarray:
    """Sum the counts of symbols seen in the longer context. Their first occurrences directly precede each pending entry."""
    counts = np.zeros(len(pending), np.int64)
    rows = np.flatnonzero(n_excluded)
    for lag in range(1, n_excluded.max(initial=0) + 1):
        rows = rows[n_excluded[rows] >= lag]
        counts[rows] += symbols.count_before(pending[rows - lag], pending[rows])
    return counts
