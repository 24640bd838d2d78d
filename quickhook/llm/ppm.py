"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion (Moffat, 1990).

A symbol is predicted from the longest context in which it was observed. A context with `kinds` distinct symbols and
`total` occurrences assigns probability n / (total + kinds) to a symbol with count n. The remaining mass goes to an
escape to the next shorter context, where symbols seen in the longer context are excluded from the total. After an
escape from the empty context, the remaining symbols are uniformly distributed.

The trie is stored as a table. A path is packed into an integer with nine bits per symbol and the most recent symbol in
the lowest bits. A byte is encoded as its value plus one, and 257 marks a text boundary. Shifting a path right therefore
gives its context, and masking it gives a suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.llm.tallies import EventExtractor, EventValues, count_events
from quickhook.llm.texts import BLOCK_BYTES, TEXT, TextBatch, sizes_to_offsets
from quickhook.operators.lookup import Lookup
from quickhook.sources.scratch import new_folder
from quickhook.sources.tables import write_table

SYMBOL_BITS = 9
N_SYMBOLS = EDGE = 257
MAX_ORDER = 6

# Hold out 10% of texts for order selection. Duplicates share a split, since leakage would reward memorisation.
IS_VALIDATION = f"pmod(xxhash64({TEXT}), 10) = 0"

_SHORTER_CONTEXT_WINDOW = "OVER (PARTITION BY depth, shorter)"
_SUFFIX_WINDOW = "OVER (PARTITION BY depth, shorter, suffix)"
_CONTEXT_WINDOW = "OVER (PARTITION BY depth, shorter, context)"


@dataclass(frozen=True)
class PartialMatchModel:
    """A trained PPM trie with contexts of up to `order` bytes.

    `longest` holds each full-length path as `event`, with its count `n` and its log10 probability `value`.
    `terms` maps each trie `entry` to its contribution to the log10 probability of a path ending in it. A context,
    keyed by its bitwise complement, contributes its escape cost. A symbol in a context cancels that escape and the
    shorter context's prediction, and substitutes its own. If the order was selected by validation, `trial_bits` holds
    the mean bits per symbol for each candidate order, starting at 0.
    """

    order: int
    longest: DataFrame
    terms: Lookup
    trial_bits: Sequence[float] = ()

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 4) -> PartialMatchModel:
        """Fit the model on every symbol in `docs`. With empty input, each symbol has probability 1/257."""
        return cls._of_edges(
            _count_edges(count_events(docs, path_events(order)), order), order
        )

    @classmethod
    def fit_best(cls, docs: DataFrame, max_order: int = 5) -> PartialMatchModel:
        """Fit on all `docs`, using the order up to `max_order` that minimises code length on the validation split.

        Ties, including when either split is empty, go to the lowest order. Each text is counted only once, since the
        longest paths contain all shorter ones. On prose, each additional order roughly triples the trie size.
        """
        validation, train = (
            count_events(docs.filter(split), path_events(max_order))
            for split in (IS_VALIDATION, f"NOT {IS_VALIDATION}")
        )
        paths = derive(validation, n_trial="n").union(derive(train, n_trial="0L"))
        edges = _materialize(_count_edges(paths, max_order, n_trial="sum(n_trial)"))
        bits_by_order = _validation_bits_by_order(edges, max_order)
        order = bits_by_order.index(min(bits_by_order))
        return replace(
            cls._of_edges(edges.filter(f"depth <= {order}"), order),
            trial_bits=bits_by_order,
        )

    @classmethod
    def _of_edges(cls, edges: DataFrame, order: int) -> PartialMatchModel:
        is_first_in_context = f"path = min(path) {_CONTEXT_WINDOW}"
        scored = _with_terms(
            edges.select("depth", "path", "n"), leads=is_first_in_context
        )
        trie = _materialize(
            scored.selectExpr(
                "depth",
                "path",
                "n",
                "value",
                "term",
                "IF(leads, escape, NULL) AS escape",
            )
        )
        contexts = trie.filter("escape IS NOT NULL").selectExpr(
            f"~shiftright(path, {SYMBOL_BITS})", "escape"
        )
        terms = trie.selectExpr("path AS entry", "term").union(contexts)
        longest_paths = trie.filter(f"depth = {order}").selectExpr(
            "path AS event", "n", "value"
        )
        return cls(order, longest_paths, Lookup(terms, terms.count()))

    def valuation(self) -> EventValues:
        """Return the `EventValues` that score each symbol, including end-of-text, by its log10 probability."""
        return EventValues(
            path_events(self.order), self.longest, self.log_probabilities
        )

    def log_probabilities(self, paths: DataFrame) -> DataFrame:
        """Return the log10 probability `value` of the last symbol of each full-length path `event`, seen or unseen."""
        entry_expr = f"explode(array(path, ~shiftright(path, {SYMBOL_BITS}))) AS entry"
        entries = _explode_depths(paths, self.order).selectExpr("event", entry_expr)
        joined = self.terms.attach(entries, ["entry"], spread="event")
        return aggregate(
            joined,
            ["event"],
            value=f"coalesce(sum(term), 0) - {literal(math.log10(N_SYMBOLS))}",
        )


def _count_edges(paths: DataFrame, order: int, **extra_aggs: str) -> DataFrame:
    """Count the occurrences `n` of each `path` at each `depth`."""
    return aggregate(
        _explode_depths(paths, order), ["depth", "path"], n="sum(n)", **extra_aggs
    )


def _with_terms(edges: DataFrame, **context_exprs: str) -> DataFrame:
    """Add each edge's `value` and `term`, and its context's `escape`. These are null where there is no count.

    A context's counts are sums over the contexts one symbol longer, so partitioning by `depth` and `shorter` context
    is enough: one shuffle and no join. Each partition key has at most 257^2 edges, which rules out hot keys.
    """
    with_suffix = derive(
        edges,
        suffix=_path_suffix("path", "depth"),
        context=f"shiftright(path, {SYMBOL_BITS})",
    )
    partitioned = derive(
        with_suffix, shorter=f"shiftright(suffix, {SYMBOL_BITS})"
    ).repartition("depth", "shorter")
    with_shorter_counts = derive(
        partitioned, shorter_n=f"IF(depth = 0, 1, sum(n) {_SUFFIX_WINDOW})"
    )
    # n / shorter_n sums to one for each symbol, so its total over the window is the distinct symbol count.
    shorter_mass = f"sum(n) {_SHORTER_CONTEXT_WINDOW} + rint(sum(n / shorter_n) {_SHORTER_CONTEXT_WINDOW})"
    with_totals = derive(
        derive(
            with_shorter_counts,
            shorter_mass=f"IF(depth = 0, {N_SYMBOLS}, {shorter_mass})",
        ),
        kinds=f"count(n) {_CONTEXT_WINDOW}",
        mass=f"sum(n + 1) {_CONTEXT_WINDOW}",
        excluded=f"sum(IF(n IS NULL, 0, shorter_n)) {_CONTEXT_WINDOW}",
        **context_exprs,
    )
    escape_expr = "log10(kinds / mass * shorter_mass / (shorter_mass - excluded))"
    scored = derive(with_totals, value="log10(n / mass)", escape=escape_expr)
    return derive(scored, term="value - escape - log10(shorter_n / shorter_mass)")


def _validation_bits_by_order(edges: DataFrame, max_order: int) -> list[float]:
    """Compute validation bits per symbol for all orders in one pass. The tries are nested, so terms add up by depth."""
    scored = _with_terms(derive(edges, n="nullif(n - n_trial, 0)"))
    gain_expr = "try_divide(sum(n_trial * (escape + coalesce(term, 0))), sum(n_trial))"
    bits_saved = dict(
        aggregate(
            scored, ["depth"], bits=f"coalesce({gain_expr}, 0) / log10(2)"
        ).collect()
    )
    return (
        math.log2(N_SYMBOLS)
        - np.cumsum([bits_saved.get(depth, 0) for depth in range(max_order + 1)])
    ).tolist()


def _materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a table in the shared scratch folder. For narrow numeric rows it is far smaller than a checkpoint."""
    return write_table(df, new_folder(df.sparkSession, "trie"))


def _path_suffix(path: str, n_symbols: str) -> str:
    return f"{path} & ~shiftleft(-1L, {SYMBOL_BITS} * ({n_symbols}))"


def _explode_depths(paths: DataFrame, order: int) -> DataFrame:
    """Explode each `event` into one `path` per context `depth` from 0 to `order`."""
    return derive(
        derive(paths, depth=f"explode(sequence(0, {order}))"),
        path=_path_suffix("event", "depth + 1"),
    )


def path_events(order: int) -> EventExtractor:
    """Return an extractor that encodes each symbol and the `order` preceding symbols as a path."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    return EventExtractor("bigint", partial(_find_paths, order=order))


def _find_paths(texts: TextBatch, order: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Pack each symbol with its `order` predecessors, after lowercasing ASCII and joining words with single spaces."""
    words = texts.lower().words()
    normalised = words.strings.spaced()
    starts = normalised.bounds[words.bounds]
    sizes = np.diff(starts)
    symbols = normalised.data.astype(np.uint16) + 1
    symbols[starts[1:][sizes > 0] - 1] = EDGE
    # Left-pad each text with EDGE to fill its initial contexts. A text with no words gets one more as its end marker.
    padded = np.insert(symbols, np.repeat(starts[:-1], order + (sizes == 0)), EDGE)
    offsets = sizes_to_offsets(np.maximum(sizes, 1))
    for start in range(0, offsets[-1], 2 * BLOCK_BYTES):
        chunk_offsets = np.clip(offsets, start, start + 2 * BLOCK_BYTES)
        indices = np.arange(start, chunk_offsets[-1]) + np.repeat(
            np.arange(len(texts)) * order, np.diff(chunk_offsets)
        )
        window = padded[indices[0] : indices[-1] + order + 1]
        paths = np.zeros(len(window) - order, np.int64)
        for step in range(order + 1):
            paths <<= SYMBOL_BITS
            paths |= window[step : step + len(paths)]
        yield pa.array(paths[indices - indices[0]]), chunk_offsets - start
