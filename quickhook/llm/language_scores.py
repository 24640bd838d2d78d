"""Score document likelihood under a byte-level language model, with a unigram model as the baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.functions.expressions import derive, literal
from quickhook.llm.ppm import PartialMatchModel
from quickhook.llm.tallies import (
    EventExtractor,
    EventValues,
    sum_event_values,
    count_events,
)
from quickhook.llm.texts import TextBatch
from quickhook.sources.scratch import checkpoint_with_metrics


def _find_words(texts: TextBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    words = texts.lower().words()
    yield words.strings.to_arrow().cast(pa.binary()), words.bounds


WORDS = EventExtractor("binary", _find_words)


@dataclass(frozen=True)
class UnigramModel:
    """Token counts for add-one smoothing. Tokens are ASCII-lowercased words plus one end-of-text token per text."""

    counts: DataFrame
    n_texts: int
    n_tokens: int
    n_different: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        """Fit the model by counting every token in `docs`."""
        counts, metrics = checkpoint_with_metrics(
            count_events(docs, WORDS), n="coalesce(sum(n), 0)", different="count(*)"
        )
        n_texts = docs.count()
        return cls(
            counts, n_texts, metrics.n + n_texts, metrics.different + (n_texts > 0)
        )


def score_language(
    docs: DataFrame, model: PartialMatchModel, baseline: UnigramModel
) -> DataFrame:
    """Return `doc_id`, `score` (log10 probability) and `bits_per_symbol` (code length) for each document.

    The baseline adds `n_tokens`, `n_known` (tokens seen in training) and `base_score` (log10 probability). Texts without
    words, including null or empty ones, score only end-of-text. Long texts are not truncated; duplicates score the same.
    """
    words = EventValues(WORDS, derive(baseline.counts, value="log10(n + 1)"))
    log_end_count = math.log10(baseline.n_texts + 1)
    log_total = math.log10(baseline.n_tokens + baseline.n_different + 1)
    return sum_event_values(
        docs, {"words": words, "symbols": model.valuation()}
    ).selectExpr(
        "doc_id",
        "words.n_events + 1 AS n_tokens",
        f"words.n_valued + {int(baseline.n_texts > 0)} AS n_known",
        f"words.total + {literal(log_end_count)} - (words.n_events + 1) * {literal(log_total)} AS base_score",
        "symbols.total AS score",
        "-symbols.total / log10(2) / symbols.n_events AS bits_per_symbol",
    )
