"""Toxicity scoring based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a document is compressed
with both, and its gain is the number of bytes saved by the toxic dictionary. There are two window sizes, each with its
own dictionary pair: single words detect insults, and overlapping phrases detect abuse composed of harmless words.

For each gain threshold, the feature is the maximum number of windows in any one passage that meet it, so an abusive
paragraph counts the same in a long document as in a short one. Logistic regression maps these counts to a probability.
It is calibrated on out-of-fold features: each document is measured with dictionaries that were not trained on it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from quickhook.functions.expressions import derive
from quickhook.llm.calibration import LabelledSample, fit_logistic, logistic
from quickhook.llm.compression import make_compressed_size_fn
from quickhook.llm.texts import (
    WorkerCache,
    TextBatch,
    TokenizedTexts,
    to_list_array,
    sizes_to_offsets,
    apply_text_kernel,
    offsets_to_segment_ids,
)
from quickhook.llm.toxic_dictionaries import (
    LOWERED,
    N_FOLDS,
    WORD_BYTES,
    Dictionaries,
    train_dictionaries,
)

# Phrase windows overlap by four words, so any five consecutive words fall within a single window.
WINDOW_WORDS, WINDOW_STEP = 12, 8
PASSAGE_WORDS = 200

WORD_GAINS = (2, 3, 4, 5)
PHRASE_GAINS = (4, 6, 8)
N_FEATURES = 2 + len(WORD_GAINS) + len(PHRASE_GAINS)

RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Word and phrase dictionaries, plus regression weights for the intercept, text length and passage counts."""

    words: Dictionaries
    phrases: Dictionaries
    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, rows_per_class: int = 4000
    ) -> ToxicityModel:
        """Train on up to `rows_per_class` documents from each class (0 and 1) in `labels` (`doc_id`, `toxic`).

        Other label values are ignored. Without toxic examples, every score is below 0.5.
        """
        sample = LabelledSample.draw(docs, labels, "toxic", rows_per_class)
        train_df = derive(sample.rows, fold=f"int(pmod(xxhash64(text), {N_FOLDS}))")
        *fold_dictionaries, full_dictionaries = train_dictionaries(train_df)
        feature_dfs = [
            train_df.filter(f"fold = {fold}").select(
                "label", _FeatureExtractor(*dictionaries).column()
            )
            for fold, dictionaries in enumerate(fold_dictionaries)
        ]
        empty_text_row = (0, np.eye(N_FEATURES)[0])
        targets, features = map(
            np.array,
            zip(
                empty_text_row, *sorted(reduce(DataFrame.union, feature_dfs).collect())
            ),
        )
        return cls(
            *full_dictionaries,
            fit_logistic(features, targets, sample.weights[targets], RIDGE_PENALTY),
        )

    def score(self) -> Column:
        """Return the probability that the `text` column is toxic. The score depends only on the text."""
        extractor = _FeatureExtractor(self.words, self.phrases)
        weights = self.weights
        return apply_text_kernel(
            lambda texts: pa.array(logistic((extractor(texts) * weights).sum(1))),
            "double",
            LOWERED,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, including duplicates. Long texts are scored without truncation.

    Identical texts get identical scores. A null or empty text has no windows and gets a low baseline score.
    """
    return docs.select("doc_id", model.score().alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `score_toxicity` score is below `threshold`. Preserves all columns and does not shuffle."""
    return docs.filter(model.score() < threshold)


@dataclass
class _FeatureExtractor:
    """Computes each text's feature vector: an intercept term, then log1p of its word count and passage counts."""

    words: Dictionaries
    phrases: Dictionaries
    memo: WorkerCache = field(default_factory=WorkerCache)

    def __call__(self, texts: TextBatch) -> np.ndarray:
        words = texts.words(WORD_BYTES)
        unique_words, inverse_indices = words.strings.distinct()
        word_gains = np.array(
            self.memo.map(self._word_gain, unique_words.to_list()), int
        ).take(inverse_indices)
        window_starts, phrase_gains = self._phrase_gains(words)
        hits = [np.flatnonzero(word_gains >= min_gain) for min_gain in WORD_GAINS]
        hits += [window_starts[phrase_gains >= min_gain] for min_gain in PHRASE_GAINS]
        max_counts = [
            _max_hits_per_passage(positions, words.bounds) for positions in hits
        ]
        return np.column_stack(
            [np.ones(len(texts)), *np.log1p([np.diff(words.bounds), *max_counts])]
        )

    def column(self) -> Column:
        def to_feature_arrays(texts: TextBatch) -> pa.Array:
            return to_list_array(
                self(texts).ravel(), np.arange(len(texts) + 1) * N_FEATURES
            )

        return apply_text_kernel(to_feature_arrays, "array<double>", LOWERED)

    def _word_gain(self, word: bytes) -> int:
        toxic_size, ordinary_size = self._sizes[0]
        return ordinary_size(window := b" %b " % word) - toxic_size(window)

    def _phrase_gains(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase window's first word index and its gain, with the words joined and padded by spaces."""
        offsets = sizes_to_offsets(-(-np.diff(words.bounds) // WINDOW_STEP))
        text_ids = offsets_to_segment_ids(offsets)
        window_starts = words.bounds[text_ids] + WINDOW_STEP * (
            np.arange(len(text_ids)) - offsets[text_ids]
        )
        if self.phrases.toxic == self.phrases.ordinary:
            return window_starts, np.zeros(len(window_starts), int)
        spaced = words.strings.spaced()
        starts = spaced.bounds[window_starts]
        ends = spaced.bounds[
            np.minimum(window_starts + WINDOW_WORDS, words.bounds[text_ids + 1])
        ]
        buffer, (toxic_size, ordinary_size) = (
            b" " + spaced.data.tobytes(),
            self._sizes[1],
        )
        windows = (
            buffer[start : end + 1]
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return window_starts, np.fromiter(
            (ordinary_size(window) - toxic_size(window) for window in windows), int
        )

    @cached_property
    def _sizes(self) -> list[list[Callable[[bytes], int]]]:
        pairs = [(pair.toxic, pair.ordinary) for pair in (self.words, self.phrases)]
        return [
            [
                make_compressed_size_fn(dictionary, typical_bytes=64)
                for dictionary in pair
            ]
            for pair in pairs
        ]


def _max_hits_per_passage(hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text_ids = np.searchsorted(offsets, hits, side="right") - 1
    hit_counts = np.searchsorted(
        hits, np.minimum(hits + PASSAGE_WORDS, offsets[text_ids + 1])
    ) - np.arange(len(hits))
    max_counts = np.zeros(len(offsets) - 1, int)
    np.maximum.at(max_counts, text_ids, hit_counts)
    return max_counts
