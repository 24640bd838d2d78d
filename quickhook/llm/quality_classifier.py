"""Compression-based text quality classifier.

One Zstandard dictionary is trained on good text and another on bad text. Each holds typical strings and matching
entropy tables, so a text compresses better with the dictionary of its own class. A text's *margin* is the number of
bytes the good dictionary saves over the bad one, per byte of text.

Two calibration curves map the margin to a probability. Logistic regression needs few labels, but uses one slope for
all kinds of low-quality text. Purely repetitive text gains nothing from either dictionary, so that curve scores it
close to good text. Isotonic regression fits the labels in that range too, and its weight grows with the label count.

Texts are compressed in short windows. Compressed whole, a long text would soon use only back-references to itself, so
the dictionary would affect only its beginning. A text of a few words is too short to compress, which does not imply
low quality. Margins are therefore smoothed, as if each text had some extra bytes at the corpus's typical margin.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quickhook.functions.expressions import derive, literal
from quickhook.llm.calibration import LabelledSample, fit_logistic
from quickhook.llm.isotonic import IsotonicCurve
from quickhook.llm.texts import (
    TEXT,
    TextBatch,
    to_list_array,
    sizes_to_offsets,
    apply_text_kernel,
    offsets_to_segment_ids,
    sum_segments,
)

BAD, GOOD = 0, 1

WINDOW_BYTES = 384
DICTIONARY_BYTES = 110_000
LEVEL = 3
TYPICAL_BYTES = 64

# Dictionary trainer parameters: the segment size (k) and the size of the d-mers used to score segments (d).
SEGMENT_BYTES, GRAM_BYTES = 256, 8

# Zstandard can't train on fewer windows. Below this, the concatenated windows are used as a raw dictionary.
MIN_TRAINING_WINDOWS = 8

# Fit margins in units of 0.01 so the slope and intercept have a similar scale and can share a small ridge penalty.
MARGIN_UNIT = 0.01
RIDGE = 0.01

# Calibration set size at which the logistic and isotonic curves get equal weight.
EQUAL_WEIGHT_ROWS = 100


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted classifier: the bad and good `dictionaries`, the logistic coefficients and the `isotonic` curve."""

    dictionaries: tuple[bytes, bytes]
    typical_margin: float
    intercept: float
    slope: float
    isotonic: IsotonicCurve
    isotonic_weight: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        rows_per_class: int = 6000,
        windows_per_class: int = 16_000,
    ) -> QualityClassifier:
        """Fit on at most `rows_per_class` documents per class, given `labels` with `doc_id` and `quality` (0 or 1).

        Half of the sample supplies up to `windows_per_class` distinct windows per dictionary, and the other half is
        used for calibration. Duplicate texts share a split, so the curves are fitted on texts held out from dictionary
        training. Null labels are ignored. With no labels, every text scores 0.5.
        """
        sample = LabelledSample.draw(docs, labels, "quality", rows_per_class)
        is_calibration = f"pmod(xxhash64({TEXT}), 2) = 0"
        dictionaries = _train_dictionaries(
            sample.rows.filter(f"NOT {is_calibration}"), windows_per_class
        )
        scored = sample.rows.filter(is_calibration).select(
            "label", _CompressionScorer(dictionaries).column(), _size()
        )
        y, bytes_saved, sizes = np.array(sorted(scored.collect()), int).reshape(-1, 3).T
        sample_weights = sample.weights[y]
        rates = bytes_saved / np.maximum(sizes, 1)
        median = (
            float(
                np.quantile(rates, 0.5, weights=sample_weights, method="inverted_cdf")
            )
            if len(rates)
            else 0.0
        )
        margins = _margin(bytes_saved, sizes, median)
        features = np.column_stack([np.ones(len(y)), margins / MARGIN_UNIT])
        intercept, slope = fit_logistic(features, y, sample_weights, RIDGE)
        isotonic = IsotonicCurve.fit(margins, y, sample_weights)
        isotonic_weight = len(y) / (len(y) + EQUAL_WEIGHT_ROWS)
        return cls(
            dictionaries,
            median,
            float(intercept),
            float(slope / MARGIN_UNIT),
            isotonic,
            isotonic_weight,
        )

    def margin(self) -> Column:
        """Return the compression margin, computed from the `text` column only."""
        scorer = _CompressionScorer(self.dictionaries)
        typical_margin = self.typical_margin

        def compute_margins(texts: TextBatch) -> pa.Array:
            return pa.array(
                _margin(scorer(texts).to_numpy(), np.diff(texts.bounds), typical_margin)
            )

        return apply_text_kernel(compute_margins, "double")

    def probability(self, margin: str) -> str:
        """Return a SQL expression for the probability that a text with this margin is good."""
        odds_against = (
            f"exp(-({literal(self.intercept)} + {literal(self.slope)} * {margin}))"
        )
        logistic_term = f"{literal(1 - self.isotonic_weight)} / (1 + {odds_against})"
        return f"least({logistic_term} + {literal(self.isotonic_weight)} * {self.isotonic.at(margin)}, 1)"


def classify_quality(docs: DataFrame, model: QualityClassifier) -> DataFrame:
    """Return each row's `doc_id`, the `margin` of its full text and `score`, its probability of being good.

    Identical texts get identical scores. Null or empty text is scored at the typical margin. No shuffle is needed.
    """
    return derive(
        docs.select("doc_id", model.margin().alias("margin")),
        score=model.probability("margin"),
    )


def filter_by_quality(
    docs: DataFrame, model: QualityClassifier, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `classify_quality` score is at least `threshold`, preserving all columns."""
    with_margin = docs.select(
        F.struct("*").alias("whole"), model.margin().alias("margin")
    )
    return with_margin.filter(
        f"{model.probability('margin')} >= {literal(float(threshold))}"
    ).select("whole.*")


def split_into_windows(texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
    """Split each text evenly into as few windows as possible. Return the windows and each text's offsets into them."""
    sizes = np.diff(texts.bounds)
    counts = -(-sizes // WINDOW_BYTES)
    offsets = sizes_to_offsets(counts)
    text_ids = offsets_to_segment_ids(offsets)
    starts = (
        texts.bounds[text_ids]
        + sizes[text_ids]
        * (np.arange(len(text_ids)) - offsets[text_ids])
        // counts[text_ids]
    )
    return TextBatch(texts.data, np.append(starts, len(texts.data))), offsets


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor whose frame header is independent of the dictionary, so compressed sizes are comparable."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    zstd_dict.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        LEVEL, zstd_dict, write_content_size=False, write_dict_id=False
    )


def _size() -> Column:
    return F.octet_length(F.expr(TEXT))


def _margin(
    bytes_saved: np.ndarray, sizes: np.ndarray, typical_margin: float
) -> np.ndarray:
    return (bytes_saved + TYPICAL_BYTES * typical_margin) / (sizes + TYPICAL_BYTES)


def _train_dictionaries(
    sample: DataFrame, windows_per_class: int
) -> tuple[bytes, bytes]:
    """Train each class's dictionary in a single task, on windows sampled by hash."""

    def extract_windows(texts: TextBatch) -> pa.Array:
        windows, offsets = split_into_windows(texts)
        return to_list_array(windows.to_arrow().cast(pa.binary()), offsets)

    def train(examples: pa.Table) -> pa.Table:
        windows = examples.sort_by("ticket")["window"].to_pylist()
        if len(windows) < MIN_TRAINING_WINDOWS:
            content = b"".join(windows)
        else:
            content = zstandard.train_dictionary(
                DICTIONARY_BYTES,
                windows,
                k=SEGMENT_BYTES,
                d=GRAM_BYTES,
                split_point=1.0,
                level=LEVEL,
            ).as_bytes()
        return pa.table({"label": examples["label"][:1], "content": [content]})

    windows = sample.select(
        "label",
        F.explode(apply_text_kernel(extract_windows, "array<binary>")).alias("window"),
    ).distinct()
    hashed = derive(windows, ticket="xxhash64(window)")
    sampled = [
        hashed.filter(f"label = {label}").orderBy("ticket").limit(windows_per_class)
        for label in (BAD, GOOD)
    ]
    trained = (
        reduce(DataFrame.union, sampled)
        .groupBy("label")
        .applyInArrow(train, "label int, content binary")
    )
    dictionaries = dict(trained.collect())
    return bytes(dictionaries.get(BAD, b"")), bytes(dictionaries.get(GOOD, b""))


@dataclass
class _CompressionScorer:
    """Computes the bytes saved per text by compressing with the good dictionary instead of the bad one."""

    dictionaries: tuple[bytes, bytes]

    def __call__(self, texts: TextBatch) -> pa.Array:
        windows, offsets = split_into_windows(texts)
        strings = windows.to_list()
        bad_size, good_size = (
            np.fromiter(map(len, map(compress, strings)), np.int64)
            for compress in self._compressors
        )
        return pa.array(sum_segments(bad_size - good_size, offsets))

    def column(self) -> Column:
        return apply_text_kernel(self, "bigint")

    @cached_property
    def _compressors(self) -> list[Callable[[bytes], bytes]]:
        return [compressor(dictionary).compress for dictionary in self.dictionaries]
