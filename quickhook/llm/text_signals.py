"""Text statistics used by quality rules. All counts are exact and computed over the full text."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quickhook.llm.texts import (
    STARTS_CODE_POINT,
    TextBatch,
    TokenizedTexts,
    to_struct_array,
    byte_lookup_table,
    apply_text_kernel,
    offsets_to_segment_ids,
    sum_segments,
)

SIGNALS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words within runs of eight that the text has more than once, the first time included",
    "n_lines": "lines that have a word",
    "n_distinct_words": "different words",
    "n_distinct_pairs": "different pairs of neighbouring words",
    "n_echo_words": "words equal to the one before",
    "n_function_words": "articles, prepositions and the like",
    "n_plain_words": "words with a letter and no symbol",
    "n_sentences": "words that end in a full stop or question mark",
    "n_exclamations": "exclamation marks",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
}

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = """
    a an and are as at be by for from in is it of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las los no para por se su una y
""".split()

SYMBOLS = byte_lookup_table(b"#*$%&|<>")
LETTERS = byte_lookup_table([*string.ascii_letters.encode(), *range(0xC0, 0x100)])
CAPITALS = byte_lookup_table(string.ascii_uppercase.encode())
DIGITS = byte_lookup_table(string.digits.encode())
EXCLAMATIONS = byte_lookup_table(b"!")
SENTENCE_ENDS = byte_lookup_table(b".?")
NOT_LINE_FEED = ~byte_lookup_table(b"\n")


def text_signals(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `SIGNALS` columns for each document. All signals are 0 for a text with no words."""
    counts = apply_text_kernel(
        _count_signals, ", ".join(f"{name} long" for name in SIGNALS)
    )
    return docs.select("doc_id", counts.alias("signals")).select("doc_id", "signals.*")


def _count_signals(texts: TextBatch) -> pa.StructArray:
    words = texts.words()
    vocabulary, word_ids = words.strings.distinct()
    counts = {
        name: sum_segments(values.take(word_ids), words.bounds)
        for name, values in _word_signals(vocabulary).items()
    }
    counts |= {
        "n_words": np.diff(words.bounds),
        **_repetition_signals(word_ids, words.bounds),
        **_line_signals(texts, words),
    }
    return to_struct_array(**{name: counts[name] for name in SIGNALS})


def _word_signals(vocabulary: TextBatch) -> dict[str, np.ndarray]:
    n_symbols = vocabulary.count(SYMBOLS)
    is_function_word = pc.is_in(
        vocabulary.lower().to_arrow(), pa.array(FUNCTION_WORDS, pa.large_binary())
    )
    return {
        "word_chars": vocabulary.count(STARTS_CODE_POINT),
        "n_symbols": n_symbols,
        "n_function_words": is_function_word.to_numpy(zero_copy_only=False),
        "n_plain_words": (vocabulary.count(LETTERS) > 0) & (n_symbols == 0),
        "n_sentences": SENTENCE_ENDS[vocabulary.data[vocabulary.bounds[1:] - 1]],
        "n_exclamations": vocabulary.count(EXCLAMATIONS),
        "n_capitals": vocabulary.count(CAPITALS),
        "n_digits": vocabulary.count(DIGITS),
    }


def _repetition_signals(
    word_ids: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Count repetitions. Prefix doubling assigns IDs to 2-, 4- and 8-grams; equal IDs mean equal n-grams in one text."""
    text_ids = offsets_to_segment_ids(offsets)
    remaining = offsets[1:][text_ids] - np.arange(len(word_ids))

    def double_ngrams(ngram_ids: np.ndarray, width: int) -> np.ndarray:
        return _factorize_pairs(
            ngram_ids, np.where(remaining > width, np.roll(ngram_ids, -width) + 1, 0)
        )

    unigrams = _factorize_pairs(text_ids, word_ids)
    bigrams = double_ngrams(unigrams, 1)
    eight_grams = double_ngrams(double_ngrams(bigrams, 2), 4)
    repeat_starts = np.flatnonzero(
        (np.bincount(eight_grams)[eight_grams] > 1) & (remaining >= 8)
    )
    in_repeat = np.zeros(len(word_ids), bool)
    for step in range(8):
        in_repeat[repeat_starts + step] = True
    return {
        "n_repeat_words": sum_segments(in_repeat, offsets),
        "n_distinct_words": sum_segments(_is_first_occurrence(unigrams), offsets),
        "n_distinct_pairs": sum_segments(
            _is_first_occurrence(bigrams) & (remaining > 1), offsets
        ),
        "n_echo_words": sum_segments(np.diff(unigrams, prepend=-1) == 0, offsets),
    }


def _line_signals(texts: TextBatch, words: TokenizedTexts) -> dict[str, np.ndarray]:
    lines = texts.words(NOT_LINE_FEED)
    has_word = (
        np.diff(np.searchsorted(words.starts, lines.starts), append=len(words.starts))
        > 0
    )
    is_first = _is_first_occurrence(
        _factorize_pairs(
            offsets_to_segment_ids(lines.bounds), lines.strings.distinct()[1]
        )
    )
    return {
        "n_lines": sum_segments(has_word, lines.bounds),
        "n_dup_lines": sum_segments(has_word & ~is_first, lines.bounds),
    }


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct pair as a zero-based integer code, in order of first appearance."""
    return pd.factorize(left * (len(right) + 1) + right)[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
