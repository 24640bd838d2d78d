"""Tests for the adaptive PPM model against a reference coder that updates its counts after each symbol."""

import math
import random
import string
from collections import Counter, defaultdict

import pytest

from quickhook.llm.adaptive_ppm import score_adaptively
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    prose,
    split_words,
)
from tests.support import column

BOUNDARY_SYMBOL = 256


def compute_reference_code_length(text, order):
    symbols = (
        *[BOUNDARY_SYMBOL] * order,
        *" ".join(split_words(lowercase_ascii(text))).encode(),
        BOUNDARY_SYMBOL,
    )
    counts_by_context = defaultdict(Counter)
    score = 0.0
    for position in range(order, len(symbols)):
        symbol, excluded = symbols[position], set()
        contexts = [
            counts_by_context[symbols[start:position]]
            for start in range(position - order, position + 1)
        ]
        for counts in filter(None, contexts):
            total = counts.total() - sum(map(counts.get, excluded)) + len(counts)
            score += math.log10(counts.get(symbol, len(counts)) / total)
            if symbol in counts:
                break
            excluded |= set(counts)
        else:
            score -= math.log10(257 - len(excluded))
        for counts in contexts:
            counts[symbol] += 1
    return len(symbols) - order, score


def assert_code_lengths(docs_df, rows, order):
    actual = sorted(
        (str(row.doc_id), row.n_symbols, row.score)
        for row in score_adaptively(docs_df, order).collect()
    )
    expected = sorted(
        (str(doc_id), *compute_reference_code_length(text, order))
        for doc_id, text in rows
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-9
    )


def test_edge_case_and_long_text_scores_match_reference(odd):
    assert_code_lengths(odd, EDGE_CASE_ROWS, order=1)


@pytest.mark.parametrize("order", [0, 4, 6])
def test_escape_and_exclusion_match_reference_across_orders(spark, order):
    rng = random.Random(order)
    noise = "".join(map(chr, rng.choices(range(1, 0x900), k=4000)))
    rows = list(
        enumerate(
            ["abracadabra", "abracadabra", "a" * 300, None, noise, prose(rng, 900)]
        )
    )
    assert_code_lengths(create_documents_df(spark, rows), rows, order)


def test_bits_per_symbol_is_lowest_for_repetition_and_highest_for_noise(spark):
    rng = random.Random(2)
    texts = [
        prose(rng, 10) * 50,
        prose(rng, 500),
        "".join(rng.choices(string.printable, k=3000)),
    ]
    bits = column(
        score_adaptively(create_documents_df(spark, list(enumerate(texts)))),
        "bits_per_symbol",
        "doc_id",
    )
    assert bits[0] < 0.5 < bits[1] < 4 < bits[2]


def test_handles_empty_input_and_rejects_order_above_max(nothing):
    assert score_adaptively(nothing).count() == 0
    with pytest.raises(ValueError, match="order"):
        score_adaptively(nothing, order=7)
