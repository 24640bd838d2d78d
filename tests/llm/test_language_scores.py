"""Tests for the unigram and PPM language models against brute-force reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from quickhook.llm import queries, tallies
from quickhook.llm.language_scores import UnigramModel, score_language
from quickhook.llm.ppm import IS_VALIDATION, SYMBOL_BITS, PartialMatchModel
from quickhook.operators.lookup import BROADCAST_ROWS_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lowercase_ascii,
    prose,
    split_words,
)
from tests.support import column, create_dataframe, record_calls, settings

BOUNDARY_SYMBOL = 256


def count_ngrams(text, order):
    symbols = (
        [BOUNDARY_SYMBOL] * order
        + list(" ".join(split_words(lowercase_ascii(text))).encode())
        + [BOUNDARY_SYMBOL]
    )
    return Counter(zip(*[symbols[start:] for start in range(order + 1)]))


def build_reference_coder(train_texts, order):
    """Return a reference PPM scorer that escapes to successively shorter contexts and tracks exclusions in a set."""
    counts_by_context = defaultdict(Counter)
    for text in train_texts:
        for ngram, n in count_ngrams(text, order).items():
            for start in range(order + 1):
                counts_by_context[ngram[start:-1]][ngram[-1]] += n

    def compute_probability(ngram):
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (counts_by_context[ngram[start:-1]] for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            if ngram[-1] in counts:
                return escape_prob * counts[ngram[-1]] / total
            escape_prob *= len(counts) / total
            excluded |= set(counts)
        return escape_prob / (257 - len(excluded))

    return lambda text: sum(
        n * math.log10(compute_probability(ngram))
        for ngram, n in count_ngrams(text, order).items()
    )


def compute_expected_scores(rows, train_texts, order):
    tokens = {
        text: Counter([*split_words(lowercase_ascii(text)), None])
        for text in {*train_texts, *(text for _, text in rows)}
    }
    train_counts = sum((tokens[text] for text in train_texts), Counter())
    score_text = build_reference_coder(train_texts, order)
    smoothed_total = train_counts.total() + len(train_counts) + 1
    for doc_id, text in rows:
        base_score = sum(
            n * math.log10((train_counts[token] + 1) / smoothed_total)
            for token, n in tokens[text].items()
        )
        n_known = sum(n for token, n in tokens[text].items() if token in train_counts)
        yield doc_id, tokens[text].total(), n_known, base_score, score_text(text)


def compute_holdout_bits_per_symbol(docs_df, max_order):
    """Return the validation bits per symbol for each order, training on the non-validation texts."""
    validation_texts, train_texts = (
        column(docs_df.filter(predicate), "text")
        for predicate in (IS_VALIDATION, f"NOT {IS_VALIDATION}")
    )
    normalizer = -math.log10(2) * sum(
        count_ngrams(text, 0).total() for text in validation_texts
    )
    return [
        sum(map(build_reference_coder(train_texts, order), validation_texts))
        / normalizer
        for order in range(max_order + 1)
    ]


def assert_scores(actual, expected):
    actual = actual.select(
        "doc_id", "n_tokens", "n_known", "base_score", "score"
    ).collect()
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: str(row[:3]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3:] for row in actual] == [
        pytest.approx(row[3:], rel=1e-9) for row in expected
    ]


@pytest.mark.parametrize(("order", "broadcast_rows"), [(4, 500_000), (6, 150), (0, 0)])
def test_edge_case_scores_match_reference_across_broadcast_limits(
    spark, odd, order, broadcast_rows
):
    train_df = odd.filter("doc_id BETWEEN 20 AND 43")
    train_texts = column(train_df, "text")
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        scores_df = score_language(
            odd, PartialMatchModel.fit(train_df, order), UnigramModel.fit(train_df)
        )
        assert_scores(
            scores_df, compute_expected_scores(EDGE_CASE_ROWS, train_texts, order)
        )


def test_words_rare_in_training_are_fully_counted_but_shuffled_once_per_document(
    spark, monkeypatch
):
    checkpoint_calls = []
    monkeypatch.setattr(
        tallies, "checkpoint", record_calls(tallies.checkpoint, checkpoint_calls)
    )
    train_texts = ["seldom " + "often " * 50, "often seen"]
    rows = [(doc_id, "seldom never " * 200 + "often") for doc_id in range(30)] + [
        (30, "seldom " * 5000),
        (31, "seen"),
    ]
    train_df = create_documents_df(spark, list(enumerate(train_texts)))
    models = PartialMatchModel.fit(train_df), UnigramModel.fit(train_df)
    with settings(spark, {BROADCAST_ROWS_SETTING: 1}):
        assert_scores(
            score_language(create_documents_df(spark, rows), *models),
            compute_expected_scores(rows, train_texts, 4),
        )
    rare_word_counts = column(
        checkpoint_calls[0][1].select("doc_id", "words.rare"), "rare", "doc_id"
    )
    assert sorted(rare_word_counts[0]) == [
        (b"never", 200),
        (b"seldom", 200),
    ] and rare_word_counts[30] == [(b"seldom", 5000)]


def test_selected_order_minimizes_code_length_and_is_not_inflated_by_duplicates(spark):
    def generate_second_order_markov_text(rng):
        letters = [rng.randrange(6), rng.randrange(6)]
        for _ in range(80):
            letters.append((letters[-1] + letters[-2] + rng.randrange(2)) % 6)
        return "".join("abcdef"[letter] for letter in letters)

    texts = [
        generate_second_order_markov_text(random.Random(seed)) for seed in range(60)
    ] * 3
    docs_df = create_documents_df(spark, list(enumerate(texts)))
    model = PartialMatchModel.fit_best(docs_df)
    bits_by_order = compute_holdout_bits_per_symbol(docs_df, 5)
    assert model.trial_bits == pytest.approx(bits_by_order)
    assert (
        model.order == bits_by_order.index(min(bits_by_order)) and 2 <= model.order < 5
    )
    expected = compute_expected_scores(list(enumerate(texts)), texts, model.order)
    assert_scores(score_language(docs_df, model, UnigramModel.fit(docs_df)), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "one text"), (None, "one text")]]
)
def test_selects_order_zero_when_train_or_validation_split_is_empty(spark, rows):
    assert PartialMatchModel.fit_best(create_documents_df(spark, rows)).order == 0


def test_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    model = PartialMatchModel.fit(
        create_documents_df(spark, [(1, "abracadabra"), (2, "cadaver")]), order=2
    )
    contexts = [
        (first + 1) << SYMBOL_BITS | (second + 1)
        for first, second in (b"da", b"xa", b"xy")
    ]
    events = [
        (context << SYMBOL_BITS | symbol,)
        for context in contexts
        for symbol in range(1, 258)
    ]
    log_probs_df = model.log_probabilities(
        create_dataframe(spark, events, event="bigint")
    )
    by_context = log_probs_df.selectExpr(
        f"shiftright(event, {SYMBOL_BITS}) AS context", "pow(10, value) AS p"
    ).groupBy("context")
    assert column(by_context.sum("p"), "sum(p)") == pytest.approx([1, 1, 1])


def test_untrained_models_are_uniform_and_empty_input_returns_no_scores(spark, nothing):
    models = (PartialMatchModel.fit(nothing), UnigramModel.fit(nothing))
    rows = [(1, "ab c"), (2, None)]
    assert_scores(
        score_language(create_documents_df(spark, rows), *models),
        compute_expected_scores(rows, [], 4),
    )
    assert score_language(nothing, *models).count() == 0


def test_report_excludes_held_out_rows_from_training(spark, tmp_path):
    rng = random.Random(10)
    rows = [(doc_id, prose(rng, 40)) for doc_id in range(50)]
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.language_model_scores(spark, str(tmp_path)).checkpoint()
    train_rows = [row for row, is_held_out in zip(rows, held_out) if not is_held_out]
    bits_by_order = compute_holdout_bits_per_symbol(
        create_documents_df(spark, train_rows), 5
    )
    (order,) = set(column(report_df, "model_order"))
    assert bits_by_order[order] == min(bits_by_order)
    assert_scores(
        report_df,
        compute_expected_scores(rows, [text for _, text in train_rows], order),
    )
    assert column(report_df, "held_out", "doc_id") == held_out
    assert set(column(report_df, "train_tokens")) == {41 * held_out.count(False)}
