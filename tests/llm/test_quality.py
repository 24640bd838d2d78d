"""Tests for quality signals against a brute-force reference and the label model against known accuracies and labels."""

import random
from collections import Counter

import numpy as np
import pytest

from quickhook.llm import quality, queries
from quickhook.llm.quality import LabelModel, LabellingRule, assess_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import LARGE_DATA_SETTINGS, create_dataframe, settings

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_pairs",
    "n_echo_words",
]


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*[words[offset:] for offset in range(8)]))
    bigrams = list(zip(words, words[1:]))
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    basic_counts = (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
    )
    return (
        *basic_counts,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(bigrams)),
        sum(a == b for a, b in bigrams),
    )


def test_counts_match_reference_and_base_filter_failures_are_rejected(odd):
    assessed_df = assess_quality(odd)
    assert to_multiset(assessed_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in EDGE_CASE_ROWS
    )
    for row in assessed_df.collect():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed)
        assert row.n_words or not any(row.votes)


def test_empty_input_returns_no_rows(nothing):
    assert assess_quality(nothing).count() == 0


def test_recovers_accuracies_without_labels_and_downweights_weak_rule(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.9, 0.85, 0.8, 0.55])
    y_true = np.where(rng.random(20_000) < 0.7, 1, -1)[:, None]
    votes = np.where(rng.random((len(y_true), 5)) < accuracies, y_true, -y_true) * (
        rng.random((len(y_true), 5)) < 0.8
    )
    signals_df = create_dataframe(
        spark, votes.tolist(), **dict.fromkeys("abcde", "bigint")
    )
    model = LabelModel.fit(
        signals_df,
        [LabellingRule(name, f"{name} < 0", f"{name} > 0") for name in "abcde"],
    )
    assert model.share_good == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)
    conflicting_row = model.judge(
        signals_df.filter("a = 1 AND b = 1 AND c = 0 AND d = 0 AND e = -1")
    ).first()
    odds = 0.7 / 0.3 * 0.97 / 0.03 * 0.9 / 0.1 * 0.45 / 0.55
    assert conflicting_row.quality == pytest.approx(odds / (1 + odds), abs=0.002)


def test_fit_matches_reference_expectation_maximization(spark):
    def estimate_proportion(successes, failures, prior):
        return (successes + prior * quality.PRIOR_DOCUMENTS) / (
            successes + failures + quality.PRIOR_DOCUMENTS
        )

    rng = np.random.default_rng(3)
    y_true = np.where(rng.random((3000, 1)) < 0.6, 1, -1)
    votes = np.where(rng.random((3000, 4)) < [0.95, 0.9, 0.8, 0.7], y_true, -y_true) * (
        rng.random((3000, 4)) < 0.8
    )
    pos_votes = votes > 0
    neg_votes = votes < 0
    posterior = (votes.min(axis=1) >= 0).astype(float)
    for _ in range(500):
        prior = estimate_proportion(
            posterior.sum(), (1 - posterior).sum(), quality.PRIOR_SHARE_GOOD
        )
        accuracy_on_good = estimate_proportion(
            posterior @ pos_votes, posterior @ neg_votes, quality.PRIOR_ON_GOOD
        )
        accuracy_on_bad = estimate_proportion(
            (1 - posterior) @ neg_votes,
            (1 - posterior) @ pos_votes,
            quality.PRIOR_ON_BAD,
        )
        joint_good = prior * (
            accuracy_on_good**pos_votes * (1 - accuracy_on_good) ** neg_votes
        ).prod(axis=1)
        posterior = joint_good / (
            joint_good
            + (1 - prior)
            * (accuracy_on_bad**neg_votes * (1 - accuracy_on_bad) ** pos_votes).prod(
                axis=1
            )
        )
    signals_df = create_dataframe(
        spark, votes.tolist(), **dict.fromkeys("abcd", "bigint")
    )
    model = LabelModel.fit(
        signals_df,
        [LabellingRule(name, f"{name} < 0", f"{name} > 0") for name in "abcd"],
    )
    actual = [model.share_good, *model.accuracy_on_good, *model.accuracy_on_bad]
    assert actual == pytest.approx(
        [prior, *accuracy_on_good, *accuracy_on_bad], abs=1e-3
    )


def test_drops_each_corruption_type_and_keeps_clean_text(spark):
    rng = random.Random(2)
    corruptions = [
        lambda w: f"{w} |",
        lambda w: f"{w}###",
        lambda w: f"{w.upper()}!!",
        lambda w: " ".join([w] * 5),
    ]
    clean_texts = [prose(rng, rng.randint(25, 300)) for _ in range(200)]
    corrupted_texts = [
        " ".join(map(corrupt_word, split_words(prose(rng, 90))))
        for corrupt_word in corruptions * 8
    ]
    accepted_df = assess_quality(
        create_documents_df(spark, list(enumerate(clean_texts + corrupted_texts)))
    ).filter("kept")
    assert sorted(row.doc_id for row in accepted_df.collect()) == list(
        range(len(clean_texts))
    )


def test_driver_and_distributed_fits_match_with_forty_rules(spark):
    rng = np.random.default_rng(1)
    accuracies = np.linspace(0.7, 0.98, 40)
    names = [f"r{n}" for n in range(40)]
    y_true = np.where(rng.random(8000) < 0.7, 1, -1)[:, None]
    votes = np.where(rng.random((len(y_true), 40)) < accuracies, y_true, -y_true) * (
        rng.random((len(y_true), 40)) < 0.8
    )
    signals_df = create_dataframe(
        spark, votes.tolist(), **dict.fromkeys(names, "bigint")
    )
    rules = [LabellingRule(name, f"{name} < 0", f"{name} > 0") for name in names]
    driver_model = LabelModel.fit(signals_df, rules)
    with settings(spark, LARGE_DATA_SETTINGS):
        distributed_model = LabelModel.fit(signals_df, rules)
    assert (
        distributed_model.share_good == pytest.approx(driver_model.share_good)
        and abs(distributed_model.share_good - 0.7) < 0.02
    )
    assert distributed_model.accuracy_on_bad == pytest.approx(
        driver_model.accuracy_on_bad
    )
    assert distributed_model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)


def test_rejects_empty_rule_list(odd):
    with pytest.raises(ValueError, match="rule"):
        LabelModel.fit(odd, [])


def test_predictions_match_unseen_ground_truth_labels(spark, corpus_folder):
    predictions_df = (
        queries.quality_verdicts(spark, corpus_folder)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
    )
    labelled_df = predictions_df.join(
        spark.read.parquet(f"{corpus_folder}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99
