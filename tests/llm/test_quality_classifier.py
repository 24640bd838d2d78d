"""Tests for the compression classifier on held-out texts and against a reference. Low-quality texts are synthetic."""

import math
import random

import numpy as np
import pytest

from quickhook.llm import queries
from quickhook.llm.calibration import fit_logistic, logistic
from quickhook.llm.isotonic import IsotonicCurve
from quickhook.llm.quality_classifier import (
    TYPICAL_BYTES,
    WINDOW_BYTES,
    QualityClassifier,
    classify_quality,
    compressor,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_documents,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import column, create_dataframe, get_physical_plan


def junk(draw, n_words):
    corrupt_word = draw.choice(
        [
            lambda word: word.upper() + "!!",
            lambda word: word + draw.choice("#$%") * 3,
            "{} |".format,
        ]
    )
    return " ".join(map(corrupt_word, split_words(prose(draw, n_words))))


def fit_classifier(spark, examples, **options):
    labels_df = create_dataframe(
        spark, enumerate(label for _, label in examples), doc_id="bigint", quality="int"
    )
    return QualityClassifier.fit(
        create_documents_df(spark, list(enumerate(text for text, _ in examples))),
        labels_df,
        **options,
    )


def compute_reference_score(model, text):
    data, (bad_compressor, good_compressor) = (text or "").encode(), map(
        compressor, model.dictionaries
    )
    n_windows = math.ceil(len(data) / WINDOW_BYTES)
    bytes_saved = 0
    for i in range(n_windows):
        window = data[len(data) * i // n_windows : len(data) * (i + 1) // n_windows]
        bytes_saved += len(bad_compressor.compress(window)) - len(
            good_compressor.compress(window)
        )
    margin = (bytes_saved + TYPICAL_BYTES * model.typical_margin) / (
        len(data) + TYPICAL_BYTES
    )
    calibrated_scores = [
        np.interp(margin, *zip(*model.isotonic.points)),
        logistic(model.intercept + model.slope * margin),
    ]
    return np.dot(calibrated_scores, [model.isotonic_weight, 1 - model.isotonic_weight])


@pytest.fixture(scope="module")
def model(spark):
    """Fit a classifier on a sample of examples that include duplicates, nulls and a text with conflicting labels."""
    rng = random.Random(8)
    examples = [(prose(rng, 150), 1) for _ in range(400)] + [
        (junk(rng, 150), 0) for _ in range(100)
    ]
    edge_cases = [examples[-1]] * 20 + [
        (examples[0][0], 0),
        (None, 0),
        ("", 1),
        (junk(rng, 9), None),
    ]
    return fit_classifier(
        spark, examples + edge_cases, rows_per_class=200, windows_per_class=250
    )


def test_classifies_held_out_texts_of_varying_length(spark, model):
    rng = random.Random(9)
    texts = [
        generate_text(rng, n_words)
        for generate_text in (junk, prose)
        for n_words in (20, 50, 300, 5000) * 10
    ]
    scores = column(
        classify_quality(create_documents_df(spark, list(enumerate(texts))), model),
        "score",
        "doc_id",
    )
    assert [score >= 0.5 for score in scores] == [False] * 40 + [True] * 40


def test_rejects_low_quality_text_with_clean_prefix(spark, model):
    rng = random.Random(10)
    docs_df = create_documents_df(
        spark,
        [
            (1, prose(rng, 1000) + junk(rng, 9000)),
            (2, junk(rng, 100) + prose(rng, 9000)),
        ],
    )
    assert column(filter_by_quality(docs_df, model), "doc_id") == [2]


def test_keeps_texts_too_short_to_compress(spark, model):
    assert (
        filter_by_quality(
            create_documents_df(spark, [(1, "Kari tune."), (2, ""), (3, None)]), model
        ).count()
        == 3
    )


def test_edge_case_scores_match_reference(odd, nothing, model):
    expected = [compute_reference_score(model, text) for _, text in EDGE_CASE_ROWS]
    assert sorted(column(classify_quality(odd, model), "score")) == pytest.approx(
        sorted(expected)
    )
    assert_documents(
        filter_by_quality(odd, model, 0.3),
        [row for row, score in zip(EDGE_CASE_ROWS, expected) if score >= 0.3],
    )
    assert (
        classify_quality(nothing, model).count()
        == filter_by_quality(nothing, model).count()
        == 0
    )


def test_fits_with_few_or_no_labels(spark, odd):
    assert set(column(classify_quality(odd, fit_classifier(spark, [])), "score")) == {
        0.5
    }
    small_sample_model = fit_classifier(
        spark,
        [(letter, 1) for letter in "abcdefghijklmnopqrstuvwxyz"]
        + [("#", 0), ("$ $", 0), (None, 0)],
    )
    assert all(
        0 <= score <= 1
        for score in column(classify_quality(odd, small_sample_model), "score")
    )


def test_weighted_logistic_regression_recovers_coefficients_from_imbalanced_sample():
    rng = np.random.default_rng(0)
    features = np.column_stack([np.ones(60_000), rng.normal(size=60_000)])
    labels = rng.random(60_000) < logistic(features @ [2.0, 3.0])
    sample_mask = ~labels | (rng.random(60_000) < 0.25)
    coefficients = fit_logistic(
        features[sample_mask],
        labels[sample_mask],
        np.where(labels[sample_mask], 4.0, 1.0),
        ridge=0.01,
    )
    assert coefficients == pytest.approx([2.0, 3.0], abs=0.1)


def test_isotonic_regression_matches_min_max_formula_with_ties_and_weights():
    rng = np.random.default_rng(1)
    raw_scores = rng.integers(25, size=300)
    sample_weights = rng.choice([1.0, 3.5], 300)
    labels = rng.random(300) < raw_scores / 25

    def compute_positive_rate(low, high):
        return np.average(
            labels,
            weights=sample_weights * ((low <= raw_scores) & (raw_scores <= high)),
        )

    expected = [
        max(
            min(compute_positive_rate(low, high) for high in range(x, 25))
            for low in range(x + 1)
        )
        for x in range(25)
    ]
    points = IsotonicCurve.fit(raw_scores.astype(float), labels, sample_weights).points
    assert np.interp(range(25), *zip(*points)) == pytest.approx(expected)


def test_rejects_repeated_word_texts_despite_label_noise(spark):
    rng = random.Random(11)
    repetitive_texts = [
        f"{split_words(prose(rng, 3))[1]}{i} " * 120 for i in range(220)
    ]
    examples = [(prose(rng, 150), 1) for _ in range(1400)] + [
        (text, 0) for text in repetitive_texts[20:]
    ]
    model = fit_classifier(
        spark, examples + [(junk(rng, 150), int(i % 8 == 0)) for i in range(400)]
    )
    accepted_df = filter_by_quality(
        create_documents_df(
            spark, list(enumerate([*repetitive_texts[:20], prose(rng, 150)]))
        ),
        model,
        0.3,
    )
    assert get_physical_plan(accepted_df).count("by_block(") == 1
    assert column(accepted_df, "doc_id") == [20]


def test_report_is_accurate_and_calibrated_on_held_out_labels(spark, corpus_folder):
    held_out_df = queries.quality_scores(spark, corpus_folder).where("held_out")
    labelled_pdf = held_out_df.join(
        spark.read.parquet(f"{corpus_folder}/labels.parquet"), "doc_id"
    ).toPandas()
    assert (labelled_pdf.predicted == labelled_pdf.quality).mean() > 0.93
    assert (
        (labelled_pdf.score - labelled_pdf.quality) ** 2
    ).mean() < 0.4 * labelled_pdf.quality.var()
