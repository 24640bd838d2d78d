"""Tests for the toxicity model on held-out texts. The insults are synthetic."""

import random
import re

import numpy as np
import pytest

from quickhook.llm import queries, toxicity
from quickhook.llm.compression import make_compressed_size_fn
from quickhook.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_documents,
    to_multiset,
    create_documents_df,
    prose,
    split_words,
)
from tests.support import column, create_dataframe

INSULTS = ("blockwhiff", "dweezleface", "gruntwobble", "fopdoodle")
ABUSIVE_PHRASES = ("nobody wants your kind here", "go back under that rock")


def abusive(draw, n_words):
    words = split_words(prose(draw, n_words))
    for index in draw.sample(range(n_words), 3):
        words[index] = draw.choice(INSULTS)
    return " ".join(words)


def generate_text(draw, is_abusive):
    """Return shuffled prose containing every word in `ABUSIVE_PHRASES`, plus one intact phrase if `is_abusive`."""
    words = (
        split_words(prose(draw, 80))
        + " ".join(ABUSIVE_PHRASES).split()
        + [draw.choice(ABUSIVE_PHRASES)] * is_abusive
    )
    return " ".join(draw.sample(words, len(words)))


def fit_model(spark, examples, **options):
    labels_df = create_dataframe(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        doc_id="bigint",
        toxic="int",
    )
    return ToxicityModel.fit(
        create_documents_df(spark, list(enumerate(text for text, _ in examples))),
        labels_df,
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on a sample of training data that includes a heavily duplicated abusive text and some nulls."""
    rng = random.Random(5)
    examples = [(prose(rng, 80), 0) for _ in range(300)] + [
        (abusive(rng, 80), 1) for _ in range(60)
    ]
    edge_cases = [(f"{abusive(rng, 80)} bystander", 1)] * 40 + [
        (None, 0),
        (None, 1),
        (abusive(rng, 9), None),
    ]
    return fit_model(spark, examples + edge_cases, rows_per_class=200)


@pytest.fixture(scope="module")
def phrase_model(spark):
    rng = random.Random(11)
    return fit_model(
        spark, [(generate_text(rng, label), label) for label in [0] * 300 + [1] * 80]
    )


def test_classifies_held_out_texts_correctly(spark, model):
    rng = random.Random(6)
    texts = [
        generate(rng, rng.randint(20, 300))
        for generate in (prose, abusive)
        for _ in range(40)
    ]
    scores = column(
        score_toxicity(create_documents_df(spark, list(enumerate(texts))), model),
        "score",
        "doc_id",
    )
    assert [score >= 0.5 for score in scores] == [False] * 40 + [True] * 40


def test_duplicates_do_not_add_benign_words_to_toxic_dictionary(model):
    assert sorted(model.words.toxic.decode().split()) == sorted(INSULTS)


def test_detects_abusive_phrases_made_of_benign_words(spark, phrase_model):
    rng = random.Random(12)
    texts = [generate_text(rng, is_abusive) for is_abusive in (0, 1) for _ in range(50)]
    scores = column(
        score_toxicity(
            create_documents_df(spark, list(enumerate(texts))), phrase_model
        ),
        "score",
        "doc_id",
    )
    assert not phrase_model.words.toxic and all(
        phrase.encode() in phrase_model.phrases.toxic for phrase in ABUSIVE_PHRASES
    )
    assert [score >= 0.5 for score in scores] == [False] * 50 + [True] * 50


def test_scores_match_zstandard_reference_implementation(spark, model, phrase_model):
    def iter_max_hit_counts(dictionaries, words, width, step, min_gains):
        toxic_size = make_compressed_size_fn(dictionaries.toxic, 64)
        ordinary_size = make_compressed_size_fn(dictionaries.ordinary, 64)
        windows = {
            start: f" {' '.join(words[start : start + width])} ".encode()
            for start in range(0, len(words), step)
        }
        for min_gain in min_gains:
            hits = [
                start
                for start, window in windows.items()
                if ordinary_size(window) - toxic_size(window) >= min_gain
            ]
            yield max(
                (
                    sum(start <= hit < start + toxicity.PASSAGE_WORDS for hit in hits)
                    for start in hits
                ),
                default=0,
            )

    def compute_reference_score(fitted_model, text):
        words = re.findall(r"[a-z0-9]+", text.lower())
        counts = [
            len(words),
            *iter_max_hit_counts(fitted_model.words, words, 1, 1, toxicity.WORD_GAINS),
        ]
        counts += iter_max_hit_counts(
            fitted_model.phrases,
            words,
            toxicity.WINDOW_WORDS,
            toxicity.WINDOW_STEP,
            toxicity.PHRASE_GAINS,
        )
        return 1 / (1 + np.exp(-fitted_model.weights @ [1, *np.log1p(counts)]))

    rng = random.Random(13)
    texts = [
        "",
        "one",
        *[abusive(rng, 20 * n) + generate_text(rng, n % 2) for n in range(1, 20)],
    ]
    for fitted_model in (model, phrase_model):
        scores = column(
            score_toxicity(
                create_documents_df(spark, list(enumerate(texts))), fitted_model
            ),
            "score",
            "doc_id",
        )
        assert scores == pytest.approx(
            [compute_reference_score(fitted_model, text) for text in texts]
        )


def test_dictionaries_include_full_vocabulary(spark):
    words = [*(f"word{i}" for i in range(60_000)), "long" * 30]
    assert sorted(
        fit_model(spark, [(" ".join(words), 0)]).words.ordinary.decode().split()
    ) == sorted(words)


def test_detects_uppercase_abuse_at_end_of_long_text(spark, model):
    rng = random.Random(7)
    benign_text = prose(rng, 30_000)
    docs = create_documents_df(
        spark,
        [
            (1, benign_text),
            (2, benign_text + " ".join(abusive(rng, 30).upper() for _ in range(3))),
        ],
    )
    assert column(drop_toxic(docs, model), "doc_id") == [1]


def test_edge_case_rows_score_low_and_are_retained(odd, nothing, model):
    result_df = score_toxicity(odd, model).selectExpr(
        "doc_id", "score > 0 AND score < 0.5"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, True) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert_documents(drop_toxic(odd, model), EDGE_CASE_ROWS)
    assert drop_toxic(nothing, model).count() == 0


def test_model_without_training_data_drops_no_rows(spark, odd):
    assert drop_toxic(odd, fit_model(spark, [])).count() == len(EDGE_CASE_ROWS)


def test_report_has_high_f1_on_held_out_labels(spark, corpus_folder):
    held_out_df = queries.toxicity_scores(spark, corpus_folder).filter("held_out")
    labelled_df = held_out_df.join(
        spark.read.parquet(f"{corpus_folder}/labels.parquet"), "doc_id"
    )
    assert (
        labelled_df.selectExpr(
            "2 * sum(toxic * predicted) / sum(toxic + predicted)"
        ).first()[0]
        > 0.85
    )
