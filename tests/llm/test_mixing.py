"""Tests for domain posteriors, and for sampling rates against their targets and a dense reference solution."""

import random

import numpy as np
import pytest

from quickhook.llm.domains import DomainClassifier
from quickhook.llm.mixing import Mixture
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_documents,
    to_multiset,
    create_documents_df,
    prose,
)
from tests.support import create_dataframe

DIALECTS = ["north"] * 3 + ["south"]


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents in two dialects, followed by short, ambiguous documents starting at ID 400."""
    rng = random.Random(8)
    texts = [
        prose(rng, rng.randint(20, 90), DIALECTS[doc_id % 4]) for doc_id in range(400)
    ]
    return create_documents_df(
        spark,
        list(
            enumerate(texts + ["the of and in with " * (n % 5 + 1) for n in range(100)])
        ),
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(doc_id, DIALECTS[doc_id % 4]) for doc_id in range(200)] + [
        (200, None),
        (None, "south"),
    ]
    return DomainClassifier.fit(
        docs,
        create_dataframe(spark, labels, doc_id="bigint", domain="string"),
        ["north", "south"],
        150,
    )


def to_arrays(rates_df):
    rates_pdf = rates_df.orderBy("doc_id").toPandas()
    return (
        np.stack(rates_pdf.posterior),
        rates_pdf.n_tokens.to_numpy(),
        rates_pdf.rate.to_numpy(),
        rates_pdf.n_copies.to_numpy(),
    )


def test_classifies_held_out_texts_and_rates_achieve_target_weights(docs, classifier):
    mixture = Mixture.fit(docs, classifier, {"north": 2, "south": 2})
    posterior, n_tokens, rates, n_copies = to_arrays(mixture.rates(docs))
    assert [
        classifier.domains[index] for index in posterior[200:400].argmax(1)
    ] == DIALECTS * 50
    assert posterior[400:].max() < 0.999
    assert (n_tokens * rates) @ posterior == pytest.approx(mixture.expected)
    assert mixture.expected / mixture.expected.sum() == pytest.approx(
        [0, 0.5, 0.5], abs=2e-4
    )
    assert 0 < rates.min() and 0.95 < rates.max() <= 1
    assert (n_tokens * n_copies) @ posterior == pytest.approx(mixture.targets, rel=0.15)


def test_unconstrained_rates_match_least_squares_nearest_to_uniform_and_set_copy_counts(
    docs, classifier
):
    mixture = Mixture.fit(
        docs, classifier, {"north": 0.4, "south": 0.6}, total_tokens=30_000, max_rate=9
    )
    posterior, n_tokens, rates, n_copies = to_arrays(mixture.rates(docs))
    uniform_rate = 30_000 / n_tokens.sum()
    adjustment = np.linalg.lstsq(
        posterior.T * np.sqrt(n_tokens),
        mixture.targets - uniform_rate * n_tokens @ posterior,
    )[0]
    assert rates == pytest.approx(
        uniform_rate + adjustment / np.sqrt(n_tokens), abs=1e-3
    )
    assert (np.abs(n_copies - rates) < 1).all() and n_copies.max() > 2
    assert to_multiset(mixture.mix(docs).select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in np.repeat(range(500), n_copies)
    )


def test_rates_are_clipped_to_bounds_for_infeasible_targets(docs, classifier):
    mixture = Mixture.fit(
        docs, classifier, {"north": 0, "south": 1}, total_tokens=10**6
    )
    posterior, _, rates, _ = to_arrays(mixture.rates(docs))
    assert (rates[posterior[:, 2] > 0.99] == 1).all() and (
        rates[posterior[:, 1] == 1] == 0
    ).all()
    assert mixture.expected[2] < mixture.targets[2]


def test_achieves_target_weights_with_imbalanced_domains(docs, classifier):
    imbalanced_df = docs.where("doc_id < 400 AND (doc_id % 4 != 3 OR doc_id % 12 = 3)")
    achieved_weights = Mixture.fit(
        imbalanced_df, classifier, {"north": 1, "south": 1}
    ).reached
    assert achieved_weights == pytest.approx(
        {None: 0, "north": 0.5, "south": 0.5}, abs=2e-4
    )


def test_least_scale_limits_downsampling_caused_by_single_document_domain(
    docs, classifier, caplog
):
    imbalanced_df = docs.where("doc_id = 3 OR (doc_id < 400 AND doc_id % 4 != 3)")
    mixture = Mixture.fit(
        imbalanced_df, classifier, {"north": 0.8, "south": 0.2}, least_scale=0.5
    )
    _, _, rates, _ = to_arrays(mixture.rates(imbalanced_df))
    assert rates[3] > 0.9 and np.delete(rates, 3) == pytest.approx(0.4, abs=0.02)
    assert "but reached" in caplog.text


def test_token_totals_with_clipped_rates_match_projected_gradient_descent(
    docs, classifier
):
    mixture = Mixture.fit(
        docs, classifier, {"north": 0.1, "south": 0.9}, total_tokens=8000
    )
    posterior, n_tokens, rates, _ = to_arrays(mixture.rates(docs))
    preconditioner = np.linalg.pinv(posterior.T * n_tokens @ posterior, rcond=1e-12)
    reference_rates = np.full(len(n_tokens), 0.5)
    for _ in range(20_000):
        reference_rates = (
            reference_rates
            + posterior
            @ preconditioner
            @ (mixture.targets - (n_tokens * reference_rates) @ posterior)
        ).clip(0, 1)
    assert (rates == 1).sum() >= 100 and mixture.expected == pytest.approx(
        (n_tokens * reference_rates) @ posterior, abs=40
    )


def test_preserves_edge_case_rows_and_unweighted_domain_share(odd, classifier):
    mixture = Mixture.fit(odd, classifier, {"north": 1})
    assert to_multiset(mixture.rates(odd).select("doc_id", "n_copies")) == to_multiset(
        (doc_id, 1) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert_documents(mixture.mix(odd), EDGE_CASE_ROWS)


def test_keeps_all_rows_without_labels_and_handles_empty_input(
    spark, odd, nothing, classifier
):
    untrained_classifier = DomainClassifier.fit(
        odd, create_dataframe(spark, [], doc_id="bigint", domain="string"), ["north"]
    )
    assert Mixture.fit(odd, untrained_classifier, {"north": 1}).mix(odd).count() == len(
        EDGE_CASE_ROWS
    )
    assert Mixture.fit(nothing, classifier, {"north": 1}).rates(nothing).count() == 0


def test_rejects_negative_weights(odd, classifier):
    with pytest.raises(ValueError, match="negative"):
        Mixture.fit(odd, classifier, {"north": -1})
