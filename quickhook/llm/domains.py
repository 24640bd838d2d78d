"""Probabilistic domain classification: naive Bayes over hashed words, with temperature scaling on held-out rows."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quickhook.functions.expressions import aggregate, position_in
from quickhook.llm.selection import bounded_sample, with_texts
from quickhook.llm.texts import (
    TextBatch,
    to_list_array,
    to_struct_array,
    apply_text_kernel,
    sum_segments,
)

N_BUCKETS = 1 << 18

# Weight of the pooled word distribution when smoothing each domain's own, so that unseen words favour no domain.
POOLED_SHARE = 0.1

# Naive Bayes is overconfident on long texts. The log-likelihood of n words is scaled by sharpness / sqrt(n).
SHARPNESS_CHOICES = (4.0, 2.0, 1.0, 0.5, 0.25, 0.1, 0.03, 0.01, 0.0)
IS_HELD_OUT = "pmod(xxhash64(text), 5) = 0"

# Round probabilities so that similar documents get identical values and can be aggregated.
DIGITS = 4


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes classifier over `domains`. The first entry, None, is the catch-all for unrequested domains."""

    domains: tuple[str | None, ...]
    prior: np.ndarray
    log_likelihoods: np.ndarray
    sharpness: float = SHARPNESS_CHOICES[0]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        names: Sequence[str],
        max_rows: int = 5000,
    ) -> DomainClassifier:
        """Fit the domains in `names` on at most `max_rows` documents that have `labels` (`doc_id`, `domain`).

        Null labels are ignored. A domain without examples is never predicted; with no examples at all, None always is.
        """
        indexed = labels.filter("domain IS NOT NULL").selectExpr(
            "doc_id", f"{position_in('domain', names)} AS domain"
        )
        sample = with_texts(bounded_sample(indexed, max_rows, "doc_id"), docs)
        n_rows = np.bincount(
            sample.select("domain").toArrow()[0].to_numpy(), minlength=len(names) + 1
        )
        prior = n_rows / n_rows.sum() if n_rows.any() else np.eye(len(n_rows))[0]
        model = cls(
            (None, *names),
            prior,
            _log_likelihoods(sample.filter(f"NOT {IS_HELD_OUT}"), len(prior)),
        )
        return replace(
            model, sharpness=model._best_sharpness(sample.filter(IS_HELD_OUT))
        )

    def classify(self) -> Column:
        """Classify `text`, returning `n_tokens` (word count) and per-domain `evidence` (log-likelihood) and `posterior`.

        For a text without words, the posterior is the prior.
        """
        table = SparkSession.active().sparkContext.broadcast(self.log_likelihoods)
        prior, sharpness = self.prior, self.sharpness

        def classify_batch(texts: TextBatch) -> pa.StructArray:
            buckets, bounds = _hashed_words(texts)
            evidence = sum_segments(table.value.take(buckets, axis=0), bounds)
            n_words = np.diff(bounds)
            posterior = _posterior(prior, evidence, n_words, sharpness).round(DIGITS)
            offsets = np.arange(len(texts) + 1) * len(prior)
            fields = {
                "evidence": to_list_array(evidence.ravel(), offsets),
                "posterior": to_list_array(posterior.ravel(), offsets),
            }
            return to_struct_array(n_tokens=n_words, **fields)

        return apply_text_kernel(
            classify_batch,
            "n_tokens long, evidence array<double>, posterior array<double>",
        )

    def _best_sharpness(self, held_out: DataFrame) -> float:
        rows = sorted(
            held_out.select("domain", self.classify().alias("found"))
            .select("domain", "found.*")
            .collect()
        )
        evidence = np.array([row.evidence for row in rows]).reshape(
            -1, len(self.domains)
        )
        n_words, labels = (
            np.array([row[name] for row in rows], int)
            for name in ("n_tokens", "domain")
        )

        def log_loss(sharpness: float) -> float:
            probs = _posterior(self.prior, evidence, n_words, sharpness)[
                np.arange(len(rows)), labels
            ]
            return -np.log(probs + 10.0**-DIGITS).sum()

        return min(SHARPNESS_CHOICES, key=log_loss)


def _hashed_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    vocabulary, indices = words.strings.distinct()
    buckets = np.fromiter(map(zlib.crc32, vocabulary.to_list()), np.int64) % N_BUCKETS
    return buckets.take(indices), words.bounds


def _log_likelihoods(labelled: DataFrame, n_domains: int) -> np.ndarray:
    buckets = apply_text_kernel(
        lambda texts: to_list_array(*_hashed_words(texts)), "array<bigint>"
    )
    words = labelled.select("domain", F.explode(buckets).alias("bucket"))
    bucket, domain, n = (
        aggregate(words, ["bucket", "domain"], n="count(*)").toArrow().columns
    )
    counts = np.zeros((N_BUCKETS, n_domains))
    counts[bucket.to_numpy(), domain.to_numpy()] = n.to_numpy()
    pooled_probs = (counts.sum(1, keepdims=True) + 1) / (counts.sum() + N_BUCKETS)
    domain_probs = (counts + pooled_probs) / (counts.sum(0) + 1)
    return np.log((1 - POOLED_SHARE) * domain_probs + POOLED_SHARE * pooled_probs)


def _posterior(
    prior: np.ndarray, evidence: np.ndarray, n_words: np.ndarray, sharpness: float
) -> np.ndarray:
    scaled = (
        evidence * np.minimum(sharpness / np.sqrt(np.maximum(n_words, 1)), 1)[:, None]
    )
    masked = np.where(prior > 0, scaled, -np.inf)
    odds = prior * np.exp(masked - masked.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)
