"""Resample a corpus to target domain weights when domain membership is probabilistic.

Each document gets a sampling rate, which is its expected number of copies. A domain's expected token count is the sum
of rate * tokens * probability. Projected gradient descent fits these counts to their targets by least squares.

A document's gradient depends only on its domain probabilities and each domain's current residual, so a step takes one
distributed aggregation and is stored as a small vector. Any document's rate can be computed from its text by replaying
the steps, which avoids storing or joining a table of rates.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.llm.domains import DomainClassifier
from quickhook.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# Step sizes tried in each line search. The larger ones help when most rates are clipped to a bound.
STEP_SIZES = (1, 2, 4, 8, 16, 64, 256)

# Treat the targets as infeasible once a step reduces the squared error by less than this fraction.
CONVERGENCE_TOLERANCE = 0.005

# Log a warning if a domain's share differs from its target by more than this.
TARGET_MISS_THRESHOLD = 0.005


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rate model, with target (`targets`) and `expected` token counts for each classifier domain."""

    classifier: DomainClassifier
    targets: np.ndarray
    expected: np.ndarray
    max_rate: float
    first_rate: float
    steps: tuple[np.ndarray, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        total_tokens: float | None = None,
        max_rate: float = 1.0,
        tolerance: float = 1e-4,
        headroom: float = 0.02,
        least_scale: float = 0.0,
    ) -> Mixture:
        """Fit sampling rates in [0, `max_rate`] on all `docs` until every domain's share is within `tolerance`.

        Domains without a weight keep their current share, and the others split the remainder by weight. A domain
        that is not the most likely one for any document is treated as absent. `total_tokens` defaults to the largest
        total these shares allow: the scarcest domain is fully used, less `headroom` so the rates can still adjust.

        A positive `least_scale` favors output size over the weights. Domains then get their share of at least that
        fraction of the corpus, capped by their available tokens. If the targets are infeasible, the least-squares
        solution is returned. In both cases `reached` reports the resulting shares, and a missed target logs a warning.
        """
        if min(weights.values(), default=0) < 0 or max_rate <= 0:
            raise ValueError(
                "weights can't be negative, and the greatest rate must be positive"
            )
        classified_df = docs.select(classifier.classify().alias("found")).select(
            "found.*"
        )
        token_counts_df = checkpoint(
            aggregate(classified_df, ["posterior"], n_tokens="sum(n_tokens)")
        )
        prob_exprs = [f"posterior[{i}]" for i in range(len(classifier.domains))]
        product_exprs = [
            f"{left} * {right}" for left in prob_exprs for right in prob_exprs
        ]
        is_top_exprs = [f"int({prob} = array_max(posterior))" for prob in prob_exprs]
        available_tokens, top_domain_tokens, *gram_matrix = _token_sums(
            token_counts_df, [*prob_exprs, *is_top_exprs, *product_exprs]
        ).reshape(-1, len(prob_exprs))
        if not available_tokens.any():
            return cls(
                classifier,
                available_tokens,
                available_tokens,
                max_rate,
                min(1.0, max_rate),
            )
        shares = _target_shares(
            available_tokens,
            np.array([weights.get(name, np.nan) for name in classifier.domains]),
            top_domain_tokens > 0,
        )
        max_targets = max_rate * _max_feasible_targets(
            available_tokens, shares, headroom, least_scale
        )
        targets = max_targets if total_tokens is None else shares * total_tokens
        initial_rate = min(targets.sum() / available_tokens.sum(), max_rate)
        mixture = cls(
            classifier, targets, initial_rate * available_tokens, max_rate, initial_rate
        )
        # Preconditioning with the domains' Gram matrix makes a step size of 1 safe, and exact if no rate is clipped.
        preconditioner = np.linalg.pinv(
            np.array(gram_matrix), rcond=1e-12, hermitian=True
        )
        previous_error = np.inf
        while True:
            residual = mixture.targets - mixture.expected
            error = mixture._error(preconditioner)
            if (
                np.abs(residual).max() <= tolerance * targets.sum()
                or not 0 < error < (1 - CONVERGENCE_TOLERANCE) * previous_error
            ):
                break
            mixture = mixture._descend(token_counts_df, preconditioner)
            previous_error = error
        if (
            np.abs(list(mixture.reached.values()) - shares).max()
            > TARGET_MISS_THRESHOLD
        ):
            log.warning(
                "asked for %s, but reached %s",
                dict(zip(classifier.domains, shares.tolist())),
                mixture.reached,
            )
        return mixture

    @property
    def reached(self) -> dict[str | None, float]:
        """Each domain's share of the expected tokens."""
        return dict(
            zip(
                self.classifier.domains,
                (self.expected / (self.expected.sum() or 1)).tolist(),
            )
        )

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return `doc_id`, `n_tokens`, the most likely `domain`, `posterior`, `rate` and `n_copies` per document.

        `n_copies` is the rate stochastically rounded using a hash of the ID and `seed`, so duplicate rows get the
        same count. Ties go to the earlier domain. Empty texts get the rate implied by the prior.
        """
        domain_literals = ", ".join(
            "string(NULL)" if name is None else literal(name)
            for name in self.classifier.domains
        )
        domain_expr = f"element_at(array({domain_literals}), int(array_position(posterior, array_max(posterior)))) AS domain"
        return self._drawn(docs, seed).selectExpr(
            "doc_id", "n_tokens", domain_expr, "posterior", "rate", "n_copies"
        )

    def mix(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each document `n_copies` times (see `rates`), preserving all columns. Requires no shuffle."""
        return (
            self._drawn(docs, seed)
            .selectExpr("whole", "explode(array_repeat(0, n_copies))")
            .select("whole.*")
        )

    def _error(self, preconditioner: np.ndarray) -> float:
        return (
            (self.targets - self.expected)
            @ preconditioner
            @ (self.targets - self.expected)
        )

    def _descend(
        self, token_counts_df: DataFrame, preconditioner: np.ndarray
    ) -> Mixture:
        """Take the projected gradient step with the lowest error, evaluating all step sizes in a single pass."""
        direction = preconditioner @ (self.targets - self.expected)
        domain_indices = range(len(self.targets))
        candidates = [
            replace(self, steps=(*self.steps, step_size * direction))
            for step_size in STEP_SIZES
        ]
        rates_df = derive(
            token_counts_df,
            rates=f"array({', '.join(candidate._rate() for candidate in candidates)})",
        )
        sums = _token_sums(
            rates_df,
            [
                f"rates[{i}] * posterior[{j}]"
                for i in range(len(candidates))
                for j in domain_indices
            ],
        )
        evaluated = [
            replace(candidate, expected=tokens)
            for candidate, tokens in zip(candidates, np.split(sums, len(candidates)))
        ]
        return min(evaluated, key=lambda candidate: candidate._error(preconditioner))

    def _drawn(self, docs: DataFrame, seed: int) -> DataFrame:
        classified_df = docs.select(
            "doc_id",
            F.struct("*").alias("whole"),
            self.classifier.classify().alias("found"),
        )
        rates_df = derive(
            classified_df.select("doc_id", "whole", "found.*"), rate=self._rate()
        )
        uniform_expr = f"shiftrightunsigned(xxhash64(doc_id, {literal(seed)}), 12) / {literal(2.0**52)}"
        return derive(
            rates_df,
            n_copies=f"int(floor(rate)) + int({uniform_expr} < rate - floor(rate))",
        )

    def _rate(self) -> str:
        initial_rate_expr = literal(float(self.first_rate))
        if not self.steps:
            return initial_rate_expr
        step_literals = ", ".join(
            f"array({', '.join(map(literal, step))})" for step in self.steps
        )
        delta_expr = " + ".join(
            f"posterior[{i}] * step[{i}]" for i in range(len(self.targets))
        )
        clipped_expr = f"least(greatest(so_far + {delta_expr}, 0D), {literal(float(self.max_rate))})"
        return f"aggregate(array({step_literals}), {initial_rate_expr}, (so_far, step) -> {clipped_expr})"


def _token_sums(df: DataFrame, weight_exprs: list[str]) -> np.ndarray:
    return np.array(
        df.selectExpr(
            *[f"coalesce(sum(n_tokens * {weight}), 0D)" for weight in weight_exprs]
        ).first()
    )


def _max_feasible_targets(
    available_tokens: np.ndarray,
    shares: np.ndarray,
    headroom: float,
    least_scale: float,
) -> np.ndarray:
    max_total = np.min(available_tokens[shares > 0] / shares[shares > 0])
    # A corpus that already matches the target shares needs no headroom and is kept in full.
    effective_headroom = min(headroom, available_tokens.sum() / max_total - 1)
    return (1 - effective_headroom) * np.minimum(
        shares * max(max_total, least_scale * available_tokens.sum()), available_tokens
    )


def _target_shares(
    available_tokens: np.ndarray, weights: np.ndarray, is_present: np.ndarray
) -> np.ndarray:
    shares = available_tokens / available_tokens.sum()
    is_weighted = is_present & ~np.isnan(weights)
    if weights[is_weighted].any():
        shares[is_weighted] = (
            shares[is_weighted].sum()
            * weights[is_weighted]
            / weights[is_weighted].sum()
        )
    elif shares[~is_weighted].any():
        shares = np.where(is_weighted, 0, shares / shares[~is_weighted].sum())
    return shares
