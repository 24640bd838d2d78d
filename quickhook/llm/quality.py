"""Document quality scoring with weak supervision.

Each labelling rule votes good, votes bad or abstains. No labels are needed: expectation-maximisation (EM) estimates
each rule's accuracy from the agreement between rules across the corpus (Dawid and Skene, 1979). A document's score is
the posterior probability that it is good, so a single unreliable rule can be outvoted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.llm.text_signals import text_signals
from quickhook.operators.lookup import Lookup
from quickhook.sources.scratch import checkpoint

# Documents that are too short or too repetitive are rejected regardless of the votes.
FAILS_BASE_CHECK = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Priors, weighted by a pseudo-count of documents: most documents are good, a rule rarely flags a good document,
# and a bad document triggers only some of the rules.
PRIOR_DOCUMENTS = 10.0
PRIOR_SHARE_GOOD = 0.8
PRIOR_ON_GOOD = 0.98
PRIOR_ON_BAD = 0.4


@dataclass(frozen=True)
class LabellingRule:
    """SQL predicates over text signals. Votes bad if `bad` holds, else good if `good` holds, and otherwise abstains."""

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    LabellingRule(
        "word_length",
        "word_chars > 12 * n_words OR word_chars < 2 * n_words",
        "word_chars < 8 * n_words",
    ),
    LabellingRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    LabellingRule(
        "plain_words", "n_plain_words < 0.75 * n_words", "n_plain_words > 0.9 * n_words"
    ),
    LabellingRule(
        "function_words",
        "n_function_words < 0.08 * (n_words - 50)",
        "n_function_words > 0.15 * n_words",
    ),
    LabellingRule(
        "sentences", "100 * (n_sentences + 1) < n_words", "40 * n_sentences > n_words"
    ),
    LabellingRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    LabellingRule(
        "exclamations",
        "n_exclamations > 0.25 * n_words",
        "n_exclamations < 0.05 * n_words",
    ),
    LabellingRule(
        "digits", "n_digits > 0.4 * word_chars", "n_digits < 0.1 * word_chars"
    ),
    LabellingRule(
        "echoes", "n_echo_words > 0.2 * n_words", "n_echo_words < 0.08 * n_words"
    ),
    LabellingRule(
        "variety",
        "n_distinct_words < least(0.3 * n_words, 8 * sqrt(n_words))",
        "n_distinct_words > 0.4 * n_words",
    ),
    LabellingRule(
        "pair_variety",
        "n_distinct_pairs < 0.5 * (n_words - 1)",
        "n_distinct_pairs > 0.7 * n_words",
    ),
    LabellingRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines > 1 AND n_dup_lines < 0.1 * n_lines",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's accuracy on good and on bad documents, excluding abstentions."""

    rules: Sequence[LabellingRule]
    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls,
        signals: DataFrame,
        rules: Sequence[LabellingRule] = RULES,
        tolerance: float = 1e-10,
    ) -> LabelModel:
        """Run EM on the votes for all rows of `signals` until a step gains less than `tolerance` nats per document.

        A document is initialised as bad if any rule votes bad. There is no upper limit on the number of rules.
        """
        if not rules:
            raise ValueError("a label model needs a rule")
        patterns = Lookup.of(
            aggregate(
                signals.selectExpr(f"{_votes_expr(rules)} AS votes"),
                ["votes"],
                n="count(*)",
            )
        )
        e_step = _make_expectation_step(patterns, len(rules))
        expected_counts = e_step(None)[1:]
        prev_objective = -np.inf
        while True:
            good_counts, bad_counts = np.split(expected_counts, 2)
            model = cls._from_tallies(rules, good_counts, bad_counts)
            (log_likelihood,), expected_counts = np.split(e_step(model), [1])
            objective = (log_likelihood + model._log_prior()) / max(
                good_counts[0] + bad_counts[0], 1
            )
            if objective - prev_objective < tolerance:
                return model
            prev_objective = objective

    def judge(self, signals: DataFrame) -> DataFrame:
        """Add the rules' `votes` (1 good, -1 bad, 0 abstain) and `quality`, the probability of being good."""
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        log_ratio_exprs = [
            f"CASE votes[{i}] WHEN 1 THEN {literal(pos)} WHEN -1 THEN {literal(neg)} ELSE 0 END"
            for i, (pos, neg) in enumerate(
                zip(np.log(acc_good / (1 - acc_bad)), np.log((1 - acc_good) / acc_bad))
            )
        ]
        log_odds = " + ".join(
            [literal(np.log(self.share_good / (1 - self.share_good))), *log_ratio_exprs]
        )
        return derive(
            derive(signals, votes=_votes_expr(self.rules)),
            quality=f"1 / (1 + exp(-({log_odds})))",
        )

    @classmethod
    def _from_tallies(
        cls,
        rules: Sequence[LabellingRule],
        good_counts: np.ndarray,
        bad_counts: np.ndarray,
    ) -> LabelModel:
        """Run the M-step on each class's expected counts: documents, then good votes and bad votes per rule."""

        def smooth_rate(
            successes: np.ndarray, failures: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + prior * PRIOR_DOCUMENTS) / (
                successes + failures + PRIOR_DOCUMENTS
            )

        (true_pos, false_neg), (false_pos, true_neg) = np.split(
            good_counts[1:], 2
        ), np.split(bad_counts[1:], 2)
        return cls(
            rules,
            float(smooth_rate(good_counts[0], bad_counts[0], PRIOR_SHARE_GOOD)),
            smooth_rate(true_pos, false_neg, PRIOR_ON_GOOD),
            smooth_rate(true_neg, false_pos, PRIOR_ON_BAD),
        )

    def log_likelihoods(self, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the joint log probability of each row of `votes` with the good class and with the bad class."""
        is_pos = votes > 0
        is_neg = votes < 0
        acc_good = self.accuracy_on_good
        acc_bad = self.accuracy_on_bad
        log_p_good = (
            np.log(self.share_good)
            + is_pos @ np.log(acc_good)
            + is_neg @ np.log1p(-acc_good)
        )
        log_p_bad = (
            np.log1p(-self.share_good)
            + is_neg @ np.log(acc_bad)
            + is_pos @ np.log1p(-acc_bad)
        )
        return log_p_good, log_p_bad

    def _log_prior(self) -> float:
        params = np.concatenate(
            [[self.share_good], self.accuracy_on_good, self.accuracy_on_bad]
        )
        priors = np.repeat(
            [PRIOR_SHARE_GOOD, PRIOR_ON_GOOD, PRIOR_ON_BAD],
            [1, len(self.rules), len(self.rules)],
        )
        return PRIOR_DOCUMENTS * (
            priors @ np.log(params) + (1 - priors) @ np.log1p(-params)
        )


def assess_quality(
    docs: DataFrame, rules: Sequence[LabellingRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return each document's text signals, `votes`, `quality`, `base_failed` and `kept`, scanning the texts once.

    A document is kept if it passes the base check and its quality is at least `min_quality`. All rules abstain on null
    or empty text, so its quality equals the corpus's fraction of good documents, but it fails the base check. Long
    texts are not truncated. Duplicate rows each count towards the fit and get the same result.
    """
    signals = checkpoint(text_signals(docs))
    scored = derive(
        LabelModel.fit(signals, rules).judge(signals), base_failed=FAILS_BASE_CHECK
    )
    return derive(
        scored, kept=f"NOT base_failed AND quality >= {literal(float(min_quality))}"
    )


def _votes_expr(rules: Sequence[LabellingRule]) -> str:
    return f"array({', '.join(rule.vote for rule in rules)})"


def _make_expectation_step(
    patterns: Lookup, n_rules: int
) -> Callable[[LabelModel | None], np.ndarray]:
    """Build the E-step over all vote patterns. Small inputs are collected once; large ones aggregate on executors."""

    def to_arrays(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            pc.list_flatten(batch["votes"]).to_numpy().reshape(-1, n_rules),
            batch["n"].to_numpy(),
        )

    def run_distributed(model: LabelModel | None) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sums in (
                _expected_statistics(*to_arrays(batch), model) for batch in batches
            ):
                yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

        partial_sums = compact.mapInArrow(
            compute_partial_sums, "place long, part double"
        )
        return np.array(
            [
                total
                for _, total in sorted(
                    aggregate(partial_sums, ["place"], total="sum(part)").collect()
                )
            ]
        )

    compact = derive(patterns.rows, votes="CAST(votes AS ARRAY<TINYINT>)")
    return (
        partial(_expected_statistics, *to_arrays(compact.toArrow()))
        if patterns.is_small
        else run_distributed
    )


def _expected_statistics(
    votes: np.ndarray, counts: np.ndarray, model: LabelModel | None
) -> np.ndarray:
    """Return the log-likelihood, then the expected good and bad class counts. With no model, use the initial labels."""
    if model is None:
        good_weights = counts * (votes >= 0).all(1)
        log_likelihood = 0.0
    else:
        log_p_good, log_p_bad = model.log_likelihoods(votes)
        log_marginal = np.logaddexp(log_p_good, log_p_bad)
        good_weights = counts * np.exp(log_p_good - log_marginal)
        log_likelihood = counts @ log_marginal
    indicators = np.column_stack([np.ones(len(votes), bool), votes > 0, votes < 0])
    return np.concatenate(
        [
            [log_likelihood],
            good_weights @ indicators,
            (counts - good_weights) @ indicators,
        ]
    )
