"""Non-parametric calibration by isotonic regression: the best non-decreasing fit (Zadrozny and Elkan, 2002)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from quickhook.functions.expressions import literal


class _Pool(NamedTuple):
    low: float
    high: float
    positive: float
    weight: float

    @property
    def share(self) -> float:
        return self.positive / self.weight


@dataclass(frozen=True)
class IsotonicCurve:
    """Piecewise linear curve through (score, probability) `points`, constant outside their range."""

    points: Sequence[tuple[float, float]]

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray
    ) -> IsotonicCurve:
        """Fit with the pool adjacent violators algorithm (PAVA). Empty input gives a constant 0.5."""
        values, indices = np.unique(scores, return_inverse=True)
        pools: list[_Pool] = []
        for pool in map(
            _Pool,
            values,
            values,
            *(np.bincount(indices, w) for w in (sample_weight * labels, sample_weight)),
        ):
            while pools and pools[-1].share >= pool.share:
                prev = pools.pop()
                pool = _Pool(
                    prev.low,
                    pool.high,
                    prev.positive + pool.positive,
                    prev.weight + pool.weight,
                )
            pools.append(pool)
        return cls(
            sorted(
                {
                    (bound, pool.share)
                    for pool in pools
                    for bound in (pool.low, pool.high)
                }
            )
            or [(0.0, 0.5)]
        )

    def at(self, score_expr: str) -> str:
        """Return a SQL expression that evaluates the curve at `score_expr`."""
        (min_score, min_prob), (_, max_prob) = self.points[0], self.points[-1]
        clauses = [f"WHEN {score_expr} < {literal(min_score)} THEN {literal(min_prob)}"]
        for (x0, y0), (x1, y1) in pairwise(self.points):
            delta = f"({score_expr} - {literal(x0)}) / {literal(x1 - x0)} * {literal(y1 - y0)}"
            clauses.append(
                f"WHEN {score_expr} < {literal(x1)} THEN {literal(y0)} + {delta}"
            )
        return f"CASE {' '.join(clauses)} ELSE {literal(max_prob)} END"
