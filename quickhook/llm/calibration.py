"""Bounded sampling of labelled documents, and logistic regression to calibrate their scores into probabilities."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from quickhook.llm.selection import bounded_sample, with_texts


@dataclass(frozen=True)
class LabelledSample:
    """Materialised `rows` (`doc_id`, `label`, `text`), with class `weights` that restore the original class ratio."""

    rows: DataFrame
    weights: np.ndarray

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, label_col: str, rows_per_class: int
    ) -> LabelledSample:
        """Sample up to `rows_per_class` documents for each `label_col` value, 0 and 1. Other labels are ignored."""
        class_dfs = [
            labels.selectExpr("doc_id", f"int({label_col}) AS label").filter(
                f"label = {value}"
            )
            for value in (0, 1)
        ]
        sampled = reduce(
            DataFrame.union,
            [bounded_sample(df, rows_per_class, "doc_id") for df in class_dfs],
        )
        class_weights = np.array(
            [max(df.count() / rows_per_class, 1) for df in class_dfs]
        )
        return cls(with_texts(sampled, docs), class_weights / class_weights.min())


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, sample_weight: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit a ridge logistic regression with damped Newton steps. Return the weights, all 0 for empty input."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            sample_weight @ (np.logaddexp(0, log_odds) - labels * log_odds)
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        probs = logistic(features @ weights)
        hessian = features.T * (
            sample_weight * probs * (1 - probs)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (sample_weight * (probs - labels)) + ridge * weights
        )
        new_weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(weights) - loss(new_weights) < 1e-9:
            return new_weights
        weights = new_weights


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
