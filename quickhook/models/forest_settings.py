"""Hyperparameters shared by all forest training implementations."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each tree is trained on a bootstrap sample of all rows."""

    n_trees: int = 40
    features_per_split: int = 10
    max_depth: int = 12
    min_leaf_rows: int = 5
    number_bins: int = 32
    seed: int = 42
