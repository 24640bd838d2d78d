"""Unregularized least squares and logistic regression, with standard errors.

Each pass over the data accumulates a small Gram matrix per partition; only the summed matrix is collected.
This allows three things that the `pyspark.ml` estimators don't: collinear terms are detected and dropped while the
others keep their standard errors, the loss is still minimized under perfect separation (such as an inning with no
pitching changes), and the fits for all cutoff seasons share a single pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, position_in
from quickhook.models.inputs import Formula, category_levels
from quickhook.models.linear import INTERCEPT, LinearModel
from quickhook.models.packing import pack, unpack
from quickhook.sources.scratch import checkpoint

# A term is collinear if earlier terms explain all but this fraction of its sum of squares.
COLLINEARITY_TOLERANCE = 1e-10

# Newton step multipliers for the line search in each pass. Long steps speed up convergence under perfect separation.
STEP_LENGTHS = (0.25, 1.0, 2.0, 8.0)
MAX_PASSES = 200
MIN_EXTRA_WEIGHT = 1e-12

# Newton's method stops once the possible decrease in total loss is within this tolerance or the loss's rounding error.
LOSS_TOLERANCE = 1e-8
LOSS_PRECISION = 1e-13

# A fit that reaches MAX_PASSES is accepted only if its mean loss can decrease by no more than this.
MEAN_LOSS_BOUND = 1e-5

# Rows per chunk, sized so that the chunk's design matrix fits in the CPU cache.
CHUNK_ROWS = 2048


class ConvergenceError(RuntimeError):
    """Raised when a fit ends too far from the minimum loss to be usable."""


@dataclass(frozen=True)
class RegressionStats:
    """The weighted Gram matrix, score vector and loss, summed over rows at a given coefficient vector."""

    gram: np.ndarray
    score: np.ndarray
    loss: float

    def __add__(self, other: RegressionStats) -> RegressionStats:
        return RegressionStats(
            self.gram + other.gram, self.score + other.score, self.loss + other.loss
        )


def fit(df: DataFrame, formula: Formula) -> LinearModel:
    """Fit `formula` to `df`, which must have no nulls in the formula's columns.

    `df` is read twice, so it should be materialized. Raises `ConvergenceError` if a logistic fit doesn't converge.
    """
    design = _Design(df, formula)
    encoded_df = (
        checkpoint(_pack_batches(design.encode(df)))
        if formula.logistic
        else design.encode(df)
    )
    (initial_stats,) = design.sums(encoded_df, [design.origin])
    if not formula.logistic:
        return _fit_least_squares(design, initial_stats)
    # With all coefficients at zero, every row has weight 1/4.
    unweighted_gram = 4 * initial_stats.gram
    kept = design.independent_places(unweighted_gram)
    return design.model(
        unweighted_gram,
        kept,
        *_fit_newton(partial(design.sums, encoded_df), initial_stats, kept),
    )


def fit_expanding_window(
    df: DataFrame, formula: Formula, period: str
) -> dict[int, LinearModel]:
    """Fit least squares on all earlier periods for each value of the integer column `period` except the first."""
    design = _Design(df, formula)
    stats_by_period = design.grouped_sums(design.encode(df, period), [design.origin])
    models, cumulative_stats = {}, None
    for cutoff, (stats,) in sorted(stats_by_period.items()):
        if cumulative_stats is not None:
            models[cutoff] = _fit_least_squares(design, cumulative_stats)
        cumulative_stats = (
            stats if cumulative_stats is None else cumulative_stats + stats
        )
    return models


class _Design:
    """The design matrix layout for a formula and dataset: the intercept, numeric terms and one indicator per level."""

    def __init__(self, df: DataFrame, formula: Formula):
        self.formula = formula
        self.levels = category_levels(df, formula.categories)
        indicators = [
            f"{category}={level}"
            for category, levels in self.levels.items()
            for level in levels
        ]
        self.places = {
            term: index
            for index, term in enumerate([INTERCEPT, *formula.numbers, *indicators])
        }
        self.origin = np.zeros(len(self.places))

    def encode(self, df: DataFrame, group_expr: str = "0") -> DataFrame:
        """Encode each row as its group, label, numeric terms and one indicator index per categorical feature."""
        label_and_terms = [self.formula.label, *self.formula.numbers]
        exprs = [f"CAST({group_expr} AS INT)"]
        exprs += [
            " * ".join(f"CAST({factor} AS DOUBLE)" for factor in name.split(":"))
            for name in label_and_terms
        ]
        offset = len(self.formula.numbers)
        for category, levels in self.levels.items():
            exprs.append(f"{offset} + {position_in(category, levels)}")
            offset += len(levels)
        return df.selectExpr(
            *[f"{expr} AS c{index}" for index, expr in enumerate(exprs)]
        )

    def sums(
        self, encoded_df: DataFrame, coef_vectors: Sequence[np.ndarray]
    ) -> list[RegressionStats]:
        """Compute the statistics of ungrouped rows at each of `coef_vectors` in a single pass."""
        zero_stats = RegressionStats(
            np.outer(self.origin, self.origin), self.origin, 0.0
        )
        return self.grouped_sums(encoded_df, coef_vectors).get(
            0, [zero_stats] * len(coef_vectors)
        )

    def grouped_sums(
        self, encoded_df: DataFrame, coef_vectors: Sequence[np.ndarray]
    ) -> dict[int, list[RegressionStats]]:
        """Compute per-group statistics at each of `coef_vectors` in a single pass."""
        width = len(self.places)
        mapper = _make_stats_mapper(width, self.formula, coef_vectors)
        partial_stats_df = encoded_df.mapInArrow(
            mapper, "grp int, cell int, value double"
        )
        cells = aggregate(
            partial_stats_df, ["grp", "cell"], value="sum(value)"
        ).toArrow()
        groups, cell_indices, values = (column.to_numpy() for column in cells.columns)
        stats_by_group = {}
        for group in np.unique(groups):
            buffers = np.zeros((len(coef_vectors), width + 1, width + 1))
            buffers.flat[cell_indices[groups == group]] = values[groups == group]
            stats_by_group[int(group)] = [
                RegressionStats(
                    buffer[:-1, :-1], buffer[-1, :-1], float(buffer[-1, -1])
                )
                for buffer in buffers
            ]
        return stats_by_group

    def present_levels(self, gram: np.ndarray) -> dict[str, list[str]]:
        """Return the levels that occur in the rows used to compute `gram`."""
        is_present = gram.diagonal() > 0
        return {
            category: [
                level
                for level in levels
                if is_present[self.places[f"{category}={level}"]]
            ]
            for category, levels in self.levels.items()
        }

    def terms(self, gram: np.ndarray) -> list[str]:
        """Return the intercept, then the other terms sorted by name, omitting each category's first (reference) level."""
        observed = self.present_levels(gram)
        indicators = [
            f"{category}={level}"
            for category, levels in observed.items()
            for level in levels[1:]
        ]
        return [INTERCEPT, *sorted([*self.formula.numbers, *indicators])]

    def independent_places(self, gram: np.ndarray) -> list[int]:
        """Return the indices of the `terms` that aren't linear combinations of earlier ones."""
        residual_gram, kept = gram.copy(), []
        for index in (self.places[term] for term in self.terms(gram)):
            if (
                residual_gram[index, index]
                > COLLINEARITY_TOLERANCE * gram[index, index]
            ):
                kept.append(index)
                residual_gram -= (
                    np.outer(residual_gram[index], residual_gram[index])
                    / residual_gram[index, index]
                )
        return kept

    def model(
        self,
        gram: np.ndarray,
        kept: list[int],
        estimates: np.ndarray,
        variances: np.ndarray,
    ) -> LinearModel:
        """Build a model from the unweighted `gram` and the estimates and variances for the `kept` term indices."""
        estimate_by_index = dict(zip(kept, estimates.tolist()))
        std_error_by_index = {
            index: var**0.5
            for index, var in zip(kept, variances.tolist())
            if 0 <= var < np.inf
        }
        terms = self.terms(gram)
        return LinearModel(
            estimates={
                term: estimate_by_index.get(self.places[term]) for term in terms
            },
            logistic=self.formula.logistic,
            std_errors={
                term: std_error_by_index.get(self.places[term]) for term in terms
            },
            levels=self.present_levels(gram),
            n_rows=round(gram[0, 0]),
        )


def _fit_least_squares(design: _Design, stats: RegressionStats) -> LinearModel:
    kept = design.independent_places(stats.gram)
    gram_inverse = _invert_gram(stats.gram[np.ix_(kept, kept)])
    estimates = gram_inverse @ stats.score[kept]
    dof = stats.gram[0, 0] - len(kept)
    residual_variance = (
        max(stats.loss - estimates @ stats.score[kept], 0.0) / dof if dof else np.nan
    )
    return design.model(
        stats.gram, kept, estimates, residual_variance * gram_inverse.diagonal()
    )


def _fit_newton(
    compute_stats: Callable[..., list[RegressionStats]],
    start: RegressionStats,
    kept: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the logistic coefficients and their variances for the `kept` term indices with damped Newton steps.

    `start` holds the statistics at zero coefficients. Almost perfectly fitted rows have near-zero weight, which would
    allow unbounded steps. Every row therefore gets an extra damping weight, which increases after a pass that fails
    to reduce the loss and decreases after one that succeeds.
    """
    coefs, stats, damping = np.zeros_like(start.score), start, MIN_EXTRA_WEIGHT

    def compute_covariance(damping_weight: float) -> np.ndarray:
        return _invert_gram(
            (stats.gram + damping_weight * start.gram)[np.ix_(kept, kept)]
        )

    def estimate_loss_decrease() -> float:
        return (
            stats.score[kept] @ compute_covariance(MIN_EXTRA_WEIGHT) @ stats.score[kept]
        )

    for _ in range(MAX_PASSES):
        if estimate_loss_decrease() <= max(LOSS_TOLERANCE, LOSS_PRECISION * stats.loss):
            break
        step = np.zeros_like(coefs)
        step[kept] = compute_covariance(damping) @ stats.score[kept]
        candidates = [coefs + length * step for length in STEP_LENGTHS]
        best_coefs, best_stats = min(
            zip(candidates, compute_stats(candidates)), key=lambda pair: pair[1].loss
        )
        if best_stats.loss < stats.loss:
            coefs, stats, damping = (
                best_coefs,
                best_stats,
                max(damping / 10, MIN_EXTRA_WEIGHT),
            )
        else:
            damping *= 100
    n_rows = 4 * start.gram[0, 0]
    if not estimate_loss_decrease() <= MEAN_LOSS_BOUND * n_rows:
        raise ConvergenceError(f"a logistic fit didn't converge in {MAX_PASSES} passes")
    return coefs[kept], compute_covariance(MIN_EXTRA_WEIGHT).diagonal()


def _invert_gram(gram: np.ndarray) -> np.ndarray:
    """Invert `gram`, scaling it to a unit diagonal first to preserve precision when terms differ widely in scale."""
    scale = np.sqrt(np.outer(gram.diagonal(), gram.diagonal()))
    return np.linalg.inv(gram / scale) / scale


def _batch_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([column.to_numpy() for column in batch.columns], float)


def _pack_batches(encoded_df: DataFrame) -> DataFrame:
    """Pack each batch into one column-major binary value, which repeated passes read far faster than separate rows."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"records": [pack(_batch_to_numpy(batch).ravel())]})

    return encoded_df.mapInArrow(pack_partition, "records binary")


def _make_stats_mapper(
    width: int, formula: Formula, coef_vectors: Sequence[np.ndarray]
):
    """Build the per-partition aggregation function. It is a closure so executors don't need this package installed."""
    n_dense = 1 + len(formula.numbers)
    n_columns = 2 + len(formula.numbers) + len(formula.categories)

    def accumulate_chunk(
        buffers: np.ndarray, y: np.ndarray, *features: np.ndarray
    ) -> None:
        x = np.zeros((width, len(y)))
        x[:n_dense] = [np.ones(len(y)), *features[: n_dense - 1]]
        for indicator_indices in features[n_dense - 1 :]:
            x[indicator_indices.astype(np.intp), np.arange(len(y))] = 1
        for buffer, coefs in zip(buffers, coef_vectors):
            linear_pred = coefs @ x
            if formula.logistic:
                log_term = np.log1p(np.exp(-np.abs(linear_pred)))
                loss_if_1 = log_term + np.maximum(-linear_pred, 0)
                loss_if_0 = log_term + np.maximum(linear_pred, 0)
                p_1, p_0 = np.exp(-loss_if_1), np.exp(-loss_if_0)
                weighted_x = x * np.sqrt(p_1 * p_0)
                residual = y * p_0 - (1 - y) * p_1
                loss = y @ loss_if_1 + (1 - y) @ loss_if_0
            else:
                weighted_x, residual = x, y - linear_pred
                loss = residual @ residual
            buffer[:-1, :-1] += weighted_x @ weighted_x.T
            buffer[-1, :-1] += x @ residual
            buffer[-1, -1] += loss

    def decode_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        if "records" in batch.column_names:
            yield from (
                unpack([blob.as_py()], np.dtype(float)).reshape(n_columns, -1)
                for blob in batch["records"]
            )
        else:
            yield _batch_to_numpy(batch)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        group_buffers: dict[int, np.ndarray] = {}
        for columns in (matrix for batch in batches for matrix in decode_batch(batch)):
            for group in np.unique(columns[0]):
                buffers = group_buffers.setdefault(
                    int(group), np.zeros((len(coef_vectors), width + 1, width + 1))
                )
                group_data = columns[1:].compress(columns[0] == group, axis=1)
                for start in range(0, group_data.shape[1], CHUNK_ROWS):
                    accumulate_chunk(
                        buffers, *group_data[:, start : start + CHUNK_ROWS]
                    )
        for group, buffers in group_buffers.items():
            cells = np.flatnonzero(buffers).astype(np.int32)
            yield pa.record_batch(
                {
                    "grp": np.full_like(cells, group),
                    "cell": cells,
                    "value": buffers.flat[cells],
                }
            )

    return aggregate_partition
