"""Statistical inference for regression models: coefficient significance tests and in-sample goodness of fit."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame

from quickhook.functions.distributions import (
    f_upper_tail,
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)
from quickhook.functions.expressions import derive
from quickhook.models.linear import LinearModel
from quickhook.operators.rank_selection import exact_quantiles
from quickhook.session import run_concurrently
from quickhook.sources.schemas import Schema
from quickhook.sources.scratch import create_small_dataframe

# Smaller p-values are dominated by floating-point error and are reported as 0.
MIN_P_VALUE = 1e-15

QUARTILES = {
    "residual_min": 0,
    "residual_q1": 0.25,
    "residual_median": 0.5,
    "residual_q3": 0.75,
    "residual_max": 1,
}

FIT_SUMMARY_SCHEMA: Schema = {
    "term": "string",
    "n_rows": "bigint",
    **dict.fromkeys(["estimate", "std_error", "statistic", "p_value"], "double"),
    "df": "bigint",
    **dict.fromkeys(["deviance", "null_deviance", "aic", *QUARTILES], "double"),
    **dict.fromkeys(
        ["residual_std_error", "r2", "adjusted_r2", "f_statistic", "f_p_value"],
        "double",
    ),
}


def fit_summary(model: LinearModel, train_df: DataFrame, label: str) -> DataFrame:
    """Return one row per model term with its two-sided significance test and the overall fit statistics.

    `train_df` is the materialized data the model was fitted on. The `df` column is the residual degrees of freedom.
    `deviance` is the sum of squared residuals, and `null_deviance` is the same for an intercept-only model. Logistic
    models report z-tests and `aic`. Least squares models report t-tests, R-squared and an F-test against the
    intercept-only model. Statistics that don't apply or would divide by zero are null.
    """
    residuals_df = with_residual(model, train_df, label)
    stats_df = residuals_df.selectExpr(
        "sum(residual * residual)", f"avg({label})", f"var_pop({label}) * count(*)"
    )
    (deviance, label_mean, ss_total), quartiles = run_concurrently(
        train_df.sparkSession,
        stats_df.first,
        lambda: exact_quantiles(residuals_df, "residual", list(QUARTILES.values())),
    )
    rank = sum(estimate is not None for estimate in model.estimates.values())
    dof = model.n_rows - rank
    fit_stats = {
        "n_rows": model.n_rows,
        "df": dof,
        "deviance": deviance,
        **dict(zip(QUARTILES, quartiles)),
    }
    if model.n_rows and model.logistic:
        entropy = -sum(p * math.log(p) for p in (label_mean, 1 - label_mean) if p)
        fit_stats |= {
            "null_deviance": 2 * model.n_rows * entropy,
            "aic": deviance + 2 * rank,
        }
    elif model.n_rows:
        fit_stats |= _analysis_of_variance(deviance, ss_total, rank - 1, dof)
    records = [fit_stats | _term_test(model, term, dof) for term in model.estimates]
    return create_small_dataframe(
        train_df.sparkSession,
        [[record.get(name) for name in FIT_SUMMARY_SCHEMA] for record in records],
        FIT_SUMMARY_SCHEMA,
    )


def with_residual(model: LinearModel, df: DataFrame, label: str) -> DataFrame:
    """Add a `residual` column: label minus prediction, or the deviance residual for a logistic model."""
    if not model.logistic:
        return derive(df, residual=f"{label} - {model.prediction()}")
    # Compute the loss from the log odds so it stays accurate when the probability would round to 0 or 1.
    sign_expr = f"(2 * {label} - 1)"
    log_odds_df = derive(
        df, _against=f"-{sign_expr} * {replace(model, logistic=False).prediction()}"
    )
    loss_expr = "greatest(_against, 0) + log1p(exp(-abs(_against)))"
    return derive(log_odds_df, residual=f"{sign_expr} * sqrt(2 * ({loss_expr}))").drop(
        "_against"
    )


def _term_test(model: LinearModel, term: str, dof: int) -> dict:
    estimate = model.estimates[term]
    std_error = model.std_errors.get(term)
    result = {"term": term, "estimate": estimate, "std_error": std_error}
    if estimate is not None and std_error:
        statistic = estimate / std_error
        p_value = (
            normal_two_sided_p_value(statistic)
            if model.logistic
            else student_t_two_sided_p_value(statistic, dof)
        )
        result |= {"statistic": statistic, "p_value": _zero_tiny_p_value(p_value)}
    return result


def _analysis_of_variance(
    ss_residual: float, ss_total: float, n_predictors: int, dof: int
) -> dict:
    stats = {"null_deviance": ss_total}
    if dof:
        stats["residual_std_error"] = math.sqrt(ss_residual / dof)
    if ss_total:
        stats["r2"] = 1 - ss_residual / ss_total
    if ss_total and dof:
        stats["adjusted_r2"] = 1 - ss_residual / ss_total * (n_predictors + dof) / dof
    if ss_residual and dof and n_predictors:
        f_statistic = (ss_total - ss_residual) / n_predictors / (ss_residual / dof)
        stats |= {
            "f_statistic": f_statistic,
            "f_p_value": _zero_tiny_p_value(
                f_upper_tail(f_statistic, n_predictors, dof)
            ),
        }
    return stats


def _zero_tiny_p_value(p_value: float) -> float:
    return p_value if p_value >= MIN_P_VALUE else 0.0
