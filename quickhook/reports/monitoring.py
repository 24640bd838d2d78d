"""Performance, calibration and feature drift monitoring for the deployed models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quickhook.functions import metrics
from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.models.evaluation import BASELINE_RATES
from quickhook.models.linear import LinearModel

CALIBRATION_BINS = 20

DRIFT_FEATURES = ("pitcher_woba", "batter_woba", "pitcher_game_woba", "n_batters")
DRIFT_PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def monthly_errors(decisions: DataFrame) -> DataFrame:
    """Compute monthly error metrics for the runs and change models over the decisions scored by both."""
    is_scored = "pred_runs IS NOT NULL AND pred_new_pitcher IS NOT NULL"
    masked_decisions = derive(
        decisions,
        month_start="trunc(game_date, 'month')",
        baseline=f"IF({is_scored}, {literal(BASELINE_RATES['new_pitcher'])}, NULL)",
        **{
            name: f"IF({is_scored}, {name}, NULL)"
            for name in ("runs_scored", "pred_runs", "pred_new_pitcher")
        },
    )
    return aggregate(
        masked_decisions,
        ["month_start"],
        n_decisions="count(*)",
        n_scored="count(pred_runs)",
        runs_rmse=metrics.rmse("runs_scored", "pred_runs"),
        runs_baseline_rmse="stddev_pop(runs_scored)",
        change_log_loss=metrics.log_loss("new_pitcher", "pred_new_pitcher"),
        change_baseline_log_loss=metrics.log_loss("new_pitcher", "baseline"),
    )


def win_confusion(labelled_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the win model's confusion matrix by season and inning."""
    predictions = derive(
        model.with_prediction(labelled_df, "probability"),
        vote=metrics.vote("probability"),
    )
    counts = aggregate(
        predictions,
        ["game_year", "inning", "vote"],
        n_lost="count_if(win = 0)",
        n_won="count_if(win = 1)",
    )
    return counts.filter("vote IS NOT NULL")


def change_calibration(
    labelled_df: DataFrame, model: LinearModel, n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted and observed pitching-change rates by season and equal-width probability bin."""
    predictions = model.with_prediction(labelled_df, "probability").filter(
        "probability IS NOT NULL"
    )
    return aggregate(
        derive(
            predictions,
            bin=f"CAST(least(floor({n_bins} * probability), {n_bins - 1}) AS INT)",
        ),
        ["game_year", "bin"],
        n_rows="count(*)",
        n_changes="count_if(new_pitcher = 1)",
        mean_predicted="avg(probability)",
        observed_rate="avg(new_pitcher)",
    )


def feature_quantiles(
    plays: DataFrame,
    features: Sequence[str] = DRIFT_FEATURES,
    percents: Sequence[int] = DRIFT_PERCENTS,
) -> DataFrame:
    """Compute approximate quantiles of each feature per season by merging per-partition sketches."""
    fractions = ", ".join(literal(percent / 100) for percent in percents)

    def build_summary_expr(feature: str) -> str:
        quantiles = f"percentile_approx(CAST({feature} AS DOUBLE), array({fractions}), {QUANTILE_ACCURACY})"
        return f"struct({literal(feature)} AS feature, count({feature}) AS n_values, {quantiles} AS quantiles)"

    season_summaries = aggregate(
        plays,
        ["game_year"],
        spreads=f"array({', '.join(map(build_summary_expr, features))})",
    )
    explode_expr = f"posexplode(array({', '.join(map(literal, percents))})) AS (place, quantile_pct)"
    exploded = season_summaries.selectExpr("game_year", "inline(spreads)").selectExpr(
        "*", explode_expr
    )
    return exploded.selectExpr(
        "game_year",
        "feature",
        "quantile_pct",
        "n_values",
        "quantiles[place] AS approx_value",
    )
