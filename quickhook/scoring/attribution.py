"""Exact Shapley attribution of the predicted run difference between the best reliever and the actual pitcher."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive
from quickhook.models.forest import Forest
from quickhook.models.inputs import FEATURES
from quickhook.models.stored_forest import StoredForest
from quickhook.scoring.regret import TIE_DECIMALS, find_best_alternatives
from quickhook.sources.schemas import PITCH_KEY

# Features that can differ between two candidates for the same play, grouped by those that change together.
FACTORS = {
    "form": ("pitcher_woba", "woba_diff"),
    "matchup": ("platoon",),
    "load": ("pitcher_game_woba",),
    "rest": ("days_rest", "n_games_last_5"),
}


def attribute_runs_saved(
    candidates: DataFrame, forest: Forest | StoredForest
) -> DataFrame:
    """Attribute `runs_saved` to the `FACTORS` (`form_runs`, etc.) for each play that has a best alternative.

    A factor's contribution is the runs saved by swapping in the alternative's values, averaged over all permutations
    of the factors. Coalitions are encoded as bitmasks. Only factors on which the two pitchers differ are evaluated,
    since the others always contribute zero. Coalition rows are generated, scored and aggregated without a shuffle.
    """
    scored = forest.with_prediction(candidates, "pred_runs")
    pairs = find_best_alternatives(scored, details=FEATURES).filter(
        "runs_saved IS NOT NULL"
    )
    factor_bits = {factor: 1 << index for index, factor in enumerate(FACTORS)}
    feature_bits = {
        feature: factor_bits[factor]
        for factor, features in FACTORS.items()
        for feature in features
    }
    diff_mask_expr = " | ".join(
        f"IF(actual.{name} = alternative.{name}, 0, {bit})"
        for name, bit in feature_bits.items()
    )
    coalitions = derive(
        derive(pairs, differing=diff_mask_expr),
        taken=f"explode(sequence(0, {sum(factor_bits.values())}))",
    )
    coalition_features = derive(
        coalitions.filter("taken & differing = taken"),
        **{
            name: f"IF(taken & {feature_bits.get(name, 0)} > 0, alternative.{name}, actual.{name})"
            for name in FEATURES
        },
    )
    group_cols = [*PITCH_KEY, "pitcher", "best_person_id"]
    shapley_aggs = {
        f"{factor}_runs": f"sum({_shapley_weight(bit)} * (current_runs - runs))"
        for factor, bit in factor_bits.items()
    }
    attributions = aggregate(
        forest.with_prediction(coalition_features, "runs"),
        group_cols,
        runs_saved="max(runs_saved)",
        **shapley_aggs,
    )
    snap_to_zero_exprs = {
        name: f"IF(abs({name}) <= 1e-{TIE_DECIMALS}, 0D, {name})"
        for name in ("runs_saved", *shapley_aggs)
    }
    return derive(attributions, **snap_to_zero_exprs)


def _shapley_weight(bit: int) -> str:
    """Return SQL for a factor's signed Shapley weight: positive if it is in the coalition `taken`, negative if not."""
    n_included = "bit_count(taken)"
    n_excluded = "bit_count(differing - taken)"
    included_perms = f"factorial({n_included} - 1) * factorial({n_excluded})"
    excluded_perms = f"factorial({n_included}) * factorial({n_excluded} - 1)"
    signed_perms = f"CASE WHEN differing & {bit} = 0 THEN 0 WHEN taken & {bit} > 0 THEN {included_perms} ELSE -{excluded_perms} END"
    return f"{signed_perms} / factorial(bit_count(differing))"
