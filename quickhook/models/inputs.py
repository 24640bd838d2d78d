"""Model inputs: feature lists, regression formulas and categorical levels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, literal

CATEGORIES = ("stand", "p_throws", "inning", "inning_topbot", "state")
NUMBERS = (
    "score_diff",
    "platoon",
    "pitcher_woba",
    "batter_woba",
    "pitcher_game_woba",
    "woba_diff",
    "days_rest",
    "n_games_last_5",
    "n_batters",
)
FEATURES = (*CATEGORIES, *NUMBERS)

# The categorical features have about 40 levels in total. A much higher cardinality indicates bad source data.
MAX_LEVELS = 1_000

Levels = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class Formula:
    """A regression of `label` on `numbers` (numeric features or `a:b` interactions) and `categories`."""

    label: str
    numbers: Sequence[str]
    categories: Sequence[str] = CATEGORIES
    logistic: bool = False


WIN_FORMULA = Formula(
    "win",
    (
        *(feature for feature in NUMBERS if feature != "woba_diff"),
        "pitcher_woba:batter_woba",
    ),
    logistic=True,
)
LINEAR_RUNS_FORMULA = replace(WIN_FORMULA, label="runs_scored", logistic=False)
CHANGE_FORMULA = Formula(
    "new_pitcher", ("score_diff", "platoon", "batter_woba"), logistic=True
)


def level_counts(df: DataFrame, categories: Sequence[str] = CATEGORIES) -> DataFrame:
    """Return the row count `n_rows` for each observed `feature` and `level`, with levels cast to strings."""
    stack_args = ", ".join(
        f"{literal(category)}, CAST({category} AS STRING)" for category in categories
    )
    counts_df = aggregate(df, categories, n_rows="count(*)")
    unpivoted_df = counts_df.selectExpr(
        f"stack({len(categories)}, {stack_args}) AS (feature, level)", "n_rows"
    )
    return aggregate(unpivoted_df, ["feature", "level"], n_rows="sum(n_rows)")


def category_levels(df: DataFrame, categories: Sequence[str] = CATEGORIES) -> Levels:
    """Collect the sorted distinct levels of each categorical feature in `df`."""
    rows = (
        level_counts(df, categories).limit(MAX_LEVELS + 1).collect()
        if categories
        else []
    )
    if len(rows) > MAX_LEVELS:
        raise ValueError(f"{', '.join(categories)} have more than {MAX_LEVELS} levels")
    return {
        name: sort_levels(name, (row.level for row in rows if row.feature == name))
        for name in categories
    }


def sort_levels(category: str, levels: Iterable[str]) -> list[str]:
    """Sort innings numerically and all other levels by code point."""
    return sorted(levels, key=int if category == "inning" else None)


def null_if_any_missing(features: Sequence[str], prediction_expr: str) -> str:
    """Wrap `prediction_expr` so that it evaluates to null if any of `features` is null."""
    any_null_expr = " OR ".join(f"{feature} IS NULL" for feature in features) or "false"
    return f"IF({any_null_expr}, NULL, {prediction_expr})"
