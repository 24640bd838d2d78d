"""Compute regret by comparing the actual pitcher with the best available candidate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quickhook.functions.aggregates import null_propagating_agg
from quickhook.functions.expressions import aggregate, derive, project
from quickhook.operators.skew import task_rows
from quickhook.sources.schemas import DECISIONS_SCHEMA, PITCH_KEY

# Grouping key: plays with equal values in these columns belong to the same situation.
SITUATION_COLUMNS = (
    "game_id",
    "inning_topbot",
    "inning",
    "state",
    "fld_score",
    "bat_score",
)

# Predictions that agree to this many decimals count as tied.
TIE_DECIMALS = 9


def decisions(scored: DataFrame, buckets_per_day: int | None = None) -> DataFrame:
    """Return one decision per scored candidate who actually pitched, compared with the situation's best candidate.

    `wp_diff` and `runs_diff` are never positive. `runs_diff_adj` weights the latter by how unexpected the choice
    was: by P(change) if the pitcher stayed in, and by P(no change) if they were replaced. Any null prediction makes
    the situation's best value null. Other candidates are pre-aggregated map-side to the best per situation, and the
    actual pitchers are shuffled once. `buckets_per_day` caps the number of partitions that a day is spread across.
    """
    clipped_runs_expr = "IF(pred_runs < 0, 0, pred_runs)"
    play_cols = [
        *PITCH_KEY,
        *SITUATION_COLUMNS,
        "game_date",
        "pitching_team",
        "n_batters",
        "new_pitcher",
        "runs_scored",
    ]
    pitcher_cols = ["person_id", "pred_wp", "pred_runs", "pred_new_pitcher"]
    bucket_expr = (
        f"xxhash64(game_date, pmod(xxhash64(game_id), {buckets_per_day}))"
        if buckets_per_day
        else "xxhash64(game_id)"
    )
    scored = derive(
        scored,
        pred_runs=clipped_runs_expr,
        max_wp="pred_wp",
        min_runs=clipped_runs_expr,
        _lane=bucket_expr,
    )
    best_aggs = {
        "max_wp": null_propagating_agg("max", "max_wp"),
        "min_runs": null_propagating_agg("min", "min_runs"),
    }
    alternatives = aggregate(
        scored.filter("NOT is_pitching <=> 1"),
        [*SITUATION_COLUMNS, "_lane"],
        **best_aggs,
    )
    actual = scored.filter("is_pitching = 1").select(
        *play_cols, *pitcher_cols, *best_aggs, "_lane"
    )
    combined = actual.unionByName(alternatives, allowMissingColumns=True).repartition(
        "_lane"
    )
    plays = aggregate(
        combined,
        [*play_cols, "_lane"],
        **best_aggs,
        **{name: f"max({name})" for name in pitcher_cols},
    )
    situation_window = f"OVER (PARTITION BY _lane, {', '.join(SITUATION_COLUMNS)})"
    with_best = derive(
        plays,
        max_wp=null_propagating_agg("max", "max_wp", situation_window),
        min_runs=null_propagating_agg("min", "min_runs", situation_window),
    )
    return project(
        with_best.filter("person_id IS NOT NULL"),
        DECISIONS_SCHEMA,
        situation_id=f"concat_ws('_', {', '.join(f'CAST({column} AS STRING)' for column in SITUATION_COLUMNS)})",
        wp_diff="pred_wp - max_wp",
        runs_diff="min_runs - pred_runs",
        runs_diff_adj="IF(new_pitcher = 1, (min_runs - pred_runs) * (1 - pred_new_pitcher),"
        " (pred_runs - min_runs) * pred_new_pitcher)",
    )


def compute_buckets_per_day(plays: DataFrame) -> int:
    """Return the `buckets_per_day` that keeps the largest day's buckets within the target row count per task."""
    (max_daily_plays,) = (
        aggregate(plays, ["game_date"], n="count(*)")
        .selectExpr("coalesce(max(n), 0)")
        .first()
    )
    return max_daily_plays // task_rows(plays.sparkSession) + 1


def find_best_alternatives(
    scored: DataFrame, play_columns: Sequence[str] = (), details: Sequence[str] = ()
) -> DataFrame:
    """Find the alternative with the fewest expected runs for each play whose actual pitcher is a candidate.

    Columns listed in `details` are returned for both pitchers, in the `actual` and `alternative` structs.
    """
    is_alternative = "is_pitching = 0 AND pred_runs IS NOT NULL"
    details_struct = f"struct({', '.join(details)})"
    ranking_struct = f"struct(round(pred_runs, {TIE_DECIMALS}), person_id, pred_runs, {details_struct} AS details)"
    plays = aggregate(
        scored,
        [*PITCH_KEY, *play_columns],
        pitcher="max(person_id) FILTER (WHERE is_pitching = 1)",
        current_runs="max(pred_runs) FILTER (WHERE is_pitching = 1)",
        n_alternatives=f"count_if({is_alternative})",
        best=f"min({ranking_struct}) FILTER (WHERE {is_alternative})",
        actual=f"first({details_struct}) FILTER (WHERE is_pitching = 1)",
    )
    return plays.filter("pitcher IS NOT NULL").selectExpr(
        *PITCH_KEY,
        *play_columns,
        "pitcher",
        "current_runs",
        "n_alternatives",
        "best.person_id AS best_person_id",
        "best.pred_runs AS best_runs",
        "current_runs - best.pred_runs AS runs_saved",
        *(["actual", "best.details AS alternative"] if details else []),
    )
