"""Out-of-bag (OOB) error: each training row is scored only by the trees that were not trained on it.

A bootstrap sample omits about 37% of the rows, which gives an out-of-sample error estimate without holding out a
season. The error curve by tree count shows whether more trees would help.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive
from quickhook.models.forest import ForestSettings
from quickhook.models.full_forest import with_bootstrap_counts
from quickhook.models.stored_forest import StoredForest


def out_of_bag_votes(
    train_df: DataFrame, forest: StoredForest, settings: ForestSettings
) -> DataFrame:
    """Add `votes`, the tree number and prediction of each tree for which the row is out of bag.

    `train_df` (including its columns) and `settings` must match those passed to `grow_forest`.
    """
    # Referencing `draws` inside a lambda would make Spark inline its expression and redraw all samples for each tree.
    oob_trees_expr = "filter(transform(draws, (n_draws, before) -> IF(n_draws = 0, before + 1, 0)), tree -> tree > 0)"
    return forest.with_votes(
        with_bootstrap_counts(train_df, settings), oob_trees_expr, "votes"
    ).drop("draws")


def error_by_tree_count(
    votes_df: DataFrame, n_trees: int, label: str = "runs_scored"
) -> DataFrame:
    """Return the OOB row count and the MSE of the averaged votes over the first k trees, for k from 1 to `n_trees`.

    A row's error changes only at trees that vote on it. These deltas are summed by tree before any shuffle, so the
    cumulative sums run over one row per tree. `pct_variance` is the MSE as a percentage of the label variance.
    """
    running_mean_expr = "aggregate(slice(votes.prediction, 1, before + 1), 0D, (total, x) -> total + x) / (before + 1)"
    errors_df = derive(
        votes_df,
        errors=f"transform(votes, (vote, before) -> pow({running_mean_expr} - {label}, 2))",
    )
    exploded_df = errors_df.selectExpr(
        "errors", "posexplode(votes.tree_number) AS (before, n_trees)"
    )
    delta_expr = "errors[before] - coalesce(get(errors, before - 1), 0)"
    deltas_df = aggregate(
        exploded_df,
        ["n_trees"],
        n_new="count_if(before = 0)",
        change=f"sum({delta_expr})",
    )
    label_stats_df = aggregate(
        votes_df, [], n_rows="count(*)", label_variance=f"var_pop({label})"
    )
    trees_df = derive(label_stats_df, n_trees=f"explode(sequence(1, {n_trees}))").join(
        deltas_df, "n_trees", "left"
    )
    window = "OVER (ORDER BY n_trees)"
    cumulative_df = derive(
        trees_df,
        n_oob=f"coalesce(sum(n_new) {window}, 0)",
        total=f"greatest(sum(change) {window}, 0)",
    )
    return derive(cumulative_df, oob_mse="try_divide(total, n_oob)").selectExpr(
        "n_trees",
        "n_rows",
        "n_oob",
        "oob_mse",
        "label_variance",
        "try_divide(100 * oob_mse, label_variance) AS pct_variance",
    )
