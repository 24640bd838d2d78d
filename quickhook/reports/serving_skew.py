"""Training-serving skew in the actual pitcher's features, and its effect on predicted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.features.serving import season_candidates
from quickhook.features.training import unlabelled_plays, with_training_features
from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.functions.scalars import difference_with_tolerance
from quickhook.models.evaluation import with_swapped_prediction
from quickhook.models.forest import Forest
from quickhook.models.inputs import FEATURES
from quickhook.models.stored_forest import StoredForest
from quickhook.seasons import form_seasons_filter
from quickhook.session import run_concurrently
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import PITCH_KEY
from quickhook.sources.scratch import checkpoint, create_small_dataframe

# Features that the training and serving pipelines compute differently.
COMPARED_FEATURES = (
    "platoon",
    "pitcher_woba",
    "pitcher_game_woba",
    "woba_diff",
    "days_rest",
    "n_games_last_5",
)


def serving_skew(feeds: Feeds, season: int, forest: Forest | StoredForest) -> DataFrame:
    """Measure how often and how much each `feature` differs between training and serving on the season's decisions.

    `runs_shift` is the mean absolute change in the forest's prediction when only that feature is replaced with its
    training value. Means cover the rows where both values are non-null, and are null if there are no such rows.
    """
    history = feeds.with_pitches(form_seasons_filter(season))
    plays = derive(unlabelled_plays(history, with_repeats=True), win="0")
    serving_df, training_df = run_concurrently(
        feeds.spark,
        lambda: season_candidates(feeds, season)
        .filter("is_pitching = 1")
        .select(*PITCH_KEY, *FEATURES),
        lambda: with_training_features(plays, history["pitches"]),
    )
    training_df = training_df.selectExpr(
        *PITCH_KEY, f"struct({', '.join(COMPARED_FEATURES)}) AS trained"
    )
    joined = checkpoint(
        forest.with_prediction(serving_df, "as_served")
        .join(training_df, list(PITCH_KEY))
        .drop(*PITCH_KEY)
    )
    stack_args = ", ".join(
        f"{literal(name)}, double(trained.{name}), double({name})"
        for name in COMPARED_FEATURES
    )
    unpivoted = joined.selectExpr(
        "*",
        f"stack({len(COMPARED_FEATURES)}, {stack_args}) AS (feature, training, serving)",
    )
    abs_diff = f"abs({difference_with_tolerance('training', 'serving')})"
    skew_metrics = aggregate(
        with_swapped_prediction(
            forest, unpivoted, COMPARED_FEATURES, "trained", "as_served", "as_trained"
        ),
        ["feature"],
        n_rows="count(*)",
        n_one_null="count_if((training IS NULL) != (serving IS NULL))",
        n_differ=f"count_if({abs_diff} > 0)",
        mean_training="avg(training) FILTER (WHERE serving IS NOT NULL)",
        mean_serving="avg(serving) FILTER (WHERE training IS NOT NULL)",
        mean_gap=f"avg({abs_diff})",
        runs_shift="avg(abs(as_trained - as_served))",
    )
    features = create_small_dataframe(
        feeds.spark, [(name,) for name in COMPARED_FEATURES], {"feature": "string"}
    )
    return features.join(skew_metrics, "feature", "left").fillna(
        0, ["n_rows", "n_one_null", "n_differ"]
    )
