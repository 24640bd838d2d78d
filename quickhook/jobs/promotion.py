"""Promote newly trained models only if they outperform the live models on a season's actual plays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.features.serving import season_candidates
from quickhook.features.training import labelled_plays
from quickhook.jobs import train
from quickhook.models.bundle import Models, list_releases
from quickhook.models.forest import ForestSettings
from quickhook.models.inputs import FEATURES
from quickhook.session import run_concurrently
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import PITCH_KEY, Schema
from quickhook.sources.scratch import checkpoint, new_folder, create_small_dataframe
from quickhook.sources.tables import write_table

_PREDICTIONS = {"win": "pred_wp", "runs": "pred_runs", "change": "pred_new_pitcher"}

_PROMOTION_REPORT_SCHEMA: Schema = {
    "model_name": "string",
    "n_rows": "bigint",
    "live_loss": "double",
    "fresh_loss": "double",
    "promoted": "boolean",
    "released_loss": "double",
}


def promote_models(
    feeds: Feeds,
    folder: str,
    season: int,
    live: Models,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train challenger models, release those with a lower loss than the live model, and return a promotion report.

    The live models are the latest release in `folder/models`; the first run seeds it with `live`. All models are
    evaluated on the same rows: the actual pitchers in the season's labelled plays, excluding rows with nulls.
    Predictions are written to `folder/predictions`. Nothing is promoted if the evaluation set is empty.
    """
    spark = feeds.spark
    models_path = f"{folder}/models"
    if not list_releases(spark, models_path):
        live.release(spark, models_path)
    live, challenger, eval_df = run_concurrently(
        spark,
        lambda: Models.load(spark, models_path),
        lambda: train.fit_models(
            train.build_training_table(feeds, new_folder(spark, "training-table")),
            settings,
        ),
        lambda: _build_evaluation_rows(feeds, season),
    )

    def evaluate(name: str, models: Models) -> dict[str, float | None]:
        scored = models.score(eval_df).select(
            *PITCH_KEY, *train.LABELS.values(), *_PREDICTIONS.values()
        )
        loss_exprs = [
            f"{train.loss(model, prediction)} AS {model}"
            for model, prediction in _PREDICTIONS.items()
        ]
        return (
            write_table(scored, f"{folder}/predictions/models={name}")
            .selectExpr(*loss_exprs)
            .first()
            .asDict()
        )

    old_loss, new_loss, n_rows = run_concurrently(
        spark,
        lambda: evaluate("live", live),
        lambda: evaluate("fresh", challenger),
        eval_df.count,
    )
    promoted = {
        name: n_rows > 0 and new_loss[name] < old_loss[name] for name in _PREDICTIONS
    }
    Models(
        **{
            name: getattr(challenger if is_promoted else live, name)
            for name, is_promoted in promoted.items()
        }
    ).release(spark, models_path)
    released_loss = evaluate("released", Models.load(spark, models_path))
    report_rows = [
        (
            name,
            n_rows,
            old_loss[name],
            new_loss[name],
            promoted[name],
            released_loss[name],
        )
        for name in _PREDICTIONS
    ]
    return create_small_dataframe(spark, report_rows, _PROMOTION_REPORT_SCHEMA)


def _build_evaluation_rows(feeds: Feeds, season: int) -> DataFrame:
    actual = season_candidates(feeds, season).filter("is_pitching = 1").dropna()
    labelled = labelled_plays(
        feeds.with_pitches(f"game_year = {season}"), with_repeats=True
    )
    eval_df = actual.join(
        labelled.select(*PITCH_KEY, "win").repartition(*PITCH_KEY).distinct(),
        list(PITCH_KEY),
    )
    return checkpoint(eval_df.select(*PITCH_KEY, *FEATURES, *train.LABELS.values()))
