"""Training job that fits and publishes the three models from the raw feeds.

The job folder contains `training_table`, the holdout metrics in `holdout`, and the released models in `models`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame

from quickhook.features.training import training_rows
from quickhook.functions import metrics
from quickhook.functions.expressions import aggregate, literal
from quickhook.models import regression
from quickhook.models.bundle import Models
from quickhook.models.evaluation import Holdout
from quickhook.models.forest import Forest, ForestSettings
from quickhook.models.full_forest import FULL_DEPTH_SETTINGS, grow_forest
from quickhook.models.inputs import CHANGE_FORMULA, LINEAR_RUNS_FORMULA, WIN_FORMULA
from quickhook.models.linear import LinearModel
from quickhook.models.out_of_bag import error_by_tree_count, out_of_bag_votes
from quickhook.models.stored_forest import StoredForest
from quickhook.seasons import TRAINING_SEASONS
from quickhook.session import run_concurrently
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import PITCH_KEY
from quickhook.sources.tables import write_table

log = logging.getLogger(__name__)

LABELS = {
    "win": WIN_FORMULA.label,
    "runs": LINEAR_RUNS_FORMULA.label,
    "change": CHANGE_FORMULA.label,
}

_FORMULAS = {"win": WIN_FORMULA, "change": CHANGE_FORMULA}


def build_training_table(
    feeds: Feeds, path: str, seasons: Sequence[int] = TRAINING_SEASONS
) -> DataFrame:
    """Overwrite the training table at `path` and return a DataFrame that reads from it."""
    feeds.check("pitches", "game_log", "team_aliases")
    return write_table(training_rows(feeds, seasons), path)


def select_training_rows(table: DataFrame, model_name: str) -> DataFrame:
    """Drop rows with nulls before fitting. For the change model, check only its one nullable feature, `batter_woba`."""
    return (
        table.dropna(subset=["batter_woba"])
        if model_name == "change"
        else table.dropna()
    )


def fit_model(
    table: DataFrame, model_name: str, settings: ForestSettings = ForestSettings()
) -> LinearModel | Forest:
    """Fit the `win`, `runs` or `change` model on a materialized training table."""
    train_df = select_training_rows(table, model_name)
    return (
        Forest.fit(train_df, settings)
        if model_name == "runs"
        else regression.fit(train_df, _FORMULAS[model_name])
    )


def publish_model(
    table: DataFrame, model_name: str, folder: str
) -> LinearModel | Forest:
    """Fit one model and save it to `folder/model_name`."""
    model = fit_model(table, model_name)
    model.save(table.sparkSession, f"{folder}/{model_name}")
    return model


def train_stored_forest(
    table: DataFrame, path: str, settings: ForestSettings = FULL_DEPTH_SETTINGS
) -> StoredForest:
    """Train a runs forest of any size, write its node table to `path`, and load it from that table."""
    return StoredForest.from_nodes(
        write_table(grow_forest(select_training_rows(table, "runs"), settings), path)
    )


def out_of_bag_error(
    table: DataFrame, folder: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a forest, save it to `folder/runs`, and return its out-of-bag error by tree count.

    The underlying out-of-bag votes are written to `folder/out_of_bag`, one array per training row.
    """
    forest = train_stored_forest(table, f"{folder}/runs", settings)
    oob_votes = out_of_bag_votes(
        select_training_rows(table, "runs"), forest, settings
    ).select(*PITCH_KEY, "runs_scored", "votes")
    return error_by_tree_count(
        write_table(oob_votes, f"{folder}/out_of_bag"), settings.n_trees
    )


def fit_models(table: DataFrame, settings: ForestSettings = ForestSettings()) -> Models:
    """Fit all three models concurrently."""
    return Models(
        *run_concurrently(
            table.sparkSession,
            *[partial(fit_model, table, name, settings) for name in LABELS],
        )
    )


def train_and_publish(
    feeds: Feeds,
    folder: str,
    seasons: Sequence[int] = TRAINING_SEASONS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run the full job and return each reloaded model's training loss alongside a mean-label baseline loss.

    If any fit fails, no model is published.
    """
    table = build_training_table(feeds, f"{folder}/training_table", seasons)
    holdout = Holdout.by_season(table, seasons)

    def log_metrics(name: str, metrics_df: DataFrame) -> None:
        log.info(
            "held-out %s: %s",
            name,
            write_table(metrics_df, f"{folder}/holdout/{name}").first().asDict(),
        )

    *_, fitted = run_concurrently(
        feeds.spark,
        lambda: log_metrics("win", holdout.test_classifier(WIN_FORMULA)),
        lambda: log_metrics(
            "linear_runs",
            holdout.test_runs(regression.fit(holdout.train, LINEAR_RUNS_FORMULA)),
        ),
        lambda: fit_models(table, settings),
    )
    fitted.release(feeds.spark, f"{folder}/models")
    models = Models.load(feeds.spark, f"{folder}/models")
    return reduce(
        DataFrame.unionByName,
        [_training_loss(table, name, getattr(models, name)) for name in LABELS],
    )


def loss(model_name: str, prediction: str) -> str:
    """Return the SQL aggregate for a model's loss: RMSE for `runs`, log loss otherwise."""
    return (metrics.rmse if model_name == "runs" else metrics.log_loss)(
        LABELS[model_name], prediction
    )


def _training_loss(
    table: DataFrame, model_name: str, model: LinearModel | Forest
) -> DataFrame:
    label = LABELS[model_name]
    return aggregate(
        model.with_prediction(select_training_rows(table, model_name), "prediction"),
        [],
        model_name=literal(model_name),
        n_rows="count(*)",
        label_mean=f"avg({label})",
        baseline_loss=(
            f"stddev_pop({label})"
            if model_name == "runs"
            else metrics.log_loss_of_mean(label)
        ),
        train_loss=loss(model_name, "prediction"),
    )
