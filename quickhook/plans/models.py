"""Queries that train and evaluate the models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quickhook.features.serving import season_candidates
from quickhook.features.training import training_rows
from quickhook.functions.expressions import derive, literal
from quickhook.jobs import promotion, train, tuning
from quickhook.models import evaluation, regression
from quickhook.models.bundle import Models
from quickhook.models.evaluation import Holdout
from quickhook.models.forest import Forest
from quickhook.models.inference import fit_summary
from quickhook.models.inputs import (
    CHANGE_FORMULA,
    FEATURES,
    LINEAR_RUNS_FORMULA,
    WIN_FORMULA,
    Formula,
)
from quickhook.models.stored_forest import StoredForest
from quickhook.reports.serving_skew import serving_skew
from quickhook.seasons import CURRENT_SEASON, TRAINING_SEASONS
from quickhook.session import run_concurrently
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import PITCH_KEY
from quickhook.sources.scratch import checkpoint, new_folder


def training_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the training table: the labelled plays of the training seasons with all features."""
    return train.build_training_table(
        Feeds(spark, folder), new_folder(spark, "training-table")
    )


def train_and_publish_models(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full training job and report each published model's loss against a mean-label baseline."""
    return train.train_and_publish(Feeds(spark, folder), new_folder(spark, "training"))


def win_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the win probability model, and return its coefficients."""
    return train.publish_model(
        _model_rows(spark, folder), "win", new_folder(spark, "models")
    ).summary(spark)


def win_model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train the win model on one season and evaluate it on the next against a 50% baseline."""
    return _holdout(spark, folder).test_classifier(
        WIN_FORMULA, new_folder(spark, "predictions")
    )


def change_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the pitching-change model, and return its coefficients."""
    return train.publish_model(
        _model_rows(spark, folder), "change", new_folder(spark, "models")
    ).summary(spark)


def change_model_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train the pitching-change model on one season and evaluate it on the next against a constant-rate baseline."""
    return _holdout(spark, folder).test_classifier(
        CHANGE_FORMULA, new_folder(spark, "predictions")
    )


def runs_linear_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the linear runs model on the first training season, and return its coefficients."""
    return regression.fit(_holdout(spark, folder).train, LINEAR_RUNS_FORMULA).summary(
        spark
    )


def runs_linear_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train the linear runs model on one season and evaluate it on the next against a mean baseline."""
    holdout = _holdout(spark, folder)
    return holdout.test_runs(regression.fit(holdout.train, LINEAR_RUNS_FORMULA))


def runs_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload the expected-runs forest, and return its prediction for each training row."""
    training_df = _model_rows(spark, folder)
    models_dir = new_folder(spark, "models")
    train.publish_model(training_df, "runs", models_dir)
    predictions = Forest.load(spark, f"{models_dir}/runs").with_prediction(
        train.select_training_rows(training_df, "runs"), "pred_runs"
    )
    return predictions.select(*PITCH_KEY, "runs_scored", "pred_runs")


def runs_forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Train the expected-runs forest on one season and evaluate it on the next against a mean baseline."""
    holdout = _holdout(spark, folder)
    return holdout.test_runs(
        Forest.fit(holdout.train), new_folder(spark, "predictions")
    )


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a forest on one season and rank its features by their effect on the next season's predictions."""
    holdout = _holdout(spark, folder)
    return evaluation.feature_importance(Forest.fit(holdout.train), holdout.test)


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the linear runs model on each season, training on all earlier seasons."""
    return evaluation.walk_forward(_model_rows(spark, folder, seasons=None))


def full_forest_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train the full-size forest, persist it as a node table, and use that table to score the season's candidates."""
    forest, candidates = run_concurrently(
        spark,
        lambda: train.train_stored_forest(
            _model_rows(spark, folder), new_folder(spark, "nodes")
        ),
        lambda: season_candidates(Feeds(spark, folder), CURRENT_SEASON),
    )
    scored = forest.with_prediction(
        candidates.select(*PITCH_KEY, "person_id", "is_pitching", *FEATURES),
        "pred_runs",
    )
    return derive(scored.drop(*FEATURES), n_nodes=f"{forest.nodes.count()}L")


def forest_oob_error(spark: SparkSession, folder: str) -> DataFrame:
    """Return the out-of-bag error after each added tree, to check whether the forest has enough trees."""
    return train.out_of_bag_error(
        _model_rows(spark, folder), new_folder(spark, "forest")
    )


def forest_settings_search(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search tree depth and leaf size on a holdout season, then fit and release the best forest."""
    training_df = _model_rows(spark, folder)
    work_dir = new_folder(spark, "search")
    return tuning.release_tuned(
        Feeds(spark, folder),
        training_df,
        tuning.settings_grid(),
        work_dir,
        f"{work_dir}/models",
    )


def regression_fit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-term significance tests and goodness-of-fit statistics for each regression model.

    The win and linear runs models are fitted on the first season, and the pitching-change model on all training rows.
    """
    training_df = _model_rows(spark, folder)
    first_season = Holdout.by_season(training_df).train

    def fit_and_summarise(
        model_name: str, formula: Formula, df: DataFrame
    ) -> DataFrame:
        summary = fit_summary(regression.fit(df, formula), df, formula.label)
        return summary.selectExpr(f"{literal(model_name)} AS model_name", "*")

    summaries = run_concurrently(
        spark,
        lambda: fit_and_summarise("win", WIN_FORMULA, first_season),
        lambda: fit_and_summarise("runs", LINEAR_RUNS_FORMULA, first_season),
        lambda: fit_and_summarise(
            "change", CHANGE_FORMULA, train.select_training_rows(training_df, "change")
        ),
    )
    return reduce(DataFrame.union, summaries)


def leak_free_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the runs models' holdout errors with and without the features that leak the play's outcome."""
    return tuning.measure_leak(Feeds(spark, folder), new_folder(spark, "predictions"))


def model_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate newly trained models against the stored ones on the current season, and promote those that improve."""
    feeds = Feeds(spark, folder)
    return promotion.promote_models(
        feeds, new_folder(spark, "promotion"), CURRENT_SEASON, Models.from_feeds(feeds)
    )


def training_serving_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure training-serving skew in the actual pitcher's features and its effect on expected runs."""
    feeds = Feeds(spark, folder)
    return serving_skew(
        feeds, CURRENT_SEASON, StoredForest.from_nodes(feeds["model_trees"])
    )


def _model_rows(
    spark: SparkSession, folder: str, seasons: Sequence[int] | None = TRAINING_SEASONS
) -> DataFrame:
    training_df = training_rows(Feeds(spark, folder), seasons)
    return checkpoint(
        training_df.selectExpr(
            *PITCH_KEY, "game_year", *FEATURES, *train.LABELS.values()
        )
    )


def _holdout(spark: SparkSession, folder: str) -> Holdout:
    return Holdout.by_season(_model_rows(spark, folder))
