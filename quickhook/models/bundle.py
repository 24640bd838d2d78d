"""Load, save and release the bundle of three models used to score candidates."""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import derive
from quickhook.models.forest import Forest
from quickhook.models.grown_forest import GrownForest
from quickhook.models.linear import LinearModel
from quickhook.models.stored_forest import StoredForest
from quickhook.session import run_concurrently
from quickhook.sources.feeds import Feeds
from quickhook.sources.files import find
from quickhook.sources.journal import Journal

# Release name for the models supplied with the feeds.
STORED_RELEASE_NAME = "stored"


@dataclass(frozen=True)
class Models:
    """Models for the pitching team's win probability, expected runs on the play, and pitching-change probability.

    `release_name` is recorded with every decision the bundle scores.
    """

    win: LinearModel
    runs: Forest | GrownForest | StoredForest
    change: LinearModel
    release_name: str = "unreleased"

    @classmethod
    def from_feeds(cls, feeds: Feeds) -> Models:
        """Build the bundle from the `model_terms` and `model_trees` feed tables."""
        return cls(
            LinearModel.from_terms(feeds["model_terms"], "win"),
            StoredForest.from_nodes(feeds["model_trees"]),
            LinearModel.from_terms(feeds["model_terms"], "change"),
            STORED_RELEASE_NAME,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Models:
        """Load the latest release in `model_dir`, or the models saved directly in it if there are no releases."""
        model_dir = next(iter(list_releases(spark, model_dir)), model_dir)
        win, runs, change = run_concurrently(
            spark,
            lambda: LinearModel.load(spark, f"{model_dir}/win"),
            lambda: load_forest(spark, f"{model_dir}/runs"),
            lambda: LinearModel.load(spark, f"{model_dir}/change"),
        )
        return cls(
            win,
            runs,
            change,
            re.sub(r"^\d+_release_", "", posixpath.basename(model_dir.rstrip("/"))),
        )

    @classmethod
    def in_service(cls, feeds: Feeds, model_dir: str) -> Models:
        """Load the latest release in `model_dir`, falling back to the feed models if there is none."""
        return (
            cls.load(feeds.spark, model_dir)
            if list_releases(feeds.spark, model_dir)
            else cls.from_feeds(feeds)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save each model under its name in `model_dir`."""
        models = {"win": self.win, "runs": self.runs, "change": self.change}
        run_concurrently(
            spark,
            *[
                partial(model.save, spark, f"{model_dir}/{name}")
                for name, model in models.items()
            ],
        )

    def release(self, spark: SparkSession, model_dir: str, name: str = "") -> None:
        """Publish the models as a new release in `model_dir`, identified by `name` or else by its numbered directory.

        Publishing is atomic: `load` sees all three models or none. Earlier releases are retained.
        """
        if not re.fullmatch(r"[\w.-]*", name):
            raise ValueError(
                f"a release can't be named {name!r}: use letters, digits, dots, dashes and underscores"
            )
        with Journal(spark, model_dir).filing(
            "release", *filter(None, [name])
        ) as release_dir:
            self.save(spark, release_dir)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `pred_wp`, `pred_runs` and `pred_new_pitcher`. Shuffles only if the forest is too large to broadcast."""
        df = derive(
            df, pred_wp=self.win.prediction(), pred_new_pitcher=self.change.prediction()
        )
        return self.runs.with_prediction(df, "pred_runs")


def list_releases(spark: SparkSession, model_dir: str) -> list[str]:
    """Return the paths of complete releases in `model_dir`, latest first. Each can be loaded independently."""
    journal = Journal(spark, model_dir)
    return [
        entry.path for entry in journal.latest_first() if journal.is_complete(entry)
    ]


def load_forest(spark: SparkSession, path: str) -> Forest | GrownForest | StoredForest:
    """Load a saved forest of any supported type."""
    is_fitted = find(spark, f"{path}/stages") or GrownForest.is_at(spark, path)
    return (Forest if is_fitted else StoredForest).load(spark, path)


def release_forest(
    feeds: Feeds,
    model_dir: str,
    forest: Forest | GrownForest | StoredForest,
    name: str = "",
) -> None:
    """Publish a release with `forest`, stored as a node table, and the current `in_service` win and change models."""
    stored_forest = StoredForest.from_nodes(forest.as_nodes(feeds.spark))
    replace(Models.in_service(feeds, model_dir), runs=stored_forest).release(
        feeds.spark, model_dir, name
    )
