"""Read the input feeds with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quickhook.session import run_concurrently
from quickhook.sources.schemas import FEED_SCHEMAS, check_schema, to_ddl


@dataclass(frozen=True)
class Feeds:
    """A directory with one `<name>.parquet` file or subdirectory per feed. `feeds["pitches"]` is a lazy scan."""

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.substitutes:
            return self.substitutes[name]
        return self.spark.read.schema(to_ddl(FEED_SCHEMAS[name])).parquet(
            self._path(name)
        )

    def using(self, **overrides: DataFrame) -> Feeds:
        """Return a copy with the given feeds overridden, e.g. by a CSV delivery or a history table."""
        return replace(self, substitutes={**self.substitutes, **overrides})

    def with_pitches(self, condition: str) -> Feeds:
        """Return a copy with the pitches feed filtered by `condition`."""
        return self.using(pitches=self["pitches"].filter(condition))

    def check(self, *names: str) -> None:
        """Validate the stored schemas against the declared ones. A plain scan would read a missing column as null."""

        def validate_feed(name: str) -> None:
            df = (
                self[name]
                if name in self.substitutes
                else self.spark.read.parquet(self._path(name))
            )
            check_schema(name, df.schema, FEED_SCHEMAS[name])

        run_concurrently(self.spark, *[partial(validate_feed, name) for name in names])

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def latest_day(df: DataFrame, date_col: str = "game_date") -> date:
    """Return the maximum date in `date_col`."""
    (latest,) = df.selectExpr(f"max({date_col})").first()
    if latest is None:
        raise ValueError(f"there is no latest {date_col}: the table is empty")
    return latest


def collect_distinct_dates(df: DataFrame, date_col: str = "game_date") -> list[date]:
    """Return the sorted distinct dates in `date_col`. Dates have low cardinality, so collecting them is safe."""
    return sorted(day for (day,) in df.select(date_col).dropna().distinct().collect())
