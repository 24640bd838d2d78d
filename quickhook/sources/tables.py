"""Parquet tables with idempotent writes: retrying a write never loses or duplicates a row.

Each table supports only one writer at a time.
"""

from __future__ import annotations

import math
import secrets
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from quickhook.functions.expressions import aggregate, derive, is_in, literal
from quickhook.operators.repeats import split_by_repeats
from quickhook.sources.feeds import collect_distinct_dates
from quickhook.sources.files import find
from quickhook.sources.schemas import Schema, to_ddl
from quickhook.sources.scratch import checkpoint, checkpoint_with_metrics

# Up to this row count, opening the daily files costs more than writing the data, so spread the work across all cores.
FEW_ROWS = 500_000

# A batch spanning at most this many months produces large enough files without a second shuffle.
MAX_MONTHS_TO_LIST = 2

# Target number of rows sorted per task, about 300 MB of pitches. A larger partition is read by several tasks that
# each keep one split. Beyond MAX_WRITE_SPLITS, rereading the partition costs more than letting the sorts spill.
SORTED_ROWS = 1_000_000
MAX_WRITE_SPLITS = 8

# Number of change sets a keyed table accumulates before it is compacted into a new snapshot.
CHANGES_PER_COPY = 24

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return a DataFrame that reads the written data."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append writer with its own attempt ID, so it can't commit files left by an aborted write."""
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )


@dataclass(frozen=True)
class MonthPartitionedTable:
    """A table partitioned by month, e.g. `month=2023-10`. Reads by date list only the matching partitions."""

    spark: SparkSession
    path: str
    schema: Schema
    day: str = "game_date"

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the table, optionally filtered to `days`. The result is empty if the table doesn't exist yet."""
        if days is None:
            return self._scan(lambda partition: True)
        return self._scan(_make_partition_filter(days)).filter(is_in(self.day, days))

    def read_after(self, day: date | None) -> DataFrame:
        """Read rows dated after `day`, pruning earlier months. Read all rows if `day` is None."""
        if day is None:
            return self.read()
        return self._scan(
            lambda partition: partition >= day.isoformat()[: len(partition)]
        ).filter(f"{self.day} > {literal(day)}")

    def _scan(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        """Read the partitions matching `partition_filter`, which takes a month (`2023-10`) or day (`2023-10-01`)."""
        return self._open(self._folders(partition_filter)).selectExpr(*self.schema)

    def _folders(self, partition_filter: Callable[[str], bool]) -> list[str]:
        names = find(self.spark, f"{self.path}/month=*")
        return [
            f"{self.path}/{name}"
            for name in names
            if partition_filter(name.removeprefix("month="))
        ]

    def _open(self, partition_paths: Sequence[str], **extra_columns: str) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**self.schema, "month": "string", **extra_columns})
        )
        return (
            reader.option("basePath", self.path) if partition_paths else reader
        ).parquet(*partition_paths)

    def _with_month(self, df: DataFrame) -> DataFrame:
        return derive(df, month=f"substring(CAST({self.day} AS STRING), 1, 7)")


def _make_partition_filter(days: Iterable[date]) -> Callable[[str], bool]:
    partitions = {day.isoformat()[:length] for day in days for length in (7, 10)}
    return lambda partition: partition in partitions


class AppendOnlyTable(MonthPartitionedTable):
    """A table of immutable rows. Files are only appended, and each is sorted by date for data skipping."""

    def merge(
        self, df: DataFrame, key: Sequence[str], days: Sequence[date] | None = None
    ) -> Sequence[date]:
        """Deduplicate `df` and append rows whose `key` is new for their day. Rows sharing a key must be identical.

        Returns the distinct dates in `df`, a list bounded by the calendar. Pass `days`, if known, to skip that scan.
        For large batches, only rows that may be duplicates or already stored are shuffled.
        """
        if days is None:
            days = collect_distinct_dates(df, self.day)
        df = df.selectExpr(*self.schema)
        existing_df = (
            self.read(days) if self._folders(_make_partition_filter(days)) else None
        )
        partition_sizes = aggregate(
            df.selectExpr("spark_partition_id() AS part"), ["part"], n="count(*)"
        )
        n_rows, max_partition_rows = partition_sizes.selectExpr(
            "coalesce(sum(n), 0)", "max(n)"
        ).first()
        unique_df, possible_duplicates_df = (
            split_by_repeats(df, key, existing_df) if n_rows > FEW_ROWS else (None, df)
        )
        deduplicated_df = possible_duplicates_df.distinct()
        if existing_df is not None:
            deduplicated_df = deduplicated_df.join(existing_df, list(key), "left_anti")
        output_df = self._with_month(deduplicated_df)
        if len({(day.year, day.month) for day in days}) > MAX_MONTHS_TO_LIST:
            # Rebalancing writes a small month as one file and splits a large one across as many tasks as needed.
            output_df = output_df.hint("rebalance", "month")
        if unique_df is not None:
            n_splits = min(
                math.ceil(max_partition_rows / SORTED_ROWS), MAX_WRITE_SPLITS
            )
            split_expr = f"pmod(xxhash64({self.day}, {key[0]}), {n_splits})"
            splits = [
                self._with_month(unique_df.filter(f"{split_expr} = {split_id}"))
                for split_id in range(n_splits)
            ]
            output_df = reduce(DataFrame.unionByName, [*splits, output_df])
        self._append(output_df.sortWithinPartitions("month", self.day, *key))
        return days

    def _append(self, files: DataFrame) -> None:
        create_append_writer(files).partitionBy("month").parquet(self.path)


class DayPartitionedTable(MonthPartitionedTable):
    """A table that is partitioned and overwritten by day, e.g. `month=2023-10/game_date=2023-10-01`."""

    def replace(self, df: DataFrame, days: Iterable[date] = ()) -> DataFrame:
        """Overwrite the partitions for the dates in `df`, and truncate any others listed in `days`.

        The input is checkpointed before the table is modified. Returns the checkpointed DataFrame.
        """
        df, metrics = checkpoint_with_metrics(
            df.selectExpr(*self.schema), n="count(*)", days=f"collect_set({self.day})"
        )
        if metrics.n <= FEW_ROWS:
            output_df = df.repartition(
                min(len(metrics.days), self.spark.sparkContext.defaultParallelism) or 1,
                self.day,
            )
        else:
            output_df = df.hint("rebalance", self.day)
        self._overwrite(
            self._with_month(output_df), emptied=set(days).difference(metrics.days)
        )
        return df

    def _overwrite(self, files: DataFrame, emptied: set[date]) -> None:
        writer = files.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("month", self.day).parquet(self.path)
        partitions_to_truncate = {f"{self.day}={day}" for day in emptied}
        for month_path in self._folders(_make_partition_filter(emptied)):
            for partition in partitions_to_truncate.intersection(
                find(self.spark, f"{month_path}/*")
            ):
                self.read([]).drop(self.day).write.mode("overwrite").parquet(
                    f"{month_path}/{partition}"
                )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one record per `key`: a snapshot (`a/version=7`) plus change sets (`a/change=1`).

    An upsert writes only its own records. Periodic compaction alternates between two snapshot directories, so an
    interrupted write always leaves the latest snapshot intact.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot and apply its committed changes. Empty if the table doesn't exist yet."""
        version, snapshot_dir = self._newest()
        snapshot_df = self.spark.read.schema(to_ddl(self.schema)).parquet(
            *[f"{snapshot_dir}/version={version}"] if version else []
        )
        if not (change_paths := self._changes(snapshot_dir)):
            return snapshot_df
        reader = self.spark.read.schema(
            to_ddl({**self.schema, "change": "int"})
        ).option("basePath", snapshot_dir)
        latest_expr = f"max_by(struct({', '.join(self.schema)}), change)"
        return self._overlaid(
            snapshot_df,
            aggregate(
                reader.parquet(*change_paths), self.key, record=latest_expr
            ).select("record.*"),
        )

    def upsert(self, records: DataFrame) -> None:
        """Insert `records`, replacing existing records with the same key. The input may be derived from `read()`."""
        version, snapshot_dir = self._newest()
        records = records.selectExpr(*self.schema)
        n_changes = len(self._changes(snapshot_dir))
        if snapshot_dir and n_changes < CHANGES_PER_COPY:
            records.write.mode("overwrite").options(**_SUCCESS_MARKER_OPTIONS).parquet(
                f"{snapshot_dir}/change={n_changes + 1}"
            )
            return
        merged_df = self._overlaid(self.read(), checkpoint(records))
        writer = (
            derive(merged_df, version=f"{version + 1}L")
            .hint("rebalance")
            .write.partitionBy("version")
        )
        inactive_dir = next(path for path in self._copies() if path != snapshot_dir)
        writer.mode("overwrite").options(
            partitionOverwriteMode="static", **_SUCCESS_MARKER_OPTIONS
        ).parquet(inactive_dir)

    def _overlaid(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            base_df.join(updates_df, list(self.key), "left_anti")
            .unionByName(updates_df)
            .select(*self.schema)
        )

    def _changes(self, snapshot_dir: str | None) -> list[str]:
        change_paths = (
            [
                f"{snapshot_dir}/{name}"
                for name in find(self.spark, f"{snapshot_dir}/change=*")
            ]
            if snapshot_dir
            else []
        )
        return [path for path in change_paths if find(self.spark, f"{path}/_SUCCESS")]

    def _copies(self) -> list[str]:
        return [f"{self.path}/a", f"{self.path}/b"]

    def _newest(self) -> tuple[int, str | None]:
        committed_dirs = [
            path for path in self._copies() if find(self.spark, f"{path}/_SUCCESS")
        ]
        versions = [
            (name, path)
            for path in committed_dirs
            for name in find(self.spark, f"{path}/version=*")
        ]
        return max(
            ((int(name.removeprefix("version=")), path) for name, path in versions),
            default=(0, None),
        )
