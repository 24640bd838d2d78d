"""Combine stored snapshots of a feed whose schema has evolved over time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession


def combine_snapshots(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Union all snapshots by column name and deduplicate. Columns missing from a snapshot are filled with null.

    Only `columns` are read and compared, so they should include the feed's key.
    """
    snapshots = [spark.read.parquet(path) for path in paths]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), snapshots
    )
    return combined.select(*columns).distinct()
