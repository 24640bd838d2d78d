"""Base class for streaming jobs, defining the directory layout, file source and triggers."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quickhook.sources.schemas import (
    FEED_SCHEMAS,
    PITCH_KEY,
    PITCHES_SCHEMA,
    Schema,
    to_ddl,
)
from quickhook.sources.tables import AppendOnlyTable, DayPartitionedTable


@dataclass(frozen=True)
class StreamJob(ABC):
    """Reads Parquet files from `landing/<feed name>/` and stores its tables and checkpoint in `folder`."""

    output_mode: ClassVar[str] = "append"

    spark: SparkSession
    landing: str
    folder: str
    files_per_batch: int | None = field(default=None, kw_only=True)

    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `update`."""
        return self._feed("pitches")

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Read the result for all rows processed so far from the job's tables."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint and trigger every `interval`. If omitted, process the available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(lambda batch_df, _: self.update(batch_df))
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _feed(self, name: str) -> DataFrame:
        # Override maxFileAge: by default, Spark ignores files more than a week older than the newest one seen.
        reader = self.spark.readStream.schema(to_ddl(FEED_SCHEMAS[name])).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(f"{self.landing}/{name}")

    def _table(self, name: str, schema: Schema) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, f"{self.folder}/{name}", schema)

    def _archive(self, name: str, schema: Schema) -> AppendOnlyTable:
        return AppendOnlyTable(self.spark, f"{self.folder}/{name}", schema)

    def _seen_pitches(self, columns: Iterable[str]) -> AppendOnlyTable:
        """Return the table of pitches ingested so far, with only the columns this job needs."""
        return self._archive(
            "pitches",
            {
                name: PITCHES_SCHEMA[name]
                for name in (*PITCH_KEY, "game_date", *columns)
            },
        )
