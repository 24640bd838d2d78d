"""Join lookup tables to large DataFrames. A table that grows with the data is broadcast only if it is small enough."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quickhook.functions.expressions import derive
from quickhook.operators.salting import salted_join
from quickhook.sources.scratch import checkpoint_with_metrics

# Lookup tables have at most a dozen narrow columns, so the default row limit corresponds to about 60 MB.
BROADCAST_ROWS_SETTING = "spark.quickhook.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for a broadcast table. This affects query plans, never results."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)))


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with its row count, recorded because Spark keeps no statistics for checkpoints."""

    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Checkpoint `df` and count its rows in a single pass."""
        checkpointed_df, metrics = checkpoint_with_metrics(df, n_rows="count(*)")
        return cls(checkpointed_df, metrics.n_rows)

    @property
    def is_small(self) -> bool:
        """Whether the table is within the broadcast row limit."""
        return self.n_rows <= broadcast_rows(self.rows.sparkSession)

    def sized(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Return this table, or a `derived_df` with no more rows than it, with a broadcast hint if the table is small."""
        df = self.rows if derived_df is None else derived_df
        return df.hint("broadcast") if self.is_small else df

    def attach(self, df: DataFrame, keys: Sequence[str], spread: str) -> DataFrame:
        """Left-join this table, which must be unique on `keys`, to a possibly skewed `df`.

        If the table is too large to broadcast, rows with hot keys are salted by the expression `spread`.
        """
        if self.is_small:
            return df.join(self.sized(), list(keys), "left")
        return salted_join(df, self.rows, keys, spread)


def replace_codes(df: DataFrame, aliases: DataFrame, *columns: str) -> DataFrame:
    """Replace each value in `columns` that matches a `code` in `aliases` with its `canonical` value, non-recursively.

    Codes must be unique. Spark decides whether to broadcast `aliases` based on its file size.
    """
    temp_columns = []
    for column in columns:
        temp_columns += [f"_{column}_code", f"_{column}_canonical"]
        mapping_df = aliases.selectExpr(
            f"code AS _{column}_code", f"canonical AS _{column}_canonical"
        )
        df = df.join(mapping_df, F.expr(f"{column} = _{column}_code"), "left")
    return derive(
        df, **{column: f"coalesce(_{column}_canonical, {column})" for column in columns}
    ).drop(*temp_columns)
