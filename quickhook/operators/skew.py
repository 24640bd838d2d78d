"""Data skew handling: detect hot keys with too many rows for one task and process them with a separate plan."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quickhook.functions.expressions import aggregate, literal
from quickhook.operators.lookup import Lookup
from quickhook.sources.scratch import checkpoint_with_metrics

BLOCK_ROWS_SETTING = "spark.quickhook.blockRows"
DEFAULT_BLOCK_ROWS = 25_000

# NumPy kernels work on narrow numeric rows, so one task can handle this many blocks.
BLOCKS_PER_TASK = 8

Transform = Callable[[DataFrame], DataFrame]


def block_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a window processes at once. This affects plans, never results."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that a kernel processes at once."""
    return BLOCKS_PER_TASK * block_rows(spark)


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> dict[str, Lookup | None]:
    """Find each column's values, including null, that occur in more than `block_rows` rows, in a single scan.

    All `columns` must have the same type.
    """
    stack_args = ", ".join(f"{literal(column)}, {column}" for column in columns)
    keys = df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (name, key)")
    hot_keys = aggregate(keys, ["name", "key"], n_rows="count(*)").filter(
        f"n_rows > {block_rows(df.sparkSession)}"
    )
    checkpointed, counts = checkpoint_with_metrics(
        hot_keys,
        **{column: f"count_if(name = {literal(column)})" for column in columns},
    )

    def build_lookup(column: str) -> Lookup:
        values = checkpointed.filter(f"name = {literal(column)}").selectExpr(
            f"key AS {column}", "true AS _is_hot"
        )
        return Lookup(values, counts[column])

    return {
        column: build_lookup(column) if counts[column] else None for column in columns
    }


def apply_with_skew_handling(
    df: DataFrame,
    key: str,
    hot_keys: Lookup | None,
    regular_transform: Transform,
    skew_transform: Transform,
) -> DataFrame:
    """Apply `skew_transform` to rows with `hot_keys` and the cheaper `regular_transform` to all other rows.

    The two transforms must be logically equivalent. If any key is hot, null keys are also treated as hot.
    """
    if hot_keys is None:
        return regular_transform(df)
    flagged = hot_keys.attach(df, [key], spread="*")
    is_regular = f"_is_hot IS NULL AND {key} IS NOT NULL"
    regular_df, skewed_df = (
        flagged.filter(condition).select(*df.columns)
        for condition in (is_regular, f"NOT ({is_regular})")
    )
    return regular_transform(regular_df).unionByName(skew_transform(skewed_df))
