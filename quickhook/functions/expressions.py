"""Helpers for building query plans from SQL expressions.

Plans use the DataFrame API, with expressions written as SQL strings. Each expression then takes a single JVM call,
whereas a chain of `Column` operators takes several calls per operator.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

Scalar = str | int | float | date


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns. Expressions resolve against `rows`, not against other columns set in the same call."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def project(
    rows: DataFrame, columns: Iterable[str], /, **expressions: str
) -> DataFrame:
    """Select exactly `columns`, computing those defined in `expressions` and passing the rest through."""
    return rows.selectExpr(
        *[
            f"{expressions[name]} AS {name}" if name in expressions else name
            for name in columns
        ]
    )


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the named aggregates. Return a single row if `keys` is empty."""
    return rows.groupBy(*keys).agg(
        *[
            F.expr(f"{expression} AS `{name}`")
            for name, expression in aggregates.items()
        ]
    )


def cogroup(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> PandasCogroupedOps:
    """Cogroup two DataFrames by `keys`, re-aliasing their columns first to avoid ambiguity if they share lineage."""
    return (
        left.toDF(*left.columns)
        .groupBy(*keys)
        .cogroup(right.toDF(*right.columns).groupBy(*keys))
    )


def literal(value: Scalar) -> str:
    """Render `value` as a SQL literal. Strings with special characters are hex-encoded, so they need no escaping."""
    if isinstance(value, str):
        return (
            f"'{value}'"
            if value.replace("_", "").isalnum()
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(int(value))


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an IN predicate. An empty `values` produces `false` rather than invalid SQL."""
    literals = ", ".join(map(literal, values))
    return f"{expression} IN ({literals})" if literals else "false"


def position_in(expression: str, values: Sequence[str]) -> str:
    """Return SQL for the 1-based index of `expression`, cast to string, in `values`, or 0 if it is not found."""
    array_expr = f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"
    return f"CAST(array_position({array_expr}, CAST({expression} AS STRING)) AS INT)"
