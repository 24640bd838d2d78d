"""SQL expression builders for forward-filling and backfilling missing values per key."""

from __future__ import annotations


def boundary_observation(agg_func: str, value: str, order_by: str) -> str:
    """Build an aggregate for the first (`min`) or last (`max`) non-null value as an (`at`, `value`) struct, or null."""
    sort_key = f"IF({value} IS NULL, NULL, {order_by})"
    return f"IF(count({value}) = 0, NULL, struct({agg_func}({sort_key}) AS at, {agg_func}_by({value}, {sort_key}) AS value))"


def latest_before(last_obs: str, partition: str, order_by: str) -> str:
    """Build a window expression for the latest `last_obs` among the partition's rows with an earlier `order_by`."""
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        f"max({last_obs}) OVER (PARTITION BY {partition} ORDER BY {order_by} {frame})"
    )


def partition_min(value: str, partition: str, order_by: str) -> str:
    """Build a window expression for the partition's minimum `value`, ordered to share a sort with the other windows."""
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return f"min({value}) OVER (PARTITION BY {partition} ORDER BY {order_by} {frame})"


def fill_forward_then_backward(
    first_obs: str, last_obs: str, partition: str, order_by: str
) -> str:
    """Build a window expression that forward-fills the latest earlier observation, or else backfills the first one.

    Each row represents a time interval, with its first observation in `first_obs` and its last in `last_obs`.
    """
    return f"coalesce({latest_before(last_obs, partition, order_by)}, {partition_min(first_obs, partition, order_by)})"
