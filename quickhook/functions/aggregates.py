"""Aggregate expressions that handle nulls or decimals differently from Spark's built-ins."""


def null_propagating_agg(function: str, value: str, over: str = "") -> str:
    """Build an aggregate, such as sum or max, that is null if any input is null. `over` is an optional OVER clause."""
    return f"IF(bool_or({value} IS NULL) {over}, NULL, {function}({value}) {over})"


def rounded_sum(value: str, scale: int) -> str:
    """Round each value half-even to `scale` decimal places and sum the results exactly. Nulls count as zero."""
    decimal_type = f"DECIMAL(18, {scale})"
    return f"CAST(coalesce(sum(CAST(bround({value}, {scale}) AS {decimal_type})), 0) AS {decimal_type})"
