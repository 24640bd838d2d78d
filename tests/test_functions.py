"""Check scalar and aggregate expressions against hand-computed values."""

import math
from datetime import date
from decimal import Decimal

import pytest

from quickhook.functions import aggregates, scalars
from quickhook.functions.expressions import aggregate, is_in, literal, position_in
from tests.support import column, create_dataframe


def evaluate_expression(spark, expression, values, data_type):
    df = create_dataframe(spark, enumerate(values), place="int", x=data_type)
    return column(df.selectExpr("place", f"{expression} AS result"), "result", "place")


def test_literals_round_trip(spark):
    values = [
        "plain",
        "",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nfeed",
        "ünï😀",
        -3,
        2**40,
        -0.1,
        1e-300,
    ]
    values.append(date(2023, 10, 1))
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_is_in_and_position_in_accept_empty_lists(spark):
    assert evaluate_expression(spark, is_in("x", []), ["a"], "string") == [False]
    assert evaluate_expression(spark, position_in("x", []), ["a"], "string") == [0]
    assert evaluate_expression(
        spark, position_in("x", ["10", "2"]), [2, 10, 3, None], "int"
    ) == [2, 1, 0, None]


def test_jersey_number_parses_only_ascii_digits(spark):
    valid_cases = {"7": 7, "07": 7, "  7 ": 7, "999999999": 999_999_999}
    invalid_inputs = [
        None,
        "",
        "--",
        "4a",
        "+4",
        "-4",
        "4.0",
        "4 4",
        "4\n",
        "\t4",
        "٤",
        "0000000004",
    ]
    jersey_numbers = evaluate_expression(
        spark, scalars.jersey_number("x"), [*valid_cases, *invalid_inputs], "string"
    )
    assert jersey_numbers == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_flag_is_null_when_condition_is_null(spark):
    assert evaluate_expression(
        spark, scalars.flag("x = 'L'"), ["L", "R", None], "string"
    ) == [1, 0, None]


def test_format_decimal_strips_trailing_zeros(spark):
    values = [
        Decimal(text)
        for text in ("0.30", "-0.12", "2.00", "0.00", "-0.00", "100.00", "10.05")
    ]
    formatted = evaluate_expression(
        spark,
        scalars.format_or_na(scalars.format_decimal("x")),
        [*values, None],
        "decimal(18,2)",
    )
    assert formatted == ["0.3", "-0.12", "2", "0", "0", "100", "10.05", "NA"]


def test_utc_date_ignores_session_time_zone(spark):
    days = evaluate_expression(
        spark,
        scalars.utc_date("timestamp_seconds(x)"),
        [-1, 0, 86_399, 86_400],
        "bigint",
    )
    assert days == [
        date(1969, 12, 31),
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1970, 1, 2),
    ]


def test_strict_sum_propagates_nulls_and_rounded_sum_ignores_them(spark):
    df = create_dataframe(
        spark,
        [(1, 0.125), (1, 0.375), (2, 0.125), (2, None), (3, None)],
        key="int",
        x="double",
    )
    sums_df = aggregate(
        df,
        ["key"],
        strict=aggregates.null_propagating_agg("sum", "x"),
        rounded=aggregates.rounded_sum("x", 2),
    )
    assert column(sums_df, "strict", "key") == [0.5, None, None]
    assert column(sums_df, "rounded", "key") == [
        Decimal("0.50"),
        Decimal("0.12"),
        Decimal("0.00"),
    ]
