"""Scalar expressions. Each function takes and returns SQL strings, and propagates nulls unless noted otherwise."""

from string import ascii_lowercase, ascii_uppercase

SECONDS_PER_DAY = 86_400

# Two means within this tolerance differ only because of floating-point summation order.
FLOAT_TOLERANCE = 1e-9


def flag(condition: str) -> str:
    """Cast a condition to an integer: 1 if true, 0 if false, null if null."""
    return f"CAST(({condition}) AS INT)"


def jersey_number(text: str) -> str:
    """Parse one to nine ASCII digits, optionally padded with spaces, as an integer. Any other text gives null."""
    return rf"try_cast(regexp_extract({text}, r'\A *([0-9]{{1,9}}) *\z', 1) AS INT)"


def upper_case(text: str) -> str:
    """Apply `upper` with an ASCII fast path that saves each executor seconds of loading Unicode case tables."""
    ascii_upper = f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"
    return f"IF(octet_length({text}) = length({text}), {ascii_upper}, upper({text}))"


def game_id(game_date: str, home_team: str, away_team: str) -> str:
    """The id that all games of two clubs on one date share, like 20231001_NYM_ATL."""
    return f"concat(replace(CAST({game_date} AS STRING), '-', ''), '_', {home_team}, '_', {away_team})"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}) AS INT))"


def difference_with_tolerance(left: str, right: str) -> str:
    """Compute `left - right`, returning exactly 0 when the difference is within `FLOAT_TOLERANCE`."""
    return f"IF(abs({left} - {right}) <= {FLOAT_TOLERANCE}, 0D, {left} - {right})"


def format_decimal(value: str) -> str:
    """Format a decimal without trailing zeros: 0.30 becomes 0.3 and 2.00 becomes 2. Its scale must be positive."""
    return f"regexp_replace(CAST({value} AS STRING), '[.]?0+$', '')"


def format_or_na(value: str) -> str:
    """Cast the value to a string, using NA for null."""
    return f"coalesce(CAST({value} AS STRING), 'NA')"
