"""Strict casts from strings. Input in any unexpected format returns null and never raises.

``try_cast`` alone is too permissive for ingestion. It accepts '1e2' as a number and '2024' as a
date, and it ignores surrounding whitespace.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import is_full_match

_INTEGER = r"[+-]?[0-9]+"
_DECIMAL = _INTEGER + r"(?:\.[0-9]+)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"


def to_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse ASCII digits with an optional sign as an integer within the range of ``sql_type``."""
    return _cast_if_matches(text, _INTEGER, sql_type)


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal with an optional sign and fraction, rounding half away from zero."""
    return _cast_if_matches(text, _DECIMAL, f"decimal({precision},{scale})")


def to_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return _cast_if_matches(text, rf"{_DECIMAL}(?:[eE]{_INTEGER})?", "double")


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd format. Year 0 is rejected."""
    return _cast_if_matches(text, _DATE, "date")


def to_timestamp(text: Column) -> Column:
    """Parse a timestamp without a time zone, with second to microsecond precision."""
    return _cast_if_matches(text, rf"{_DATE}[ T]{_TIME}", "timestamp_ntz")


def to_boolean(
    text: Column,
    true_values: Sequence[str] = ("true",),
    false_values: Sequence[str] = ("false",),
) -> Column:
    """Parse a boolean from the given values, ignoring ASCII case. Values are not regex-escaped."""
    is_true, is_false = (
        is_full_match(text, "(?i)" + "|".join(values))
        for values in (true_values, false_values)
    )
    return F.when(is_true, True).when(is_false, False)


def _cast_if_matches(text: Column, pattern: str, sql_type: str) -> Column:
    return F.when(is_full_match(text, pattern), text.try_cast(sql_type))
