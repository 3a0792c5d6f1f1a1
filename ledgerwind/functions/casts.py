"""Safe casts that return null instead of raising when the input does not match the exact expected format."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Spark's built-in casts also accept '2021', '2023-6-30', 'NaN' and '1d', so validate the format first.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
DECIMAL_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regex ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def strict_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless it is a valid calendar date in exact yyyy-MM-dd format."""
    return when(matches_pattern(text, DATE_PATTERN), text.try_cast("date"))


def finite_or_null(number: Column) -> Column:
    """Return ``number``, or null if it is NaN or infinite."""
    return when(F.abs(number) < math.inf, number)


def finite_decimal(value: Column) -> Column:
    """Cast a number or numeric string to double, ignoring surrounding spaces. Return null if invalid or not finite."""
    text = value.cast("string")
    return when(
        matches_pattern(text, DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )
