"""Formatting for identifiers and display strings. Numbers are rounded half away from zero."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import format_string, translate, when

BILLION = 1e9


def padded_cik(cik: Column) -> Column:
    """Zero-pad a CIK to ten digits. Longer values are not truncated."""
    return when(cik.isNotNull(), format_string("%010d", cik))


def run_folder(run_id: Column) -> Column:
    """Sanitize a run ID for use in file paths and URLs by replacing ':' and '+' with underscores."""
    return translate(run_id, ":+", "__")


def format_or_na(pattern: str, *numbers: Column) -> Column:
    """Format ``numbers`` with a printf-style ``pattern``, or return 'N/A' if any of them is null."""
    all_not_null = reduce(operator.and_, (number.isNotNull() for number in numbers))
    return when(all_not_null, format_string(pattern, *numbers)).otherwise("N/A")


def billions_text(amount: Column) -> Column:
    """Format an amount in billions of dollars, such as '$1234.50B'."""
    return format_or_na("$%.2fB", amount / BILLION)


def percent_text(fraction: Column) -> Column:
    """Format a fraction as a percentage: 0.5 becomes '50.0%'."""
    return format_or_na("%.1f%%", fraction * 100)
