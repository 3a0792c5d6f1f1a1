"""Helpers for timezone-naive UTC timestamps (``timestamp_ntz``), epoch values and ISO 8601 strings.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert naive values through the session time zone,
which shifts them across daylight saving gaps. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    extract,
    format_string,
    hour,
    lit,
    minute,
    pmod,
    substring,
    unix_timestamp,
    weekday,
    when,
)

from ledgerwind.functions.casts import DATE_PATTERN, matches_pattern

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# The epoch seconds of the Monday before 1 January 1970.
EPOCH_WEEK_START_SECONDS = -3 * SECONDS_PER_DAY

_EPOCH = datetime(1970, 1, 1)
_ISO_TIMESTAMP_PATTERN = DATE_PATTERN + r"T\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ISO_LENGTH_TO_SECONDS = len("2025-01-01T00:00:00")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def datetime_to_epoch_seconds(value: datetime) -> int:
    """Convert a naive Python datetime to epoch seconds."""
    return (value - _EPOCH) // timedelta(seconds=1)


VALID_EPOCH_RANGE = datetime_to_epoch_seconds(datetime.min), datetime_to_epoch_seconds(
    datetime.max
)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def is_valid_epoch(seconds: Column) -> Column:
    """Return whether epoch seconds fall within the years 1 to 9999. This rejects typical millisecond epochs."""
    return seconds.between(*VALID_EPOCH_RANGE)


def valid_epoch_or_null(seconds: Column) -> Column:
    """Return ``seconds``, or null outside the years 1 to 9999."""
    return when(is_valid_epoch(seconds), seconds)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return timestamp_literal(_EPOCH) + valid_epoch_or_null(seconds).cast(
        "interval second"
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_literal(_EPOCH) + (
        micros.cast("decimal(19,0)") / MICROS_PER_SECOND
    ).cast("interval second")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / float(SECONDS_PER_HOUR * MICROS_PER_SECOND)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole epoch seconds."""
    return unix_timestamp(timestamp)


def iso_to_epoch(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm, with optional seconds and fraction, to whole epoch seconds. Return null if invalid."""
    without_fraction = substring(text, 1, _ISO_LENGTH_TO_SECONDS)
    return when(
        matches_pattern(text, _ISO_TIMESTAMP_PATTERN),
        epoch_seconds(without_fraction.try_cast("timestamp_ntz")),
    )


def iso_text(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 with microsecond precision, such as 2025-03-01T07:00:09.250000."""
    date_str = timestamp.cast("date").cast("string")
    seconds = extract(lit("SECOND"), timestamp).cast("double")
    return format_string(
        "%sT%02d:%02d:%09.6f", date_str, hour(timestamp), minute(timestamp), seconds
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + hour(timestamp).cast(
        "interval hour"
    )


def week_number(seconds: Column) -> Column:
    """Convert epoch seconds to a Monday-based week index. Week 0 contains 1 January 1970."""
    return floor_div(seconds - EPOCH_WEEK_START_SECONDS, SECONDS_PER_WEEK)


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return date_sub(timestamp.cast("date"), weekday(timestamp.cast("date")))
