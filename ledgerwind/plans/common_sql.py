"""SQL expressions shared by the DuckDB versions of the queries."""

from __future__ import annotations

NOW = "TIMESTAMP '2025-03-29 00:00:00'"
HISTORY_START = "TIMESTAMP '2025-03-01 00:00:00'"
REVENUE = "'RevenueFromContractWithCustomerExcludingAssessedTax'"
NET_INCOME = "'NetIncomeLoss'"
JSON_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def parse_strict_date(text: str) -> str:
    """Return SQL that parses a strict yyyy-MM-dd string as a date, or yields NULL if it is invalid."""
    pattern = r"'\d{4}-\d\d-\d\d'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) AND {text} >= '0001' THEN try_cast({text} AS DATE) END"


def finite_or_null(number: str) -> str:
    """Return SQL that replaces NaN and infinite values with NULL."""
    return f"CASE WHEN isfinite({number}) THEN {number} END"


def parse_finite_decimal(text: str) -> str:
    """Return SQL that parses a decimal string as a finite double, or yields NULL if it is invalid."""
    pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN {finite_or_null(f'try_cast(trim({text}) AS DOUBLE)')} END"


def from_epoch(seconds: str) -> str:
    """Return SQL that converts epoch seconds to a timestamp, or yields NULL outside the years 1 to 9999."""
    return f"CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN make_timestamp({seconds} * 1000000) END"


def iso_to_epoch(text: str) -> str:
    """Return SQL that converts an ISO 8601 timestamp string to whole epoch seconds."""
    pattern = r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?'"
    seconds = f"epoch(try_cast(left({text} || ':00', 19) AS TIMESTAMP))::BIGINT"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) AND {text} >= '0001' THEN {seconds} END"


def hours_between(start: str, end: str) -> str:
    """Return SQL that computes the fractional hours between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 3600e6)"


def json_text(value: str, path: str = "$") -> str:
    """Return SQL that extracts the JSON string at ``path``, or yields NULL for any other type."""
    return f"(CASE WHEN json_type({value}, '{path}') = 'VARCHAR' THEN json_extract_string({value}, '{path}') END)"


def json_number(value: str, path: str = "$") -> str:
    """Return SQL that extracts the JSON number at ``path``, or yields NULL for NaN or any other type."""
    number = f"nullif(try_cast(json_extract_string({value}, '{path}') AS DOUBLE), 'NaN'::DOUBLE)"
    return f"(CASE WHEN json_type({value}, '{path}') IN {JSON_NUMBER_TYPES} THEN {number} END)"


def json_integer(value: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts the JSON number at ``path`` as ``sql_type``, or yields NULL if it is not an integer."""
    number = json_number(value, path)
    return f"(CASE WHEN {number} % 1 = 0 THEN try_cast(json_extract_string({value}, '{path}') AS {sql_type}) END)"


def json_is_absent(value: str, path: str) -> str:
    """Return a SQL predicate that is true if the value at ``path`` is missing, null or an unquoted NaN."""
    return f"(coalesce(json_extract({value}, '{path}')::VARCHAR, 'null') IN ('null', 'NaN'))"
