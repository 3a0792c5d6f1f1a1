"""DuckDB SQL equivalents of the queries in ``topics``."""

from ledgerwind.plans.common_sql import (
    JSON_NUMBER_TYPES,
    iso_to_epoch,
    json_is_absent,
    json_number,
    json_text,
    json_integer,
)
from ledgerwind.plans.models_sql import annual_facts, staged_financials_sql


def _parse_messages_sql(table: str) -> str:
    return f"""
SELECT * EXCLUDE (text, elements),
    coalesce(try(decode(msg_key)), replace(decode(msg_key, 'replace'), '?', chr(65533))) AS run_id, CASE
    WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
    WHEN text IS NULL THEN 'not_json'
    WHEN json_type(text) <> 'ARRAY' OR list_count(list_filter(json_type(text, '$[*]'), lambda kind: kind = 'OBJECT'))
        < len(elements) THEN 'not_records' END AS fault,
    CASE WHEN fault IS NULL THEN elements ELSE [] END AS batch
FROM (
    SELECT *, CASE WHEN json_valid(try(decode(msg_value))) THEN try(decode(msg_value)) END AS text,
        json_extract(text, '$[*]') AS elements
    FROM (SELECT DISTINCT * FROM {table}))
"""


def _explode_records_sql(messages_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (batch, msg_key, msg_value), unnest(batch) AS record,
    (generate_subscripts(batch, 1) - 1)::INT AS position
FROM ({messages_sql})
"""


def _schema_fingerprints_sql(
    feed: str, messages_sql: str, text_fields: list[str], numeric_fields: list[str]
) -> str:
    expected_types = {name: "('VARCHAR')" for name in text_fields} | {
        name: JSON_NUMBER_TYPES for name in numeric_fields
    }
    type_mismatch_condition = " OR ".join(
        f"NOT {json_is_absent('record', f'$.{name}')} AND json_type(record, '$.{name}') NOT IN {json_types}"
        for name, json_types in expected_types.items()
    )
    return f"""
SELECT '{feed}' AS feed, coalesce(array_to_string(names, ','), '') AS fields, sha256(fields) AS fingerprint,
    coalesce(array_to_string(list_filter({sorted(expected_types)}, lambda name: name NOT IN names), ','), '') AS missing,
    coalesce(array_to_string(list_filter(names, lambda name: name NOT IN {sorted(expected_types)}), ','), '') AS extra,
    records, mistyped, first_seen, last_seen
FROM (
    SELECT list_sort(list_distinct(json_keys(record))) AS names, count(*) AS records,
        count(*) FILTER ({type_mismatch_condition}) AS mistyped, min(sent_at) AS first_seen, max(sent_at) AS last_seen
    FROM ({_explode_records_sql(messages_sql)}) GROUP BY ALL)
"""


FILING_MESSAGES = _parse_messages_sql("financial_messages")
FORECAST_MESSAGES = _parse_messages_sql("weather_messages")
ALL_MESSAGES = f"""
SELECT 'financials' AS feed, * FROM ({FILING_MESSAGES})
UNION ALL BY NAME SELECT 'weather' AS feed, * FROM ({FORECAST_MESSAGES})
"""

FILING_RECORDS = f"""
SELECT sent_at, msg_partition, msg_offset, position, run_id,
    {json_text("record", "$.ticker")} AS ticker, {json_text("record", "$.cik")} AS cik,
    {json_text("record", "$.entity_name")} AS entity_name, {json_text("record", "$.metric")} AS metric,
    {json_text("record", "$.label")} AS label, {json_text("record", "$.period_end")} AS period_end,
    {json_number("record", "$.value")} AS value, {json_text("record", "$.filed_date")} AS filed_date,
    {json_text("record", "$.form_type")} AS form_type, {json_integer("record", "$.fiscal_year", "INT")} AS fiscal_year,
    {json_text("record", "$.fiscal_period")} AS fiscal_period, {json_text("record", "$.frame")} AS frame
FROM ({_explode_records_sql(FILING_MESSAGES)})
"""

_OPTIONAL_FIELDS = (
    "temperature_2m",
    "latitude",
    "longitude",
    "elevation",
    "utc_offset_seconds",
    "imported_at",
)
_FIELD_TYPES_VALID_CONDITION = " AND ".join(
    f"({name} IS NOT NULL OR {json_is_absent('record', f'$.{name}')})"
    for name in _OPTIONAL_FIELDS
)

VALID_FORECAST_RECORDS = f"""
SELECT sent_at, msg_partition, msg_offset, position, location_id,
    {iso_to_epoch(json_text("record", "$.time"))} AS time,
    {json_number("record", "$.temperature_2m")} AS temperature_2m,
    {json_number("record", "$.latitude")} AS latitude, {json_number("record", "$.longitude")} AS longitude,
    {json_number("record", "$.elevation")} AS elevation, {json_text("record", "$.timezone")} AS timezone,
    {json_integer("record", "$.utc_offset_seconds", "BIGINT")} AS utc_offset_seconds,
    {iso_to_epoch(json_text("record", "$.imported_at"))} AS imported_at
FROM ({_explode_records_sql(FORECAST_MESSAGES)}) WHERE time IS NOT NULL AND {_FIELD_TYPES_VALID_CONDITION}
"""

DECODE_FINANCIAL_MESSAGES = f"SELECT * EXCLUDE (sent_at) FROM ({FILING_RECORDS})"
DECODE_WEATHER_MESSAGES = f"SELECT * EXCLUDE (sent_at) FROM ({VALID_FORECAST_RECORDS})"

QUARANTINE_MESSAGES = f"""
SELECT feed, msg_partition, msg_offset, sent_at, fault AS reason, coalesce(octet_length(msg_value), 0) AS value_bytes
FROM ({ALL_MESSAGES}) WHERE fault IS NOT NULL
"""

FINANCIALS_DAILY_GATE = f"""
SELECT *, CASE
    WHEN records = 0 THEN 'empty'
    WHEN row_number() OVER (PARTITION BY opened_at::DATE ORDER BY opened_at, run_id) = 1 THEN 'admitted'
    ELSE 'skipped' END AS decision
FROM (
    SELECT run_id, count(*) AS messages, sum(len(batch))::BIGINT AS records,
        min(sent_at) FILTER (len(batch) > 0) AS opened_at
    FROM ({FILING_MESSAGES}) WHERE run_id IS NOT NULL GROUP BY run_id)
"""

WEATHER_DAILY_GATE = f"""
SELECT msg_partition, msg_offset, location_id, sent_at, coalesce(good, 0)::INT AS records, CASE
    WHEN good IS NULL THEN 'empty'
    WHEN row_number() OVER (
        PARTITION BY location_id, sent_at::DATE, good IS NULL ORDER BY sent_at, msg_partition, msg_offset) = 1
    THEN 'admitted' ELSE 'skipped' END AS decision
FROM (SELECT DISTINCT msg_partition, msg_offset, location_id, sent_at FROM weather_messages)
LEFT JOIN (SELECT msg_partition, msg_offset, count(*) AS good FROM ({VALID_FORECAST_RECORDS}) GROUP BY ALL)
    USING (msg_partition, msg_offset)
"""

_FILING_SCHEMA_FINGERPRINTS = _schema_fingerprints_sql(
    "financials",
    FILING_MESSAGES,
    "ticker cik entity_name metric label period_end filed_date form_type fiscal_period frame".split(),
    ["value", "fiscal_year"],
)
_FORECAST_SCHEMA_FINGERPRINTS = _schema_fingerprints_sql(
    "weather",
    FORECAST_MESSAGES,
    ["time", "timezone", "imported_at"],
    ["temperature_2m", "latitude", "longitude", "elevation", "utc_offset_seconds"],
)
SCHEMA_DRIFT = (
    f"{_FILING_SCHEMA_FINGERPRINTS} UNION ALL {_FORECAST_SCHEMA_FINGERPRINTS}"
)

SNAPSHOT_CHANGES = f"""
WITH facts AS ({annual_facts(staged_financials_sql(FILING_RECORDS), "run_id, ticker, metric, period_end")}),
pairs AS (
    SELECT ticker, run_id, lag(run_id) OVER (PARTITION BY ticker ORDER BY opened_at, run_id) AS previous_run_id
    FROM (SELECT DISTINCT ticker, run_id FROM facts) JOIN ({FINANCIALS_DAILY_GATE}) USING (run_id)
    QUALIFY previous_run_id IS NOT NULL
), newer AS (SELECT pairs.*, metric, period_end, value FROM pairs JOIN facts USING (ticker, run_id)),
older AS (
    SELECT pairs.*, metric, period_end, value
    FROM pairs JOIN facts ON pairs.ticker = facts.ticker AND previous_run_id = facts.run_id
)
SELECT coalesce(newer.ticker, older.ticker) AS ticker, coalesce(newer.run_id, older.run_id) AS run_id,
    coalesce(newer.metric, older.metric) AS metric, coalesce(newer.period_end, older.period_end) AS period_end,
    coalesce(newer.previous_run_id, older.previous_run_id) AS previous_run_id,
    CASE WHEN older.ticker IS NULL THEN 'added' WHEN newer.ticker IS NULL THEN 'removed'
        WHEN newer.value IS DISTINCT FROM older.value THEN 'changed' END AS change,
    older.value AS old_value, newer.value AS new_value
FROM newer FULL JOIN older ON newer.ticker = older.ticker AND newer.run_id = older.run_id
    AND newer.metric = older.metric AND newer.period_end IS NOT DISTINCT FROM older.period_end
WHERE change IS NOT NULL
"""
