"""DuckDB SQL equivalents of the queries in ``ingest``."""

from ledgerwind.plans.common_sql import (
    json_is_absent,
    json_number,
    json_text,
    json_integer,
)

_DOCUMENT = "CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END"
_GAAP_PATH = '$.facts."us-gaap"'


def _json_type_mismatch_sql(path: str, expected_type: str) -> str:
    return f"json_type(document, '{path}') IS DISTINCT FROM '{expected_type}'"


def _fact_lists_sql(documents_sql: str) -> str:
    return f"""
SELECT response_id, concept, unnest(json_keys(units)) AS unit,
    json_extract(unnest(json_extract(units, '$.*')), '$[*]') AS facts
FROM (
    SELECT response_id, unnest(json_keys(document, '{_GAAP_PATH}')) AS concept,
        json_extract(unnest(json_extract(document, '{_GAAP_PATH}.*')), '$.units') AS units
    FROM ({documents_sql}))
"""


_DIRECTORY_ENTRIES = f"""
SELECT page_id, fetched_at, place, {json_text("entry", "$.ticker")} AS ticker,
    {json_integer("entry", "$.cik_str", "BIGINT")} AS number
FROM (
    SELECT page_id, fetched_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM (SELECT *, json_extract({_DOCUMENT}, '$.*') AS entries FROM directory_pages))
WHERE ticker IS NOT NULL AND number IS NOT NULL
"""

TICKER_DIRECTORY = f"""
SELECT ticker, printf('%010d', last(number ORDER BY fetched_at, page_id, place)) AS cik, count(*) AS entries
FROM ({_DIRECTORY_ENTRIES}) GROUP BY ticker
"""

UNREADABLE_DIRECTORY_PAGES = f"""
SELECT page_id, fetched_at,
    CASE WHEN coalesce(body, '') = '' THEN 'empty' WHEN NOT json_valid(body) THEN 'not_json'
        WHEN {_DOCUMENT} IS NULL THEN 'not_object' ELSE 'no_entries' END AS reason
FROM directory_pages ANTI JOIN ({_DIRECTORY_ENTRIES}) USING (page_id)
"""

RESOLVE_CIK = f"""
SELECT watched.ticker, cik, cik IS NOT NULL AS resolved
FROM (SELECT DISTINCT ticker FROM watchlist) watched
LEFT JOIN ({TICKER_DIRECTORY}) listed ON upper(watched.ticker) = listed.ticker
"""

COMPANY_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (SELECT DISTINCT ticker, number FROM ({_DIRECTORY_ENTRIES})),
steps AS (SELECT DISTINCT here.number AS source, there.number AS target FROM links here
    JOIN links there USING (ticker)),
reached AS (
    SELECT ticker, number FROM links
    UNION
    SELECT ticker, target FROM reached JOIN steps ON number = source
), members AS (SELECT ticker, min(number) AS group_cik, count(*) AS group_ciks FROM reached GROUP BY ticker)
SELECT ticker, group_cik, count(*) OVER (PARTITION BY group_cik) AS group_tickers, group_ciks FROM members
"""

_FILINGS_WITH_VERDICT = f"""
SELECT *, CASE
    WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
    WHEN document IS NULL THEN 'not_json'
    WHEN {_json_type_mismatch_sql("$.facts", "OBJECT")} THEN 'no_facts'
    WHEN {_json_type_mismatch_sql(_GAAP_PATH, "OBJECT")} THEN 'no_us_gaap'
    ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok' THEN len(json_keys(document, '{_GAAP_PATH}'))::INT END AS concepts
FROM (SELECT *, {_DOCUMENT} AS document FROM facts_responses)
"""

_FORECASTS_WITH_VERDICT = f"""
SELECT *, CASE
    WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
    WHEN document IS NULL THEN 'not_json'
    WHEN {_json_type_mismatch_sql("$.hourly", "OBJECT")} THEN 'no_hourly'
    WHEN {_json_type_mismatch_sql("$.hourly_units", "OBJECT")} THEN 'no_units'
    WHEN {_json_type_mismatch_sql("$.hourly.temperature_2m", "ARRAY")} THEN 'no_temperature'
    WHEN {_json_type_mismatch_sql("$.hourly.time", "ARRAY")} THEN 'no_time'
    WHEN len(times) <> len(temperatures) THEN 'unequal_lengths'
    ELSE 'ok' END AS verdict
FROM (
    SELECT *, {_DOCUMENT} AS document, json_extract(document, '$.hourly.time[*]') AS times,
        json_extract(document, '$.hourly.temperature_2m[*]') AS temperatures
    FROM forecast_responses)
"""

CHECK_FACTS_PAYLOAD = (
    f"SELECT response_id, cik, verdict, concepts FROM ({_FILINGS_WITH_VERDICT})"
)

CHECK_FORECAST_PAYLOAD = f"""
SELECT response_id, location_id, verdict, CASE WHEN verdict = 'ok' THEN len(times)::INT END AS hours
FROM ({_FORECASTS_WITH_VERDICT})
"""

CHECK_RESPONSES = f"""
SELECT feed, response_id, CASE
    WHEN status_code IS DISTINCT FROM 200 THEN 'status'
    WHEN coalesce(content_type, '') NOT ILIKE '%application/json%' THEN 'content_type'
    WHEN coalesce(body, '') = '' THEN 'empty'
    WHEN document IS NULL THEN 'not_json'
    WHEN NOT {json_is_absent("document", "$.reason")} THEN 'provider_error'
    WHEN incomplete THEN 'missing_keys'
    WHEN entries = 0 THEN 'no_data' END AS reason,
    status_code, left(body, 200) AS body_start
FROM (
    SELECT *, 'financials' AS feed, {_json_type_mismatch_sql(_GAAP_PATH, "OBJECT")} AS incomplete, concepts AS entries
    FROM ({_FILINGS_WITH_VERDICT})
    UNION ALL BY NAME
    SELECT *, 'weather' AS feed,
        {_json_type_mismatch_sql("$.hourly.time", "ARRAY")} OR {_json_type_mismatch_sql("$.hourly.temperature_2m", "ARRAY")} AS incomplete,
        least(len(times), len(temperatures)) AS entries
    FROM ({_FORECASTS_WITH_VERDICT}))
WHERE reason IS NOT NULL
"""

REQUEST_RATE_AUDIT = """
SELECT run_id, count(*) AS requests, count(*) FILTER (gap < 125000) AS too_close, max(in_second) AS peak_per_second,
    count(*) FILTER (status_code IN (403, 429)) AS refused, count(*) FILTER (status_code IS NULL) AS unanswered,
    too_close = 0 AS within_limit
FROM (
    SELECT run_id, status_code, micros - lag(micros) OVER (PARTITION BY run_id ORDER BY micros, response_id) AS gap,
        count(*) OVER (PARTITION BY run_id ORDER BY micros RANGE BETWEEN CURRENT ROW AND 999999 FOLLOWING) AS in_second
    FROM (SELECT *, epoch_us(fetched_at) AS micros FROM facts_responses))
GROUP BY run_id
"""

_VALID_FILINGS = f"SELECT * FROM ({_FILINGS_WITH_VERDICT}) WHERE verdict = 'ok'"
_LATEST_FILINGS = f"""
{_VALID_FILINGS} QUALIFY row_number() OVER (PARTITION BY cik ORDER BY fetched_at DESC, response_id DESC) = 1
"""

STAGE_DOCUMENTS = f"""
SELECT ticker, response_id, translate(run_id, ':+', '__') AS run_folder, cik,
    {json_text("document", "$.entityName")} AS entity_name, concepts, coalesce(facts, 0)::BIGINT AS facts
FROM ({RESOLVE_CIK}) JOIN ({_VALID_FILINGS}) USING (cik)
LEFT JOIN (SELECT response_id, sum(len(facts)) AS facts FROM ({_fact_lists_sql(_VALID_FILINGS)}) GROUP BY ALL)
    USING (response_id)
"""

_LATEST_FACTS = f"""
SELECT response_id, concept, unit, unnest(facts) AS fact, (generate_subscripts(facts, 1) - 1)::INT AS position
FROM ({_fact_lists_sql(_LATEST_FILINGS)})
"""

FLATTEN_FINANCIALS = f"""
SELECT response_id, position, cik, entity_name, metric, label,
    coalesce({json_text("fact", "$.end")}, '') AS period_end, {json_number("fact", "$.val")} AS value,
    coalesce({json_text("fact", "$.filed")}, '') AS filed_date,
    coalesce({json_text("fact", "$.form")}, '') AS form_type,
    {json_integer("fact", "$.fy", "INT")} AS fiscal_year, coalesce({json_text("fact", "$.fp")}, '') AS fiscal_period,
    coalesce({json_text("fact", "$.frame")}, '') AS frame
FROM ({_LATEST_FACTS}) facts
JOIN concept_catalog ON concept = metric AND facts.unit = concept_catalog.unit
JOIN (
    SELECT response_id, coalesce({json_integer("document", "$.cik", "BIGINT")},
            try_cast(regexp_extract({json_text("document", "$.cik")}, '^[0-9]+$') AS BIGINT))::VARCHAR AS cik,
        coalesce({json_text("document", "$.entityName")}, 'Unknown') AS entity_name
    FROM ({_LATEST_FILINGS})) USING (response_id)
"""

FINANCIALS_PRODUCER_JOB = f"""
SELECT ticker, facts.* EXCLUDE (response_id, position)
FROM ({RESOLVE_CIK}) JOIN (SELECT cik, response_id FROM ({_LATEST_FILINGS})) USING (cik)
JOIN ({FLATTEN_FINANCIALS}) facts USING (response_id)
WHERE form_type = '10-K'
"""

INGEST_COUNTS = f"""
SELECT ticker, cik,
    CASE WHEN cik IS NULL THEN 'unknown_ticker' WHEN concepts IS NULL THEN 'no_document' ELSE 'loaded' END AS outcome,
    coalesce(concepts, 0) AS concepts_received, coalesce(kept, 0) AS rows_kept
FROM ({RESOLVE_CIK})
LEFT JOIN (SELECT cik, concepts FROM ({_LATEST_FILINGS})) USING (cik)
LEFT JOIN (SELECT ticker, count(*) AS kept FROM ({FINANCIALS_PRODUCER_JOB}) GROUP BY ticker) USING (ticker)
"""

CONCEPT_COVERAGE = f"""
SELECT concept, unit, label IS NOT NULL AS in_catalog, count(DISTINCT response_id) AS companies,
    count(response_id) AS facts, count(*) FILTER ({json_text("fact", "$.form")} = '10-K') AS annual_facts
FROM ({_LATEST_FACTS}) FULL JOIN (SELECT metric AS concept, unit, label FROM concept_catalog) USING (concept, unit)
GROUP BY ALL
"""

FORECAST_RECORDS = f"""
SELECT response_id, position, run_id, location_id, {json_text("moment")} AS time,
    {json_number("temperature")} AS temperature_2m, latitude, longitude, elevation, timezone, utc_offset_seconds,
    strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f') AS imported_at
FROM (
    SELECT *, unnest(times) AS moment, unnest(temperatures) AS temperature,
        (generate_subscripts(times, 1) - 1)::INT AS position
    FROM (
        SELECT response_id, run_id, location_id, fetched_at, times, temperatures,
            {json_number("document", "$.latitude")} AS latitude, {json_number("document", "$.longitude")} AS longitude,
            {json_number("document", "$.elevation")} AS elevation, {json_text("document", "$.timezone")} AS timezone,
            {json_integer("document", "$.utc_offset_seconds", "BIGINT")} AS utc_offset_seconds
        FROM ({_FORECASTS_WITH_VERDICT}) WHERE verdict = 'ok'))
"""
