"""DuckDB SQL equivalents of the queries in ``quality``."""

from ledgerwind.operators.checks import NEGATIVE_ALLOWED_METRICS
from ledgerwind.plans.common_sql import (
    HISTORY_START,
    NOW,
    finite_or_null,
    parse_finite_decimal,
    from_epoch,
    parse_strict_date,
)
from ledgerwind.plans.models_sql import (
    DIM_COMPANY,
    FCT_COMPANY_FINANCIALS,
    FCT_WEATHER_HOURLY,
    STG_COMPANY_FINANCIALS,
    STG_WEATHER_HOURLY,
)

_MODEL_CTES = f"""
WITH stg_company_financials AS ({STG_COMPANY_FINANCIALS}), fct_company_financials AS ({FCT_COMPANY_FINANCIALS}),
dim_company AS ({DIM_COMPANY}), stg_weather_hourly AS ({STG_WEATHER_HOURLY}),
    fct_weather_hourly AS ({FCT_WEATHER_HOURLY})
"""
_INVALID_NEGATIVE_CONDITION = f"value < 0 AND metric NOT IN {NEGATIVE_ALLOWED_METRICS}"
_NOT_IN_WATCHLIST_CLAUSE = "ANTI JOIN watchlist USING (ticker) GROUP BY ticker"


def _data_test_sql(
    model: str, test_name: str, column: str, violation_clause: str
) -> str:
    return f"SELECT '{model}', '{test_name}', '{column}', count(*) FROM (SELECT 1 FROM {model} {violation_clause})"


def _not_null_test_sql(model: str, *columns: str) -> str:
    return " UNION ALL ".join(
        _data_test_sql(model, "not_null", column, f"WHERE {column} IS NULL")
        for column in columns
    )


def _unique_test_sql(model: str, test_name: str, *key_cols: str) -> str:
    return _data_test_sql(
        model,
        test_name,
        key_cols[-1],
        f"GROUP BY {', '.join(key_cols)} HAVING count(*) > 1",
    )


def _plausibility_check_sql(
    table: str, column: str, parsed_expr: str, bounds: str | None = None
) -> str:
    out_of_range = f"({parsed_expr}) NOT BETWEEN {bounds}" if bounds else "false"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS nulls,
    count({column}) - count({parsed_expr}) AS unreadable, count(*) FILTER ({out_of_range}) AS out_of_range,
    count({column}) > 0 AND unreadable + out_of_range = 0 AS passed
FROM {table}
"""


RUN_CHECKS = f"""
{_MODEL_CTES}
SELECT *, failures = 0 AS passed FROM (
    {_not_null_test_sql("stg_company_financials", "ticker", "metric", "period_end", "value")}
    UNION ALL {_not_null_test_sql("fct_company_financials", "ticker", "metric", "period_end")}
    UNION ALL {_not_null_test_sql("dim_company", "ticker", "cik", "entity_name")}
    UNION ALL {_not_null_test_sql("stg_weather_hourly", "observation_time", "temperature_f")}
    UNION ALL {_not_null_test_sql("fct_weather_hourly", "observation_time", "temperature_f")}
    UNION ALL {_data_test_sql("stg_company_financials", "accepted_values", "ticker", _NOT_IN_WATCHLIST_CLAUSE)}
    UNION ALL {_data_test_sql("fct_company_financials", "accepted_values", "ticker", _NOT_IN_WATCHLIST_CLAUSE)}
    UNION ALL {_data_test_sql("fct_company_financials", "not_negative", "value", f"WHERE {_INVALID_NEGATIVE_CONDITION}")}
    UNION ALL {_unique_test_sql("fct_company_financials", "no_duplicate_rows", "ticker", "metric", "period_end")}
    UNION ALL {_unique_test_sql("dim_company", "unique", "ticker")}
    UNION ALL {_unique_test_sql("fct_weather_hourly", "unique", "location_id", "observation_time")}
) results(model, test, column_name, failures)
"""

_MODEL_REPORTS = f"""
{_MODEL_CTES}
SELECT model, layer, kind, row_count, count(*)::INT AS tests, (count(*) FILTER (NOT passed))::INT AS failed_tests,
    sum(failures)::BIGINT AS failures
FROM (
    SELECT 'stg_company_financials', 'staging', 'view', count(*) FROM stg_company_financials
    UNION ALL SELECT 'fct_company_financials', 'marts', 'table', count(*) FROM fct_company_financials
    UNION ALL SELECT 'dim_company', 'marts', 'table', count(*) FROM dim_company
    UNION ALL SELECT 'stg_weather_hourly', 'staging', 'view', count(*) FROM stg_weather_hourly
    UNION ALL SELECT 'fct_weather_hourly', 'marts', 'table', count(*) FROM fct_weather_hourly
) built(model, layer, kind, row_count)
JOIN ({RUN_CHECKS}) USING (model) GROUP BY ALL
"""

REFRESH_FINANCIALS = f"""
SELECT *, CASE WHEN sum(failures) OVER () = 0 THEN 'ran' ELSE 'skipped' END AS detection
FROM ({_MODEL_REPORTS}) WHERE model LIKE '%company%' AND EXISTS (FROM raw_financials)
"""

REFRESH_WEATHER = f"SELECT * FROM ({_MODEL_REPORTS}) WHERE model LIKE '%weather%' AND EXISTS (FROM raw_weather)"

CHECK_NOT_NULL = f"""
SELECT ticker, metric, fiscal_year, column_name, raw_text,
    CASE WHEN raw_text IS NULL THEN 'null' WHEN raw_text = '' THEN 'empty' ELSE 'unreadable' END AS cause
FROM (
    SELECT *, 'period_end' AS column_name, period_end AS raw_text FROM raw_financials
    WHERE {parse_strict_date("period_end")} IS NULL
    UNION ALL SELECT *, 'value', value FROM raw_financials WHERE {parse_finite_decimal("value")} IS NULL)
WHERE ticker IS NOT NULL AND metric IS NOT NULL
"""

CHECK_UNIQUE = f"""
SELECT ticker, count(*) AS n_records, count(DISTINCT cik) AS ciks, count(DISTINCT entity_name) AS names
FROM ({DIM_COMPANY}) GROUP BY ticker HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES = f"""
{_MODEL_CTES}
SELECT 'stg_company_financials' AS model, ticker, count(*) AS n_records FROM stg_company_financials {_NOT_IN_WATCHLIST_CLAUSE}
UNION ALL SELECT 'fct_company_financials', ticker, count(*) FROM fct_company_financials {_NOT_IN_WATCHLIST_CLAUSE}
"""

CHECK_DUPLICATE_KEYS = f"""
SELECT ticker, metric, period_end, count(*) AS cnt, count(*) FILTER (place = 1) AS tied,
    count(DISTINCT [value]) FILTER (place = 1) > 1 AS ambiguous
FROM (
    SELECT *, rank() OVER (PARTITION BY ticker, metric, period_end ORDER BY filed_date DESC NULLS LAST, frame) AS place
    FROM ({STG_COMPANY_FINANCIALS}) WHERE fiscal_period = 'FY')
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_NON_NEGATIVE = f"SELECT ticker, metric, period_end, value FROM ({FCT_COMPANY_FINANCIALS}) WHERE {_INVALID_NEGATIVE_CONDITION}"

_VALID_TIME_RANGE = f"TIMESTAMP '1970-01-02' AND {NOW}"

CHECK_PLAUSIBILITY = f"""
{_plausibility_check_sql("raw_financials", "period_end", parse_strict_date("period_end"), _VALID_TIME_RANGE)}
UNION ALL {_plausibility_check_sql("raw_financials", "filed_date", parse_strict_date("filed_date"), _VALID_TIME_RANGE)}
UNION ALL {_plausibility_check_sql("raw_financials", "value", parse_finite_decimal("value"))}
UNION ALL {_plausibility_check_sql("raw_weather", "time", from_epoch("time"), f"{_VALID_TIME_RANGE} + INTERVAL 7 DAY")}
UNION ALL {_plausibility_check_sql("raw_weather", "imported_at", from_epoch("imported_at"), _VALID_TIME_RANGE)}
UNION ALL {_plausibility_check_sql("raw_weather", "temperature_2m", finite_or_null("temperature_2m"), "-148 AND 212")}
"""

WEATHER_GAPS = f"""
WITH missing AS (
    SELECT location_id, time, time - 3600 * row_number() OVER (PARTITION BY location_id ORDER BY time) AS run
    FROM (SELECT location_id, unnest(range(epoch({HISTORY_START})::BIGINT, epoch({NOW})::BIGINT, 3600)) AS time
    FROM locations)
    ANTI JOIN raw_weather USING (location_id, time)
)
SELECT location_id, {from_epoch("min(time)")} AS first_missing, {from_epoch("max(time)")} AS last_missing,
    count(*) AS missing_hours
FROM missing GROUP BY location_id, run
"""

FORECAST_REVISIONS = f"""
SELECT location_id, observation_time, count(DISTINCT imported_at) AS imports,
    min(imported_at) AS first_imported_at, max(imported_at) AS last_imported_at,
    first(temperature_f ORDER BY imported_at, temperature_f) AS first_f,
    first(temperature_f ORDER BY imported_at DESC, temperature_f) AS last_f, last_f - first_f AS revision_f
FROM ({STG_WEATHER_HOURLY}) WHERE imported_at IS NOT NULL AND temperature_f IS NOT NULL
GROUP BY location_id, observation_time HAVING imports > 1
"""


def _table_validation_sql(
    table: str, expected_columns: str, timestamp_expr: str, period_end_expr: str
) -> str:
    actual_sql = f"(SELECT lower(column_name) AS name FROM (DESCRIBE {table}))"
    expected_sql = f"(SELECT unnest({expected_columns.split()}) AS name)"
    concat_names_sql = "SELECT coalesce(string_agg(name, ',' ORDER BY name), '') FROM"
    return f"""
SELECT *, missing_columns = '' AS passed FROM (
    SELECT '{table}' AS table_name, true AS table_exists, ({concat_names_sql} ({expected_sql} EXCEPT {actual_sql})) AS missing_columns,
        ({concat_names_sql} ({actual_sql} EXCEPT {expected_sql})) AS extra_columns, count(*) AS row_count,
        max({timestamp_expr})::TIMESTAMP AS latest_at, max({period_end_expr})::DATE AS latest_period_end
    FROM {table})
"""


_FINANCIALS_VALIDATION = _table_validation_sql(
    "raw_financials",
    "ticker cik entity_name metric label period_end value filed_date form_type fiscal_year fiscal_period frame",
    parse_strict_date("filed_date"),
    parse_strict_date("period_end"),
)
_WEATHER_VALIDATION = _table_validation_sql(
    "raw_weather",
    "time temperature_2m latitude longitude elevation timezone utc_offset_seconds imported_at",
    from_epoch("time"),
    "NULL::DATE",
)
WAREHOUSE_VALIDATION_JOB = f"{_FINANCIALS_VALIDATION} UNION ALL {_WEATHER_VALIDATION}"

CHECK_ROW_COUNTS = f"""
SELECT feed, subject, batch_at, count(stored) AS row_count, 1 AS min_rows, max_rows,
    CASE WHEN row_count < 1 THEN 'too_few' WHEN row_count > max_rows THEN 'too_many' ELSE 'ok' END AS verdict
FROM (
    SELECT 'financials' AS feed, ticker AS subject, ({parse_strict_date("filed_date")})::TIMESTAMP AS batch_at, stored,
        100 AS max_rows
    FROM (SELECT *, true AS stored FROM raw_financials) FULL JOIN (SELECT DISTINCT ticker FROM watchlist) USING (ticker)
    UNION ALL
    SELECT 'weather', location_id::VARCHAR, {from_epoch("imported_at")}, stored, 168
    FROM (SELECT *, true AS stored FROM raw_weather) FULL JOIN (SELECT location_id FROM locations) USING (location_id))
GROUP BY feed, subject, batch_at, max_rows
"""
