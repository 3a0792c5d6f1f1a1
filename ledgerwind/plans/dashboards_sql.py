"""DuckDB SQL equivalents of the queries in ``dashboards``."""

from ledgerwind.plans.common_sql import NET_INCOME, NOW, REVENUE, hours_between
from ledgerwind.plans.models_sql import FCT_COMPANY_FINANCIALS, FCT_WEATHER_HOURLY


def _format_decimal(number: str, scale: int) -> str:
    """Return SQL that formats a number. Casting via VARCHAR to DECIMAL makes decimal ties round away from zero."""
    rounded = f"round(try_cast(abs({number})::VARCHAR AS DECIMAL(38, 20)), {scale})"
    return f"(CASE WHEN signbit({number}) THEN '-' ELSE '' END || {rounded}::VARCHAR)"


def _latest_metric_sql(metric: str) -> str:
    return f"""
SELECT * FROM annual WHERE metric = {metric} AND period_end IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY period_end DESC) = 1
"""


FINANCIALS_DASHBOARD = f"""
WITH annual AS ({FCT_COMPANY_FINANCIALS})
SELECT ticker, sales.fiscal_year AS latest_year, sales.value AS revenue, profit.value AS net_income,
    coalesce('$' || {_format_decimal("sales.value / 1e9", 2)} || 'B', 'N/A') AS revenue_text,
    coalesce('$' || {_format_decimal("profit.value / 1e9", 2)} || 'B', 'N/A') AS net_income_text
FROM (SELECT DISTINCT ticker FROM watchlist)
LEFT JOIN ({_latest_metric_sql(REVENUE)}) sales USING (ticker) LEFT JOIN ({_latest_metric_sql(NET_INCOME)}) profit USING (ticker)
"""

TICKER_METRIC_SERIES = f"""
SELECT ticker, metric, (row_number() OVER (PARTITION BY ticker, metric ORDER BY period_end))::INT AS position,
    label, period_end, fiscal_year, value, value / 1e9 AS value_billions
FROM ({FCT_COMPANY_FINANCIALS}) SEMI JOIN watchlist USING (ticker) WHERE metric IN ({REVENUE}, {NET_INCOME})
"""

SERVE_WITH_FRESHNESS = f"""
SELECT ticker, metric, period_end, value, CASE WHEN metric IS NULL THEN 'no_data' ELSE 'ok' END AS status,
    max(filed_date) OVER (PARTITION BY ticker) AS last_updated,
    {hours_between("last_updated", NOW)} AS data_age_hours, data_age_hours > 168 AS stale
FROM (SELECT DISTINCT ticker FROM watchlist) LEFT JOIN ({FCT_COMPANY_FINANCIALS}) USING (ticker)
"""

RECENT_WEATHER = f"""
SELECT location_id, observation_time,
    (row_number() OVER (PARTITION BY location_id ORDER BY observation_time))::INT AS position,
    temperature_f, latitude, longitude, elevation, timezone
FROM ({FCT_WEATHER_HOURLY}) WHERE observation_time >= {NOW} - INTERVAL 7 DAY
"""

_TRAILING_24H_WINDOW = "PARTITION BY location_id ORDER BY observation_time RANGE INTERVAL 24 HOUR PRECEDING"

WEATHER_DASHBOARD = f"""
SELECT location_id, observation_time, temperature_f, min(temperature_f) OVER span AS min_24h,
    max(temperature_f) OVER span AS max_24h, timezone,
    coalesce({_format_decimal("temperature_f", 1)} || '°F', 'N/A') AS temperature_text,
    coalesce({_format_decimal("latitude", 1)} || '°N, ' || {_format_decimal("longitude", 1)} || '°E', 'N/A') AS place_text,
    coalesce({_format_decimal("elevation", 0)} || ' m', 'N/A') AS elevation_text
FROM ({RECENT_WEATHER}) WINDOW span AS ({_TRAILING_24H_WINDOW})
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY observation_time DESC) = 1
"""

DAILY_WEATHER = f"""
SELECT location_id, observation_time::DATE AS observation_date, count(*) AS hours, count(temperature_f) AS readings,
    min(temperature_f) AS min_f, max(temperature_f) AS max_f, round(avg(temperature_f), 6) AS mean_f
FROM ({FCT_WEATHER_HOURLY}) GROUP BY ALL
"""

ROLLING_EXTREMES = f"""
SELECT location_id, observation_time, temperature_f, count(temperature_f) OVER span AS readings,
    min(temperature_f) OVER span AS min_24h, max(temperature_f) OVER span AS max_24h
FROM ({FCT_WEATHER_HOURLY}) WINDOW span AS ({_TRAILING_24H_WINDOW})
"""

SERVE_TICKER = f"""
SELECT ticker, metric, label, period_end, value, fiscal_year, fiscal_period,
    (row_number() OVER (ORDER BY period_end NULLS LAST, metric))::INT AS position
FROM ({FCT_COMPANY_FINANCIALS})
WHERE metric IN ({REVENUE}, {NET_INCOME}) AND ticker = (
    SELECT ticker FROM raw_financials WHERE ticker IS NOT NULL GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1)
"""
