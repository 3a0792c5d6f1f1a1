"""DuckDB reference SQL for the model inputs and audit results of the ``anomalies`` queries."""

from ledgerwind.plans.models_sql import (
    FCT_WEATHER_HOURLY,
    STG_COMPANY_FINANCIALS,
    YOY_FEATURES,
    annual_facts,
    yearly_growth_sql,
)

GROWTH_FEATURES = f"SELECT * EXCLUDE (revenue, net_income) FROM ({YOY_FEATURES})"

HOURLY_CHANGES = f"""
WITH readings AS (FROM ({FCT_WEATHER_HOURLY}) WHERE temperature_f IS NOT NULL)
SELECT later.location_id, later.observation_time, later.temperature_f,
    later.temperature_f - earlier.temperature_f AS change_f
FROM readings later JOIN readings earlier
    ON later.location_id = earlier.location_id AND later.observation_time = earlier.observation_time + INTERVAL 1 HOUR
"""

AUDIT_ANOMALY_RESULTS = f"""
WITH features AS (SELECT count(*) AS total FROM ({YOY_FEATURES}))
SELECT 'run_1' AS run_id, total AS logged_total, 0::BIGINT AS result_rows, NULL::TIMESTAMP AS last_detected_at,
    false AS is_latest, true AS consistent
FROM features
UNION ALL SELECT 'run_2', total, total, CASE WHEN total > 0 THEN TIMESTAMP '2025-03-29' END, true, true FROM features
"""

_FILINGS_AS_OF_BACKTEST_DATES = f"""
FROM ({STG_COMPANY_FINANCIALS}) JOIN (SELECT make_date(range, 3, 31) AS as_of FROM range(2011, 2026))
    ON filed_date <= as_of
"""

BACKTEST_FEATURES = f"""
SELECT * EXCLUDE (revenue, net_income)
FROM ({yearly_growth_sql(annual_facts(_FILINGS_AS_OF_BACKTEST_DATES, "as_of, ticker, metric, period_end"), "as_of, ticker")})
"""
