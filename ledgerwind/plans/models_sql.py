"""DuckDB SQL equivalents of the queries in ``models``."""

from ledgerwind.plans.common_sql import (
    NET_INCOME,
    REVENUE,
    finite_or_null,
    parse_finite_decimal,
    from_epoch,
    parse_strict_date,
)


def staged_financials_sql(raw_sql: str) -> str:
    """Return SQL for the financials staging model over a query of raw filing rows."""
    return f"""
SELECT * REPLACE (
    {parse_strict_date("period_end")} AS period_end,
    {parse_finite_decimal("value::VARCHAR")} AS value,
    {parse_strict_date("filed_date")} AS filed_date)
FROM ({raw_sql}) WHERE ticker IS NOT NULL AND metric IS NOT NULL
"""


def annual_facts(staged_sql: str, key: str = "ticker, metric, period_end") -> str:
    """Return SQL for the annual mart, keeping the latest staged full-year filing per key."""
    return f"""
SELECT * FROM ({staged_sql}) WHERE fiscal_period = 'FY'
QUALIFY row_number() OVER (
    PARTITION BY {key}
    ORDER BY filed_date DESC NULLS LAST, frame, value, fiscal_year, cik, entity_name, label, form_type) = 1
"""


def staged_weather_sql(raw_sql: str) -> str:
    """Return SQL for the weather staging model over a query of raw hourly forecasts."""
    return f"""
SELECT location_id, {from_epoch("time")} AS observation_time, {finite_or_null("temperature_2m")} AS temperature_f,
    {finite_or_null("latitude")} AS latitude, {finite_or_null("longitude")} AS longitude, {finite_or_null("elevation")} AS elevation,
    timezone, utc_offset_seconds, {from_epoch("imported_at")} AS imported_at
FROM ({raw_sql}) WHERE observation_time IS NOT NULL
"""


def hourly_facts_sql(staged_sql: str) -> str:
    """Return SQL for the hourly mart, keeping the latest staged import per location and hour."""
    return f"""
SELECT * FROM ({staged_sql})
QUALIFY row_number() OVER (
    PARTITION BY location_id, observation_time
    ORDER BY imported_at DESC NULLS LAST, temperature_f, latitude, longitude, elevation, timezone,
        utc_offset_seconds) = 1
"""


def yearly_amounts_sql(annual_sql: str, company_key: str = "ticker") -> str:
    """Return SQL that pivots annual facts into revenue and net income per company and fiscal year."""
    return f"""
SELECT {company_key}, fiscal_year,
    first(value ORDER BY period_end DESC NULLS LAST, value) FILTER (lower(metric) = lower({REVENUE})) AS revenue,
    first(value ORDER BY period_end DESC NULLS LAST, value) FILTER (lower(metric) = lower({NET_INCOME})) AS net_income
FROM ({annual_sql})
WHERE fiscal_year IS NOT NULL AND value IS NOT NULL AND lower(metric) IN (lower({REVENUE}), lower({NET_INCOME}))
GROUP BY ALL
"""


def yearly_growth_sql(annual_sql: str, company_key: str = "ticker") -> str:
    """Return SQL that computes year-over-year growth features from annual facts."""
    return f"""
SELECT *, revenue / nullif(lag(revenue) OVER years, 0) - 1 AS revenue_yoy_pct,
    net_income / nullif(lag(net_income) OVER years, 0) - 1 AS net_income_yoy_pct
FROM ({yearly_amounts_sql(annual_sql, company_key)})
WINDOW years AS (PARTITION BY {company_key} ORDER BY fiscal_year)
QUALIFY revenue_yoy_pct IS NOT NULL AND net_income_yoy_pct IS NOT NULL
"""


STG_COMPANY_FINANCIALS = staged_financials_sql("FROM raw_financials")
FCT_COMPANY_FINANCIALS = annual_facts(STG_COMPANY_FINANCIALS)
DIM_COMPANY = (
    f"SELECT DISTINCT ticker, cik, entity_name FROM ({FCT_COMPANY_FINANCIALS})"
)
STG_WEATHER_HOURLY = staged_weather_sql("FROM raw_weather")
FCT_WEATHER_HOURLY = hourly_facts_sql(STG_WEATHER_HOURLY)
PIVOT_METRICS = yearly_amounts_sql(FCT_COMPANY_FINANCIALS)
YOY_FEATURES = yearly_growth_sql(FCT_COMPANY_FINANCIALS)

METRIC_GROWTH = f"""
SELECT ticker, metric, period_end, value, lag(period_end) OVER periods AS previous_period_end,
    lag(value) OVER periods AS previous_value, value / nullif(lag(value) OVER periods, 0) - 1 AS growth
FROM ({FCT_COMPANY_FINANCIALS}) WHERE period_end IS NOT NULL
WINDOW periods AS (PARTITION BY ticker, metric ORDER BY period_end)
"""

FISCAL_YEAR_GAPS = f"""
SELECT ticker, fiscal_year, lag(fiscal_year) OVER (PARTITION BY ticker ORDER BY fiscal_year) AS previous_year,
    try_cast(fiscal_year::BIGINT - previous_year - 1 AS INT) AS missing_years
FROM ({PIVOT_METRICS}) QUALIFY fiscal_year::BIGINT - previous_year > 1
"""

FINANCIAL_FACT_HISTORY = f"""
WITH filed AS (
    SELECT ticker, metric, period_end, filed_date, first(value ORDER BY frame, value) AS value
    FROM ({STG_COMPANY_FINANCIALS})
    WHERE fiscal_period = 'FY' AND period_end IS NOT NULL AND filed_date IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER fact = 1 OR value IS DISTINCT FROM lag(value) OVER fact AS opens
    FROM filed WINDOW fact AS (PARTITION BY ticker, metric, period_end ORDER BY filed_date)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY ticker, metric, period_end ORDER BY filed_date))::INT AS version
    FROM marked
), versions AS (
    SELECT ticker, metric, period_end, version, value, min(filed_date) AS valid_from, count(*) AS filings
    FROM numbered GROUP BY ALL
)
SELECT ticker, metric, period_end, version, value, lag(value) OVER fact AS previous_value, valid_from,
    lead(valid_from) OVER fact AS valid_to, filings
FROM versions WINDOW fact AS (PARTITION BY ticker, metric, period_end ORDER BY version)
"""

_AS_OF_FACTS = annual_facts(
    f"FROM ({STG_COMPANY_FINANCIALS}) WHERE filed_date <= DATE '2022-03-15'"
)

FINANCIALS_AS_KNOWN = f"""
SELECT DATE '2022-03-15' AS as_of, facts.*, revenue_yoy_pct, net_income_yoy_pct
FROM ({_AS_OF_FACTS}) facts LEFT JOIN ({yearly_growth_sql(_AS_OF_FACTS)}) USING (ticker, fiscal_year)
"""
