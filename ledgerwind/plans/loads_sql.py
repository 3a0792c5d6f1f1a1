"""DuckDB SQL equivalents of the queries in ``loads``."""

from ledgerwind.plans.common_sql import (
    HISTORY_START,
    NOW,
    finite_or_null,
    from_epoch,
    iso_to_epoch,
)
from ledgerwind.plans.ingest_sql import FORECAST_RECORDS
from ledgerwind.plans.models_sql import (
    FCT_COMPANY_FINANCIALS,
    STG_COMPANY_FINANCIALS,
    STG_WEATHER_HOURLY,
    annual_facts,
    hourly_facts_sql,
    staged_financials_sql,
    staged_weather_sql,
)
from ledgerwind.plans.topics_sql import DECODE_WEATHER_MESSAGES, FILING_RECORDS
from ledgerwind.schemas import FILING_RECORD, RAW_WEATHER

RAW_WEATHER_COLUMNS = ", ".join(RAW_WEATHER.names)
FILING_COLUMNS = ", ".join(FILING_RECORD.names)

APPEND_NEW_WEATHER = f"""
SELECT {RAW_WEATHER_COLUMNS} FROM ({DECODE_WEATHER_MESSAGES}) ANTI JOIN raw_weather USING (location_id, time)
"""

AFTER_HIGH_WATER_MARK = f"""
SELECT * FROM ({DECODE_WEATHER_MESSAGES})
LEFT JOIN (
    SELECT location_id, max(time) AS high_water_mark FROM raw_weather WHERE {from_epoch("time")} IS NOT NULL
    GROUP BY ALL
) USING (location_id)
WHERE high_water_mark IS NULL OR time > high_water_mark
"""

RECONCILE_LOAD = f"""
SELECT location_id, coalesce(stored, 0) AS rows_before, coalesce(arrived, 0) AS batch_rows,
    coalesce(added, 0) AS new_rows, rows_before + new_rows AS rows_after, true AS balanced
FROM (SELECT location_id, count(*) AS stored FROM raw_weather GROUP BY ALL)
FULL JOIN (SELECT location_id, count(*) AS arrived FROM ({DECODE_WEATHER_MESSAGES}) GROUP BY ALL) USING (location_id)
LEFT JOIN (SELECT location_id, count(*) AS added FROM ({APPEND_NEW_WEATHER}) GROUP BY ALL) USING (location_id)
"""

RECORDED_HOURS = f"""
SELECT * FROM (
    SELECT * REPLACE ({iso_to_epoch("time")} AS time, {iso_to_epoch("imported_at")} AS imported_at),
        imported_at::TIMESTAMP AS fetched_at
    FROM ({FORECAST_RECORDS}))
WHERE time IS NOT NULL
"""

BACKFILL_WEATHER = f"""
SELECT {RAW_WEATHER_COLUMNS} FROM ({RECORDED_HOURS}) ANTI JOIN raw_weather USING (location_id, time)
WHERE time >= epoch({HISTORY_START}) AND time < epoch({NOW})
QUALIFY row_number() OVER (PARTITION BY location_id, time ORDER BY fetched_at DESC, response_id DESC,
    temperature_2m) = 1
"""

REPLACE_COMPANY_SNAPSHOTS = f"""
WITH arrived AS (
    SELECT {FILING_COLUMNS} FROM ({FILING_RECORDS})
    QUALIFY rank() OVER (PARTITION BY ticker ORDER BY sent_at DESC, msg_partition DESC, msg_offset DESC) = 1
)
SELECT * FROM ({STG_COMPANY_FINANCIALS}) ANTI JOIN arrived USING (ticker)
UNION ALL {staged_financials_sql("FROM arrived")}
"""

REFRESH_FINANCIALS_INCREMENT = annual_facts(REPLACE_COMPANY_SNAPSHOTS)

_STAGED_MESSAGE_RECORDS = staged_financials_sql(
    f"SELECT {FILING_COLUMNS} FROM ({FILING_RECORDS})"
)

MERGE_FINANCIALS_MART = f"""
SELECT rebuilt.*, CASE
    WHEN stored.ticker IS NULL THEN 'inserted' WHEN rebuilt IS DISTINCT FROM stored THEN 'updated'
    ELSE 'kept' END AS action
FROM ({annual_facts(f"{STG_COMPANY_FINANCIALS} UNION ALL {_STAGED_MESSAGE_RECORDS}")}) rebuilt
LEFT JOIN ({FCT_COMPANY_FINANCIALS}) stored ON rebuilt.ticker = stored.ticker AND rebuilt.metric = stored.metric
    AND rebuilt.period_end IS NOT DISTINCT FROM stored.period_end
"""

WAREHOUSE_ROUND_TRIP = f"""
SELECT * REPLACE (
    {finite_or_null("temperature_2m")} AS temperature_2m, {finite_or_null("latitude")} AS latitude,
    {finite_or_null("longitude")} AS longitude, {finite_or_null("elevation")} AS elevation)
FROM raw_weather
"""

REFRESH_WEATHER_INCREMENT = f"""
WITH appended AS (
    SELECT *, {from_epoch("time")} AS hour FROM weather_load ANTI JOIN raw_weather USING (location_id, time)
), weeks AS (
    SELECT date_trunc('week', hour)::DATE AS week_start, max(loaded_at) AS loaded_at FROM appended GROUP BY ALL
), rebuilt AS ({hourly_facts_sql(staged_weather_sql("FROM raw_weather UNION ALL BY NAME FROM appended"))})
SELECT rebuilt.*, weeks.*,
    EXISTS (FROM appended WHERE appended.location_id = rebuilt.location_id AND hour = observation_time) AS is_new
FROM rebuilt JOIN weeks ON date_trunc('week', observation_time) = week_start
"""


def _model_stats_sql(stage: str, view_snapshot: str, mart_snapshot: str) -> str:
    """Return SQL for the five models' stats, given which raw table snapshot the views and the marts each reflect."""
    annual_sql = annual_facts(f"FROM filings_{mart_snapshot}")
    hourly_sql = hourly_facts_sql(f"FROM hours_{mart_snapshot}")
    companies_sql = f"SELECT DISTINCT ticker, cik, entity_name FROM ({annual_sql})"
    models = [
        (
            "staging.stg_company_financials",
            "view",
            "ticker",
            "filed_date",
            f"FROM filings_{view_snapshot}",
        ),
        (
            "staging.stg_weather_hourly",
            "view",
            "location_id",
            "observation_time",
            f"FROM hours_{view_snapshot}",
        ),
        ("marts.fct_company_financials", "table", "ticker", "filed_date", annual_sql),
        ("marts.dim_company", "table", "ticker", "NULL", companies_sql),
        (
            "marts.fct_weather_hourly",
            "table",
            "location_id",
            "observation_time",
            hourly_sql,
        ),
    ]
    return " UNION ALL ".join(
        f"SELECT '{stage}' AS stage, '{name}' AS model, '{table_type}' AS kind, count(*) AS row_count,"
        f" count(DISTINCT {entity_col}) AS subjects, max({time_col}::TIMESTAMP) AS newest_at FROM ({source_sql})"
        for name, table_type, entity_col, time_col, source_sql in models
    )


PUBLISH_MODELS_JOB = f"""
WITH filings_before AS ({STG_COMPANY_FINANCIALS}), filings_after AS ({REPLACE_COMPANY_SNAPSHOTS}),
    hours_before AS ({STG_WEATHER_HOURLY}),
    hours_after AS ({staged_weather_sql(f"FROM raw_weather UNION ALL {APPEND_NEW_WEATHER}")})
{_model_stats_sql("built", "before", "before")}
UNION ALL {_model_stats_sql("loaded", "after", "before")}
UNION ALL {_model_stats_sql("refreshed", "after", "after")}
"""
