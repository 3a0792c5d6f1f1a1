"""DuckDB SQL for the expected output of the consumers in ``streams``."""

from ledgerwind.plans.ingest_sql import FINANCIALS_PRODUCER_JOB
from ledgerwind.plans.loads_sql import (
    FILING_COLUMNS,
    RAW_WEATHER_COLUMNS,
    RECORDED_HOURS,
)
from ledgerwind.plans.models_sql import (
    annual_facts,
    hourly_facts_sql,
    staged_financials_sql,
    staged_weather_sql,
    yearly_growth_sql,
)
from ledgerwind.plans.monitoring_sql import (
    PROBE_STATUSES,
    TASK_STATUSES,
    alert_actions_sql,
)
from ledgerwind.plans.topics_sql import (
    ALL_MESSAGES,
    FILING_RECORDS,
    FINANCIALS_DAILY_GATE,
    VALID_FORECAST_RECORDS,
    WEATHER_DAILY_GATE,
)


def _latest_snapshot_sql(condition: str) -> str:
    return f"""
SELECT run_id, {FILING_COLUMNS} FROM ({FILING_RECORDS})
WHERE run_id = (SELECT last(run_id ORDER BY opened_at, run_id) FROM ({FINANCIALS_DAILY_GATE}) WHERE {condition})
"""


def _new_weather_rows_sql(records_sql: str) -> str:
    return f"""
SELECT {RAW_WEATHER_COLUMNS} FROM ({records_sql}) ANTI JOIN raw_weather USING (location_id, time)
QUALIFY rank() OVER (PARTITION BY location_id, time ORDER BY sent_at, msg_partition, msg_offset) = 1
"""


def _hourly_facts_after_append_sql(appended_sql: str) -> str:
    return hourly_facts_sql(
        staged_weather_sql(
            f"FROM raw_weather UNION ALL SELECT {RAW_WEATHER_COLUMNS} FROM ({appended_sql})"
        )
    )


def _streaming_alert_actions_sql(
    events_sql: str, keys: str, time_col: str, sequence_col: str, alert_condition: str
) -> str:
    return f"""
WITH arrivals AS (SELECT *, {time_col} < max({time_col}) OVER (PARTITION BY {keys} ORDER BY {sequence_col}) AS is_late
    FROM ({events_sql}))
SELECT * FROM ({alert_actions_sql("FROM arrivals WHERE NOT is_late", keys, time_col, sequence_col, alert_condition)})
UNION ALL BY NAME SELECT *, 'late' AS action FROM arrivals WHERE is_late
"""


STREAM_REPLACE = _latest_snapshot_sql("records > 0")

_ADMITTED_SNAPSHOT = _latest_snapshot_sql("decision = 'admitted'")
FINANCIALS_CONSUMER_JOB = annual_facts(
    staged_financials_sql(f"SELECT {FILING_COLUMNS} FROM ({_ADMITTED_SNAPSHOT})")
)

FILINGS_END_TO_END = yearly_growth_sql(
    annual_facts(staged_financials_sql(FINANCIALS_PRODUCER_JOB))
)

STREAM_APPEND_NEW = _new_weather_rows_sql(VALID_FORECAST_RECORDS)

STREAM_UPSERT_WEATHER = _hourly_facts_after_append_sql(VALID_FORECAST_RECORDS)

_ADMITTED_FORECAST_RECORDS = f"""
SELECT * FROM ({VALID_FORECAST_RECORDS})
SEMI JOIN (FROM ({WEATHER_DAILY_GATE}) WHERE decision = 'admitted') USING (msg_partition, msg_offset)
"""
WEATHER_CONSUMER_JOB = _hourly_facts_after_append_sql(
    _new_weather_rows_sql(_ADMITTED_FORECAST_RECORDS)
)

_FIRST_ADMITTED_HOURS = f"""
SELECT {RAW_WEATHER_COLUMNS} FROM (
    SELECT * FROM ({RECORDED_HOURS})
    QUALIFY rank() OVER (PARTITION BY location_id, fetched_at::DATE ORDER BY fetched_at, response_id) = 1)
QUALIFY rank() OVER (PARTITION BY location_id, time ORDER BY fetched_at, response_id) = 1
"""
FORECASTS_END_TO_END = hourly_facts_sql(staged_weather_sql(_FIRST_ADMITTED_HOURS))

DRAIN_STREAM = f"""
SELECT feed, msg_partition, count(*) AS messages, count(fault) AS unreadable, sum(len(batch))::BIGINT AS records,
    min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset, max(sent_at) AS last_sent_at
FROM ({ALL_MESSAGES}) GROUP BY ALL
"""

STREAM_TASK_ALERTS = f"""
SELECT event_id, job_id, task_id, ts, status, action
FROM ({_streaming_alert_actions_sql(TASK_STATUSES, "job_id, task_id", "ts", "event_id", "status <> 'success'")})
WHERE action IS NOT NULL
"""

STREAM_STALENESS_ALERTS = f"""
SELECT table_name, last(status ORDER BY probe_id) FILTER (NOT is_late) AS status, max(checked_at) AS checked_at,
    last(open_alert_at ORDER BY probe_id) FILTER (NOT is_late) AS open_alert_at,
    count(*) FILTER (action = 'sent') AS sent, count(*) FILTER (action = 'suppressed') AS suppressed,
    count(*) FILTER (action = 'recovered') AS recovered, count(*) FILTER (is_late) AS late
FROM ({_streaming_alert_actions_sql(PROBE_STATUSES, "table_name", "checked_at", "probe_id", "status <> 'fresh'")})
GROUP BY table_name
"""

STREAM_TASK_HEALTH = """
SELECT coalesce(job_id, 'unknown') AS job_id, date_trunc('hour', ts) AS hour_start, count(*) AS events,
    count(*) FILTER (status = 'success') AS successes, count(*) FILTER (status = 'retry') AS retries,
    count(*) FILTER (status = 'failure') AS failures
FROM (SELECT DISTINCT * FROM task_events) GROUP BY 1, 2
"""

_MESSAGE_FACTS = annual_facts(
    staged_financials_sql(FILING_RECORDS),
    "msg_partition, msg_offset, ticker, metric, period_end",
)
MESSAGE_GROWTH_FEATURES = f"""
SELECT * EXCLUDE (revenue, net_income) FROM ({yearly_growth_sql(_MESSAGE_FACTS, "msg_partition, msg_offset, ticker")})
"""
