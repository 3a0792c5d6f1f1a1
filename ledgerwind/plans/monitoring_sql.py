"""DuckDB SQL equivalents of the queries in ``monitoring``."""

from ledgerwind.plans.common_sql import HISTORY_START, NOW, from_epoch, hours_between
from ledgerwind.plans.models_sql import FCT_COMPANY_FINANCIALS, FCT_WEATHER_HOURLY


def alert_actions_sql(
    events_sql: str, keys: str, time_col: str, sequence_col: str, alert_condition: str
) -> str:
    """Return SQL that adds each event's action and resulting open alert, recursing over each key's events in order."""
    return f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, {alert_condition} AS trouble, dense_rank() OVER (ORDER BY {keys}) AS owner,
        row_number() OVER (PARTITION BY {keys} ORDER BY {time_col}, {sequence_col}) AS step
    FROM ({events_sql})
), walk AS (
    SELECT DISTINCT owner, 0::BIGINT AS step, NULL::VARCHAR AS action, NULL::TIMESTAMP AS open_alert_at FROM numbered
    UNION ALL
    SELECT owner, step, outcome, CASE outcome WHEN 'sent' THEN moment WHEN 'suppressed' THEN open_alert_at END
    FROM (
        SELECT numbered.owner, numbered.step, {time_col} AS moment, open_alert_at, CASE
            WHEN trouble AND (open_alert_at IS NULL OR {time_col} >= open_alert_at + INTERVAL 60 MINUTE) THEN 'sent'
            WHEN trouble THEN 'suppressed'
            WHEN open_alert_at IS NOT NULL THEN 'recovered' END AS outcome
        FROM walk JOIN numbered ON numbered.owner = walk.owner AND numbered.step = walk.step + 1)
)
SELECT * FROM numbered JOIN walk USING (owner, step)
"""


def _staleness_status_sql(source_sql: str, as_of_expr: str) -> str:
    return f"""
SELECT *, CASE WHEN feed = 'financials' THEN 168 ELSE 2 END AS limit_hours,
    {hours_between("newest_at", as_of_expr)} AS age_hours,
    CASE WHEN newest_at IS NULL THEN 'no_data' WHEN age_hours > limit_hours THEN 'stale' ELSE 'fresh' END AS status
FROM ({source_sql})
"""


TASK_STATUSES = """
SELECT DISTINCT event_id, coalesce(job_id, 'unknown') AS job_id, coalesce(task_id, 'unknown') AS task_id, ts, status,
    try_number, error
FROM task_events WHERE status IN ('success', 'retry', 'failure')
"""
PROBE_STATUSES = _staleness_status_sql(
    "SELECT DISTINCT * FROM table_probes", "checked_at"
)

_MONITOR_RUNS = f"""
SELECT *, unnest(generate_series({NOW}, {NOW} + INTERVAL 4 HOUR, INTERVAL 30 MINUTE)) AS checked_at
FROM (
    SELECT 'financials' AS feed, max(filed_date)::TIMESTAMP AS newest_at FROM ({FCT_COMPANY_FINANCIALS})
    UNION ALL SELECT 'weather', max(imported_at) FROM ({FCT_WEATHER_HOURLY}))
"""

STALENESS_MONITOR_JOB = f"""
SELECT feed, checked_at, newest_at, limit_hours, age_hours, status, coalesce(action, 'none') AS action
FROM ({alert_actions_sql(_staleness_status_sql(_MONITOR_RUNS, "checked_at"), "feed", "checked_at", "feed", "status <> 'fresh'")})
"""

_LATEST_PER_SERIES = f"""
SELECT 'financials' AS feed, ticker AS series, max(filed_date)::TIMESTAMP AS newest_at
FROM watchlist LEFT JOIN ({FCT_COMPANY_FINANCIALS}) USING (ticker) GROUP BY ticker
UNION ALL
SELECT 'weather', location_id::VARCHAR, max(imported_at)
FROM locations LEFT JOIN ({FCT_WEATHER_HOURLY}) USING (location_id) GROUP BY location_id
"""

SERIES_STALENESS = f"SELECT feed, series, newest_at, age_hours, status FROM ({_staleness_status_sql(_LATEST_PER_SERIES, NOW)})"

WEATHER_STALE_PERIODS = f"""
SELECT location_id, last_import_at, last_import_at + INTERVAL 2 HOUR AS stale_from,
    lead(last_import_at) OVER (PARTITION BY location_id ORDER BY last_import_at) AS stale_until,
    {hours_between("stale_from", f"coalesce(stale_until, {NOW})")} AS stale_hours
FROM (SELECT DISTINCT location_id, {from_epoch("imported_at")} AS last_import_at FROM raw_weather)
WHERE last_import_at BETWEEN {HISTORY_START} AND {NOW} QUALIFY stale_hours > 0
"""

STALLED_GROWTH = """
WITH days AS (
    SELECT table_name, checked_at::DATE AS check_date, last(row_count ORDER BY checked_at, probe_id) AS row_count
    FROM table_probes WHERE row_count IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT *, try_cast(row_count::HUGEINT - lag(row_count) OVER by_day AS BIGINT) AS delta,
        row_number() OVER by_day - row_number() OVER (PARTITION BY table_name, row_count ORDER BY check_date) AS run
    FROM days WINDOW by_day AS (PARTITION BY table_name ORDER BY check_date)
)
SELECT * EXCLUDE (run), (check_date - min(check_date) OVER (PARTITION BY table_name, row_count,
    run))::INT AS unchanged_days,
    unchanged_days >= 2 AS stalled
FROM runs
"""

STALENESS_ALERTS = f"""
SELECT probe_id, table_name, checked_at, age_hours, status, action
FROM ({alert_actions_sql(PROBE_STATUSES, "table_name", "checked_at", "probe_id", "status <> 'fresh'")})
    WHERE action IS NOT NULL
"""

_UNSUCCESSFUL_TASK_EVENTS = f"{TASK_STATUSES} AND status <> 'success'"

ALERT_COOLDOWN = f"""
SELECT event_id, job_id, task_id, ts, status, count(*) OVER (PARTITION BY owner, open_alert_at) - 1 AS suppressed
FROM ({alert_actions_sql(_UNSUCCESSFUL_TASK_EVENTS, "job_id, task_id", "ts", "event_id", "true")}) QUALIFY action = 'sent'
"""

TASK_ALERTS = f"""
SELECT event_id, job_id, task_id, ts, status, action, 'Task ' || task_id || ' of job ' || job_id || CASE
    WHEN action = 'recovered' THEN ' succeeded again at ' || ts
    WHEN action = 'sent' AND status = 'failure'
        THEN ' failed at ' || ts || ': ' || coalesce(error, 'no error was recorded')
    WHEN action = 'sent' THEN ' is retrying at ' || ts || ', attempt ' || coalesce(try_number::VARCHAR,
    '?') END AS message
FROM ({alert_actions_sql(TASK_STATUSES, "job_id, task_id", "ts", "event_id", "status <> 'success'")})
    WHERE action IS NOT NULL
"""

TASK_OUTAGES = f"""
WITH runs AS (
    SELECT *, lead(ts) OVER task AS next_ts,
        row_number() OVER task
            - row_number() OVER (PARTITION BY job_id, task_id, status = 'success' ORDER BY ts, event_id) AS run
    FROM ({TASK_STATUSES}) WINDOW task AS (PARTITION BY job_id, task_id ORDER BY ts, event_id)
)
SELECT first(event_id ORDER BY ts, event_id) AS first_event_id, job_id, task_id, min(ts) AS started_at,
    last(next_ts ORDER BY ts, event_id) AS recovered_at, count(*) FILTER (status = 'failure') AS failures,
    count(*) FILTER (status = 'retry') AS retries,
    (epoch_us(recovered_at) - epoch_us(started_at)) / 60e6 AS minutes_to_recover
FROM runs WHERE status <> 'success' GROUP BY job_id, task_id, run
"""
