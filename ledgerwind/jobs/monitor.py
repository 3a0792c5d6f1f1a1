"""Freshness monitoring: check both marts, alert on stale data subject to a cooldown, and report recoveries."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, desc, lit, when

from ledgerwind.frames import create_literal_df
from ledgerwind.functions.times import micros_between
from ledgerwind.operators.alerts import format_staleness_message
from ledgerwind.operators.cooldown import (
    COOLDOWN_MINUTES,
    SENT,
    SUPPRESSED,
    alert_action,
)
from ledgerwind.operators.freshness import (
    FRESH,
    MAX_AGE_HOURS,
    newest_at,
    with_freshness_status,
)
from ledgerwind.schemas import (
    DOUBLE,
    FINANCIALS,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    WEATHER,
    schema,
)
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import OPS, Warehouse

log = logging.getLogger(__name__)

_PROBE_SCHEMA = schema(
    feed=TEXT,
    checked_at=TIMESTAMP,
    newest_at=TIMESTAMP,
    limit_hours=INT,
    mart_version=LONG,
    open_alert_at=TIMESTAMP,
)
_CHECK_SCHEMA = schema(
    _PROBE_SCHEMA, age_hours=DOUBLE, status=TEXT, action=TEXT, message=TEXT
)


def freshness_log_table(warehouse: Warehouse) -> Table:
    """Return the freshness log, with one row per run and feed. The last run's ``open_alert_at`` is the monitor's state."""
    return warehouse.table(OPS, "freshness_log", _CHECK_SCHEMA)


def check_freshness(
    warehouse: Warehouse,
    checked_at: datetime,
    max_age_hours: Mapping[str, int] = MAX_AGE_HOURS,
    cooldown_minutes: int = COOLDOWN_MINUTES,
) -> DataFrame:
    """Check the freshness of both marts as of ``checked_at`` and return the two rows appended to the log.

    Alerts and state are committed in one write, so a repeated or interrupted run sends no duplicate alerts.
    """
    table = freshness_log_table(warehouse)
    token = checked_at.isoformat()
    if table.has(token):
        return table.written(token)
    marts = {FINANCIALS: warehouse.annual_facts, WEATHER: warehouse.hourly_weather}
    last_run_rows = (
        table.written_since(table.version() - 1)
        .orderBy(desc("checked_at"))
        .take(len(marts))
    )
    previous_checks = {row.feed: row for row in last_run_rows}
    probes = [
        {
            "checked_at": checked_at,
            "limit_hours": max_age_hours[feed],
            **_probe_freshness(feed, mart, previous_checks.get(feed)),
        }
        for feed, mart in marts.items()
    ]

    now = col("checked_at")
    open_alert_at = col("open_alert_at")
    action = col("action")
    action_expr = alert_action(
        col("status") != FRESH, micros_between(open_alert_at, now), cooldown_minutes
    )
    checks_df = (
        with_freshness_status(
            create_literal_df(warehouse.spark, probes, _PROBE_SCHEMA), now
        )
        .withColumn("action", coalesce(action_expr, lit("none")))
        .withColumn(
            "open_alert_at",
            when(action == SENT, now).when(action == SUPPRESSED, open_alert_at),
        )
        .withColumn("message", format_staleness_message("feed"))
    )
    appended_df = table.append(checks_df, token)
    for check in checks_df.filter(col("message").isNotNull()).collect():
        log.warning(check.message)
    return appended_df


def _probe_freshness(feed: str, mart: Table, previous_check: Row | None) -> dict:
    """Return a mart's version, latest timestamp and alert state. Skip the scan if it is unchanged since the previous run."""
    version = mart.version()
    is_unchanged = previous_check is not None and previous_check.mart_version == version
    return {
        "feed": feed,
        "mart_version": version,
        "newest_at": (
            previous_check if is_unchanged else mart.read().agg(newest_at(feed)).first()
        ).newest_at,
        "open_alert_at": (
            None if previous_check is None else previous_check.open_alert_at
        ),
    }
