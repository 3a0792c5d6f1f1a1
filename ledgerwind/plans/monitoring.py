"""Query plans for data freshness, alerts and task outages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.jobs import monitor
from ledgerwind.operators import alerts, freshness, tasks
from ledgerwind.operators.models import filter_full_year_filings
from ledgerwind.plans import models
from ledgerwind.plans.inputs import AS_OF, HISTORY_START, create_warehouse
from ledgerwind.sources.datasets import read_dataset

MONITOR_INTERVAL = timedelta(minutes=30)


def staleness_monitor_job(
    spark: SparkSession, data_dir: str, start: datetime = AS_OF, runs: int = 9
) -> DataFrame:
    """Write both marts, run the freshness monitor at 30-minute intervals, and return its log."""
    warehouse = create_warehouse(spark, data_dir)
    warehouse.annual_facts.replace(models.fct_company_financials(spark, data_dir))
    warehouse.hourly_weather.replace(models.fct_weather_hourly(spark, data_dir))
    for run_index in range(runs):
        monitor.check_freshness(warehouse, start + run_index * MONITOR_INTERVAL)
    log_df = monitor.freshness_log_table(warehouse).read()
    return log_df.select(
        "feed",
        "checked_at",
        "newest_at",
        "limit_hours",
        "age_hours",
        "status",
        "action",
    )


def series_staleness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Classify the data for each watchlist company and each location as fresh, stale or missing."""
    # The marts keep the latest row per key, so the max timestamp is the same without deduplicating.
    return freshness.check_series_freshness(
        filter_full_year_filings(models.stg_company_financials(spark, data_dir)),
        read_dataset(spark, data_dir, "watchlist"),
        models.stg_weather_hourly(spark, data_dir),
        read_dataset(spark, data_dir, "locations"),
        as_of,
    )


def weather_stale_periods(
    spark: SparkSession,
    data_dir: str,
    since: datetime = HISTORY_START,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return the periods in which each location's weather data exceeded its freshness threshold."""
    return freshness.find_stale_periods(
        read_dataset(spark, data_dir, "raw_weather"), since, as_of
    )


def stalled_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per monitored table, flagging counts unchanged for at least two days."""
    return freshness.detect_stalled_row_counts(
        read_dataset(spark, data_dir, "table_probes")
    )


def staleness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sent, suppressed and recovery alerts derived from the freshness probes."""
    return alerts.build_staleness_alerts(read_dataset(spark, data_dir, "table_probes"))


def alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle failure and retry alerts to at most one per task per hour, counting those suppressed after each."""
    return alerts.throttle_task_alerts(read_dataset(spark, data_dir, "task_events"))


def task_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sent, suppressed and recovery alerts derived from the task status log."""
    return alerts.build_task_alerts(read_dataset(spark, data_dir, "task_events"))


def task_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each task's outages (consecutive failures and retries) with their time to recovery."""
    return tasks.find_task_outages(read_dataset(spark, data_dir, "task_events"))
