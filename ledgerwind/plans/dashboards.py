"""Dashboard queries and aggregations of the hourly weather series."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from ledgerwind.frames import create_empty_df
from ledgerwind.functions.casts import strict_date
from ledgerwind.functions.times import (
    SECONDS_PER_DAY,
    from_epoch,
    datetime_to_epoch_seconds,
)
from ledgerwind.jobs import views
from ledgerwind.operators import freshness, models, profiles, reports, series
from ledgerwind.plans.inputs import (
    AS_OF,
    load_annual_facts,
    load_hourly_temperatures,
    union_with_labels,
    create_warehouse,
)
from ledgerwind.plans.models import fct_company_financials
from ledgerwind.schemas import RAW_WEATHER
from ledgerwind.sources.datasets import find_dataset, read_dataset


def financials_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest annual revenue and net income for each watchlist company."""
    watchlist_df = read_dataset(spark, data_dir, "watchlist")
    return reports.get_latest_financials(
        load_annual_facts(spark, data_dir), watchlist_df
    )


def ticker_metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist company's annual revenue and net income in billions, numbered in period order."""
    watchlist_df = read_dataset(spark, data_dir, "watchlist")
    return reports.build_metric_series(
        reports.get_ticker_financials(
            fct_company_financials(spark, data_dir), watchlist_df
        )
    )


def serve_ticker(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Write the annual mart and query it for one ticker, by default the one with the most raw rows."""
    warehouse = create_warehouse(spark, data_dir)
    warehouse.annual_facts.replace(fct_company_financials(spark, data_dir))
    if ticker is None:
        row_counts_df = (
            read_dataset(spark, data_dir, "raw_financials")
            .dropna(subset="ticker")
            .groupBy("ticker")
            .count()
        )
        ticker = (
            row_counts_df.agg(
                min_by("ticker", struct(-col("count"), "ticker"))
            ).first()[0]
            or ""
        )
    return views.serve_ticker(warehouse, ticker)


def serve_with_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each watchlist company's annual facts with freshness columns, or a ``no_data`` row if it has none."""
    watchlist_df = read_dataset(spark, data_dir, "watchlist")
    return freshness.with_freshness(
        load_annual_facts(spark, data_dir), watchlist_df, as_of
    )


def weather_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest reading, 24-hour min and max temperature, and metadata for each location."""
    return reports.summarize_weather(_load_recent_weather(spark, data_dir, as_of))


def recent_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each location's hourly series starting seven days before ``as_of``, numbered in time order."""
    return reports.with_series_position(
        _load_recent_weather(spark, data_dir, as_of),
        ["location_id"],
        "observation_time",
    )


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coverage and the min, max and mean temperature by location and day."""
    return series.aggregate_daily_weather(load_hourly_temperatures(spark, data_dir))


def rolling_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 24-hour min and max temperature for each location and hour."""
    return series.compute_rolling_extremes(load_hourly_temperatures(spark, data_dir))


def latest_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows of each raw table as JSON records."""
    time_cols = {
        "raw_financials": strict_date(col("period_end")),
        "raw_weather": from_epoch(col("time")),
    }
    samples = {
        name: profiles.sample_latest_rows(read_dataset(spark, data_dir, name), time_col)
        for name, time_col in time_cols.items()
    }
    return union_with_labels("table_name", samples)


def _load_recent_weather(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Load recent hourly facts. A missing table is treated as empty so dashboards work before the first load."""
    raw_df = find_dataset(spark, data_dir, "raw_weather")
    raw_df = create_empty_df(spark, RAW_WEATHER) if raw_df is None else raw_df
    # Also filter on the raw epoch column so the predicate is pushed down and the scan can skip older row groups.
    recent_df = raw_df.filter(
        col("time")
        >= datetime_to_epoch_seconds(as_of) - reports.RECENT_DAYS * SECONDS_PER_DAY
    )
    return reports.filter_recent_weather(
        models.fct_weather_hourly(models.stg_weather_hourly(recent_df)), as_of
    )
