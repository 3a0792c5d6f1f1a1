"""Dashboard tables and chart series, computed across all companies and locations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    dense_rank,
    desc,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from ledgerwind.frames import skew_safe_join
from ledgerwind.functions.text import BILLION, billions_text, percent_text, format_or_na
from ledgerwind.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    floor_div,
    timestamp_literal,
)
from ledgerwind.operators.directory import get_watched_tickers
from ledgerwind.operators.growth import FEATURE_KEY, GROWTH_FEATURES, HEADLINE_METRICS
from ledgerwind.operators.models import HOURLY_KEY
from ledgerwind.operators.ordering import (
    with_row_numbers,
    total,
    with_running_aggregates,
)

RECENT_DAYS = 7


def get_ticker_financials(
    annual_df: DataFrame,
    watchlist_df: DataFrame,
    metrics: Mapping[str, str] = HEADLINE_METRICS,
) -> DataFrame:
    """Return the annual facts for watchlist tickers, filtered to exact matches on ``metrics``."""
    metrics_df = annual_df.filter(col("metric").isin(*metrics.values()))
    watched_df = skew_safe_join(
        metrics_df, get_watched_tickers(watchlist_df), ["ticker"], "left_semi"
    )
    return watched_df.select(
        "ticker", "metric", "label", "period_end", "fiscal_year", "value"
    )


def get_company_financials(
    annual_df: DataFrame, ticker: str, metrics: Mapping[str, str] = HEADLINE_METRICS
) -> DataFrame:
    """Return one company's annual facts for ``metrics``, one per metric and period, numbered in period order."""
    facts_df = annual_df.filter(
        (col("ticker") == ticker) & col("metric").isin(*metrics.values())
    )
    position = row_number().over(
        Window.partitionBy("ticker").orderBy(asc_nulls_last("period_end"), "metric")
    )
    output_cols = [
        "ticker",
        "metric",
        "label",
        "period_end",
        "value",
        "fiscal_year",
        "fiscal_period",
    ]
    return facts_df.select(*output_cols, position.alias("position"))


def build_metric_series(facts_df: DataFrame) -> DataFrame:
    """Build bar chart series in billions, numbered in period order. Each series has one row per period."""
    series_window = Window.partitionBy("ticker", "metric").orderBy(
        asc_nulls_last("period_end")
    )
    return facts_df.select(
        "ticker",
        "metric",
        row_number().over(series_window).alias("position"),
        "label",
        "period_end",
        "fiscal_year",
        "value",
        (col("value") / BILLION).alias("value_billions"),
    )


def get_latest_financials(annual_df: DataFrame, watchlist_df: DataFrame) -> DataFrame:
    """Return each watchlist ticker's revenue and net income, each from that metric's latest period."""
    period_by_metric = {
        name: when(col("metric") == metric, col("period_end"))
        for name, metric in HEADLINE_METRICS.items()
    }
    latest_df = (
        annual_df.filter(col("metric").isin(*HEADLINE_METRICS.values()))
        .groupBy("ticker")
        .agg(
            max_by("fiscal_year", period_by_metric["revenue"]).alias("latest_year"),
            *(
                max_by("value", period_by_metric[name]).alias(name)
                for name in HEADLINE_METRICS
            ),
        )
    )
    display_exprs = {
        f"{name}_text": billions_text(col(name)) for name in HEADLINE_METRICS
    }
    return (
        get_watched_tickers(watchlist_df)
        .join(latest_df, "ticker", "left")
        .withColumns(display_exprs)
    )


def filter_recent_weather(
    hourly_df: DataFrame,
    as_of: datetime,
    days: int = RECENT_DAYS,
    until: datetime | None = None,
) -> DataFrame:
    """Keep rows from ``days`` days before ``as_of`` onward. Forecasts are included unless ``until`` excludes them."""
    recent_df = hourly_df.filter(
        col("observation_time") >= timestamp_literal(as_of - timedelta(days=days))
    )
    if until is not None:
        recent_df = recent_df.filter(
            col("observation_time") <= timestamp_literal(until)
        )
    return recent_df.select(
        *HOURLY_KEY, "temperature_f", "latitude", "longitude", "elevation", "timezone"
    )


def with_series_position(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Add each row's 1-based, time-ordered ``position`` in its series, placed after ``time_col``."""
    epoch_day = floor_div(epoch_seconds(col(time_col)), SECONDS_PER_DAY)
    running_counts_df = with_running_aggregates(
        df, keys, epoch_day, [time_col], earlier=total(lit(1))
    )
    position = (coalesce("earlier", lit(0)) + 1).cast("int").alias("position")
    return running_counts_df.select(
        *keys,
        time_col,
        position,
        *(name for name in df.columns if name not in (*keys, time_col)),
    )


def filter_last_24_hours(hourly_df: DataFrame) -> DataFrame:
    """Keep the rows within 24 hours of each location's latest observation, both bounds inclusive.

    These fall within the location's last two days, so the rank filter prunes other days before the shuffle.
    """
    observation_epoch = epoch_seconds(col("observation_time"))
    location_window = Window.partitionBy("location_id")
    return (
        hourly_df.withColumn(
            "_days_back",
            dense_rank().over(
                location_window.orderBy(
                    floor_div(observation_epoch, SECONDS_PER_DAY).desc()
                )
            ),
        )
        .filter(col("_days_back") <= 2)
        .withColumn("_latest", F.max(observation_epoch).over(location_window))
        .filter(observation_epoch >= col("_latest") - SECONDS_PER_DAY)
        .select(*hourly_df.columns)
    )


def summarize_weather(recent_df: DataFrame) -> DataFrame:
    """Return each location's latest reading, trailing 24-hour min and max temperature, and display text."""
    by_location = filter_last_24_hours(recent_df).groupBy("location_id")
    summary_df = by_location.agg(
        max_by(struct(*recent_df.columns), "observation_time").alias("latest"),
        F.min("temperature_f").alias("min_24h"),
        F.max("temperature_f").alias("max_24h"),
    )
    latest = col("latest")
    return summary_df.select(
        "location_id",
        "latest.observation_time",
        "latest.temperature_f",
        "min_24h",
        "max_24h",
        "latest.timezone",
        format_or_na("%.1f°F", latest["temperature_f"]).alias("temperature_text"),
        format_or_na("%.1f°N, %.1f°E", latest["latitude"], latest["longitude"]).alias(
            "place_text"
        ),
        format_or_na("%.0f m", latest["elevation"]).alias("elevation_text"),
    )


def rank_anomalies(results_df: DataFrame) -> DataFrame:
    """Rank all scored company-years from 1, with flagged rows first, then from most to least anomalous."""
    scored_df = results_df.select(
        *FEATURE_KEY, *GROWTH_FEATURES, "anomaly_score", "is_anomaly"
    )
    return with_row_numbers(
        scored_df.orderBy(desc("is_anomaly"), "anomaly_score", *FEATURE_KEY)
    ).drop("group_size")


def with_anomaly_display_columns(results_df: DataFrame) -> DataFrame:
    """Add the scatter plot's series and labels, and the table's display text."""
    is_anomaly = col("is_anomaly")
    return results_df.withColumns(
        {
            "series": when(is_anomaly, "Anomaly").when(~is_anomaly, "Normal"),
            "flag_text": when(is_anomaly, "Yes").otherwise("No"),
            "point_label": concat_ws(" ", "ticker", col("fiscal_year").cast("string")),
            "revenue_text": percent_text(col("revenue_yoy_pct")),
            "net_income_text": percent_text(col("net_income_yoy_pct")),
            "score_text": format_or_na("%.3f", col("anomaly_score")),
        }
    )
