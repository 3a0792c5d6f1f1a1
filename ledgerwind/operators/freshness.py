"""Data freshness checks: staleness, stalled row counts and historical stale periods."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    struct,
    try_subtract,
    when,
)

from ledgerwind.frames import skew_safe_join, materialize
from ledgerwind.functions.times import (
    SECONDS_PER_HOUR,
    floor_div,
    from_epoch,
    hours_between,
    timestamp_literal,
    datetime_to_epoch_seconds,
)
from ledgerwind.operators.directory import get_watched_tickers
from ledgerwind.operators.models import ANNUAL_KEY
from ledgerwind.schemas import FINANCIALS, WEATHER

FRESH = "fresh"
STALE = "stale"
NO_DATA = "no_data"
# A feed is stale when its latest data is older than this many hours.
MAX_AGE_HOURS = {FINANCIALS: 168, WEATHER: 2}
# The date or timestamp column used to measure freshness in each feed's mart.
RECENCY_COLUMN = {FINANCIALS: "filed_date", WEATHER: "imported_at"}


def newest_at(feed: str) -> Column:
    """Return an aggregate for the latest timestamp in a feed's mart. Dates are treated as midnight."""
    return F.max(RECENCY_COLUMN[feed]).cast("timestamp_ntz").alias("newest_at")


def with_freshness_status(df: DataFrame, now: Column) -> DataFrame:
    """Add ``age_hours`` and ``status`` columns, derived from ``newest_at`` and ``limit_hours``."""
    age = col("age_hours")
    status = (
        when(age.isNull(), NO_DATA)
        .when(age > col("limit_hours"), STALE)
        .otherwise(FRESH)
    )
    return df.withColumn("age_hours", hours_between(col("newest_at"), now)).withColumn(
        "status", status
    )


def check_feed_freshness(
    mart_df: DataFrame,
    keys_df: DataFrame,
    feed: str,
    as_of: datetime,
    max_age_hours: int | None = None,
) -> DataFrame:
    """Return the freshness of a feed's mart for each expected series key in ``keys_df``."""
    latest_df = mart_df.groupBy(*keys_df.columns).agg(newest_at(feed))
    threshold = lit(MAX_AGE_HOURS[feed] if max_age_hours is None else max_age_hours)
    return with_freshness_status(
        keys_df.join(latest_df, keys_df.columns, "left").withColumn(
            "limit_hours", threshold
        ),
        timestamp_literal(as_of),
    )


def check_series_freshness(
    annual_df: DataFrame,
    watchlist_df: DataFrame,
    hourly_df: DataFrame,
    locations_df: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the freshness of every watched company and every location."""

    def build_feed_report(
        mart_df: DataFrame, keys_df: DataFrame, feed: str
    ) -> DataFrame:
        series = col(keys_df.columns[0]).cast("string").alias("series")
        freshness_df = check_feed_freshness(mart_df, keys_df, feed, as_of)
        return freshness_df.select(
            lit(feed).alias("feed"), series, "newest_at", "age_hours", "status"
        )

    companies_df = build_feed_report(
        annual_df, get_watched_tickers(watchlist_df), FINANCIALS
    )
    return companies_df.unionByName(
        build_feed_report(hourly_df, locations_df.select("location_id"), WEATHER)
    )


def with_freshness(
    annual_df: DataFrame, watchlist_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each watched company's annual facts with freshness columns, or one 'no_data' row if it has none."""
    tickers_df = get_watched_tickers(watchlist_df)
    facts_df = materialize(
        skew_safe_join(
            annual_df.select(*ANNUAL_KEY, "value", "filed_date"),
            tickers_df,
            ["ticker"],
            "left_semi",
        )
    )
    last_updated_df = facts_df.groupBy("ticker").agg(
        F.max("filed_date").alias("last_updated")
    )
    age = hours_between(
        col("last_updated").cast("timestamp_ntz"), timestamp_literal(as_of)
    )
    freshness_df = last_updated_df.select(
        "ticker",
        lit("ok").alias("status"),
        "last_updated",
        age.alias("data_age_hours"),
        (age > MAX_AGE_HOURS[FINANCIALS]).alias("stale"),
    )
    missing_df = tickers_df.join(last_updated_df, "ticker", "left_anti").withColumn(
        "status", lit(NO_DATA)
    )
    return skew_safe_join(
        facts_df.select(*ANNUAL_KEY, "value"), freshness_df, ["ticker"]
    ).unionByName(missing_df, allowMissingColumns=True)


def judge_probes(
    probes_df: DataFrame, thresholds: Mapping[str, int] = MAX_AGE_HOURS
) -> DataFrame:
    """Deduplicate probes and add a freshness ``status``. Feeds other than financials use the weather threshold."""
    threshold = (
        when(col("feed") == FINANCIALS, thresholds[FINANCIALS])
        .otherwise(thresholds[WEATHER])
        .alias("limit_hours")
    )
    deduped_df = probes_df.select(
        "probe_id", "table_name", "checked_at", "newest_at", threshold
    ).distinct()
    return with_freshness_status(deduped_df, col("checked_at"))


def detect_stalled_row_counts(
    probes_df: DataFrame, threshold_days: int = 2
) -> DataFrame:
    """Return the last row count per table and probe date, with the number of days since it changed."""
    daily_counts_df = (
        probes_df.filter(col("row_count").isNotNull())
        .groupBy("table_name", col("checked_at").cast("date").alias("check_date"))
        .agg(max_by("row_count", struct("checked_at", "probe_id")).alias("row_count"))
    )
    date_window = Window.partitionBy("table_name").orderBy("check_date")
    last_change_date = F.max(when(~col("delta").eqNullSafe(0), col("check_date"))).over(
        date_window
    )
    return (
        daily_counts_df.withColumn(
            "delta", try_subtract("row_count", lag("row_count").over(date_window))
        )
        .withColumn("unchanged_days", datediff("check_date", last_change_date))
        .withColumn("stalled", col("unchanged_days") >= threshold_days)
    )


def find_stale_periods(
    raw_weather_df: DataFrame,
    since: datetime,
    as_of: datetime,
    max_age_hours: int = MAX_AGE_HOURS[WEATHER],
) -> DataFrame:
    """Return the periods in which a location's latest import was more than ``max_age_hours`` old.

    Imports are grouped into time buckets as wide as the threshold. A longer gap cannot fit in one bucket,
    so each is reduced to its first and last import before the shuffle, regardless of polling frequency.
    """
    max_age_seconds = max_age_hours * SECONDS_PER_HOUR
    now = datetime_to_epoch_seconds(as_of)
    imported_at = col("imported_at")
    buckets_df = (
        raw_weather_df.filter(
            imported_at.between(datetime_to_epoch_seconds(since), now)
        )
        .groupBy("location_id", floor_div(imported_at, max_age_seconds).alias("slot"))
        .agg(F.min(imported_at).alias("first"), F.max(imported_at).alias("last"))
        .withColumn(
            "next",
            lead("first").over(Window.partitionBy("location_id").orderBy("slot")),
        )
    )
    stale_seconds = coalesce("next", lit(now)) - col("last") - max_age_seconds
    return buckets_df.filter(stale_seconds > 0).select(
        "location_id",
        from_epoch(col("last")).alias("last_import_at"),
        from_epoch(col("last") + max_age_seconds).alias("stale_from"),
        from_epoch(col("next")).alias("stale_until"),
        (stale_seconds / SECONDS_PER_HOUR).alias("stale_hours"),
    )
