"""Time series analysis of hourly weather data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sort_array,
    when,
)

from ledgerwind.functions.casts import finite_or_null
from ledgerwind.functions.times import (
    SECONDS_PER_HOUR,
    SECONDS_PER_WEEK,
    epoch_seconds,
    floor_div,
    from_epoch,
    is_valid_epoch,
    datetime_to_epoch_seconds,
)
from ledgerwind.operators.models import HOURLY_KEY
from ledgerwind.operators.ordering import (
    highest,
    lowest,
    total,
    with_rolling_aggregates,
)


def aggregate_daily_weather(hourly_df: DataFrame) -> DataFrame:
    """Compute hour and reading counts and the min, max and mean temperature per location and day."""
    return hourly_df.groupBy(
        "location_id", col("observation_time").cast("date").alias("observation_date")
    ).agg(
        count("*").alias("hours"),
        count("temperature_f").alias("readings"),
        F.min("temperature_f").alias("min_f"),
        F.max("temperature_f").alias("max_f"),
        F.round(avg("temperature_f"), 6).alias("mean_f"),
    )


def compute_rolling_extremes(hourly_df: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute each row's reading count and min and max temperature over the trailing ``window_hours``, inclusive."""
    temperature = col("temperature_f")
    aggregates = {
        "readings": total(temperature.isNotNull().cast("long")),
        f"min_{window_hours}h": lowest(temperature),
        f"max_{window_hours}h": highest(temperature),
    }
    observation_epoch = epoch_seconds(col("observation_time"))
    return with_rolling_aggregates(
        hourly_df.select(*HOURLY_KEY, temperature),
        ["location_id"],
        observation_epoch,
        window_hours * SECONDS_PER_HOUR,
        **aggregates,
    )


def compute_hourly_changes(hourly_df: DataFrame) -> DataFrame:
    """Return the readings that have a reading exactly one hour earlier, with the difference as ``change_f``.

    The window is partitioned by location, week and offset within the hour. The last hour of each week is
    also copied into the next week's partition, where it has no previous row and so is not output twice.
    """
    observation_epoch = col("second")
    readings_df = (
        hourly_df.filter(col("temperature_f").isNotNull())
        .select(
            *HOURLY_KEY,
            "temperature_f",
            epoch_seconds(col("observation_time")).alias("second"),
        )
        .withColumn(
            "week",
            explode(
                sequence(
                    floor_div(observation_epoch, SECONDS_PER_WEEK),
                    floor_div(observation_epoch + SECONDS_PER_HOUR, SECONDS_PER_WEEK),
                )
            ),
        )
        .withColumn("offset", pmod(observation_epoch, lit(SECONDS_PER_HOUR)))
    )
    series_window = Window.partitionBy("location_id", "week", "offset").orderBy(
        observation_epoch
    )
    is_consecutive = (
        observation_epoch - lag(observation_epoch).over(series_window)
        == SECONDS_PER_HOUR
    )
    change = when(
        is_consecutive, col("temperature_f") - lag("temperature_f").over(series_window)
    )
    return readings_df.select(
        *HOURLY_KEY, "temperature_f", change.alias("change_f")
    ).filter(col("change_f").isNotNull())


def find_weather_gaps(
    locations_df: DataFrame, raw_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Find each location's ranges of consecutive missing hours from ``start`` (inclusive) to ``end`` (exclusive).

    Each location's hours are collected into a set, whose size is bounded by the number of hours in the range.
    """
    start_epoch = datetime_to_epoch_seconds(start)
    end_epoch = datetime_to_epoch_seconds(end)
    if start_epoch % SECONDS_PER_HOUR or end_epoch % SECONDS_PER_HOUR:
        raise ValueError("The range must start and end on whole hours.")
    time = col("time")
    in_range_df = raw_df.filter(
        (time >= start_epoch) & (time < end_epoch) & (time % SECONDS_PER_HOUR == 0)
    )
    observed_hours_df = in_range_df.groupBy("location_id").agg(
        sort_array(collect_set(time)).alias("hours")
    )

    hours = coalesce("hours", array().cast("array<bigint>"))
    adjacent_pairs = arrays_zip(
        array_prepend(hours, lit(start_epoch - SECONDS_PER_HOUR).cast("long")).alias(
            "before"
        ),
        array_append(hours, lit(end_epoch).cast("long")).alias("after"),
    )
    prev_hour = col("before")
    next_hour = col("after")
    return (
        locations_df.select("location_id")
        .join(observed_hours_df, "location_id", "left")
        .select("location_id", inline(adjacent_pairs))
        .filter(next_hour - prev_hour > SECONDS_PER_HOUR)
        .select(
            "location_id",
            from_epoch(prev_hour + SECONDS_PER_HOUR).alias("first_missing"),
            from_epoch(next_hour - SECONDS_PER_HOUR).alias("last_missing"),
            (floor_div(next_hour - prev_hour, SECONDS_PER_HOUR) - 1).alias(
                "missing_hours"
            ),
        )
    )


def compute_forecast_revisions(raw_df: DataFrame) -> DataFrame:
    """Compute the temperature change from the first to the latest import for each hour imported more than once."""
    valid_df = raw_df.filter(
        is_valid_epoch(col("time"))
        & is_valid_epoch(col("imported_at"))
        & finite_or_null(col("temperature_2m")).isNotNull()
    )
    imports_df = valid_df.groupBy("location_id", "time", "imported_at").agg(
        F.min("temperature_2m").alias("temperature")
    )
    return (
        imports_df.groupBy("location_id", "time")
        .agg(
            count("*").alias("imports"),
            F.min("imported_at").alias("first_import"),
            F.max("imported_at").alias("last_import"),
            min_by("temperature", "imported_at").alias("first_f"),
            max_by("temperature", "imported_at").alias("last_f"),
        )
        .filter(col("imports") > 1)
        .select(
            "location_id",
            from_epoch(col("time")).alias("observation_time"),
            "imports",
            from_epoch(col("first_import")).alias("first_imported_at"),
            from_epoch(col("last_import")).alias("last_imported_at"),
            "first_f",
            "last_f",
            (col("last_f") - col("first_f")).alias("revision_f"),
        )
    )
