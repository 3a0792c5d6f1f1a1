"""Incremental loads: compute the changes a new batch makes to a target table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from ledgerwind.frames import (
    with_join_hint,
    skew_safe_join,
    with_columns_evaluated_once,
    materialize,
    union_batches,
)
from ledgerwind.functions.times import (
    is_valid_epoch,
    iso_to_epoch,
    datetime_to_epoch_seconds,
)
from ledgerwind.operators.forecasts import flatten_forecast
from ledgerwind.operators.messages import ARRIVAL_ORDER
from ledgerwind.operators.models import ANNUAL_KEY, fct_weather_hourly, filing_order
from ledgerwind.operators.ordering import keep_first_per_key
from ledgerwind.operators.responses import parse_forecast_responses
from ledgerwind.schemas import RAW_WEATHER

RAW_HOUR_KEY = ["location_id", "time"]


def filter_new_rows(
    batch_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``target_df``. Duplicates within the batch are kept."""
    # Force a sort-merge join: the target keys grow without bound, so never broadcast them even if the files look small.
    target_keys_df = target_df.select(*keys).distinct().hint("merge")
    return batch_df.join(target_keys_df, list(keys), "left_anti").select(
        *batch_df.columns
    )


def filter_by_batch_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Return the target rows whose key is ('left_semi') or is not ('left_anti') in ``batch_df``. The join is null-safe.

    The target is not shuffled as long as the batch's key set is small enough to broadcast.
    """
    join_key = struct(*keys).alias("_key")
    return skew_safe_join(
        target_df.select("*", join_key),
        batch_df.select(join_key).distinct(),
        ["_key"],
        how,
    ).drop("_key")


def keep_first_forecasts(records_df: DataFrame) -> DataFrame:
    """Keep the records from the earliest message for each location and hour.

    Loading the result as one batch is equivalent to loading the messages sequentially.
    """
    return keep_first_per_key(records_df, RAW_HOUR_KEY, ARRIVAL_ORDER, ties=True)


def merge_hourly_facts(target_df: DataFrame, new_rows_df: DataFrame) -> DataFrame:
    """Merge the newly staged rows in ``new_rows_df`` into the existing hourly facts in ``target_df``.

    A superseded import can never be selected again, so older staged rows are not needed.
    Facts before a location's earliest new hour cannot have changed, so they are carried over without a sort.
    """
    # Null locations are grouped with location 0, which at worst recomputes some unchanged hours.
    location_key = coalesce("location_id", lit(0)).alias("_place")
    start_times_df = with_join_hint(
        materialize(
            new_rows_df.groupBy(location_key).agg(
                F.min("observation_time").alias("_start")
            )
        )
    )
    needs_recompute = (col("observation_time") >= col("_start")).eqNullSafe(True)

    def filter_target(condition: Column) -> DataFrame:
        return (
            target_df.select("*", location_key)
            .join(start_times_df, "_place", "left")
            .filter(condition)
            .select(*target_df.columns)
        )

    return filter_target(~needs_recompute).unionByName(
        fct_weather_hourly(
            materialize(filter_target(needs_recompute).unionByName(new_rows_df))
        )
    )


def filter_after_high_water_mark(
    batch_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Keep batch rows later than their location's latest stored hour, which is added as ``high_water_mark``."""
    valid_df = target_df.filter(is_valid_epoch(col("time")))
    high_water_marks_df = valid_df.groupBy("location_id").agg(
        F.max("time").alias("high_water_mark")
    )
    high_water_mark = col("high_water_mark")
    joined_df = skew_safe_join(batch_df, high_water_marks_df, ["location_id"])
    return joined_df.filter(
        high_water_mark.isNull() | (col("time") > high_water_mark)
    ).select(*batch_df.columns, high_water_mark)


def get_backfill_hours(
    responses_df: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the latest recorded forecast per location and hour in ``[start, end)``, in the raw table's schema."""
    records_df = flatten_forecast(
        parse_forecast_responses(responses_df),
        ["location_id", "fetched_at", "response_id"],
    )
    epoch_df = with_columns_evaluated_once(records_df, time=iso_to_epoch(col("time")))
    in_range_df = epoch_df.filter(
        (col("time") >= datetime_to_epoch_seconds(start))
        & (col("time") < datetime_to_epoch_seconds(end))
    )
    latest_first = [
        desc("fetched_at"),
        desc("response_id"),
        asc_nulls_last("temperature_2m"),
    ]
    latest_df = keep_first_per_key(in_range_df, RAW_HOUR_KEY, latest_first)
    return latest_df.withColumn("imported_at", iso_to_epoch(col("imported_at"))).select(
        *RAW_WEATHER.names
    )


def reconcile_load(
    before_df: DataFrame,
    batch_df: DataFrame,
    new_rows_df: DataFrame,
    after_df: DataFrame,
    key: str,
) -> DataFrame:
    """Reconcile row counts per key, checking that the table grew by exactly the number of rows in ``new_rows_df``."""
    stages = {
        "rows_before": before_df,
        "batch_rows": batch_df,
        "new_rows": new_rows_df,
        "rows_after": after_df,
    }
    tagged_df = union_batches(
        df.select(key, lit(index).alias("stage"))
        for index, df in enumerate(stages.values())
    )
    counts = (
        count_if(col("stage") == index).alias(name) for index, name in enumerate(stages)
    )
    is_balanced = col("rows_after") - col("rows_before") == col("new_rows")
    return tagged_df.groupBy(key).agg(*counts).withColumn("balanced", is_balanced)


def get_latest_company_histories(records_df: DataFrame) -> DataFrame:
    """Return each ticker's records from the latest message that contains that ticker."""
    valid_df = records_df.filter(col("ticker").isNotNull())
    return keep_first_per_key(
        valid_df, ["ticker"], [desc(name) for name in ARRIVAL_ORDER], ties=True
    ).drop(*ARRIVAL_ORDER)


def merge_annual_facts(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert annual facts and add the ``action`` taken: 'inserted', 'updated' or 'kept'.

    Keys must be unique within each input. The later filing takes precedence; an exact tie keeps the target row.
    """
    combined_df = target_df.withColumn("_incoming", lit(False)).unionByName(
        source_df.withColumn("_incoming", lit(True))
    )
    is_matched = count("*").over(Window.partitionBy(*ANNUAL_KEY)) > 1
    action = (
        when(~col("_incoming"), "kept")
        .when(is_matched, "updated")
        .otherwise("inserted")
    )
    order_by = [*filing_order(combined_df), "_incoming"]
    return keep_first_per_key(
        combined_df.withColumn("action", action), ANNUAL_KEY, order_by
    ).drop("_incoming")
