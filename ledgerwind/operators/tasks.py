"""Outage detection and health metrics from the status events of scheduled tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from ledgerwind.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    hour_start,
    micros_between,
)
from ledgerwind.operators.ordering import total, with_balanced_running_aggregates

TASK_KEY = ["job_id", "task_id"]
EVENT_ORDER = ["ts", "event_id"]
SUCCESS = "success"
RETRY = "retry"
FAILURE = "failure"
UNKNOWN = "unknown"


def _count_status(status: str) -> Column:
    return count_if(col("status") == status)


def task_statuses(events: DataFrame) -> DataFrame:
    """Return deduplicated success, retry and failure events, with null job and task IDs set to 'unknown'."""
    filtered_df = events.filter(col("status").isin(SUCCESS, RETRY, FAILURE))
    return filtered_df.distinct().fillna(UNKNOWN, TASK_KEY)


def find_task_outages(events: DataFrame) -> DataFrame:
    """Group each task's consecutive failures and retries into outages and compute the time to recovery."""
    is_success = col("status") == SUCCESS
    statuses_df = task_statuses(events.select(*TASK_KEY, *EVENT_ORDER, "status"))
    # Gaps and islands: an outage's events and the success that ends it share the same count of prior successes.
    running_counts_df = with_balanced_running_aggregates(
        statuses_df, TASK_KEY, EVENT_ORDER, successes=total(is_success.cast("long"))
    )
    outages_df = running_counts_df.groupBy(
        *TASK_KEY, coalesce("successes", lit(0))
    ).agg(
        F.min(when(~is_success, struct(*EVENT_ORDER))).alias("first"),
        F.max(when(is_success, col("ts"))).alias("recovered_at"),
        _count_status(FAILURE).alias("failures"),
        _count_status(RETRY).alias("retries"),
    )
    minutes_to_recover = micros_between(col("first.ts"), col("recovered_at")) / float(
        SECONDS_PER_MINUTE * MICROS_PER_SECOND
    )
    return outages_df.filter(col("first").isNotNull()).select(
        col("first.event_id").alias("first_event_id"),
        *TASK_KEY,
        col("first.ts").alias("started_at"),
        "recovered_at",
        "failures",
        "retries",
        minutes_to_recover.alias("minutes_to_recover"),
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, since streaming deduplication has no map-side combine."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def task_health(events: DataFrame) -> DataFrame:
    """Count deduplicated events by status per job and clock hour. Supports batch and streaming DataFrames."""
    events = events.select("event_id", "job_id", "ts", "status")
    return (
        (_deduplicate_within_batches(events) if events.isStreaming else events)
        .dropDuplicates(["event_id"])
        .fillna(UNKNOWN, ["job_id"])
        .groupBy("job_id", hour_start(col("ts")).alias("hour_start"))
        .agg(
            count("*").alias("events"),
            _count_status(SUCCESS).alias("successes"),
            _count_status(RETRY).alias("retries"),
            _count_status(FAILURE).alias("failures"),
        )
    )
