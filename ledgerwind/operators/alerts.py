"""Build alerts from the task status log and from freshness probes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ledgerwind.frames import skew_safe_join, materialize
from ledgerwind.operators.cooldown import (
    COOLDOWN_MINUTES,
    LATE,
    RECOVERED,
    SENT,
    SUPPRESSED,
    apply_cooldown,
    throttle_alerts,
)
from ledgerwind.operators.freshness import FRESH, NO_DATA, judge_probes
from ledgerwind.operators.tasks import (
    EVENT_ORDER,
    FAILURE,
    SUCCESS,
    TASK_KEY,
    task_statuses,
)
from ledgerwind.schemas import LONG, TEXT, TIMESTAMP, schema

ACTIONS = [SENT, SUPPRESSED, RECOVERED, LATE]
TASK_ALERT_COLUMNS = ["event_id", *TASK_KEY, "ts", "status"]


@dataclass(frozen=True)
class EventLogSpec:
    """Describes an event log with a ``status`` column. ``sequence`` names an id that increases in arrival order."""

    keys: tuple[str, ...]
    time: str
    sequence: str
    healthy_status: str

    def trouble(self) -> Column:
        """Return a predicate for unhealthy events, which call for an alert."""
        return col("status") != self.healthy_status

    def state_schema(self) -> StructType:
        """Return the per-key state schema: the fields needed to classify later events, plus running action counts."""
        state_fields = schema(
            last_id=LONG, last_at=TIMESTAMP, status=TEXT, open_alert_at=TIMESTAMP
        )
        return schema(
            schema(**dict.fromkeys(self.keys, TEXT)),
            state_fields,
            **dict.fromkeys(ACTIONS, LONG),
        )


TASK_LOG_SPEC = EventLogSpec(tuple(TASK_KEY), *EVENT_ORDER, healthy_status=SUCCESS)
PROBE_LOG_SPEC = EventLogSpec(
    ("table_name",), "checked_at", "probe_id", healthy_status=FRESH
)


def format_task_message() -> Column:
    """Return the message for a sent task alert or a recovery, or null for any other action."""
    task = format_string("Task %s of job %s", "task_id", "job_id")
    is_sent = col("action") == SENT
    event_time = col("ts").cast("string")
    error = coalesce("error", lit("no error was recorded"))
    attempt = coalesce(col("try_number").cast("string"), lit("?"))
    return (
        when(
            col("action") == RECOVERED,
            format_string("%s succeeded again at %s", task, event_time),
        )
        .when(
            is_sent & (col("status") == FAILURE),
            format_string("%s failed at %s: %s", task, event_time, error),
        )
        .when(
            is_sent,
            format_string(
                "%s is retrying at %s, attempt %s", task, event_time, attempt
            ),
        )
    )


def format_staleness_message(table_col: str) -> Column:
    """Return the message for a sent staleness alert or a recovery, for the table named in column ``table_col``."""
    is_sent = col("action") == SENT
    newest_at = col("newest_at").cast("string")
    age = format_string("%.1f h ago (limit %d h)", "age_hours", "limit_hours")
    return (
        when(
            col("action") == RECOVERED,
            format_string("%s is fresh again, with data from %s", table_col, newest_at),
        )
        .when(
            is_sent & (col("status") == NO_DATA),
            format_string("%s holds no data", table_col),
        )
        .when(
            is_sent,
            format_string(
                "%s is stale: its newest data is from %s, %s", table_col, newest_at, age
            ),
        )
    )


def throttle_task_alerts(
    events: DataFrame, minutes: int = COOLDOWN_MINUTES
) -> DataFrame:
    """Keep at most one failure or retry per task and cooldown period, ignoring any successes in between."""
    unhealthy_events = task_statuses(events.filter(TASK_LOG_SPEC.trouble())).select(
        *TASK_ALERT_COLUMNS
    )
    return throttle_alerts(unhealthy_events, TASK_KEY, EVENT_ORDER, minutes)


def build_task_alerts(events: DataFrame, minutes: int = COOLDOWN_MINUTES) -> DataFrame:
    """Return sent, suppressed and recovery alerts. A task's failures and retries share one cooldown."""
    classified = _classify_events(task_statuses(events), TASK_LOG_SPEC, minutes)
    return classified.select(
        *TASK_ALERT_COLUMNS, "action", format_task_message().alias("message")
    )


def build_staleness_alerts(
    probes: DataFrame, minutes: int = COOLDOWN_MINUTES
) -> DataFrame:
    """Return sent, suppressed and recovery alerts for tables that successive probes found stale or empty."""
    classified = _classify_events(judge_probes(probes), PROBE_LOG_SPEC, minutes)
    return classified.select(
        "probe_id", "table_name", "checked_at", "age_hours", "status", "action"
    )


def _classify_events(events: DataFrame, spec: EventLogSpec, minutes: int) -> DataFrame:
    classified = apply_cooldown(
        events, spec.keys, [spec.time, spec.sequence], spec.trouble(), minutes
    )
    return classified.filter(col("action").isNotNull())


def classify_new_events(
    events: DataFrame,
    state: DataFrame,
    spec: EventLogSpec,
    minutes: int = COOLDOWN_MINUTES,
) -> DataFrame:
    """Add an ``action`` to each event. The events must be deduplicated and have arrived after ``state`` was saved.

    An event is 'late', and does not affect alerting, if its event time precedes that of an earlier arrival, or if it
    is delivered after its key has already advanced to a higher id.
    """
    time = col(spec.time)
    sequence = col(spec.sequence)
    events_with_state = skew_safe_join(
        events, state.select(*spec.keys, "last_id", "last_at"), spec.keys
    )
    is_late = ((sequence < col("last_id")) | (time < col("last_at"))).eqNullSafe(True)
    new_events = events_with_state.select(*events.columns, is_late.alias("_late"))

    # Replay each open alert as an event with a null id, so it sorts before all other events.
    open_alerts = state.filter(col("open_alert_at").isNotNull()).select(
        *spec.keys,
        col("open_alert_at").alias(spec.time),
        "status",
        lit(False).alias("_late"),
    )
    all_events = materialize(
        new_events.unionByName(open_alerts, allowMissingColumns=True)
    )
    classified = apply_cooldown(
        all_events,
        [*spec.keys, "_late"],
        [spec.sequence, spec.time],
        spec.trouble(),
        minutes,
        spec.time,
    )
    action = when(col("_late"), LATE).otherwise(col("action")).alias("action")
    return classified.filter(sequence.isNotNull()).select(*events.columns, action)


def update_alert_state(
    state: DataFrame, classified: DataFrame, spec: EventLogSpec
) -> DataFrame:
    """Merge the output of ``classify_new_events`` into ``state``. Keys never expire, as a recovery may be pending."""
    action = col("action")
    changes = classified.select(
        *spec.keys,
        col(spec.sequence).alias("last_id"),
        when(~action.eqNullSafe(LATE), col(spec.time)).alias("last_at"),
        "status",
        when(action == SENT, col(spec.time)).alias("open_alert_at"),
        *(action.eqNullSafe(name).cast("long").alias(name) for name in ACTIONS),
    )
    merged = (
        state.unionByName(changes)
        .groupBy(*spec.keys)
        .agg(
            F.max("last_id").alias("last_id"),
            F.max("last_at").alias("last_at"),
            max_by("status", struct("last_at", "last_id")).alias("status"),
            F.max("open_alert_at").alias("open_alert_at"),
            *(F.sum(name).alias(name) for name in ACTIONS),
        )
    )
    return merged.withColumn(
        "open_alert_at", when(spec.trouble(), col("open_alert_at"))
    )
