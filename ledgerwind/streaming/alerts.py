"""Raise, suppress and resolve alerts from event streams.

State is stored in a table with one row per key, and each micro-batch goes through the batch cooldown operator.
A stateful streaming operator would send all events for a hot key to a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerwind.frames import materialize
from ledgerwind.operators.alerts import (
    PROBE_LOG_SPEC,
    TASK_LOG_SPEC,
    EventLogSpec,
    update_alert_state,
    classify_new_events,
    format_staleness_message,
    format_task_message,
)
from ledgerwind.operators.cooldown import COOLDOWN_MINUTES
from ledgerwind.operators.freshness import judge_probes
from ledgerwind.operators.increments import filter_new_rows
from ledgerwind.operators.tasks import task_statuses
from ledgerwind.schemas import LONG, TEXT, TIMESTAMP, schema
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import OPS, Warehouse, partition_by_week
from ledgerwind.streaming.drain import drain_in_order

_ALERT_DECISION_SCHEMA = schema(status=TEXT, action=TEXT, message=TEXT)
_TASK_ALERT_SCHEMA = schema(
    schema(event_id=LONG, job_id=TEXT, task_id=TEXT, ts=TIMESTAMP),
    _ALERT_DECISION_SCHEMA,
)
_STALENESS_ALERT_SCHEMA = schema(
    schema(probe_id=LONG, table_name=TEXT, checked_at=TIMESTAMP), _ALERT_DECISION_SCHEMA
)


def task_alert_log(warehouse: Warehouse) -> Table:
    """Return the log of task events classified as sent, suppressed, recovered or late."""
    return warehouse.table(OPS, "task_alerts", _TASK_ALERT_SCHEMA)


def task_alert_state(warehouse: Warehouse) -> Table:
    """Return the state table with each task's open alert and counts."""
    return warehouse.table(OPS, "task_alert_state", TASK_LOG_SPEC.state_schema())


def staleness_alert_log(warehouse: Warehouse) -> Table:
    """Return the log of sent staleness alerts and recoveries."""
    return warehouse.table(OPS, "staleness_alerts", _STALENESS_ALERT_SCHEMA)


def staleness_alert_state(warehouse: Warehouse) -> Table:
    """Return the state table with each monitored table's last status, open alert and counts."""
    return warehouse.table(OPS, "staleness_alert_state", PROBE_LOG_SPEC.state_schema())


def stream_task_alerts(
    warehouse: Warehouse, events: DataFrame, minutes: int = COOLDOWN_MINUTES
) -> None:
    """Drain the task status stream in ``event_id`` order into the task alert log."""

    def build_alerts(classified_df: DataFrame) -> DataFrame:
        return classified_df.filter(col("action").isNotNull()).withColumn(
            "message", format_task_message()
        )

    alert_log = task_alert_log(warehouse)
    state_table = task_alert_state(warehouse)
    handler = _make_batch_handler(
        warehouse,
        alert_log,
        state_table,
        TASK_LOG_SPEC,
        task_statuses,
        build_alerts,
        minutes,
    )
    drain_in_order(
        events,
        [TASK_LOG_SPEC.sequence],
        handler,
        warehouse.stream_position("task_alerts"),
    )


def stream_staleness_alerts(
    warehouse: Warehouse, probes: DataFrame, minutes: int = COOLDOWN_MINUTES
) -> None:
    """Drain the probe stream in ``probe_id`` order into the staleness alert log."""

    def build_alerts(classified_df: DataFrame) -> DataFrame:
        return classified_df.withColumn(
            "message", format_staleness_message("table_name")
        ).filter(col("message").isNotNull())

    alert_log = staleness_alert_log(warehouse)
    state_table = staleness_alert_state(warehouse)
    handler = _make_batch_handler(
        warehouse,
        alert_log,
        state_table,
        PROBE_LOG_SPEC,
        judge_probes,
        build_alerts,
        minutes,
    )
    drain_in_order(
        probes,
        [PROBE_LOG_SPEC.sequence],
        handler,
        warehouse.stream_position("staleness_alerts"),
    )


def _make_batch_handler(
    warehouse: Warehouse,
    alert_log: Table,
    state_table: Table,
    spec: EventLogSpec,
    prepare_events: Callable[[DataFrame], DataFrame],
    build_alerts: Callable[[DataFrame], DataFrame],
    minutes: int,
) -> Callable[[DataFrame, str], None]:
    seen_schema = schema(**{spec.sequence: LONG, spec.time: TIMESTAMP}, step=TEXT)
    seen_table = warehouse.table(
        OPS, f"seen_{spec.sequence}s", seen_schema, partition_by_week(spec.time)
    )

    def handle_batch(batch_df: DataFrame, token: str) -> None:
        state_df = state_table.read()
        seen_df = seen_table.read(near=batch_df).filter(col("step") != token)
        classified_df = materialize(
            classify_new_events(
                filter_new_rows(prepare_events(batch_df), seen_df, [spec.sequence]),
                state_df,
                spec,
                minutes,
            )
        )
        alert_log.append(
            build_alerts(classified_df).select(*alert_log.schema.names), token
        )
        seen_table.append(
            classified_df.select(spec.sequence, spec.time, lit(token).alias("step")),
            token,
        )
        # Write the state last so that a micro-batch retried before this point makes the same decisions.
        state_table.replace(update_alert_state(state_df, classified_df, spec), token)

    return handle_batch
