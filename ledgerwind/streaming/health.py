"""Keep hourly counts of task events up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwind.frames import materialize
from ledgerwind.jobs.loads import overwrite_by_key
from ledgerwind.operators.tasks import task_health
from ledgerwind.schemas import LONG, TEXT, TIMESTAMP, schema
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import OPS, Warehouse, partition_by_week
from ledgerwind.streaming.drain import drain_stream

_TASK_HEALTH_SCHEMA = schema(
    job_id=TEXT,
    hour_start=TIMESTAMP,
    events=LONG,
    successes=LONG,
    retries=LONG,
    failures=LONG,
)


def task_health_table(warehouse: Warehouse) -> Table:
    """Return the table of event counts per job and hour, by status."""
    return warehouse.table(
        OPS, "task_health", _TASK_HEALTH_SCHEMA, partition_by_week("hour_start")
    )


def stream_task_health(warehouse: Warehouse, events: DataFrame) -> None:
    """Drain the status stream and upsert the hourly counts that changed.

    Duplicate and late events must be counted correctly regardless of age, so no watermark is used.
    Unless the session configures another state store, state is kept in RocksDB, bounded by disk rather than memory.
    """
    table = task_health_table(warehouse)

    def upsert_batch(updates_df: DataFrame, token: str) -> None:
        overwrite_by_key(
            table, materialize(updates_df), ["job_id", "hour_start"], token
        )

    drain_stream(
        task_health(events),
        upsert_batch,
        warehouse.stream_position("task_health"),
        output_mode="update",
    )
