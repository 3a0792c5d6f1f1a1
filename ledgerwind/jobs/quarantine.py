"""Quarantine (dead-letter) tables that store invalid data with its failure reason so that loads can continue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerwind.jobs.loads import append_new_rows
from ledgerwind.operators.messages import (
    POSITION_COLUMNS,
    get_invalid_records,
    get_dead_letter_messages,
)
from ledgerwind.operators.responses import is_valid
from ledgerwind.schemas import (
    BYTES,
    INT,
    LONG,
    MESSAGE_POSITION,
    TEXT,
    TIMESTAMP,
    WEATHER,
    schema,
)
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import OPS, Warehouse, partition_by_week

_PAGE_SCHEMA = schema(page_id=LONG, fetched_at=TIMESTAMP, reason=TEXT)
_RESPONSE_SCHEMA = schema(
    feed=TEXT,
    response_id=LONG,
    fetched_at=TIMESTAMP,
    reason=TEXT,
    status_code=INT,
    body_start=TEXT,
)
_FAILURE_DETAILS_SCHEMA = schema(
    sent_at=TIMESTAMP, reason=TEXT, value_bytes=LONG, msg_key=BYTES, msg_value=BYTES
)
_MESSAGE_SCHEMA = schema(schema(feed=TEXT), MESSAGE_POSITION, _FAILURE_DETAILS_SCHEMA)
_RECORD_SCHEMA = schema(
    MESSAGE_POSITION,
    position=INT,
    location_id=LONG,
    sent_at=TIMESTAMP,
    bad_field=TEXT,
    record=TEXT,
)


def page_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of directory pages that could not be parsed."""
    return warehouse.table(OPS, "quarantined_pages", _PAGE_SCHEMA)


def response_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of provider responses that failed structural validation."""
    return warehouse.table(OPS, "quarantined_responses", _RESPONSE_SCHEMA)


def message_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of messages that failed to load, with their original key and value bytes."""
    return warehouse.table(
        OPS, "quarantined_messages", _MESSAGE_SCHEMA, partition_by_week("sent_at")
    )


def record_quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid records from otherwise parseable forecast messages."""
    return warehouse.table(
        OPS, "quarantined_records", _RECORD_SCHEMA, partition_by_week("sent_at")
    )


def quarantine_pages(
    warehouse: Warehouse, unreadable: DataFrame, token: str | None = None
) -> None:
    """Idempotently quarantine unreadable directory pages."""
    append_new_rows(page_quarantine_table(warehouse), unreadable, ["page_id"], token)


def quarantine_responses(
    warehouse: Warehouse, validated_df: DataFrame, feed: str, token: str | None = None
) -> None:
    """Idempotently quarantine the responses in ``validated_df`` that failed validation."""
    invalid_df = validated_df.filter(~is_valid()).withColumns(
        {"feed": lit(feed), "reason": col("verdict")}
    )
    append_new_rows(
        response_quarantine_table(warehouse),
        invalid_df.select(*_RESPONSE_SCHEMA.names),
        ["feed", "response_id"],
        token,
    )


def quarantine_messages(
    warehouse: Warehouse,
    dead_letter_df: DataFrame,
    token: str | None = None,
    week_partitions: Sequence | None = None,
) -> None:
    """Idempotently quarantine rows from ``get_dead_letter_messages``. Pass the ``week_partitions`` covering them, if known."""
    append_new_rows(
        message_quarantine_table(warehouse),
        dead_letter_df,
        ["feed", *POSITION_COLUMNS],
        token,
        week_partitions,
    )


def quarantine_forecasts(
    warehouse: Warehouse, validated_df: DataFrame, token: str | None = None
) -> None:
    """Idempotently quarantine the unreadable forecast messages and invalid records in ``validated_df``."""
    quarantine_messages(
        warehouse, get_dead_letter_messages(validated_df, WEATHER), token
    )
    append_new_rows(
        record_quarantine_table(warehouse),
        get_invalid_records(validated_df),
        [*POSITION_COLUMNS, "position"],
        token,
    )
