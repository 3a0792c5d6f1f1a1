"""Write a topic's raw messages to a landing table, dropping duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerwind.jobs.quarantine import quarantine_messages
from ledgerwind.operators.messages import get_dead_letter_messages, inspect_messages
from ledgerwind.schemas import FINANCIALS, INT, LONG, MESSAGE, TEXT, WEATHER, schema
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import RAW, Warehouse, partition_by_week
from ledgerwind.streaming.drain import drain_stream, unseen_messages

_LANDING_SCHEMA = schema(MESSAGE, run_id=TEXT, fault=TEXT, records=INT)
_LANDING_SCHEMA_BY_FEED = {
    FINANCIALS: _LANDING_SCHEMA,
    WEATHER: schema(_LANDING_SCHEMA, location_id=LONG),
}


def landing_table(warehouse: Warehouse, feed: str) -> Table:
    """Return a feed's landing table, which stores each message with its record count or error reason."""
    return warehouse.table(
        RAW,
        f"{feed}_messages",
        _LANDING_SCHEMA_BY_FEED[feed],
        partition_by_week("sent_at"),
    )


def land_messages(warehouse: Warehouse, stream_df: DataFrame, feed: str) -> Table:
    """Drain ``stream_df`` into the feed's landing table, and return that table.

    Malformed messages are also quarantined, as are filing messages without a key, which cannot be assigned to a run.
    """
    landing = landing_table(warehouse, feed)

    def land_batch(batch_df: DataFrame, token: str) -> None:
        landed_df = landing.append(
            inspect_messages(unseen_messages(batch_df, landing)).select(
                *landing.schema.names
            ),
            token,
        )
        if feed == FINANCIALS:
            # Filter on the stored columns so that predicate pushdown skips row groups with only valid messages.
            landed_df = landed_df.filter(
                col("fault").isNotNull() | col("run_id").isNull()
            ).fillna("no_key", ["fault"])
        quarantine_messages(
            warehouse,
            get_dead_letter_messages(landed_df, feed),
            token,
            landing.partitions_written(token),
        )

    drain_stream(stream_df, land_batch, warehouse.stream_position(f"land_{feed}"))
    return landing
