"""Consume the forecast topic, where each message holds one forecast for one location."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ledgerwind.frames import materialize, spread
from ledgerwind.jobs.quarantine import quarantine_forecasts
from ledgerwind.jobs.refresh import refresh_weather
from ledgerwind.operators.gates import (
    admit_first_daily_batch,
    is_admitted,
    admit_non_empty_batches,
)
from ledgerwind.operators.increments import (
    RAW_HOUR_KEY,
    keep_first_forecasts,
    filter_new_rows,
)
from ledgerwind.operators.messages import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    deduplicate_messages,
    count_valid_records,
    is_valid_record,
    validate_forecast_records,
)
from ledgerwind.operators.models import fct_weather_hourly, stg_weather_hourly
from ledgerwind.schemas import (
    INT,
    LONG,
    MESSAGE_POSITION,
    RAW_WEATHER,
    TEXT,
    TIMESTAMP,
    schema,
)
from ledgerwind.session import meanwhile
from ledgerwind.sources.files import spooled
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import OPS, Warehouse, partition_by_week
from ledgerwind.streaming.drain import drain_in_order, drain_stream, unseen_messages

log = logging.getLogger(__name__)

_MESSAGE_LEDGER_SCHEMA = schema(
    MESSAGE_POSITION, location_id=LONG, sent_at=TIMESTAMP, records=INT, decision=TEXT
)


def message_ledger(warehouse: Warehouse) -> Table:
    """Return the table that records each consumed forecast message as admitted, skipped or empty."""
    return warehouse.table(
        OPS, "forecast_messages", _MESSAGE_LEDGER_SCHEMA, partition_by_week("sent_at")
    )


def stream_append_new(
    warehouse: Warehouse, stream_df: DataFrame, gated: bool = False
) -> int:
    """Drain the topic and append the hours missing from the raw table. Return the number of rows written.

    The first forecast for each hour is kept. With ``gated``, only each location's first message of a day is
    admitted. Rows are deduplicated against the table itself; a watermark would expire state and drop late data.
    """
    raw_table = warehouse.raw_weather
    ledger = message_ledger(warehouse)

    def load_batch(batch_df: DataFrame, token: str) -> None:
        with (
            spooled(
                validate_forecast_records(unseen_messages(batch_df, ledger))
            ) as validated_df,
            meanwhile(
                warehouse.spark, quarantine_forecasts, warehouse, validated_df, token
            ),
        ):
            messages_df, records_df = materialize(
                count_valid_records(validated_df)
            ), validated_df.filter(is_valid_record())
            existing_df = raw_table.read(near=records_df)
            if gated:
                decisions_df = materialize(
                    admit_first_daily_batch(
                        messages_df,
                        ["location_id"],
                        ARRIVAL_ORDER,
                        ledger.read(near=messages_df),
                    )
                )
                records_df = records_df.join(
                    decisions_df.filter(is_admitted()), POSITION_COLUMNS, "left_semi"
                )
            else:
                decisions_df = admit_non_empty_batches(messages_df)
            deduplicated_df = keep_first_forecasts(spread(records_df, RAW_HOUR_KEY))
            raw_table.append(
                filter_new_rows(
                    deduplicated_df.select(*RAW_WEATHER.names),
                    existing_df,
                    RAW_HOUR_KEY,
                ),
                token,
            )
        # Write the ledger last so that a micro-batch retried before this point makes the same decisions.
        ledger.append(decisions_df, token)

    version_before = raw_table.version()
    drain_in_order(
        stream_df,
        ARRIVAL_ORDER,
        load_batch,
        warehouse.stream_position("append_forecasts"),
    )
    rows_written = raw_table.written_since(version_before).count()
    log.info("Appended %d forecast hours", rows_written)
    return rows_written


def consume_forecasts(warehouse: Warehouse, stream_df: DataFrame) -> DataFrame:
    """Load one forecast per location and day, then refresh the models and tests. Return one row per model."""
    stream_append_new(warehouse, stream_df, gated=True)
    return refresh_weather(warehouse)


def stream_upsert(warehouse: Warehouse, stream_df: DataFrame) -> None:
    """Drain the topic and upsert directly into the hourly mart, keeping the latest import for each hour.

    Only the weekly partitions affected by a micro-batch are read and rewritten. This bypasses the raw table,
    so do not combine it with ``consume_forecasts``, whose refresh can overwrite the upserted rows.
    """
    mart = warehouse.hourly_weather

    def upsert_batch(batch_df: DataFrame, token: str) -> None:
        with spooled(
            validate_forecast_records(deduplicate_messages(batch_df))
        ) as validated_df:
            quarantine_forecasts(warehouse, validated_df, token)
            incoming_df = stg_weather_hourly(validated_df.filter(is_valid_record()))
            mart.replace_partitions(
                fct_weather_hourly(
                    mart.read(near=incoming_df).unionByName(incoming_df)
                ),
                token,
            )

    drain_stream(stream_df, upsert_batch, warehouse.stream_position("upsert_forecasts"))
