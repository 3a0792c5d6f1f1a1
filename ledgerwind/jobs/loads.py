"""Load batches into warehouse tables. Batches are evaluated more than once, so materialize expensive ones first."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgerwind.frames import materialize
from ledgerwind.jobs.outcome import require_all_passed
from ledgerwind.operators import increments
from ledgerwind.operators.increments import RAW_HOUR_KEY
from ledgerwind.operators.models import (
    ANNUAL_KEY,
    fct_company_financials,
    stg_company_financials,
)
from ledgerwind.sources.tables import Table, conform_to_schema
from ledgerwind.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def append_new_rows(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    token: str | None = None,
    partitions: Sequence | None = None,
) -> DataFrame:
    """Append the rows whose key is not yet in the table and return them as stored.

    If the ``partitions`` covering the batch are known, pass them to avoid an extra scan of the batch.
    """
    existing_df = (
        table.read(near=batch)
        if partitions is None
        else table.read_partitions(partitions)
    )
    return table.append(increments.filter_new_rows(batch, existing_df, keys), token)


def overwrite_by_key(
    table: Table, batch: DataFrame, keys: Sequence[str], token: str | None = None
) -> None:
    """Atomically replace all existing rows for each key in ``batch``. The keys must determine the partition."""

    def merge_batch(existing_df: DataFrame) -> DataFrame:
        return increments.filter_by_batch_keys(
            existing_df, batch, keys, "left_anti"
        ).unionByName(conform_to_schema(batch, table.schema))

    if table.published and table.partition:
        partitions = table.partitions_of(batch)
        table.rewrite(partitions, merge_batch(table.read_partitions(partitions)), token)
    else:
        table.replace_partitions(merge_batch(table.read(near=batch)), token)


def append_new_weather(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append and return the forecast hours missing from the raw table, including late-arriving ones."""
    appended_df = append_new_rows(warehouse.raw_weather, batch, RAW_HOUR_KEY)
    log.info("Appended %d forecast hours", appended_df.count())
    return appended_df


def append_after_high_water_mark(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append the forecast hours after their location's high-water mark and return them with that mark."""
    table = warehouse.raw_weather
    new_df = materialize(increments.filter_after_high_water_mark(batch, table.read()))
    log.info(
        "Appended %d forecast hours",
        table.append(new_df.select(*table.schema.names)).count(),
    )
    return new_df


def append_and_reconcile(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append new forecast hours, then reconcile row counts to verify that the table grew by exactly that many."""
    table = warehouse.raw_weather
    batch = conform_to_schema(batch, table.schema)
    before_df = table.read()
    new_df = materialize(
        increments.filter_new_rows(batch, table.read(near=batch), RAW_HOUR_KEY)
    )
    table.append(new_df)
    report = materialize(
        increments.reconcile_load(before_df, batch, new_df, table.read(), "location_id")
    )
    return require_all_passed(
        report, "balanced", "locations did not grow by the rows that were due"
    )


def backfill_weather(
    warehouse: Warehouse, responses: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Backfill the missing hours in ``[start, end)`` from stored responses and return them."""
    return append_new_weather(
        warehouse, materialize(increments.get_backfill_hours(responses, start, end))
    )


def replace_company_snapshots(warehouse: Warehouse, records: DataFrame) -> None:
    """Overwrite the raw history of each company in ``records`` with the snapshot from its latest message.

    ``records`` are filing records with their ``run_id`` and their message's timestamp and position.
    """
    overwrite_by_key(
        warehouse.raw_financials,
        materialize(increments.get_latest_company_histories(records)),
        ["ticker"],
    )


def merge_annual_facts(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Atomically upsert filing records into the annual table. Return the changed keys with their ``action``."""
    table = warehouse.annual_facts
    source_df = materialize(fct_company_financials(stg_company_financials(records)))
    matched_df = increments.filter_by_batch_keys(
        table.read(near=source_df), source_df, ANNUAL_KEY, "left_semi"
    )
    changed_df = materialize(
        increments.merge_annual_facts(matched_df, source_df).filter(
            col("action") != "kept"
        )
    )
    overwrite_by_key(table, changed_df.drop("action"), ANNUAL_KEY)
    return changed_df.select(*ANNUAL_KEY, "action")
