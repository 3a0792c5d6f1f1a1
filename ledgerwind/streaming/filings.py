"""Consume the filings topic, where each run publishes a full snapshot as multiple messages with the same key."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, lit

from ledgerwind.frames import materialize
from ledgerwind.jobs.refresh import refresh_financials
from ledgerwind.operators.gates import (
    admit_first_daily_batch,
    is_admitted,
    merge_run_batches,
    admit_non_empty_batches,
    summarize_run_batches,
)
from ledgerwind.operators.messages import decode_filings
from ledgerwind.schemas import FINANCIALS, LONG, TEXT, TIMESTAMP, schema
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import OPS, Warehouse
from ledgerwind.streaming.landing import land_messages

log = logging.getLogger(__name__)

BATCH_ORDER = ["opened_at", "run_id"]
_BATCH_LEDGER_SCHEMA = schema(
    run_id=TEXT, messages=LONG, records=LONG, opened_at=TIMESTAMP, decision=TEXT
)


def batch_ledger(warehouse: Warehouse) -> Table:
    """Return the table that records each run seen on the topic as admitted, skipped or empty."""
    return warehouse.table(OPS, "filing_batches", _BATCH_LEDGER_SCHEMA)


def stream_replace(
    warehouse: Warehouse, stream_df: DataFrame, gated: bool = False
) -> int:
    """Drain the topic and overwrite the raw table with the latest snapshot. Return the rows written, 0 if unchanged.

    With ``gated``, only the first snapshot of each day is admitted. A snapshot may span micro-batches
    and drains, so messages are landed first, and the table is then replaced atomically with all landed
    records of that run. A drain reads only the new messages and the weekly partitions since that run started.
    """
    landing = land_messages(warehouse, stream_df, FINANCIALS)
    ledger = batch_ledger(warehouse)
    landing_version = landing.version()
    processed_version = next(
        (
            version
            for version in range(landing_version, 0, -1)
            if ledger.has(f"landing-{version}")
        ),
        0,
    )
    if processed_version == landing_version:
        return 0
    if landing.only_grew_since(processed_version):
        batches_df = merge_run_batches(
            ledger.read().drop("decision"),
            summarize_run_batches(landing.written_since(processed_version)),
        )
    else:
        batches_df = summarize_run_batches(landing.read())
    decisions_df = (
        admit_first_daily_batch(materialize(batches_df), [], BATCH_ORDER)
        if gated
        else admit_non_empty_batches(materialize(batches_df))
    )

    token = f"landing-{landing_version}"
    latest_run = _get_latest_admitted_run(decisions_df)
    rows_written = 0
    if latest_run is not None and latest_run != _get_latest_admitted_run(ledger.read()):
        run_start_df = warehouse.spark.range(1).select(
            lit(latest_run.opened_at).cast(TIMESTAMP).alias("sent_at")
        )
        messages_df = landing.read(near=run_start_df, onward=True).filter(
            col("run_id") == latest_run.run_id
        )
        warehouse.raw_financials.replace(
            decode_filings(messages_df, ["run_id"]),
            token,
            expected_rows=latest_run.records,
        )
        rows_written = latest_run.records
        log.info(
            "Replaced the raw filings with %d rows of run %s",
            rows_written,
            latest_run.run_id,
        )
    ledger.replace(decisions_df, token)
    return rows_written


def consume_filings(
    warehouse: Warehouse, stream_df: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Load at most one snapshot per day, then refresh models, tests and anomalies. Return one row per model."""
    stream_replace(warehouse, stream_df, gated=True)
    return refresh_financials(warehouse, watchlist)


def _get_latest_admitted_run(decisions_df: DataFrame) -> Row | None:
    admitted_df = decisions_df.filter(is_admitted()).orderBy(*map(desc, BATCH_ORDER))
    return admitted_df.select("run_id", "records", col("opened_at").cast(TEXT)).first()
