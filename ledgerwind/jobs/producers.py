"""Producers that flatten provider responses into records and publish them as messages."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_if, lit, octet_length

from ledgerwind.frames import with_join_hint, materialize, round_up_to_parallelism
from ledgerwind.functions.times import timestamp_literal, utc_now
from ledgerwind.jobs.quarantine import quarantine_pages, quarantine_responses
from ledgerwind.operators import filings, responses
from ledgerwind.operators.directory import (
    parse_pages,
    resolve_cik,
    build_ticker_directory,
    find_unreadable_pages,
)
from ledgerwind.operators.forecasts import build_compact_payloads, expand_payload
from ledgerwind.operators.messages import (
    to_messages,
    pack_batches,
    collect_json_payload,
)
from ledgerwind.schemas import (
    FILING_RECORD,
    FINANCIALS,
    FORECAST_HEADERS,
    INT,
    LONG,
    TEXT,
    WEATHER,
    schema,
)
from ledgerwind.session import meanwhile
from ledgerwind.sources.files import scratch_folder, spooled
from ledgerwind.sources.staging import read_staged, stage_documents
from ledgerwind.sources.tables import Table
from ledgerwind.sources.topics import Topic
from ledgerwind.sources.warehouse import OPS, Warehouse

log = logging.getLogger(__name__)

_INGEST_LOG_SCHEMA = schema(
    run_id=TEXT,
    ticker=TEXT,
    cik=TEXT,
    outcome=TEXT,
    concepts_received=INT,
    rows_kept=LONG,
)
_VERDICT_COLUMNS = ["response_id", "fetched_at", "status_code", "verdict"]
_BODY_BYTES_PER_TASK = 16 << 20


class FilingInputs(NamedTuple):
    """Input DataFrames for the filings producer."""

    watchlist: DataFrame
    directory_pages: DataFrame
    responses: DataFrame
    catalog: DataFrame


def ingest_log_table(warehouse: Warehouse) -> Table:
    """Return the ingest log: the outcome, concepts received and rows kept for each run and watchlist ticker."""
    return warehouse.table(OPS, "ingest_log", _INGEST_LOG_SCHEMA)


def publish_filings(
    warehouse: Warehouse,
    topic: Topic,
    inputs: FilingInputs,
    run_id: str,
    sent_at: datetime | None = None,
) -> int:
    """Publish the annual facts of every watchlist company under ``run_id`` and return the record count.

    Each ticker gets one message with its full history. The history comes from a single document, which
    bounds the message size. Unknown tickers and invalid responses are recorded without failing the job.
    """
    spark = warehouse.spark
    pages_df = materialize(parse_pages(inputs.directory_pages))
    parsed_df = responses.parse_filing_responses(
        inputs.responses, responses.FILING_VALIDATION_SCHEMA
    )
    concept_count = responses.count_concepts().alias("concepts_received")
    with meanwhile(
        spark, quarantine_pages, warehouse, find_unreadable_pages(pages_df), run_id
    ):
        companies_df = materialize(
            resolve_cik(inputs.watchlist, build_ticker_directory(pages_df))
        )
        validated_df = materialize(
            parsed_df.select(
                *_VERDICT_COLUMNS, responses.body_preview(), "cik", concept_count
            )
        )

    with (
        meanwhile(
            spark, quarantine_responses, warehouse, validated_df, FINANCIALS, run_id
        ),
        scratch_folder(spark, "staged-filings") as staging_dir,
    ):
        latest_df = filings.get_latest_valid_responses(validated_df)
        selected_df = materialize(
            companies_df.join(latest_df, "cik").select(
                "ticker", "response_id", "concepts_received"
            )
        )
        documents_df = inputs.responses.join(with_join_hint(selected_df), "response_id")
        stage_documents(documents_df.withColumn("run_id", lit(run_id)), staging_dir)
        records_df = filings.flatten_financials(
            read_staged(spark, staging_dir), inputs.catalog, ["ticker"]
        )
        by_ticker = filings.filter_annual_filings(records_df).groupBy("ticker")
        payloads_df = materialize(
            by_ticker.agg(
                count("*").alias("rows_kept"), collect_json_payload(FILING_RECORD.names)
            )
        )
    topic.publish(
        to_messages(payloads_df, lit(run_id), timestamp_literal(sent_at or utc_now())),
        run_id,
    )

    counts_df = selected_df.join(payloads_df.drop("payload"), "ticker", "left")
    outcomes_df = filings.summarize_ingestion(
        companies_df, counts_df, "ticker"
    ).withColumn("run_id", lit(run_id))
    ingest_log_df = ingest_log_table(warehouse).append(outcomes_df, run_id)
    published_count, unknown_count = ingest_log_df.agg(
        F.sum("rows_kept"), count_if(col("cik").isNull())
    ).first()
    if unknown_count:
        log.warning(
            "%d watched tickers are not in the directory; the ingest log lists them",
            unknown_count,
        )
    log.info("Run %s published %d filing records", run_id, published_count or 0)
    return published_count or 0


def publish_forecasts(
    warehouse: Warehouse, topic: Topic, responses_df: DataFrame, batch_id: str
) -> int:
    """Publish each valid forecast as one message keyed by its run id and return the record count.

    ``batch_id`` is the idempotency token for this set of responses, so a rerun publishes no duplicates.
    Response ids must be unique over the lifetime of the topic.
    """
    # A stored body expands about 100x into its payload, so repartition to size tasks instead of relying on file splits.
    spark = warehouse.spark
    body_bytes = responses_df.agg(F.sum(octet_length("body"))).first()[0] or 0
    repartitioned_df = responses_df.repartition(
        round_up_to_parallelism(spark, body_bytes / _BODY_BYTES_PER_TASK), "response_id"
    )
    payloads_df = build_compact_payloads(
        responses.parse_forecast_responses(repartitioned_df)
    )
    hour_count = array_size("document.hourly.time").alias("hours")
    parsed_df = payloads_df.select(
        *_VERDICT_COLUMNS,
        responses.body_preview(),
        hour_count,
        "run_id",
        "location_id",
        "payload",
    )
    with (
        spooled(parsed_df) as validated_df,
        meanwhile(
            spark, quarantine_responses, warehouse, validated_df, WEATHER, batch_id
        ),
    ):
        valid_df = validated_df.filter(responses.is_valid()).withColumn(
            "payload", expand_payload(col("payload"))
        )
        messages_df = to_messages(
            valid_df, col("run_id"), col("fetched_at"), FORECAST_HEADERS.names
        )
        # Response ids are unique and increase with each request, so using them as offsets orders messages without a sort.
        topic.publish(
            messages_df.withColumn("msg_offset", col("response_id")), batch_id
        )
        published_count = valid_df.agg(F.sum("hours")).first()[0] or 0
    log.info("Batch %s published %d forecast records", batch_id, published_count)
    return published_count


def publish_batches(
    topic: Topic, records: DataFrame, keys: Sequence[str], run_id: str
) -> int:
    """Publish an entire table as size-bounded messages and return its row count.

    Each message holds rows for a single key and carries that key, ``chunk`` and ``chunks`` as headers.
    """
    headers = [*keys, "chunk", "chunks"]
    topic.publish(
        to_messages(
            pack_batches(records, keys),
            lit(run_id),
            timestamp_literal(utc_now()),
            headers,
        ),
        run_id,
    )
    published_count = records.count()
    log.info("Run %s published %d records", run_id, published_count)
    return published_count
