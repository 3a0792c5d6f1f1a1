"""Query plans for publishing and decoding messages, applying the daily load limit and detecting schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_array_length

from ledgerwind.frames import materialize, union_batches
from ledgerwind.jobs import producers, quarantine
from ledgerwind.operators import drift, gates, history, messages
from ledgerwind.operators.messages import ARRIVAL_ORDER, POSITION_COLUMNS
from ledgerwind.plans.ingest import RUN_ID
from ledgerwind.plans.inputs import (
    MESSAGE_DATASETS,
    union_with_labels,
    create_warehouse,
    read_messages,
)
from ledgerwind.schemas import (
    FILING_RECORD,
    FINANCIALS,
    FORECAST_RECORD,
    INT,
    RAW_WEATHER,
    TEXT,
    WEATHER,
    schema,
)
from ledgerwind.session import new_work_dir
from ledgerwind.sources.datasets import read_dataset
from ledgerwind.sources.topics import FileTopic
from ledgerwind.streaming.filings import BATCH_ORDER


def publish_batches(
    spark: SparkSession, data_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Publish the raw filings table in messages of at most 1000 records, and read them back from the topic."""
    header_schema = schema(ticker=TEXT, chunk=INT, chunks=INT)
    topic = FileTopic(spark, new_work_dir(spark, "filing-topic"), header_schema)
    producers.publish_batches(
        topic, read_dataset(spark, data_dir, "raw_financials"), ["ticker"], run_id
    )
    payload = col("msg_value").cast("string")
    return topic.read().select(
        *header_schema.names,
        col("msg_key").cast("string"),
        json_array_length(payload).alias("records"),
        payload.alias("payload"),
    )


def decode_financial_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the messages on the filings topic into one row per record."""
    return messages.decode_filings(
        read_messages(spark, data_dir, FINANCIALS),
        [*POSITION_COLUMNS, "position", "run_id"],
    )


def decode_weather_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records from the forecast topic in the raw table's schema, and quarantine invalid ones."""
    validated_df = materialize(
        messages.validate_forecast_records(read_messages(spark, data_dir, WEATHER))
    )
    quarantine.quarantine_forecasts(create_warehouse(spark, data_dir), validated_df)
    return validated_df.filter(messages.is_valid_record()).select(
        *POSITION_COLUMNS, "position", *RAW_WEATHER.names
    )


def rejected_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid records from the forecast topic, with the field that failed validation."""
    return messages.get_invalid_records(
        messages.validate_forecast_records(read_messages(spark, data_dir, WEATHER))
    )


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed messages from both topics, and return them with their rejection reasons."""
    warehouse = create_warehouse(spark, data_dir)
    dead_letter_dfs = (
        messages.get_dead_letter_messages(
            messages.inspect_messages(read_messages(spark, data_dir, feed)), feed
        )
        for feed in MESSAGE_DATASETS
    )
    quarantine.quarantine_messages(warehouse, union_batches(dead_letter_dfs))
    return (
        quarantine.message_quarantine_table(warehouse)
        .read()
        .drop("msg_key", "msg_value")
    )


def financials_daily_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load decision for each filing snapshot, admitting the first non-empty one per day."""
    batches_df = gates.summarize_run_batches(
        messages.inspect_messages(read_messages(spark, data_dir, FINANCIALS))
    )
    return gates.admit_first_daily_batch(materialize(batches_df), [], BATCH_ORDER)


def weather_daily_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load decision for each forecast message, admitting the first non-empty one per location and day."""
    validated_df = messages.validate_forecast_records(
        read_messages(spark, data_dir, WEATHER)
    )
    return gates.admit_first_daily_batch(
        materialize(messages.count_valid_records(validated_df)),
        ["location_id"],
        ARRIVAL_ORDER,
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift on both topics: missing, extra and mistyped fields, and when each variant was seen."""
    expected_schemas = {FINANCIALS: FILING_RECORD, WEATHER: FORECAST_RECORD}
    reports = {
        feed: drift.detect_schema_drift(
            read_messages(spark, data_dir, feed), expected_schemas[feed]
        )
        for feed in expected_schemas
    }
    return union_with_labels("feed", reports)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual facts that each snapshot added, removed or changed since the company's previous snapshot."""
    records_df = messages.decode_filings(
        read_messages(spark, data_dir, FINANCIALS), ["run_id", "sent_at"]
    )
    return history.diff_snapshots(records_df)
