"""Batch loads into the raw tables and the marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ledgerwind.frames import create_literal_df, materialize
from ledgerwind.jobs import loads, publishing, refresh
from ledgerwind.operators.messages import (
    ARRIVAL_ORDER,
    POSITION_COLUMNS,
    decode_filings,
    decode_forecasts,
)
from ledgerwind.operators.models import ANNUAL_KEY, stg_company_financials
from ledgerwind.plans.inputs import (
    AS_OF,
    HISTORY_START,
    create_warehouse,
    read_messages,
)
from ledgerwind.plans.models import fct_company_financials
from ledgerwind.schemas import (
    FINANCIALS,
    LONG,
    RAW_WEATHER,
    TEXT,
    TIMESTAMP,
    WEATHER,
    schema,
)
from ledgerwind.session import meanwhile, new_work_dir
from ledgerwind.sources import backends
from ledgerwind.sources.datasets import read_dataset
from ledgerwind.sources.files import spooled

# Maps each published model to its (entity key column, time column).
_PUBLISHED_MODEL_COLUMNS = {
    "staging.stg_company_financials": ("ticker", "filed_date"),
    "staging.stg_weather_hourly": ("location_id", "observation_time"),
    "marts.fct_company_financials": ("ticker", "filed_date"),
    "marts.dim_company": ("ticker", "NULL"),
    "marts.fct_weather_hourly": ("location_id", "observation_time"),
}
_MODEL_STATS_SCHEMA = schema(
    stage=TEXT,
    model=TEXT,
    kind=TEXT,
    row_count=LONG,
    subjects=LONG,
    newest_at=TIMESTAMP,
)


def append_new_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the topic's forecast rows that are not yet in the raw table."""
    batch_df = materialize(decode_forecasts(read_messages(spark, data_dir, WEATHER)))
    return loads.append_new_weather(
        create_warehouse(spark, data_dir, "raw_weather"), batch_df
    )


def after_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the topic's forecast rows that are later than each location's high-water mark."""
    batch_df = decode_forecasts(
        read_messages(spark, data_dir, WEATHER), [*POSITION_COLUMNS, "position"]
    )
    return loads.append_after_high_water_mark(
        create_warehouse(spark, data_dir, "raw_weather"), batch_df
    )


def reconcile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the topic's new forecast rows and reconcile each location's row counts before and after the load."""
    batch_df = materialize(decode_forecasts(read_messages(spark, data_dir, WEATHER)))
    return loads.append_and_reconcile(
        create_warehouse(spark, data_dir, "raw_weather"), batch_df
    )


def backfill_weather(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Use recorded responses to backfill hours missed during outages, and return the inserted rows."""
    responses_df = read_dataset(spark, data_dir, "forecast_responses")
    return loads.backfill_weather(
        create_warehouse(spark, data_dir, "raw_weather"), responses_df, start, end
    )


def replace_company_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the history of each company that has a new snapshot and return the typed staging model."""
    warehouse = create_warehouse(spark, data_dir, "raw_financials")
    records_df = decode_filings(
        read_messages(spark, data_dir, FINANCIALS), [*ARRIVAL_ORDER, "run_id"]
    )
    loads.replace_company_snapshots(warehouse, records_df)
    return stg_company_financials(warehouse.raw_financials.read().drop("run_id"))


def merge_financials_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's records into the annual mart and return it with the merge action for each row."""
    warehouse = create_warehouse(spark, data_dir)
    warehouse.annual_facts.replace(fct_company_financials(spark, data_dir))
    changes_df = loads.merge_annual_facts(
        warehouse, decode_filings(read_messages(spark, data_dir, FINANCIALS))
    )
    # Wrap the join key in a struct to make the join null-safe, so that null periods match.
    join_key = struct(*ANNUAL_KEY).alias("key")
    merged_df = (
        warehouse.annual_facts.read()
        .select("*", join_key)
        .join(changes_df.select(join_key, "action"), "key", "left")
    )
    return merged_df.drop("key").fillna("kept", ["action"])


def warehouse_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw weather table to the configured backend and read it back."""
    backend = backends.get_configured_backend(spark, new_work_dir(spark, "export"))
    backends.replace_table(
        backend, "weather_hourly", read_dataset(spark, data_dir, "raw_weather")
    )
    return backends.scan_table(backend, "weather_hourly", RAW_WEATHER)


def refresh_weather_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a second batch, rebuild only the affected weeks of the hourly mart and return their rows."""
    warehouse = create_warehouse(spark, data_dir, "raw_weather")
    refresh.build_marts(warehouse)
    return refresh.refresh_weather_increment(
        warehouse, read_dataset(spark, data_dir, "weather_load")
    )


def refresh_financials_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the filings of companies in the topic, rebuild only their buckets and return the annual mart."""
    warehouse = create_warehouse(spark, data_dir, "raw_financials")
    refresh.build_marts(warehouse)
    records_df = decode_filings(
        read_messages(spark, data_dir, FINANCIALS), [*ARRIVAL_ORDER, "run_id"]
    )
    loads.replace_company_snapshots(warehouse, records_df)
    refresh.build_marts(warehouse)
    return warehouse.annual_facts.read()


def publish_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five models to the catalog and report stats from a new session after build, load and refresh."""
    warehouse = create_warehouse(spark, data_dir, "raw_financials", "raw_weather")
    with meanwhile(spark, warehouse.raw_financials.compact):
        warehouse.raw_weather.compact()
    refresh.build_marts(warehouse)
    publishing.publish_models(warehouse)
    stats = _collect_stats_in_new_session(spark, "built")

    records_df = decode_filings(
        read_messages(spark, data_dir, FINANCIALS), [*ARRIVAL_ORDER, "run_id"]
    )
    with (
        meanwhile(spark, loads.replace_company_snapshots, warehouse, records_df),
        spooled(decode_forecasts(read_messages(spark, data_dir, WEATHER))) as batch_df,
    ):
        loads.append_new_weather(warehouse, batch_df)
    stats += _collect_stats_in_new_session(spark, "loaded")

    refresh.build_marts(warehouse)
    return create_literal_df(
        spark,
        stats + _collect_stats_in_new_session(spark, "refreshed"),
        _MODEL_STATS_SCHEMA,
    )


def _collect_stats_in_new_session(spark: SparkSession, stage: str) -> list[dict]:
    reader_session = spark.newSession()
    query = " UNION ALL ".join(
        f"SELECT '{model}' AS model, count(*) AS row_count, count(DISTINCT {entity_col}) AS subjects,"
        f" max(CAST({time_col} AS TIMESTAMP_NTZ)) AS newest_at FROM {model}"
        for model, (entity_col, time_col) in _PUBLISHED_MODEL_COLUMNS.items()
    )
    table_types = {
        model: (
            "view"
            if reader_session.catalog.getTable(model).tableType == "VIEW"
            else "table"
        )
        for model in _PUBLISHED_MODEL_COLUMNS
    }
    return [
        {"stage": stage, "kind": table_types[row.model], **row.asDict()}
        for row in reader_session.sql(query).collect()
    ]
