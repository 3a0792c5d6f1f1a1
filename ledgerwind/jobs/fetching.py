"""Fetch a run's documents from the providers and store the raw responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerwind.frames import create_literal_df
from ledgerwind.functions.times import epoch_micros, timestamp_literal, utc_now
from ledgerwind.operators import requests
from ledgerwind.operators.ordering import with_row_numbers
from ledgerwind.schemas import LONG, TEXT, schema
from ledgerwind.sources.http import HTTP_RESPONSE_SCHEMA, Client, fetch_documents
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import RAW, Warehouse

_RESPONSE_SCHEMA = schema(
    schema(response_id=LONG, run_id=TEXT, url=TEXT), HTTP_RESPONSE_SCHEMA
)


def directory_responses_table(warehouse: Warehouse) -> Table:
    """Return the table of raw ticker directory responses."""
    return warehouse.table(RAW, "directory_responses", _RESPONSE_SCHEMA)


def filing_responses_table(warehouse: Warehouse) -> Table:
    """Return the table of raw company filing responses."""
    return warehouse.table(RAW, "facts_responses", schema(_RESPONSE_SCHEMA, cik=TEXT))


def forecast_responses(warehouse: Warehouse) -> Table:
    """Return the table of raw forecast responses."""
    return warehouse.table(
        RAW, "forecast_responses", schema(_RESPONSE_SCHEMA, location_id=LONG)
    )


def fetch_directory(
    warehouse: Warehouse, client: Client, run_id: str, url: str = requests.DIRECTORY_URL
) -> DataFrame:
    """Fetch the ticker directory and return it as directory pages."""
    request_df = create_literal_df(warehouse.spark, [{"url": url}], schema(url=TEXT))
    responses_df = _fetch_from_filing_provider(
        directory_responses_table(warehouse), request_df, client, run_id
    )
    return responses_df.select(
        col("response_id").alias("page_id"), "fetched_at", "body"
    )


def fetch_filings(
    warehouse: Warehouse,
    client: Client,
    companies: DataFrame,
    run_id: str,
    url: str = requests.FILING_URL,
) -> DataFrame:
    """Fetch the filing history of each resolved company and return the run's responses."""
    requests_df = requests.build_filing_requests(companies, url)
    return _fetch_from_filing_provider(
        filing_responses_table(warehouse), requests_df, client, run_id
    )


def fetch_forecasts(
    warehouse: Warehouse,
    client: Client,
    locations: DataFrame,
    run_id: str,
    url: str = requests.FORECAST_URL,
) -> DataFrame:
    """Fetch the forecast for each location and return the run's responses."""
    requests_df = requests.build_forecast_requests(locations, url=url)
    return _fetch_into_table(
        forecast_responses(warehouse),
        requests_df,
        client,
        run_id,
        requests.FORECAST_TIMEOUT_SECONDS,
    )


def _fetch_from_filing_provider(
    table: Table, requests_df: DataFrame, client: Client, run_id: str
) -> DataFrame:
    timeout = requests.FILING_TIMEOUT_SECONDS
    rate_limit = requests.FILING_REQUESTS_PER_SECOND
    return _fetch_into_table(table, requests_df, client, run_id, timeout, rate_limit)


def _fetch_into_table(
    table: Table,
    requests_df: DataFrame,
    client: Client,
    run_id: str,
    timeout: float,
    rate_limit: float | None = None,
) -> DataFrame:
    """Fetch and store the responses once per ``run_id``. ``rate_limit`` is in requests per second.

    Response ids are the current epoch microseconds plus the row number, so they are unique and increasing.
    """
    if table.has(run_id):
        return table.written(run_id)
    response_id = (col("position") + epoch_micros(timestamp_literal(utc_now()))).alias(
        "response_id"
    )
    numbered_df = with_row_numbers(requests_df).select(
        *requests_df.columns, response_id, lit(run_id).alias("run_id")
    )
    return table.append(
        fetch_documents(numbered_df, client, timeout, rate_limit), run_id
    )
