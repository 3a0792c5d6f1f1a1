"""Expose the warehouse for ad hoc SQL and dashboard queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwind.frames import create_literal_df
from ledgerwind.jobs.detection import results_table, run_log_table
from ledgerwind.jobs.refresh import check_results_table
from ledgerwind.operators.models import stg_company_financials, stg_weather_hourly
from ledgerwind.operators.reports import get_company_financials
from ledgerwind.schemas import TEXT, schema
from ledgerwind.sources.warehouse import ANALYTICS, MARTS, OPS, RAW, STAGING, Warehouse


def publish_views(warehouse: Warehouse) -> None:
    """Register a session view over the current snapshot of each model and main table, e.g. ``marts_dim_company``."""
    filings_df = warehouse.raw_financials.read()
    weather_df = warehouse.raw_weather.read()
    warehouse.publish_view(RAW, "company_financials", filings_df)
    warehouse.publish_view(RAW, "weather_hourly", weather_df)
    warehouse.publish_view(
        STAGING,
        "stg_company_financials",
        stg_company_financials(filings_df.drop("run_id")),
    )
    warehouse.publish_view(
        STAGING, "stg_weather_hourly", stg_weather_hourly(weather_df)
    )
    warehouse.publish_view(
        MARTS, "fct_company_financials", warehouse.annual_facts.read()
    )
    warehouse.publish_view(MARTS, "dim_company", warehouse.companies.read())
    warehouse.publish_view(MARTS, "fct_weather_hourly", warehouse.hourly_weather.read())
    warehouse.publish_view(ANALYTICS, "fct_anomalies", results_table(warehouse).read())
    warehouse.publish_view(ANALYTICS, "anomaly_runs", run_log_table(warehouse).read())
    warehouse.publish_view(OPS, "check_results", check_results_table(warehouse).read())


def serve_ticker(warehouse: Warehouse, ticker: str) -> DataFrame:
    """Return one company's revenue and net income, reading only the mart bucket for its ticker."""
    ticker_df = create_literal_df(
        warehouse.spark, [{"ticker": ticker}], schema(ticker=TEXT)
    )
    return get_company_financials(warehouse.annual_facts.read(near=ticker_df), ticker)
