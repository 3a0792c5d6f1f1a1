"""Query plans for model builds, data quality checks and data profiling."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.frames import materialize
from ledgerwind.jobs import refresh
from ledgerwind.jobs.outcome import VerificationFailed
from ledgerwind.jobs.validation import validate_raw_tables, validate_row_counts
from ledgerwind.operators import checks, profiles, series
from ledgerwind.operators.models import (
    ANNUAL_KEY,
    dim_company,
    filter_full_year_filings,
)
from ledgerwind.plans import models
from ledgerwind.plans.inputs import (
    AS_OF,
    HISTORY_START,
    load_annual_facts,
    load_hourly_temperatures,
    union_with_labels,
    create_warehouse,
)
from ledgerwind.sources.datasets import find_dataset, read_dataset

log = logging.getLogger(__name__)

_RAW_TABLES = ("raw_financials", "raw_weather")


def refresh_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the financial models, detect anomalies if all tests pass, and return a per-model report."""
    warehouse = create_warehouse(spark, data_dir, "raw_financials")
    return refresh.refresh_financials(
        warehouse, read_dataset(spark, data_dir, "watchlist")
    )


def refresh_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the weather models, and return a per-model report."""
    return refresh.refresh_weather(create_warehouse(spark, data_dir, "raw_weather"))


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 20 data quality checks across the five models and return the failure count for each check."""
    annual_df = materialize(
        models.fct_company_financials(spark, data_dir).select(
            *ANNUAL_KEY, "value", "cik", "entity_name"
        )
    )
    model_dfs = {
        "stg_company_financials": models.stg_company_financials(spark, data_dir),
        "fct_company_financials": annual_df,
        "dim_company": dim_company(annual_df),
        "stg_weather_hourly": models.stg_weather_hourly(spark, data_dir),
        "fct_weather_hourly": load_hourly_temperatures(spark, data_dir),
    }
    watchlist_df = read_dataset(spark, data_dir, "watchlist")
    return checks.run_checks(
        model_dfs,
        checks.build_financial_checks(watchlist_df) | checks.build_weather_checks(),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filing rows whose period end or value is null after staging, with the original raw text."""
    return checks.explain_nulls(read_dataset(spark, data_dir, "raw_financials"))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate tickers in the company dimension, with their distinct CIK and name counts."""
    return checks.explain_duplicate_tickers(models.dim_company(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickers in the staging and annual models that are not on the watchlist."""
    staged_df = models.stg_company_financials(spark, data_dir)
    watchlist_df = read_dataset(spark, data_dir, "watchlist")
    # This check does not depend on which filing is kept per annual key, so distinct keys are enough.
    annual_keys_df = filter_full_year_filings(staged_df).select(*ANNUAL_KEY).distinct()
    model_dfs = {
        "stg_company_financials": staged_df,
        "fct_company_financials": annual_keys_df,
    }
    violations = {
        name: checks.check_accepted_values(df, "ticker", watchlist_df)
        for name, df in model_dfs.items()
    }
    return union_with_labels("model", violations)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate annual keys, flagging those whose value is ambiguous after ranking by filing date and frame."""
    return checks.explain_duplicate_facts(
        models.stg_company_financials(spark, data_dir)
    )


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual facts with a negative value for a metric that must be non-negative."""
    return checks.check_non_negative(load_annual_facts(spark, data_dir))


def check_plausibility(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count null, unparseable and out-of-range dates, amounts and temperatures in both raw tables."""
    rules = dict(
        zip(
            _RAW_TABLES,
            (
                profiles.build_financial_rules(as_of),
                profiles.build_weather_rules(as_of),
            ),
        )
    )
    reports = {
        name: profiles.check_plausibility(
            read_dataset(spark, data_dir, name), rules[name]
        )
        for name in rules
    }
    return union_with_labels("table_name", reports)


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that row counts per company and filing date, and per location and import, are within bounds."""
    dataset_names = ("raw_financials", "watchlist", "raw_weather", "locations")
    try:
        return validate_row_counts(
            *(read_dataset(spark, data_dir, name) for name in dataset_names)
        )
    except VerificationFailed as exc:
        log.error("%s", exc)
        return exc.report


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and approximate distinct counts for every column of both raw tables."""
    table_profiles = {
        name: profiles.column_profile(read_dataset(spark, data_dir, name))
        for name in _RAW_TABLES
    }
    return union_with_labels("table_name", table_profiles)


def weather_gaps(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the ranges of consecutive missing hours per location, for use in a backfill."""
    locations_df = read_dataset(spark, data_dir, "locations")
    raw_df = read_dataset(spark, data_dir, "raw_weather")
    return series.find_weather_gaps(locations_df, raw_df, start, end)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the temperature change from the first to the latest import for hours imported more than once."""
    return series.compute_forecast_revisions(
        read_dataset(spark, data_dir, "raw_weather")
    )


def warehouse_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the raw tables exist with the expected columns, and report row counts and latest timestamps."""
    tables = (find_dataset(spark, data_dir, name) for name in _RAW_TABLES)
    try:
        return validate_raw_tables(create_warehouse(spark, data_dir), *tables)
    except VerificationFailed as exc:
        log.error("%s", exc)
        return exc.report
