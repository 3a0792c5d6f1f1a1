"""The five staging and mart models, plus growth and history queries derived from the annual facts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerwind.frames import spread
from ledgerwind.operators import growth, history, models
from ledgerwind.plans.inputs import load_annual_facts
from ledgerwind.sources.datasets import read_dataset


def stg_company_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw filing facts that have a ticker and a metric, with typed dates and values."""
    return models.stg_company_financials(
        read_dataset(spark, data_dir, "raw_financials")
    )


def fct_company_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest annual filing for each company, metric and period."""
    return models.fct_company_financials(
        spread(stg_company_financials(spark, data_dir), ["ticker", "metric"])
    )


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of ticker, CIK and entity name in the annual facts."""
    return models.dim_company(fct_company_financials(spark, data_dir))


def stg_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw forecast rows that have a time, with epoch seconds converted to timestamps."""
    return models.stg_weather_hourly(read_dataset(spark, data_dir, "raw_weather"))


def fct_weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently imported record for each location and hour."""
    return models.fct_weather_hourly(stg_weather_hourly(spark, data_dir))


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot revenue and net income into columns, with one row per company and fiscal year."""
    return growth.pivot_metrics(load_annual_facts(spark, data_dir))


def yoy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's year-over-year revenue and net income growth from its latest filings."""
    return growth.compute_yoy_features(load_annual_facts(spark, data_dir))


def metric_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period growth for each company and metric."""
    return growth.compute_metric_growth(load_annual_facts(spark, data_dir))


def fiscal_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing fiscal years that cause a growth rate to span more than one year."""
    return growth.find_fiscal_year_gaps(load_annual_facts(spark, data_dir))


def growth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of revenue and net income growth for each fiscal year."""
    return growth.compute_growth_quantiles(yoy_features(spark, data_dir))


def financial_fact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each annual fact, with one effective-dated version per restatement."""
    return history.build_fact_history(stg_company_financials(spark, data_dir))


def financials_as_known(
    spark: SparkSession, data_dir: str, as_of: date = date(2022, 3, 15)
) -> DataFrame:
    """Return each company's point-in-time annual facts and growth at ``as_of``, without look-ahead bias."""
    return history.get_financials_as_of(stg_company_financials(spark, data_dir), as_of)
