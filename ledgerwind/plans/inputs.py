"""Shared inputs for the built-in queries: the dataset date range, dataset readers and a scratch warehouse."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerwind.frames import union_batches
from ledgerwind.jobs.producers import FilingInputs
from ledgerwind.operators import models
from ledgerwind.operators.messages import deduplicate_messages
from ledgerwind.schemas import FINANCIALS, WEATHER
from ledgerwind.session import new_work_dir
from ledgerwind.sources.datasets import find_dataset, read_dataset
from ledgerwind.sources.warehouse import Warehouse

# Date range of the stored tables. Queries that need the current time take it as an argument that defaults to AS_OF.
HISTORY_START = datetime(2025, 3, 1)
AS_OF = datetime(2025, 3, 29)

MESSAGE_DATASETS = {FINANCIALS: "financial_messages", WEATHER: "weather_messages"}


def create_warehouse(spark: SparkSession, data_dir: str, *raw_tables: str) -> Warehouse:
    """Create a warehouse in the shared work directory, seeding ``raw_tables`` from the datasets of the same name."""
    seed_dfs = {name: find_dataset(spark, data_dir, name) for name in raw_tables}
    return Warehouse(spark, new_work_dir(spark, "warehouse"), **seed_dfs)


def load_annual_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the annual facts for queries that do not need names or labels."""
    staged_df = models.stg_company_financials(
        read_dataset(spark, data_dir, "raw_financials")
    )
    return models.fct_company_financials(models.drop_filing_details(staged_df))


def load_hourly_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly facts for queries that do not need location metadata."""
    staged_df = models.stg_weather_hourly(read_dataset(spark, data_dir, "raw_weather"))
    return models.fct_weather_hourly(models.drop_location_details(staged_df))


def read_messages(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read and deduplicate a feed's recorded messages."""
    return deduplicate_messages(read_dataset(spark, data_dir, MESSAGE_DATASETS[feed]))


def filing_inputs(spark: SparkSession, data_dir: str) -> FilingInputs:
    """Read the input datasets for the filings producer."""
    return FilingInputs(
        watchlist=read_dataset(spark, data_dir, "watchlist"),
        directory_pages=read_dataset(spark, data_dir, "directory_pages"),
        responses=read_dataset(spark, data_dir, "facts_responses"),
        catalog=read_dataset(spark, data_dir, "concept_catalog"),
    )


def union_with_labels(label_col: str, dfs_by_label: dict[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column that holds each row's source label."""
    return union_batches(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )
