"""Ingestion queries that validate, flatten and publish provider API responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerwind.frames import with_join_hint, materialize
from ledgerwind.functions.json_values import read_as
from ledgerwind.jobs import producers
from ledgerwind.operators import directory, filings, forecasts, requests, responses
from ledgerwind.operators.messages import decode_batches, decode_filings
from ledgerwind.plans.inputs import AS_OF, filing_inputs, create_warehouse
from ledgerwind.schemas import FORECAST_HEADERS, FORECAST_RECORD, TEXT
from ledgerwind.session import new_work_dir
from ledgerwind.sources import staging
from ledgerwind.sources.datasets import read_dataset
from ledgerwind.sources.topics import FileTopic

log = logging.getLogger(__name__)

RUN_ID = f"manual__{AS_OF.date()}"
_FORECAST_LINEAGE_COLUMNS = ["response_id", "position", "run_id", "location_id"]


def ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup table from ticker to zero-padded CIK."""
    pages_df = read_dataset(spark, data_dir, "directory_pages")
    if unreadable_count := directory.find_unreadable_pages(pages_df).count():
        log.warning(
            "%d directory pages are unreadable; unreadable_directory_pages lists them",
            unreadable_count,
        )
    return directory.build_ticker_directory(pages_df)


def unreadable_directory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the directory pages that yielded no entries and should be refetched."""
    return directory.find_unreadable_pages(
        read_dataset(spark, data_dir, "directory_pages")
    )


def resolve_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the CIK for each watchlist ticker, keeping unmatched tickers."""
    lookup_df = directory.build_ticker_directory(
        read_dataset(spark, data_dir, "directory_pages")
    )
    return directory.resolve_cik(read_dataset(spark, data_dir, "watchlist"), lookup_df)


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of tickers and CIKs linked by reassignments and share classes."""
    return directory.build_identity_groups(
        directory.extract_directory_entries(
            read_dataset(spark, data_dir, "directory_pages")
        )
    )


def check_facts_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each filing response has the structure required for ingestion."""
    return responses.check_facts_payload(
        read_dataset(spark, data_dir, "facts_responses")
    )


def check_forecast_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each forecast response has the structure required for ingestion."""
    return responses.check_forecast_payload(
        read_dataset(spark, data_dir, "forecast_responses")
    )


def check_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses from both providers that fail full validation, with the reason, status and body preview."""
    return responses.check_responses(
        read_dataset(spark, data_dir, "facts_responses"),
        read_dataset(spark, data_dir, "forecast_responses"),
    )


def request_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each run against the rate limit of eight filing requests per second, counting rejections and timeouts."""
    return requests.audit_request_rate(read_dataset(spark, data_dir, "facts_responses"))


def stage_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each run's valid documents for watchlist companies as JSON, then read them back and summarize them."""
    parsed_df = responses.parse_filing_responses(
        read_dataset(spark, data_dir, "facts_responses"),
        responses.FILING_VALIDATION_SCHEMA,
    )
    staging_dir = new_work_dir(spark, "staged-filings")
    companies_df = with_join_hint(materialize(resolve_cik(spark, data_dir)))
    staging.stage_documents(
        parsed_df.filter(responses.is_valid()).join(companies_df, "cik"), staging_dir
    )
    return staging.read_staged(spark, staging_dir).select(
        "ticker",
        "response_id",
        "run_folder",
        "cik",
        read_as(col("document.entityName"), TEXT).alias("entity_name"),
        responses.count_concepts().alias("concepts"),
        filings.count_facts().alias("facts"),
    )


def flatten_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the catalogued facts in each company's latest valid document, including quarterly and amended facts."""
    catalog_df = read_dataset(spark, data_dir, "concept_catalog")
    return filings.flatten_financials(
        _load_latest_documents(spark, data_dir), catalog_df, ["response_id"]
    )


def flatten_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid forecast response into one record per hour."""
    parsed_df = responses.parse_forecast_responses(
        read_dataset(spark, data_dir, "forecast_responses")
    )
    records_df = forecasts.flatten_forecast(
        parsed_df, ["response_id", "run_id", "location_id"]
    )
    return records_df.select(*_FORECAST_LINEAGE_COLUMNS, *FORECAST_RECORD.names)


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the concepts received and annual facts retained for each watchlist ticker."""
    catalog_df = read_dataset(spark, data_dir, "concept_catalog")
    counts_df = filings.count_document_contents(
        _load_latest_documents(spark, data_dir), catalog_df
    )
    return filings.summarize_ingestion(resolve_cik(spark, data_dir), counts_df)


def concept_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the concepts and units that companies report with those in the catalog."""
    catalog_df = read_dataset(spark, data_dir, "concept_catalog")
    return filings.compute_concept_coverage(
        _load_latest_documents(spark, data_dir), catalog_df
    )


def financials_producer_job(
    spark: SparkSession, data_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Publish the annual facts of watchlist companies and return the records read back from the topic."""
    topic = FileTopic(spark, new_work_dir(spark, "filing-topic"))
    producers.publish_filings(
        create_warehouse(spark, data_dir), topic, filing_inputs(spark, data_dir), run_id
    )
    return decode_filings(topic.read())


def weather_producer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all valid forecasts and return the records read back from the topic."""
    topic = FileTopic(spark, new_work_dir(spark, "forecast-topic"), FORECAST_HEADERS)
    responses_df = read_dataset(spark, data_dir, "forecast_responses")
    producers.publish_forecasts(
        create_warehouse(spark, data_dir), topic, responses_df, RUN_ID
    )
    return decode_batches(topic.read(), FORECAST_RECORD, _FORECAST_LINEAGE_COLUMNS)


def _load_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.get_latest_documents(
        read_dataset(spark, data_dir, "facts_responses")
    )
