"""Build a run's HTTP requests and audit rate limit compliance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, lit

from ledgerwind.functions.times import MICROS_PER_SECOND, epoch_micros
from ledgerwind.operators.ordering import total, with_rolling_aggregates

# Public API endpoints, rate limit and timeouts for the data providers.
DIRECTORY_URL = "https://www.sec.gov/files/company_tickers.json"
FILING_URL = "https://data.sec.gov/api/xbrl/companyfacts/CIK%s.json"
FORECAST_URL = "https://api.open-meteo.com/v1/forecast?latitude=%.6f&longitude=%.6f&hourly=temperature_2m&temperature_unit=%s"
FILING_REQUESTS_PER_SECOND = 8
FILING_TIMEOUT_SECONDS = 30
FORECAST_TIMEOUT_SECONDS = 10


def build_filing_requests(companies_df: DataFrame, url: str = FILING_URL) -> DataFrame:
    """Build one request per distinct non-null CIK, even if several tickers share it."""
    return (
        companies_df.select("cik")
        .dropna()
        .distinct()
        .withColumn("url", format_string(url, "cik"))
    )


def build_forecast_requests(
    locations_df: DataFrame, fahrenheit: bool = True, url: str = FORECAST_URL
) -> DataFrame:
    """Build one request per location. The provider handles temperature unit conversion."""
    unit = lit("fahrenheit" if fahrenheit else "celsius")
    return locations_df.select(
        "location_id", format_string(url, "latitude", "longitude", unit).alias("url")
    )


def audit_request_rate(
    responses_df: DataFrame, max_per_second: int = FILING_REQUESTS_PER_SECOND
) -> DataFrame:
    """Report each run's rate limit violations, peak requests per second, and rejected or unanswered requests."""
    fetched_at_micros = col("at")
    request_count = col("requests")
    counts_df = responses_df.groupBy(
        "run_id", epoch_micros(col("fetched_at")).alias("at")
    ).agg(
        count("*").alias("requests"),
        count_if(col("status_code").isin(403, 429)).alias("refused"),
        count_if(col("status_code").isNull()).alias("unanswered"),
    )
    # Subtract one microsecond so that both rolling windows exclude their lower bound.
    counts_df = with_rolling_aggregates(
        counts_df,
        ["run_id"],
        fetched_at_micros,
        MICROS_PER_SECOND // max_per_second - 1,
        in_gap=total(request_count),
    )
    counts_df = with_rolling_aggregates(
        counts_df,
        ["run_id"],
        fetched_at_micros,
        MICROS_PER_SECOND - 1,
        in_second=total(request_count),
    )
    compliant_count = (col("in_gap") == request_count).cast("long")
    return (
        counts_df.groupBy("run_id")
        .agg(
            F.sum(request_count).alias("requests"),
            F.sum(request_count - compliant_count).alias("too_close"),
            F.max("in_second").alias("peak_per_second"),
            F.sum("refused").alias("refused"),
            F.sum("unanswered").alias("unanswered"),
        )
        .withColumn("within_limit", col("too_close") == 0)
    )
