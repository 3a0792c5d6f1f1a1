"""Data models: two typed staging views and three deduplicated marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from ledgerwind.frames import spread
from ledgerwind.functions.casts import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    finite_or_null,
    finite_decimal,
    strict_date,
)
from ledgerwind.functions.times import VALID_EPOCH_RANGE, from_epoch, is_valid_epoch
from ledgerwind.operators.ordering import keep_first_per_key
from ledgerwind.schemas import COMPANY, LOCATION

ANNUAL_KEY = ["ticker", "metric", "period_end"]
HOURLY_KEY = ["location_id", "observation_time"]
_FILING_DETAIL_COLUMNS = ["cik", "entity_name", "label", "form_type"]


def _latest_first_order(
    df: DataFrame, time_col: str, tie_breakers: Sequence[str]
) -> list[Column]:
    """Return a latest-first sort order, using the ``tie_breakers`` present in ``df`` to make it deterministic."""
    return [
        desc_nulls_last(time_col),
        *(asc_nulls_last(name) for name in tie_breakers if name in df.columns),
    ]


def filing_order(df: DataFrame) -> list[Column]:
    """Return the sort order used to deduplicate filings per annual key, latest filing first."""
    return _latest_first_order(
        df, "filed_date", ["frame", "value", "fiscal_year", *_FILING_DETAIL_COLUMNS]
    )


def drop_filing_details(staged_df: DataFrame) -> DataFrame:
    """Drop descriptive filing columns to reduce work. They are the last tie-breakers, so mart values are unchanged."""
    return staged_df.drop(*_FILING_DETAIL_COLUMNS)


def drop_location_details(staged_df: DataFrame) -> DataFrame:
    """Drop location attributes to reduce work. They are the last tie-breakers, so mart temperatures are unchanged."""
    return staged_df.drop(*LOCATION.names)


def filter_identified_filings(raw_df: DataFrame) -> DataFrame:
    """Keep filing rows with a non-null ticker and metric."""
    return raw_df.filter(col("ticker").isNotNull() & col("metric").isNotNull())


def filter_full_year_filings(staged_df: DataFrame) -> DataFrame:
    """Keep filing rows from reports that cover a full fiscal year."""
    return staged_df.filter(col("fiscal_period") == "FY")


def stg_company_financials(raw_df: DataFrame) -> DataFrame:
    """Cast raw filing facts to typed columns. Unparseable dates and values become null, and the row is kept."""
    return filter_identified_filings(raw_df).withColumns(
        {
            "period_end": strict_date(col("period_end")),
            "value": finite_decimal(col("value")),
            "filed_date": strict_date(col("filed_date")),
        }
    )


def fct_company_financials(
    staged_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest annual filing per company, metric, period and any extra key columns in ``within``."""
    return keep_first_per_key(
        filter_full_year_filings(staged_df),
        [*ANNUAL_KEY, *within],
        filing_order(staged_df),
    )


def dim_company(annual_df: DataFrame) -> DataFrame:
    """Return the distinct company records in the annual facts. A renamed company has multiple rows."""
    return annual_df.select(*COMPANY.names).distinct()


def stg_weather_hourly(raw_df: DataFrame) -> DataFrame:
    """Cast raw hourly forecasts to typed columns. Rows with an invalid time are dropped; NaN and infinities become null."""
    return raw_df.filter(is_valid_epoch(col("time"))).select(
        "location_id",
        from_epoch(col("time")).alias("observation_time"),
        finite_or_null(col("temperature_2m")).alias("temperature_f"),
        *(
            finite_or_null(col(name)).alias(name)
            for name in ("latitude", "longitude", "elevation")
        ),
        "timezone",
        "utc_offset_seconds",
        from_epoch(col("imported_at")).alias("imported_at"),
    )


def fct_weather_hourly(staged_df: DataFrame) -> DataFrame:
    """Return the latest import per location and hour. Coordinates drift between API calls, so they are not in the key.

    ``staged_df`` is counted first to size the partitions, so materialize it if it is expensive to compute.
    """
    order_by = _latest_first_order(
        staged_df, "imported_at", ["temperature_f", *LOCATION.names]
    )
    return keep_first_per_key(spread(staged_df, HOURLY_KEY), HOURLY_KEY, order_by)


def _cast_if_matches_sql(column: str, pattern: str, data_type: str) -> str:
    return (
        rf"if({column} RLIKE r'\A{pattern}\z', try_cast({column} AS {data_type}), NULL)"
    )


def _finite_or_null_sql(expr: str) -> str:
    return f"if(abs({expr}) < double('Infinity'), {expr}, NULL)"


def _epoch_to_timestamp_sql(column: str) -> str:
    timestamp_expr = (
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + CAST({column} AS INTERVAL SECOND)"
    )
    return "if({} BETWEEN {} AND {}, {}, NULL)".format(
        column, *VALID_EPOCH_RANGE, timestamp_expr
    )


# Catalogs store views as SQL text, so these are the two staging models in Spark SQL, over a relation named ``raw``.
STAGED_FINANCIALS_VIEW = f"""
SELECT ticker, cik, entity_name, metric, label, {_cast_if_matches_sql("period_end", DATE_PATTERN, "DATE")} AS period_end,
    {_finite_or_null_sql(_cast_if_matches_sql("value", DECIMAL_PATTERN, "DOUBLE"))} AS value,
    {_cast_if_matches_sql("filed_date", DATE_PATTERN, "DATE")} AS filed_date, form_type, fiscal_year, fiscal_period, frame
FROM raw WHERE ticker IS NOT NULL AND metric IS NOT NULL
"""
STAGED_WEATHER_VIEW = f"""
SELECT location_id, {_epoch_to_timestamp_sql("time")} AS observation_time, {_finite_or_null_sql("temperature_2m")} AS temperature_f,
    {_finite_or_null_sql("latitude")} AS latitude, {_finite_or_null_sql("longitude")} AS longitude,
    {_finite_or_null_sql("elevation")} AS elevation, timezone, utc_offset_seconds, {_epoch_to_timestamp_sql("imported_at")} AS imported_at
FROM raw WHERE time BETWEEN {VALID_EPOCH_RANGE[0]} AND {VALID_EPOCH_RANGE[1]}
"""
