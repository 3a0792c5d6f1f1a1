"""Parse and validate the providers' HTTP responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    forall,
    least,
    lit,
    lower,
    map_keys,
    substring,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from ledgerwind.functions.json_values import (
    is_missing_or_null,
    read_as,
    to_untyped_schema,
    with_parsed_json,
    with_typed_json,
)
from ledgerwind.schemas import (
    VARIANT,
    ANY_OBJECT,
    DOUBLE,
    FINANCIALS,
    LOCATION,
    TEXT,
    WEATHER,
    schema,
)

OK = "ok"
TAXONOMY = "us-gaap"
BODY_PREVIEW_LENGTH = 200

FILING_DOCUMENT_SCHEMA = schema(
    cik=VARIANT, entityName=VARIANT, facts=schema(**{TAXONOMY: MapType(TEXT, VARIANT)})
)
FORECAST_DOCUMENT_SCHEMA = schema(
    to_untyped_schema(LOCATION),
    hourly_units=ANY_OBJECT,
    hourly=schema(time=ArrayType(TEXT), temperature_2m=ArrayType(DOUBLE)),
)
_UNTYPED_FORECAST_SCHEMA = schema(
    to_untyped_schema(LOCATION),
    hourly_units=ANY_OBJECT,
    hourly=schema(time=ArrayType(VARIANT), temperature_2m=ArrayType(VARIANT)),
)
# Validation only needs the document structure, so these schemas leave values as unparsed strings, which is cheaper.
FILING_VALIDATION_SCHEMA = schema(
    reason=VARIANT, facts=schema(**{TAXONOMY: MapType(TEXT, TEXT)})
)
FORECAST_VALIDATION_SCHEMA = schema(
    reason=VARIANT,
    hourly_units=ANY_OBJECT,
    hourly=schema(time=ArrayType(TEXT), temperature_2m=ArrayType(TEXT)),
)


def extract_concepts() -> Column:
    """Return a filing document's map from concept name to its reported data."""
    return col("document")["facts"][TAXONOMY]


def count_concepts() -> Column:
    """Return the number of concepts in a filing document, or null if the taxonomy is missing."""
    return array_size(map_keys(extract_concepts()))


def body_preview() -> Column:
    """Return the truncated response body for use in failure reports."""
    return substring("body", 1, BODY_PREVIEW_LENGTH).alias("body_start")


def _has_unambiguous_hours(forecast: Column) -> Column:
    """Check that the typed parse neither coerced a non-string time to a string nor preserved a negative zero."""
    hourly = forecast["hourly"]
    # Only a JSON string can start with a date-like prefix.
    all_times_are_strings = forall(
        hourly["time"], lambda time: time.isNull() | time.rlike(r"\A\d++-")
    )
    has_negative_zero = exists(
        hourly["temperature_2m"],
        lambda value: value.eqNullSafe(0) & (value.cast(TEXT) == "-0.0"),
    )
    return all_times_are_strings & ~has_negative_zero


def _cast_hourly_arrays(forecast: Column) -> Column:
    """Cast an untyped forecast's times to strings and temperatures to doubles. Type mismatches become null."""
    hourly = forecast["hourly"]
    times = transform(hourly["time"], lambda time: read_as(time, TEXT))
    temperatures = transform(
        hourly["temperature_2m"], lambda value: read_as(value, DOUBLE)
    )
    return forecast.withField(
        "hourly",
        hourly.withField("time", times).withField("temperature_2m", temperatures),
    )


def _with_parsed_document(
    responses_df: DataFrame, document_schema: StructType
) -> DataFrame:
    body = col("body")
    if document_schema == FORECAST_DOCUMENT_SCHEMA:
        parsed_df = with_typed_json(
            responses_df,
            body,
            document_schema,
            _has_unambiguous_hours,
            _UNTYPED_FORECAST_SCHEMA,
            _cast_hourly_arrays,
        )
    else:
        parsed_df = with_parsed_json(responses_df, body, document_schema)
    return parsed_df.withColumnRenamed("parsed", "document").drop("is_json", "fits")


def _is_failed_request() -> Column:
    return ~col("status_code").eqNullSafe(200)


def _classify_transport_error() -> Column:
    return when(_is_failed_request(), "http_error").when(
        col("document").isNull(), "not_json"
    )


def parse_filing_responses(
    responses_df: DataFrame, document_schema: StructType = FILING_DOCUMENT_SCHEMA
) -> DataFrame:
    """Parse each filing response into ``document`` and add its structural validation result as ``verdict``."""
    validation_status = (
        _classify_transport_error()
        .when(col("document.facts").isNull(), "no_facts")
        .when(extract_concepts().isNull(), "no_us_gaap")
        .otherwise(OK)
    )
    return _with_parsed_document(responses_df, document_schema).withColumn(
        "verdict", validation_status
    )


def parse_forecast_responses(
    responses_df: DataFrame, document_schema: StructType = FORECAST_DOCUMENT_SCHEMA
) -> DataFrame:
    """Parse each forecast response into ``document`` and add its structural validation result as ``verdict``."""
    hourly = col("document.hourly")
    validation_status = (
        _classify_transport_error()
        .when(hourly.isNull(), "no_hourly")
        .when(col("document.hourly_units").isNull(), "no_units")
        .when(hourly["temperature_2m"].isNull(), "no_temperature")
        .when(hourly["time"].isNull(), "no_time")
        .when(
            array_size(hourly["time"]) != array_size(hourly["temperature_2m"]),
            "unequal_lengths",
        )
        .otherwise(OK)
    )
    return _with_parsed_document(responses_df, document_schema).withColumn(
        "verdict", validation_status
    )


def is_valid() -> Column:
    """Return whether a parsed response passed validation and can be ingested."""
    return col("verdict") == OK


def check_facts_payload(responses_df: DataFrame) -> DataFrame:
    """Return each filing response's validation result and, if valid, its concept count."""
    validated_df = parse_filing_responses(responses_df, FILING_VALIDATION_SCHEMA)
    return validated_df.select(
        "response_id",
        "cik",
        "verdict",
        when(is_valid(), count_concepts()).alias("concepts"),
    )


def check_forecast_payload(responses_df: DataFrame) -> DataFrame:
    """Return each forecast response's validation result and, if valid, its hour count."""
    hour_count = when(is_valid(), array_size("document.hourly.time")).alias("hours")
    return parse_forecast_responses(responses_df, FORECAST_VALIDATION_SCHEMA).select(
        "response_id", "location_id", "verdict", hour_count
    )


def check_responses(
    filing_responses_df: DataFrame, forecast_responses_df: DataFrame
) -> DataFrame:
    """Return the responses that fail full validation, including content type, provider error and empty payload checks."""
    time_count = array_size("document.hourly.time")
    temperature_count = array_size("document.hourly.temperature_2m")
    hour_count = when(
        time_count.isNotNull() & temperature_count.isNotNull(),
        least(time_count, temperature_count),
    )
    filing_failures_df = _find_validation_failures(
        _with_parsed_document(filing_responses_df, FILING_VALIDATION_SCHEMA),
        FINANCIALS,
        count_concepts(),
    )
    return filing_failures_df.unionByName(
        _find_validation_failures(
            _with_parsed_document(forecast_responses_df, FORECAST_VALIDATION_SCHEMA),
            WEATHER,
            hour_count,
        )
    )


def _find_validation_failures(
    parsed_df: DataFrame, feed: str, entry_count: Column
) -> DataFrame:
    """Return invalid responses with a failure reason. ``entry_count`` is null when required keys are missing."""
    has_json_content_type = (
        lower("content_type").contains("application/json").eqNullSafe(True)
    )
    reason = (
        when(_is_failed_request(), "status")
        .when(~has_json_content_type, "content_type")
        .when(col("body").isNull() | (col("body") == ""), "empty")
        .when(col("document").isNull(), "not_json")
        .when(~is_missing_or_null(col("document.reason")), "provider_error")
        .when(entry_count.isNull(), "missing_keys")
        .when(entry_count == 0, "no_data")
    )
    failures_df = parsed_df.withColumn("reason", reason).filter(
        col("reason").isNotNull()
    )
    return failures_df.select(
        lit(feed).alias("feed"), "response_id", "reason", "status_code", body_preview()
    )
