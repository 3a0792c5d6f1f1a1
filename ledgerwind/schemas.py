"""Explicit schemas for records, models and messages. The library never infers a schema from data."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
# All timestamps are timezone-naive and interpreted as UTC.
TIMESTAMP = TimestampNTZType()
# A JSON value of any type; validate it before use.
VARIANT = VariantType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_column_types(base: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``base`` with the data types of the given columns overridden."""
    return schema(
        **{field.name: columns.get(field.name, field.dataType) for field in base}
    )


# Placeholder schema that matches any JSON object and lets the parser skip its fields.
ANY_OBJECT = schema(unread=VARIANT)

COMPANY = schema(ticker=TEXT, cik=TEXT, entity_name=TEXT)
FILING_RECORD = schema(
    COMPANY,
    metric=TEXT,
    label=TEXT,
    period_end=TEXT,
    value=DOUBLE,
    filed_date=TEXT,
    form_type=TEXT,
    fiscal_year=INT,
    fiscal_period=TEXT,
    frame=TEXT,
)
RAW_FINANCIALS = with_column_types(FILING_RECORD, value=TEXT)
FINANCIAL_FACT = with_column_types(FILING_RECORD, period_end=DATE, filed_date=DATE)

LOCATION = schema(
    latitude=DOUBLE,
    longitude=DOUBLE,
    elevation=DOUBLE,
    timezone=TEXT,
    utc_offset_seconds=LONG,
)
FORECAST_RECORD = schema(
    schema(time=TEXT, temperature_2m=DOUBLE), LOCATION, imported_at=TEXT
)
RAW_WEATHER = schema(
    schema(location_id=LONG),
    with_column_types(FORECAST_RECORD, time=LONG, imported_at=LONG),
)
WEATHER_FACT = schema(
    schema(location_id=LONG, observation_time=TIMESTAMP, temperature_f=DOUBLE),
    LOCATION,
    imported_at=TIMESTAMP,
)

MESSAGE_POSITION = schema(msg_partition=INT, msg_offset=LONG)
MESSAGE = schema(MESSAGE_POSITION, sent_at=TIMESTAMP, msg_key=BYTES, msg_value=BYTES)
FORECAST_HEADERS = schema(location_id=LONG, response_id=LONG)

FINANCIALS = "financials"
WEATHER = "weather"
