"""Flatten forecast documents and records into hourly rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    replace,
    rtrim,
    struct,
    substr,
    transform,
    when,
)

from ledgerwind.frames import with_columns_evaluated_once
from ledgerwind.functions.json_values import (
    MISTYPED_FIELD,
    read_fields,
    to_json_with_nulls,
)
from ledgerwind.functions.times import iso_text, iso_to_epoch
from ledgerwind.operators.responses import is_valid
from ledgerwind.schemas import LOCATION

_TIME_FIELDS = ("time", "imported_at")
_SHARED_FIELDS = [*LOCATION.names, "imported_at"]
# Quotes inside JSON strings are escaped, so after a closing brace this can only match a record boundary.
_NEXT_RECORD_PREFIX = ',{"time":'


def _with_shared_fields(validated_df: DataFrame) -> DataFrame:
    """Add the fields shared by all hours of a forecast, evaluated once per document."""
    return with_columns_evaluated_once(
        validated_df,
        **read_fields(col("document"), LOCATION),
        imported_at=iso_text(col("fetched_at")),
    )


def _zip_hourly_arrays() -> Column:
    hourly = col("document.hourly")
    return arrays_zip(
        *(hourly[name].alias(name) for name in ("time", "temperature_2m"))
    )


def flatten_forecast(
    validated_df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one record per hour of each valid forecast, preceded by ``passthrough_cols`` and its ``position``."""
    valid_df = _with_shared_fields(validated_df.filter(is_valid()))
    hourly_df = valid_df.select(
        "*", posexplode(_zip_hourly_arrays()).alias("position", "hour")
    )
    return hourly_df.select(
        *passthrough_cols,
        "position",
        "hour.time",
        "hour.temperature_2m",
        *_SHARED_FIELDS,
    )


def build_compact_payloads(validated_df: DataFrame) -> DataFrame:
    """Add a ``payload`` column with each valid forecast's records serialized as JSON, without a shuffle.

    To stay compact, it stores the ``hours`` separately from the ``shared`` fields; ``expand_payload`` merges them.
    """
    hours_json = to_json_with_nulls(_zip_hourly_arrays())
    shared_json = to_json_with_nulls(struct(*_SHARED_FIELDS))
    payload = when(
        is_valid(), struct(hours_json.alias("hours"), shared_json.alias("shared"))
    )
    return _with_shared_fields(validated_df).select(
        *validated_df.columns, payload.alias("payload")
    )


def expand_payload(compact_payload: Column) -> Column:
    """Expand a payload from ``build_compact_payloads`` into a JSON array of flat records."""
    record_suffix = concat(lit(","), substr(compact_payload["shared"], lit(2)))
    trimmed_hours = rtrim(compact_payload["hours"], lit("}]"))
    records = replace(
        trimmed_hours,
        lit("}" + _NEXT_RECORD_PREFIX),
        concat(record_suffix, lit(_NEXT_RECORD_PREFIX)),
    )
    return when(compact_payload["hours"] == "[]", "[]").otherwise(
        concat(records, record_suffix, lit("]"))
    )


def cast_weather_batch(
    messages_df: DataFrame, raw_json: Column, passthrough_cols: Sequence[Column | str]
) -> DataFrame:
    """Explode each parsed ``batch`` into the raw table's columns, converting both timestamps to epoch seconds.

    Rows start with ``passthrough_cols`` and the record's ``position``; a message with no records yields one row with
    a null ``position``. ``bad_field`` names an unparseable timestamp or number, or a missing ``time``, and is null
    for valid records. ``record`` holds an invalid record's original JSON from ``raw_json``, with all its fields.
    """

    def parse_timestamps(record: Column) -> Column:
        return struct(
            record.alias("fields"),
            *(iso_to_epoch(record[name]).alias(name) for name in _TIME_FIELDS),
        )

    def find_invalid_field(parsed_record: Column) -> Column:
        return (
            when(parsed_record["time"].isNull(), "time")
            .when(
                parsed_record["imported_at"].isNull()
                & parsed_record["fields"]["imported_at"].isNotNull(),
                "imported_at",
            )
            .otherwise(
                get(
                    array_remove(parsed_record["fields"][MISTYPED_FIELD], "timezone"), 0
                )
            )
        )

    # Reparse the raw JSON only for messages that contain an invalid record.
    has_invalid_record = exists(
        "timed", lambda parsed_record: find_invalid_field(parsed_record).isNotNull()
    )
    raw_records = coalesce(
        when(has_invalid_record, from_json(raw_json, "array<string>")), array()
    ).alias("original")
    entries = arrays_zip("timed", raw_records).alias("_entries")
    # Evaluate ``passthrough_cols`` before exploding, or the whole source message would be copied for every record.
    projected_df = with_columns_evaluated_once(
        messages_df, timed=transform("batch", parse_timestamps)
    ).select(*passthrough_cols, entries)
    records_df = projected_df.select(
        "*", posexplode_outer("_entries").alias("position", "entry")
    ).drop("_entries")
    parsed_record = col("entry.timed")
    output_columns = {name: parsed_record[name] for name in _TIME_FIELDS}
    output_columns |= {
        name: parsed_record["fields"][name]
        for name in ("temperature_2m", *LOCATION.names)
    }
    invalid_record_json = when(col("bad_field").isNotNull(), col("entry.original"))
    return (
        records_df.withColumns(
            output_columns | {"bad_field": find_invalid_field(parsed_record)}
        )
        .withColumn("record", invalid_record_json)
        .drop("entry")
    )
