"""Serialize, parse and decode messages. Each message is a JSON array of flat records, keyed by run id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from ledgerwind.frames import spread
from ledgerwind.functions.json_values import (
    nan_as_null,
    to_json_with_nulls,
    with_parsed_json,
    with_parsed_records,
)
from ledgerwind.functions.times import floor_div
from ledgerwind.operators.forecasts import cast_weather_batch
from ledgerwind.operators.ordering import with_row_numbers
from ledgerwind.schemas import (
    ANY_OBJECT,
    FILING_RECORD,
    FORECAST_RECORD,
    MESSAGE_POSITION,
    RAW_WEATHER,
)

POSITION_COLUMNS = MESSAGE_POSITION.names
ARRIVAL_ORDER = ["sent_at", *POSITION_COLUMNS]
RECORDS_PER_MESSAGE = 1000
# One message uses roughly as much memory as this many flat rows.
_MESSAGE_ROW_WEIGHT = 250


def collect_json_payload(fields: Sequence[str]) -> Column:
    """Aggregate a bounded group of rows into a JSON array payload."""
    return to_json_with_nulls(collect_list(struct(*fields))).alias("payload")


def pack_batches(
    records_df: DataFrame, keys: Sequence[str], max_records: int = RECORDS_PER_MESSAGE
) -> DataFrame:
    """Pack each key's records into the fewest payloads of at most ``max_records``.

    Rows are numbered in their current partitions and then grouped by chunk, so a hot key is split across many tasks.
    """
    numbered_df = with_row_numbers(records_df.sortWithinPartitions(*keys), keys)
    chunk_index = floor_div(col("position") - 1, max_records).cast("int").alias("chunk")
    chunk_count = (
        floor_div(col("group_size") + (max_records - 1), max_records)
        .cast("int")
        .alias("chunks")
    )
    return numbered_df.groupBy(*keys, chunk_index, chunk_count).agg(
        collect_json_payload(records_df.columns)
    )


def to_messages(
    payloads_df: DataFrame, run_id: Column, sent_at: Column, headers: Sequence[str] = ()
) -> DataFrame:
    """Wrap each ``payload`` as a UTF-8 message that is ready to publish."""
    key = run_id.cast("binary").alias("msg_key")
    value = col("payload").cast("binary").alias("msg_value")
    return payloads_df.select(sent_at.alias("sent_at"), key, value, *headers)


def deduplicate_messages(
    messages_df: DataFrame, task_rows: Sequence[int] = ()
) -> DataFrame:
    """Drop redelivered messages. Non-streaming input is also repartitioned with ``spread`` to bound task size."""
    partitioned_df = (
        messages_df
        if messages_df.isStreaming
        else spread(messages_df, POSITION_COLUMNS, _MESSAGE_ROW_WEIGHT, task_rows)
    )
    return partitioned_df.dropDuplicates(POSITION_COLUMNS)


def _decode_message_text() -> Column:
    text = col("msg_value").cast("string")
    return when(is_valid_utf8(text), nan_as_null(text))


def _with_batch(parsed_df: DataFrame) -> DataFrame:
    """Add ``run_id``, plus the ``batch`` of records for valid messages or a ``fault`` reason for malformed ones."""
    is_valid = col("fits") & ~exists("parsed", lambda record: record.isNull())
    error_reason = (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "no_value")
        .when(~col("is_json"), "not_json")
        .when(~is_valid, "not_records")
    )
    run_id = make_valid_utf8(col("msg_key").cast("string"))
    new_cols = {
        "run_id": run_id,
        "batch": when(is_valid, col("parsed")),
        "fault": error_reason,
    }
    return parsed_df.withColumns(new_cols).drop("is_json", "fits", "parsed")


def parse_messages(messages_df: DataFrame, record_type: DataType) -> DataFrame:
    """Add ``run_id``, ``fault`` and the parsed ``batch`` of records. ``record_type`` must accept any JSON object."""
    return _with_batch(
        with_parsed_json(messages_df, _decode_message_text(), ArrayType(record_type))
    )


def inspect_messages(messages_df: DataFrame) -> DataFrame:
    """Add ``run_id``, ``fault`` and the number of ``records``, without decoding any field."""
    parsed_df = parse_messages(messages_df, ANY_OBJECT)
    return parsed_df.withColumn("records", coalesce(array_size("batch"), lit(0))).drop(
        "batch"
    )


def decode_batches(
    messages_df: DataFrame, schema: StructType, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode valid messages into one row per record, with ``keep_cols`` followed by the ``schema`` fields.

    ``keep_cols`` may include any message column, ``run_id`` and the record's ``position``.
    """
    parsed_df = _with_batch(
        with_parsed_records(messages_df, _decode_message_text(), schema)
    )
    records_df = parsed_df.select("*", posexplode("batch").alias("position", "record"))
    return records_df.select(*keep_cols, *(f"record.{name}" for name in schema.names))


def decode_filings(messages_df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Decode filing records from valid messages. Missing fields and fields of the wrong type become null."""
    return decode_batches(messages_df, FILING_RECORD, keep_cols)


def validate_forecast_records(messages_df: DataFrame) -> DataFrame:
    """Return one row per forecast record, valid or not. A message with no records yields one row with a null ``position``.

    The raw key and value are retained only for malformed messages.
    """
    parsed_df = _with_batch(
        with_parsed_records(messages_df, _decode_message_text(), FORECAST_RECORD)
    )
    dead_letter_cols = (
        when(col("fault").isNotNull(), col(name)).alias(name)
        for name in ("msg_key", "msg_value")
    )
    keep_cols = [*ARRIVAL_ORDER, "location_id", "fault", *dead_letter_cols]
    return cast_weather_batch(parsed_df, col("msg_value").cast("string"), keep_cols)


def is_valid_record() -> Column:
    """Return whether a row from ``validate_forecast_records`` is a valid record that can be loaded."""
    return col("bad_field").isNull()


def count_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return one row per forecast message, with its count of valid ``records``."""
    valid_count = count_if(is_valid_record()).cast("int")
    return validated_df.groupBy(*POSITION_COLUMNS, "location_id", "sent_at").agg(
        valid_count.alias("records")
    )


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their partition, offset and invalid field."""
    invalid_df = validated_df.filter(col("position").isNotNull() & ~is_valid_record())
    return invalid_df.select(
        *POSITION_COLUMNS, "position", "location_id", "sent_at", "bad_field", "record"
    )


def decode_forecasts(
    messages_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Decode valid forecast records into the raw table's schema."""
    return (
        validate_forecast_records(messages_df)
        .filter(is_valid_record())
        .select(*keep_cols, *RAW_WEATHER.names)
    )


def get_dead_letter_messages(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the messages that have a ``fault``, with their original key and value."""
    return parsed_df.filter(col("fault").isNotNull()).select(
        lit(feed).alias("feed"),
        *POSITION_COLUMNS,
        "sent_at",
        col("fault").alias("reason"),
        coalesce(octet_length("msg_value"), lit(0)).cast("long").alias("value_bytes"),
        "msg_key",
        "msg_value",
    )


def summarize_partition_offsets(inspected_df: DataFrame) -> DataFrame:
    """Return message and record counts per topic partition, with the next offset to consume."""
    return inspected_df.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        count("fault").alias("unreadable"),
        F.sum("records").alias("records"),
        F.min("msg_offset").alias("first_offset"),
        (F.max("msg_offset") + 1).alias("next_offset"),
        F.max("sent_at").alias("last_sent_at"),
    )
