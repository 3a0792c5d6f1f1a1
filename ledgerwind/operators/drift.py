"""Detect schema drift in the records on a topic."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    count,
    count_if,
    explode,
    lit,
    map_keys,
    sha2,
    sort_array,
    try_element_at,
)
from pyspark.sql.types import MapType, StructField, StructType

from ledgerwind.functions.json_values import (
    is_missing_or_null,
    is_json_number,
    is_json_string,
)
from ledgerwind.operators.messages import parse_messages
from ledgerwind.schemas import VARIANT, TEXT


def _has_type_mismatch(field: StructField) -> Column:
    value = try_element_at("record", lit(field.name))
    return ~is_missing_or_null(value) & ~(
        is_json_string(value) if field.dataType == TEXT else is_json_number(value)
    )


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def detect_schema_drift(
    messages_df: DataFrame, expected_schema: StructType
) -> DataFrame:
    """Compare each distinct set of field names with ``expected_schema``, with record counts and first and last seen times."""
    records_df = parse_messages(messages_df, MapType(TEXT, VARIANT)).select(
        "sent_at", explode("batch").alias("record")
    )
    field_sets_df = records_df.groupBy(
        sort_array(array_distinct(map_keys("record"))).alias("names")
    ).agg(
        count("*").alias("records"),
        count_if(reduce(operator.or_, map(_has_type_mismatch, expected_schema))).alias(
            "mistyped"
        ),
        F.min("sent_at").alias("first_seen"),
        F.max("sent_at").alias("last_seen"),
    )
    actual_fields = col("names")
    expected_fields = lit(expected_schema.names)
    return field_sets_df.select(
        _join_sorted_names(actual_fields).alias("fields"),
        sha2(_join_sorted_names(actual_fields), 256).alias("fingerprint"),
        _join_sorted_names(array_except(expected_fields, actual_fields)).alias(
            "missing"
        ),
        _join_sorted_names(array_except(actual_fields, expected_fields)).alias("extra"),
        "records",
        "mistyped",
        "first_seen",
        "last_seen",
    )
