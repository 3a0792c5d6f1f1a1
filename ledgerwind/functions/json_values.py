"""Strict JSON parsing in which a type mismatch nulls only the affected field.

Documents are parsed with an explicit schema whose leaf fields are variants. A variant preserves its JSON
type, so the number 12 and the string "12" remain distinct until a reader below extracts a specific type.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    from_json,
    is_variant_null,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ledgerwind.frames import with_columns_evaluated_once
from ledgerwind.schemas import VARIANT, DOUBLE, TEXT, schema

# The suffix prevents collisions with input field names.
MISTYPED_FIELD = "mistyped_5c1f09e7b2"
_CONTENT = "content_5c1f09e7b2"
_END_MARK = "end_5c1f09e7b2"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Captures everything from the previous match up to the next NaN outside a string literal.
_BARE_NAN_PATTERN = r'\G((?:[^"N]*+"[^"\\]*+(?:\\.[^"\\]*+)*+")*+[^"N]*+)NaN'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value. They are valid JSON, but by default Spark rejects the whole value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_envelope(text: Column, data_type: DataType) -> Column:
    # from_json ignores anything after the first value. The envelope makes trailing text detectable: it
    # causes a syntax error, adds a third key, or closes the object before the end marker.
    envelope = concat(
        lit(f'{{"{_CONTENT}":{{"value":'), text, lit(f',"{_END_MARK}":null}}}}')
    )
    return from_json(
        envelope,
        schema(corrupt=TEXT, **{_CONTENT: MapType(TEXT, data_type)}),
        _STRICT_JSON_OPTIONS,
    )


def _get_envelope_value(envelope: Column) -> Column:
    return envelope[_CONTENT]["value"]


def _is_well_formed(envelope: Column) -> Column:
    return envelope["corrupt"].isNull() & map_keys(envelope[_CONTENT]).eqNullSafe(
        lit(["value", _END_MARK])
    )


def _matches_schema(envelope: Column) -> Column:
    return _is_well_formed(envelope) & _get_envelope_value(envelope).isNotNull()


def with_parsed_json(df: DataFrame, text: Column, data_type: DataType) -> DataFrame:
    """Parse ``text`` once and add three columns.

    ``is_json`` is true if the entire text is a single JSON value, and ``fits`` is true if its object and
    array structure matches ``data_type``. ``parsed`` holds the value, with null for any part that does
    not match the schema.
    """
    allow_duplicate_keys(df.sparkSession)
    envelope = col("_envelope")
    # Any JSON value can be read as a string, so a second parse distinguishes syntax errors from schema mismatches.
    is_json = _is_well_formed(envelope) | _is_well_formed(_parse_envelope(text, TEXT))
    result_columns = {
        "is_json": is_json,
        "fits": _matches_schema(envelope),
        "parsed": when(is_json, _get_envelope_value(envelope)),
    }
    return (
        with_columns_evaluated_once(df, _envelope=_parse_envelope(text, data_type))
        .withColumns(result_columns)
        .drop("_envelope")
    )


def nan_as_null(text: Column) -> Column:
    """Replace each unquoted NaN in JSON text with null. pandas uses NaN for missing numbers."""
    return when(
        text.contains("NaN"), regexp_replace(text, _BARE_NAN_PATTERN, "$1null")
    ).otherwise(text)


def to_json_with_nulls(value: Column) -> Column:
    """Serialize ``value`` to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def to_untyped_schema(record_schema: StructType) -> StructType:
    """Return ``record_schema`` with every field typed as a variant, so it accepts any JSON type."""
    return schema(**dict.fromkeys(record_schema.names, VARIANT))


def is_missing_or_null(value: Column) -> Column:
    """Return whether a field is missing or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_json_string(value: Column) -> Column:
    """Return whether a variant holds a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_json_number(value: Column) -> Column:
    """Return whether a variant holds a JSON number."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def read_as(value: Column, data_type: DataType) -> Column:
    """Cast a JSON string to a string, or a JSON number to a double or integer. Return null on a type mismatch."""
    converted = value.try_cast(data_type)
    if data_type == TEXT:
        return when(is_json_string(value), converted)
    if data_type == DOUBLE:
        return when(is_json_number(value), converted)
    is_integer = (schema_of_variant(value) == "BIGINT") | (
        read_as(value, DOUBLE) % 1 == 0
    )
    return when(is_integer, converted)


def read_fields(record: Column, record_schema: StructType) -> dict[str, Column]:
    """Return the fields of an untyped ``record`` by name, each cast to its type in ``record_schema``."""
    return {
        field.name: read_as(record[field.name], field.dataType)
        for field in record_schema
    }


def with_parsed_records(
    df: DataFrame, text: Column, record_schema: StructType
) -> DataFrame:
    """Like ``with_parsed_json``, but for an array of flat records typed by ``record_schema``.

    A mistyped field becomes null, and its name is listed in the record's extra ``MISTYPED_FIELD`` field. Reading
    variants costs three times as much as parsing, so it is only a fallback for rows where the typed parser
    hits an invalid number or might have coerced a non-string value to a string.
    """
    numeric_fields_pattern = "|".join(
        re.escape(field.name) for field in record_schema if field.dataType != TEXT
    )
    non_string_pattern = (
        rf':(?!\s*+["n])(?<=["\s]:)(?<!"(?:{numeric_fields_pattern})":)'
    )
    json_text = col("_text")
    typed_envelope = col("_plain")
    array_type = ArrayType(schema(record_schema, **{MISTYPED_FIELD: ArrayType(TEXT)}))
    typed_parse = when(
        ~json_text.rlike(non_string_pattern), _parse_envelope(json_text, array_type)
    )
    typed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(df, _text=text), _plain=typed_parse
    )

    def read_record(record: Column) -> Column:
        values = read_fields(record, record_schema)
        mistyped_names = (
            when(value.isNull() & ~is_missing_or_null(record[name]), name)
            for name, value in values.items()
        )
        mistyped_fields = array_compact(array(*mistyped_names)).alias(MISTYPED_FIELD)
        return when(
            record.isNotNull(),
            struct(
                *(value.alias(name) for name, value in values.items()), mistyped_fields
            ),
        )

    use_typed = _matches_schema(typed_envelope)
    fallback_df = with_parsed_json(
        typed_df,
        when(~use_typed, json_text),
        ArrayType(to_untyped_schema(record_schema)),
    )
    return _merge_typed_and_fallback(
        use_typed, fallback_df.drop("_text"), transform("parsed", read_record)
    )


def with_typed_json(
    df: DataFrame,
    text: Column,
    data_type: DataType,
    is_unambiguous: Callable[[Column], Column],
    fallback_type: DataType,
    convert: Callable[[Column], Column],
) -> DataFrame:
    """Like ``with_parsed_json`` with ``fallback_type``, then apply ``convert`` to produce a ``data_type`` value.

    Variant parsing is skipped if the text matches ``data_type`` and ``is_unambiguous`` confirms both paths would agree.
    """
    typed_envelope = col("_plain")
    use_typed = col("_sound")
    typed_df = with_columns_evaluated_once(df, _plain=_parse_envelope(text, data_type))
    validated_df = with_columns_evaluated_once(
        typed_df,
        _sound=_matches_schema(typed_envelope)
        & is_unambiguous(_get_envelope_value(typed_envelope)).eqNullSafe(True),
    )
    fallback_df = with_parsed_json(validated_df, when(~use_typed, text), fallback_type)
    return _merge_typed_and_fallback(
        use_typed,
        with_columns_evaluated_once(fallback_df, parsed=col("parsed")),
        convert(col("parsed")),
    ).drop("_sound")


def _merge_typed_and_fallback(
    use_typed: Column, fallback_df: DataFrame, fallback_value: Column
) -> DataFrame:
    merged_columns = {
        "is_json": use_typed | col("is_json"),
        "fits": use_typed | col("fits"),
        "parsed": when(use_typed, _get_envelope_value(col("_plain"))).otherwise(
            fallback_value
        ),
    }
    return with_columns_evaluated_once(fallback_df, **merged_columns).drop("_plain")
