"""Tests for the cast, time, text formatting and JSON column functions. The malformed values are synthetic."""

from datetime import date, datetime
from math import inf, nan

import pytest
from pyspark.sql.functions import col, from_json
from pyspark.sql.types import ArrayType

from ledgerwind.functions import casts, json_values, text, times
from ledgerwind.schemas import VARIANT, ANY_OBJECT, DOUBLE, INT, TEXT, schema
from tests.support import frame, collect_sorted


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, input_type, expected):
        df = frame(spark, f"id int, x {input_type}", enumerate(expected))
        assert (
            dict(
                zip(
                    expected,
                    collect_sorted(df.withColumn("y", column_fn(col("x"))), "id", "y"),
                )
            )
            == expected
        )

    return assert_outputs


def test_strict_date(check):
    invalid = [
        "",
        "2021",
        "2023-6-30",
        "2022-02-30",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        "2024-02-29T00",
        None,
    ]
    check(
        casts.strict_date,
        "string",
        {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)},
    )


def test_finite_decimal_from_string(check):
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "1,250,000",
        "(4500)",
        "1d",
        "0x10",
        "\t1",
        "",
        ".",
        "١",
        None,
    ]
    check(
        casts.finite_decimal,
        "string",
        {" -1.5E+09 ": -1.5e9, "+.5": 0.5, "7.": 7.0, **dict.fromkeys(invalid)},
    )


def test_finite_decimal_from_double(check):
    check(
        casts.finite_decimal,
        "double",
        {0.1 + 0.2: 0.1 + 0.2, 4e11: 4e11, nan: None, -inf: None},
    )


def test_from_epoch(check):
    expected = {
        0: datetime(1970, 1, 1),
        1741487400: datetime(2025, 3, 9, 2, 30),
        1741487400000: None,
        2**63 - 1: None,
    }
    check(
        lambda seconds: times.from_epoch(seconds).cast("string"),
        "long",
        {k: v and str(v) for k, v in expected.items()},
    )


def test_iso_to_epoch(check):
    invalid = [
        "2025-03-09",
        "2025-03-09 02:30",
        "2025-03-09T02:30Z",
        "2025-03-09T24:00",
        "2025-02-29T00:00",
        None,
    ]
    valid = {
        "2025-03-09T02:30": 1741487400,
        "2025-03-09T02:30:01.999999999": 1741487401,
        "1969-12-31T23:59:59.5": -1,
    }
    check(times.iso_to_epoch, "string", {**valid, **dict.fromkeys(invalid)})


def test_timestamps_in_dst_gap_are_not_shifted(check):
    timestamp = datetime(2025, 3, 9, 2, 30, 9, 250000)
    check(times.iso_text, "timestamp_ntz", {timestamp: "2025-03-09T02:30:09.250000"})
    check(times.epoch_micros, "timestamp_ntz", {timestamp: 1741487409250000})
    check(
        lambda value: times.hour_start(value).cast("string"),
        "timestamp_ntz",
        {timestamp: "2025-03-09 02:00:00"},
    )
    check(
        lambda value: times.iso_text(times.from_epoch_micros(value)),
        "long",
        {-1: "1969-12-31T23:59:59.999999"},
    )


def test_floor_div(check):
    check(
        lambda number: times.floor_div(number, 10),
        "long",
        {19: 1, 0: 0, -1: -1, -10: -1, 2**62 + 7: (2**62 + 7) // 10},
    )


def test_identifier_formatting(check):
    check(
        text.padded_cik,
        "long",
        {42: "0000000042", 123456789012: "123456789012", None: None},
    )
    check(
        text.run_folder,
        "string",
        {"manual__2025-03-29T00:00+00:00": "manual__2025-03-29T00_00_00_00"},
    )


def test_number_formatting(check):
    check(
        text.billions_text,
        "double",
        {
            1234.5e9: "$1234.50B",
            1005e6: "$1.01B",
            -125e6: "$-0.13B",
            -4.0: "$-0.00B",
            None: "N/A",
        },
    )
    check(text.percent_text, "double", {0.5: "50.0%", -12.3456: "-1234.6%"})


def test_valid_json_requires_exactly_one_well_formed_value(spark):
    valid = ["[]", ' [{"a": 1, "a": 2}]\n', "{}", "null", '"text"', "[1]"]
    invalid = [
        None,
        "",
        "[] x",
        "[],[]",
        "[]]",
        '[], "a": 1',
        "[{},]",
        "[{'a': 1}]",
        '[{"a": 01}]',
        '[{"a": Infinity}]',
        '["\t"]',
    ]
    df = frame(spark, "id int, text string", enumerate(valid + invalid))
    parsed_df = json_values.with_parsed_json(df, col("text"), ArrayType(ANY_OBJECT))
    expected = (
        [(True, True)] * 2 + [(True, False)] * 4 + [(False, False)] * len(invalid)
    )
    assert collect_sorted(parsed_df, "id", "is_json", "fits") == expected


def test_only_unquoted_nan_becomes_null(check):
    long_text = '["' + '\\"NaN' * 50_000 + '",'
    check(
        json_values.nan_as_null,
        "string",
        {
            '[NaN,"NaN","\\\\",NaN]': '[null,"NaN","\\\\",null]',
            long_text + "NaN]": long_text + "null]",
        },
    )


@pytest.mark.parametrize(
    ("data_type", "readable"),
    [
        (TEXT, {'"12"': "12"}),
        (DOUBLE, {"12": 12.0, "12.0": 12.0, "12.5": 12.5, "1e10": 1e10}),
        (INT, {"12": 12, "12.0": 12}),
    ],
)
def test_values_are_not_coerced(check, data_type, readable):
    null_defaults = dict.fromkeys(
        ['"12"', "12", "12.0", "12.5", "1e10", "true", "null", "[12]", '{"a": 12}']
    )
    check(
        lambda value: json_values.read_as(from_json(value, VARIANT), data_type),
        "string",
        null_defaults | readable,
    )


@pytest.mark.parametrize("colon", [":", " : "])
def test_type_mismatch_nulls_only_the_affected_field(spark, colon):
    json_records = [
        '{"name":"7","size":1}',
        '{"name":7,"size":1}',
        '{"n\\u0061me":7,"size":1}',
        '{"name":"7","size":"1"}',
        '{"size":"NaN"}',
    ]
    df = frame(
        spark,
        "id int, text string",
        [
            (i, f'[{record},{{"size":2}}]'.replace(":", colon))
            for i, record in enumerate(json_records)
        ],
    )
    parsed = collect_sorted(
        json_values.with_parsed_records(
            df, col("text"), schema(name=TEXT, size=DOUBLE)
        ),
        "id",
        "parsed",
    )
    assert [
        (name, size, mistyped_fields or [])
        for (name, size, mistyped_fields), _ in parsed
    ] == [
        ("7", 1.0, []),
        (None, 1.0, ["name"]),
        (None, 1.0, ["name"]),
        ("7", None, ["size"]),
        (None, None, ["size"]),
    ]
    assert {next_record.size for _, next_record in parsed} == {2.0}
