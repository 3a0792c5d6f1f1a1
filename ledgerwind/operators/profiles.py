"""Single-pass profiling of raw tables: row counts, plausibility checks, column statistics and samples."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from ledgerwind.functions.casts import finite_or_null, finite_decimal, strict_date
from ledgerwind.functions.json_values import to_json_with_nulls
from ledgerwind.functions.times import valid_epoch_or_null, datetime_to_epoch_seconds

# A timestamp on 1 January 1970 indicates a missing value stored as epoch zero.
MIN_PLAUSIBLE_TIME = datetime(1970, 1, 2)
FORECAST_HORIZON = timedelta(days=7)
# -100 °C to 100 °C.
PLAUSIBLE_FAHRENHEIT_RANGE = (-148, 212)
# Expected (min, max) row counts per company and filing day, and per location and import.
FILING_DAY_ROW_BOUNDS = (1, 100)
IMPORT_ROW_BOUNDS = (1, FORECAST_HORIZON // timedelta(hours=1))
# 2**14 HyperLogLog registers keep the standard error of a distinct count under one percent.
_SKETCH_BITS = 14


class PlausibilityRule(NamedTuple):
    """A column's parse expression (null on failure) and optional inclusive bounds for the parsed value."""

    column: str
    reading: Column
    bounds: tuple[object, object] | None = None


def build_financial_rules(as_of: datetime) -> list[PlausibilityRule]:
    """Build the plausibility rules for raw filing facts at ``as_of``."""
    date_bounds = (MIN_PLAUSIBLE_TIME.date(), as_of.date())
    date_rules = [
        PlausibilityRule(name, strict_date(col(name)), date_bounds)
        for name in ("period_end", "filed_date")
    ]
    return [*date_rules, PlausibilityRule("value", finite_decimal(col("value")))]


def build_weather_rules(as_of: datetime) -> list[PlausibilityRule]:
    """Build the plausibility rules for raw hourly forecasts at ``as_of``."""
    min_epoch = datetime_to_epoch_seconds(MIN_PLAUSIBLE_TIME)
    return [
        PlausibilityRule(
            "time",
            valid_epoch_or_null(col("time")),
            (min_epoch, datetime_to_epoch_seconds(as_of + FORECAST_HORIZON)),
        ),
        PlausibilityRule(
            "imported_at",
            valid_epoch_or_null(col("imported_at")),
            (min_epoch, datetime_to_epoch_seconds(as_of)),
        ),
        PlausibilityRule(
            "temperature_2m",
            finite_or_null(col("temperature_2m")),
            PLAUSIBLE_FAHRENHEIT_RANGE,
        ),
    ]


def _aggregate_per_column(
    rows: DataFrame, aggregates_by_column: dict[str, Sequence[Column]]
) -> DataFrame:
    """Return one row per column with its row count, null count and the given aggregates."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("nulls"),
            *aggregates,
        )
        for name, aggregates in aggregates_by_column.items()
    )
    return rows.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def check_plausibility(rows: DataFrame, rules: Iterable[PlausibilityRule]) -> DataFrame:
    """Count null, unparseable and out-of-range values for each rule's column. An all-null column fails."""

    def build_aggregates(rule: PlausibilityRule) -> list[Column]:
        is_out_of_range = (
            ~rule.reading.between(*rule.bounds) if rule.bounds else lit(False)
        )
        unparseable_count = count(rule.column) - count(rule.reading)
        return [
            unparseable_count.alias("unreadable"),
            count_if(is_out_of_range).alias("out_of_range"),
        ]

    passed = (
        (col("nulls") < col("row_count"))
        & (col("unreadable") == 0)
        & (col("out_of_range") == 0)
    )
    return _aggregate_per_column(
        rows, {rule.column: build_aggregates(rule) for rule in rules}
    ).withColumn("passed", passed)


def check_row_counts(
    rows: DataFrame,
    expected_df: DataFrame,
    key_col: str,
    batch_time: Column,
    bounds: tuple[int, int],
) -> DataFrame:
    """Check the row count per key and batch time against ``bounds``. An expected key with no rows fails."""
    counts_df = rows.groupBy(
        key_col, batch_time.cast("timestamp_ntz").alias("batch_at")
    ).agg(count("*").alias("row_count"))
    missing_df = expected_df.select(key_col).subtract(rows.select(key_col).distinct())
    row_count = coalesce("row_count", lit(0))
    return counts_df.unionByName(missing_df, allowMissingColumns=True).select(
        col(key_col).cast("string").alias("subject"),
        "batch_at",
        row_count.alias("row_count"),
        lit(bounds[0]).alias("min_rows"),
        lit(bounds[1]).alias("max_rows"),
        when(row_count < bounds[0], "too_few")
        .when(row_count > bounds[1], "too_many")
        .otherwise("ok")
        .alias("verdict"),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's row count, null count and approximate distinct count."""

    def build_aggregates(name: str) -> list[Column]:
        sketch = hll_sketch_agg(name, _SKETCH_BITS)
        return [
            (count(name) == 0).alias("all_null"),
            hll_sketch_estimate(sketch).alias("distinct_estimate"),
        ]

    hashed_df = rows.select(
        *(
            when(col(name).isNotNull(), xxhash64(name)).alias(name)
            for name in rows.columns
        )
    )
    return _aggregate_per_column(
        hashed_df, {name: build_aggregates(name) for name in rows.columns}
    )


def profile_table(rows: DataFrame, **max_exprs: Column) -> DataFrame:
    """Return one row with the ``row_count`` and the maximum of each expression in ``max_exprs``."""
    return rows.agg(
        count("*").alias("row_count"),
        *(F.max(expr).alias(name) for name, expr in max_exprs.items()),
    )


def check_schema(
    actual: Iterable[str], expected: Iterable[str]
) -> tuple[list[str], list[str]]:
    """Return the missing and extra column names, lowercased and sorted."""
    actual, expected = {name.lower() for name in actual}, {
        name.lower() for name in expected
    }
    return sorted(expected - actual), sorted(actual - expected)


def nullify_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since JSON and some databases cannot represent them."""
    float_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return rows.withColumns({name: finite_or_null(col(name)) for name in float_cols})


def sample_latest_rows(
    rows: DataFrame, timestamp: Column, sample_size: int = 5
) -> DataFrame:
    """Return the latest ``sample_size`` rows by ``timestamp`` as JSON records, numbered from 1."""
    timestamped_df = rows.withColumn("sort_time", timestamp.cast("timestamp_ntz"))
    latest_df = nullify_non_finite(
        timestamped_df.orderBy(desc_nulls_last("sort_time")).limit(sample_size)
    ).dropna(subset=["sort_time"])
    entry = struct(
        "sort_time", to_json_with_nulls(struct(*rows.columns)).alias("record")
    )
    collected_df = latest_df.agg(
        sort_array(collect_list(entry), asc=False).alias("entries")
    )
    indexed_df = collected_df.select(posexplode("entries").alias("index", "entry"))
    return indexed_df.select((col("index") + 1).alias("position"), "entry.*")
