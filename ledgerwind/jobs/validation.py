"""Validate that the raw tables exist, have the columns the models require, and have row counts within bounds."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerwind.frames import create_literal_df, materialize, union_batches
from ledgerwind.functions.casts import strict_date
from ledgerwind.functions.times import from_epoch
from ledgerwind.jobs.outcome import require_all_passed
from ledgerwind.operators.profiles import (
    FILING_DAY_ROW_BOUNDS,
    IMPORT_ROW_BOUNDS,
    check_row_counts,
    check_schema,
    profile_table,
)
from ledgerwind.schemas import (
    BOOLEAN,
    DATE,
    FINANCIALS,
    FORECAST_RECORD,
    LONG,
    RAW_FINANCIALS,
    TEXT,
    TIMESTAMP,
    WEATHER,
    schema,
)
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import OPS, Warehouse

_TABLE_STATS_SCHEMA = schema(
    row_count=LONG, latest_at=TIMESTAMP, latest_period_end=DATE
)
_REPORT_SCHEMA = schema(
    schema(
        table_name=TEXT, table_exists=BOOLEAN, missing_columns=TEXT, extra_columns=TEXT
    ),
    _TABLE_STATS_SCHEMA,
    passed=BOOLEAN,
)


def validation_report_table(warehouse: Warehouse) -> Table:
    """Return the table holding the latest validation report."""
    return warehouse.table(OPS, "validation_report", _REPORT_SCHEMA)


def validate_raw_tables(
    warehouse: Warehouse, financials: DataFrame | None, weather: DataFrame | None
) -> DataFrame:
    """Store and return each table's schema differences, row count and latest timestamps. Pass None for a missing table.

    If a table or column is missing, ``VerificationFailed`` is raised after the report is stored.
    """
    filing_stat_specs = {
        "latest_at": ("filed_date", _parse_date),
        "latest_period_end": ("period_end", _parse_date),
    }
    report = _validate_table(
        warehouse.spark,
        "raw_financials",
        financials,
        RAW_FINANCIALS.names,
        filing_stat_specs,
    ).union(
        _validate_table(
            warehouse.spark,
            "raw_weather",
            weather,
            FORECAST_RECORD.names,
            {"latest_at": ("time", _parse_epoch)},
        )
    )
    return require_all_passed(
        validation_report_table(warehouse).replace(report),
        "passed",
        "raw tables are missing or lack columns",
    )


def validate_row_counts(
    financials: DataFrame,
    watchlist: DataFrame,
    weather: DataFrame,
    locations: DataFrame,
    filing_day_bounds: tuple[int, int] = FILING_DAY_ROW_BOUNDS,
    import_bounds: tuple[int, int] = IMPORT_ROW_BOUNDS,
) -> DataFrame:
    """Return the row count of each filing day and import. Raise ``VerificationFailed`` if any is out of bounds."""
    counts_by_feed = {
        FINANCIALS: check_row_counts(
            financials,
            watchlist,
            "ticker",
            _parse_date(col("filed_date")),
            filing_day_bounds,
        ),
        WEATHER: check_row_counts(
            weather,
            locations,
            "location_id",
            from_epoch(col("imported_at")),
            import_bounds,
        ),
    }
    report = materialize(
        union_batches(
            df.select(lit(feed).alias("feed"), "*")
            for feed, df in counts_by_feed.items()
        )
    )
    return require_all_passed(
        report, col("verdict") == "ok", "batches have too few or too many rows"
    )


def _parse_date(column: Column) -> Column:
    return strict_date(column.cast("string"))


def _parse_epoch(column: Column) -> Column:
    return from_epoch(column.cast("string").try_cast("long"))


def _validate_table(
    spark: SparkSession,
    name: str,
    df: DataFrame | None,
    expected_columns: Sequence[str],
    stat_specs: dict[str, tuple[str, Callable[[Column], Column]]],
) -> DataFrame:
    """Return one table's report row. ``stat_specs`` maps each statistic to the column it is the maximum of and its parser."""
    missing, extra = check_schema([] if df is None else df.columns, expected_columns)
    if df is None:
        stats_df = create_literal_df(spark, [{}], _TABLE_STATS_SCHEMA)
    else:
        stat_cols = {
            stat: parse(col(column))
            for stat, (column, parse) in stat_specs.items()
            if column not in missing
        }
        stats_df = profile_table(
            df, **{"latest_at": lit(None), "latest_period_end": lit(None), **stat_cols}
        )
    schema_results = {
        "table_name": name,
        "table_exists": df is not None,
        "missing_columns": ",".join(missing),
        "extra_columns": ",".join(extra),
        "passed": not missing,
    }
    report = stats_df.withColumns(
        {column: lit(value) for column, value in schema_results.items()}
    )
    return report.select(
        *(col(field.name).cast(field.dataType) for field in _REPORT_SCHEMA)
    )
