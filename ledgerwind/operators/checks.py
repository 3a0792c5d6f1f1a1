"""Data quality checks. Each ``check_*`` function returns its violations, so an empty result means it passed."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from ledgerwind.frames import union_batches
from ledgerwind.functions.casts import finite_decimal, strict_date
from ledgerwind.operators.models import (
    ANNUAL_KEY,
    HOURLY_KEY,
    filter_full_year_filings,
    filter_identified_filings,
)

# Metrics that can legitimately be negative: profits, losses and earnings per share.
NEGATIVE_ALLOWED_METRICS = (
    "EarningsPerShareBasic",
    "EarningsPerShareDiluted",
    "GrossProfit",
    "IncomeLossFromContinuingOperationsBeforeIncomeTaxesExtraordinaryItemsNoncontrollingInterest",
    "NetIncomeLoss",
    "OperatingIncomeLoss",
)


class RowCheck(NamedTuple):
    """A check that is evaluated independently for each row."""

    test: str
    column: str
    fails: Column


class GroupCheck(NamedTuple):
    """A check across multiple rows; ``violations`` returns one row per failure."""

    test: str
    column: str
    violations: Callable[[DataFrame], DataFrame]


class UniqueKeyCheck(NamedTuple):
    """A check that each key occurs at most once among the rows matching the ``counted`` predicate."""

    test: str
    column: str
    keys: Sequence[str]
    counted: Column


Check = RowCheck | GroupCheck | UniqueKeyCheck


def check_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, treating nulls as equal."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, ignoring keys that contain a null."""
    return check_duplicate_keys(df.filter(_is_key_non_null(keys)), keys)


def _is_key_non_null(keys: Sequence[str]) -> Column:
    return reduce(operator.and_, (col(key).isNotNull() for key in keys))


def check_accepted_values(
    df: DataFrame, column: str, accepted_df: DataFrame
) -> DataFrame:
    """Return the non-null values of ``column`` that are missing from ``accepted_df``, with their row counts."""
    counts_df = (
        df.dropna(subset=[column]).groupBy(column).agg(F.count("*").alias("n_records"))
    )
    return counts_df.join(accepted_df.select(column).distinct(), column, "left_anti")


def _is_invalid_negative(exempt_metrics: Sequence[str]) -> Column:
    return (col("value") < 0) & ~col("metric").isin(*exempt_metrics)


def check_non_negative(
    annual_df: DataFrame, exempt_metrics: Sequence[str] = NEGATIVE_ALLOWED_METRICS
) -> DataFrame:
    """Return the facts with a negative value whose metric is not in ``exempt_metrics``."""
    return annual_df.filter(_is_invalid_negative(exempt_metrics)).select(
        *ANNUAL_KEY, "value"
    )


def build_not_null_checks(*columns: str) -> list[RowCheck]:
    """Build a not-null check for each of ``columns``."""
    return [RowCheck("not_null", column, col(column).isNull()) for column in columns]


def build_financial_checks(watchlist_df: DataFrame) -> dict[str, list[Check]]:
    """Build the 15 checks for the financial models, keyed by model name."""
    watchlist_check = GroupCheck(
        "accepted_values",
        "ticker",
        lambda df: check_accepted_values(df, "ticker", watchlist_df),
    )
    return {
        "stg_company_financials": [
            *build_not_null_checks(*ANNUAL_KEY, "value"),
            watchlist_check,
        ],
        "fct_company_financials": [
            *build_not_null_checks(*ANNUAL_KEY),
            watchlist_check,
            UniqueKeyCheck("no_duplicate_rows", "period_end", ANNUAL_KEY, lit(True)),
            RowCheck(
                "not_negative", "value", _is_invalid_negative(NEGATIVE_ALLOWED_METRICS)
            ),
        ],
        "dim_company": [
            *build_not_null_checks("ticker", "cik", "entity_name"),
            UniqueKeyCheck(
                "unique", "ticker", ["ticker"], _is_key_non_null(["ticker"])
            ),
        ],
    }


def build_weather_checks() -> dict[str, list[Check]]:
    """Build the five checks for the weather models, keyed by model name."""
    not_null_checks = build_not_null_checks("observation_time", "temperature_f")
    unique_check = UniqueKeyCheck(
        "unique", "observation_time", HOURLY_KEY, _is_key_non_null(HOURLY_KEY)
    )
    return {
        "stg_weather_hourly": [*not_null_checks],
        "fct_weather_hourly": [*not_null_checks, unique_check],
    }


def run_checks(
    models: dict[str, DataFrame], checks_by_model: dict[str, list[Check]]
) -> DataFrame:
    """Count the failures of every check. A model's row checks and unique key check share a single scan."""
    results = [
        result
        for model, checks in checks_by_model.items()
        for result in _count_failures(model, models[model], checks)
    ]
    return union_batches(results).withColumn("passed", col("failures") == 0)


def _count_failures(
    model: str, df: DataFrame, checks: Sequence[Check]
) -> list[DataFrame]:
    def aggregate_failures(
        source_df: DataFrame, counts: list[tuple[Check, Column]]
    ) -> DataFrame:
        results = (
            struct(lit(model), lit(check.test), lit(check.column), count)
            for check, count in counts
        )
        aggregated_df = source_df.agg(array(*results).alias("results"))
        return aggregated_df.select(
            inline("results").alias("model", "test", "column_name", "failures")
        )

    row_check_counts = [
        (check, count_if(check.fails))
        for check in checks
        if isinstance(check, RowCheck)
    ]
    result_dfs = [
        aggregate_failures(check.violations(df), [(check, F.count("*"))])
        for check in checks
        if isinstance(check, GroupCheck)
    ]
    for check in (check for check in checks if isinstance(check, UniqueKeyCheck)):
        combined_counts, row_check_counts = [
            *row_check_counts,
            (check, (count_if(check.counted) > 1).cast("long")),
        ], []
        per_key_df = df.groupBy(*check.keys).agg(
            array(*(count for _, count in combined_counts)).alias("counts")
        )
        totals = (
            coalesce(F.sum(col("counts")[index]), lit(0))
            for index in range(len(combined_counts))
        )
        result_dfs.append(
            aggregate_failures(
                per_key_df,
                [(test, total) for (test, _), total in zip(combined_counts, totals)],
            )
        )
    return (
        [aggregate_failures(df, row_check_counts), *result_dfs]
        if row_check_counts
        else result_dfs
    )


def explain_nulls(raw_df: DataFrame) -> DataFrame:
    """Return the raw filing rows whose period or value is null after staging, with the raw text and the cause."""
    parsers = {"period_end": strict_date, "value": finite_decimal}
    parse_results = (
        struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("raw_text"),
            parse(col(name)).isNull().alias("fails"),
        )
        for name, parse in parsers.items()
    )
    cause = (
        when(col("raw_text").isNull(), "null")
        .when(col("raw_text") == "", "empty")
        .otherwise("unreadable")
    )
    failures_df = (
        filter_identified_filings(raw_df)
        .select("ticker", "metric", "fiscal_year", inline(array(*parse_results)))
        .filter("fails")
    )
    return failures_df.drop("fails").withColumn("cause", cause)


def explain_duplicate_tickers(companies_df: DataFrame) -> DataFrame:
    """Return the duplicate tickers in the company dimension, with their distinct CIK and name counts."""
    counts_df = companies_df.groupBy("ticker").agg(
        F.count("*").alias("n_records"),
        count_distinct("cik").alias("ciks"),
        count_distinct("entity_name").alias("names"),
    )
    return counts_df.filter(col("n_records") > 1)


def explain_duplicate_facts(staged_df: DataFrame) -> DataFrame:
    """Return the duplicate annual keys, and whether the value is ambiguous after ranking by filing date and frame."""
    row_count = F.count("*")
    value_count = F.count("value")
    values_differ = (value_count > 0) & (
        (value_count < row_count) | (F.min("value") != F.max("value"))
    )
    by_filing = filter_full_year_filings(staged_df).groupBy(
        *ANNUAL_KEY, "filed_date", "frame"
    )
    filings_df = by_filing.agg(
        row_count.alias("tied"), values_differ.alias("ambiguous")
    )
    sort_key = struct(
        isnull("filed_date"), -unix_date("filed_date"), isnull("frame"), "frame"
    )
    return (
        filings_df.groupBy(*ANNUAL_KEY)
        .agg(
            F.sum("tied").alias("cnt"),
            min_by(struct("tied", "ambiguous"), sort_key).alias("leading"),
        )
        .filter(col("cnt") > 1)
        .select(*ANNUAL_KEY, "cnt", "leading.*")
    )
