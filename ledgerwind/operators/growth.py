"""Period-over-period growth, computed from the annual facts.

All windows run after deduplication, on one row per company and year or period, so window partition
size depends on the number of periods rather than the number of filings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    lower,
    max_by,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from ledgerwind.operators.models import ANNUAL_KEY

# Maps each headline metric's column name to its accounting concept.
HEADLINE_METRICS = {
    "revenue": "RevenueFromContractWithCustomerExcludingAssessedTax",
    "net_income": "NetIncomeLoss",
}
FEATURE_KEY = ["ticker", "fiscal_year"]
GROWTH_FEATURES = ["revenue_yoy_pct", "net_income_yoy_pct"]


def pct_change(column: str, window: WindowSpec) -> Column:
    """Return the change as a fraction of the previous row's signed value, or null if that value is null or zero."""
    return try_divide(column, lag(column).over(window)) - 1


def is_feature_metric(metrics: Mapping[str, str] = HEADLINE_METRICS) -> Column:
    """Return whether a row's metric is one of ``metrics`` (case-insensitive)."""
    return lower("metric").isin([metric.lower() for metric in metrics.values()])


def filter_feature_metrics(
    annual_df: DataFrame, metrics: Mapping[str, str] = HEADLINE_METRICS
) -> DataFrame:
    """Keep facts that match ``metrics`` (case-insensitive) and have a non-null fiscal year and value."""
    return annual_df.filter(
        is_feature_metric(metrics)
        & col("fiscal_year").isNotNull()
        & col("value").isNotNull()
    )


def pivot_metrics(
    annual_df: DataFrame,
    metrics: Mapping[str, str] = HEADLINE_METRICS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Pivot to one row per company and fiscal year, with a column for each of ``metrics``.

    A report repeats prior periods under its own fiscal year, so the latest period supplies that
    year's value. Ties are broken by the lowest value.
    """
    sort_key = struct("period_end", -col("value"))
    agg_exprs = [
        max_by("value", when(lower("metric") == metric.lower(), sort_key)).alias(name)
        for name, metric in metrics.items()
    ]
    return (
        filter_feature_metrics(annual_df, metrics)
        .groupBy(*within, *FEATURE_KEY)
        .agg(*agg_exprs)
    )


def drop_incomplete_features(
    features_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return features_df.dropna(subset=list(columns))


def compute_yoy_features(
    annual_df: DataFrame,
    metrics: Mapping[str, str] = HEADLINE_METRICS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute each company's growth over its previous reported year, dropping rows where any growth value is missing."""
    year_window = Window.partitionBy(*within, "ticker").orderBy("fiscal_year")
    growth_cols = {f"{name}_yoy_pct": pct_change(name, year_window) for name in metrics}
    return drop_incomplete_features(
        pivot_metrics(annual_df, metrics, within).withColumns(growth_cols),
        list(growth_cols),
    )


def build_growth_features(
    annual_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build the anomaly detector's input: the key and growth columns from ``compute_yoy_features``."""
    return compute_yoy_features(annual_df, within=within).select(
        *within, *FEATURE_KEY, *GROWTH_FEATURES
    )


def compute_metric_growth(annual_df: DataFrame) -> DataFrame:
    """Compute growth over the previous period per company and metric, excluding facts with a null ``period_end``."""
    period_window = Window.partitionBy("ticker", "metric").orderBy("period_end")
    return annual_df.filter(col("period_end").isNotNull()).select(
        *ANNUAL_KEY,
        "value",
        lag("period_end").over(period_window).alias("previous_period_end"),
        lag("value").over(period_window).alias("previous_value"),
        pct_change("value", period_window).alias("growth"),
    )


def find_fiscal_year_gaps(annual_df: DataFrame) -> DataFrame:
    """Return the fiscal years whose growth spans more than one year because intervening years are missing."""
    years_df = filter_feature_metrics(annual_df).select(*FEATURE_KEY).distinct()
    previous_year = lag("fiscal_year").over(
        Window.partitionBy("ticker").orderBy("fiscal_year")
    )
    return (
        years_df.withColumn("previous_year", previous_year)
        .withColumn(
            "missing_years", col("fiscal_year").cast("long") - col("previous_year") - 1
        )
        .filter(col("missing_years") > 0)
        .withColumn("missing_years", col("missing_years").try_cast("int"))
    )


def compute_growth_quantiles(features_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Summarize each growth feature's distribution per fiscal year. Quantile rank error is at most ``1 / accuracy``."""
    quantiles = percentile_approx("growth", [0.05, 0.5, 0.95], accuracy)
    return (
        features_df.unpivot("fiscal_year", GROWTH_FEATURES, "feature", "growth")
        .groupBy("fiscal_year", "feature")
        .agg(
            count("*").alias("companies"),
            F.min("growth").alias("lowest"),
            quantiles[0].alias("p05"),
            quantiles[1].alias("p50"),
            quantiles[2].alias("p95"),
            F.max("growth").alias("highest"),
        )
    )
