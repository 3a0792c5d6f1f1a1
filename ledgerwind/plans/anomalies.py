"""Anomaly detection on company growth and hourly weather data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from ledgerwind.frames import materialize
from ledgerwind.functions.json_values import to_json_with_nulls
from ledgerwind.jobs import backtest, detection
from ledgerwind.operators import anomalies, forest, reports
from ledgerwind.operators.anomalies import DEFAULT_SETTINGS
from ledgerwind.operators.forest import ForestSettings
from ledgerwind.operators.growth import (
    FEATURE_KEY,
    GROWTH_FEATURES,
    build_growth_features,
)
from ledgerwind.operators.models import HOURLY_KEY
from ledgerwind.operators.series import compute_hourly_changes
from ledgerwind.plans.inputs import (
    AS_OF,
    load_annual_facts,
    load_hourly_temperatures,
    create_warehouse,
)
from ledgerwind.plans.models import stg_company_financials


def anomaly_detection_job(
    spark: SparkSession, data_dir: str, settings: ForestSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score and flag every company-year, persist the results, model and run metadata, and return the stored results."""
    warehouse = create_warehouse(spark, data_dir)
    detection.detect_anomalies(warehouse, load_annual_facts(spark, data_dir), settings)
    return detection.results_table(warehouse).read()


def anomaly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all scored company-years, ranked most anomalous first, with display text."""
    return reports.with_anomaly_display_columns(
        reports.rank_anomalies(anomaly_detection_job(spark, data_dir))
    )


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on all companies' growth features and return one row per tree."""
    trees_df = forest.iforest_fit(
        materialize(_load_growth_features(spark, data_dir)),
        FEATURE_KEY,
        GROWTH_FEATURES,
        DEFAULT_SETTINGS,
    )
    return trees_df.select(
        "tree_id",
        "training_rows",
        "sample_size",
        "depth_limit",
        array_size("nodes").alias("node_count"),
        to_json_with_nulls(col("nodes")).alias("nodes"),
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, last_training_year: int = 2023
) -> DataFrame:
    """Fit and save a forest on years through ``last_training_year``, then reload it and score all years without refitting."""
    warehouse = create_warehouse(spark, data_dir)
    features_df = materialize(_load_growth_features(spark, data_dir)).withColumn(
        "is_training", col("fiscal_year") <= last_training_year
    )
    model, training_df = anomalies.fit_and_flag(
        features_df.filter("is_training"), FEATURE_KEY, GROWTH_FEATURES
    )
    detection.persist_model(warehouse, "earlier_years", model, training_df)
    return detection.load_model(warehouse, "earlier_years").apply(features_df)


def flag_anomalies_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the most anomalous five percent of company-years using an approximate quantile threshold."""
    _, flagged_df = anomalies.fit_and_flag(
        _load_growth_features(spark, data_dir),
        FEATURE_KEY,
        GROWTH_FEATURES,
        rank_error=1e-4,
    )
    return flagged_df


def anomaly_run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log nine runs over a grid of contamination rates and tree counts, and compare the flagged anomalies."""
    annual_df = load_annual_facts(spark, data_dir)
    return detection.compare_runs(
        create_warehouse(spark, data_dir), annual_df, [0.01, 0.05, 0.1], [50, 100, 200]
    )


def audit_anomaly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run anomaly detection on two consecutive days, then audit the stored results against the run log."""
    warehouse = create_warehouse(spark, data_dir)
    annual_df = load_annual_facts(spark, data_dir)
    detection.detect_anomalies(
        warehouse, annual_df, run_id="run_1", detected_at=AS_OF - timedelta(days=1)
    )
    detection.detect_anomalies(warehouse, annual_df, run_id="run_2", detected_at=AS_OF)
    return detection.audit_results(warehouse)


def anomaly_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the detector as of each 31 March from 2011 to 2025, and report when each anomaly would first have been flagged."""
    as_of_dates = [date(year, 3, 31) for year in range(2011, 2026)]
    return backtest.run_backtest(
        create_warehouse(spark, data_dir),
        stg_company_financials(spark, data_dir),
        as_of_dates,
    )


def anomalies_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company's growth against other companies in the same fiscal year, fitting one forest per year."""
    return anomalies.flag_within_groups(
        _load_growth_features(spark, data_dir),
        FEATURE_KEY,
        GROWTH_FEATURES,
        by=["fiscal_year"],
    )


def weather_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly readings using temperature and hour-over-hour change as features."""
    changes_df = compute_hourly_changes(load_hourly_temperatures(spark, data_dir))
    _, flagged_df = anomalies.fit_and_flag(
        changes_df, HOURLY_KEY, ["temperature_f", "change_f"]
    )
    return flagged_df.drop("threshold")


def _load_growth_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_growth_features(load_annual_facts(spark, data_dir))
