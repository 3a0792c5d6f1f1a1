"""Backtest the anomaly detector on point-in-time filings for a set of as-of dates."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerwind.functions.times import utc_now
from ledgerwind.jobs.detection import GROWTH_SCHEMA, record_runs
from ledgerwind.operators.anomalies import (
    DEFAULT_SETTINGS,
    summarize_anomalies,
    flag_within_groups,
)
from ledgerwind.operators.forest import ForestSettings
from ledgerwind.operators.growth import (
    FEATURE_KEY,
    GROWTH_FEATURES,
    build_growth_features,
    is_feature_metric,
)
from ledgerwind.operators.history import get_annual_facts_as_of
from ledgerwind.operators.models import drop_filing_details
from ledgerwind.schemas import BOOLEAN, DATE, DOUBLE, schema
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import ANALYTICS, Warehouse

log = logging.getLogger(__name__)

EXPERIMENT = "anomaly_backtest"
_RESULT_SCHEMA = schema(
    schema(as_of=DATE),
    GROWTH_SCHEMA,
    anomaly_score=DOUBLE,
    is_anomaly=BOOLEAN,
    first_flagged_on=DATE,
)
_EMPTY_METRICS = {"n_total": 0, "n_anomalies": 0, "contamination_rate": 0.0}


def backtest_results_table(warehouse: Warehouse) -> Table:
    """Return the table of scores from the latest backtest, with one row per company-year and as-of date."""
    return warehouse.table(ANALYTICS, "anomaly_backtest", _RESULT_SCHEMA)


def run_backtest(
    warehouse: Warehouse,
    staged_df: DataFrame,
    as_of_dates: Sequence[date],
    settings: ForestSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag anomalies for each as-of date without look-ahead bias, log a run per date, and return the stored results.

    All dates are processed together, with a separate forest fitted for each. The live anomaly results are not modified.
    """
    annual_df = get_annual_facts_as_of(
        drop_filing_details(staged_df).filter(is_feature_metric()), as_of_dates
    )
    flagged_df = flag_within_groups(
        build_growth_features(annual_df, ["as_of"]),
        FEATURE_KEY,
        GROWTH_FEATURES,
        ["as_of"],
        settings,
    )
    cumulative_window = Window.partitionBy(*FEATURE_KEY).orderBy("as_of")
    first_flagged_on = F.min(when(col("is_anomaly"), col("as_of"))).over(
        cumulative_window
    )
    results_df = backtest_results_table(warehouse).replace(
        flagged_df.withColumn("first_flagged_on", first_flagged_on).drop("peers")
    )

    metrics_by_date = {
        row.as_of: row.asDict()
        for row in summarize_anomalies(results_df, by=["as_of"]).collect()
    }
    backtest_id = uuid.uuid4().hex
    runs = [
        {
            "run_id": f"{backtest_id}-{as_of}",
            **asdict(settings),
            **metrics_by_date.get(as_of, _EMPTY_METRICS),
        }
        for as_of in sorted(set(as_of_dates))
    ]
    record_runs(warehouse, EXPERIMENT, runs, utc_now())
    for run in runs:
        log.info(
            "Run %(run_id)s flagged %(n_anomalies)d of %(n_total)d company-years", run
        )
    return results_df
