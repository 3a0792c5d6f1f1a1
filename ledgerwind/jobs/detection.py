"""Anomaly detection on company growth, with its results table, model store and run log."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from ledgerwind.frames import create_literal_df
from ledgerwind.functions.times import timestamp_literal, utc_now
from ledgerwind.jobs.outcome import require_all_passed
from ledgerwind.operators import anomalies
from ledgerwind.operators.anomalies import DEFAULT_SETTINGS, AnomalyModel
from ledgerwind.operators.forest import TREE_SCHEMA, ForestSettings
from ledgerwind.operators.growth import (
    FEATURE_KEY,
    GROWTH_FEATURES,
    build_growth_features,
)
from ledgerwind.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import ANALYTICS, OPS, Warehouse

log = logging.getLogger(__name__)

EXPERIMENT = "anomaly_detection"
COMPARISON_EXPERIMENT = "anomaly_settings"
EXAMPLE_ROWS = 5

GROWTH_SCHEMA = schema(
    ticker=TEXT, fiscal_year=INT, **dict.fromkeys(GROWTH_FEATURES, DOUBLE)
)
MODEL_OUTPUT_SCHEMA = schema(anomaly_score=DOUBLE, threshold=DOUBLE, is_anomaly=BOOLEAN)
_RESULT_SCHEMA = schema(
    GROWTH_SCHEMA,
    is_anomaly=BOOLEAN,
    anomaly_score=DOUBLE,
    detected_at=TIMESTAMP,
    run_id=TEXT,
)
_SETTINGS_SCHEMA = schema(contamination=DOUBLE, n_estimators=INT, seed=LONG)
_RUN_SCHEMA = schema(
    schema(experiment=TEXT, run_id=TEXT, run_number=LONG, logged_at=TIMESTAMP),
    _SETTINGS_SCHEMA,
    n_total=LONG,
    n_anomalies=LONG,
    contamination_rate=DOUBLE,
)
_MODEL_SCHEMA = schema(
    name=TEXT,
    settings=_SETTINGS_SCHEMA,
    threshold=DOUBLE,
    features=ArrayType(TEXT),
    input_signature=TEXT,
    output_signature=TEXT,
    examples=ArrayType(ArrayType(DOUBLE)),
    trees=ArrayType(TREE_SCHEMA),
)
_AUDIT_SCHEMA = schema(
    run_id=TEXT,
    logged_total=LONG,
    result_rows=LONG,
    last_detected_at=TIMESTAMP,
    is_latest=BOOLEAN,
    consistent=BOOLEAN,
)


class RunSummary(NamedTuple):
    """Anomaly and total row counts for one detection run."""

    run_id: str
    n_anomalies: int
    n_total: int


def results_table(warehouse: Warehouse) -> Table:
    """Return the table of all company-years scored by the latest run, whether or not they were flagged."""
    return warehouse.table(ANALYTICS, "fct_anomalies", _RESULT_SCHEMA)


def run_log_table(warehouse: Warehouse) -> Table:
    """Return the table of parameters and metrics for every run."""
    return warehouse.table(ANALYTICS, "anomaly_runs", _RUN_SCHEMA)


def model_store_table(warehouse: Warehouse) -> Table:
    """Return the table of saved models, with one row per model."""
    return warehouse.table(ANALYTICS, "anomaly_models", _MODEL_SCHEMA)


def persist_model(
    warehouse: Warehouse, name: str, model: AnomalyModel, training_df: DataFrame
) -> None:
    """Save a model with its signature and example rows from ``training_df``. No-op if ``name`` already exists."""
    row = {
        "name": name,
        "settings": asdict(model.settings),
        "threshold": model.threshold,
        "features": model.features,
        "input_signature": schema(
            **dict.fromkeys(model.features, DOUBLE)
        ).simpleString(),
        "output_signature": MODEL_OUTPUT_SCHEMA.simpleString(),
        "examples": [
            list(example)
            for example in training_df.select(*model.features).take(EXAMPLE_ROWS)
        ],
        "trees": model.trees,
    }
    model_store_table(warehouse).append(
        create_literal_df(warehouse.spark, [row], _MODEL_SCHEMA), token=name
    )


def load_model(warehouse: Warehouse, name: str) -> AnomalyModel:
    """Load a model by name, using only the data saved in the model store."""
    model_rows = (
        model_store_table(warehouse)
        .read()
        .filter(col("name") == name)
        .toArrow()
        .to_pylist()
    )
    if not model_rows:
        raise LookupError(f"No model is saved under the name {name!r}")
    (row,) = model_rows
    return AnomalyModel(
        ForestSettings(**row["settings"]),
        row["features"],
        row["trees"],
        row["threshold"],
    )


def record_runs(
    warehouse: Warehouse, experiment: str, runs: Sequence[dict], logged_at: datetime
) -> None:
    """Append runs, each with its ``run_id``, parameters and metrics, to the run log."""
    table = run_log_table(warehouse)
    common_fields = {
        "experiment": experiment,
        "run_number": table.version() + 1,
        "logged_at": logged_at,
    }
    runs_df = create_literal_df(
        warehouse.spark, [{**common_fields, **run} for run in runs], _RUN_SCHEMA
    )
    table.append(runs_df, token=" ".join(run["run_id"] for run in runs))


def write_anomalies(
    warehouse: Warehouse, flagged_df: DataFrame, run_id: str, detected_at: datetime
) -> DataFrame:
    """Overwrite the results table and return the stored rows."""
    results_df = flagged_df.withColumns(
        {"detected_at": timestamp_literal(detected_at), "run_id": lit(run_id)}
    )
    return results_table(warehouse).replace(
        results_df.select(*_RESULT_SCHEMA.names), token=run_id
    )


def detect_anomalies(
    warehouse: Warehouse,
    annual_df: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
    run_id: str | None = None,
    detected_at: datetime | None = None,
) -> RunSummary:
    """Score every company-year in ``annual_df``, save the results and model, and log the run.

    Idempotent per ``run_id``: a retry completes any unfinished steps without duplicating writes.
    """
    run_id = run_id or uuid.uuid4().hex
    detected_at = detected_at or utc_now()
    model, flagged_df = anomalies.fit_and_flag(
        build_growth_features(annual_df), FEATURE_KEY, GROWTH_FEATURES, settings
    )
    persist_model(warehouse, run_id, model, flagged_df)
    metrics = anomalies.summarize_anomalies(
        write_anomalies(warehouse, flagged_df, run_id, detected_at)
    ).first()
    record_runs(
        warehouse,
        EXPERIMENT,
        [{"run_id": run_id, **asdict(settings), **metrics.asDict()}],
        detected_at,
    )
    summary = RunSummary(run_id, metrics.n_anomalies, metrics.n_total)
    log.info("Run %s flagged %d of %d company-years", *summary)
    return summary


def compare_runs(
    warehouse: Warehouse,
    annual_df: DataFrame,
    contaminations: Sequence[float],
    tree_counts: Sequence[int],
) -> DataFrame:
    """Compare flagged anomalies across contamination and tree count settings, logging a run for each. Stored results are unchanged."""
    features_df = build_growth_features(annual_df)
    comparison_df = anomalies.compare_settings(
        features_df, FEATURE_KEY, GROWTH_FEATURES, contaminations, tree_counts
    )
    runs = [
        {**row.asDict(), "run_id": uuid.uuid4().hex, "seed": DEFAULT_SETTINGS.seed}
        for row in comparison_df.collect()
    ]
    record_runs(warehouse, COMPARISON_EXPERIMENT, runs, utc_now())
    return create_literal_df(
        warehouse.spark,
        runs,
        schema(comparison_df.schema[:2], schema(run_id=TEXT), comparison_df.schema[2:]),
    )


def audit_results(warehouse: Warehouse) -> DataFrame:
    """Verify that the stored results are complete and come only from the latest detection run."""
    runs_df = run_log_table(warehouse).read().filter(col("experiment") == EXPERIMENT)
    report = anomalies.audit_results(results_table(warehouse).read(), runs_df)
    stored_report = warehouse.table(OPS, "anomaly_audit", _AUDIT_SCHEMA).replace(report)
    return require_all_passed(
        stored_report, "consistent", "runs disagree with the stored anomaly results"
    )
