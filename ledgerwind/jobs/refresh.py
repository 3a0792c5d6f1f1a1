"""Build and test a feed's staging and mart models after a load.

Every step is keyed on the raw table version it was built from. A refresh is therefore a no-op unless rows
were written since the last one, and an interrupted refresh resumes where it left off. Use ``force`` to
rebuild and retest the models regardless, which is required after the watchlist changes.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerwind.frames import (
    skew_safe_join,
    create_empty_df,
    materialize,
    union_batches,
)
from ledgerwind.functions.times import epoch_seconds, from_epoch, week_start
from ledgerwind.jobs.detection import detect_anomalies, run_log_table
from ledgerwind.jobs.loads import append_new_weather
from ledgerwind.operators import models
from ledgerwind.operators.anomalies import DEFAULT_SETTINGS
from ledgerwind.operators.checks import (
    Check,
    build_financial_checks,
    run_checks,
    build_weather_checks,
)
from ledgerwind.operators.forest import ForestSettings
from ledgerwind.operators.increments import filter_new_rows, merge_hourly_facts
from ledgerwind.operators.models import HOURLY_KEY
from ledgerwind.schemas import BOOLEAN, FINANCIALS, INT, LONG, TEXT, WEATHER, schema
from ledgerwind.session import meanwhile
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import MARTS, OPS, STAGING, Warehouse

log = logging.getLogger(__name__)

_MATERIALIZATION_BY_LAYER = {STAGING: "view", MARTS: "table"}
_CHECK_RESULT_SCHEMA = schema(
    build=TEXT, model=TEXT, test=TEXT, column_name=TEXT, failures=LONG, passed=BOOLEAN
)
_REPORT_SCHEMA = schema(
    model=TEXT,
    layer=TEXT,
    kind=TEXT,
    row_count=LONG,
    tests=INT,
    failed_tests=INT,
    failures=LONG,
)


class Model(NamedTuple):
    """A built model and its current rows."""

    name: str
    layer: str
    kind: str
    rows: DataFrame


def check_results_table(warehouse: Warehouse) -> Table:
    """Return the table of data quality test results for every build."""
    return warehouse.table(OPS, "check_results", _CHECK_RESULT_SCHEMA)


def refresh_financials(
    warehouse: Warehouse,
    watchlist: DataFrame,
    settings: ForestSettings = DEFAULT_SETTINGS,
    force: bool = False,
) -> DataFrame:
    """Build and test the three financial models, and detect anomalies if all tests pass. Return one row per model.

    Only the changed company buckets are rebuilt, unless the raw table was fully overwritten since the last build.
    """
    raw_df = warehouse.raw_financials.read()
    if raw_df.isEmpty():
        return create_empty_df(warehouse.spark, schema(_REPORT_SCHEMA, detection=TEXT))
    build_name = _build_annual_facts(warehouse, force)
    annual_df = warehouse.annual_facts.read()
    built_models = [
        _publish_model(
            warehouse,
            "stg_company_financials",
            STAGING,
            models.stg_company_financials(raw_df.drop("run_id")),
        ),
        _publish_model(warehouse, "fct_company_financials", MARTS, annual_df),
        _publish_model(warehouse, "dim_company", MARTS, warehouse.companies.read()),
    ]

    results = _run_model_tests(
        warehouse, built_models, build_financial_checks(watchlist), build_name
    )
    all_passed = all(result.passed for result in results)
    if all_passed and not run_log_table(warehouse).has(build_name):
        detect_anomalies(warehouse, annual_df, settings, run_id=build_name)
    return _build_report(built_models, results).withColumn(
        "detection", lit("ran" if all_passed else "skipped")
    )


def refresh_weather(warehouse: Warehouse, force: bool = False) -> DataFrame:
    """Build and test the two weather models. Return one row per model.

    If the raw table has only been appended to since the last build, only the affected weekly partitions are rebuilt.
    """
    raw_df = warehouse.raw_weather.read()
    if raw_df.isEmpty():
        return create_empty_df(warehouse.spark, _REPORT_SCHEMA)
    build_name = _build_hourly_weather(warehouse, force)
    built_models = [
        _publish_model(
            warehouse, "stg_weather_hourly", STAGING, models.stg_weather_hourly(raw_df)
        ),
        _publish_model(
            warehouse, "fct_weather_hourly", MARTS, warehouse.hourly_weather.read()
        ),
    ]
    return _build_report(
        built_models,
        _run_model_tests(warehouse, built_models, build_weather_checks(), build_name),
    )


def refresh_weather_increment(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append the new hours in ``batch``, which must have ``loaded_at``, then rebuild and test the affected weeks.

    Return all rows in those weeks, with ``week_start``, the week's latest ``loaded_at``, and an ``is_new`` flag for
    hours that were missing from the mart. After an interruption, rerunning the same batch completes the rebuild.
    """
    raw_table = warehouse.raw_weather
    mart = warehouse.hourly_weather
    batch = batch.filter(col("time").isNotNull())
    week_col = week_start(col("observation_time")).alias("week_start")
    # Compare against the mart, which is still missing any hours that an interrupted run appended to the raw table.
    hours_df = batch.select(
        "location_id", from_epoch(col("time")).alias("observation_time"), "loaded_at"
    )
    hours_df = hours_df.filter(col("observation_time").isNotNull())
    new_df = materialize(
        filter_new_rows(hours_df, mart.read(near=hours_df), HOURLY_KEY)
    )
    append_new_weather(warehouse, batch.drop("loaded_at"))

    weeks_df = new_df.groupBy(week_col).agg(F.max("loaded_at").alias("loaded_at"))
    if not new_df.isEmpty():
        build_name = _build_hourly_weather(warehouse)
        affected_raw_df = raw_table.read(
            near=new_df.select(epoch_seconds(col("observation_time")).alias("time"))
        )
        rebuilt_models = [
            Model(
                "stg_weather_hourly",
                STAGING,
                _MATERIALIZATION_BY_LAYER[STAGING],
                models.stg_weather_hourly(affected_raw_df),
            ),
            Model(
                "fct_weather_hourly",
                MARTS,
                _MATERIALIZATION_BY_LAYER[MARTS],
                mart.read(near=new_df),
            ),
        ]
        _run_model_tests(
            warehouse, rebuilt_models, build_weather_checks(), f"{build_name}-increment"
        )
    affected_mart_df = skew_safe_join(
        mart.read(near=new_df).select("*", week_col), weeks_df, ["week_start"], "inner"
    )
    flagged_df = affected_mart_df.join(
        new_df.select(*HOURLY_KEY, lit(True).alias("is_new")).distinct(),
        HOURLY_KEY,
        "left",
    )
    return flagged_df.select(
        *mart.schema.names, "week_start", "loaded_at", "is_new"
    ).fillna({"is_new": False})


def build_marts(warehouse: Warehouse) -> None:
    """Update the marts for each raw table that exists, without running tests."""

    def build_financials() -> None:
        if warehouse.raw_financials.exists():
            _build_annual_facts(warehouse)

    with meanwhile(warehouse.spark, build_financials):
        if warehouse.raw_weather.exists():
            _build_hourly_weather(warehouse)


def _build_annual_facts(warehouse: Warehouse, force: bool = False) -> str:
    """Rebuild the changed company buckets, or all buckets if the raw table was overwritten. Return the build name."""

    def to_annual_facts(raw_df: DataFrame) -> DataFrame:
        return models.fct_company_financials(
            models.stg_company_financials(raw_df.drop("run_id"))
        )

    warehouse.create_layers(STAGING, MARTS)
    raw_table = warehouse.raw_financials
    mart = warehouse.annual_facts
    version = raw_table.version()
    build_name = _make_build_name(FINANCIALS, version, force)
    built_version = _get_last_built_version(mart, FINANCIALS, version)
    if force or built_version is None or raw_table.replaced_since(built_version):
        mart.replace(to_annual_facts(raw_table.read()), build_name)
    elif built_version < version:
        changed_df = raw_table.written_since(built_version)
        # Rewrite every changed bucket so that stale facts are deleted even if the new filings contain no annual facts.
        mart.rewrite(
            mart.partitions_of(changed_df),
            to_annual_facts(raw_table.read(near=changed_df)),
            build_name,
        )
    warehouse.companies.replace(models.dim_company(mart.read()), build_name)
    return build_name


def _build_hourly_weather(warehouse: Warehouse, force: bool = False) -> str:
    """Rebuild the weeks with appended raw rows, or all weeks after any other kind of change. Return the build name."""
    warehouse.create_layers(STAGING, MARTS)
    raw_table = warehouse.raw_weather
    mart = warehouse.hourly_weather
    version = raw_table.version()
    build_name = _make_build_name(WEATHER, version, force)
    built_version = _get_last_built_version(mart, WEATHER, version)
    if force or built_version is None or not raw_table.only_grew_since(built_version):
        mart.replace(
            models.fct_weather_hourly(models.stg_weather_hourly(raw_table.read())),
            build_name,
        )
    elif built_version < version:
        appended_df = models.stg_weather_hourly(raw_table.written_since(built_version))
        week_partitions = mart.partitions_of(appended_df)
        mart.rewrite(
            week_partitions,
            merge_hourly_facts(mart.read_partitions(week_partitions), appended_df),
            build_name,
        )
    return build_name


def _get_last_built_version(mart: Table, feed: str, raw_version: int) -> int | None:
    """Return the latest raw table version that ``mart`` was built from, or None if there is none."""
    return next(
        (
            version
            for version in range(raw_version, -1, -1)
            if mart.has(_make_build_name(feed, version))
        ),
        None,
    )


def _make_build_name(feed: str, raw_version: int, unique: bool = False) -> str:
    return (
        f"{feed}-{raw_version}-{uuid.uuid4().hex}"
        if unique
        else f"{feed}-{raw_version}"
    )


def _publish_model(warehouse: Warehouse, name: str, layer: str, df: DataFrame) -> Model:
    warehouse.publish_view(layer, name, df)
    return Model(name, layer, _MATERIALIZATION_BY_LAYER[layer], df)


def _run_model_tests(
    warehouse: Warehouse,
    built_models: Sequence[Model],
    checks: dict[str, list[Check]],
    build_name: str,
) -> list[Row]:
    """Run the data quality tests, then store and log the results. Return one row per test."""
    results_df = run_checks(
        {model.name: model.rows for model in built_models}, checks
    ).withColumn("build", lit(build_name))
    results = check_results_table(warehouse).append(results_df, build_name).collect()
    for result in results:
        level = logging.INFO if result.passed else logging.WARNING
        log.log(
            level,
            "%s: %s on %s has %d failures",
            result.model,
            result.test,
            result.column_name,
            result.failures,
        )
    return results


def _build_report(built_models: Sequence[Model], results: Sequence[Row]) -> DataFrame:
    def summarize_model(model: Model) -> DataFrame:
        failure_counts = [
            result.failures for result in results if result.model == model.name
        ]
        label_cols = map(lit, (model.name, model.layer, model.kind))
        metric_cols = map(
            lit,
            (
                len(failure_counts),
                sum(count > 0 for count in failure_counts),
                sum(failure_counts),
            ),
        )
        return (
            model.rows.agg(*label_cols, F.count("*"), *metric_cols)
            .toDF(*_REPORT_SCHEMA.names)
            .to(_REPORT_SCHEMA)
        )

    return union_batches(map(summarize_model, built_models))
