"""Each query whose rows SQL can state must give exactly the rows that DuckDB does."""

import pytest

from ledgerwind.plans import (
    anomalies,
    anomalies_sql,
    dashboards,
    dashboards_sql,
    ingest,
    ingest_sql,
    loads,
    loads_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    topics,
    topics_sql,
)
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    (models.stg_company_financials, models_sql.STG_COMPANY_FINANCIALS),
    (models.fct_company_financials, models_sql.FCT_COMPANY_FINANCIALS),
    (models.dim_company, models_sql.DIM_COMPANY),
    (models.stg_weather_hourly, models_sql.STG_WEATHER_HOURLY),
    (models.fct_weather_hourly, models_sql.FCT_WEATHER_HOURLY),
    (models.pivot_metrics, models_sql.PIVOT_METRICS),
    (models.yoy_features, models_sql.YOY_FEATURES),
    (models.metric_growth, models_sql.METRIC_GROWTH),
    (models.fiscal_year_gaps, models_sql.FISCAL_YEAR_GAPS),
    (models.financial_fact_history, models_sql.FINANCIAL_FACT_HISTORY),
    (models.financials_as_known, models_sql.FINANCIALS_AS_KNOWN),
    (ingest.ticker_directory, ingest_sql.TICKER_DIRECTORY),
    (ingest.unreadable_directory_pages, ingest_sql.UNREADABLE_DIRECTORY_PAGES),
    (ingest.resolve_cik, ingest_sql.RESOLVE_CIK),
    (ingest.company_identity_groups, ingest_sql.COMPANY_IDENTITY_GROUPS),
    (ingest.check_facts_payload, ingest_sql.CHECK_FACTS_PAYLOAD),
    (ingest.check_forecast_payload, ingest_sql.CHECK_FORECAST_PAYLOAD),
    (ingest.check_responses, ingest_sql.CHECK_RESPONSES),
    (ingest.request_rate_audit, ingest_sql.REQUEST_RATE_AUDIT),
    (ingest.stage_documents, ingest_sql.STAGE_DOCUMENTS),
    (ingest.flatten_financials, ingest_sql.FLATTEN_FINANCIALS),
    (ingest.flatten_forecast, ingest_sql.FORECAST_RECORDS),
    (ingest.ingest_counts, ingest_sql.INGEST_COUNTS),
    (ingest.concept_coverage, ingest_sql.CONCEPT_COVERAGE),
    (ingest.financials_producer_job, ingest_sql.FINANCIALS_PRODUCER_JOB),
    (ingest.weather_producer_job, ingest_sql.FORECAST_RECORDS),
    (topics.decode_financial_messages, topics_sql.DECODE_FINANCIAL_MESSAGES),
    (topics.decode_weather_messages, topics_sql.DECODE_WEATHER_MESSAGES),
    (topics.quarantine_messages, topics_sql.QUARANTINE_MESSAGES),
    (topics.financials_daily_gate, topics_sql.FINANCIALS_DAILY_GATE),
    (topics.weather_daily_gate, topics_sql.WEATHER_DAILY_GATE),
    (topics.schema_drift, topics_sql.SCHEMA_DRIFT),
    (topics.snapshot_changes, topics_sql.SNAPSHOT_CHANGES),
    (loads.append_new_weather, loads_sql.APPEND_NEW_WEATHER),
    (loads.after_high_water_mark, loads_sql.AFTER_HIGH_WATER_MARK),
    (loads.reconcile_load, loads_sql.RECONCILE_LOAD),
    (loads.backfill_weather, loads_sql.BACKFILL_WEATHER),
    (loads.replace_company_snapshots, loads_sql.REPLACE_COMPANY_SNAPSHOTS),
    (loads.merge_financials_mart, loads_sql.MERGE_FINANCIALS_MART),
    (loads.warehouse_round_trip, loads_sql.WAREHOUSE_ROUND_TRIP),
    (loads.refresh_weather_increment, loads_sql.REFRESH_WEATHER_INCREMENT),
    (loads.refresh_financials_increment, loads_sql.REFRESH_FINANCIALS_INCREMENT),
    (loads.publish_models_job, loads_sql.PUBLISH_MODELS_JOB),
    (dashboards.financials_dashboard, dashboards_sql.FINANCIALS_DASHBOARD),
    (dashboards.ticker_metric_series, dashboards_sql.TICKER_METRIC_SERIES),
    (dashboards.serve_ticker, dashboards_sql.SERVE_TICKER),
    (dashboards.serve_with_freshness, dashboards_sql.SERVE_WITH_FRESHNESS),
    (dashboards.weather_dashboard, dashboards_sql.WEATHER_DASHBOARD),
    (dashboards.recent_weather, dashboards_sql.RECENT_WEATHER),
    (dashboards.daily_weather, dashboards_sql.DAILY_WEATHER),
    (dashboards.rolling_extremes, dashboards_sql.ROLLING_EXTREMES),
    (quality.refresh_financials, quality_sql.REFRESH_FINANCIALS),
    (quality.refresh_weather, quality_sql.REFRESH_WEATHER),
    (quality.run_checks, quality_sql.RUN_CHECKS),
    (quality.check_not_null, quality_sql.CHECK_NOT_NULL),
    (quality.check_unique, quality_sql.CHECK_UNIQUE),
    (quality.check_accepted_values, quality_sql.CHECK_ACCEPTED_VALUES),
    (quality.check_duplicate_keys, quality_sql.CHECK_DUPLICATE_KEYS),
    (quality.check_non_negative, quality_sql.CHECK_NON_NEGATIVE),
    (quality.check_plausibility, quality_sql.CHECK_PLAUSIBILITY),
    (quality.check_row_counts, quality_sql.CHECK_ROW_COUNTS),
    (quality.weather_gaps, quality_sql.WEATHER_GAPS),
    (quality.forecast_revisions, quality_sql.FORECAST_REVISIONS),
    (quality.warehouse_validation_job, quality_sql.WAREHOUSE_VALIDATION_JOB),
    (monitoring.staleness_monitor_job, monitoring_sql.STALENESS_MONITOR_JOB),
    (monitoring.series_staleness, monitoring_sql.SERIES_STALENESS),
    (monitoring.weather_stale_periods, monitoring_sql.WEATHER_STALE_PERIODS),
    (monitoring.stalled_growth, monitoring_sql.STALLED_GROWTH),
    (monitoring.staleness_alerts, monitoring_sql.STALENESS_ALERTS),
    (monitoring.alert_cooldown, monitoring_sql.ALERT_COOLDOWN),
    (monitoring.task_alerts, monitoring_sql.TASK_ALERTS),
    (monitoring.task_outages, monitoring_sql.TASK_OUTAGES),
    (streams.financials_consumer_job, streams_sql.FINANCIALS_CONSUMER_JOB),
    (streams.weather_consumer_job, streams_sql.WEATHER_CONSUMER_JOB),
    (streams.filings_end_to_end, streams_sql.FILINGS_END_TO_END),
    (streams.forecasts_end_to_end, streams_sql.FORECASTS_END_TO_END),
    (streams.drain_stream, streams_sql.DRAIN_STREAM),
    (streams.stream_replace, streams_sql.STREAM_REPLACE),
    (streams.stream_append_new, streams_sql.STREAM_APPEND_NEW),
    (streams.stream_upsert_weather, streams_sql.STREAM_UPSERT_WEATHER),
    (streams.stream_task_alerts, streams_sql.STREAM_TASK_ALERTS),
    (streams.stream_staleness_alerts, streams_sql.STREAM_STALENESS_ALERTS),
    (streams.stream_task_health, streams_sql.STREAM_TASK_HEALTH),
    (anomalies.audit_anomaly_results, anomalies_sql.AUDIT_ANOMALY_RESULTS),
]


def assert_query_matches_sql(spark, data_dir, query, statement, with_display_text):
    rows = query(spark, data_dir)
    compared = [
        name for name in rows.columns if with_display_text or not name.endswith("_text")
    ]
    if compared != rows.columns:
        rows, statement = (
            rows.select(*compared),
            f"SELECT {', '.join(compared)} FROM ({statement})",
        )
    assert_matches_sql(rows, statement, data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
@pytest.mark.parametrize("tables", ["odd", "extreme", "small"])
def test_query_matches_sql(
    spark, odd_dir, extreme_dir, small_dir, side_by_side, tables, query, statement
):
    folders = {"odd": odd_dir, "extreme": extreme_dir, "small": small_dir}

    def run(tables, query, statement):
        # The statements cannot print numbers of 300 digits.
        assert_query_matches_sql(
            spark,
            folders[tables],
            query,
            statement,
            with_display_text=tables != "extreme",
        )

    side_by_side(run)
