"""Tests for job skip conditions, quality gates, failure handling and the CLI. The filings are synthetic."""

import json
import re

import pytest

from ledgerwind.cli import main
from ledgerwind.frames import create_literal_df
from ledgerwind.functions.times import SECONDS_PER_HOUR, SECONDS_PER_WEEK
from ledgerwind.jobs import detection, loads, publishing, refresh, views
from ledgerwind.jobs.outcome import VerificationFailed
from ledgerwind.operators.models import (
    fct_weather_hourly,
    stg_company_financials,
    stg_weather_hourly,
)
from ledgerwind.plans.inputs import create_warehouse
from ledgerwind.schemas import FILING_RECORD, RAW_WEATHER
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import BUCKETS_SETTING, Warehouse
from tests.odd_tables import make_filing, history
from tests.support import (
    to_multiset,
    frame,
    get_physical_plan,
    run_with_crashes,
    settings,
)


@pytest.fixture
def watchlist(spark):
    return frame(spark, "ticker string", [("AAA",)])


def make_weather_df(spark, *times):
    return create_literal_df(
        spark,
        [{"location_id": 1, "time": time, "temperature_2m": 5.0} for time in times],
        RAW_WEATHER,
    )


def test_refresh_is_skipped_for_empty_raw_tables(warehouse, watchlist):
    assert (
        refresh.refresh_financials(warehouse, watchlist).isEmpty()
        and refresh.refresh_weather(warehouse).isEmpty()
    )
    assert not warehouse.annual_facts.exists() and not warehouse.hourly_weather.exists()


def test_anomaly_detection_runs_once_per_load_and_only_if_all_checks_pass(
    spark, warehouse, watchlist
):
    warehouse.raw_financials.replace(
        create_literal_df(spark, history("AAA"), FILING_RECORD).selectExpr(
            "*", "'run' AS run_id"
        )
    )
    first_report, second_report = (
        to_multiset(refresh.refresh_financials(warehouse, watchlist)) for _ in range(2)
    )
    assert (
        first_report == second_report
        and ("dim_company", "marts", "table", 1, 4, 0, 0, "ran") in first_report
    )
    assert (
        warehouse.annual_facts.version()
        == detection.run_log_table(warehouse).read().count()
        == 1
    )

    warehouse.raw_financials.append(
        create_literal_df(spark, history("BBB"), FILING_RECORD).selectExpr(
            "*", "'run' AS run_id"
        )
    )
    assert to_multiset(
        refresh.refresh_financials(warehouse, watchlist).select("detection")
    ) == {("skipped",): 3}
    assert warehouse.companies.read().count() == 2
    assert to_multiset(detection.results_table(warehouse).read().select("ticker")) == {
        ("AAA",): 3
    }

    extended_watchlist = watchlist.union(frame(spark, "ticker string", [("BBB",)]))
    assert to_multiset(
        refresh.refresh_financials(warehouse, extended_watchlist, force=True).select(
            "detection"
        )
    ) == {("ran",): 3}
    assert to_multiset(detection.results_table(warehouse).read().select("ticker")) == {
        ("AAA",): 3,
        ("BBB",): 3,
    }


def test_weather_refresh_rewrites_only_weeks_with_new_rows(spark, warehouse):
    raw = warehouse.raw_weather
    mart = warehouse.hourly_weather
    raw.append(make_weather_df(spark, 0, SECONDS_PER_WEEK, 2 * SECONDS_PER_WEEK))
    refresh.refresh_weather(warehouse)
    initial_version = mart.version()
    raw.append(
        make_weather_df(spark, SECONDS_PER_WEEK, SECONDS_PER_WEEK + SECONDS_PER_HOUR)
    )
    refresh.refresh_weather(warehouse)
    assert mart.written_since(initial_version).count() == 2
    assert to_multiset(mart.read()) == to_multiset(
        fct_weather_hourly(stg_weather_hourly(raw.read()))
    )
    assert spark.sql("SELECT * FROM staging_stg_weather_hourly").count() == 5

    raw.replace(make_weather_df(spark, SECONDS_PER_HOUR))
    assert to_multiset(refresh.refresh_weather(warehouse).select("row_count")) == {
        (1,): 2
    }
    assert not warehouse.annual_facts.exists()


def test_batch_week_range_is_pushed_down_to_scan(spark, small_dir):
    monday = 1742169600
    stored_df = create_warehouse(spark, small_dir, "raw_weather").raw_weather.read(
        near=make_weather_df(spark, monday + 50 * SECONDS_PER_HOUR)
    )
    [pushed_filters] = [
        line
        for line in get_physical_plan(stored_df).splitlines()
        if "PushedFilters" in line
    ]
    assert (
        f"GreaterThanOrEqual(time,{monday})" in pushed_filters
        and f"LessThan(time,{monday + SECONDS_PER_WEEK})" in pushed_filters
    )


def test_small_upsert_rewrites_few_rows(spark, warehouse):
    facts_df = create_literal_df(
        spark,
        [make_filing(f"T{n}", "Assets", 2020, 1.0) for n in range(600)],
        FILING_RECORD,
    )
    with settings(spark, {BUCKETS_SETTING: "30"}):
        loads.merge_annual_facts(warehouse, facts_df)
    reopened = Warehouse(spark, warehouse.root)
    initial_version = reopened.annual_facts.version()
    loads.merge_annual_facts(
        reopened,
        create_literal_df(
            spark, [make_filing("T7", "Assets", 2021, 2.0)], FILING_RECORD
        ),
    )
    assert (
        reopened.company_buckets == 30 and reopened.annual_facts.read().count() == 601
    )
    assert reopened.annual_facts.written_since(initial_version).count() <= 40


def test_serve_ticker_uses_partition_pruning(spark, warehouse):
    assert views.serve_ticker(warehouse, "AAA").isEmpty()
    tickers = ["AAA", "aaa", "A%'/*", *(f"T{n}" for n in range(30))]
    loads.merge_annual_facts(
        warehouse,
        create_literal_df(spark, sum(map(history, tickers), []), FILING_RECORD),
    )
    ticker_df = views.serve_ticker(warehouse, "A%'/*")
    assert to_multiset(ticker_df.select("ticker", "position")) == {
        ("A%'/*", position): 1 for position in range(1, 9)
    }
    assert re.search(r"PartitionFilters: .*part#\d+ = \d", get_physical_plan(ticker_df))


def test_incremental_refresh_recovers_from_crashes_and_is_idempotent(spark, warehouse):
    raw = warehouse.raw_weather
    mart = warehouse.hourly_weather
    raw.append(make_weather_df(spark, 0, SECONDS_PER_WEEK, 2 * SECONDS_PER_WEEK))
    refresh.build_marts(warehouse)
    initial_version = mart.version()
    batch_df = make_weather_df(
        spark, 0, SECONDS_PER_WEEK + SECONDS_PER_HOUR, None
    ).selectExpr("*", "localtimestamp() AS loaded_at")
    assert (
        run_with_crashes(lambda: refresh.refresh_weather_increment(warehouse, batch_df))
        >= 2
    )
    assert to_multiset(mart.read()) == to_multiset(
        fct_weather_hourly(stg_weather_hourly(raw.read()))
    )
    assert refresh.refresh_weather_increment(warehouse, batch_df).isEmpty()
    assert (raw.read().count(), mart.written_since(initial_version).count()) == (4, 2)


def test_published_models_are_queryable_from_another_session(spark, warehouse, odd_dir):
    publishing.publish_models(warehouse)
    assert spark.newSession().table("staging.stg_weather_hourly").isEmpty()
    assert spark.newSession().table("marts.dim_company").isEmpty()
    loaded_warehouse = create_warehouse(spark, odd_dir, "raw_financials", "raw_weather")
    publishing.publish_models(loaded_warehouse)
    refresh.build_marts(loaded_warehouse)
    expected = {
        "staging.stg_company_financials": stg_company_financials(
            loaded_warehouse.raw_financials.read().drop("run_id")
        ),
        "staging.stg_weather_hourly": stg_weather_hourly(
            loaded_warehouse.raw_weather.read()
        ),
        "marts.fct_company_financials": loaded_warehouse.annual_facts.read(),
        "marts.dim_company": loaded_warehouse.companies.read(),
        "marts.fct_weather_hourly": loaded_warehouse.hourly_weather.read(),
    }
    for name, expected_df in expected.items():
        actual_df = spark.newSession().sql(f"SELECT * FROM {name}")
        assert (
            actual_df.dtypes == expected_df.dtypes
            and to_multiset(actual_df) == to_multiset(expected_df) != {}
        )


def test_reconciliation_fails_when_rows_are_lost(spark, warehouse, monkeypatch):
    original_append = Table.append
    monkeypatch.setattr(
        Table, "append", lambda table, df: original_append(table, df.limit(1))
    )
    with pytest.raises(VerificationFailed) as exc_info:
        loads.append_and_reconcile(
            warehouse, make_weather_df(spark, 0, SECONDS_PER_HOUR)
        )
    assert to_multiset(exc_info.value.report) == {(1, 0, 2, 2, 1, False): 1}


def test_schema_mismatch_is_rejected_before_any_write(spark, warehouse):
    with pytest.raises(ValueError, match="timezone"):
        loads.append_and_reconcile(
            warehouse, make_weather_df(spark, 0).drop("timezone")
        )
    assert not warehouse.raw_weather.exists()


def test_cli_runs_both_feeds_end_to_end(spark, small_dir, tmp_path, capsys):
    def run_cli(command, *options):
        return main([command, "--warehouse", f"{tmp_path}/warehouse", *options], spark)

    assert run_cli("validate") == 1
    assert (
        run_cli(
            "publish-filings",
            "--data",
            small_dir,
            "--topic",
            f"{tmp_path}/filings",
            "--run-id",
            "first",
        )
        == 0
    )
    assert (
        run_cli(
            "publish-forecasts",
            "--data",
            small_dir,
            "--topic",
            f"{tmp_path}/forecasts",
            "--run-id",
            "first",
        )
        == 0
    )
    run_cli("consume-filings", "--data", small_dir, "--topic", f"{tmp_path}/filings")
    run_cli("consume-forecasts", "--topic", f"{tmp_path}/forecasts")
    assert (
        run_cli("validate")
        == run_cli("check-freshness", "--at", "2025-03-29T01:00+01:00")
        == 0
    )
    assert "2025-03-29 00:00:00" in capsys.readouterr().out

    assert (
        run_cli("detect-anomalies", "--contamination", "0.2", "--n-estimators", "10")
        == 0
    )
    summary = json.loads(capsys.readouterr().out)
    assert 0 < summary["n_anomalies"] <= 0.2 * summary["n_total"] + 1
    assert (
        run_cli("backtest", "--days", "2020-03-31", "--n-estimators", "5")
        == run_cli("audit-anomalies")
        == 0
    )
    assert (
        run_cli("serve-ticker", "--ticker", "A") == 0
        and run_cli("check-row-counts", "--data", small_dir) == 1
    )
    assert (
        run_cli(
            "sql",
            "SELECT * FROM analytics_fct_anomalies WHERE is_anomaly",
            "--output",
            f"{tmp_path}/flagged",
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/flagged").count() == summary["n_anomalies"]


def test_cli_writes_query_output(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "dim_company",
                "--data",
                small_dir,
                "--output",
                f"{tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "ticker",
        "cik",
        "entity_name",
    ]
