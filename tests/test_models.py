"""Example-based tests for the models, growth metrics and data quality checks. The filings are synthetic."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ledgerwind.frames import create_literal_df
from ledgerwind.operators import checks, growth, history, models, reports, series
from ledgerwind.schemas import FILING_RECORD, WEATHER_FACT
from tests.odd_tables import NET_INCOME, NOW, REVENUE, make_filing
from tests.support import to_multiset, frame, collect_sorted


@pytest.fixture
def staged(spark):
    return lambda *records: models.stg_company_financials(
        create_literal_df(spark, records, FILING_RECORD)
    )


@pytest.fixture
def annual(staged):
    return lambda *records: models.fct_company_financials(staged(*records))


@pytest.fixture
def hourly(spark):
    def make_hourly_df(readings):
        rows = [
            {"location_id": 1, "observation_time": time, "temperature_f": value}
            for time, value in readings
        ]
        return create_literal_df(spark, rows, WEATHER_FACT)

    return make_hourly_df


def test_deduplication_keeps_latest_filing_even_if_value_is_null(annual):
    filings = [
        make_filing("A", "Assets", 2022, value, filed_date=filed_date)
        for value, filed_date in [(1, "2023-02-01"), (None, "2024-02-01"), (3, "")]
    ]
    assert to_multiset(annual(*filings).select("value", "filed_date")) == {
        (None, date(2024, 2, 1)): 1
    }


def test_frame_column_breaks_ties_between_same_day_filings(annual):
    filings = [
        make_filing("A", "Assets", 2023, value, frame=frame)
        for value, frame in enumerate([None, "CY2023Q4", "CY2023", ""])
    ]
    assert annual(*filings[:3]).first().frame == "CY2023"
    assert annual(*filings).first().frame == ""


def test_pivot_uses_latest_period_per_year_and_null_for_missing_metrics(annual):
    facts_df = annual(
        make_filing("A", REVENUE, 2020, 10, period_end="2020-06-30"),
        make_filing("A", REVENUE.upper(), 2020, 20),
    )
    assert to_multiset(growth.pivot_metrics(facts_df)) == {("A", 2020, 20.0, None): 1}


def test_growth_does_not_skip_or_fill_nulls(annual):
    facts_df = annual(
        *(
            make_filing("A", "Assets", 2015 + i, value)
            for i, value in enumerate([100, 150, None, 200, 100])
        )
    )
    assert collect_sorted(
        growth.compute_metric_growth(facts_df), "period_end", "growth"
    ) == [None, 0.5, None, None, -0.5]


def test_growth_spans_year_gaps_uses_signed_denominator_and_drops_zero_denominator(
    annual,
):
    amounts = {2019: (100, -10), 2022: (150, 5), 2023: (75, 0), 2024: (80, 5)}
    facts_df = annual(
        *(
            make_filing("A", m, year, v)
            for year, pair in amounts.items()
            for m, v in zip((REVENUE, NET_INCOME), pair)
        )
    )
    assert to_multiset(growth.build_growth_features(facts_df)) == {
        ("A", 2022, 0.5, -1.5): 1,
        ("A", 2023, -0.5, -1.0): 1,
    }
    assert to_multiset(growth.find_fiscal_year_gaps(facts_df)) == {
        ("A", 2022, 2019, 2): 1
    }


def test_reverted_value_starts_new_history_version(staged):
    filings = [
        make_filing("A", "Assets", 2019, value, filed_date=f"202{i}-01-01")
        for i, value in enumerate([1, 1, None, None, 1])
    ]
    history_df = history.build_fact_history(staged(*filings)).withColumn(
        "until", F.year("valid_to")
    )
    expected = [(1.0, 2, 2022), (None, 2, 2024), (1.0, 1, None)]
    assert (
        collect_sorted(history_df, "version", "value", "filings", "until") == expected
    )


def test_null_keys_pass_unique_check_but_fail_duplicate_key_check(spark):
    df = frame(spark, "key string", [(None,), (None,), ("a",)])
    assert checks.check_unique(df, ["key"]).isEmpty()
    assert to_multiset(checks.check_duplicate_keys(df, ["key"])) == {(None, 2): 1}


def test_non_negative_check_skips_exempt_metrics(annual):
    facts_df = annual(
        make_filing("A", NET_INCOME, 2020, -1),
        make_filing("A", "StockholdersEquity", 2020, -1),
        make_filing("A", "Assets", 2020, None),
    )
    assert to_multiset(checks.check_non_negative(facts_df).select("metric")) == {
        ("StockholdersEquity",): 1
    }


def test_every_check_can_fail(spark, staged, hourly):
    facts_df = staged(make_filing("A", "Assets", 2020, -1))
    facts_df = facts_df.union(facts_df).unionByName(
        spark.range(1).select(), allowMissingColumns=True
    )
    hourly_df = hourly([(NOW, 1.0), (NOW, 1.0), (None, None)])
    checks_by_model = (
        checks.build_financial_checks(frame(spark, "ticker string", [("a",)]))
        | checks.build_weather_checks()
    )
    results_df = checks.run_checks(
        {
            model: hourly_df if "weather" in model else facts_df
            for model in checks_by_model
        },
        checks_by_model,
    )
    assert to_multiset(results_df.select("passed")) == {(False,): 20}


def test_24_hour_min_max_window_is_inclusive(hourly):
    hourly_df = hourly((NOW + timedelta(hours=hour), float(hour)) for hour in range(30))
    summary = reports.summarize_weather(
        reports.filter_recent_weather(hourly_df, NOW)
    ).first()
    assert (
        summary.min_24h,
        summary.max_24h,
        summary.temperature_text,
        summary.place_text,
    ) == (5, 29, "29.0°F", "N/A")
    assert (
        reports.filter_recent_weather(
            hourly_df, NOW, until=NOW + timedelta(hours=2)
        ).count()
        == 3
    )


def test_hourly_changes_cross_week_boundaries_and_require_exact_one_hour_lag(hourly):
    week_start = datetime(2025, 3, 6)
    hourly_df = hourly(
        (week_start + timedelta(minutes=minute), minute / 10)
        for minute in (-120, -60, -30, 0, 30, 120, 179)
    )
    changes = collect_sorted(
        series.compute_hourly_changes(hourly_df),
        "observation_time",
        "temperature_f",
        "change_f",
    )
    assert changes == [(-6.0, 6.0), (0.0, 6.0), (3.0, 6.0)]
