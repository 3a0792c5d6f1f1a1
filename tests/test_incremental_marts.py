"""Tests that an incremental refresh of the annual facts rewrites only changed buckets and matches a full rebuild."""

import pytest
from pyspark.sql.functions import lit

from ledgerwind.jobs.loads import overwrite_by_key
from ledgerwind.jobs.refresh import build_marts
from ledgerwind.schemas import RAW_FINANCIALS
from ledgerwind.session import new_work_dir
from ledgerwind.sources.warehouse import Warehouse


def make_filings_df(spark, tickers, value="1", period="FY"):
    common_fields = {
        "metric": "Revenues",
        "period_end": "2023-12-31",
        "value": value,
        "fiscal_period": period,
    }
    return spark.createDataFrame(
        [{"ticker": ticker, **common_fields} for ticker in tickers], RAW_FINANCIALS
    )


def build_warehouse(spark, tickers):
    warehouse = Warehouse(
        spark,
        new_work_dir(spark, "test-warehouse"),
        make_filings_df(spark, tickers),
        company_buckets=16,
    )
    build_marts(warehouse)
    return warehouse


def restate(warehouse, filings_df):
    overwrite_by_key(
        warehouse.raw_financials,
        filings_df.withColumn("run_id", lit("restatement")),
        ["ticker"],
    )


def values(warehouse):
    return sorted(
        (row.ticker, row.value) for row in warehouse.annual_facts.read().collect()
    )


def test_rewrites_only_buckets_of_changed_companies(spark):
    tickers = [f"T{number:03d}" for number in range(320)]
    warehouse = build_warehouse(spark, tickers)
    initial_version = warehouse.annual_facts.version()
    restate(warehouse, make_filings_df(spark, ["T000"], "2"))
    warehouse.raw_financials.append(
        make_filings_df(spark, ["NEW"], "3").withColumn("run_id", lit("listing"))
    )
    build_marts(warehouse)
    assert values(warehouse) == [
        ("NEW", 3.0),
        ("T000", 2.0),
        *((ticker, 1.0) for ticker in tickers[1:]),
    ]
    assert warehouse.companies.read().count() == 321
    assert 0 < warehouse.annual_facts.written_since(initial_version).count() < 80

    refreshed_version = warehouse.annual_facts.version()
    build_marts(warehouse)
    assert warehouse.annual_facts.version() == refreshed_version


@pytest.mark.parametrize("others", [[], ["B", "C"]])
def test_company_without_annual_facts_is_deleted_from_marts(spark, others):
    warehouse = build_warehouse(spark, ["A", *others])
    restate(warehouse, make_filings_df(spark, ["A"], period="Q1"))
    build_marts(warehouse)
    assert values(warehouse) == [(ticker, 1.0) for ticker in others]
    assert sorted(row.ticker for row in warehouse.companies.read().collect()) == others


def test_full_snapshot_rebuilds_every_bucket(spark):
    warehouse = build_warehouse(spark, ["A", "B", "C"])
    warehouse.raw_financials.replace(
        make_filings_df(spark, ["D"], "4").withColumn("run_id", lit("snapshot"))
    )
    build_marts(warehouse)
    assert values(warehouse) == [("D", 4.0)]
