"""Verify that table updates write rows once, to files that tasks can read in parallel. All data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ledgerwind.frames import create_literal_df
from ledgerwind.functions.times import SECONDS_PER_HOUR, SECONDS_PER_WEEK
from ledgerwind.jobs.publishing import publish_models
from ledgerwind.jobs.refresh import build_marts
from ledgerwind.operators.models import fct_weather_hourly, stg_weather_hourly
from ledgerwind.schemas import LONG, RAW_WEATHER, schema
from ledgerwind.sources.tables import Table
from tests.support import to_multiset, work_by_stage
from tests.test_incremental_marts import (
    build_warehouse,
    make_filings_df,
    restate,
    values,
)


def make_weather_df(spark, *rows):
    return create_literal_df(
        spark,
        [dict(zip(("location_id", "time", "imported_at"), row)) for row in rows],
        RAW_WEATHER,
    )


def test_large_write_is_split_into_multiple_files(spark, tmp_path):
    Table(spark, str(tmp_path), schema(id=LONG)).append(
        spark.range(0, 600_000, numPartitions=1)
    )
    file_row_counts = sorted(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    )
    assert file_row_counts == [100_000, 250_000, 250_000]


def test_append_writes_one_file_per_company_bucket(spark, warehouse):
    filings_df = (
        make_filings_df(spark, [f"T{i}" for i in range(400)])
        .repartition(6)
        .selectExpr("*", "'run' AS run_id")
    )
    assert (
        len(warehouse.raw_financials.append(filings_df).inputFiles())
        == warehouse.company_buckets
    )


def test_published_tables_are_updated_in_one_write(spark):
    warehouse = build_warehouse(spark, ["A", "B", "C"])
    raw_table = warehouse.raw_weather
    mart_table = warehouse.hourly_weather
    raw_table.append(
        make_weather_df(
            spark,
            *(
                (location_id, time, 5)
                for location_id in (None, 0, 1, 2)
                for time in (0, SECONDS_PER_HOUR, 3 * SECONDS_PER_WEEK)
            ),
        )
    )
    build_marts(warehouse)
    publish_models(warehouse)
    tables = warehouse.raw_financials, warehouse.annual_facts, mart_table
    initial_versions = [table.version() for table in tables]

    restate(warehouse, make_filings_df(spark, ["A"], "2"))
    raw_table.append(
        make_weather_df(
            spark,
            (None, SECONDS_PER_HOUR, 9),
            (1, SECONDS_PER_HOUR, 9),
            (1, 2 * SECONDS_PER_HOUR, 9),
            (2, 0, 1),
            (3, SECONDS_PER_WEEK, 9),
        )
    )
    build_marts(warehouse)
    assert values(warehouse) == [("A", 2.0), ("B", 1.0), ("C", 1.0)]
    published_df = spark.newSession().table("marts.fct_weather_hourly")
    assert to_multiset(published_df) == to_multiset(
        fct_weather_hourly(stg_weather_hourly(raw_table.read()))
    )
    assert [table.version() for table in tables] == [
        version + 1 for version in initial_versions
    ]


def test_published_table_rewrite_does_not_scan_replaced_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), schema(id=LONG), lambda: col("id") % 4)
    table.append(spark.range(400))
    table.published = True
    with work_by_stage(spark) as stage_metrics:
        table.rewrite([0, 1, 2], create_literal_df(spark, [{"id": 0}], table.schema))
    assert sum(stage_metrics["scanned"]) == 100
    assert to_multiset(table.read()) == {
        (row_id,): 1 for row_id in (0, *range(3, 400, 4))
    }


def test_weather_refresh_does_not_rescan_old_imports(spark, warehouse):
    warehouse.raw_weather.append(
        make_weather_df(
            spark, *((1, SECONDS_PER_HOUR, imported_at) for imported_at in range(1000))
        )
    )
    build_marts(warehouse)
    warehouse.raw_weather.append(
        make_weather_df(spark, (1, 0, 5), (1, SECONDS_PER_HOUR, 5))
    )
    with work_by_stage(spark) as stage_metrics:
        build_marts(warehouse)
    assert 0 < sum(stage_metrics["scanned"]) < 100
    assert to_multiset(warehouse.hourly_weather.read()) == to_multiset(
        stg_weather_hourly(
            make_weather_df(spark, (1, 0, 5), (1, SECONDS_PER_HOUR, 999))
        )
    )


@pytest.mark.parametrize("published", [False, True])
def test_incremental_refresh_matches_full_rebuild_on_edge_cases(
    spark, warehouse, published
):
    raw_table = warehouse.raw_weather
    mart_table = warehouse.hourly_weather
    mart_table.published = published
    initial_rows = [
        (location_id, time, imported_at)
        for location_id in (None, 0, 1)
        for time in (0, SECONDS_PER_HOUR, 3 * SECONDS_PER_WEEK)
        for imported_at in (None, 5, 5)
    ]
    edge_case_rows = [
        (None, 0, 9),
        (None, 0, 9),
        (0, SECONDS_PER_HOUR, None),
        (1, 0, 5),
        (1, SECONDS_PER_HOUR, 1),
        (2, SECONDS_PER_WEEK, None),
        (1, -9 * SECONDS_PER_WEEK, 9),
    ]
    for batch in (initial_rows, edge_case_rows, [(1, None, 9), (1, 2**62, 9)], []):
        raw_table.append(make_weather_df(spark, *batch))
        build_marts(warehouse)
        assert to_multiset(mart_table.read()) == to_multiset(
            fct_weather_hourly(stg_weather_hourly(raw_table.read()))
        )
