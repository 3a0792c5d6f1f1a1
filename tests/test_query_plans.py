"""Tests for the physical plan properties that the queries rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, when

from ledgerwind.frames import with_join_hint, skew_safe_join
from ledgerwind.operators.tasks import find_task_outages
from ledgerwind.plans import dashboards, ingest, models, monitoring, quality, topics
from ledgerwind.sources.datasets import read_dataset
from tests.support import get_physical_plan, settings


def steps(df):
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "query", [models.fct_company_financials, models.fct_weather_hourly]
)
def test_marts_apply_window_group_limit_before_single_shuffle(spark, small_dir, query):
    plan_nodes = steps(query(spark, small_dir))
    assert plan_nodes.count("Exchange") == 1 and plan_nodes.index(
        "WindowGroupLimit"
    ) < plan_nodes.index("Exchange")


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (models.yoy_features, "EqualTo(fiscal_period,FY)"),
        (dashboards.financials_dashboard, "In(metric"),
        (dashboards.weather_dashboard, "GreaterThanOrEqual(time,1742601600)"),
        (quality.weather_gaps, "GreaterThanOrEqual(time,1740787200)"),
        (
            monitoring.weather_stale_periods,
            "GreaterThanOrEqual(imported_at,1740787200)",
        ),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, query, condition):
    assert any(
        condition in line
        for line in get_physical_plan(query(spark, small_dir)).splitlines()
        if "PushedFilters" in line
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (ingest.request_rate_audit, "body"),
        (models.yoy_features, "entity_name"),
        (dashboards.daily_weather, "latitude"),
    ],
)
def test_unused_columns_are_pruned(spark, small_dir, query, column):
    assert column not in get_physical_plan(query(spark, small_dir))


def test_self_join_reuses_exchange(spark, small_dir):
    df = dashboards.recent_weather(spark, small_dir)
    df.collect()
    assert "ReusedExchange" in steps(df)


def test_find_task_outages_reads_each_event_once(spark, small_dir):
    events_df = read_dataset(spark, small_dir, "task_events")
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = events_df.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        events_df.schema,
    )
    assert (
        find_task_outages(instrumented_df).collect()
        and rows_read.value == events_df.count()
    )


@pytest.mark.parametrize(
    "query",
    [
        ingest.flatten_financials,
        ingest.flatten_forecast,
        ingest.resolve_cik,
        topics.decode_financial_messages,
        topics.schema_drift,
    ],
)
def test_json_is_parsed_without_python_udfs(spark, small_dir, query):
    assert not [
        node
        for node in steps(query(spark, small_dir))
        if re.search("Python|Pandas|Arrow", node)
    ]


@pytest.mark.parametrize(
    "query", [ingest.flatten_financials, ingest.ingest_counts, ingest.concept_coverage]
)
def test_document_payloads_are_not_shuffled(spark, small_dir, query):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput .*",
        get_physical_plan(query(spark, small_dir)),
        re.MULTILINE,
    )
    assert not [
        columns for columns in exchange_inputs if re.search("document#|body#", columns)
    ]


def test_hourly_table_is_computed_once_for_all_three_checks(spark, small_dir):
    assert steps(quality.run_checks(spark, small_dir)).count("Window") == 1


def test_weather_dashboard_uses_single_scan(spark, small_dir):
    assert steps(dashboards.weather_dashboard(spark, small_dir)).count("Scan") == 1


def test_skewed_partition_is_split_when_joining_back_aggregate(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", when(col("id") % 4 > 0, 0).otherwise(col("id"))
    )
    with settings(spark, skew_join_conf):
        joined_df = skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000 and "skew=true" in get_physical_plan(
            joined_df
        )


def test_lookup_is_broadcast_only_within_size_limit(spark):
    documents_df = spark.range(10)
    lookup_df = spark.range(1000)
    assert "BuildRight" in get_physical_plan(
        documents_df.join(with_join_hint(lookup_df), "id")
    )
    assert "BroadcastExchange" not in steps(
        documents_df.join(with_join_hint(lookup_df, max_bytes=100), "id")
    )
