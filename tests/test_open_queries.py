"""Tests for queries whose exact output is unspecified, and for query behavior on empty, extreme and missing tables."""

import json
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from ledgerwind.plans import common_sql, dashboards, models, quality, topics
from ledgerwind.plans.catalog import all_queries
from tests.support import to_multiset, run_sql

# These queries report on every table, column, check or run, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "anomaly_run_comparison": 9,
    "audit_anomaly_results": 2,
    "check_plausibility": 6,
    "column_profile": 21,
    "publish_models_job": 15,
    "run_checks": 20,
    "staleness_monitor_job": 18,
    "warehouse_validation_job": 2,
}


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_published_messages_use_full_chunks_and_round_trip(spark, data_dir):
    decoded_records = Counter()
    chunks_by_ticker = defaultdict(list)
    for message in topics.publish_batches(spark, data_dir).orderBy("chunk").collect():
        records = json.loads(message.payload)
        assert {record["ticker"] for record in records} == {message.ticker}
        assert (message.records, message.msg_key) == (
            len(records),
            "manual__2025-03-29",
        )
        decoded_records.update(tuple(record.items()) for record in records)
        chunks_by_ticker[message.ticker].append(
            (message.chunk, message.chunks, message.records)
        )

    source_rows = pq.read_table(f"{data_dir}/raw_financials.parquet").to_pylist()
    assert decoded_records == Counter(tuple(row.items()) for row in source_rows)
    for ticker, row_count in Counter(row["ticker"] for row in source_rows).items():
        chunk_count = math.ceil(row_count / 1000)
        assert chunks_by_ticker[ticker] == [
            (chunk, chunk_count, min(1000, row_count - 1000 * chunk))
            for chunk in range(chunk_count)
        ]


def test_column_profile(spark, data_dir):
    profile = quality.column_profile(spark, data_dir).collect()
    assert len(profile) == 21
    for column in profile:
        value_counts = to_multiset(
            pq.read_table(
                f"{data_dir}/{column.table_name}.parquet", columns=[column.column_name]
            )
        )
        distinct_count = len(value_counts.keys() - {(None,)})
        assert (column.row_count, column.nulls, column.all_null) == (
            value_counts.total(),
            value_counts[None,],
            distinct_count == 0,
        )
        assert abs(column.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def test_growth_quantiles(spark, data_dir):
    features_pdf = models.yoy_features(spark, data_dir).toPandas()
    quantile_rows = models.growth_quantiles(spark, data_dir).collect()
    assert len(quantile_rows) == 2 * features_pdf["fiscal_year"].nunique()
    for row in quantile_rows:
        values = features_pdf.loc[
            features_pdf["fiscal_year"] == row.fiscal_year, row.feature
        ]
        assert (row.companies, row.lowest, row.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        for probability, estimate in [(0.05, row.p05), (0.5, row.p50), (0.95, row.p95)]:
            assert (values < estimate).sum() <= (probability + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * len(values) - 1


def test_latest_sample(spark, data_dir):
    sample = (
        dashboards.latest_sample(spark, data_dir)
        .orderBy("position")
        .toArrow()
        .to_pylist()
    )
    for table_name, time_expr in [
        ("raw_financials", common_sql.parse_strict_date("period_end")),
        ("raw_weather", common_sql.from_epoch("time")),
    ]:
        source_table = run_sql(
            f"SELECT ({time_expr})::TIMESTAMP AS t, * FROM {table_name} ORDER BY t DESC NULLS LAST",
            data_dir,
        )
        sampled_rows = [row for row in sample if row["table_name"] == table_name]
        assert [(row["position"], row["sort_time"]) for row in sampled_rows] == list(
            enumerate(source_table["t"].to_pylist()[:5], 1)
        )
        non_finite = ("NaN", math.inf, -math.inf)
        source_rows = Counter(
            tuple(None if value in non_finite else value for value in row)
            for row in to_multiset(source_table).elements()
        )
        assert (
            Counter(
                (row["sort_time"], *json.loads(row["record"]).values())
                for row in sampled_rows
            )
            <= source_rows
        )


def test_rejected_records_report_invalid_field(spark, odd_dir):
    rejected = (
        topics.rejected_weather_records(spark, odd_dir)
        .where("msg_offset = 10")
        .orderBy("position")
        .collect()
    )
    expected_fields = ["time"] * 6 + [
        "temperature_2m",
        "imported_at",
        "imported_at",
        "utc_offset_seconds",
    ]
    assert [(row.position, row.bad_field) for row in rejected] == list(
        enumerate(expected_fields, start=4)
    )
    assert json.loads(rejected[1].record)["time"] == "soon"


@pytest.mark.parametrize("name", all_queries())
def test_queries_handle_empty_tables(spark, empty_dir, side_by_side, name):
    rows = side_by_side(lambda name: all_queries()[name](spark, empty_dir).collect())
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", all_queries())
def test_queries_handle_extreme_values(spark, extreme_dir, side_by_side, name):
    assert (
        side_by_side(
            lambda name: all_queries()[name](spark, extreme_dir).toArrow().num_rows
        )
        > 0
    )


@pytest.mark.parametrize(
    "query", [dashboards.weather_dashboard, dashboards.recent_weather]
)
def test_dashboards_are_empty_with_same_schema_before_first_load(
    spark, tmp_path, small_dir, query
):
    result_df = query(spark, str(tmp_path))
    assert result_df.isEmpty() and result_df.dtypes == query(spark, small_dir).dtypes


def test_validation_reports_missing_tables_and_columns(spark, tmp_path, small_dir):
    source_table = pq.read_table(f"{small_dir}/raw_financials.parquet").drop_columns(
        "label"
    )
    pq.write_table(
        source_table.rename_columns({"ticker": "TICKER", "filed_date": "Filed"}),
        tmp_path / "raw_financials.parquet",
    )
    filings, weather = (
        quality.warehouse_validation_job(spark, str(tmp_path))
        .orderBy("table_name")
        .collect()
    )
    assert (
        filings[1:6] == (True, "filed_date,label", "filed", source_table.num_rows, None)
        and not filings.passed
    )
    assert (weather.table_exists, weather.row_count, weather.passed) == (
        False,
        None,
        False,
    )
    assert len(weather.missing_columns.split(",")) == 8


def test_validation_raises_on_corrupt_table(spark, tmp_path):
    # Write a deliberately corrupt Parquet file.
    (tmp_path / "raw_weather.parquet").write_text("this is not a Parquet file")
    with pytest.raises(Exception, match="(?i)parquet"):
        quality.warehouse_validation_job(spark, str(tmp_path))
