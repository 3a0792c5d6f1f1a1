"""Verify that crashes, restarts, redelivery and micro-batch boundaries do not affect results.

Each stream is delivered in two parts, and the second redelivers all of the first. The consumers are
killed after their table writes and then restarted. Their output must match the reference SQL run
over the full input as a single batch.
"""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerwind.frames import materialize
from ledgerwind.jobs import detection, flows, loads, producers, quarantine, refresh
from ledgerwind.operators import messages
from ledgerwind.operators.alerts import ACTIONS
from ledgerwind.operators.growth import compute_yoy_features
from ledgerwind.plans import ingest_sql, models, streams_sql, topics, topics_sql
from ledgerwind.plans.inputs import (
    AS_OF,
    HISTORY_START,
    filing_inputs,
    create_warehouse,
    read_messages,
)
from ledgerwind.schemas import FINANCIALS, FORECAST_HEADERS, WEATHER
from ledgerwind.sources.datasets import read_dataset, stream_dataset
from ledgerwind.sources.tables import Table
from ledgerwind.sources.topics import FileTopic
from ledgerwind.sources.warehouse import Warehouse
from ledgerwind.streaming import alerts, filings, forecasts, health, landing, scoring
from ledgerwind.streaming.drain import ROWS_PER_STEP_SETTING, drain_in_order
from tests.odd_tables import INVALID_BATCHES, NOW
from tests.support import (
    assert_matches_sql,
    to_multiset,
    frame,
    run_with_crashes,
    settings,
)

# Each filter deliberately splits the input midway through a run, a location's day, or an open alert.
FIRST_RUN_FILTERS = {
    "financial_messages": "msg_offset <= 9",
    "weather_messages": "msg_offset <= 20",
    "task_events": "event_id < 600",
    "table_probes": "probe_id < 300",
}


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    def deliver_with_crashes(dataset_name, consume, crash_every=1):
        source_df = read_dataset(spark, odd_dir, dataset_name)
        crash_count = 0
        for batch_df in (source_df.filter(FIRST_RUN_FILTERS[dataset_name]), source_df):
            batch_df.write.mode("append").parquet(f"{tmp_path}/{dataset_name}.parquet")
            crash_count += run_with_crashes(
                lambda: consume(stream_dataset(spark, str(tmp_path), dataset_name)),
                crash_every,
            )
        assert crash_count >= 2

    return deliver_with_crashes


def test_filings_consumer(spark, warehouse, odd_dir, deliver):
    watchlist_df = read_dataset(spark, odd_dir, "watchlist")
    deliver(
        "financial_messages",
        lambda stream_df: filings.consume_filings(warehouse, stream_df, watchlist_df),
        crash_every=3,
    )
    assert_matches_sql(
        warehouse.annual_facts.read(), streams_sql.FINANCIALS_CONSUMER_JOB, odd_dir
    )
    assert_matches_sql(
        filings.batch_ledger(warehouse).read(),
        topics_sql.FINANCIALS_DAILY_GATE,
        odd_dir,
    )
    quarantine_counts = to_multiset(
        quarantine.message_quarantine_table(warehouse)
        .read()
        .select("reason", "msg_value")
    )
    assert (
        quarantine_counts.total() == len(INVALID_BATCHES) + 1
        and quarantine_counts["not_json", b"\xff\xfe[]"] == 1
    )
    assert (
        not refresh.check_results_table(warehouse).read().filter("not passed").isEmpty()
    )
    assert not detection.results_table(warehouse).exists()


def test_snapshot_replacement(spark, warehouse, odd_dir, deliver, tmp_path):
    deliver("financial_messages", partial(filings.stream_replace, warehouse))
    raw_table = warehouse.raw_financials
    version = warehouse.raw_financials.version()
    assert_matches_sql(
        raw_table.read().withColumn("value", col("value").cast("double")),
        streams_sql.STREAM_REPLACE,
        odd_dir,
    )

    superseded_df = (
        read_dataset(spark, odd_dir, "financial_messages")
        .filter("msg_offset = 3")
        .withColumn("msg_offset", col("msg_offset") + 1000)
    )
    superseded_df.write.mode("append").parquet(f"{tmp_path}/financial_messages.parquet")
    assert (
        filings.stream_replace(
            warehouse, stream_dataset(spark, str(tmp_path), "financial_messages")
        )
        == 0
    )
    assert raw_table.version() == version


def test_forecast_consumer(spark, odd_dir, deliver):
    warehouse = create_warehouse(spark, odd_dir, "raw_weather")
    deliver(
        "weather_messages",
        partial(forecasts.consume_forecasts, warehouse),
        crash_every=3,
    )
    assert_matches_sql(
        warehouse.hourly_weather.read(), streams_sql.WEATHER_CONSUMER_JOB, odd_dir
    )
    assert_matches_sql(
        forecasts.message_ledger(warehouse).read(),
        topics_sql.WEATHER_DAILY_GATE,
        odd_dir,
    )
    assert to_multiset(
        quarantine.record_quarantine_table(warehouse).read()
    ) == to_multiset(topics.rejected_weather_records(spark, odd_dir))
    assert quarantine.message_quarantine_table(warehouse).read().count() == len(
        INVALID_BATCHES
    )


def test_forecast_append(spark, odd_dir, deliver):
    warehouse = create_warehouse(spark, odd_dir, "raw_weather")
    deliver("weather_messages", partial(forecasts.stream_append_new, warehouse))
    assert_matches_sql(
        warehouse.raw_weather.written_since(0), streams_sql.STREAM_APPEND_NEW, odd_dir
    )


def test_forecast_upsert(spark, warehouse, odd_dir, deliver):
    warehouse.hourly_weather.replace(models.fct_weather_hourly(spark, odd_dir))
    deliver("weather_messages", partial(forecasts.stream_upsert, warehouse))
    assert_matches_sql(
        warehouse.hourly_weather.read(), streams_sql.STREAM_UPSERT_WEATHER, odd_dir
    )


def test_task_alerts(warehouse, odd_dir, deliver):
    deliver("task_events", partial(alerts.stream_task_alerts, warehouse))
    assert_matches_sql(
        alerts.task_alert_log(warehouse).read().drop("message"),
        streams_sql.STREAM_TASK_ALERTS,
        odd_dir,
    )


def test_staleness_alerts(warehouse, odd_dir, deliver):
    deliver("table_probes", partial(alerts.stream_staleness_alerts, warehouse))
    state_df = (
        alerts.staleness_alert_state(warehouse)
        .read()
        .withColumnRenamed("last_at", "checked_at")
    )
    actual_df = state_df.select(
        "table_name", "status", "checked_at", "open_alert_at", *ACTIONS
    )
    assert_matches_sql(actual_df, streams_sql.STREAM_STALENESS_ALERTS, odd_dir)
    (notification_count,) = state_df.agg(F.sum("sent") + F.sum("recovered")).first()
    assert alerts.staleness_alert_log(warehouse).read().count() == notification_count


def test_task_health(warehouse, odd_dir, deliver):
    deliver("task_events", partial(health.stream_task_health, warehouse))
    assert_matches_sql(
        health.task_health_table(warehouse).read(),
        streams_sql.STREAM_TASK_HEALTH,
        odd_dir,
    )


def test_filings_handle_out_of_order_micro_batches(spark, warehouse, odd_dir, tmp_path):
    messages_df = read_dataset(spark, odd_dir, "financial_messages")
    messages_df.repartition(3).write.parquet(f"{tmp_path}/scattered.parquet")
    filings.stream_replace(
        warehouse,
        stream_dataset(spark, str(tmp_path), "scattered", max_bytes=1),
        gated=True,
    )
    assert landing.landing_table(warehouse, FINANCIALS).version() == 3
    assert_matches_sql(
        filings.batch_ledger(warehouse).read(),
        topics_sql.FINANCIALS_DAILY_GATE,
        odd_dir,
    )


@pytest.fixture
def backlog(spark, tmp_path):
    """Return a function that writes a DataFrame across three files and streams them one file at a time."""

    def create_backlog_stream(df):
        df.repartition(3).write.mode("append").parquet(f"{tmp_path}/backlog.parquet")
        return stream_dataset(spark, str(tmp_path), "backlog", max_bytes=1)

    return create_backlog_stream


def test_backlog_is_processed_in_ordered_bounded_batches(spark, backlog, tmp_path):
    stream_df = backlog(spark.range(25))
    ids_by_token = {}
    sink_table = Table(spark, f"{tmp_path}/written", stream_df.schema)

    def process_batch(batch_df, token):
        ids_by_token[token] = sorted(row.id for row in batch_df.collect())
        sink_table.append(batch_df, token)

    with settings(spark, {ROWS_PER_STEP_SETTING: "10"}):
        assert (
            run_with_crashes(
                lambda: drain_in_order(
                    stream_df, ["id"], process_batch, f"{tmp_path}/position"
                ),
                every=2,
            )
            >= 3
        )
    assert list(ids_by_token.values()) == [
        list(range(10)),
        list(range(10, 20)),
        list(range(20, 25)),
    ]
    assert to_multiset(sink_table.read()) == to_multiset(spark.range(25))


def test_forecast_append_is_independent_of_batch_size(spark, odd_dir, backlog):
    warehouse = create_warehouse(spark, odd_dir, "raw_weather")
    with settings(spark, {ROWS_PER_STEP_SETTING: "8"}):
        forecasts.stream_append_new(
            warehouse, backlog(read_dataset(spark, odd_dir, "weather_messages"))
        )
    assert forecasts.message_ledger(warehouse).version() == 3
    assert_matches_sql(
        warehouse.raw_weather.written_since(0), streams_sql.STREAM_APPEND_NEW, odd_dir
    )


def test_late_event_is_logged_and_duplicate_is_dropped(
    spark, warehouse, odd_dir, backlog
):
    event_schema = read_dataset(spark, odd_dir, "task_events").schema
    for event_ids in ([5], [3, 5, 6]):
        events_df = frame(
            spark,
            event_schema,
            [
                (event_id, NOW, "job", "task", "failure", 1, None)
                for event_id in event_ids
            ],
        )
        alerts.stream_task_alerts(warehouse, backlog(events_df))
    alert_log_df = alerts.task_alert_log(warehouse).read().select("event_id", "action")
    assert to_multiset(alert_log_df) == {
        (5, "sent"): 1,
        (3, "late"): 1,
        (6, "suppressed"): 1,
    }


def test_event_id_state_uses_rocksdb_in_new_session(spark, odd_dir, tmp_path):
    new_session = spark.newSession()
    warehouse = Warehouse(new_session, str(tmp_path))
    health.stream_task_health(
        warehouse, stream_dataset(new_session, odd_dir, "task_events")
    )
    assert (
        "RocksDB"
        in Path(warehouse.stream_position("task_health"), "offsets", "0").read_text()
    )


def test_growth_scoring(spark, warehouse, odd_dir, deliver):
    detection_run = detection.detect_anomalies(
        warehouse, models.fct_company_financials(spark, odd_dir)
    )
    deliver(
        "financial_messages",
        lambda stream_df: scoring.stream_score_growth(
            warehouse, stream_df, detection_run.run_id
        ),
    )
    scores_df = scoring.growth_scores_table(warehouse).read()
    assert_matches_sql(
        scores_df.select(scores_df.columns[:6]),
        streams_sql.MESSAGE_GROWTH_FEATURES,
        odd_dir,
    )


def test_filings_flow(spark, warehouse, odd_dir, tmp_path):
    topic = FileTopic(spark, str(tmp_path))
    inputs = filing_inputs(spark, odd_dir)
    assert (
        run_with_crashes(
            lambda: flows.run_filings_flow(warehouse, topic, inputs, "run"), every=2
        )
        >= 4
    )
    assert_matches_sql(
        compute_yoy_features(warehouse.annual_facts.read()),
        streams_sql.FILINGS_END_TO_END,
        odd_dir,
    )
    assert_matches_sql(
        messages.decode_filings(topic.read()),
        ingest_sql.FINANCIALS_PRODUCER_JOB,
        odd_dir,
    )
    assert_matches_sql(
        producers.ingest_log_table(warehouse).read().drop("run_id"),
        ingest_sql.INGEST_COUNTS,
        odd_dir,
    )
    assert_matches_sql(
        quarantine.page_quarantine_table(warehouse).read(),
        ingest_sql.UNREADABLE_DIRECTORY_PAGES,
        odd_dir,
    )
    invalid_responses_sql = f"SELECT response_id, verdict AS reason FROM ({ingest_sql.CHECK_FACTS_PAYLOAD}) WHERE verdict <> 'ok'"
    assert_matches_sql(
        quarantine.response_quarantine_table(warehouse)
        .read()
        .select("response_id", "reason"),
        invalid_responses_sql,
        odd_dir,
    )


def test_forecasts_flow(spark, warehouse, odd_dir, tmp_path):
    topic = FileTopic(spark, str(tmp_path), FORECAST_HEADERS)
    responses_df = read_dataset(spark, odd_dir, "forecast_responses")
    assert (
        run_with_crashes(
            lambda: flows.run_forecasts_flow(warehouse, topic, responses_df, "batch"),
            every=2,
        )
        >= 3
    )
    assert_matches_sql(
        warehouse.hourly_weather.read(), streams_sql.FORECASTS_END_TO_END, odd_dir
    )


@pytest.mark.parametrize(
    "load", [loads.append_new_weather, loads.append_after_high_water_mark]
)
def test_batch_load_is_idempotent(spark, odd_dir, load):
    warehouse = create_warehouse(spark, odd_dir, "raw_weather")
    batch_df = materialize(
        messages.decode_forecasts(read_messages(spark, odd_dir, WEATHER))
    )
    initial_count = warehouse.raw_weather.read().count()
    appended_count = load(warehouse, batch_df).count()
    assert appended_count > 0 and load(warehouse, batch_df).isEmpty()
    assert warehouse.raw_weather.read().count() == initial_count + appended_count


def test_backfill_is_idempotent(spark, warehouse, odd_dir):
    backfill = partial(
        loads.backfill_weather,
        warehouse,
        read_dataset(spark, odd_dir, "forecast_responses"),
        HISTORY_START,
        AS_OF,
    )
    assert not backfill().isEmpty() and backfill().isEmpty()


def test_applying_filing_messages_is_idempotent(spark, odd_dir):
    warehouse = create_warehouse(spark, odd_dir, "raw_financials")
    messages_df = read_messages(spark, odd_dir, FINANCIALS)
    table_states = []
    for _ in range(2):
        loads.replace_company_snapshots(
            warehouse,
            messages.decode_filings(messages_df, [*messages.ARRIVAL_ORDER, "run_id"]),
        )
        changes_df = loads.merge_annual_facts(
            warehouse, messages.decode_filings(messages_df)
        )
        quarantine.quarantine_messages(
            warehouse,
            messages.get_dead_letter_messages(
                messages.inspect_messages(messages_df), FINANCIALS
            ),
        )
        tables = (
            warehouse.raw_financials,
            warehouse.annual_facts,
            quarantine.message_quarantine_table(warehouse),
        )
        table_states.append([to_multiset(table.read()) for table in tables])
    assert table_states[0] == table_states[1] and changes_df.isEmpty()
