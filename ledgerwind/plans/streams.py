"""Query plans that run the streaming consumers over recorded topics and logs, and both feeds end to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from ledgerwind.functions.times import epoch_seconds
from ledgerwind.jobs import flows
from ledgerwind.jobs.detection import persist_model
from ledgerwind.operators.alerts import ACTIONS
from ledgerwind.operators.anomalies import fit_and_flag
from ledgerwind.operators.growth import (
    FEATURE_KEY,
    GROWTH_FEATURES,
    build_growth_features,
    compute_yoy_features,
)
from ledgerwind.operators.messages import summarize_partition_offsets
from ledgerwind.plans.ingest import RUN_ID
from ledgerwind.plans.inputs import (
    MESSAGE_DATASETS,
    load_annual_facts,
    filing_inputs,
    union_with_labels,
    create_warehouse,
)
from ledgerwind.plans.models import fct_weather_hourly
from ledgerwind.schemas import FORECAST_HEADERS, MESSAGE
from ledgerwind.session import new_work_dir
from ledgerwind.sources.datasets import read_dataset, stream_dataset
from ledgerwind.sources.topics import FileTopic
from ledgerwind.streaming import alerts, filings, forecasts, health, landing, scoring


def financials_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the filings topic with the daily load limit applied, and return the resulting annual table."""
    warehouse = create_warehouse(spark, data_dir)
    watchlist_df = read_dataset(spark, data_dir, "watchlist")
    filings.consume_filings(
        warehouse, stream_dataset(spark, data_dir, "financial_messages"), watchlist_df
    )
    return warehouse.annual_facts.read()


def weather_consumer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the forecast topic with the daily load limit applied, and return the resulting hourly table."""
    warehouse = create_warehouse(spark, data_dir, "raw_weather")
    forecasts.consume_forecasts(
        warehouse, stream_dataset(spark, data_dir, "weather_messages")
    )
    return warehouse.hourly_weather.read()


def filings_end_to_end(
    spark: SparkSession, data_dir: str, run_id: str = RUN_ID
) -> DataFrame:
    """Run the filings pipeline (provider documents, topic, raw table, marts) and return the growth features."""
    warehouse = create_warehouse(spark, data_dir)
    topic = FileTopic(spark, new_work_dir(spark, "filing-topic"))
    flows.run_filings_flow(warehouse, topic, filing_inputs(spark, data_dir), run_id)
    return compute_yoy_features(warehouse.annual_facts.read())


def forecasts_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast pipeline (provider responses, topic, daily load limit, raw table) and return the hourly table."""
    warehouse = create_warehouse(spark, data_dir)
    topic = FileTopic(spark, new_work_dir(spark, "forecast-topic"), FORECAST_HEADERS)
    flows.run_forecasts_flow(
        warehouse, topic, read_dataset(spark, data_dir, "forecast_responses"), RUN_ID
    )
    return warehouse.hourly_weather.read()


def drain_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both topics into landing tables, restarting midway, and return counts and offsets per partition."""
    warehouse = create_warehouse(spark, data_dir)

    def ingest_and_summarize(feed: str) -> DataFrame:
        messages_df = read_dataset(spark, data_dir, MESSAGE_DATASETS[feed])
        sent_epoch = epoch_seconds(col("sent_at"))
        topic = FileTopic(
            spark,
            new_work_dir(spark, f"{feed}-topic"),
            messages_df.drop(*MESSAGE.names).schema,
        )
        is_early = sent_epoch < lit(messages_df.agg(avg(sent_epoch)).first()[0])
        for batch_name, condition in (("early", is_early), ("late", ~is_early)):
            topic.replay(messages_df.filter(condition), batch_name)
            landing.land_messages(warehouse, topic.stream(), feed)
        return summarize_partition_offsets(
            landing.landing_table(warehouse, feed).read()
        )

    return union_with_labels(
        "feed", {feed: ingest_and_summarize(feed) for feed in MESSAGE_DATASETS}
    )


def stream_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw filings table with the latest snapshot on the topic, and return the table."""
    warehouse = create_warehouse(spark, data_dir)
    filings.stream_replace(
        warehouse, stream_dataset(spark, data_dir, "financial_messages")
    )
    return warehouse.raw_financials.read().withColumn(
        "value", col("value").cast("double")
    )


def stream_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append forecast hours from the topic that are not yet in the raw table, and return the appended rows."""
    warehouse = create_warehouse(spark, data_dir, "raw_weather")
    forecasts.stream_append_new(
        warehouse, stream_dataset(spark, data_dir, "weather_messages")
    )
    return warehouse.raw_weather.written_since(0)


def stream_upsert_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each hour's latest import from the topic into the hourly table, and return the table."""
    warehouse = create_warehouse(spark, data_dir)
    warehouse.hourly_weather.replace(fct_weather_hourly(spark, data_dir))
    forecasts.stream_upsert(
        warehouse, stream_dataset(spark, data_dir, "weather_messages")
    )
    return warehouse.hourly_weather.read()


def stream_task_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise, suppress and resolve task alerts from the status stream, and return the alert log."""
    warehouse = create_warehouse(spark, data_dir)
    alerts.stream_task_alerts(warehouse, stream_dataset(spark, data_dir, "task_events"))
    return alerts.task_alert_log(warehouse).read().drop("message")


def stream_staleness_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the probe stream, and return each monitored table's status, open alert and alert counts."""
    warehouse = create_warehouse(spark, data_dir)
    alerts.stream_staleness_alerts(
        warehouse, stream_dataset(spark, data_dir, "table_probes")
    )
    state_df = alerts.staleness_alert_state(warehouse).read()
    return state_df.select(
        "table_name",
        "status",
        col("last_at").alias("checked_at"),
        "open_alert_at",
        *ACTIONS,
    )


def stream_task_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the status stream's events per job and hour, and return the stored counts."""
    warehouse = create_warehouse(spark, data_dir)
    health.stream_task_health(warehouse, stream_dataset(spark, data_dir, "task_events"))
    return health.task_health_table(warehouse).read()


def stream_score_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the stored filings, score each snapshot on the topic with it, and return the scores."""
    warehouse = create_warehouse(spark, data_dir)
    features_df = build_growth_features(load_annual_facts(spark, data_dir))
    persist_model(
        warehouse, "growth", *fit_and_flag(features_df, FEATURE_KEY, GROWTH_FEATURES)
    )
    scoring.stream_score_growth(
        warehouse, stream_dataset(spark, data_dir, "financial_messages"), "growth"
    )
    return scoring.growth_scores_table(warehouse).read().drop("sent_at")
