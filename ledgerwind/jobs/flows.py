"""End-to-end pipelines from provider responses to tested marts. Each is safe to rerun after a failure at any step."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from ledgerwind.jobs.producers import FilingInputs, publish_filings, publish_forecasts
from ledgerwind.sources.topics import Topic
from ledgerwind.sources.warehouse import Warehouse
from ledgerwind.streaming.filings import consume_filings
from ledgerwind.streaming.forecasts import consume_forecasts


def run_filings_flow(
    warehouse: Warehouse,
    topic: Topic,
    inputs: FilingInputs,
    run_id: str,
    sent_at: datetime | None = None,
) -> DataFrame:
    """Publish and consume a run's filings, and return the model report."""
    publish_filings(warehouse, topic, inputs, run_id, sent_at)
    return consume_filings(warehouse, topic.stream(), inputs.watchlist)


def run_forecasts_flow(
    warehouse: Warehouse, topic: Topic, responses: DataFrame, batch_id: str
) -> DataFrame:
    """Publish and consume a batch of forecasts, and return the model report."""
    publish_forecasts(warehouse, topic, responses, batch_id)
    return consume_forecasts(warehouse, topic.stream())
