"""Score company snapshots for anomalous growth as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerwind.jobs.detection import GROWTH_SCHEMA, MODEL_OUTPUT_SCHEMA, load_model
from ledgerwind.operators.growth import build_growth_features
from ledgerwind.operators.messages import ARRIVAL_ORDER, decode_filings
from ledgerwind.operators.models import (
    fct_company_financials,
    drop_filing_details,
    stg_company_financials,
)
from ledgerwind.schemas import MESSAGE_POSITION, TIMESTAMP, schema
from ledgerwind.sources.tables import Table
from ledgerwind.sources.warehouse import ANALYTICS, Warehouse, partition_by_week
from ledgerwind.streaming.drain import drain_stream, unseen_messages

_SCORE_SCHEMA = schema(
    MESSAGE_POSITION, GROWTH_SCHEMA, MODEL_OUTPUT_SCHEMA, sent_at=TIMESTAMP
)


def growth_scores_table(warehouse: Warehouse) -> Table:
    """Return the table of anomaly scores, with one row per message and company-year."""
    return warehouse.table(
        ANALYTICS, "growth_scores", _SCORE_SCHEMA, partition_by_week("sent_at")
    )


def stream_score_growth(
    warehouse: Warehouse, stream_df: DataFrame, model_name: str
) -> None:
    """Drain the filings topic and score it with a saved model, which is loaded on each start and never refitted.

    Each message holds a company's full history, so growth features are computed per message.
    """
    model = load_model(warehouse, model_name)
    scores_table = growth_scores_table(warehouse)

    def score_batch(batch_df: DataFrame, token: str) -> None:
        staged_df = drop_filing_details(
            stg_company_financials(
                decode_filings(unseen_messages(batch_df, scores_table), ARRIVAL_ORDER)
            )
        )
        features_df = build_growth_features(
            fct_company_financials(staged_df, within=ARRIVAL_ORDER),
            within=ARRIVAL_ORDER,
        )
        scores_table.append(model.apply(features_df), token)

    drain_stream(stream_df, score_batch, warehouse.stream_position("score_growth"))
