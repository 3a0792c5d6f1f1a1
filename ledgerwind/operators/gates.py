"""Daily batch admission: only the first non-empty batch to arrive each day is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from ledgerwind.frames import skew_safe_join

ADMITTED = "admitted"
SKIPPED = "skipped"
EMPTY = "empty"


def is_admitted() -> Column:
    """Return whether a batch was admitted for loading."""
    return col("decision") == ADMITTED


def summarize_run_batches(inspected_df: DataFrame) -> DataFrame:
    """Count messages and records per run id. ``opened_at`` is the time of the first non-empty message."""
    return (
        inspected_df.filter(col("run_id").isNotNull())
        .groupBy("run_id")
        .agg(
            count("*").alias("messages"),
            F.sum("records").alias("records"),
            F.min(when(col("records") > 0, col("sent_at"))).alias("opened_at"),
        )
    )


def merge_run_batches(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Merge two ``summarize_run_batches`` results into one summary per run id."""
    totals = (F.sum(name).alias(name) for name in ("messages", "records"))
    return (
        existing_df.unionByName(new_df)
        .groupBy("run_id")
        .agg(*totals, F.min("opened_at").alias("opened_at"))
    )


def admit_non_empty_batches(batches_df: DataFrame) -> DataFrame:
    """Add a ``decision`` column that admits every non-empty batch."""
    return batches_df.withColumn(
        "decision", when(col("records") > 0, ADMITTED).otherwise(EMPTY)
    )


def admit_first_daily_batch(
    batches_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    prior_decisions_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``decision`` column that admits the first non-empty batch per key and calendar day.

    ``order_by`` must start with the arrival time and uniquely identify a batch. No batch is admitted
    for a key and day that already has an admitted batch in ``prior_decisions_df``. ``batches_df`` is
    read twice, so materialize it if it is expensive to compute.
    """
    sort_key = struct(*order_by)
    daily_keys = [*keys, "_day"]
    day = col(order_by[0]).cast("date").alias("_day")
    candidates_df = batches_df.filter(col("records") > 0).select(
        *keys, day, *order_by, lit(False).alias("_closed")
    )
    if prior_decisions_df is not None:
        candidates_df = candidates_df.union(
            prior_decisions_df.filter(is_admitted()).select(
                *keys, day, *order_by, lit(True)
            )
        )
    first_batches_df = candidates_df.groupBy(*daily_keys).agg(
        when(~bool_or("_closed"), F.min(sort_key)).alias("_winner")
    )

    decision = (
        when(col("records") == 0, EMPTY)
        .when(sort_key == col("_winner"), ADMITTED)
        .otherwise(SKIPPED)
    )
    return skew_safe_join(
        batches_df.select("*", day), first_batches_df, daily_keys
    ).select(*batches_df.columns, decision.alias("decision"))
