"""Run a stream until all available data is consumed, processing each micro-batch exactly once."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    spark_partition_id,
    struct,
)

from ledgerwind.functions.json_values import allow_duplicate_keys
from ledgerwind.operators.increments import filter_new_rows
from ledgerwind.operators.messages import POSITION_COLUMNS, deduplicate_messages
from ledgerwind.operators.ordering import with_row_numbers
from ledgerwind.session import set_conf_if_unset
from ledgerwind.sources import files
from ledgerwind.sources.tables import Table

ROWS_PER_STEP_SETTING = "spark.ledgerwind.rowsPerStep"
_ROWS_PER_CORE_AND_STEP = 250_000
# Spark's default state store keeps all state on the heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def drain_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    output_mode: str = "append",
) -> None:
    """Call ``handler(batch_df, token)`` for each micro-batch available since the last checkpoint, then stop.

    Spark commits the checkpoint only after ``handler`` returns, so an interrupted micro-batch is retried.
    The token is stable across retries, which makes table writes that use it idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"batch {batch_id} of {query_id}")

    # A streaming query runs in a cloned session, so any config its micro-batches need must be set before it starts.
    allow_duplicate_keys(stream_df.sparkSession)
    set_conf_if_unset(
        stream_df.sparkSession,
        "spark.sql.streaming.stateStore.providerClass",
        _ROCKSDB_PROVIDER,
    )
    writer = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def drain_in_order(
    stream_df: DataFrame,
    order_by: Sequence[str],
    handler: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
) -> None:
    """Like ``drain_stream``, but deliver batches in ``order_by`` order.

    Backlog files are unordered, so their rows are first buffered in an inbox table. The inbox is then processed
    in steps of about ``ROWS_PER_STEP_SETTING`` rows, and a restart reprocesses at most one step.
    """
    spark = stream_df.sparkSession
    inbox = Table(spark, f"{checkpoint_dir}/inbox", stream_df.schema)
    consumer_id = hashlib.sha256(
        files.qualify_path(spark, checkpoint_dir).encode()
    ).hexdigest()[:16]

    def process_backlog(start_new: bool) -> None:
        backlog_version = inbox.version()
        progress_dir = f"{checkpoint_dir}/steps/{backlog_version}"
        if start_new and inbox.only_grew_since(backlog_version - 1) and inbox.exists():
            default_rows = (
                _ROWS_PER_CORE_AND_STEP * spark.sparkContext.defaultParallelism
            )
            files.touch(
                spark,
                f"{progress_dir}/rows/{int(spark.conf.get(ROWS_PER_STEP_SETTING, str(default_rows)))}",
            )
        for rows_per_step in files.find(spark, f"{progress_dir}/rows", "[0-9]*"):
            for step_index, step_df in enumerate(
                _split_into_ranges(inbox.read(), order_by, int(rows_per_step))
            ):
                if not files.exists(spark, f"{progress_dir}/{step_index}"):
                    handler(
                        step_df,
                        f"step {step_index} of backlog {backlog_version} of {consumer_id}",
                    )
                    files.touch(spark, f"{progress_dir}/{step_index}")
            inbox.clear()

    # Finish any interrupted backlog before appending to the inbox, so that its step boundaries stay the same.
    process_backlog(start_new=False)
    # Sort within files so that each step reads only its own row groups.
    drain_stream(
        stream_df,
        lambda batch_df, token: inbox.append(
            batch_df.sortWithinPartitions(*order_by), token
        ),
        checkpoint_dir,
    )
    process_backlog(start_new=True)


def _split_into_ranges(
    df: DataFrame, order_by: Sequence[str], rows_per_step: int
) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive ranges of the non-null ``order_by`` columns. Collects one row per boundary."""

    def to_bound(values: Sequence[str]) -> Column:
        return struct(*map(lit, values)).cast(
            df.select(*order_by).schema.simpleString()
        )

    boundaries = []
    if df.count() > rows_per_step:
        boundaries_df = with_row_numbers(
            df.select(*order_by).orderBy(*order_by)
        ).filter(col("position") % rows_per_step == 0)
        boundaries = (
            boundaries_df.orderBy("position")
            .select(*(col(name).cast("string") for name in order_by))
            .collect()
        )
    leading_col = col(order_by[0])
    sort_key = struct(*order_by)
    for lower, upper in itertools.pairwise(
        [None, *map(to_bound, dict.fromkeys(boundaries)), None]
    ):
        step_df = (
            df
            if lower is None
            else df.filter((leading_col >= lower[order_by[0]]) & (sort_key > lower))
        )
        yield (
            step_df
            if upper is None
            else step_df.filter(
                (leading_col <= upper[order_by[0]]) & (sort_key <= upper)
            )
        )


def unseen_messages(batch_df: DataFrame, seen_table: Table) -> DataFrame:
    """Deduplicate ``batch_df`` and drop messages whose partition and offset are already in ``seen_table``.

    A redelivered message keeps its original timestamp, so when ``seen_table`` is partitioned by ``sent_at``
    only the batch's own weeks are scanned, and the deduplication history never has to expire.
    """
    if not seen_table.partition:
        return filter_new_rows(
            deduplicate_messages(batch_df), seen_table.read(), POSITION_COLUMNS
        )
    # Every action re-reads the micro-batch, payloads included, so compute its row counts and weeks in one pass.
    grouped_by_task = batch_df.select(
        spark_partition_id().alias("task"), seen_table.partition().alias("week")
    ).groupBy("task")
    task_stats = grouped_by_task.agg(
        count("*").alias("rows"), collect_set("week").alias("weeks")
    ).collect()
    weeks = sorted({week for task in task_stats for week in task.weeks})
    return filter_new_rows(
        deduplicate_messages(batch_df, [task.rows for task in task_stats]),
        seen_table.read_partitions(weeks),
        POSITION_COLUMNS,
    )
