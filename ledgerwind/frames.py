"""DataFrame helpers for materialization, partitioning and join tuning."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwind.session import set_conf_if_unset, get_shared_dir

ROWS_PER_TASK_KEY = "spark.ledgerwind.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 1_000_000


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def with_columns_evaluated_once(frame: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are too expensive to evaluate more than once per row.

    Catalyst inlines a projected expression into every filter that references it. A generator acts as an
    optimization barrier, so the columns are produced by one that yields exactly one row.
    """
    columns_struct = struct(*(column.alias(name) for name, column in columns.items()))
    return frame.select(
        *(name for name in frame.columns if name not in columns),
        inline(array(columns_struct)),
    )


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per key and is usually an aggregate.

    Spark broadcasts ``lookup_df`` if it is small at runtime; otherwise adaptive query execution (AQE) splits the
    skewed partition. AQE only splits joins whose inputs both come directly from a shuffle, hence the rebalance hint.
    """
    # Apply the skew join optimization even if it adds a shuffle before the next operator.
    set_conf_if_unset(
        df.sparkSession, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"
    )
    return df.join(lookup_df.hint("rebalance"), list(keys), how)


def spread(
    df: DataFrame,
    keys: Sequence[str],
    row_weight: int = 1,
    partition_row_counts: Sequence[int] = (),
) -> DataFrame:
    """Repartition before a sort or aggregation by ``keys``, targeting at most ``ROWS_PER_TASK_KEY`` rows per task.

    Spark sizes partitions by compressed bytes, which is a poor estimate of memory use. This counts rows instead,
    reading only the key columns, and repartitions by key if any partition is too large. If key skew means that would
    not shrink the largest partition, the shuffle is skipped so each task can partially aggregate the hot key.
    Each row counts as ``row_weight`` rows, to allow for wide rows. Pass ``partition_row_counts`` if already known.
    """
    spark = df.sparkSession
    max_rows = max(
        1,
        int(spark.conf.get(ROWS_PER_TASK_KEY, str(_DEFAULT_ROWS_PER_TASK)))
        // row_weight,
    )

    def get_partition_stats(partition_id: Column) -> tuple[int, int]:
        counts = df.select(partition_id.alias("task")).groupBy("task").count()
        return counts.agg(F.sum("count"), F.max("count")).fillna(0).first()

    total_rows, max_size = (
        (sum(partition_row_counts), max(partition_row_counts))
        if partition_row_counts
        else get_partition_stats(spark_partition_id())
    )
    if max_size <= max_rows:
        return df
    num_partitions = round_up_to_parallelism(spark, total_rows / max_rows)
    _, max_size_after_shuffle = get_partition_stats(
        pmod(F.hash(*keys), lit(num_partitions))
    )
    return (
        df.repartition(num_partitions, *keys)
        if max_size_after_shuffle < max_size
        else df
    )


def round_up_to_parallelism(spark: SparkSession, num_tasks: float) -> int:
    """Round ``num_tasks`` up to a multiple of the default parallelism so the last wave leaves no core idle."""
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * max(1, math.ceil(num_tasks / parallelism))


def with_join_hint(
    materialized_df: DataFrame, max_bytes: int = 16 * 1024 * 1024
) -> DataFrame:
    """Add a hint to the small side of a join with documents: broadcast up to ``max_bytes``, otherwise sort-merge.

    Without a hint, Spark estimates from the documents' compressed size and might broadcast them instead.
    """
    size_bytes = (
        materialized_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return materialized_df.hint("broadcast" if size_bytes <= max_bytes else "merge")


def union_batches(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation embedded in the plan, so no Python worker is started."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty local relation, which the optimizer can prune from joins and unions."""
    return create_literal_df(spark, [], schema)
