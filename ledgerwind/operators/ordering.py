"""Skew-safe window operators that avoid sending all rows of a key to a single task.

A plain window sorts each key on one executor, which fails when a key holds a large share of the
table. These operators either filter out lower-ranked rows before the shuffle, or split each key
into buckets and run the per-key window over one partial aggregate per bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from ledgerwind.frames import materialize
from ledgerwind.functions.times import floor_div

SEQUENCE_COLUMN = "_serial"
_BUCKET_BITS = 10


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be merged. It evaluates to null on empty input."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return a mergeable sum of ``value``."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def lowest(value: Column) -> MergeableAggregate:
    """Return a mergeable minimum of ``value``."""
    return MergeableAggregate(value, F.min, least)


def highest(value: Column) -> MergeableAggregate:
    """Return a mergeable maximum of ``value``."""
    return MergeableAggregate(value, F.max, greatest)


def keep_first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    ties: bool = False,
) -> DataFrame:
    """Deduplicate to the first row per key, or keep all rows tied for first if ``ties`` is set.

    Spark also applies the rank limit on the map side, so each task shuffles only its top-ranked rows.
    """
    rank = (F.rank() if ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows in ``order_by`` order, excluding the current row.

    ``bucket`` must be non-decreasing in that order; it is typically the day or hour of the ordering timestamp.
    """
    # A struct join key is null-safe and adds no filter that would prevent the two sides from reusing a shuffle.
    bucketed_df = rows.withColumn("_bucket", bucket)
    join_key = struct("_bucket", *keys).alias("_cell")
    prior_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_rows_window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs_df = (
        bucketed_df.groupBy("_bucket", *keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            join_key,
            *(
                agg.aggregate(col(name)).over(prior_buckets_window).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )
    merged_cols = {
        name: agg.merge(col(name), agg.aggregate(agg.value).over(prior_rows_window))
        for name, agg in aggregates.items()
    }
    joined_df = bucketed_df.select(*rows.columns, join_key).join(
        prefix_aggs_df.hint("merge"), "_cell", "left"
    )
    return joined_df.withColumns(merged_cols).select(*rows.columns, *aggregates)


def with_balanced_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Like ``with_running_aggregates``, but bucket by row count (about 1,000) instead of time to handle bursty data.

    Also adds ``SEQUENCE_COLUMN``, a unique id that increases in ``order_by`` order. The aggregates may reference it.
    """
    numbered_df = materialize(
        rows.orderBy(*keys, *order_by).withColumn(
            SEQUENCE_COLUMN, monotonically_increasing_id()
        )
    )
    return with_running_aggregates(
        numbered_df, keys, sequence_bucket(), [SEQUENCE_COLUMN], **aggregates
    )


def sequence_bucket() -> Column:
    """Return the bucket id for a row's ``SEQUENCE_COLUMN`` value. Each bucket holds at most 1,024 rows."""
    return shiftright(SEQUENCE_COLUMN, _BUCKET_BITS)


def with_rolling_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: Column,
    window_size: int,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add rolling aggregates over each key's rows from ``time - window_size`` to ``time``, inclusive.

    ``time`` must be an integer and is split into buckets of ``window_size``, so each window is a prefix
    of one bucket plus a suffix of the previous one. A copy of every row, shifted forward by ``window_size``,
    supplies that suffix. Prefixes and suffixes are running aggregates, which keeps the cost linear
    regardless of row density; a sliding frame would recompute every window from scratch.
    """
    is_shifted = col("_echo")
    exploded_df = (
        rows.withColumn("_time", time)
        .withColumn("_echo", explode(array(lit(False), lit(True))))
        .withColumn("_time", col("_time") + when(is_shifted, window_size).otherwise(0))
        .withColumn("_bucket", floor_div(col("_time"), window_size))
    )
    bucket_window = Window.partitionBy("_bucket", *keys)
    prefix_window = bucket_window.orderBy(asc("_time"))
    suffix_window = bucket_window.orderBy(desc("_time"))
    merged_cols = {
        name: agg.merge(
            agg.aggregate(when(~is_shifted, agg.value)).over(prefix_window),
            agg.aggregate(when(is_shifted, agg.value)).over(suffix_window),
        )
        for name, agg in aggregates.items()
    }
    return (
        exploded_df.withColumns(merged_cols)
        .filter(~is_shifted)
        .select(*rows.columns, *aggregates)
    )


def with_row_numbers(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``position``, a 1-based row number per key in the existing row order, and ``group_size``.

    Rows with the same key must be contiguous within each partition, as they are after ``orderBy`` or
    ``sortWithinPartitions``. Rows are numbered within each partition and then offset by the counts of
    the preceding partitions. The local numbers are materialized so that a task retry cannot change them.
    """
    index_cols = {
        "_group": struct(lit(0).alias("_all"), *keys),
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered_df = materialize(rows.withColumns(index_cols))
    group_window = Window.partitionBy("_group")
    offsets_df = (
        numbered_df.groupBy("_group", "_slice")
        .agg(count("*").alias("rows"), F.max("_serial").alias("last_serial"))
        .select(
            "_group",
            "_slice",
            (
                F.sum("rows").over(group_window.orderBy("_slice")) - col("last_serial")
            ).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    position = (col("_serial") + col("_shift")).alias("position")
    return numbered_df.join(offsets_df, ["_group", "_slice"], "left").select(
        *rows.columns, position, "group_size"
    )
