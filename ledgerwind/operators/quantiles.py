"""Exact quantiles of bounded scores, without a global sort or collecting all values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, floor, lead, lit, when

from ledgerwind.frames import skew_safe_join

# Each coarse bin spans about a million fine bins. Except near zero, a fine bin spans a few million doubles.
_BINS_PER_UNIT = {"coarse": 2**13, "fine": 2**33}


def exact_quantiles(
    df: DataFrame, column: str, levels: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the linearly interpolated ``quantile`` of a column in [-1, 1], per group and ``level``.

    A coarse histogram locates the bin containing the target rank, and a fine histogram of that bin
    narrows the search. Only the distinct values of one fine bin are then sorted.
    """
    value = col("value")
    count = col("count")
    level_window = Window.partitionBy(*by, "level")
    bin_exprs = {
        name: floor(value * bins_per_unit)
        for name, bins_per_unit in _BINS_PER_UNIT.items()
    }
    binned_df = df.select(*by, col(column).alias("value")).withColumns(bin_exprs)
    bin_aggregates = F.count("*").alias("count"), F.min(value).alias("least")
    target_cols = [*by, "level", "index", "fraction", "beyond"]

    def filter_to_target_bin(histogram_df: DataFrame, bin_col: str) -> DataFrame:
        """Return the target bin's values, with ``index`` relative to the bin and ``beyond`` the next value above it."""
        target_updates = {
            "index": col("index")
            - (F.sum(count).over(level_window.orderBy(bin_col)) - count),
            "beyond": coalesce(
                lead("least").over(level_window.orderBy(bin_col)), "beyond"
            ),
        }
        target_bin_df = histogram_df.withColumns(target_updates).filter(
            col("index").between(0, count - 1)
        )
        return skew_safe_join(
            binned_df,
            target_bin_df.select(*target_cols, bin_col),
            [*by, bin_col],
            "inner",
        )

    def value_at(index: Column) -> Column:
        return F.min(when(col("through") > index, value))

    # Use decimal arithmetic so that integer ranks, such as 0.07 * 100, have no floating-point error.
    rank = col("level").cast("decimal(16,15)") * (F.sum(count).over(level_window) - 1)
    initial_target = {
        "index": floor(rank).cast("long"),
        "fraction": (rank % 1).cast("double"),
        "beyond": lit(None),
    }
    exploded_levels = explode(lit([float(level) for level in levels]))
    coarse_histogram_df = (
        binned_df.groupBy(*by, "coarse")
        .agg(*bin_aggregates)
        .withColumn("level", exploded_levels)
        .withColumns(initial_target)
    )
    fine_histogram_df = (
        filter_to_target_bin(coarse_histogram_df, "coarse")
        .groupBy(*target_cols, "fine")
        .agg(*bin_aggregates)
    )
    value_counts_df = (
        filter_to_target_bin(fine_histogram_df, "fine")
        .groupBy(*target_cols, value)
        .count()
    )

    lower = value_at(col("index"))
    upper = coalesce(value_at(col("index") + 1), F.max("beyond"), lower)
    cumulative_df = value_counts_df.withColumn(
        "through", F.sum(count).over(level_window.orderBy(value))
    )
    return cumulative_df.groupBy(*by, "level").agg(
        (lower + (upper - lower) * F.max("fraction")).alias("quantile")
    )
