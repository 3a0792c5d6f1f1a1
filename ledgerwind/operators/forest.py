"""Distributed isolation forests: sample the rows, fit the trees in parallel and score every row.

Each tree samples the rows with the lowest ``ticket``, a hash of the row's key and the tree id.
The samples are therefore uniform over the whole table and independent of each other, and
a forest is deterministic regardless of row order, partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgerwind.frames import skew_safe_join
from ledgerwind.operators.trees import TreeArrays, depth_limit, grow_tree
from ledgerwind.schemas import DOUBLE, INT, LONG, TEXT, schema
from ledgerwind.session import register_pickle_by_value

register_pickle_by_value(__name__)

SAMPLE_SIZE = 256
# A tree always has fewer than 2 * SAMPLE_SIZE nodes, so this bounds the size of the forest sent to executors.
MAX_TREES = 1000
_TREES_PER_TASK = 20

NODE_SCHEMA = schema(id=INT, size=INT, feature=TEXT, threshold=DOUBLE)
TREE_SCHEMA = schema(
    tree_id=INT,
    training_rows=LONG,
    sample_size=INT,
    depth_limit=INT,
    nodes=ArrayType(NODE_SCHEMA),
)


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. ``contamination`` is the expected fraction of anomalous training rows."""

    contamination: float = 0.05
    n_estimators: int = 100
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5.")
        if not 1 <= self.n_estimators <= MAX_TREES:
            raise ValueError(f"n_estimators must be from 1 to {MAX_TREES}.")


def sample_rows_per_tree(
    df: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Draw a sample per ``tree_id`` and group, adding each row's sampling hash (``ticket``) and ``training_rows``."""
    if group_cols:
        with_counts_df = skew_safe_join(
            df,
            df.groupBy(*group_cols).agg(count("*").alias("training_rows")),
            group_cols,
        )
    else:
        with_counts_df = df.withColumn("training_rows", lit(df.count()).cast("long"))
    hashed_df = (
        with_counts_df.withColumn("ticket", xxhash64(lit(settings.seed), *keys))
        .withColumn(
            "tree_id", explode(sequence(lit(0), lit(settings.n_estimators - 1)))
        )
        .withColumn(
            "ticket",
            shiftrightunsigned(xxhash64("ticket", "tree_id"), 11) / float(2**53),
        )
    )
    # Prefilter to about twice the sample size before the shuffle. The probability of keeping too few is below 1e-33.
    candidates_df = hashed_df.where(
        col("ticket") * col("training_rows") < 2 * SAMPLE_SIZE
    )
    sample_rank = row_number().over(
        Window.partitionBy(*group_cols, "tree_id").orderBy("ticket")
    )
    return (
        candidates_df.withColumn("_turn", sample_rank)
        .where(col("_turn") <= SAMPLE_SIZE)
        .drop("_turn")
    )


def iforest_fit(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Fit one forest per ``group_cols`` group and return one row per tree.

    ``keys`` must uniquely identify a row, and ``features`` and ``group_cols`` must not be null. ``df`` is scanned twice.
    """
    features, group_cols = list(features), list(group_cols)

    def fit_trees(key: tuple, samples_pdf: pd.DataFrame) -> pd.DataFrame:
        *group_values, training_rows, _ = key
        trees = []
        for tree_id, sample_pdf in samples_pdf.groupby("tree_id"):
            rng = np.random.default_rng([settings.seed, tree_id])
            nodes = grow_tree(
                np.nan_to_num(sample_pdf[features].to_numpy(float)), features, rng
            )
            trees.append(
                (
                    *group_values,
                    tree_id,
                    training_rows,
                    len(sample_pdf),
                    depth_limit(len(sample_pdf)),
                    nodes,
                )
            )
        return pd.DataFrame(trees, columns=[*group_cols, *TREE_SCHEMA.names])

    samples_df = sample_rows_per_tree(df, keys, settings, group_cols).select(
        *group_cols, "training_rows", "tree_id", *features
    )
    samples_df = samples_df.withColumn("grove", floor(col("tree_id") / _TREES_PER_TASK))
    # The samples are small but compute-heavy, so repartition explicitly to stop AQE from coalescing the partitions.
    partition_cols = [*group_cols, "training_rows", "grove"]
    repartitioned_df = samples_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )
    return repartitioned_df.groupBy(*partition_cols).applyInPandas(
        fit_trees, schema(df.select(*group_cols).schema, TREE_SCHEMA)
    )


def collect_trees(trees_df: DataFrame) -> list[dict]:
    """Collect a single forest's trees to the driver, sorted by ``tree_id``. ``ForestSettings`` bounds their number."""
    return trees_df.select(*TREE_SCHEMA.names).toArrow().sort_by("tree_id").to_pylist()


def _anomaly_score(relative_depth: Column) -> Column:
    return -F.pow(lit(2.0), -relative_depth)


def iforest_score(
    df: DataFrame,
    trees: Sequence[dict],
    features: Sequence[str],
    output_col: str = "anomaly_score",
) -> DataFrame:
    """Add each row's score in [-1, 0), where lower is more anomalous. The result is empty if there are no trees."""
    if not trees:
        return df.limit(0).withColumn(output_col, lit(None).cast(DOUBLE))
    forest = TreeArrays([tree["nodes"] for tree in trees], features)

    @pandas_udf(DOUBLE)
    def relative_depth(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.relative_depth(np.column_stack(columns)))

    return df.withColumn(output_col, _anomaly_score(relative_depth(*features)))


def iforest_score_by(
    df: DataFrame,
    trees_df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str],
    shard_rows: int = 100_000,
) -> DataFrame:
    """Add each row's ``anomaly_score`` using its group's forest, along with that forest's ``training_rows``.

    The number of forests is unbounded, so they are not broadcast. Each group is split into shards of about
    ``shard_rows`` rows, and its trees are replicated to every shard. ``trees_df`` is scanned twice.
    """
    features, shard_key = list(features), [*group_cols, "_shard"]
    num_shards = ceil(col("training_rows") / shard_rows)
    with_counts_df = skew_safe_join(
        df, trees_df.select(*group_cols, "training_rows").distinct(), group_cols
    )
    sharded_df = with_counts_df.withColumn(
        "_shard", pmod(xxhash64(*df.columns), num_shards)
    )
    replicated_trees_df = trees_df.withColumn(
        "_shard", explode(sequence(lit(0).cast("long"), num_shards - 1))
    )

    def score_shard(shard_pdf: pd.DataFrame, trees_pdf: pd.DataFrame) -> pd.DataFrame:
        forest = TreeArrays(list(trees_pdf.sort_values("tree_id")["nodes"]), features)
        return shard_pdf.assign(
            _depth=forest.relative_depth(shard_pdf[features].to_numpy(float))
        )

    cogrouped = sharded_df.groupBy(*shard_key).cogroup(
        replicated_trees_df.toDF(*replicated_trees_df.columns).groupBy(*shard_key)
    )
    scored_df = cogrouped.applyInPandas(
        score_shard, schema(sharded_df.schema, _depth=DOUBLE)
    )
    return scored_df.select(
        *df.columns,
        "training_rows",
        _anomaly_score(col("_depth")).alias("anomaly_score"),
    )
