"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The
number of iterations is logarithmic in the longest path and the edge count never grows. A node's
neighbours are only ever aggregated to their minimum, so high-degree nodes do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ledgerwind.frames import skew_safe_join, materialize


def connected_components(
    edges_df: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Map each integer ``node`` to ``root``, the smallest node in its component. Root nodes are omitted."""
    oriented_df = edges_df.select(
        greatest(source_col, target_col).alias("high"),
        least(source_col, target_col).alias("low"),
    )
    contracted_df = _contract_local_components(
        oriented_df.filter(col("high") != col("low")).distinct()
    )
    while not _is_star_forest(contracted_df):
        contracted_df = _contract_local_components(
            _small_star(_large_star(contracted_df))
        )
    return contracted_df.select(col("high").alias("node"), col("low").alias("root"))


def _contract_local_components(edges_df: DataFrame) -> DataFrame:
    """Contract the components within each Arrow batch into stars. This needs no shuffle and avoids many later ones."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate([batch["high"], batch["low"]]), return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            parent = np.arange(len(nodes))
            while ((roots := parent[endpoints])[0] != roots[1]).any():
                np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            is_non_root = nodes != nodes[parent]
            yield pa.record_batch(
                {"high": nodes[is_non_root], "low": nodes[parent][is_non_root]}
            )

    return materialize(edges_df.mapInArrow(contract_batches, edges_df.schema))


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return skew_safe_join(edges_df, min_neighbours_df, ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    joined_df = skew_safe_join(edges_df, _find_min_neighbours(edges_df), ["high"])
    return joined_df.select(
        relinked_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
