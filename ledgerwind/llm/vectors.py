"""Embedding helpers shared by the search operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    forall,
    lit,
    row_number,
    zip_with,
)

from ledgerwind.llm import batches


def clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and its ``vector`` in double precision.

    Drops rows with a null id, a null vector, or a null or non-finite component. Deduplicates by id, keeping
    the lexicographically smallest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(vector).alias("vector")
    )


def dot_product(first: Column | str, second: Column | str) -> Column:
    """Return the inner product of two arrays of doubles, zero-padding the shorter one."""
    products = zip_with(
        first, second, lambda left, right: coalesce(left * right, lit(0.0))
    )
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for the ``k`` highest scores per query.

    Ties go to the smaller ``vec_id``.
    """
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list, zero-padded to ``dimension``."""
    values, lengths = batches.flatten_lists(
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(lengths), dimension), values.dtype)
    matrix[np.arange(dimension) < lengths[:, None]] = values
    return matrix
