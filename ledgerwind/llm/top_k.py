"""Exact top-k search by integer inner product, using histogram-based radix selection instead of sorting.

Queries and candidates are paired in tiles of bounded size, where every score is computed but none is stored. Each
pass bins a query's scores by their next few leading bits, Spark sums the per-tile histograms, and the bin containing
the k-th score becomes the search range of the next pass. After the last pass each query's k-th score is known
exactly, and a final pass emits only the top-k candidates from the tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from ledgerwind.llm.frames import TempTables, materialize_table
from ledgerwind.llm.vectors import (
    top_k_per_query,
    dot_product,
    clean_embeddings,
    to_padded_matrix,
)

# Scores are exact up to this magnitude, chosen so that the difference of any two fits in a long.
MAX_SCORE = (1 << 62) - 1
_MAX_SCORES_PER_BATCH = 1 << 19
_SELF_MATCH_SCORE = np.iinfo(np.int64).min


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id``, ``vector`` with each component x quantized to the long ``floor(scale * x)``, and its ``norm``.

    Drops the rows that ``clean_embeddings`` drops, as well as rows with a component that would overflow a long.
    """
    vectors = clean_embeddings(embeddings).filter(
        forall("vector", lambda value: F.abs(value * scale) < 2.0**63)
    )
    vectors = vectors.withColumn(
        "vector", transform("vector", lambda value: floor(value * scale))
    )
    as_doubles = col("vector").cast("array<double>")
    return vectors.withColumn("norm", sqrt(dot_product(as_doubles, as_doubles)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    tile_rows: int = 8192,
    bits_per_pass: int = 8,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` best candidates per query.

    Both inputs come from ``quantize_embeddings``. A candidate with the query's own id is excluded, ties go to the
    smaller ``vec_id``, and shorter vectors are zero-padded. Scores are clamped to plus or minus ``MAX_SCORE``.
    The result is empty if either input is empty. It does not depend on ``tile_rows`` (the number of rows per side
    in a tile) or on ``bits_per_pass``.
    """
    if min(k, tile_rows, bits_per_pass) < 1:
        raise ValueError("k, tile_rows and bits_per_pass must be positive")
    with TempTables() as temp_tables:
        queries, candidates = temp_tables.store(queries), temp_tables.store(candidates)
        query_stats = _compute_vector_stats(queries)
        candidate_stats = _compute_vector_stats(candidates)
        # Every score lies strictly between -2 ** (bits - 1) and 2 ** (bits - 1).
        bits = min(
            63, int(query_stats.norm * candidate_stats.norm + 1).bit_length() + 1
        )
        # Use smaller tiles for small inputs so that every core has work.
        min_blocks = math.ceil(
            math.sqrt(2 * queries.sparkSession.sparkContext.defaultParallelism)
        )
        block_counts = (
            max(min_blocks, math.ceil(stats.rows / tile_rows))
            for stats in (query_stats, candidate_stats)
        )
        tiles = _TileGrid(
            candidates,
            *block_counts,
            max(query_stats.dimension, candidate_stats.dimension),
        )
        # Invariant: a query's k-th score is its ``needed``-th highest in the range [low, low + 2 ** bits).
        ranges = queries.withColumns(
            {"low": lit(-(1 << bits - 1)).cast("long"), "needed": lit(k).cast("long")}
        )
        while bits:
            bins, bits = 1 << min(bits, bits_per_pass), max(0, bits - bits_per_pass)
            histogram_fn = partial(_compute_score_histograms, bins=bins, bin_bits=bits)
            counts = tiles.map(
                ranges, histogram_fn, "vec_id long, bin long, scores long"
            )
            ranges = temp_tables.store(_narrow_score_ranges(ranges, counts, bits))
        top_candidates = tiles.map(
            ranges, _select_top_k, "query_id long, vec_id long, score long"
        )
        return materialize_table(top_k_per_query(top_candidates, k), "top-k")


def _compute_vector_stats(vectors: DataFrame):
    aggregates = {
        "rows": count("*"),
        "dimension": F.max(size("vector")),
        "norm": F.max("norm"),
    }
    return vectors.agg(
        *(coalesce(value, lit(0)).alias(name) for name, value in aggregates.items())
    ).first()


@dataclass(frozen=True)
class _TileGrid:
    """The cross product of query blocks and candidate blocks. Blocks are hash-partitioned by id to avoid skew."""

    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    dimension: int

    def map(self, queries: DataFrame, reduce_fn: Callable, schema: str) -> DataFrame:
        """Apply ``reduce_fn(queries, ascending candidate ids, scores)`` to each batch of queries in every tile."""
        dimension = self.dimension
        empty_table = pa.table(
            {column.split()[0]: np.zeros(0, np.int64) for column in schema.split(",")}
        )

        def score_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            if not tile_candidates.num_rows:
                return empty_table
            tile_candidates = tile_candidates.sort_by("vec_id")
            results = [empty_table]
            ids = tile_candidates["vec_id"].to_numpy()
            scorer = _make_inner_product_scorer(tile_candidates, dimension)
            for batch in tile_queries.to_batches(
                max(1, _MAX_SCORES_PER_BATCH // len(ids))
            ):
                scores = scorer(batch)
                scores[batch["vec_id"].to_numpy()[:, None] == ids] = _SELF_MATCH_SCORE
                results.append(
                    pa.table(
                        list(reduce_fn(batch, ids, scores)), schema=empty_table.schema
                    )
                )
            return pa.concat_tables(results)

        def hash_to_block(num_blocks: int) -> Column:
            return pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")

        def explode_blocks(num_blocks: int) -> Column:
            return explode(sequence(lit(0), lit(num_blocks - 1)))

        left = queries.withColumn("row", hash_to_block(self.query_blocks)).withColumn(
            "column", explode_blocks(self.candidate_blocks)
        )
        right = self.candidates.withColumn("row", explode_blocks(self.query_blocks))
        right = right.withColumn("column", hash_to_block(self.candidate_blocks))
        return (
            left.groupBy("row", "column")
            .cogroup(right.groupBy("row", "column"))
            .applyInArrow(score_tile, schema)
        )


def _make_inner_product_scorer(
    candidates: pa.Table, dimension: int
) -> Callable[[pa.RecordBatch], np.ndarray]:
    """Return a function that scores queries against ``candidates`` using the cheapest exact arithmetic."""
    candidate_matrix = to_padded_matrix(candidates["vector"], dimension).T
    norms = candidates["norm"].to_numpy()
    as_doubles = candidate_matrix.astype(np.float64)

    def compute_scores(queries: pa.RecordBatch) -> np.ndarray:
        query_matrix = to_padded_matrix(queries["vector"], dimension)
        query_norms = queries["norm"].to_numpy()
        if query_norms.max(initial=0) * norms.max() < 2.0**52:
            return (query_matrix.astype(np.float64) @ as_doubles).astype(np.int64)
        scores = query_matrix @ candidate_matrix
        for row, column in np.argwhere(np.outer(query_norms, norms) > MAX_SCORE / 2):
            exact_score = math.sumprod(
                query_matrix[row].tolist(), candidate_matrix[:, column].tolist()
            )
            scores[row, column] = max(-MAX_SCORE, min(exact_score, MAX_SCORE))
        return scores

    return compute_scores


def _compute_score_histograms(
    queries: pa.RecordBatch, _: np.ndarray, scores: np.ndarray, bins: int, bin_bits: int
) -> tuple:
    """Count each query's scores per bin of its range.

    Bins below the query's ``needed``-th score in this tile are pruned, since they cannot contain the k-th score.
    """
    low = queries["low"].to_numpy()[:, None]
    # Out-of-range scores go to an underflow or overflow bin.
    bin_indices = np.minimum(np.maximum(scores, low - 1) - low >> bin_bits, bins)
    bin_indices += 1 + (bins + 2) * np.arange(len(scores))[:, None]
    counts = np.bincount(
        bin_indices.ravel(), minlength=len(scores) * (bins + 2)
    ).reshape(-1, bins + 2)[:, 1:-1]
    higher_counts = counts.sum(axis=1, keepdims=True) - np.cumsum(counts, axis=1)
    rows, candidate_bins = np.nonzero(
        (counts > 0) & (higher_counts < queries["needed"].to_numpy()[:, None])
    )
    return queries["vec_id"].take(rows), candidate_bins, counts[rows, candidate_bins]


def _narrow_score_ranges(
    ranges: DataFrame, counts: DataFrame, bin_bits: int
) -> DataFrame:
    """Narrow each query's range to the bin of its k-th score, or of its lowest score if it has fewer than k."""
    bin_desc_window = Window.partitionBy("vec_id").orderBy(desc("bin"))
    totals = counts.groupBy("vec_id", "bin").agg(F.sum("scores").alias("scores"))
    totals = totals.withColumn(
        "higher", F.sum("scores").over(bin_desc_window) - col("scores")
    )
    histograms = totals.groupBy("vec_id").agg(
        collect_list(struct("bin", "higher")).alias("bins")
    )
    kth_bin = array_min(F.filter("bins", lambda entry: entry["higher"] < col("needed")))
    updates = {
        "low": col("low") + shiftleft(kth_bin["bin"], bin_bits),
        "needed": col("needed") - kth_bin["higher"],
    }
    return ranges.join(histograms, "vec_id").withColumns(updates).drop("bins")


def _select_top_k(
    queries: pa.RecordBatch, ids: np.ndarray, scores: np.ndarray
) -> tuple:
    """Select the scores above each query's k-th score, plus up to ``needed`` ties, preferring the smallest ids."""
    low, needed = (queries[name].to_numpy()[:, None] for name in ("low", "needed"))
    is_tied = scores == low
    rows, columns = np.nonzero(
        (scores > low)
        | is_tied & (np.cumsum(is_tied, axis=1, dtype=np.int32) <= needed)
    )
    return queries["vec_id"].take(rows), ids[columns], scores[rows, columns]
