"""Approximate nearest neighbours by beam search over a neighbour graph, run for all queries at once.

Each query keeps a beam of the best nodes seen so far. Each iteration joins the beam's unexplored nodes to their
neighbourhoods and merges in the members that score above the beam's worst entry. A query converges when an
iteration leaves its frontier (the top of its beam) unchanged; the frontier is then reranked with exact scores.
No task holds the whole graph or all queries. Identical query vectors would visit the same nodes, so they are
deduplicated and share one search.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from ledgerwind.llm import batches, neighbour_lists
from ledgerwind.llm.frames import TempTables, salted_join, materialize_table
from ledgerwind.llm.neighbour_graph import (
    NeighbourGraph,
    scale_nonzero_vectors,
    with_quantized_codes,
)
from ledgerwind.llm.vectors import top_k_per_query, dot_product, to_padded_matrix

_log = logging.getLogger(__name__)
# The frontier size is the beam width divided by this. Each search also starts from that many random nodes.
_FRONTIER_DIVISOR = 8
_MEMBERS_PER_BATCH = 1 << 15


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 5,
    beam: int = 320,
    min_recall: float = 0.93,
    num_probes: int = 200,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and exact cosine ``score`` for each query's approximate top ``k``.

    ``queries`` are embeddings and need not be indexed. Rows with the query's own id are excluded, and ties are broken
    by the smaller ``vec_id``. Queries dropped by ``scale_nonzero_vectors`` or exceeding the index dimension get no rows.

    Recall is measured against brute force on at most ``num_probes`` queries. While it is below ``min_recall``, the
    search is retried with ``beam`` doubled, so harder or larger datasets increase runtime rather than reduce accuracy.
    """
    if k < 1:
        raise ValueError("k must be positive")
    beam = max(beam, _FRONTIER_DIVISOR * (k + 1))
    with TempTables() as temp_tables:
        valid_queries = temp_tables.store(
            scale_nonzero_vectors(queries).filter(size("vector") <= graph.dimension)
        )
        while True:
            results = _beam_search(graph, valid_queries, k, beam)
            recall = measure_recall(graph, valid_queries, results, k, num_probes)
            _log.info("Recall at %d with a beam of %d: %.3f", k, beam, recall)
            if recall >= min_recall or beam >= _FRONTIER_DIVISOR * graph.size:
                return results
            beam *= 2


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    results: DataFrame,
    k: int,
    num_probes: int,
) -> float:
    """Return the recall@k of ``results`` on a sample of at most ``num_probes`` of the ``queries``.

    The ground truth is computed by brute force. A row tied with the true k-th neighbour counts as a hit.
    """
    sample = queries.orderBy(xxhash64("vec_id")).limit(num_probes).toArrow()
    dimension = graph.dimension
    probe_ids = sample["vec_id"].to_numpy()

    def normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = to_padded_matrix(vectors, dimension)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    probe_vectors = normalize(sample["vector"])

    def score_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            scores = probe_vectors @ normalize(batch["vector"]).T
            top_indices = np.argpartition(-scores, min(k, batch.num_rows - 1), axis=1)[
                :, : k + 1
            ]
            columns = {
                "query_id": np.repeat(probe_ids, top_indices.shape[1]),
                "vec_id": batch["vec_id"].take(top_indices.ravel()),
            }
            yield pa.record_batch(
                columns
                | {"score": np.take_along_axis(scores, top_indices, axis=1).ravel()}
            )

    scored = graph.rows.mapInArrow(
        score_batches, "query_id long, vec_id long, score double"
    )
    ground_truth = top_k_per_query(scored.filter(col("query_id") != col("vec_id")), k)
    thresholds = ground_truth.groupBy("query_id").agg(
        count("*").alias("wanted"), F.min("score").alias("bar")
    )
    hits = count_if(col("score") >= col("bar") - 1e-12).alias("hits")
    hits_per_probe = (
        thresholds.join(results, "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(hits)
    )
    return hits_per_probe.agg(
        coalesce(F.sum("hits") / F.sum("wanted"), lit(1.0))
    ).first()[0]


def _beam_search(
    graph: NeighbourGraph, queries: DataFrame, k: int, beam: int
) -> DataFrame:
    frontier_size = beam // _FRONTIER_DIVISOR
    threshold = neighbour_lists.similarity_threshold(beam).alias("bar")
    with TempTables() as temp_tables:
        distinct_queries = temp_tables.store(
            queries.groupBy("vector").agg(F.min("vec_id").alias("owner"))
        )
        beams = temp_tables.store(
            neighbour_lists.init_neighbour_lists(
                with_quantized_codes(distinct_queries, graph.dimension)
            )
        )
        # A query that is itself indexed also starts from its own node.
        seed_offsets = sequence(
            lit(0),
            lit(max(0, graph.size - 1)),
            lit(max(1, graph.size // frontier_size)),
        )
        seed_nodes = transform(
            seed_offsets,
            lambda offset: pmod(
                F.hash("owner").cast("long") + offset, lit(max(1, graph.size))
            ),
        )
        with_own_node = beams.join(
            graph.rows.select(col("vec_id").alias("owner"), "node"), "owner", "left"
        )
        visits = with_own_node.select(
            "owner",
            "code",
            threshold,
            explode(array_append(seed_nodes, col("node"))).alias("node"),
        )
        while True:
            beams = temp_tables.advance(
                beams,
                neighbour_lists.merge_candidates(
                    beams, _expand_candidates(visits, graph), beam
                ),
            )
            active_beams = beams.filter(
                array_contains(F.slice("fresh", 1, frontier_size), True)
            )
            if active_beams.isEmpty():
                break
            entries = active_beams.select(
                "owner", "code", threshold, inline(arrays_zip("nodes", "fresh"))
            )
            visits = entries.filter("fresh").select(
                "owner", "code", "bar", col("nodes").alias("node")
            )
        candidates = beams.select(
            "owner", explode(F.slice("nodes", 1, frontier_size)).alias("node")
        )
        # Keep k + 1 rows, since each query that shares the search excludes its own row.
        nearest = _rerank_exact(
            candidates.join(distinct_queries, "owner"), graph, k + 1
        ).join(distinct_queries, "owner")
        results = salted_join(queries, nearest, ["vector"], "vec_id")
        pairs = results.select(col("vec_id").alias("query_id"), inline("nearest"))
        return materialize_table(
            top_k_per_query(pairs.filter(col("query_id") != col("vec_id")), k),
            "neighbours",
        )


def _expand_candidates(visits: DataFrame, graph: NeighbourGraph) -> DataFrame:
    """Return the members of each visited node's neighbourhood that score above the query's threshold (``bar``)."""

    def score_neighbours(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            sizes = batch["members"].value_lengths().to_numpy()
            for start, stop in batches.split_by_weight(sizes, _MEMBERS_PER_BATCH):
                sub_batch = batch.slice(start, stop - start)
                row_indices = batches.parent_indices(sizes[start:stop])
                nodes, codes = sub_batch["members"].flatten().flatten()
                members = neighbour_lists.decode_unit_vectors(codes)
                queries = neighbour_lists.decode_unit_vectors(sub_batch["code"])
                similarities = np.einsum("md,md->m", members, queries[row_indices])
                above_threshold = (
                    similarities > sub_batch["bar"].to_numpy()[row_indices]
                )
                owner_ids = sub_batch["owner"].to_numpy()[row_indices[above_threshold]]
                yield neighbour_lists.build_candidate_batch(
                    owner_ids,
                    nodes.to_numpy()[above_threshold],
                    similarities[above_threshold],
                )

    return graph.neighbourhoods.join(visits, "node").mapInArrow(
        score_neighbours, neighbour_lists.CANDIDATES_SCHEMA
    )


def _rerank_exact(
    candidates: DataFrame, graph: NeighbourGraph, limit: int
) -> DataFrame:
    """Return each ``owner``'s top ``limit`` rows by exact cosine as ``nearest``. Within a node, lower ids come first."""
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    node_rows = (
        graph.rows.withColumn("turn", row_number)
        .filter(col("turn") <= limit)
        .withColumnRenamed("vector", "other")
    )
    cosine = dot_product("vector", "other") / (
        sqrt(dot_product("vector", "vector")) * sqrt(dot_product("other", "other"))
    )
    scored = candidates.join(node_rows, "node").select(
        col("owner").alias("query_id"), "vec_id", cosine.alias("score")
    )
    by_owner = top_k_per_query(scored, limit).groupBy(col("query_id").alias("owner"))
    return by_owner.agg(collect_list(struct("vec_id", "score")).alias("nearest"))
