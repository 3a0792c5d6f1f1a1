"""Build an approximate k-nearest-neighbour graph by cosine similarity, using NN-descent.

The method is from Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011): a neighbour of a neighbour is likely to be a neighbour. Each pass joins the forward and reverse
edges to their endpoints' vectors. Tasks compare all pairs within each node's neighbourhood and emit, for every
member, the candidates that are more similar than its current worst neighbour. The cost of a pass per node is
independent of the graph's size.

To avoid skew from duplicate or popular vectors, identical vectors are deduplicated into one node, and each
node's reverse neighbours are capped by a sample that is redrawn on every pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    log2,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from ledgerwind.llm import batches, neighbour_lists
from ledgerwind.llm.frames import TempTables, let, salted_join, materialize_table
from ledgerwind.llm.vectors import clean_embeddings, to_padded_matrix
from ledgerwind.operators.ordering import with_row_numbers

_SIMILARITIES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class GraphSettings:
    """NN-descent settings for a graph with ``degree`` neighbours per node.

    Iteration stops when the fraction of edges changed in a pass is at most ``settled``, or after ``max_passes``.
    """

    degree: int = 24
    max_passes: int = 5
    settled: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class NeighbourGraph:
    """A graph index of all valid rows, materialized in shared storage. Node ids range from 0 to ``size - 1``."""

    # The ``vec_id``, ``vector`` and ``node`` of each indexed row.
    rows: DataFrame
    # One row per ``node``. ``members`` holds the ``node`` and ``code`` of itself and its forward and reverse neighbours.
    neighbourhoods: DataFrame
    size: int
    dimension: int


def scale_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the non-zero vectors from ``clean_embeddings``, each scaled by a power of two.

    Scaling preserves cosine similarity and prevents overflow when components are squared.
    """
    max_abs = array_max(transform("vector", lambda value: F.abs(value)))
    exponent = least(floor(log2(max_abs)), lit(1023))
    scaled = let(
        F.pow(2.0, exponent),
        lambda scale: transform("vector", lambda value: value / scale),
    )
    return clean_embeddings(embeddings).filter(max_abs > 0).withColumn("vector", scaled)


def with_quantized_codes(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return each ``owner`` with its ``vector`` quantized to a binary ``code``."""

    def encode(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_iter:
            codes = neighbour_lists.quantize_vectors(
                to_padded_matrix(batch["vector"], dimension)
            )
            yield pa.record_batch({"owner": batch["owner"], "code": codes})

    return vectors.select("owner", "vector").mapInArrow(
        encode, "owner long, code binary"
    )


def build_graph(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> NeighbourGraph:
    """Build a graph index of the finite, non-zero vectors in ``embeddings``. Shorter vectors are zero-padded."""
    with TempTables() as temp_tables:
        vectors = temp_tables.store(scale_nonzero_vectors(embeddings))
        unique_vectors = (
            vectors.groupBy("vector")
            .agg(F.min("vec_id").alias("first_id"))
            .orderBy("first_id")
        )
        nodes = temp_tables.store(
            with_row_numbers(unique_vectors).select(
                "vector", (col("position") - 1).alias("node")
            )
        )
        num_nodes, dimension = nodes.agg(
            count("*"), coalesce(F.max(F.size("vector")), lit(1))
        ).first()
        rows = materialize_table(
            salted_join(vectors, nodes, ["vector"], "vec_id"), "graph-rows"
        )
        knn_lists = neighbour_lists.init_neighbour_lists(
            with_quantized_codes(nodes.withColumnRenamed("node", "owner"), dimension)
        )
        knn_lists = temp_tables.store(knn_lists)
        knn_lists = temp_tables.advance(
            knn_lists,
            _refine_neighbour_lists(
                knn_lists,
                _init_random_neighbourhoods(knn_lists, num_nodes, settings),
                settings.degree,
            ),
        )
        for iteration in range(settings.max_passes):
            links = _build_neighbourhood_links(
                knn_lists, settings.degree, settings.seed + iteration
            )
            knn_lists = temp_tables.advance(
                knn_lists, _refine_neighbour_lists(knn_lists, links, settings.degree)
            )
            num_changed = (
                knn_lists.select(explode("fresh").alias("fresh"))
                .filter("fresh")
                .count()
            )
            if num_changed <= settings.settled * settings.degree * num_nodes:
                break
        self_loops = knn_lists.select(col("owner").alias("hub"), "owner")
        links = (
            _build_neighbourhood_links(knn_lists, settings.degree, settings.seed)
            .drop("fresh")
            .unionByName(self_loops)
        )
        members = collect_set(struct(col("owner").alias("node"), "code")).alias(
            "members"
        )
        neighbourhoods = (
            links.join(knn_lists, "owner")
            .repartition("hub")
            .groupBy("hub")
            .agg(members)
        )
        return NeighbourGraph(
            rows,
            materialize_table(neighbourhoods.withColumnRenamed("hub", "node"), "graph"),
            num_nodes,
            dimension,
        )


def _init_random_neighbourhoods(
    knn_lists: DataFrame, num_nodes: int, settings: GraphSettings
) -> DataFrame:
    """Create initial neighbourhoods by hashing the nodes twice, independently, into buckets of about ``4 * degree``."""
    num_buckets = max(1, math.ceil(num_nodes / (4 * settings.degree)))
    hubs = [
        2 * pmod(xxhash64("owner", lit(settings.seed), lit(i)), lit(num_buckets)) + i
        for i in (0, 1)
    ]
    return knn_lists.select(
        explode(array(*hubs)).alias("hub"), "owner", lit(True).alias("fresh")
    )


def _build_neighbourhood_links(
    knn_lists: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Link each node (``hub``) to its neighbours and up to ``degree`` sampled reverse neighbours (``owner``)."""
    edges = knn_lists.select("owner", inline(arrays_zip("nodes", "fresh"))).toDF(
        "source", "target", "fresh"
    )
    sample_rank = row_number().over(
        Window.partitionBy("target").orderBy(xxhash64("source", "target", lit(seed)))
    )
    reverse_edges = (
        edges.withColumn("turn", sample_rank)
        .filter(col("turn") <= degree)
        .select("target", "source", "fresh")
    )
    return edges.union(reverse_edges).toDF("hub", "owner", "fresh")


def _refine_neighbour_lists(
    knn_lists: DataFrame, links: DataFrame, degree: int
) -> DataFrame:
    """Run a local join within each hub's neighbourhood and merge the resulting candidates into the lists."""

    def generate_candidates(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, offsets in batches.rebatch_by_group(batch_iter, "hub"):
            hubs_per_slice = max(
                1, _SIMILARITIES_PER_BATCH // np.diff(offsets).max() ** 2
            )
            for start in range(0, len(offsets) - 1, hubs_per_slice):
                bounds = offsets[start : start + hubs_per_slice + 1]
                yield _local_join(
                    batch.slice(bounds[0], bounds[-1] - bounds[0]),
                    np.diff(bounds),
                    degree,
                )

    endpoints = knn_lists.select(
        "owner", "code", neighbour_lists.similarity_threshold(degree).alias("bar")
    )
    members = (
        links.join(endpoints.hint("shuffle_hash"), "owner")
        .repartition("hub")
        .sortWithinPartitions("hub")
    )
    return neighbour_lists.merge_candidates(
        knn_lists,
        members.mapInArrow(generate_candidates, neighbour_lists.CANDIDATES_SCHEMA),
        degree,
    )


def _local_join(
    members: pa.RecordBatch, group_sizes: np.ndarray, degree: int
) -> pa.RecordBatch:
    """Return candidate neighbours for each member by comparing all pairs within each neighbourhood.

    Pairs in which neither link is new are skipped because they have already been compared.
    """
    is_valid = np.arange(group_sizes.max()) < group_sizes[:, None]

    def pad_groups(values: np.ndarray) -> np.ndarray:
        padded = np.zeros((*is_valid.shape, *values.shape[1:]), values.dtype)
        padded[is_valid] = values
        return padded

    nodes, thresholds, is_new = (
        pad_groups(members[name].to_numpy(zero_copy_only=False))
        for name in ("owner", "bar", "fresh")
    )
    vectors = pad_groups(neighbour_lists.decode_unit_vectors(members["code"]))
    similarities = vectors @ vectors.transpose(0, 2, 1)
    is_candidate = (
        is_valid[:, :, None]
        & is_valid[:, None, :]
        & (is_new[:, :, None] | is_new[:, None, :])
    )
    is_candidate &= (similarities > thresholds[:, :, None]) & (
        nodes[:, :, None] != nodes[:, None, :]
    )
    if (exceeds_degree := is_candidate.sum(axis=2) > degree).any():
        scores = np.where(
            is_candidate[exceeds_degree], similarities[exceeds_degree], -2
        )
        is_candidate[exceeds_degree] = (
            scores >= np.partition(scores, -degree, axis=1)[:, [-degree]]
        )
    hub_idx, member_idx, candidate_idx = np.nonzero(is_candidate)
    return neighbour_lists.build_candidate_batch(
        nodes[hub_idx, member_idx],
        nodes[hub_idx, candidate_idx],
        similarities[is_candidate],
    )
