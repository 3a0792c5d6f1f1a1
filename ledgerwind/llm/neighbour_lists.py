"""Running top-k neighbour lists, kept per node during graph construction and per query during search.

Each list is a row of ``NEIGHBOUR_LIST_SCHEMA``: its ``owner``, the owner's quantized vector (``code``), and the
``nodes`` with their ``similarities``, most similar first. ``fresh`` flags the entries added by the latest merge.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, get, lit

from ledgerwind.llm import batches

CANDIDATES_SCHEMA = (
    "owner long, code binary, nodes array<long>, similarities array<float>"
)
NEIGHBOUR_LIST_SCHEMA = f"{CANDIDATES_SCHEMA}, fresh array<boolean>"
_CODE_DTYPE = np.dtype("<i2")


def quantize_vectors(vectors: np.ndarray) -> pa.Array:
    """Quantize non-zero vectors to 16 bits per component for shuffling."""
    codes = np.rint(
        vectors / np.abs(vectors).max(axis=1, keepdims=True) * np.iinfo(_CODE_DTYPE).max
    )
    return batches.to_binary_array(
        codes.astype(_CODE_DTYPE).ravel(), np.arange(len(codes) + 1) * codes.shape[1]
    )


def decode_unit_vectors(codes: pa.Array) -> np.ndarray:
    """Decode quantized ``codes`` into L2-normalized vectors."""
    vectors = (
        batches.flatten_bytes(codes)[0]
        .view(_CODE_DTYPE)
        .reshape(len(codes), -1)
        .astype(np.float32)
    )
    vectors *= np.einsum("vd,vd->v", vectors, vectors)[:, None] ** -0.5
    return vectors


def similarity_threshold(k: int) -> Column:
    """Return the similarity that a candidate must exceed to enter a top-``k`` list."""
    return coalesce(get("similarities", k - 1), lit(-2.0).cast("float"))


def build_candidate_batch(
    owners: np.ndarray, nodes: np.ndarray, similarities: np.ndarray
) -> pa.RecordBatch:
    """Build one ``CANDIDATES_SCHEMA`` row, with a null ``code``, for each consecutive run of equal ``owners``."""
    offsets = batches.group_offsets(owners)
    list_columns = {
        "nodes": batches.to_list_array(nodes, offsets),
        "similarities": batches.to_list_array(similarities, offsets),
    }
    return pa.record_batch(
        {"owner": owners[offsets[:-1]], "code": pa.nulls(len(offsets) - 1, pa.binary())}
        | list_columns
    )


def init_neighbour_lists(owners: DataFrame) -> DataFrame:
    """Create an empty neighbour list for each ``owner`` and ``code``."""
    element_types = {"nodes": "long", "similarities": "float", "fresh": "boolean"}
    empty_arrays = (
        array().cast(f"array<{element_type}>").alias(name)
        for name, element_type in element_types.items()
    )
    return owners.select("owner", "code", *empty_arrays)


def merge_candidates(knn_lists: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Merge ``candidates`` into each owner's list, deduplicate by node, and keep the ``k`` most similar."""

    def merge(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in batches.rebatch_by_group(batch_iter, "owner"):
            nodes, sizes = batches.flatten_lists(batch["nodes"])
            similarities, _ = batches.flatten_lists(batch["similarities"])
            owner_idx = np.repeat(batches.parent_indices(np.diff(offsets)), sizes)
            is_new = np.repeat(
                batch["code"].is_null().to_numpy(zero_copy_only=False), sizes
            )
            dedup_key = owner_idx * (nodes.max(initial=0) + 1) + nodes
            order = np.argsort(2 * dedup_key + is_new)
            order = order[batches.group_start_mask(dedup_key[order])]
            order = order[
                np.argsort(4.0 * owner_idx[order] - similarities[order], kind="stable")
            ]
            counts = np.bincount(owner_idx[order], minlength=len(offsets) - 1)
            top_k_idx = order[
                batches.concat_ranges(
                    batches.lengths_to_offsets(counts)[:-1], np.minimum(counts, k)
                )
            ]
            top_k_offsets = batches.lengths_to_offsets(np.minimum(counts, k))
            merged = batch.select(["owner", "code"]).filter(batch["code"].is_valid())
            for name, values in {
                "nodes": nodes,
                "similarities": similarities,
                "fresh": is_new,
            }.items():
                merged = merged.append_column(
                    name, batches.to_list_array(values[top_k_idx], top_k_offsets)
                )
            yield merged

    combined = knn_lists.drop("fresh").unionByName(candidates)
    return (
        combined.repartition("owner")
        .sortWithinPartitions("owner")
        .mapInArrow(merge, NEIGHBOUR_LIST_SCHEMA)
    )
