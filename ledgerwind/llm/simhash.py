"""Near-duplicate detection using SimHash (Charikar, 2002) and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d have the same byte at 8 - d or more of their 8 positions. The index maps
each (position, byte) to a posting list of fingerprints. Pairs that share at least 8 - d posting lists become
candidates, which are then verified by their exact Hamming distance.

A single posting list holds 1/256 of the corpus, so the index is partitioned into cells of bounded size. A cell
contains the fingerprints that match on a bit mask. If the remaining bits are split into d + 1 parts, every
similar pair matches on at least one whole part, so a cell can be subdivided without losing any pair. Cells are
split recursively until none exceeds the size limit. Identical fingerprints are deduplicated first, so exact
duplicates add no indexing cost.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgerwind.frames import union_batches
from ledgerwind.llm import batches
from ledgerwind.llm.corpus import drop_null_doc_ids, select_clean_text
from ledgerwind.llm.frames import TempTables, salted_join, materialize_table
from ledgerwind.llm.words import BLOCK_BYTES, split_text_blocks
from ledgerwind.operators.components import connected_components
from ledgerwind.operators.ordering import keep_first_per_key

_SEED = 42
_FINGERPRINT_BYTES = 8
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_PAIRS_PER_BATCH = 1 << 20


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the minimum id in the connected component.

    Null texts and texts without words get fingerprint zero and are matched like any other. Each input row with
    a non-null ``doc_id`` produces one output row, so duplicate rows are preserved.
    """
    fingerprints = materialize_table(
        compute_fingerprints(documents, shingle_words), "fingerprints"
    )
    with TempTables() as temp_tables:
        distinct_df = temp_tables.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        roots = connected_components(
            find_similar_pairs(distinct_df, max_distance), "fingerprint", "other"
        )
        with_roots = distinct_df.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        with_roots = temp_tables.store(
            with_roots.withColumn("root", coalesce("root", "fingerprint"))
        )
        component_ids = with_roots.groupBy("root").agg(
            F.min("first_id").alias("component_id")
        )
        components = salted_join(
            with_roots, component_ids, ["root"], "fingerprint"
        ).select("fingerprint", "component_id")
        components = materialize_table(components, "components")
    return salted_join(fingerprints, components, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each group, with all its columns. If rows share that id, keep one."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    rows = drop_null_doc_ids(documents).select(
        "doc_id", xxhash64("text").alias("variant"), struct("*").alias("row")
    )
    return (
        keep_first_per_key(rows, ["doc_id"], ["variant"])
        .join(canonical_ids, "doc_id", "left_semi")
        .select("row.*")
    )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint``, whose bits are those set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. Every occurrence of a shingle is counted.
    A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def fingerprint_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.limit_batch_bytes(batch_iter, "text", BLOCK_BYTES):
            hashes = [
                _shingle_hashes(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "fingerprint": _majority_bits(hashes)}
            )

    return select_clean_text(documents).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_similar_pairs(
    distinct_df: DataFrame, max_distance: int = 2, max_cell: int = 512
) -> DataFrame:
    """Return all pairs ``fingerprint`` < ``other`` from ``distinct_df`` within Hamming distance ``max_distance``.

    ``max_cell`` limits how many fingerprints are indexed together; it does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or max_cell < 1 << max_distance:
        raise ValueError(
            "max_distance must be from 0 to 7, and max_cell at least 2 to that power"
        )

    def find_pairs(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in batches.rebatch_by_group(batch_iter, "mask", "bits"):
            cell_sizes = np.diff(offsets)
            fingerprints = batch["fingerprint"].to_numpy()
            for start, stop in batches.split_by_weight(cell_sizes**2, _PAIRS_PER_BATCH):
                members = fingerprints[offsets[start] : offsets[stop]]
                yield _find_pairs_in_cells(
                    members,
                    batches.parent_indices(cell_sizes[start:stop]),
                    max_distance,
                )

    with TempTables() as temp_tables:
        cell_keys, masks, bounded_dfs = ["mask", "bits"], [0], []
        members = distinct_df.select("fingerprint", lit(0).cast("long").alias("mask"))
        while masks:
            members = temp_tables.store(_split_cells(members, masks, max_distance + 1))
            oversized = temp_tables.store(
                members.groupBy(*cell_keys).count().filter(col("count") > max_cell)
            )
            if masks := [
                row["mask"] for row in oversized.select("mask").distinct().collect()
            ]:
                flagged = salted_join(
                    members, oversized, cell_keys, "fingerprint", "left"
                )
                bounded_dfs.append(flagged.filter(col("count").isNull()).drop("count"))
                members = flagged.filter(col("count").isNotNull())
        cells = (
            union_batches([*bounded_dfs, members])
            .repartition(*cell_keys)
            .sortWithinPartitions(*cell_keys, "fingerprint")
        )
        return materialize_table(
            cells.mapInArrow(find_pairs, "fingerprint long, other long").distinct(),
            "fingerprint-links",
        )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    words = itertools.chain.from_iterable(
        block.lower().split() for block in split_text_blocks(text)
    )
    first_words = list(itertools.islice(words, shingle_words))
    word_iters = itertools.tee(itertools.chain(first_words, words), len(first_words))
    shingles = map(
        b" ".join,
        zip(
            *(
                itertools.islice(word_iter, shift, None)
                for shift, word_iter in enumerate(word_iters)
            )
        ),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, itertools.repeat(_SEED)), "<u8")


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """Return the bitwise majority of each array of hashes. Set bits are counted one byte position at a time."""
    counts = np.array([len(doc_hashes) for doc_hashes in hashes])
    bin_offsets = 256 * batches.parent_indices(counts)
    hash_bytes = np.concatenate(hashes).view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    histograms = (
        np.bincount(bin_offsets + column, minlength=256 * len(counts)).reshape(-1, 256)
        for column in hash_bytes.T
    )
    bit_counts = np.hstack([histogram @ _BITS_OF_BYTE for histogram in histograms])
    return (
        np.packbits(2 * bit_counts > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _split_cells(members: DataFrame, masks: list[int], num_splits: int) -> DataFrame:
    """Assign each member to ``num_splits`` child cells, each extending the mask with a different part of the free bits."""
    map_entries = []
    for mask in masks:
        free_bits = np.left_shift(
            1, [bit for bit in range(64) if not mask >> bit & 1], dtype=np.int64
        )
        child_masks = [
            mask | int(np.bitwise_or.reduce(part))
            for part in np.array_split(free_bits, num_splits)
        ]
        map_entries += [lit(mask).cast("long"), lit(child_masks).cast("array<long>")]
    exploded = members.select(
        "fingerprint", explode(create_map(*map_entries)[col("mask")]).alias("mask")
    )
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _find_pairs_in_cells(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Index each cell's ascending fingerprints by (position, byte), filter pairs by shared bytes, and verify distances."""
    candidates = []
    for position in range(_FINGERPRINT_BYTES):
        index_keys = cell_ids << 8 | fingerprints >> 8 * position & 255
        postings = np.argsort(index_keys, kind="stable")
        offsets = batches.group_offsets(index_keys[postings])
        next_indices = np.arange(1, len(fingerprints) + 1)
        pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - next_indices
        candidates.append(
            np.repeat(postings, pair_counts) * len(fingerprints)
            + postings[batches.concat_ranges(next_indices, pair_counts)]
        )
    pairs, shared_bytes = np.unique(np.concatenate(candidates), return_counts=True)
    left, right = (
        fingerprints[indices]
        for indices in divmod(
            pairs[shared_bytes >= _FINGERPRINT_BYTES - max_distance], len(fingerprints)
        )
    )
    is_similar = (np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance) & (
        left != right
    )
    return pa.record_batch(
        {"fingerprint": left[is_similar], "other": right[is_similar]}
    )
