"""Pack tokenized documents into training sequences with little padding and few document splits.

Documents are first split into full-length chunks plus a remainder. Spark counts the chunks by length, and only
that histogram is passed to the cutting-stock solver. Each pattern in the solution is allocated a range of ranks
among the chunks of each length, so a chunk's sequence can be computed directly from its rank.

When lengths pack poorly, for example when all are just over half a sequence, the chunks of underfilled patterns
are concatenated instead and split again at sequence boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    stack,
    struct,
    substring,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from ledgerwind.frames import create_literal_df
from ledgerwind.llm import batches, cutting_stock
from ledgerwind.llm.corpus import select_clean_text
from ledgerwind.llm.frames import materialize_table
from ledgerwind.llm.tokenizing import ID_DTYPE, DocumentEncoder
from ledgerwind.operators.ordering import with_row_numbers

# Lengths are rounded up into at most this many buckets, which bounds the size of the linear program and its solution.
LENGTH_CLASSES = 512
# Chunks of a given ``size`` with ranks in [``first``, ``stop``) are placed in groups of ``together``, spaced
# ``stride`` apart starting at ``origin``. Positions are measured in length units across all sequences.
_ALLOCATION_SCHEMA = StructType(
    [
        StructField(name, LongType())
        for name in "size first stop together origin stride".split()
    ]
)


def pack_documents(
    documents: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = 4096,
    min_fill: float = 0.98,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, assigning every token to exactly one piece.

    Each output row is a piece with ``doc_id``, ``start`` in its document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and token ``ids`` as unsigned little-endian 32-bit integers. The
    pieces of a sequence are contiguous from offset 0. Patterns with a fill ratio below ``min_fill`` are discarded;
    with ``min_fill=0``, a document that fits in one sequence is never split.

    A null or empty text yields only the end-of-document token. Rows with a null ``doc_id`` are dropped, and
    duplicate rows are packed separately. Chunks of equal length are ranked by document id, so the result does not
    depend on partitioning.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    unit_size = -(-capacity // LENGTH_CLASSES)
    capacity_units = capacity // unit_size
    chunks = _chunks(documents, encoder, unit_size * capacity_units).withColumn(
        "chunk", monotonically_increasing_id()
    )
    chunks = materialize_table(
        chunks.withColumn("size", ceil(col("length") / unit_size)), "token-chunks"
    )
    histogram = chunks.groupBy("size").count().toArrow().sort_by("size")
    allocations = _allocate_ranks(
        histogram["size"].to_numpy(),
        histogram["count"].to_numpy(),
        capacity_units,
        min_fill,
    )
    placements = _place_chunks(
        chunks,
        create_literal_df(documents.sparkSession, allocations, _ALLOCATION_SCHEMA),
        unit_size,
        capacity_units,
    )
    bytes_per_token = encoder.dtype.itemsize
    pieces = (
        chunks.drop("length")
        .join(placements.hint("shuffle_hash"), "chunk")
        .select(
            "doc_id",
            (col("start") + col("skipped")).alias("start"),
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            substring(
                "ids",
                col("skipped") * bytes_per_token + 1,
                col("length") * bytes_per_token,
            ).alias("ids"),
        )
    )
    return _widen_ids(pieces, encoder.dtype)


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, its pieces' ``doc_ids`` and ``offsets``, and its ``ids``.

    Token ids are padded to ``capacity`` unless the token count is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", col("ids").cast("string").alias("ids")))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    num_tokens = col("n_tokens").cast("int")
    pad_length = when(bit_count(num_tokens) == 1, 0).otherwise(capacity - num_tokens)
    padding = repeat(
        lit(pad_id.to_bytes(ID_DTYPE.itemsize, "little")).cast("string"), pad_length
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        concat_ws("", "pieces.ids", padding).cast("binary").alias("ids"),
    )


def _chunks(
    documents: DataFrame, encoder: DocumentEncoder, max_length: int
) -> DataFrame:
    def tokenize_and_split(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encoder.encode(batch_iter):
            doc_lengths = np.diff(offsets)
            chunk_counts = -(-doc_lengths // max_length)
            doc_idx = batches.parent_indices(chunk_counts)
            starts = (
                batches.concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
                * max_length
            )
            chunk_offsets = np.append(offsets[doc_idx] + starts, len(token_ids))
            columns = {
                "doc_id": doc_ids.take(doc_idx),
                "start": starts,
                "length": np.diff(chunk_offsets),
            }
            yield pa.record_batch(
                columns
                | {
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": batches.to_binary_array(token_ids, chunk_offsets),
                }
            )

    return select_clean_text(documents).mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _allocate_ranks(
    sizes: np.ndarray, demand: np.ndarray, capacity_units: int, min_fill: float
) -> list[dict[str, int]]:
    """Allocate each size's rank ranges to the patterns that meet ``min_fill``, then concatenate the remaining chunks."""
    allocations, allocated, origin = [], np.zeros_like(demand), 0

    def allocate(size_idx: int, count: int, group_size: int, stride: int) -> None:
        values = (
            sizes[size_idx],
            allocated[size_idx],
            allocated[size_idx] + count,
            group_size,
            origin,
            stride,
        )
        allocations.append(dict(zip(_ALLOCATION_SCHEMA.names, map(int, values))))
        allocated[size_idx] += count

    for pattern, num_sequences in cutting_stock.solve(sizes, demand, capacity_units):
        if pattern @ sizes >= min_fill * capacity_units:
            for size_idx in np.flatnonzero(pattern):
                allocate(
                    size_idx,
                    pattern[size_idx] * num_sequences,
                    pattern[size_idx],
                    capacity_units,
                )
            origin += num_sequences * capacity_units
    for size_idx in np.flatnonzero(remaining := demand - allocated):
        allocate(size_idx, remaining[size_idx], 1, sizes[size_idx])
        origin += remaining[size_idx] * sizes[size_idx]
    return allocations


def _place_chunks(
    chunks: DataFrame, allocations: DataFrame, unit_size: int, capacity_units: int
) -> DataFrame:
    """Map each ``chunk`` to one or two pieces with tokens ``skipped``, ``length``, ``sequence_id`` and ``offset``."""
    sorted_chunks = chunks.drop("ids", "doc_tokens").orderBy(
        "size", "doc_id", "start", "length", "chunk"
    )
    ranked = with_row_numbers(sorted_chunks.select("size", "chunk", "length"), ["size"])
    rank = col("position") - 1
    assigned = ranked.join(broadcast(allocations), "size").filter(
        rank.between(col("first"), col("stop") - 1)
    )
    assigned = assigned.withColumn(
        "place", expr("origin + (position - 1 - first) div together * stride")
    )
    sequence_id = expr(f"place div {capacity_units}")
    head_length = least(
        "length", (capacity_units - col("place") % capacity_units) * unit_size
    )
    pieces = stack(
        lit(2),
        sequence_id,
        lit(0).cast("long"),
        head_length,
        sequence_id + 1,
        head_length,
        col("length") - head_length,
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        "place", desc("size"), "position"
    )
    return (
        assigned.select(
            "chunk",
            "place",
            "size",
            "position",
            pieces.alias("sequence_id", "skipped", "length"),
        )
        .filter(col("length") > 0)
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("chunk", "skipped", "length", "sequence_id", "offset")
    )


def _widen_ids(pieces: DataFrame, dtype: np.dtype) -> DataFrame:
    def widen(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches.limit_batch_bytes(batch_iter, "ids", 1 << 21):
            data, offsets = batches.flatten_bytes(batch["ids"])
            token_ids = batches.to_binary_array(
                data.view(dtype).astype(ID_DTYPE), offsets // dtype.itemsize
            )
            yield batch.drop_columns("ids").append_column("ids", token_ids)

    return pieces.mapInArrow(widen, pieces.schema)
