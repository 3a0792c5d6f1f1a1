"""Read and write a corpus as Huffman-coded token ids, in files sorted by ``doc_id``.

A store is a directory of three Parquet tables, so Spark's commit protocol handles task retries on any file system.

- ``documents``: ``doc_id``, ``n_tokens``, the encoded ids as ``bits``, and ``checkpoints``, the bit offset of each
  block of ids. Blocks can be decoded independently. ``shard`` is the file number and ``shard_start`` is the
  document's token offset within that file.
- ``shards``: each ``shard`` and its ``first_token``, the total number of tokens in all preceding shards.
- ``code``: a single row with the distinct token ``ids``, their code ``lengths``, and ``block_tokens``. It is
  written last, so a partially written store cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from ledgerwind.llm import batches
from ledgerwind.llm.corpus import select_clean_text
from ledgerwind.llm.frames import TempTables
from ledgerwind.llm.huffman import EncodedSequences, HuffmanCode, limited_code_lengths
from ledgerwind.llm.tokenizing import ID_DTYPE, DocumentEncoder
from ledgerwind.sources import files

_ENCODED_SCHEMA = "doc_id long, n_tokens long, bits binary, checkpoints array<long>"
_BATCH_BYTES = 1 << 19


def write_token_files(
    documents: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    max_code_bits: int = 20,
    block_tokens: int = 128,
) -> None:
    """Tokenize documents and write them to a new store at ``path``, using the optimal code for the corpus token counts.

    A null or empty text is stored as just the end-of-document token. Rows with a null ``doc_id`` are dropped. Rows
    that share a ``doc_id`` are all stored, contiguously. Empty input produces a store that reads back as zero rows.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be positive")
    spark = documents.sparkSession
    with TempTables() as temp_tables:
        tokens = temp_tables.store(_tokenize_documents(documents, encoder))
        ids, counts = _count_token_ids(tokens, encoder)
        lengths = limited_code_lengths(counts, max_code_bits)
        encoded = temp_tables.advance(
            tokens,
            _huffman_encode(
                tokens, HuffmanCode(ids, lengths, block_tokens), encoder.dtype
            ),
        )
        sort_keys = ["doc_id", xxhash64("bits")]
        sorted_df = encoded.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        sharded = sorted_df.mapInArrow(
            _with_shard_starts, f"{_ENCODED_SCHEMA}, shard int, shard_start long"
        )
        sharded.write.parquet(f"{path}/documents", compression="none")
    totals = (
        _table(spark, path, "documents")
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
        .toArrow()
    )
    totals = totals.sort_by("shard")
    shards = {
        "shard": totals["shard"],
        "first_token": batches.lengths_to_offsets(totals["tokens"].to_numpy())[:-1],
    }
    code = {
        "ids": [np.int32(ids)],
        "lengths": [np.int32(lengths)],
        "block_tokens": [block_tokens],
    }
    for name, columns in {"shards": shards, "code": code}.items():
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(
            f"{path}/{name}"
        )


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its token offset in the store), ``n_tokens`` and decoded ``ids``.

    ``ids`` holds unsigned little-endian 32-bit integers. ``doc_id_range`` is inclusive; files outside it are skipped.
    """
    code_row = _table(spark, path, "code").first()
    code = HuffmanCode(
        np.array(code_row.ids, np.int64),
        np.array(code_row.lengths, np.int64),
        code_row.block_tokens,
    )

    def decode_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.limit_batch_bytes(batch_iter, "bits", _BATCH_BYTES):
            counts = batch["n_tokens"].to_numpy()
            encoded = EncodedSequences(
                *batches.flatten_bytes(batch["bits"]),
                *batches.flatten_lists(batch["checkpoints"]),
            )
            ids = batches.to_binary_array(
                np.asarray(code.decode(encoded, counts), ID_DTYPE),
                batches.lengths_to_offsets(counts),
            )
            yield batch.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", ids
            )

    documents = _table(spark, path, "documents").filter(
        col("doc_id").between(*doc_id_range) if doc_id_range else lit(True)
    )
    # The shards table has one row per writer task, so it is small enough to broadcast.
    with_offsets = documents.join(broadcast(_table(spark, path, "shards")), "shard")
    with_offsets = with_offsets.withColumn(
        "start", col("first_token") + col("shard_start")
    )
    return with_offsets.mapInArrow(
        decode_batches, "doc_id long, start long, n_tokens long, ids binary"
    )


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(files.escape_glob(f"{path}/{name}"))


def _tokenize_documents(documents: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    def tokenize_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, offsets in encoder.encode(batch_iter):
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": batches.to_binary_array(ids, offsets)}
            )

    return select_clean_text(documents).mapInArrow(
        tokenize_batches, "doc_id long, ids binary"
    )


def _count_token_ids(
    tokens: DataFrame, encoder: DocumentEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids, ascending, and their counts. The collected result is bounded by the vocabulary size."""
    vocab_size = encoder.id_count
    dtype = encoder.dtype

    def count_partition(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches.limit_batch_bytes(batch_iter, "ids", _BATCH_BYTES):
            counts += np.bincount(
                batches.flatten_bytes(batch["ids"])[0].view(dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = tokens.select("ids").mapInArrow(
        count_partition, "id long, uses long"
    )
    totals = (
        partial_counts.groupBy("id")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .sort_by("id")
    )
    return totals["id"].to_numpy(), totals["uses"].to_numpy()


def _huffman_encode(tokens: DataFrame, code: HuffmanCode, dtype: np.dtype) -> DataFrame:
    def encode_batches(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.limit_batch_bytes(batch_iter, "ids", _BATCH_BYTES):
            data, offsets = batches.flatten_bytes(batch["ids"])
            encoded = code.encode(data.view(dtype), offsets // dtype.itemsize)
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets) // dtype.itemsize,
                "bits": batches.to_binary_array(encoded.data, encoded.byte_offsets),
                "checkpoints": batches.to_list_array(
                    encoded.checkpoints, batches.lengths_to_offsets(encoded.blocks)
                ),
            }
            yield pa.record_batch(columns)

    return tokens.mapInArrow(encode_batches, _ENCODED_SCHEMA)


def _with_shard_starts(
    batch_iter: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    token_offset = 0
    for batch in batch_iter:
        starts = token_offset + batches.lengths_to_offsets(batch["n_tokens"].to_numpy())
        token_offset = starts[-1]
        batch = batch.append_column(
            "shard", pa.array(np.full(batch.num_rows, shard, np.int32))
        )
        yield batch.append_column("shard_start", pa.array(starts[:-1]))
