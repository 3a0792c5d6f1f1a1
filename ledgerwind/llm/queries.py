"""Predefined queries that run each operator on a dataset directory, returning digests in place of large outputs.

The directory contains ``documents``, ``labels`` and ``embeddings``. Tokenizer files are loaded from
``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    substring,
    to_json,
)

from ledgerwind.llm import byte_bpe
from ledgerwind.llm.corpus import in_fold, get_valid_labels
from ledgerwind.llm.frames import let
from ledgerwind.llm.graph_search import find_nearest_neighbours
from ledgerwind.llm.licenses import scan_licenses
from ledgerwind.llm.neighbour_graph import build_graph
from ledgerwind.llm.packing import pack_documents
from ledgerwind.llm.quality import score_quality
from ledgerwind.llm.simhash import find_near_duplicate_groups
from ledgerwind.llm.suffix_dedup import remove_repeated_spans
from ledgerwind.llm.token_files import read_token_files, write_token_files
from ledgerwind.llm.tokenizing import DocumentEncoder
from ledgerwind.llm.top_k import quantize_embeddings, top_k_search
from ledgerwind.llm.toxicity import score_toxicity
from ledgerwind.session import new_work_dir
from ledgerwind.sources.datasets import read_dataset

END_OF_DOCUMENT = 2
SCORE_THRESHOLD = 0.7


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to the tokenizer file ``name``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_packing_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the tokenizer used for sequence packing."""
    return DocumentEncoder(
        get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), END_OF_DOCUMENT
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that repeat in the corpus, and return counts and a digest for each document."""
    return remove_repeated_spans(
        read_dataset(spark, data_dir, "documents"), window=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE, and return digests of its token ids and decoded bytes."""
    ranks = byte_bpe.read_ranks(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    ids_csv = let(
        to_json("ids").cast("binary"),
        lambda ids_json: substring(ids_json, 2, length(ids_json) - 2),
    )
    return byte_bpe.encode(read_dataset(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Huffman-coded token files, read it back, and return each document's offset and checksum."""
    encoder = DocumentEncoder(
        get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), END_OF_DOCUMENT
    )
    output_dir = new_work_dir(spark, "token-files")
    write_token_files(read_dataset(spark, data_dir, "documents"), output_dir, encoder)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels outside a held-out quarter of the corpus."""
    held_out = in_fold(2, 4)
    trusted = get_valid_labels(
        read_dataset(spark, data_dir, "labels").filter(~held_out), "quality"
    ).filter("label")
    return _with_predictions(
        score_quality(read_dataset(spark, data_dir, "documents"), trusted), held_out
    )


def toxicity_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it by its language's threshold, holding out a third of the corpus."""
    held_out = in_fold(1, 3)
    labels = get_valid_labels(
        read_dataset(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    scores = score_toxicity(
        read_dataset(spark, data_dir, "documents"), labels, SCORE_THRESHOLD
    )
    return _with_predictions(scores, held_out, "threshold", "toxic")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate cosine nearest neighbours by graph search for each embedding whose id is divisible by 50."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_graph(embeddings), embeddings.filter(col("vec_id") % 50 == 0), k=5
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize embeddings to steps of 1/64 and find the top 20 inner products for each id divisible by 20."""
    vectors = quantize_embeddings(read_dataset(spark, data_dir, "embeddings"), scale=64)
    return top_k_search(vectors.filter(col("vec_id") % 20 == 0), vectors, k=20)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences, and return each piece's position and checksum."""
    pieces = pack_documents(
        read_dataset(spark, data_dir, "documents"),
        load_packing_encoder(tokenizer_dir),
        capacity=4096,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's three-word-shingle SimHash and its near-duplicate group, linked by Hamming distance <= 2."""
    groups = find_near_duplicate_groups(
        read_dataset(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document by matching common license notices."""
    return scan_licenses(read_dataset(spark, data_dir, "documents"))


def _with_predictions(
    scores: DataFrame, held_out: Column, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
