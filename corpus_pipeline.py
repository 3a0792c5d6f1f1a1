"""Pipeline from raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes the session, the previous stage's output and the dataset directory, whose ``labels``
dataset trains the two classifiers. All stages but the last preserve their input columns. Rows with a null
``doc_id`` are dropped, null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from ledgerwind.llm.corpus import get_valid_labels
from ledgerwind.llm.frames import TempTables, materialize_table
from ledgerwind.llm.packing import pack_documents
from ledgerwind.llm.quality import score_quality
from ledgerwind.llm.queries import SCORE_THRESHOLD, load_packing_encoder
from ledgerwind.llm.simhash import drop_near_duplicates
from ledgerwind.llm.suffix_dedup import remove_repeated_spans
from ledgerwind.llm.toxicity import score_toxicity
from ledgerwind.sources.datasets import read_dataset


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the threshold on a quality classifier trained on the positive labels."""
    positive_labels = get_valid_labels(
        read_dataset(spark, sf_dir, "labels"), "quality"
    ).filter("label")
    return _exclude_documents(
        docs,
        score_quality(docs, positive_labels).filter(col("score") < SCORE_THRESHOLD),
    )


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    labels = get_valid_labels(read_dataset(spark, sf_dir, "labels"), "toxic")
    return _exclude_documents(
        docs, score_toxicity(docs, labels, SCORE_THRESHOLD).filter("toxic")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest ``doc_id`` in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated spans of 200 bytes or more. Documents are kept even if their text ends up empty."""
    deduped_df = remove_repeated_spans(
        docs.select("doc_id", "text", struct("*").alias("row")), window=200
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(
        when(size("removed_spans") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks into 4,096-token sequences, with ``ids`` and a checksum per chunk."""
    return pack_documents(docs, load_packing_encoder(), capacity=4096).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared directory for the next."""
    docs = read_dataset(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with TempTables() as temp_tables:
        for index, (_, stage) in enumerate(cleaning_stages):
            cleaned_df = stage(spark, docs, sf_dir)
            docs = (
                temp_tables.advance(docs, cleaned_df)
                if index
                else temp_tables.store(cleaned_df)
            )
        return materialize_table(final_stage(spark, docs, sf_dir), final_name)


def _exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    filtered_df = docs.filter(col("doc_id").isNotNull()).join(
        rejected_df.select("doc_id"), "doc_id", "left_anti"
    )
    return filtered_df.to(docs.schema)
