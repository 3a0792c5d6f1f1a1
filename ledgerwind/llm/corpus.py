"""Shared input handling for the documents and labels read by the text operators.

Rows with a null ``doc_id`` cannot be referenced and are dropped. Null text is treated as empty. Operators
select only the columns they need, so other input columns cannot collide with their internal column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8, when


def drop_null_doc_ids(documents: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``doc_id``."""
    return documents.filter(col("doc_id").isNotNull())


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_clean_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as long, ``text`` as valid UTF-8 (invalid bytes become U+FFFD), and ``extra_cols``."""
    text = make_valid_utf8(text_or_empty()).alias("text")
    return drop_null_doc_ids(documents).select(
        col("doc_id").cast("long"), text, *extra_cols
    )


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``. Nulls are ignored; documents with conflicting labels are dropped."""
    flags_df = drop_null_doc_ids(labels).select(
        col("doc_id").cast("long"), (col(label_col).cast("int") == 1).alias("mark")
    )
    resolved_df = flags_df.groupBy("doc_id").agg(
        when(F.min("mark") == F.max("mark"), F.max("mark")).alias("label")
    )
    return resolved_df.filter(col("label").isNotNull())


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the document is in ``fold`` of a deterministic, hash-based split into ``num_folds`` folds."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold
