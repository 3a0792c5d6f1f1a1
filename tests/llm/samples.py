"""Shared test data. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import frame

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "start stop data edges variant ids score label size length row fingerprint node vector owner rank".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "one",
    "Two words",
    "it's I'LL we've 'tis don't' ''s",
    "a  b   c \n d\n\ne \t f  ",
    "no break   wide　 thin  x \u0085 y\x1c \x1f z ",
    "Ünï ÇÖDÉ é ́x ΣΑΣ İ 漢字かな 😀👩‍👧 �",
    "1234 5,67.8 ½ x2y a.b,c!d?e;f:g ...!?",
    "nul\x00byte <|endoftext|> and <|startoftext|>",
]


def awkward_rows(first_id: int = 10_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a duplicate row, a duplicate id, min and max ids, and a null id."""
    duplicate_row = (first_id - 1, "the very same row, given twice over")
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (first_id - 2, "one id with a first text"),
        (first_id - 2, "and with quite another that is longer"),
        (-(2**63), "the least id"),
        (2**63 - 1, "the greatest id"),
        (None, "a row without an id"),
    ]


def filter_rows_with_ids(
    rows: Iterable[tuple[int | None, str | None]],
) -> list[tuple[int, str]]:
    """Drop rows with a null id and replace null text with an empty string, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("the caller's")))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame that also contains ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string", rows).coalesce(3)
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<double>", rows).coalesce(3)
    )


def make_invalid_embeddings(first_id: int) -> list[tuple]:
    vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, float("-inf")],
    ]
    return [*enumerate(vectors, first_id), (None, [1.0, 1.0])]


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def reference_token_ids(
    tokenizer_path: str, rows: Iterable[tuple[int, str]], end_id: int
) -> list[tuple[int, bytes]]:
    """Encode each full text with the tokenizers library, append ``end_id`` and pack as little-endian uint32."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    encoded = (
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    return [
        (doc_id, np.array([*ids, end_id], "<u4").tobytes()) for doc_id, ids in encoded
    ]
