"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import array
from pyspark.sql.functions import col

from ledgerwind.llm import batches, byte_bpe
from ledgerwind.llm.chunks import chunk_offsets
from ledgerwind.llm.queries import get_tokenizer_path
from tests.llm.samples import (
    awkward_rows,
    make_documents_df,
    random_text,
    filter_rows_with_ids,
)
from tests.support import frame, get_physical_plan

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def assert_encodes_like_tiktoken(spark, rows, ranks, **options):
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded_df = byte_bpe.encode(make_documents_df(spark, rows), ranks, **options)
    actual = encoded_df.withColumn(
        "decoded", byte_bpe.decode(col("ids"), ranks)
    ).collect()
    expected = [
        (doc_id, reference_encoding.encode_ordinary(text), text.encode())
        for doc_id, text in filter_rows_with_ids(rows)
    ]
    assert sorted(
        (row.doc_id, row.ids, bytes(row.decoded)) for row in actual
    ) == sorted(expected)


def test_encoding_matches_tiktoken_and_round_trips(spark, sample_rows):
    long_texts = [
        (-1, random_text(1, 500) * 100),
        (-2, "a" * 20_001),
        (-3, " " * 5000),
        (-4, random_text(2, 200).replace(" ", "")),
    ]
    ranks = byte_bpe.read_ranks(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    assert_encodes_like_tiktoken(
        spark, sample_rows + awkward_rows() + long_texts, ranks, block_bytes=100_000
    )


def test_overlapping_pairs_merge_left_to_right_and_in_vocab_words_skip_merging(spark):
    ranks = SINGLE_BYTE_RANKS | {
        b"aa": 256,
        b"ab": 257,
        b"aaa": 258,
        b"aaaa": 259,
        b"xyz": 260,
    }
    texts = ["aaa", "aaaaa", "aaab", "abaab", "xyz", "xyzx", "xyz.xyz"]
    assert_encodes_like_tiktoken(spark, list(enumerate(texts)), ranks)


def test_encode_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        byte_bpe.encode(make_documents_df(spark, [(1, "a")]), SINGLE_BYTE_RANKS)
    )


def test_decode_skips_unknown_ids(spark):
    ids_df = frame(
        spark, "ids array<int>", [([104, None, -1, 999, 0xFF],), ([],), (None,)]
    )
    assert [
        row[0]
        for row in ids_df.select(
            byte_bpe.decode(col("ids"), SINGLE_BYTE_RANKS)
        ).collect()
    ] == [b"h\xff", b"", None]


def test_empty_input_returns_no_rows(no_documents):
    assert byte_bpe.encode(no_documents, SINGLE_BYTE_RANKS).isEmpty()


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"abc": 256, b"ab": 257}]
)
def test_rejects_invalid_merge_ranks(ranks):
    with pytest.raises(ValueError):
        byte_bpe.build_word_encoder(ranks)


@settings(max_examples=1000, deadline=None, database=None)
@given(st.text(" \n\t  \x1cas'é漢1.,!", max_size=14))
def test_chunking_preserves_word_boundaries(text):
    data, offsets = batches.flatten_bytes(array([text]))
    chunks = batches.to_binary_array(data, chunk_offsets(data, offsets)).to_pylist()
    split_words = regex.compile(byte_bpe.SPLIT_PATTERN).findall
    assert [
        word for chunk in chunks for word in split_words(chunk.decode())
    ] == split_words(text)


def test_encodes_empty_letter_only_and_non_letter_blocks(spark):
    texts = [
        "",
        None,
        "plain words alone",
        "12, 34!",
        "ends\n",
        " Ünï漢字",
        "e\u0301 it's",
    ]
    assert_encodes_like_tiktoken(
        spark,
        list(enumerate(texts)),
        SINGLE_BYTE_RANKS | {b"s\n": 256, b"e\xcc": 257},
        block_bytes=1,
    )
