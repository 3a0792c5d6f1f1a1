"""Tests for tokenization, Huffman coding and token file round trips."""

import itertools
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwind.llm.batches import to_binary_array, lengths_to_offsets
from ledgerwind.llm.huffman import HuffmanCode, limited_code_lengths
from ledgerwind.llm.queries import get_tokenizer_path
from ledgerwind.llm.token_files import read_token_files, write_token_files
from ledgerwind.llm.tokenizing import DocumentEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    awkward_rows,
    make_documents_df,
    reference_token_ids,
    random_text,
    filter_rows_with_ids,
)


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=2)


def assert_tokenizes_like_the_library(tokenizer_path, end_id):
    rng = random.Random(0)
    characters = "".join(filter(None, EDGE_CASE_TEXTS))
    rows = filter_rows_with_ids(awkward_rows()) + [
        (n, "".join(rng.choices(characters, k=40))) for n in range(1500)
    ]
    rows += [
        (n, "".join(rng.choices("   abeST'.,<>/w19ÀÉÿ×Жж漢", k=40)))
        for n in range(1500)
    ]
    batch = pa.record_batch(dict(zip(["doc_id", "text"], map(list, zip(*rows)))))
    [(doc_ids, ids, offsets)] = DocumentEncoder(tokenizer_path, end_id).encode([batch])
    actual = zip(
        doc_ids.to_pylist(), to_binary_array(ids.astype("<u4"), offsets).to_pylist()
    )
    assert list(actual) == reference_token_ids(tokenizer_path, rows, end_id)


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_chunked_encoding_matches_full_text_encoding(name, end_id):
    assert_tokenizes_like_the_library(get_tokenizer_path(name), end_id)


def test_falls_back_to_full_text_when_tokenizer_does_not_support_chunking(tmp_path):
    tokenizer_config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text()
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(tokenizer_config))
    assert_tokenizes_like_the_library(str(tmp_path / "prefixed.json"), 2)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 300), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = limited_code_lengths(np.array(counts), max_bits)
    candidate_lengths = np.array(
        list(itertools.product(range(1, max_bits + 1), repeat=len(counts)))
    )
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert (
        lengths @ counts
        == (candidate_lengths[(0.5**candidate_lengths).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical_and_blocks_have_checkpoints():
    code = HuffmanCode(np.array([9, 5, 7, 3]), np.array([1, 3, 2, 3]), block_tokens=2)
    encoded = code.encode(np.array([9, 7, 3, 5, 9]), np.array([0, 5]))
    assert (
        "".join(map(str, np.unpackbits(encoded.data)))
        == "0" + "10" + "110" + "111" + "0" + "000000"
    )
    assert encoded.checkpoints.tolist() == [0, 3, 9]
    second_block = encoded._replace(checkpoints=np.array([3]))
    assert code.decode(second_block, np.array([2])).tolist() == [3, 5]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 39), max_size=70), min_size=1),
    st.integers(1, 9),
    st.sampled_from([6, 13, 18]),
)
def test_decoding_inverts_encoding(sequences, block_tokens, max_bits):
    code = HuffmanCode(
        np.arange(40), limited_code_lengths(1 << np.arange(40), max_bits), block_tokens
    )
    ids = np.array(sum(sequences, []), np.int64)
    counts = np.array([len(sequence) for sequence in sequences])
    assert (
        code.decode(code.encode(ids, lengths_to_offsets(counts)), counts).tolist()
        == ids.tolist()
    )


def test_round_trip_returns_all_documents_in_order(
    spark, encoder, sample_rows, tmp_path
):
    rows = sample_rows + awkward_rows() + [(-1, random_text(1, 500) * 100)]
    store_path = tmp_path / "store"
    write_token_files(
        make_documents_df(spark, rows), str(store_path), encoder, max_code_bits=14
    )
    actual = read_token_files(spark, str(store_path)).orderBy("start").collect()
    expected = reference_token_ids(
        get_tokenizer_path("byte_bpe_50k.json"), filter_rows_with_ids(rows), 2
    )
    assert sorted((row.doc_id, bytes(row.ids)) for row in actual) == sorted(expected)
    assert [row.start for row in actual] == lengths_to_offsets(
        [len(row.ids) // 4 for row in actual]
    )[:-1].tolist()
    stored_table = pa.concat_tables(
        map(pq.read_table, sorted(store_path.glob("documents/*.parquet")))
    )
    assert (
        stored_table["doc_id"].to_pylist()
        == [row.doc_id for row in actual]
        == sorted(row.doc_id for row in actual)
    )
    assert stored_table["bits"].nbytes < 1.5 * sum(row.n_tokens for row in actual)
    assert read_token_files(spark, str(store_path), (3, 5)).orderBy(
        "start"
    ).collect() == [row for row in actual if 3 <= row.doc_id <= 5]


@pytest.mark.parametrize("count", [0, 3])
def test_round_trip_handles_empty_corpus_and_null_text(spark, encoder, tmp_path, count):
    write_token_files(
        make_documents_df(spark, [(n, None) for n in range(count)]),
        str(tmp_path / "store"),
        encoder,
    )
    actual = read_token_files(spark, str(tmp_path / "store")).collect()
    assert sorted(map(tuple, actual)) == [(n, n, 1, b"\2\0\0\0") for n in range(count)]
