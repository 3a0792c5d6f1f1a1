"""Tests for the built-in queries, with expected columns and digests computed independently from the sample corpus."""

import hashlib
import itertools
import zlib

import pytest
import tiktoken

from ledgerwind.llm import byte_bpe, queries, queries_sql
from tests.llm.samples import reference_token_ids
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_suffix_dedup import reference_span_removal
from tests.support import assert_matches_sql


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def check_span_removal(actual, rows):
    reference = reference_span_removal(rows, 200)
    assert actual == [
        (doc_id, size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, size, spans, kept_bytes, _ in reference
    ]


def check_byte_bpe(actual, rows):
    ranks = byte_bpe.read_ranks(
        queries.get_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    reference_encoder = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    for row, (doc_id, text) in zip(actual, rows, strict=True):
        ids = reference_encoder.encode_ordinary(text)
        assert row == (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )


def check_token_files(actual, rows):
    encoded = reference_token_ids(
        queries.get_tokenizer_path("byte_bpe_50k.json"), rows, 2
    )
    starts = itertools.accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    assert actual == [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]


def check_pieces(actual, rows):
    ids_by_doc = dict(
        reference_token_ids(queries.get_tokenizer_path("word_bpe_49k.json"), rows, 2)
    )
    assert 4 * sum(piece.length for piece in actual) == sum(
        map(len, ids_by_doc.values())
    )
    for doc_id, start, length, checksum, doc_tokens, _, _ in actual:
        assert (checksum, 4 * doc_tokens) == (
            zlib.crc32(ids_by_doc[doc_id][4 * start :][: 4 * length]),
            len(ids_by_doc[doc_id]),
        )


def check_fingerprints(actual, rows):
    assert [row[:2] for row in actual] == [
        (doc_id, f"{reference_simhash(text) % 2**64:016x}") for doc_id, text in rows
    ]


def check_licenses(actual, rows):
    license_phrases = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    expected = [
        (doc_id, [name for name, phrase in license_phrases.items() if phrase in text])
        for doc_id, text in rows
    ]
    assert [row[:2] for row in actual] == expected and any(
        names for _, names in expected
    )


CHECKS = {
    queries.repeated_span_removal: check_span_removal,
    queries.byte_bpe_round_trip: check_byte_bpe,
    queries.token_file_round_trip: check_token_files,
    queries.packed_pieces: check_pieces,
    queries.simhash_groups: check_fingerprints,
    queries.license_scan: check_licenses,
}


@pytest.mark.parametrize("query", CHECKS)
def test_query_output_matches_reference(
    spark, small_dir, sample_rows, side_by_side, query
):
    CHECKS[query](
        sorted(side_by_side(lambda query: query(spark, small_dir).collect())),
        sorted(sample_rows),
    )


def test_exact_top_matches_equal_sql_reference(spark, small_dir):
    assert_matches_sql(
        queries.exact_top_matches(spark, small_dir),
        queries_sql.EXACT_TOP_MATCHES,
        small_dir,
    )
