"""Tests for the cutting-stock solver and lossless sequence packing."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerwind.llm import cutting_stock
from ledgerwind.llm.packing import assemble_sequences, pack_documents
from ledgerwind.llm.queries import load_packing_encoder, get_tokenizer_path
from tests.llm.samples import (
    awkward_rows,
    make_documents_df,
    reference_token_ids,
    random_text,
    filter_rows_with_ids,
)
from tests.support import frame


@pytest.fixture(scope="module")
def encoder():
    return load_packing_encoder()


def test_lp_relaxation_matches_textbook_optimum():
    # From Chvátal, "Linear Programming" (1983), chapter 13.
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = cutting_stock.solve_lp_relaxation(
        sizes, demand, 100, gap=1e-9
    )
    assert pattern_counts.sum() == pytest.approx(452.25)
    assert pattern_counts @ patterns == pytest.approx(demand)


def test_column_generation_is_optimal_on_first_fit_decreasing_worst_case():
    plan = cutting_stock.solve(
        np.array([23, 26, 27, 51]), np.array([12, 6, 6, 6]) * 10**9, 100
    )
    assert sum(count for _, count in plan) <= 9 * 10**9 + 1


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 64),
        st.integers(1, 10**10) | st.integers(1, 5),
        min_size=1,
        max_size=25,
    )
)
def test_patterns_fit_capacity_and_meet_demand_exactly(histogram):
    sizes, demand = map(np.array, zip(*sorted(histogram.items())))
    plan = cutting_stock.solve(sizes, demand, 64)
    assert all(0 < pattern @ sizes <= 64 and count > 0 for pattern, count in plan)
    assert sum(pattern * count for pattern, count in plan).tolist() == demand.tolist()


def enumerate_tokens(ids, start):
    return enumerate(np.frombuffer(ids, "<u4").tolist(), start)


def check_packing_and_get_padding_ratio(pieces, rows, capacity):
    """Assert that the pieces form a valid packing of the rows, and return the padding ratio."""
    documents = reference_token_ids(
        get_tokenizer_path("word_bpe_49k.json"), filter_rows_with_ids(rows), 2
    )
    expected = Counter(
        (doc_id, len(ids) // 4, *token)
        for doc_id, ids in documents
        for token in enumerate_tokens(ids, 0)
    )
    actual = Counter(
        (p.doc_id, p.doc_tokens, *token)
        for p in pieces
        for token in enumerate_tokens(p.ids, p.start)
    )
    assert actual == expected
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sequences = [
        list(group)
        for _, group in itertools.groupby(
            sorted_pieces, lambda piece: piece.sequence_id
        )
    ]
    for sequence in sequences:
        *offsets, total_length = itertools.accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [
            piece.offset for piece in sequence
        ] == offsets and total_length <= capacity
        assert all(len(piece.ids) == 4 * piece.length > 0 for piece in sequence)
    return 1 - expected.total() / (len(sequences) * capacity)


def test_packs_each_token_once_with_low_padding_and_few_splits(
    spark, encoder, sample_rows
):
    rows = (
        sample_rows
        + awkward_rows()
        + [(-1, random_text(1, 9000)), (-2, "a " * 4095), (-3, "a " * 4096)]
    )
    pieces = pack_documents(make_documents_df(spark, rows), encoder).collect()
    assert check_packing_and_get_padding_ratio(pieces, rows, 4096) < 0.025
    assert sum(piece.start % 4096 > 0 for piece in pieces) <= 5


@pytest.mark.parametrize("min_fill, padding", [(0.98, 0.0), (0.0, 0.49)])
def test_splits_poorly_fitting_documents_unless_min_fill_is_zero(
    spark, encoder, side_by_side, min_fill, padding
):
    def run_case(min_fill, padding):
        rows = [(n, "a " * 50) for n in range(200)]
        pieces = pack_documents(
            make_documents_df(spark, rows), encoder, 100, min_fill
        ).collect()
        assert check_packing_and_get_padding_ratio(pieces, rows, 100) == pytest.approx(
            padding
        )

    side_by_side(run_case)


def test_packing_is_independent_of_row_order(spark, encoder):
    rows = [(n, "a " * (n * 37 % 150)) for n in range(300)]
    original_pieces = pack_documents(
        make_documents_df(spark, rows), encoder, 128
    ).collect()
    shuffled_pieces = pack_documents(
        make_documents_df(spark, random.Random(1).sample(rows, len(rows))), encoder, 128
    ).collect()
    assert sorted(original_pieces) == sorted(shuffled_pieces)


def test_pads_sequences_unless_length_is_power_of_two(spark):
    def pack_ids(*values):
        return np.array(values, "<u4").tobytes()

    pieces = [
        (0, 2, 8, 1, pack_ids(255)),
        (0, 0, 7, 2, pack_ids(40_000, 2)),
        (1, 0, 9, 4, pack_ids(1, 1, 1, 2)),
    ]
    pieces = frame(
        spark,
        "sequence_id long, offset long, doc_id long, length long, ids binary",
        pieces,
    )
    assert sorted(
        map(tuple, assemble_sequences(pieces, capacity=8, pad_id=200).collect())
    ) == [
        (0, 3, [7, 8], [0, 2], pack_ids(40_000, 2, 255, *[200] * 5)),
        (1, 4, [9], [0], pack_ids(1, 1, 1, 2)),
    ]


def test_empty_input_returns_no_pieces(no_documents, encoder):
    assert pack_documents(no_documents, encoder).isEmpty()
