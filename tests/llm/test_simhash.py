"""Tests for SimHash grouping, checked against per-bit majority voting and brute-force pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from ledgerwind.llm.simhash import (
    drop_near_duplicates,
    find_similar_pairs,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    awkward_rows,
    make_documents_df,
    random_text,
    filter_rows_with_ids,
)
from tests.support import frame


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
        )
    )


def test_groups_match_connected_components_of_similar_pairs(spark, sample_rows):
    near_duplicates = [
        (500 + n, random_text(1, 600) + " " + random_text(2, 2 * n)) for n in range(40)
    ]
    exact_duplicates = [(600 + n, random_text(3, 30)) for n in range(150)]
    rows = (
        sample_rows
        + awkward_rows()
        + near_duplicates
        + exact_duplicates
        + [(-1, random_text(4, 90_000))]
    )
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in filter_rows_with_ids(rows)
    ]
    group_ids = dict(
        (fingerprint, doc_id)
        for doc_id, fingerprint in sorted(fingerprints, reverse=True)
    )
    edges = [
        pair
        for pair in itertools.permutations(group_ids, 2)
        if hamming_distance(*pair) <= 2
    ]
    for (left, right), _ in zip(
        itertools.cycle(edges), range(len(edges) * len(group_ids))
    ):
        group_ids[left] = min(group_ids[left], group_ids[right])
    assert any(
        group_ids[left] == group_ids[right] and hamming_distance(left, right) > 2
        for left in group_ids
        for right in group_ids
    )
    actual = find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (doc_id, fingerprint, group_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    )


@pytest.mark.parametrize("max_distance, max_cell", [(1, 4), (2, 16), (2, 512), (3, 64)])
def test_splitting_oversized_cells_preserves_all_similar_pairs(
    spark, side_by_side, max_distance, max_cell
):
    def run_case(max_distance, max_cell):
        rng = random.Random(max_cell)
        cluster_centres = [0, 2**64 - 1, rng.getrandbits(64)]
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 4)))
            for _ in range(900)
        )
        fingerprints = sorted(
            {to_signed_int64(rng.choice(cluster_centres) ^ mask) for mask in flip_masks}
        )
        actual = find_similar_pairs(
            frame(spark, "fingerprint long", zip(fingerprints)), max_distance, max_cell
        ).collect()
        expected = [
            pair
            for pair in itertools.combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ]
        assert sorted(map(tuple, actual)) == expected

    side_by_side(run_case)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(1, 50)
    documents_df = make_documents_df(
        spark,
        [
            (3, text),
            (3, text),
            (4, text.upper()),
            (5, random_text(2, 50)),
            (6, None),
            (7, " "),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row.doc_id, row.text) for row in deduplicated_df.collect()) == [
        (3, text),
        (5, random_text(2, 50)),
        (6, None),
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicate_groups(no_documents).isEmpty()
