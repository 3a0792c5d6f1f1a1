"""Tests for repeated-span removal, checked against a brute-force count of every byte window."""

import random
import re
from collections import Counter

import pytest

from ledgerwind.llm.suffix_dedup import remove_repeated_spans
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    awkward_rows,
    make_documents_df,
    random_text,
    filter_rows_with_ids,
)


def reference_span_removal(rows, window):
    documents = [(doc_id, text.encode()) for doc_id, text in filter_rows_with_ids(rows)]
    window_counts = Counter(
        data[i : i + window]
        for _, data in documents
        for i in range(len(data) - window + 1)
    )
    for doc_id, data in documents:
        mask = bytearray(b"k" * len(data))
        for i in range(len(data) - window + 1):
            if window_counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"r" * window
        kept_segments = [
            data[slice(*match.span())] for match in re.finditer(b"k+", mask)
        ]
        removed_spans = tuple(match.span() for match in re.finditer(b"r+", mask))
        yield doc_id, len(data), removed_spans, b"".join(kept_segments), "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )


def planted_repeats():
    passage = random_text(1, 80)
    return [
        (1, f"{random_text(2, 50)}<{passage[:200]}>{random_text(3, 50)}"),
        (2, f"{random_text(4, 50)}[{passage[:200]}]{random_text(5, 50)}"),
        (3, f"({passage[:199]}) is one byte short"),
        (4, random_text(6, 60) + "|" + random_text(6, 60)),
        (5, "a" * 201),
        (6, "b" * 200),
        (7, "period " * 1500 + random_text(7, 40)),
        (8, random_text(8, 60)[:150]),
        (9, random_text(8, 60)[150:]),
        (10, random_text(9, 20) + random_text(8, 60)[50:250]),
        (11, "é" + random_text(10, 40) + "é"),
        (12, "©" + random_text(10, 40) + "è"),
        (13, random_text(11, 50_000) + passage + random_text(12, 50_000)),
        (14, random_text(13, 40) + random_text(14, 40)),
        (15, random_text(13, 40) + "#"),
        (16, "#" + random_text(14, 40)),
        *awkward_rows(),
    ]


def hot_passage():
    passage = random_text(0, 45)
    return [
        (
            n,
            (
                passage
                if n % 3 == 0
                else random_text(n, 25) + passage[n % 90 :] + random_text(-n - 999, 25)
            ),
        )
        for n in range(1, 300)
    ]


def two_letter_texts():
    rng = random.Random(5)
    return [
        (n, "".join(rng.choices("aé", k=rng.randint(0, 90)))) for n in range(60)
    ] + awkward_rows()


CASES = {
    "planted repeats": (planted_repeats, 200, 1 << 20),
    "a hot passage in crowded buckets": (hot_passage, 200, 2000),
    "chance repeats in crowded buckets": (two_letter_texts, 19, 100),
    "single bytes": (awkward_rows, 1, 1 << 20),
}


@pytest.mark.parametrize("case", CASES)
def test_removes_exactly_the_bytes_in_repeated_windows(spark, side_by_side, case):
    def run_case(case):
        make_rows, window, max_bucket_bytes = CASES[case]
        rows = remove_repeated_spans(
            make_documents_df(spark, make_rows()), window, max_bucket_bytes
        ).collect()
        assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {
            "the caller's"
        }
        actual = [
            (
                r.doc_id,
                r.n_bytes,
                tuple(map(tuple, r.removed_spans)),
                bytes(r.kept_bytes),
                r.text,
            )
            for r in rows
        ]
        assert sorted(actual) == sorted(reference_span_removal(make_rows(), window))

    side_by_side(run_case)


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_spans(no_documents).isEmpty()
