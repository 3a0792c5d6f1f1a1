"""Tests for the license scan, checked against brute-force sliding-window template matching."""

import random

import pytest

from ledgerwind.llm.license_notices import COMMON_NOTICES
from ledgerwind.llm.licenses import MAX_TEMPLATES, find_notices, scan_licenses
from tests.llm.samples import (
    awkward_rows,
    make_documents_df,
    random_text,
    filter_rows_with_ids,
)


def shingles(words):
    return set(zip(*(words[offset:] for offset in range(5))))


def max_containment(words, template):
    template_shingles = shingles(template)
    window_size = len(template)
    return max(
        len(template_shingles & shingles(words[i : i + window_size]))
        for i in range(len(words))
    ) / len(template_shingles)


def test_detects_common_licenses_without_false_positives(spark):
    notice_rows = [
        (n, f"{random_text(n, n)} {notice} {random_text(-n, 9)}")
        for n, (_, notice) in enumerate(COMMON_NOTICES)
    ]
    two_notice_row = (
        -1,
        f"ALL RIGHTS\n  RESERVED!! {random_text(1, 60_000)} * Released under\n * the MIT license",
    )
    near_miss_row = (
        -2,
        "All rights were reserved. It was released under the sea, far from the MIT campus.",
    )
    rows = [*notice_rows, two_notice_row, near_miss_row, *awkward_rows()]
    expected = {doc_id: [] for doc_id, _ in filter_rows_with_ids(rows)} | {
        n: [name] for n, (name, _) in enumerate(COMMON_NOTICES)
    }
    actual = scan_licenses(make_documents_df(spark, rows)).collect()
    expected[-1] = ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert sorted(row[:2] for row in actual) == sorted(expected.items())
    assert [
        notice.first_word
        for row in actual
        if row.doc_id == -1
        for notice in row.notices
    ] == [0, 60_003]


def test_banding_retrieves_all_modified_notices_meeting_containment_threshold(spark):
    # The templates are synthetic; each document contains one with up to four words replaced.
    templates = [
        random_text(100 + n, length).split()
        for n, length in enumerate([9, 20, 30, 55, 56, 120])
    ]
    rng, documents = random.Random(0), []
    for n in range(150):
        notice = list(templates[n % 6])
        for _ in range(n // 30):
            notice[rng.randrange(len(notice))] = "changed"
        documents.append(
            random_text(1000 + n, n).split()
            + notice
            + random_text(2000 + n, 20).split()
        )
    documents_df = make_documents_df(spark, enumerate(map(" ".join, documents)))
    actual = {}
    for row in find_notices(
        documents_df,
        [(f"made-up {n}", " ".join(words)) for n, words in enumerate(templates)],
    ).collect():
        actual[row.doc_id, row.template] = max(
            row.containment, actual.get((row.doc_id, row.template), 0)
        )
    containments = {
        (n, n % 6): max_containment(words, templates[n % 6])
        for n, words in enumerate(documents)
    }
    assert actual == {
        pair: containment
        for pair, containment in containments.items()
        if containment >= 0.8
    }
    assert 30 < len(actual) < 150


def test_empty_input_or_wordless_template_returns_no_notices(spark, no_documents):
    assert scan_licenses(no_documents).isEmpty()
    assert find_notices(
        make_documents_df(spark, [(1, "All rights reserved")]), [("wordless", "...")]
    ).isEmpty()


def test_raises_when_templates_exceed_broadcast_limit(no_documents):
    with pytest.raises(ValueError):
        find_notices(no_documents, [("MIT", "a notice")] * (MAX_TEMPLATES + 1))
