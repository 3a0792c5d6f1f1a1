"""Language-agnostic, document-level statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwind.llm import batches, words
from ledgerwind.llm.corpus import select_clean_text

# Byte categories to count. Any other byte is counted as a symbol.
_BYTE_CATEGORIES = {
    "spaces": words.WHITE_SPACE,
    "plain": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".!?",
    "pauses": b",;:'\"()-",
}
_CATEGORY_NAMES = [*_BYTE_CATEGORIES, "symbols"]
_CATEGORY_BY_BYTE = np.select(
    list(map(words.byte_class, _BYTE_CATEGORIES.values())),
    range(len(_BYTE_CATEGORIES)),
    len(_BYTE_CATEGORIES),
)
# A trigram counts as repeated ("echoes") if it already occurred within this many words.
# The limit keeps the statistic independent of document length.
_REPEAT_WINDOW_WORDS = 200
# (numerator, denominator) pairs. Each statistic is the square root of the ratio, which stabilizes its variance.
STATISTICS = [
    ("capitals", "bytes"),
    ("digits", "bytes"),
    ("stops", "bytes"),
    ("pauses", "bytes"),
    ("symbols", "bytes"),
    ("spaces", "bytes"),
    ("short_words", "words"),
    ("long_words", "words"),
    ("symbol_words", "words"),
    ("doubled_words", "words"),
    ("echoes", "words"),
    ("texts", "words"),
]


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features``, one value in [0, 1] per entry in ``STATISTICS``. A zero denominator gives 1."""

    def compute_features(
        batch_iter: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = words.SpanHasher()
        for batch in batch_iter:
            totals = np.zeros((len(STATISTICS), 2, batch.num_rows))
            for rows, data, offsets in words.blocks(batch["text"]):
                counts = _compute_counts(data, offsets, hasher)
                totals[:, :, rows] += np.array(
                    [
                        [counts[numerator], counts[denominator]]
                        for numerator, denominator in STATISTICS
                    ]
                )
            ratios = np.where(
                totals[:, 1] > 0, totals[:, 0] / np.maximum(totals[:, 1], 1), 1
            )
            offsets = np.arange(batch.num_rows + 1) * len(STATISTICS)
            features = batches.to_list_array(
                np.sqrt(ratios.T, dtype=np.float32).ravel(), offsets
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "features": features})

    return select_clean_text(documents).mapInArrow(
        compute_features, "doc_id long, features array<float>"
    )


def _compute_counts(
    data: np.ndarray, offsets: np.ndarray, hasher: words.SpanHasher
) -> dict[str, np.ndarray]:
    sizes = np.diff(offsets)
    categories = _CATEGORY_BY_BYTE.take(data)
    bin_indices = (
        np.repeat(np.arange(len(sizes)) * len(_CATEGORY_NAMES), sizes) + categories
    )
    category_counts = np.bincount(
        bin_indices, minlength=len(sizes) * len(_CATEGORY_NAMES)
    ).reshape(len(sizes), -1)
    starts, ends = words.find_word_spans(
        categories != _CATEGORY_NAMES.index("spaces"), offsets
    )
    rows = batches.parent_indices(np.diff(np.searchsorted(starts, offsets)))
    hashes = hasher.load(data)(starts, ends)
    rows_by_metric = {
        "words": rows,
        "short_words": rows[ends - starts <= 3],
        "long_words": rows[ends - starts > 24],
        "symbol_words": rows[categories[starts] == _CATEGORY_NAMES.index("symbols")],
        "doubled_words": rows[1:][~batches.group_start_mask(rows, hashes)[1:]],
        "echoes": _find_repeated_trigram_rows(rows, hashes),
    }
    counts = {
        name: np.bincount(metric_rows, minlength=len(sizes))
        for name, metric_rows in rows_by_metric.items()
    }
    return (
        counts
        | dict(zip(_CATEGORY_NAMES, category_counts.T))
        | {"bytes": sizes, "texts": np.ones_like(sizes)}
    )


def _find_repeated_trigram_rows(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the row index of each word trigram already seen in the same text within ``_REPEAT_WINDOW_WORDS`` words."""
    positions = np.flatnonzero(rows[:-2] == rows[2:])
    keys = np.sort(
        words.hash_ngrams(hashes, 3).view(np.int64)[positions] >> 24 << 24 | positions
    )
    positions = keys & (1 << 24) - 1
    is_repeat = ~batches.group_start_mask(keys >> 24, rows[positions])[1:] & (
        np.diff(positions) <= _REPEAT_WINDOW_WORDS
    )
    return rows[positions[1:][is_repeat]]
