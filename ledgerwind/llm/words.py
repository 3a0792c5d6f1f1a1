"""Vectorized word splitting and hashing over the flattened UTF-8 bytes of many texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerwind.llm.batches import flatten_bytes, split_by_weight

# ASCII whitespace characters.
WHITE_SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 18
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_WHITESPACE_PATTERN = re.compile(rb"\s")


def byte_class(members: bytes) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


class SpanHasher:
    """Computes 64-bit polynomial hashes of byte spans, in constant time per span after one prefix sum."""

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, data: np.ndarray) -> SpanHasher:
        """Precompute prefix sums for ``data``, the buffer that subsequent spans index into."""
        if len(data) >= len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(data) * 5 // 4 + 1, factor, np.uint64))
                for factor in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
            )
            self._powers *= np.uint64(_HASH_MULTIPLIER)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=self._sums[1:])
        return self

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash for each sliding window of ``width`` consecutive ``hashes``."""
    count = max(0, len(hashes) - width + 1)
    combined = np.zeros(count, np.uint64)
    for shift in range(width):
        combined = (
            (combined ^ (combined >> np.uint64(29))) + hashes[shift : shift + count]
        ) * np.uint64(_HASH_MULTIPLIER)
    return combined


def find_word_spans(
    word_mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of word bytes in ``word_mask``. Words never cross any of the ``offsets``."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(word_mask & ~continues_word[:-1]),
        np.flatnonzero(word_mask & ~continues_word[1:]) + 1,
    )


def split_text_blocks(
    text: bytes | np.ndarray, overlap: int = 0
) -> Iterator[bytes | np.ndarray]:
    """Split a text at whitespace into blocks of about ``BLOCK_BYTES``, overlapping by about ``overlap`` bytes."""

    def find_next_whitespace(position: int) -> int:
        return (
            match.start()
            if (match := _WHITESPACE_PATTERN.search(text, position))
            else len(text)
        )

    start = 0
    while start < len(text):
        end = find_next_whitespace(start + BLOCK_BYTES)
        yield text[start : find_next_whitespace(end + overlap)]
        start = end


def blocks(
    texts: pa.Array, overlap: int = 0
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice, bytes and offsets for each block of about ``BLOCK_BYTES``.

    A longer text is yielded on its own, in the blocks produced by ``split_text_blocks``.
    """
    data, offsets = flatten_bytes(texts)
    for start, stop in split_by_weight(np.diff(offsets), BLOCK_BYTES):
        batch_bytes = data[offsets[start] : offsets[stop]]
        for block in split_text_blocks(batch_bytes, overlap):
            yield slice(start, stop), block, np.minimum(
                offsets[start : stop + 1] - offsets[start], len(block)
            )
