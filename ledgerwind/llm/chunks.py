"""Split text into chunks and encode each distinct chunk once. A chunk is typically a word with its leading space."""

from __future__ import annotations

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwind.llm import batches
from ledgerwind.llm.words import byte_class

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_VISIBLE_LEAD_BYTES = _VISIBLE_ASCII + bytes(
    lead for lead in range(0xC2, 0xF5) if lead not in _WHITESPACE_LEAD_BYTES
)
# Pairs of byte sets between which common pre-tokenization patterns always split, regardless of context.
_BOUNDARIES = [(_VISIBLE_ASCII, b" \n"), (string.ascii_letters.encode(), b".,;:!?")]
_CUTS_AFTER, _CUTS_BEFORE = (
    sum(
        byte_class(pair[side]).astype(np.uint8) << rule
        for rule, pair in enumerate(_BOUNDARIES)
    )
    for side in (0, 1)
)
_IS_VISIBLE_LEAD_BYTE = byte_class(_VISIBLE_LEAD_BYTES)


def chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text ``offsets`` plus word boundaries valid for any pattern that splits letters from non-letters."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _CUTS_AFTER.take(data[:-1]) & _CUTS_BEFORE.take(data[1:])
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_IS_VISIBLE_LEAD_BYTE.take(data[spaces + 1])]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkCache:
    """Encodes texts as sequences of numeric values, calling ``encode_chunks`` only on cache misses.

    ``encode_chunks`` takes an array of chunks and returns their concatenated values and the value count per chunk.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
        dtype: np.dtype,
    ) -> None:
        self._convert = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._numbers = np.zeros(0, dtype)
        self._offsets = np.zeros(1, np.int64)

    @property
    def size(self) -> int:
        """The cache size in bytes."""
        return self._chunks.nbytes + self._numbers.nbytes + self._offsets.nbytes

    def expand(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the concatenated values and each text's offset into them."""
        data, offsets = batches.flatten_bytes(texts)
        boundaries = chunk_offsets(data, offsets)
        chunks = batches.to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(chunks.dictionary)
        dict_indices = chunks.indices.to_numpy().astype(np.intp)
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[dict_indices]
        values = self._numbers[batches.concat_ranges(starts[dict_indices], lengths)]
        return (
            values,
            batches.lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _entries(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, inserting any that are missing."""
        matches = pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(new_chunks := distinct_chunks.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
                len(new_chunks)
            )
            values, lengths = self._convert(new_chunks.cast(pa.string()))
            self._chunks = pa.concat_arrays([self._chunks, new_chunks])
            self._numbers = np.concatenate(
                [self._numbers, values.astype(self._numbers.dtype)]
            )
            self._offsets = np.concatenate(
                [self._offsets, self._offsets[-1] + np.cumsum(lengths)]
            )
        return cache_indices
