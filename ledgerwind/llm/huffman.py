"""A canonical, length-limited Huffman code for token ids, vectorized across sequences."""

from __future__ import annotations

from functools import cached_property
from typing import NamedTuple

import numpy as np

from ledgerwind.llm.batches import (
    group_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Return the code lengths of an optimal prefix code limited to ``max_bits`` bits, using package-merge.

    See Larmore and Hirschberg, "A Fast Algorithm for Optimal Length-Limited Huffman Codes" (1990).
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"max_bits must be from 1 to {MAX_CODE_BITS}, and enough for {len(counts)} ids"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order]
    packages = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        merge_order = np.argsort(items, kind="stable")
        leaf_masks.append(merge_order < len(leaves))
        packages = items[merge_order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.int64)
    num_selected = 2 * len(counts) - 2
    for is_leaf in reversed(leaf_masks):
        num_selected_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[order[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class EncodedSequences(NamedTuple):
    """Concatenated Huffman-encoded id sequences. Each sequence starts on a byte boundary."""

    data: np.ndarray
    byte_offsets: np.ndarray
    # Bit offset of each block of ids, relative to the start of its sequence.
    checkpoints: np.ndarray
    blocks: np.ndarray


class HuffmanCode:
    """A canonical Huffman code for the given lengths. Codes are assigned in (length, id) order and written MSB first."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_tokens: int) -> None:
        order = np.lexsort((ids, lengths))
        self._ids = ids[order]
        self._lengths = lengths[order].astype(np.int64)
        self.block_tokens = block_tokens
        self._longest = int(lengths.max(initial=1))
        # Number of maximum-length bit strings (decoding table entries) that have each code as a prefix.
        self._shares = 1 << self._longest - self._lengths

    @cached_property
    def _codes(self) -> tuple[np.ndarray, np.ndarray]:
        """The encoding table, indexed by id: the code, left-aligned in 64 bits, and its length."""
        size = self._ids.max(initial=0) + 1
        codes = np.zeros(size, np.uint64)
        lengths = np.zeros(size, np.int64)
        codes[self._ids] = lengths_to_offsets(self._shares)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)
        lengths[self._ids] = self._lengths
        return codes, lengths

    @cached_property
    def _table(self) -> tuple[np.ndarray, np.ndarray]:
        """The decoding table, indexed by the next bits of the stream: the matching id and its code length."""
        return np.repeat(np.uint32(self._ids), self._shares), np.repeat(
            np.uint8(self._lengths), self._shares
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> EncodedSequences:
        """Encode the sequences that start at ``offsets`` in ``ids``. Every id must have a code."""
        codes, lengths = (column.take(ids) for column in self._codes)
        counts = np.diff(offsets)
        bit_offsets = lengths_to_offsets(lengths)
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        bit_positions = bit_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - bit_offsets[offsets[:-1]], counts
        )
        # A code spans at most two consecutive 32-bit words.
        word_indices = bit_positions >> 5
        group_starts = np.flatnonzero(group_start_mask(word_indices))
        word_pairs = np.bitwise_or.reduceat(
            codes >> (bit_positions & 31).view(np.uint64), group_starts
        )
        stream = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        stream[word_indices[group_starts]] = word_pairs >> np.uint64(32)
        stream[word_indices[group_starts] + 1] |= word_pairs.astype(np.uint32)
        block_counts, block_starts, _ = self._blocks(counts)
        checkpoints = bit_offsets[block_starts] - np.repeat(
            bit_offsets[offsets[:-1]], block_counts
        )
        return EncodedSequences(
            stream.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
            block_counts,
        )

    def decode(self, encoded: EncodedSequences, counts: np.ndarray) -> np.ndarray:
        """Decode sequences of ``counts`` ids each. All blocks are decoded in lockstep, with one table lookup per id."""
        table_ids, table_lengths = self._table
        padded = np.append(encoded.data, np.zeros(4, np.uint8))
        lookahead = np.ndarray(len(encoded.data), ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        block_counts, starts, sizes = self._blocks(counts)
        longest_first = np.argsort(-sizes, kind="stable")
        bit_positions = (
            encoded.checkpoints + 8 * np.repeat(encoded.byte_offsets[:-1], block_counts)
        )[longest_first]
        starts = starts[longest_first]
        ids = np.empty(counts.sum(), np.uint32)
        for step, num_active in enumerate(
            np.searchsorted(-sizes[longest_first], -np.arange(sizes.max(initial=0)))
        ):
            bit_positions = bit_positions[:num_active]
            window = (
                lookahead[bit_positions >> 3]
                >> 32 - self._longest - (bit_positions & 7)
                & (1 << self._longest) - 1
            )
            ids[step:][starts[:num_active]] = table_ids[window]
            bit_positions += table_lengths[window]
        return ids

    def _blocks(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block count of each sequence, and the start index and size of each block."""
        block_counts = -(-counts // self.block_tokens)
        offsets = lengths_to_offsets(counts)
        sequence_indices = parent_indices(block_counts)
        starts = (
            offsets[sequence_indices]
            + concat_ranges(np.zeros_like(block_counts), block_counts)
            * self.block_tokens
        )
        return (
            block_counts,
            starts,
            np.minimum(self.block_tokens, offsets[sequence_indices + 1] - starts),
        )
