"""Tokenize text with a ``tokenizers`` tokenizer file, many times faster than encoding whole texts."""

from __future__ import annotations

import itertools
import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerwind.llm import batches
from ledgerwind.llm.chunks import ChunkCache

# Output format of token ids: unsigned little-endian 32-bit integers in a binary column.
ID_DTYPE = np.dtype("<u4")
# Pre-tokenizer regex of tokenizers that mark word ends and drop whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers whose effect never crosses a word boundary.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# A space followed by visible characters whose byte length those normalizers preserve: Latin-1, Cyrillic and Han.
_SIMPLE_CHUNK_PATTERN = r"\A [!-~À-ÿЀ-џ一-龥]+\z"
_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 256


class DocumentEncoder:
    """Encodes each text to the same ids as the library does without special tokens, then appends ``end_id``.

    Special token strings inside a text are treated as ordinary text. The tokenizer file is read on the driver and
    serialized with the tasks. Ids use ``dtype``, the narrowest type that fits them, which halves most shuffles.
    """

    def __init__(self, tokenizer_file: str, end_id: int) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.end_id = end_id
        self.id_count = max(end_id, *self._tokenizer().get_vocab().values()) + 1
        self.dtype = np.dtype("<u2") if self.id_count <= 1 << 16 else ID_DTYPE
        self._by_chunk = _supports_chunked_encoding(json.loads(self._definition))

    def encode(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id``, the concatenated token ids of ``text`` and the row offsets for each size-limited batch."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, cache = self._tokenizer(), None
        for batch in batches.limit_batch_bytes(record_batches, "text", _BATCH_BYTES):
            if self._by_chunk:
                if cache is None or cache.size > _CACHE_BYTES:
                    cache = ChunkCache(_BatchChunkEncoder(tokenizer), self.dtype)
                ids, offsets = cache.expand(batch["text"])
            else:
                ids, lengths = _encode_separately(tokenizer, batch["text"].to_pylist())
                ids = ids.astype(self.dtype)
                offsets = batches.lengths_to_offsets(lengths)
            yield batch["doc_id"], np.insert(
                ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _BatchChunkEncoder:
    """Encodes simple chunks as one text, which is twice as fast, then splits the ids using token byte lengths."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._drops_spaces = not tokenizer.encode(" ", add_special_tokens=False).ids
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        self._spelled = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._spelled[list(vocabulary.values())] = [
            len(token.removesuffix(word_suffix)) for token in vocabulary
        ]

    def __call__(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_simple = pc.match_substring_regex(chunks, _SIMPLE_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        complex_encoded = _encode_separately(
            self._tokenizer, chunks.filter(~is_simple).to_pylist()
        )
        ids, lengths = map(
            np.concatenate,
            zip(complex_encoded, self._encode_together(chunks.filter(is_simple))),
        )
        order = (
            np.where(
                is_simple,
                np.count_nonzero(~is_simple) + np.cumsum(is_simple),
                np.cumsum(~is_simple),
            )
            - 1
        )
        return (
            ids[
                batches.concat_ranges(
                    batches.lengths_to_offsets(lengths)[order], lengths[order]
                )
            ],
            lengths[order],
        )

    def _encode_together(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = batches.flatten_bytes(chunks)
        texts = batches.to_binary_array(
            data, np.append(offsets[::_CHUNKS_PER_CALL], len(data))
        ).cast(pa.string())
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            np.uint32,
        )
        token_offsets = batches.lengths_to_offsets(self._spelled[ids])
        chunk_offsets = offsets - self._drops_spaces * np.arange(len(offsets))
        bounds = np.searchsorted(token_offsets, chunk_offsets)
        if bounds[-1] == len(ids) and np.array_equal(
            token_offsets[bounds], chunk_offsets
        ):
            return ids, np.diff(bounds)
        return _encode_separately(self._tokenizer, chunks.to_pylist())


def _encode_separately(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.zeros(0, np.uint32)]
    lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(texts), _CHUNKS_PER_CALL):
        batch = texts[start : start + _CHUNKS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        lengths.append(
            np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(batch))
        )
    return np.concatenate(ids), np.concatenate(lengths)


def _supports_chunked_encoding(config: dict) -> bool:
    """Return whether chunked encoding is known to match whole-text encoding. Other tokenizers encode whole texts."""
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if not all(token["special"] for token in config["added_tokens"]):
        return False
    if pre_tokenizer.get("type") == "ByteLevel":
        return (
            normalizer is None
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    steps = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return pre_tokenizer.get("pretokenizers", [pre_tokenizer])[:1] == [
        word_split
    ] and all(s in _LOCAL_NORMALIZERS for s in steps)
