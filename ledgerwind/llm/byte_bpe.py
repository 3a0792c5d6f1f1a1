"""Byte-level BPE with merging and decoding implemented as Spark expressions over literal lookup tables.

Each task converts a block of documents into one row: the block's distinct words and, for each document, the
indices of its words. Higher-order functions apply the ranked merges once per distinct word and then reassemble
the documents. There is no shuffle, so frequent words cannot cause skew.

During merging, a word is a byte array with four bytes per token: the UTF-8 encoding of the character
U+10000 + id. A token pair is then a slice, and a merge is a ``replace``. Encoded words (decimal ids) are also
byte arrays, because ``transform`` copies every array or string it returns but does not copy binary values.
"""

from __future__ import annotations

import base64
import itertools
import json
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    concat,
    crc32,
    from_json,
    get,
    inline,
    least,
    lit,
    replace,
    sequence,
    struct,
    substring,
    transform,
    translate,
    when,
)

from ledgerwind.llm import batches
from ledgerwind.llm.chunks import ChunkCache
from ledgerwind.llm.corpus import select_clean_text
from ledgerwind.llm.frames import let

# Pre-tokenization pattern: splits a text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Most chunks are letters with an optional leading space, which SPLIT_PATTERN would not split.
_SINGLE_WORD_PATTERN = r"\A ?\pL+\z"
_FIRST_SYMBOL = 0x10000
_SYMBOL_BYTES = 4
_MAX_IDS = 1 << 20
# An extra trailing byte marks a word as fully merged, so the remaining fold iterations are cheap.
_FINISHED_MARKER = b"."
_BLOCK_SCHEMA = (
    "words array<binary>, documents array<struct<doc_id: long, words: array<int>>>"
)
_TYPICAL_WORD_TOKENS = 64
_DOCUMENT_FIELDS = ["doc_id", "words"]
_BATCH_BYTES = 2 << 20
_ROW_BYTES = 64


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(rank_file).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(
    documents: DataFrame, ranks: Mapping[bytes, int], block_bytes: int = 32 << 20
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each document's full text, without special tokens.

    Every row with a ``doc_id`` produces one row, so duplicates are preserved. Null or empty text yields no ids.
    ``block_bytes`` limits a block's memory use, excluding its last document; it does not affect the results.
    """

    def assemble_documents(encoded_words: Column) -> Column:
        def assemble_document(row: Column) -> Column:
            return struct(
                row["doc_id"].alias("doc_id"),
                _concat_pieces(encoded_words, row["words"], ",").alias("ids"),
            )

        return transform("documents", assemble_document)

    blocks = select_clean_text(documents).mapInArrow(
        partial(_iter_word_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    encoded_df = blocks.select(
        inline(let(transform("words", build_word_encoder(ranks)), assemble_documents))
    )
    return encoded_df.withColumn(
        "ids", from_json(concat(lit("["), "ids", lit("]")), "array<int>")
    )


def decode(ids: Column, ranks: Mapping[bytes, int]) -> Column:
    """Decode an array of token ids to bytes. A null array yields null; null and unknown ids are skipped."""
    base64_tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        base64_tokens[rank] = base64.b64encode(token).decode()
    return _concat_pieces(_large_literal(base64_tokens, "array<binary>"), ids, "")


def build_word_encoder(ranks: Mapping[bytes, int]) -> Callable[[Column], Column]:
    """Return a column function that encodes the bytes of a non-empty word as comma-separated decimal token ids."""
    merges, unreachable = _derive_merges(ranks)
    # Each value is the merged symbol followed by the pair it replaces, so the minimum is the merge to apply first.
    lookup_merge = _build_map_lookup(
        {
            _ids_to_symbols(*pair): _ids_to_symbols(rank, *pair)
            for pair, rank in merges.items()
        }
    )
    lookup_word = _build_map_lookup(
        {
            _ids_to_symbols(*_byte_ids(token, ranks)): _ids_to_symbols(ranks[token])
            for token in unreachable
        }
    )
    all_bytes = bytes(range(256))

    def merge_once(symbols: Column, _: Column) -> Column:
        def apply_merge(merge: Column) -> Column:
            pair = merge.substr(_SYMBOL_BYTES + 1, 2 * _SYMBOL_BYTES)
            symbol = merge.substr(1, _SYMBOL_BYTES)
            merged = replace(*(part.cast("string") for part in (symbols, pair, symbol)))
            return coalesce(
                merged.cast("binary"), concat(symbols, lit(_FINISHED_MARKER))
            )

        is_unfinished = F.length(symbols).bitwiseAND(_SYMBOL_BYTES - 1) == 0
        return when(
            is_unfinished,
            let(array_min(_map_slices(symbols, 2, lookup_merge)), apply_merge),
        ).otherwise(symbols)

    def encode_word(word: Column) -> Column:
        latin1_chars = F.decode(word, "ISO-8859-1")
        symbols = translate(
            latin1_chars,
            all_bytes.decode("latin-1"),
            _ids_to_symbols(*_byte_ids(all_bytes, ranks)),
        )
        symbols = symbols.cast("binary")
        if unreachable:
            symbols = let(symbols, lambda x: coalesce(lookup_word(x), x))
        steps = array_repeat(lit(0), least(F.length(word), lit(len(merges))))
        return aggregate(steps, symbols, merge_once, _symbols_to_id_list)

    return encode_word


def _concat_pieces(pieces: Column, indices: Column, separator: str) -> Column:
    """Concatenate the binary ``pieces`` at ``indices``. ``array_join`` needs strings but does not validate them."""
    selected = transform(indices, lambda index: get(pieces, index))
    return array_join(selected.cast("array<string>"), separator).cast("binary")


def _map_slices(
    symbols: Column, window_tokens: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window of ``window_tokens`` tokens. Offsets are precomputed for typical words."""
    window_bytes = window_tokens * _SYMBOL_BYTES
    length = F.length(symbols)
    starts_by_length = [
        list(range(1, max(n - window_bytes + 2, 2), _SYMBOL_BYTES))
        for n in range(_TYPICAL_WORD_TOKENS * _SYMBOL_BYTES)
    ]
    fallback_starts = sequence(lit(1), length - (window_bytes - 1), lit(_SYMBOL_BYTES))
    starts = coalesce(
        get(_large_literal(starts_by_length, "array<array<int>>"), length),
        fallback_starts,
    )
    return transform(
        starts, lambda start: func(substring(symbols, start, window_bytes))
    )


def _symbols_to_id_list(symbols: Column) -> Column:
    ids = _map_slices(
        symbols,
        1,
        lambda symbol: (F.ascii(symbol.cast("string")) - _FIRST_SYMBOL).cast("string"),
    )
    return array_join(ids, ",").cast("binary")


def _ids_to_symbols(*ids: int) -> str:
    return "".join(chr(_FIRST_SYMBOL + token_id) for token_id in ids)


def _byte_ids(token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    return [ranks[token[i : i + 1]] for i in range(len(token))]


def _derive_merges(
    ranks: Mapping[bytes, int],
) -> tuple[dict[tuple[int, int], int], list[bytes]]:
    """Return the merge table (id pair to merged id) and the tokens that can only match as whole words.

    A token's bytes merge the same way inside any word as they do in isolation, so each token has a single pair.
    """
    if max(ranks.values(), default=0) >= _MAX_IDS or any(
        bytes([byte]) not in ranks for byte in range(256)
    ):
        raise ValueError(
            f"A vocabulary needs a token for every byte, and ranks below {_MAX_IDS}."
        )
    merges, unreachable = {}, []
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            pair_ranks = [
                ranks.get(left + right, _MAX_IDS)
                for left, right in itertools.pairwise(parts)
            ]
            if (min_rank := min(pair_ranks)) == _MAX_IDS:
                unreachable.append(token)
                break
            i = pair_ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            # Replacing all occurrences of a pair at once is correct only if it never enables a lower-ranked merge.
            if any(len(part) > 1 and ranks[part] > rank for part in parts):
                raise ValueError(
                    f"The ranks are not an order of merges: {token!r} comes before one of its parts."
                )
            merges[ranks[parts[0]], ranks[parts[1]]] = rank
    return merges, unreachable


def _large_literal(value: list, schema: str) -> Column:
    """Build a large constant that the optimizer folds into one literal; ``lit`` would create a node per element."""
    return from_json(
        lit(json.dumps(value, ensure_ascii=False, separators=",:")), schema
    )


def _build_map_lookup(entries: Mapping[str, str]) -> Callable[[Column], Column]:
    """Build a binary-to-binary lookup. Spark scans maps linearly, so entries are hashed into many small buckets."""
    num_buckets = 1 << (2 * len(entries)).bit_length()
    buckets = [{} for _ in range(num_buckets)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % num_buckets][key] = value
    # Most buckets are null, which short-circuits the lookup for most missing keys.
    sparse_buckets = [bucket or None for bucket in buckets]
    table = _large_literal(sparse_buckets, "array<map<string, string>>").cast(
        "array<map<binary, binary>>"
    )
    return lambda key: table[crc32(key).bitwiseAND(num_buckets - 1)][key]


class _WordBlock:
    """A block of documents, dictionary-encoded by word. Words are stored in Arrow, using a tenth of a dict's memory."""

    def __init__(self) -> None:
        self._words = [pa.array([], pa.string())]
        self._cache = ChunkCache(
            partial(_append_words, self._words), np.dtype(np.int32)
        )
        # Per batch: document ids, word indices into ``_words``, and each document's offset into those indices.
        self.documents: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    @property
    def size(self) -> int:
        return self._cache.size + sum(
            _ROW_BYTES * len(doc_ids) + indices.nbytes
            for doc_ids, indices, _ in self.documents
        )

    def add(self, batch: pa.RecordBatch) -> None:
        self.documents.append(
            (batch["doc_id"].to_numpy().copy(), *self._cache.expand(batch["text"]))
        )

    def to_row(self) -> pa.RecordBatch:
        words = pa.concat_arrays(self._words).cast(pa.binary()).dictionary_encode()
        documents = pa.concat_arrays(
            pa.StructArray.from_arrays(
                [doc_ids, batches.to_list_array(words.indices.take(indices), offsets)],
                _DOCUMENT_FIELDS,
            )
            for doc_ids, indices, offsets in self.documents
        )
        columns = {"words": words.dictionary, "documents": documents}
        return pa.record_batch(
            {
                name: batches.to_list_array(items, [0, len(items)])
                for name, items in columns.items()
            }
        )


def _append_words(
    listed: list[pa.Array], chunks: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Append the words in ``chunks`` to ``listed``. Return their indices and the word count of each chunk."""
    needs_split = ~pc.match_substring_regex(chunks, _SINGLE_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )
    matches = map(
        regex.compile(SPLIT_PATTERN).findall,
        chunks.filter(needs_split).to_numpy(zero_copy_only=False),
    )
    split_words = pa.array(matches, pa.list_(pa.string()))
    counts = np.ones(len(chunks), np.int64)
    counts[needs_split] = split_words.value_lengths().to_numpy()
    indices = np.empty(counts.sum(), np.int32)
    indices[np.argsort(np.repeat(needs_split, counts), kind="stable")] = sum(
        map(len, listed)
    ) + np.arange(len(indices))
    listed.extend([chunks.filter(~needs_split), split_words.flatten()])
    return indices, counts


def _iter_word_blocks(
    batch_iter: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    block = _WordBlock()
    for batch in batches.limit_batch_bytes(
        batch_iter, "text", min(_BATCH_BYTES, block_bytes)
    ):
        block.add(batch)
        if block.size >= block_bytes:
            yield block.to_row()
            block = _WordBlock()
    if block.documents:
        yield block.to_row()
