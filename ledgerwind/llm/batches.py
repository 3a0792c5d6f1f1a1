"""Helpers for the Arrow batches that tasks see: flat views of their columns, and portions of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts if they are laid end to end, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For items laid end to end, the number of the item that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, followed by the number of rows."""
    return np.append(np.flatnonzero(group_start_mask(*columns)), len(columns[0]))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and the offsets of its values. No bytes are copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a list column end to end, and the length of each list."""
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        pc.list_value_length(lists).to_numpy(),
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of the bytes of ``values``, cut at the elements that ``offsets`` names."""
    buffers = [
        None,
        pa.py_buffer(offsets * np.int64(values.itemsize)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A list column of ``values``, cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into (first, stop) ranges that weigh at most ``limit``. A heavier item stands alone."""
    totals, first = lengths_to_offsets(weights), 0
    while first < len(weights):
        stop = max(
            first + 1, int(np.searchsorted(totals, totals[first] + limit, "right")) - 1
        )
        yield first, stop
        first = stop


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold one row, or at most ``max_bytes`` of a text or binary column."""
    for batch in batches:
        for first, stop in split_by_weight(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch.slice(first, stop - first)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches that are sorted by numeric ``keys`` so that no group is split; add the groups' offsets."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if held is None else pa.concat_batches([held, batch])
        offsets = group_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
        held = batch.slice(offsets[-1])
    if held is not None:
        yield held, np.array([0, held.num_rows])
