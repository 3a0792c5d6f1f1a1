"""Exact substring deduplication using a depth-limited radix sort of all suffixes.

Suffixes are compared on their first ``window`` bytes only. Each pass splits the groups that are still tied by
their next digit and marks suffixes in singleton groups as unique. The suffixes that remain at the end are
exactly the start positions of repeated windows.

Shuffling every suffix would move many times the size of the corpus, so the most significant digit is the
window's *anchor* (a minimizer): the minimum hash over its substrings of half its length. Equal windows have equal
anchors, and adjacent suffixes usually share an anchor, so they are shuffled together as a single *run*.

1. Spark buckets the runs by anchor, without their bytes. A run that is alone in its bucket is marked unique.
2. The remaining runs are joined with their bytes and deduplicated. Buckets still too large for one task are
   repartitioned by the anchors of progressively longer substrings, up to the whole window.
3. Each task sorts the suffixes in its buckets by their bytes, five bytes per pass.

Hashes are only used to prove that windows differ. Equality is always checked on the bytes, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from ledgerwind.frames import union_batches
from ledgerwind.llm import batches
from ledgerwind.llm.corpus import drop_null_doc_ids, text_or_empty
from ledgerwind.llm.frames import (
    TempTables,
    let,
    salted_join,
    materialize_table,
    unique_column_name,
)
from ledgerwind.llm.words import SpanHasher

# ``variant`` is a hash of the text, used to distinguish different texts that share a ``doc_id``.
_DOCUMENT_KEYS = ["doc_id", "variant"]
_SUFFIX_RANGE_SCHEMA = "doc_id long, variant int, start int, stop int"
_DIGIT_BYTES = 5
_TILE_SIZE = 1 << 15
_MAX_RUN_LENGTH = 4096
_BATCH_BYTES = 1 << 19


def remove_repeated_spans(
    documents: DataFrame, window: int = 200, max_bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once in the corpus.

    All occurrences are removed, within and across documents, including overlapping ones. Matches are computed on
    the original input and never cross document boundaries. ``max_bucket_bytes`` limits how much a task sorts at
    once; it does not affect the result.

    Duplicate rows count as repeats. Returns every row with a non-null ``doc_id``, with these columns added or replaced:

    - ``n_bytes``: the UTF-8 length of the original text; null text is treated as empty.
    - ``removed_spans``: the maximal removed byte ranges, as ``start`` and exclusive ``stop``.
    - ``kept_bytes``: the remaining bytes, concatenated.
    - ``text``: the remaining text, excluding any partially removed characters.
    """
    if window < 1:
        raise ValueError("window must be positive")
    data = text_or_empty().cast("binary")
    edges_col = unique_column_name()
    spans_col = unique_column_name()
    join_keys = [col("doc_id").cast("long"), F.hash(text_or_empty())]
    doc_bytes = (
        drop_null_doc_ids(documents)
        .select(*join_keys, data)
        .toDF(*_DOCUMENT_KEYS, "data")
    )
    edges = _find_unique_suffix_edges(doc_bytes, window, max_bucket_bytes).toDF(
        f"{edges_col}_id", f"{edges_col}_variant", edges_col
    )
    join_condition = (join_keys[0] == col(f"{edges_col}_id")) & (
        join_keys[1] == col(f"{edges_col}_variant")
    )
    output_columns = {
        "n_bytes": octet_length(text_or_empty()).cast("long"),
        "removed_spans": col(spans_col),
        "kept_bytes": let(
            data, lambda text_bytes: _remove_spans(text_bytes, col(spans_col))
        ).cast("binary"),
        "text": let(
            data,
            lambda text_bytes: _remove_spans(
                text_bytes, _align_to_char_boundaries(text_bytes, col(spans_col))
            ),
        ),
    }
    return (
        drop_null_doc_ids(documents)
        .join(edges.hint("shuffle_hash"), join_condition, "left")
        .withColumn(
            spans_col,
            _covered_spans(
                _unresolved_suffix_ranges(
                    col(edges_col), octet_length(text_or_empty()), window
                ),
                window,
            ),
        )
        .withColumns(output_columns)
        .drop(*edges.columns, spans_col)
    )


def _find_unique_suffix_edges(
    doc_bytes: DataFrame, window: int, max_bucket_bytes: int
) -> DataFrame:
    """Return, per document, the sorted ``edges`` (endpoints) of the suffix ranges whose windows occur only once."""
    slack = window // 2
    doc_bytes = doc_bytes.filter(length("data") >= window).withColumns(
        {"start": lit(0), "copies": lit(1)}
    )
    with TempTables() as temp_tables:
        unique_by_anchor = temp_tables.store(
            _collect_range_edges(_find_unique_by_anchor(doc_bytes, window, slack))
        )
        passages = temp_tables.store(
            _extract_unresolved_passages(doc_bytes, unique_by_anchor, window)
        )
        bounded_dfs = []
        runs = temp_tables.advance(passages, _deduplicate_runs(passages, window, slack))
        while (
            slack
            and not (
                oversized := temp_tables.store(
                    _find_oversized_buckets(runs, max_bucket_bytes)
                )
            ).isEmpty()
        ):
            flagged = salted_join(runs, oversized, ["anchor"], "data", "left")
            bounded_dfs.append(flagged.filter(col("size").isNull()).drop("size"))
            slack //= 12
            runs = temp_tables.store(
                _deduplicate_runs(
                    flagged.filter(col("size").isNotNull()), window, slack
                )
            )
        unique_by_bytes = _collect_range_edges(
            _find_unique_by_bytes(union_batches([*bounded_dfs, runs]), window)
        )
        all_edges = (
            unique_by_anchor.unionByName(unique_by_bytes)
            .groupBy(*_DOCUMENT_KEYS)
            .agg(flatten(collect_list("edges")))
        )
        return materialize_table(
            all_edges.toDF(*_DOCUMENT_KEYS, "edges"), "lone-suffixes"
        )


def _find_unique_by_anchor(doc_bytes: DataFrame, window: int, slack: int) -> DataFrame:
    """Return runs whose anchor occurs once. Windows within such a run also differ, as each has it at a different offset."""
    location_aggs = (
        F.max(name).alias(name) for name in [*_DOCUMENT_KEYS, "start", "stop"]
    )
    runs = _split_into_runs(doc_bytes, window, slack, with_bytes=False)
    return (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("occurrences"), *location_aggs)
        .filter("occurrences = 1")
    )


def _extract_unresolved_passages(
    doc_bytes: DataFrame, unique_edges: DataFrame, window: int
) -> DataFrame:
    """Extract the bytes of each suffix range that is not yet known to be unique."""

    def extract_passage(data: Column, suffix_range: Column) -> Column:
        size = suffix_range["stop"] - suffix_range["start"] + window - 1
        return struct(
            suffix_range["start"].alias("start"),
            substring(data, suffix_range["start"] + 1, size).alias("data"),
        )

    unresolved = _unresolved_suffix_ranges(col("edges"), length("data"), window)
    passages = let(
        col("data"),
        lambda data: transform(
            unresolved, lambda suffix_range: extract_passage(data, suffix_range)
        ),
    )
    joined = doc_bytes.join(unique_edges.hint("shuffle_hash"), _DOCUMENT_KEYS, "left")
    return joined.select(*_DOCUMENT_KEYS, "copies", inline(passages))


def _deduplicate_runs(passages: DataFrame, window: int, slack: int) -> DataFrame:
    """Return distinct runs with their bytes. The location columns are only valid, and only needed, when ``copies`` is 1."""
    location_aggs = (F.max(name).alias(name) for name in [*_DOCUMENT_KEYS, "start"])
    runs = _split_into_runs(passages, window, slack, with_bytes=True)
    return runs.groupBy("anchor", "data").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"), *location_aggs
    )


def _find_oversized_buckets(runs: DataFrame, max_bytes: int) -> DataFrame:
    return (
        runs.groupBy("anchor")
        .agg(F.sum(length("data")).alias("size"))
        .filter(col("size") > max_bytes)
    )


def _split_into_runs(
    passages: DataFrame, window: int, slack: int, with_bytes: bool
) -> DataFrame:
    """Split passages into runs of suffixes that share an anchor, computed over substrings of ``window - slack`` bytes."""

    def split_batches(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches.limit_batch_bytes(batch_iter, "data", _BATCH_BYTES):
            data, offsets = batches.flatten_bytes(batch["data"])
            rows, starts, stops, anchors, occurrences = _compute_runs(
                data, offsets, window, slack, hasher
            )
            shift = batch["start"].to_numpy()[rows] - offsets[rows]
            runs = {name: batch[name].take(rows) for name in _DOCUMENT_KEYS}
            runs |= {
                "start": np.int32(starts + shift),
                "stop": np.int32(stops + shift),
                "anchor": anchors,
            }
            if with_bytes:
                view, ends = memoryview(data), stops + window - 1
                run_bytes = [
                    view[start:end]
                    for start, end in zip(starts.tolist(), ends.tolist())
                ]
                runs |= {
                    "copies": batch["copies"].take(rows),
                    "data": pa.array(run_bytes, pa.binary()),
                }
            else:
                runs["occurrences"] = np.int32(occurrences)
            yield pa.record_batch(runs)

    schema = f"{_SUFFIX_RANGE_SCHEMA}, anchor long, {'copies int, data binary' if with_bytes else 'occurrences int'}"
    return passages.select(*_DOCUMENT_KEYS, "start", "copies", "data").mapInArrow(
        split_batches, schema
    )


def _compute_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, slack: int, hasher: SpanHasher
) -> tuple:
    """Return the row, start, stop, anchor and anchor occurrence count of each run in the concatenated texts."""
    change_points, anchor_positions, anchors = _find_anchor_changes(
        data, window, slack, hasher
    )
    split_points = np.sort(np.concatenate([change_points, offsets[:-1]]))
    rows = np.searchsorted(offsets, split_points, "right") - 1
    stops = np.minimum(
        np.append(split_points[1:], len(data)), offsets[rows + 1] - window + 1
    )
    is_nonempty = split_points < stops
    rows = rows[is_nonempty]
    starts = split_points[is_nonempty]
    stops = stops[is_nonempty]
    change_indices = np.searchsorted(change_points, starts, "right") - 1
    anchor_positions = anchor_positions[change_indices]
    anchors = anchors[change_indices]
    # In periodic text the same anchor recurs every few bytes, so merge those ranges into longer runs.
    segment_ids = (starts - offsets[rows]) // _MAX_RUN_LENGTH
    run_offsets = batches.group_offsets(rows, anchors, segment_ids)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    occurrences = np.add.reduceat(
        batches.group_start_mask(rows, anchor_positions, segment_ids),
        first,
        dtype=np.int64,
    )
    return (
        rows[first],
        starts[first],
        stops[last],
        anchors[first].view(np.int64),
        occurrences,
    )


def _find_anchor_changes(
    data: np.ndarray, window: int, slack: int, hasher: SpanHasher
) -> list[np.ndarray]:
    """Return the suffixes where the anchor may change, with its new position and hash. Ties go to the leftmost hash."""
    positions = np.arange(_TILE_SIZE + slack, dtype=np.uint64)
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    tile_results = []
    for tile_start in range(0, len(data) - window + 1, _TILE_SIZE):
        tile = data[tile_start : tile_start + _TILE_SIZE + window - 1]
        hashes = hasher.load(tile)(
            slice(len(tile) - window + slack + 1), slice(window - slack, None)
        )
        rolling_min = hashes & ~position_mask | positions[: len(hashes)]
        lookahead = 0
        while lookahead < slack:
            step = min(lookahead + 1, slack - lookahead)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            lookahead = lookahead + step
        change_points = np.flatnonzero(batches.group_start_mask(rolling_min))
        anchor_positions = (rolling_min[change_points] & position_mask).astype(np.int64)
        tile_results.append(
            (
                change_points + tile_start,
                anchor_positions + tile_start,
                hashes[anchor_positions],
            )
        )
    return [np.concatenate(column) for column in zip(*tile_results)]


def _find_unique_by_bytes(runs: DataFrame, window: int) -> DataFrame:
    """Sort the suffixes in each bucket and return the ranges of those whose window is unique."""

    def sort_buckets(batch_iter: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bucket_offsets in batches.rebatch_by_group(batch_iter, "anchor"):
            # Skip buckets in which every run is duplicated, since they cannot contain a unique suffix.
            needs_sort = (
                np.minimum.reduceat(batch["copies"].to_numpy(), bucket_offsets[:-1])
                == 1
            )
            batch = batch.filter(np.repeat(needs_sort, np.diff(bucket_offsets)))
            bucket_offsets = batches.lengths_to_offsets(
                np.diff(bucket_offsets)[needs_sort]
            )
            for start, stop in batches.split_by_weight(
                np.diff(batches.flatten_bytes(batch["data"])[1][bucket_offsets]),
                _BATCH_BYTES,
            ):
                yield _find_unique_ranges(
                    batch.slice(
                        bucket_offsets[start],
                        bucket_offsets[stop] - bucket_offsets[start],
                    ),
                    window,
                )

    return (
        runs.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(sort_buckets, _SUFFIX_RANGE_SCHEMA)
    )


def _find_unique_ranges(runs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = batches.flatten_bytes(runs["data"])
    suffix_counts = np.diff(offsets) - window + 1
    bucket_ids = np.repeat(
        np.cumsum(batches.group_start_mask(runs["anchor"].to_numpy())), suffix_counts
    )
    unique_suffixes = _radix_sort_singletons(
        data, batches.concat_ranges(offsets[:-1], suffix_counts), bucket_ids, window
    )
    rows = np.searchsorted(offsets, unique_suffixes, "right") - 1
    is_single_copy = runs["copies"].to_numpy()[rows] == 1
    unique_suffixes, rows = unique_suffixes[is_single_copy], rows[is_single_copy]
    range_offsets = batches.group_offsets(
        rows, unique_suffixes - np.arange(len(unique_suffixes))
    )
    rows = rows[range_offsets[:-1]]
    starts = (
        unique_suffixes[range_offsets[:-1]]
        - offsets[rows]
        + runs["start"].to_numpy()[rows]
    )
    key_columns = {name: runs[name].take(rows) for name in _DOCUMENT_KEYS}
    return pa.record_batch(
        key_columns
        | {"start": np.int32(starts), "stop": np.int32(starts + np.diff(range_offsets))}
    )


def _radix_sort_singletons(
    data: np.ndarray, suffixes: np.ndarray, group_ids: np.ndarray, depth: int
) -> np.ndarray:
    """MSD radix sort grouped suffixes on their first ``depth`` bytes and return those that end up in singleton groups."""
    uint64_view = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    digits = (uint64_view >> np.uint64(64 - 8 * _DIGIT_BYTES)).astype(np.int64)
    is_unique = np.zeros(len(data), bool)
    for byte_offset in range(0, depth, _DIGIT_BYTES):
        keys = (
            group_ids << 8 * _DIGIT_BYTES | digits[byte_offset:][suffixes]
        ) >> 8 * max(0, byte_offset + _DIGIT_BYTES - depth)
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        is_group_start = batches.group_start_mask(keys[order])
        is_singleton = is_group_start & np.roll(is_group_start, -1)
        is_unique[suffixes[is_singleton]] = True
        suffixes = suffixes[~is_singleton]
        group_ids = np.cumsum(is_group_start[~is_singleton])
    return np.flatnonzero(is_unique)


def _collect_range_edges(suffix_ranges: DataFrame) -> DataFrame:
    """Collect the sorted endpoints of each document's disjoint ranges, dropping those shared by adjacent ranges."""

    def drop_shared_edges(edges: Column) -> Column:
        def differs_from_neighbors(edge: Column, index: Column) -> Column:
            return ~edge.eqNullSafe(get(edges, index - 1)) & ~edge.eqNullSafe(
                get(edges, index + 1)
            )

        return F.filter(edges, differs_from_neighbors)

    edges = sort_array(concat(collect_list("start"), collect_list("stop")))
    by_document = (
        suffix_ranges.select(*_DOCUMENT_KEYS, "start", "stop")
        .repartition(*_DOCUMENT_KEYS)
        .groupBy(*_DOCUMENT_KEYS)
    )
    return by_document.agg(let(edges, drop_shared_edges).alias("edges"))


def _span(start: Column, stop: Column) -> Column:
    return struct(start.alias("start"), stop.alias("stop"))


def _unresolved_suffix_ranges(
    unique_edges: Column, size: Column, window: int
) -> Column:
    """Return the complement of a document's unique suffix ranges."""

    def edges_to_ranges(edges: Column) -> Column:
        ranges = transform(
            sequence(lit(1), F.size(edges), lit(2)),
            lambda i: _span(edges[i - 1], edges[i]),
        )
        return F.filter(
            ranges, lambda suffix_range: suffix_range["start"] < suffix_range["stop"]
        )

    outer_edges = array(lit(0), greatest(size - window + 1, lit(0)))
    return let(
        sort_array(concat(outer_edges, coalesce(unique_edges, array()))),
        edges_to_ranges,
    )


def _covered_spans(suffix_ranges: Column, window: int) -> Column:
    """Return the maximal byte spans covered by the windows of the sorted suffix ranges."""

    def merge_ranges(ranges: Column) -> Column:
        def has_gap_after(index: Column) -> Column:
            return coalesce(
                get(ranges, index + 1)["start"] >= get(ranges, index)["stop"] + window,
                lit(True),
            )

        first_ranges = F.filter(ranges, lambda _, i: has_gap_after(i - 1))
        last_ranges = F.filter(ranges, lambda _, i: has_gap_after(i))
        return zip_with(
            first_ranges,
            last_ranges,
            lambda first, last: _span(first["start"], last["stop"] + window - 1),
        )

    return let(suffix_ranges, merge_ranges)


def _align_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Widen spans of UTF-8 bytes to character boundaries."""

    def find_boundary(position: Column, direction: int) -> Column:
        def skip_continuation_byte(offset: Column, step: Column) -> Column:
            return when(
                substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf")),
                offset + step,
            ).otherwise(offset)

        return aggregate(
            array_repeat(lit(direction), 3), position, skip_continuation_byte
        )

    return transform(
        spans,
        lambda span: _span(
            find_boundary(span["start"], -1), find_boundary(span["stop"], 1)
        ),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the sorted spans into a string."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], length(data))
    segments = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return concat_ws("", segments)
