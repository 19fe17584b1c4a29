"""Exact substring deduplication: remove every long string that occurs twice in a corpus, using sharded suffix arrays.

A *window* is a substring of the minimum match length. All occurrences of a window must land in the same shard, and
shards must stay small no matter how often a passage is repeated:

1. A window's *anchor* is its minimizer: the smallest hash among its substrings of a shorter length. Equal windows have
   equal anchors. Consecutive windows with the same anchor form a *segment*. The first shuffle carries only hashes.
2. A segment with a unique anchor has no repeated window. The others get a partition key, `home`, one per anchor.
   A rare anchor is keyed by a block of one text that contains it, so that a copied passage stays contiguous.
3. Each shard holds the text spans of several partition keys. Its suffix array and longest common prefix (LCP) array
   identify the repeated windows. Matches are decided by comparing bytes, not anchors.
4. For a skewed anchor (one with too many segments), segments with equal SHA-256 are exact duplicates, and only one of
   them is extracted. If there are still too many distinct segments, their `home` is null. They form a smaller corpus
   that is searched recursively with longer anchors. At the last level, an anchor covers the whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.documents import digest, row_key, sanitise_text
from rooftree.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from rooftree.llm.ragged import RaggedArray, concat_ranges
from rooftree.llm.spans import Spans
from rooftree.llm.tasks import (
    Columns,
    map_chunks,
    map_groups,
    temp_column_name,
    with_computed_columns,
    written_steps,
)
from rooftree.llm.words import GOLDEN_GAMMA, mix64, sliding_minimum
from rooftree.operators.dedup import deduplicate_by_id
from rooftree.operators.joins import join_lookup
from rooftree.runtime import materialise, written

SHARD_BYTES = 3 << 19
MAX_SEGMENTS_PER_ANCHOR = 512
MAX_SEGMENT_WINDOWS = 1024
RARE_ANCHOR_SEGMENTS = 48
HOME_BLOCK_BYTES = 8192
# Anchor length at each recursion level, as a fraction of the window width.
ANCHOR_LENGTH_RATIOS = (1 / 4, 5 / 8, 7 / 8, 1)

_HASH_BATCH_SIZE = 1 << 15
_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
_SEPARATOR = 1


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_segments: int = MAX_SEGMENTS_PER_ANCHOR,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs at another position.

    Occurrences may be in the same document and may overlap, but never span documents. All occurrences are removed,
    including the first. Adds `n_bytes`, `n_removed`, `removed_spans` (maximal runs, as `start` and `stop` byte
    offsets), `kept_bytes`, and `clean_text`, which also drops partially removed characters. Existing columns with
    these names are replaced, and all others are preserved.

    Every row is a separate document, even if its id is null, so duplicate rows count as repeats.
    Null text is treated as empty, texts shorter than `min_bytes` are unchanged, and long texts are searched in full.
    Empty input gives an empty result. `max_segments` caps the segments that one anchor may add to a shard; it affects
    only the partitioning, never the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    key_col = temp_column_name()
    windows_col = temp_column_name()
    data = sanitise_text(text).cast("binary")
    keyed_docs = docs.withColumn(key_col, row_key(F.col(doc_id), digest(data)))
    anchor_lengths = [max(int(ratio * min_bytes), 1) for ratio in ANCHOR_LENGTH_RATIOS]
    with written_steps(docs.sparkSession):
        strings = keyed_docs.select(data.alias("data"), F.col(key_col).alias("key"))
        repeated_windows = _find_repeated_windows(
            strings, min_bytes, anchor_lengths, max_segments
        )
        windows_by_key = materialise(
            repeated_windows.groupBy(F.col("key").alias(key_col)).agg(
                F.collect_set(F.struct("start", "stop")).alias(windows_col)
            )
        )
    schema = """
        n_bytes long, n_removed long, removed_spans array<struct<start: long, stop: long>>,
        kept_bytes binary, clean_text string
    """
    cleaned_docs = with_computed_columns(
        join_lookup(keyed_docs, windows_by_key, [key_col]),
        [data, F.col(windows_col)],
        partial(_remove_repeated_spans, min_bytes),
        schema,
    )
    return cleaned_docs.drop(key_col, windows_col)


def _find_repeated_windows(
    strings: DataFrame, width: int, anchor_lengths: Sequence[int], max_segments: int
) -> DataFrame:
    """Return (`key`, `start`, `stop`) ranges of the offsets in each string's `data` where repeated windows start."""
    anchor_length, *remaining_lengths = anchor_lengths
    schema = (
        "key binary, start int, stop int, anchor long, recurs boolean, content binary"
    )
    segments = written(
        map_chunks(strings, partial(_split_into_segments, width, anchor_length), schema)
    )

    segment_count = F.count("*")
    block_key = F.xxhash64("key", F.floor(F.col("start") / HOME_BLOCK_BYTES))
    partition_key = F.when(
        segment_count <= max_segments,
        F.when(segment_count <= RARE_ANCHOR_SEGMENTS, F.min(block_key)).otherwise(
            F.col("anchor")
        ),
    )
    anchors = segments.groupBy("anchor").agg(
        partition_key.alias("home"),
        ((segment_count > 1) | F.bool_or("recurs")).alias("shared"),
    )
    shared_segments = written(
        join_lookup(segments, anchors.where("shared"), ["anchor"], "inner")
    )
    duplicate_segments, distinct_segments = _deduplicate_skewed_segments(
        shared_segments.where("home is null"),
        max_segments if remaining_lengths else None,
    )
    segments_by_key = written(
        distinct_segments.unionByName(
            shared_segments.where("home is not null").select(distinct_segments.columns)
        )
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop", "home"))).alias(
                "segments"
            )
        )
    )
    schema = "key binary, start int, stop int, home long, data binary"
    spans = written(
        map_chunks(
            join_lookup(strings, segments_by_key, ["key"], "inner"),
            partial(_extract_segment_bytes, width),
            schema,
        )
    )

    assigned_spans = spans.where("home is not null")
    repeats = duplicate_segments.union(
        map_groups(
            assigned_spans,
            "home",
            partial(_search_shards, width),
            "key binary, start int, stop int",
        )
    )
    unassigned_spans = spans.where("home is null").withColumn(
        "content", digest(F.col("data"))
    )
    if unassigned_spans.isEmpty():
        return repeats

    # Duplicate rows share a key, so each of them produces the same span.
    unassigned_spans = written(deduplicate_by_id(unassigned_spans, "content"))
    nested_repeats = _find_repeated_windows(
        unassigned_spans.selectExpr("data", "content as key"),
        width,
        remaining_lengths,
        max_segments,
    )
    repeats_with_offsets = nested_repeats.toDF("content", "first", "after").join(
        unassigned_spans.drop("data"), "content"
    )
    return repeats.union(
        repeats_with_offsets.selectExpr("key", "start + first", "start + after")
    )


def _deduplicate_skewed_segments(
    skewed_segments: DataFrame, max_segments: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the segments that have an exact duplicate, and one representative per distinct content.

    A representative gets a `home` only if its anchor has few enough distinct segments.
    """
    content_groups = skewed_segments.groupBy("anchor", "content").agg(
        F.min(F.struct("key", "start", "stop")).alias("first"),
        F.count("*").alias("copies"),
    )
    duplicate_segments = join_lookup(
        skewed_segments,
        content_groups.where("copies > 1").select("content"),
        ["content"],
        "left_semi",
    )
    within_limit = F.count("*") <= max_segments if max_segments else F.lit(True)
    homes = content_groups.groupBy("anchor").agg(
        F.when(within_limit, F.col("anchor")).alias("home"),
        F.min("copies").alias("fewest"),
    )
    # Skip anchors whose segments all have exact duplicates, as they need no further search.
    distinct_segments = join_lookup(
        content_groups, homes.where("fewest = 1"), ["anchor"], "inner"
    )
    return duplicate_segments.select("key", "start", "stop"), distinct_segments.select(
        "first.*", "home"
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes, using prefix doubling."""
    hashes, hashed_length = _BYTE_HASHES[data], 1
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        left = hashes[:-step] * GOLDEN_GAMMA
        left ^= left >> 29
        hashes = np.add(left, hashes[step:], out=left)
        hashed_length = hashed_length + step
    return hashes


def _split_into_segments(
    width: int, anchor_length: int, chunk: pa.RecordBatch
) -> Columns:
    """Split each string into segments.

    `recurs` is set if the anchor slides out of the window but another occurrence remains, as in periodic text.
    """
    strings = RaggedArray.from_binary(chunk["data"])
    window_count = max(len(strings.values) - width + 1, 0)
    anchors = np.empty(window_count, np.uint64)
    starts_with_anchor = np.empty(window_count, bool)
    for batch_start in range(0, window_count, _HASH_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _HASH_BATCH_SIZE)
        hashes = _hash_substrings(
            strings.values[batch_start : batch_slice.stop + width - 1], anchor_length
        )
        anchors[batch_slice] = min_hashes = sliding_minimum(
            hashes, width - anchor_length + 1
        )
        starts_with_anchor[batch_slice] = hashes[: len(min_hashes)] == min_hashes

    same_anchor = anchors[1:] == anchors[:-1]
    window_stops = np.maximum(strings.offsets[1:] - width + 1, strings.offsets[:-1])
    boundaries = np.unique(
        np.concatenate(
            [np.flatnonzero(~same_anchor) + 1, strings.offsets, window_stops]
        )
    )
    row_indices = strings.offsets.searchsorted(boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_stops[row_indices]
    row_indices = row_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]

    split_counts = -((starts - stops) // MAX_SEGMENT_WINDOWS)
    row_indices = row_indices.repeat(split_counts)
    starts = (
        starts.repeat(split_counts)
        + concat_ranges(0, split_counts) * MAX_SEGMENT_WINDOWS
    )
    stops = np.minimum(stops.repeat(split_counts), starts + MAX_SEGMENT_WINDOWS)
    recurrences = np.flatnonzero(starts_with_anchor[:-1] & same_anchor)
    data = strings.values.data
    byte_ranges = zip(starts.tolist(), (stops + width - 1).tolist())
    return {
        "key": chunk["key"].take(row_indices),
        "start": starts - strings.offsets[row_indices],
        "stop": stops - strings.offsets[row_indices],
        "anchor": anchors[starts].view(np.int64),
        "recurs": recurrences.searchsorted(stops - 1)
        > recurrences.searchsorted(starts),
        "content": [
            hashlib.sha256(data[start:stop]).digest()[:16]
            for start, stop in byte_ranges
        ],
    }


def _spans_from_arrow(span_lists: pa.Array) -> Spans:
    spans = span_lists.flatten()
    row_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().fill_null(0).to_numpy()
    )
    return Spans(
        row_indices, spans.field("start").to_numpy(), spans.field("stop").to_numpy()
    )


def _extract_segment_bytes(width: int, chunk: pa.RecordBatch) -> Columns:
    """Extract the bytes of the requested segments, merging adjacent segments with the same `home`."""
    strings = RaggedArray.from_binary(chunk["data"])
    row_indices, starts, stops = _spans_from_arrow(chunk["segments"])
    homes = chunk["segments"].flatten().field("home")
    has_home = homes.is_valid().to_numpy(zero_copy_only=False)
    home_ids = homes.fill_null(0).to_numpy()
    same_home = (home_ids[1:] == home_ids[:-1]) & has_home[1:] & has_home[:-1]
    merges_with_next = (
        same_home & (row_indices[1:] == row_indices[:-1]) & (starts[1:] == stops[:-1])
    )
    is_span_start = np.append(True, ~merges_with_next)
    is_span_end = np.append(~merges_with_next, True)
    row_indices, starts, stops = (
        row_indices[is_span_start],
        starts[is_span_start],
        stops[is_span_end],
    )
    row_offsets = strings.offsets[row_indices]
    data = [
        strings.values[start : stop + width - 1].tobytes()
        for start, stop in zip(row_offsets + starts, row_offsets + stops)
    ]
    return {
        "key": chunk["key"].take(row_indices),
        "start": starts,
        "stop": stops,
        "home": homes.filter(is_span_start),
        "data": data,
    }


def _search_shards(width: int, homes: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    shard, shard_bytes = [], 0
    for batch in homes:
        shard.append(batch)
        shard_bytes += batch["data"].nbytes
        if shard_bytes >= SHARD_BYTES:
            yield _search_shard(width, pa.concat_batches(shard))
            shard, shard_bytes = [], 0
    if shard:
        yield _search_shard(width, pa.concat_batches(shard))


def _search_shard(width: int, spans: pa.RecordBatch) -> Columns:
    """Find the runs of repeated windows in each span. Identical spans are indexed once and marked as fully repeated."""
    encoded = spans["data"].dictionary_encode()
    distinct_spans = RaggedArray.from_binary(encoded.dictionary)
    dictionary_indices = encoded.indices.to_numpy()
    # UTF-8 never uses the two highest byte values, so adding 2 leaves room for the separator and the 0 sentinel.
    text = np.append(
        np.insert(distinct_spans.values + 2, distinct_spans.offsets[1:], _SEPARATOR),
        np.uint8(0),
    )
    span_offsets = distinct_spans.offsets + np.arange(len(distinct_spans) + 1)

    adjacent_suffixes, lcp = compute_permuted_lcp(text, build_suffix_array(text))
    is_repeated = lcp >= width
    is_repeated[adjacent_suffixes[is_repeated]] = True
    is_repeated[:-1] |= np.repeat(
        np.bincount(dictionary_indices) > 1, np.diff(span_offsets)
    )
    is_repeated[
        concat_ranges(span_offsets[1:] - width, np.full(len(distinct_spans), width))
    ] = False

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    runs = RaggedArray(np.arange(len(starts)), starts.searchsorted(span_offsets)).take(
        dictionary_indices
    )
    shifts = (spans["start"].to_numpy() - span_offsets[dictionary_indices])[runs.owners]
    return {
        "key": spans["key"].take(runs.owners),
        "start": starts[runs.values] + shifts,
        "stop": stops[runs.values] + shifts,
    }


def _remove_repeated_spans(width: int, data: pa.Array, windows: pa.Array) -> Columns:
    texts = RaggedArray.from_binary(data)
    row_indices, starts, stops = _spans_from_arrow(windows)
    spans = Spans(row_indices, starts, stops + width - 1).merged()
    kept_bytes = spans.cut_from(texts)
    return {
        "n_bytes": texts.lengths,
        "n_removed": texts.lengths - kept_bytes.lengths,
        "removed_spans": spans.to_list(len(texts)),
        "kept_bytes": kept_bytes.to_binary(),
        "clean_text": spans.whole_characters(texts).cut_from(texts).to_binary(),
    }
