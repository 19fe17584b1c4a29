"""Suffix array construction for one shard using SA-IS induced sorting (Nong, Zhang and Chan, 2009), and the
permuted longest common prefix (PLCP) array (Kärkkäinen, Manzini and Puglisi, 2009).

A text is an array of symbols terminated by a unique 0 sentinel. A suffix is *S-type* if it sorts before the next
suffix and *L-type* otherwise. An S-type suffix that follows an L-type suffix is *leftmost S-type* (LMS).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rooftree.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

_EMPTY_SLOT = -1
# Below this batch size, a scalar loop places suffixes faster than vectorised operations do.
_MIN_VECTORISED_BATCH = 64
_MAX_VECTORISED_BATCH = 1 << 16
_MAX_COMPARISON_WIDTH = 4096


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Runs in linear time."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffix_types(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    substring_order = _induced_sort(
        text, is_s_type, lms_positions[_stable_argsort(text[lms_positions])]
    )
    order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        substring_order[is_lms[substring_order]]
    ]
    del substring_order
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[order] = _rank_lms_substrings(
        text,
        lms_positions[order],
        np.diff(lms_positions, append=lms_positions[-1])[order] + 1,
    )
    if ranks[order[-1]] < len(ranks) - 1:
        order = build_suffix_array(ranks)
    return _induced_sort(text, is_s_type, lms_positions[order])


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in the suffix array and their LCP length, both indexed by text position.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous position. Only the
    remaining (irreducible) pairs are compared, and their LCPs sum to O(n log n) even for highly repetitive text.
    """
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    prev_symbols = np.roll(text, 1)
    irreducible = np.flatnonzero(
        prev_symbols[:-1] != prev_symbols[predecessors[:-1]]
    ).astype(np.int32)
    positions = np.arange(len(text), dtype=np.int32)
    match_ends = positions.copy()
    match_ends[irreducible] += _compute_lcp_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return predecessors, np.maximum.accumulate(match_ends) - positions


def _classify_suffix_types(text: np.ndarray) -> np.ndarray:
    run_bounds = run_offsets(text)
    symbols = text[run_bounds[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(run_bounds))


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize == 1:
        return symbols.argsort(kind="stable")
    return (
        np.sort((symbols.astype(np.int64) << 32) | np.arange(len(symbols))) & 0xFFFFFFFF
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the LMS suffixes: L-type left to right, then S-type right to left."""
    counts = np.bincount(text)
    bucket_offsets = lengths_to_offsets(counts)
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(counts))
    lms_counts = np.bincount(text[lms_positions], minlength=len(counts))
    region_sizes = np.column_stack([l_type_counts, counts - l_type_counts]).ravel()
    is_l_type_slot = np.repeat(np.tile([True, False], len(counts)), region_sizes)

    # Position 0 has no predecessor to induce, so it is safe to use as a placeholder.
    suffix_array = is_l_type_slot * np.int32(_EMPTY_SLOT)
    suffix_array[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = (
        lms_positions
    )
    _induction_pass(
        suffix_array, np.roll(text * ~is_s_type, 1), bucket_offsets[:-1].copy()
    )
    suffix_array[1:][~is_l_type_slot[1:]] = _EMPTY_SLOT
    reversed_suffixes = suffix_array[::-1].copy()
    _induction_pass(
        reversed_suffixes, np.roll(text * is_s_type, 1), len(text) - bucket_offsets[1:]
    )
    return reversed_suffixes[::-1]


def _induction_pass(
    suffix_array: np.ndarray, prev_symbols: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan `suffix_array` and insert each position - 1 at the head of its `prev_symbols` bucket, skipping symbol 0.

    All suffixes before the next empty slot are final, so they can be processed as one batch.
    """
    cursor, lookahead = 0, _MIN_VECTORISED_BATCH
    suffixes_view = memoryview(suffix_array)
    symbols_view = memoryview(prev_symbols)
    heads_view = memoryview(bucket_heads)
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + lookahead]
        first_empty = batch.argmin()
        if batch[first_empty] == _EMPTY_SLOT:
            batch = batch[:first_empty]
        if len(batch) >= _MIN_VECTORISED_BATCH:
            _place_suffix_batch(suffix_array, batch, prev_symbols[batch], bucket_heads)
        else:
            for position in suffixes_view[cursor : cursor + _MIN_VECTORISED_BATCH]:
                if symbol := symbols_view[position]:
                    suffixes_view[heads_view[symbol]] = position - 1
                    heads_view[symbol] += 1
        n_processed = max(len(batch), _MIN_VECTORISED_BATCH)
        cursor = cursor + n_processed
        lookahead = min(8 * n_processed, _MAX_VECTORISED_BATCH)


def _place_suffix_batch(
    suffix_array: np.ndarray,
    batch: np.ndarray,
    symbols: np.ndarray,
    bucket_heads: np.ndarray,
) -> None:
    source_indices = symbols.nonzero()[0]
    source_indices = source_indices[_stable_argsort(symbols[source_indices])]
    symbols = symbols[source_indices]
    run_bounds = run_offsets(symbols)
    run_starts = run_bounds[:-1]
    counts = run_bounds[1:] - run_bounds[:-1]
    buckets = symbols[run_starts]
    free_slots = bucket_heads[buckets]
    suffix_array[(free_slots - run_starts).repeat(counts) + np.arange(len(symbols))] = (
        batch[source_indices] - 1
    )
    bucket_heads[buckets] = free_slots + counts


def _rank_lms_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign zero-based dense ranks to sorted LMS substrings; equal substrings share a rank."""
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    mismatches = (
        text[concat_ranges(starts[same_length], lengths[same_length])]
        != text[concat_ranges(starts[same_length + 1], lengths[same_length])]
    )
    differs[same_length] = (
        RaggedArray(mismatches, lengths_to_offsets(lengths[same_length])).count(
            mismatches
        )
        > 0
    )
    return lengths_to_offsets(differs)


def _compute_lcp_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    windows = sliding_window_view(
        np.pad(text, (0, _MAX_COMPARISON_WIDTH)), _MAX_COMPARISON_WIDTH
    )
    lengths = np.zeros(len(left), np.int32)
    pending = np.arange(len(left))
    offset = 0
    width = 16
    while len(pending):
        mismatches = windows[left + offset, :width] != windows[right + offset, :width]
        first_mismatch = mismatches.argmax(axis=1)
        lengths[pending] = offset + first_mismatch
        still_equal = (first_mismatch == 0) & ~mismatches[:, 0]
        pending = pending[still_equal]
        left = left[still_equal]
        right = right[still_equal]
        offset = offset + width
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return lengths
