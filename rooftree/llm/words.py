"""Vectorised word splitting and hashing of words and word n-grams over a chunk of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rooftree.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class WordPositions(NamedTuple):
    """Byte positions of the words in a chunk. Text `i` contains words `offsets[i]` to `offsets[i + 1]` (exclusive)."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(texts: RaggedArray) -> WordPositions:
    """Find the byte positions of the words in UTF-8 texts."""
    is_word_byte = ~is_space(texts.values)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return WordPositions(
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_words(texts: RaggedArray, words: WordPositions) -> RaggedArray:
    """Compute a 64-bit hash of each word in each text, ignoring ASCII case."""
    data = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    data += ((data >= ord("A")) & (data <= ord("Z"))) * np.uint8(0x20)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    block_counts = (words.stops - words.starts + 7) >> 3
    block_indices = concat_ranges(0, block_counts)
    block_starts = np.repeat(words.starts, block_counts) + 8 * block_indices
    remaining_bytes = np.repeat(words.stops, block_counts) - block_starts
    blocks = uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    block_hashes = mix64(
        blocks
        + ((block_indices << 32) + remaining_bytes).view(np.uint64) * GOLDEN_GAMMA
    )
    return RaggedArray(
        mix64(np.add.reduceat(block_hashes, lengths_to_offsets(block_counts)[:-1])),
        words.offsets,
    )


def hash_windows(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each full sliding window of `window_size` symbols."""
    n_windows = max(len(symbols) - window_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        hashes += symbols[offset : offset + n_windows]
        hashes *= GOLDEN_GAMMA
    return hashes


def hash_ngrams(word_hashes: RaggedArray, n: int) -> RaggedArray:
    """Hash each text's word n-grams in order. A non-empty text with fewer than `n` words is padded to one n-gram."""
    lengths = word_hashes.lengths
    padded_offsets = lengths_to_offsets(np.maximum(lengths, n))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes.values
    ngram_counts = np.maximum(lengths - n + 1, lengths > 0)
    return RaggedArray(
        mix64(
            hash_windows(padded, n)[concat_ranges(padded_offsets[:-1], ngram_counts)]
        ),
        lengths_to_offsets(ngram_counts),
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each full sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values
