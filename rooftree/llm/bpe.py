"""Vectorised byte-level BPE tokenizer.

Instead of encoding one word at a time, each task concatenates the distinct words in its partition, indexes every
adjacent token pair by merge rank, and applies the merges in rank order. Each merge is applied at all of its
positions at once, and only the neighbouring pairs are reindexed.
No shuffle is needed, and words the task has already encoded are served from a cache.
"""

from __future__ import annotations

import base64
import heapq
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.documents import sanitise_text
from rooftree.llm.ragged import RaggedArray, lengths_to_offsets, run_offsets
from rooftree.llm.tasks import with_computed_columns
from rooftree.llm.tokenizing import TEXT_CHUNK_SIZE, CachingWordEncoder

# Matches contractions, then letters, digits or punctuation with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SENTINEL = -1


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary and its merge table. A token's rank is also its id."""

    tokens: pa.Array
    byte_ids: np.ndarray
    # Merge table: sorted token-pair keys and the id of the token each pair merges into.
    pair_keys: np.ndarray
    merged_ids: np.ndarray
    # Tokens that no merge produces. They are emitted only when an entire word matches.
    whole_words: dict[bytes, int]
    pattern: str

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @classmethod
    def from_ranks(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Build a vocabulary from token ranks, reconstructing the merge table.

        All 256 bytes must be tokens, and no token may rank before a merge it depends on.
        """
        merges = {np.iinfo(np.int64).max: _SENTINEL}
        whole_words = {}
        for token, rank in ranks.items():
            parts = _find_final_merge_parts(token, ranks)
            if len(parts) > 2:
                whole_words[token] = rank
            elif len(parts) == 2:
                if any(len(part) > 1 and ranks[part] > rank for part in parts):
                    raise ValueError(
                        f"The token {token!r} ranks before one of its parts"
                    )
                merges[(ranks[parts[0]] << 32) | ranks[parts[1]]] = rank
        token_by_rank = {rank: token for token, rank in ranks.items()}
        pair_keys = sorted(merges)
        return cls(
            tokens=pa.array(
                [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
                pa.large_binary(),
            ),
            byte_ids=np.array([ranks[bytes([byte])] for byte in range(256)], np.int64),
            pair_keys=np.array(pair_keys, np.int64),
            merged_ids=np.array([merges[key] for key in pair_keys], np.int32),
            whole_words=whole_words,
            pattern=pattern,
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        keys = (left << 32) | right
        indices = self.pair_keys.searchsorted(keys)
        return np.where(
            self.pair_keys[indices] == keys, self.merged_ids[indices], _SENTINEL
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as token ids."""
        return self._memo.encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self.tokens.take(ids.flatten())
        return (
            RaggedArray.from_binary(tokens)
            .joined(lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()))
            .to_binary()
        )

    @cached_property
    def _memo(self) -> CachingWordEncoder:
        return CachingWordEncoder(self._split_and_merge)

    def _split_and_merge(self, strings: list[str]) -> RaggedArray:
        matches = list(map(regex.compile(self.pattern).findall, strings))
        words = pa.array(
            list(chain.from_iterable(matches)), pa.large_binary()
        ).dictionary_encode()
        ids = _MergeState(self, words.dictionary).run().take(words.indices.to_numpy())
        return ids.joined(
            lengths_to_offsets([len(string_matches) for string_matches in matches])
        )


def _find_final_merge_parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Run BPE on a token's bytes until at most two parts remain or no merge applies, and return the parts."""
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        _, index = min(candidates)
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


class _MergeState:
    """Words stored as linked lists of tokens, with an inverted index from each pending merge to its positions.

    A token is stored at the position of its first byte. A trailing sentinel node terminates both ends of every word.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        word_bytes = RaggedArray.from_binary(words)
        self._vocabulary = vocabulary
        self._offsets = word_bytes.offsets
        self._tokens = np.append(vocabulary.byte_ids[word_bytes.values], _SENTINEL)
        if vocabulary.whole_words:
            self._place_whole_words(words)
        positions = np.arange(len(self._tokens))
        self._next = positions + 1
        self._previous = positions - 1
        self._next[word_bytes.offsets[1:] - 1] = self._previous[
            word_bytes.offsets[:-1]
        ] = positions[-1]
        self._due = np.full(len(positions), _SENTINEL, np.int32)
        self._index: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []
        self._index_pairs(positions[:-1])

    def run(self) -> RaggedArray:
        """Apply all merges and return the token ids of each word."""
        while self._ranks:
            rank = heapq.heappop(self._ranks)
            positions = np.concatenate(self._index.pop(rank))
            positions = positions[self._due[positions] == rank]
            if len(positions):
                self._merge(self._without_overlaps(positions), rank)
        tokens = self._tokens[:-1].astype(np.int32)
        return RaggedArray(tokens, self._offsets).where(tokens != _SENTINEL)

    def _place_whole_words(self, words: pa.Array) -> None:
        for word, start in zip(words.to_pylist(), self._offsets):
            if word in self._vocabulary.whole_words:
                self._tokens[start : start + len(word)] = _SENTINEL
                self._tokens[start] = self._vocabulary.whole_words[word]

    def _index_pairs(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`, invalidating any earlier entries for those positions."""
        ranks = self._vocabulary.merged(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._due[positions] = ranks
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        offsets = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank in self._index:
                self._index[rank].append(positions[start:stop])
            elif rank != _SENTINEL:
                self._index[rank] = [positions[start:stop]]
                heapq.heappush(self._ranks, rank)

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs: in a run of identical tokens, keep every other pair, starting from the left."""
        if self._tokens[positions[0]] != self._tokens[self._next[positions[0]]]:
            return positions
        positions = np.sort(positions)
        indices = np.arange(len(positions))
        overlaps = np.append(False, self._next[positions[:-1]] == positions[1:])
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
        ]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        next_positions = self._next[right_positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._due[right_positions] = _SENTINEL
        self._next[positions] = next_positions
        self._previous[next_positions] = positions
        prev_positions = self._previous[positions]
        prev_tokens = self._tokens[prev_positions]
        self._index_pairs(
            np.concatenate(
                [
                    prev_positions[(prev_tokens != _SENTINEL) & (prev_tokens != rank)],
                    positions,
                ]
            )
        )


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add an `ids` column with the token ids of each text. Each match of the split pattern is encoded independently.

    There are no special tokens and no length limit. Null or empty text yields an empty list, and duplicate rows yield
    identical lists. An existing `ids` column is replaced, and empty input returns an empty DataFrame.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {"ids": broadcast_vocab.value.encode(texts).to_list()}

    return with_computed_columns(
        df, [sanitise_text(text)], encode_batch, "ids array<int>", TEXT_CHUNK_SIZE
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids: str = "ids") -> DataFrame:
    """Add a `decoded` column with the bytes for each list of token ids. The bytes may not be valid UTF-8.

    Null lists and null ids decode to empty bytes. An out-of-range id raises an error.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return with_computed_columns(
        df,
        [F.col(ids)],
        lambda id_lists: {"decoded": broadcast_vocab.value.decode(id_lists)},
        "decoded binary",
    )


def encode_and_decode(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in one pass to verify that a corpus round-trips.

    This uses one Python worker per task, whereas chaining the two functions uses two.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def round_trip_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = broadcast_vocab.value.encode(texts).to_list()
        return {"ids": ids, "decoded": broadcast_vocab.value.decode(ids)}

    return with_computed_columns(
        df,
        [sanitise_text(text)],
        round_trip_batch,
        "ids array<int>, decoded binary",
        TEXT_CHUNK_SIZE,
    )
