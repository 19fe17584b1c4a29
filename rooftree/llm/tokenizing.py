"""Batch tokenisation of texts. Each distinct word is encoded once per worker and then served from a cache."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rooftree.llm.ragged import RaggedArray, lengths_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TEXT_CHUNK_SIZE = 2 << 20
MEMO_BYTES = 88 << 20
_ENTRY_OVERHEAD = 112
_WORDS_PER_CALL = 64

# UTF-8 lead bytes that never start a whitespace character. C2, E1, E2 and E3 can start Unicode spaces.
_IS_NON_SPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_VISIBLE_ASCII = np.isin(np.arange(256), range(0x21, 0x7F))
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,:;!?#$%&*"))

# Word-level encoding is enabled only if it gives the same token ids as whole-text encoding for this text.
_PROBE_TEXT = "It's  one of the 12 345 new\nhomes.\n\n  In New York ,\tà côté, \xa0 d'ici !\r\n - (e.g. Mr. C#) \n"

# Maps a non-empty list of strings to the int32 token ids of each string.
Encoder = Callable[[list[str]], RaggedArray]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def _word_offsets(texts: RaggedArray) -> np.ndarray:
    """Return split offsets: before a word's leading space, and before punctuation or a line feed that follows a word."""
    data = texts.values
    candidates = np.flatnonzero(data[1:-1] <= ord("?")) + 1
    prev_bytes = data[candidates - 1]
    current_bytes = data[candidates]
    next_bytes = data[candidates + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = (
        ((current_bytes == ord(" ")) & _IS_NON_SPACE_LEAD_BYTE.take(next_bytes))
        | ((current_bytes == ord("\n")) & _IS_VISIBLE_ASCII.take(prev_bytes))
        | (_IS_PUNCTUATION.take(current_bytes) & _IS_ASCII_LETTER.take(prev_bytes))
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


class CachingWordEncoder:
    """Returns the same token ids as `encoder` does for whole texts, but only calls it for uncached words.

    When the cache exceeds `MEMO_BYTES`, the most recently added half is evicted, as those words tend to be rarer.
    Falls back to encoding whole texts if the encoder's tokens span word boundaries.
    """

    def __init__(self, encoder: Encoder) -> None:
        self._encoder = encoder
        self._ids: dict[bytes, bytes] = {}
        self._size = 0
        self._by_words = np.array_equal(
            self._encode_by_words(pa.array([_PROBE_TEXT])).values,
            encoder([_PROBE_TEXT]).values,
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return (
            self._encode_by_words(texts)
            if self._by_words
            else self._encoder(texts.to_pylist())
        )

    def _encode_by_words(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.from_binary(texts)
        word_offsets = _word_offsets(text_bytes)
        words = (
            RaggedArray(text_bytes.values, word_offsets).to_binary().dictionary_encode()
        )
        token_ids = self._look_up(_to_bytes_list(words.dictionary)).take(
            words.indices.to_numpy()
        )
        return token_ids.joined(np.searchsorted(word_offsets, text_bytes.offsets))

    def _look_up(self, words: list[bytes]) -> RaggedArray:
        results = list(map(self._ids.get, words))
        if miss_indices := [
            i for i, token_ids in enumerate(results) if token_ids is None
        ]:
            encoded = self._encoder([words[i].decode() for i in miss_indices])
            for i, token_ids in zip(miss_indices, _to_bytes_list(encoded.to_binary())):
                results[i] = self._ids[words[i]] = token_ids
                self._size += len(words[i]) + len(token_ids) + _ENTRY_OVERHEAD
        if self._size > MEMO_BYTES:
            while self._size > MEMO_BYTES // 2:
                self._size -= sum(map(len, self._ids.popitem())) + _ENTRY_OVERHEAD
        return RaggedArray.from_binary(pa.array(results, pa.large_binary()), np.int32)


def _to_bytes_list(binary_array: pa.Array) -> list[bytes]:
    return binary_array.to_numpy(zero_copy_only=False).tolist()


@dataclass(frozen=True)
class TokenizerDefinition:
    """A tokenizer serialised as JSON. When broadcast, its word cache persists until the worker moves to another job."""

    json: str

    @cached_property
    def memo(self) -> CachingWordEncoder:
        """The tokenizer, loaded lazily and wrapped in a word cache."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return CachingWordEncoder(partial(_encode_strings, tokenizer))


class DocumentTokenizer:
    """Wraps a Hugging Face `tokenizers` tokenizer and appends `end_id` to each document.

    The tokenizer file is read once and broadcast, so executors don't need a local copy. No other special tokens are
    added. Special-token strings in the input are encoded as plain text, so a document cannot inject control tokens.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int) -> None:
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.max_id = max(
            end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast(TokenizerDefinition(tokenizer_json))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without truncation, followed by `end_id`."""
        token_ids = self._shared.value.memo.encode(texts)
        return RaggedArray(
            np.insert(token_ids.values, token_ids.offsets[1:], self.end_id),
            token_ids.offsets + np.arange(len(token_ids) + 1),
        )


def _encode_strings(tokenizer: Tokenizer, strings: list[str]) -> RaggedArray:
    def encode_batch(batch: tuple[str, ...]) -> RaggedArray:
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )
        return RaggedArray(
            np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
        )

    return RaggedArray.concatenate(
        [encode_batch(batch) for batch in batched(strings, _WORDS_PER_CALL)]
    )
