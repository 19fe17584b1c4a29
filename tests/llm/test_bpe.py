"""Test BPE encoding against tiktoken, and cached per-word encoding against full-text encoding."""

import hashlib
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rooftree.llm import bpe, tokenizing
from rooftree.llm.queries import bpe_round_trip
from rooftree.llm.ragged import RaggedArray
from rooftree.llm.tokenizing import (
    TokenizerDefinition,
    CachingWordEncoder,
    vocabulary_path,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    frame,
    make_edge_case_documents,
    random_sentence,
    records,
    read_sample_documents,
    with_conflicting_columns,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("aaest  \n\n\t\r'.,!#1é\u0301\xa0\x85\x1c\u2003\u3000ßΣ日😀", max_size=40),
    min_size=1,
)


@cache
def vocabulary():
    return bpe.Vocabulary.read(vocabulary_path("byte_bpe_50k.tiktoken"))


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@cache
def expected_encoder():
    return make_reference_encoder(
        {token: rank for rank, token in enumerate(vocabulary().tokens.to_pylist())}
    )


def to_lists(token_ids):
    return [row.tolist() for row in token_ids]


@settings(max_examples=150)
@given(EDGE_CASE_TEXT_LISTS)
def test_encode_matches_tiktoken(texts):
    assert to_lists(vocabulary().encode(pa.array(texts))) == list(
        map(expected_encoder(), texts)
    )


@settings(max_examples=100)
@given(st.lists(st.text("aab xyz", max_size=30), min_size=1))
def test_encode_handles_overlapping_pairs_and_tokens_unreachable_by_merges(texts):
    ranks = BYTE_RANKS | {
        token: 256 + rank
        for rank, token in enumerate([b"aa", b"ab", b"aaaa", b"abab", b"aaa", b"xyz"])
    }
    texts = [*texts, "xyz", "xyzz"]
    assert to_lists(bpe.Vocabulary.from_ranks(ranks).encode(pa.array(texts))) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_from_ranks_rejects_invalid_merge_order():
    with pytest.raises(ValueError, match="ranks before"):
        bpe.Vocabulary.from_ranks(BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_edge_case_documents_round_trip(spark):
    docs = make_edge_case_documents()
    result_df = bpe.decode(
        bpe.encode(with_conflicting_columns(frame(spark, docs)), vocabulary()),
        vocabulary(),
    )
    expected = [
        (doc_id, expected_encoder()(text or ""), (text or "").encode())
        for doc_id, text in docs
    ]
    assert_rows_equal(result_df.select("doc_id", "ids", "decoded"), expected)


def test_decode_handles_null_ids_and_partial_utf8_sequences(spark):
    lead_byte_id = int(vocabulary().byte_ids[0xC3])
    df = frame(
        spark,
        [(1, None), (2, []), (3, [None, lead_byte_id])],
        "doc_id long, ids array<int>",
    )
    assert_rows_equal(
        bpe.decode(df, vocabulary()).drop("ids"), [(1, b""), (2, b""), (3, b"\xc3")]
    )


def test_handles_empty_input(spark):
    assert (
        records(bpe.decode(bpe.encode(frame(spark, []), vocabulary()), vocabulary()))
        == []
    )


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark, small_dir):
    def make_expected_row(doc_id, text):
        token_ids = expected_encoder()(text)
        digests = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, token_ids)), text)
        )
        return doc_id, len(token_ids), *digests

    assert_rows_equal(
        bpe_round_trip(spark, small_dir),
        [make_expected_row(*doc) for doc in read_sample_documents(small_dir)],
    )


@cache
def library_memo(file_name):
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    return (
        partial(tokenizer.encode, add_special_tokens=False),
        TokenizerDefinition(tokenizer.to_str()).memo,
    )


@pytest.mark.parametrize("file_name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=150)
@given(EDGE_CASE_TEXT_LISTS)
def test_per_word_encoding_matches_full_text_encoding(file_name, texts):
    reference_encode, caching_encoder = library_memo(file_name)
    assert to_lists(caching_encoder.encode(pa.array(texts))) == [
        reference_encode(text).ids for text in texts
    ]


def test_caching_encoder_reencodes_words_only_after_eviction(monkeypatch):
    cache_misses = []

    def encode_as_bytes(strings):
        cache_misses.extend(strings)
        return RaggedArray.from_rows(
            [list(string.encode()) for string in strings], np.int32
        )

    caching_encoder = CachingWordEncoder(encode_as_bytes)
    text = random_sentence(1, 500)
    caching_encoder.encode(pa.array([text]))
    cache_misses.clear()
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 5000)
    assert (
        to_lists(caching_encoder.encode(pa.array([text]))) == [list(text.encode())]
        and not cache_misses
    )
    assert (
        to_lists(caching_encoder.encode(pa.array([text]))) == [list(text.encode())]
        and cache_misses
    )


def test_caching_encoder_falls_back_to_full_text_when_tokens_span_words():
    caching_encoder = CachingWordEncoder(
        lambda strings: RaggedArray.from_rows(
            [[len(string)] for string in strings], np.int32
        )
    )
    assert to_lists(caching_encoder.encode(pa.array(["one two", ""]))) == [[7], [0]]
