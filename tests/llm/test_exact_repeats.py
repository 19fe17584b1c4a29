"""Test suffix arrays against a naive sort, and substring deduplication against brute-force window counts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm.exact_repeats import remove_repeats
from rooftree.llm.induced_sorting import compute_permuted_lcp, build_suffix_array
from rooftree.llm.queries import exact_substring_dedup
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    apply_random_edits,
    frame,
    make_edge_case_documents,
    random_sentence,
    records,
    read_sample_documents,
    with_conflicting_columns,
)


def assert_valid_suffix_array(data: bytes):
    data += b"\0"
    text = np.frombuffer(data, np.uint8)
    expected = sorted(range(len(data)), key=lambda start: data[start:])
    assert build_suffix_array(text).tolist() == expected
    predecessors, lcp_lengths = compute_permuted_lcp(text, build_suffix_array(text))
    for prev_start, start in list(zip(expected, expected[1:]))[:: 1 + len(data) // 300]:
        assert (predecessors[start], lcp_lengths[start]) == (
            prev_start,
            len(os.path.commonprefix([data[prev_start:], data[start:]])),
        )


@settings(max_examples=200)
@given(st.text("abc", max_size=200))
def test_builds_suffix_array_for_short_texts(text):
    assert_valid_suffix_array(text.encode())


def test_builds_suffix_array_for_long_and_repetitive_texts():
    fibonacci_words = ["a", "ab"]
    while len(fibonacci_words[-1]) < 6000:
        fibonacci_words.append(fibonacci_words[-1] + fibonacci_words[-2])
    for text in (
        random_sentence(1, 2500),
        random_sentence(2, 300) * 4,
        fibonacci_words[-1],
        "a" * 9000,
        "ab" * 2000 + "b" * 500,
    ):
        assert_valid_suffix_array(text.encode())
    assert_valid_suffix_array(bytes(random.Random(1).choices(range(1, 256), k=15_000)))


def brute_force(docs, width):
    """Yield each document's ID, size in bytes, removed byte count, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in docs]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(docs, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                removal_mask[start : start + width] = b"\1" * width
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        yield doc_id, len(text), sum(removal_mask), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, docs, width, **options):
    result_df = remove_repeats(
        with_conflicting_columns(frame(spark, docs)), width, **options
    )
    actual_df = result_df.select(
        "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
    )
    assert_rows_equal(actual_df, brute_force(docs, width))


def test_handles_edge_case_documents_boundaries_and_overlaps(spark):
    passage, other_passage = (random_sentence(seed, 100, "abcdefgh") for seed in (1, 2))
    texts = [
        f"1{passage[:400]}2",
        f"3{passage[:400]}",
        f"4{other_passage[:399]}5",
        f"6{other_passage[:399]}7",
        other_passage[:300],
        other_passage[300:],
        f"{random_sentence(3, 80)} between {random_sentence(3, 80)}",
        "b" * 400,
        "c" * 401,
        "de" * 200 + "d",
        "fg" * 201,
        "hij " * 3000,
        random_sentence(4, 30) * 4,
    ]
    assert_matches_brute_force(
        spark, [*make_edge_case_documents(), *enumerate(texts, 200)], 400
    )


@pytest.mark.parametrize("width", [1, 13])
def test_matches_brute_force_on_random_binary_alphabet_strings(spark, width):
    rng = random.Random(width)
    docs = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(60)
    ]
    assert_matches_brute_force(spark, [*docs, (60, "abcb")], width)


def test_splitting_skewed_anchors_does_not_change_result(spark):
    original = random_sentence("hot", 40)
    texts = (
        [original] * 30
        + [apply_random_edits(original, seed, 2) for seed in range(40)]
        + ["z" * size for size in range(46, 56)]
    )
    assert_matches_brute_force(spark, list(enumerate(texts)), 48, max_segments=2)


def test_clean_text_drops_partial_utf8_sequences(spark):
    # In UTF-8, é and è share their first byte, and é and ũ share their last byte.
    docs_df = frame(spark, [(1, "1éshared partè2"), (2, "3ũshared parté4")])
    assert_rows_equal(
        remove_repeats(docs_df, 8).select("n_removed", "clean_text"),
        [(13, "12"), (13, "34")],
    )


def test_handles_empty_input(spark):
    assert records(remove_repeats(frame(spark, []))) == []


def test_dedup_query_matches_brute_force_on_sample_data(spark, small_dir):
    reference_rows = brute_force(read_sample_documents(small_dir), 400)
    expected = [
        (
            *row,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            kept_bytes.decode(errors="ignore"),
        )
        for *row, spans, kept_bytes in reference_rows
    ]
    assert_rows_equal(exact_substring_dedup(spark, small_dir), expected)
