"""Test that sequence packing places each piece once, leaves no gaps and uses a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm.packing import (
    build_sequences,
    tokenise_and_split,
    lookup_placements,
    pack_pieces,
    plan_packing,
)
from rooftree.llm.queries import packed_pieces
from rooftree.llm.tokenizing import DocumentTokenizer, vocabulary_path
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    frame,
    reference_token_ids,
    make_edge_case_documents,
    records,
    read_sample_documents,
    with_conflicting_columns,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def count_sequences(placements, capacity):
    """Count the sequences in (sequence_id, offset, length) placements, asserting no gaps, overlaps or overflow."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths, initial=0))[:-1]
            and sum(lengths) <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def count_planned_sequences(lengths, capacity, **options):
    runs = np.array(plan_packing(Counter(lengths), capacity, **options))
    placements = lookup_placements(runs, np.arange(len(lengths)))
    return count_sequences(
        zip(
            placements["sequence_id"].tolist(),
            placements["offset"].tolist(),
            sorted(lengths),
        ),
        capacity,
    )


def count_placed_sequences(packed_df, capacity):
    return count_sequences(
        packed_df.select("sequence_id", "offset", "length").collect(), capacity
    )


def expected_pieces(docs, capacity):
    for (doc_id, _), ids in zip(
        docs, reference_token_ids(TOKENIZER_FILE, (text for _, text in docs))
    ):
        tokens = np.array([*ids, 0], "<u4")
        for piece_idx, start in enumerate(range(0, len(tokens), capacity)):
            piece_tokens = tokens[start : start + capacity]
            yield doc_id, piece_idx, start, len(piece_tokens), piece_tokens.tobytes()


@settings(max_examples=150)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 60), min_size=1),
    st.integers(1, 12),
)
def test_plan_produces_valid_packing(histogram, size_groups):
    lengths = list(Counter(histogram).elements())
    assert count_planned_sequences(
        lengths, 40, size_groups=size_groups
    ) <= 2 * math.ceil(sum(lengths) / 40)


def test_configuration_packing_outperforms_best_fit_decreasing():
    # The classic worst case: best-fit decreasing alone needs 11/9 of the optimal number of sequences.
    assert (
        count_planned_sequences([51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200, 100)
        < 1100
    )
    # Best-fit decreasing alone pairs the longer pieces and needs 1,167 sequences.
    assert (
        count_planned_sequences([40] * 1000 + [30] * 2000, 100, size_groups=30) == 1000
    )


def test_realistic_document_lengths_need_minimal_padding():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 0.9, 50_000).astype(int) % 2048 + 1
    ).tolist()
    assert count_planned_sequences(lengths, 2048) <= 1.0005 * sum(lengths) / 2048


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packing({length: 10**9 // length for length in range(1, 257)}, 256))
        < 5000
    )


def test_splits_packs_and_concatenates_edge_case_documents(spark):
    docs = make_edge_case_documents()
    tokenizer = DocumentTokenizer(spark, vocabulary_path(TOKENIZER_FILE), end_id=0)
    pieces_df = tokenise_and_split(
        with_conflicting_columns(frame(spark, docs)), tokenizer, 512
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 512)
    assert_rows_equal(packed_df.select(pieces_df.columns), expected_pieces(docs, 512))

    sequences = {
        row["sequence_id"]: row["ids"] for row in records(build_sequences(packed_df))
    }
    assert len(sequences) == count_placed_sequences(packed_df, 512)
    for piece in records(packed_df):
        assert sequences[piece["sequence_id"]][4 * piece["offset"] :].startswith(
            piece["ids"]
        )
        assert piece["rank"] == piece["row"] == "extra"


@pytest.mark.parametrize("length", [None, 0, 9])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            frame(spark, [(1, 0, length)], "doc_id long, piece int, length long"), 8
        )


def test_handles_empty_input(spark):
    tokenizer = DocumentTokenizer(spark, vocabulary_path(TOKENIZER_FILE), end_id=0)
    assert (
        records(pack_pieces(tokenise_and_split(frame(spark, []), tokenizer, 8), 8))
        == []
    )


def test_query_packs_sample_documents_near_optimally(spark, small_dir):
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in expected_pieces(read_sample_documents(small_dir), 2048)
    ]
    packed_df = packed_pieces(spark, small_dir)
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_placed_sequences(packed_df, 2048)
        <= math.ceil(sum(piece[3] for piece in expected) / 2048) + 1
    )


def test_configuration_packing_covers_most_large_sample_pieces_with_minimal_padding(
    data_dir,
):
    lengths = [
        piece[3] for piece in expected_pieces(read_sample_documents(data_dir), 2048)
    ] * 10
    runs = plan_packing(Counter(lengths), 2048)
    run_sizes = np.diff([*(run.first_rank for run in runs), len(lengths)])
    assert run_sizes @ [run.by_configuration for run in runs] >= 0.95 * sum(
        512 < length < 2048 for length in lengths
    )
    assert count_planned_sequences(lengths, 2048) <= 1.001 * sum(lengths) / 2048
