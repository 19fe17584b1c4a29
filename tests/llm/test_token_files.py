"""Test token files for lossless round trips, on-disk layout and random access."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from rooftree.llm.queries import token_file_index
from rooftree.llm.token_files import TokenFile, read_documents, write_token_files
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

TOKENIZER_FILE = "byte_bpe_50k.json"


def make_tokenizer(spark, end_id=2):
    return DocumentTokenizer(spark, vocabulary_path(TOKENIZER_FILE), end_id)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("token files")
    docs_df = with_conflicting_columns(frame(spark, make_edge_case_documents()))
    manifest_df = write_token_files(
        docs_df,
        str(corpus_dir),
        make_tokenizer(spark),
        sequence_length=16,
        tokens_per_file=150,
    )
    return corpus_dir, records(manifest_df.orderBy("first_token"))


def test_edge_case_documents_round_trip_in_id_order(spark, odd_corpus):
    corpus_dir, manifest = odd_corpus
    # Simulate an orphan file left by a failed task.
    (corpus_dir / "tokens-000000-0000-stray.arrows").write_bytes(b"cut off")
    actual = records(read_documents(spark, str(corpus_dir)).orderBy("start"))

    doc_ids, texts = zip(*make_edge_case_documents())
    tokens = [
        np.array([*ids, 2], "<u4").tobytes()
        for ids in reference_token_ids(TOKENIZER_FILE, texts)
    ]
    assert Counter((row["doc_id"], row["ids"]) for row in actual) == Counter(
        zip(doc_ids, tokens)
    )
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(filter(lambda doc_id: doc_id is not None, doc_ids)),
    ]
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual), initial=0)
    )[:-1]
    assert len(manifest) > 3 and sum(entry["n_documents"] for entry in manifest) == len(
        actual
    )


def test_memory_mapped_sequences_support_random_access(spark, odd_corpus):
    corpus_dir, manifest = odd_corpus
    stream = b"".join(
        row["ids"]
        for row in records(read_documents(spark, str(corpus_dir)).orderBy("start"))
    )
    for entry in manifest:
        allocated_before = pa.total_allocated_bytes()
        token_file = TokenFile(str(corpus_dir / entry["file"]))
        assert (
            pa.total_allocated_bytes() <= allocated_before
            and len(token_file) == entry["n_sequences"]
        )
        tokens = np.frombuffer(stream, "<u4")[entry["first_token"] :][
            : entry["n_tokens"]
        ]
        for index in (len(token_file) - 1, 0, len(token_file) // 2):
            ids, mask = token_file[index]
            assert len(ids) == 16 and ids.dtype == np.uint16 and not ids.flags.owndata
            assert ids[mask.to_pylist()].tolist() == tokens[16 * index :][:16].tolist()


def test_does_not_overwrite_completed_corpus(spark, odd_corpus):
    with pytest.raises(FileExistsError):
        write_token_files(frame(spark, []), str(odd_corpus[0]), make_tokenizer(spark))


def test_handles_large_token_ids_and_documents_ending_on_sequence_boundary(
    spark, tmp_path
):
    docs_df = frame(spark, [(1, "a"), (2, "b")])
    manifest_df = write_token_files(
        docs_df, str(tmp_path), make_tokenizer(spark, end_id=70_000), sequence_length=2
    )
    assert sum(entry["n_sequences"] for entry in records(manifest_df)) == 2
    expected = [
        (1, 0, 2, np.array([64, 70_000], "<u4").tobytes()),
        (2, 2, 2, np.array([65, 70_000], "<u4").tobytes()),
    ]
    assert_rows_equal(read_documents(spark, str(tmp_path)), expected)


def test_handles_empty_input(spark, tmp_path):
    assert (
        records(
            write_token_files(frame(spark, []), str(tmp_path), make_tokenizer(spark))
        )
        == []
    )
    assert records(read_documents(spark, str(tmp_path))) == []


def test_token_file_index_lists_sample_documents_across_multiple_files(
    spark, small_dir, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    doc_ids, texts = zip(*sorted(read_sample_documents(small_dir)))
    tokens = [
        np.array([*ids, 2], "<u4") for ids in reference_token_ids(TOKENIZER_FILE, texts)
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, tokens), initial=0),
        map(len, tokens),
        map(zlib.crc32, tokens),
    )
    assert_rows_equal(token_file_index(spark, small_dir), expected)
