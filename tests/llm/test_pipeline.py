"""Test the pipeline end to end on a synthetic corpus with a targeted case for each stage."""

import numpy as np

import corpus_pipeline
from rooftree.runtime import written
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    frame,
    reference_token_ids,
    random_sentence,
    records,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, rows):
    docs_df = frame(spark, rows, DOCUMENTS_SCHEMA)
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == frame(spark, [], DOCUMENTS_SCHEMA).dtypes
        docs_df = written(stage(spark, with_conflicting_columns(docs_df), ""))
        yield name, records(docs_df)


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(spark):
    clean_docs = {
        doc_id: random_sentence(doc_id, 30_000 if doc_id == 7 else 120)
        for doc_id in [None, *range(60)]
    }
    passage = random_sentence("passage", 51)
    dirty_docs = {
        100: random_sentence("foreign", 120, "жзклмнопр"),
        101: " | ".join(random_sentence("menu", 120).split()),
        102: clean_docs[1],
        103: apply_random_edits(clean_docs[2], 1, 1),
        104: f"{random_sentence('a', 90)}\n{passage}",
        105: f"{passage}\n{random_sentence('b', 90)}",
    }
    texts = [
        *clean_docs.items(),
        (3, clean_docs[3]),
        *dirty_docs.items(),
        *enumerate(EDGE_CASE_TEXTS, 200),
    ]
    rows = [
        (doc_id, text, "xx" if doc_id in range(50) else None, None, None)
        for doc_id, text in texts
    ]
    results = dict(run_pipeline_stages(spark, rows))

    def get_remaining_dirty_ids(stage):
        return {row["doc_id"] for row in results[stage]} & dirty_docs.keys()

    assert get_remaining_dirty_ids("language_id") == {101, 102, 103, 104, 105}
    assert get_remaining_dirty_ids("quality_rules") == {102, 103, 104, 105}
    assert get_remaining_dirty_ids("ngram_jaccard_join") == {104, 105}
    final_rows = results["suffix_array_dedup"]
    assert len(final_rows) == len(clean_docs) + 2
    assert {row["doc_id"]: row["text"].strip() for row in final_rows} == clean_docs | {
        104: random_sentence("a", 90),
        105: random_sentence("b", 90),
    }
    assert all(
        (row["lang"], row["n_chars"]) == ("xx", len(row["text"])) for row in final_rows
    )
    assert {row["doc_id"] for row in results["best_fit_packing"]} == {
        row["doc_id"] for row in final_rows
    }


def test_handles_empty_input(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_language_filter_only_drops_texts_without_letters_when_unlabelled(spark):
    docs_df = frame(
        spark,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ],
        DOCUMENTS_SCHEMA,
    )
    expected = [
        (text, None) for text in EDGE_CASE_TEXTS if any(map(str.isalpha, text or ""))
    ]
    assert_rows_equal(
        corpus_pipeline.keep_known_languages(spark, docs_df, "").select("text", "lang"),
        expected,
    )


def test_pipeline_packs_tokens_of_clean_documents(spark, tmp_path):
    texts = [random_sentence(doc_id, 80) for doc_id in range(40)]
    rows = [
        (doc_id, text, "xx", None, None)
        for doc_id, text in enumerate([*texts, texts[0], None, "Too short."])
    ]
    frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        np.array([*ids, 0], "<u4").tobytes()
        for ids in reference_token_ids("word_bpe_49k.json", texts)
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids"),
        enumerate(expected),
    )
