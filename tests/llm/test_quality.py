"""Test quality rules against SQL and Python reference implementations, and on synthetic lines for each rule."""

import textwrap
from collections import Counter

import duckdb
import pytest

from rooftree.llm.duckdb_sql import QUALITY_MEASURES_SQL
from rooftree.llm.quality import QualityRules, clean_lines
from rooftree.llm.queries import quality_filter_results
from tests.compare import assert_rows_equal, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    frame,
    make_edge_case_documents,
    random_sentence,
    records,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_sql_reference(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", read_sample_table(data_dir))
        expected = connection.sql(QUALITY_MEASURES_SQL).to_arrow_table()
    assert_rows_equal(
        quality_filter_results(spark, data_dir).select(METRIC_COLUMNS),
        collect_sorted_rows(expected),
    )


def test_computes_per_row_metrics_for_edge_cases(spark):
    half_repeated_text = (
        f"{random_sentence(1, 20)} {random_sentence(1, 20)} {random_sentence(2, 40)}"
    )
    extra_texts = [
        "a a a a",
        "a b c",
        "a b\nc a b c",
        "x\n \n \nx\nx\r\n",
        half_repeated_text,
        half_repeated_text.rpartition(" ")[0],
    ]
    docs = [*make_edge_case_documents(), *enumerate(extra_texts, 200)]
    cleaned_df = clean_lines(with_conflicting_columns(frame(spark, docs)))
    assert_rows_equal(
        cleaned_df.select(METRIC_COLUMNS), [reference_metrics(*doc) for doc in docs]
    )
    assert all(
        row["odd.name"] == "extra" and not (row["base_failed"] and row["kept"])
        for row in records(cleaned_df)
    )


@pytest.mark.parametrize(
    ("rule", "lines"),
    [
        (
            "punctuation",
            [
                "A heading without an end",
                "buy$$$ now### cheap!!",
                "WOW!! THIS!! WORKS!!",
            ],
        ),
        (
            "navigation",
            ["Home | News | Sport | Help.", "Start > Rentals > Flats.", "Read more..."],
        ),
        (
            "boilerplate",
            [
                "Copyright 2020 Example Ltd.",
                "This site uses cookies.",
                random_sentence("first", 40),
            ],
        ),
    ],
)
def test_each_rule_removes_matching_lines(spark, rule, lines):
    valid_lines = [
        random_sentence("first", 40),
        "",
        'She said: "Yes!"',
        "Yes.",
        "Yes.",
        "Prices rose by 5% to $450.[2]",
        "これです。",
    ]
    valid_lines += ["It has:", f"{random_sentence(2, 90)} See example.org"]
    [row] = records(
        clean_lines(
            frame(spark, [(1, "\n".join([*valid_lines[:3], *lines, *valid_lines[3:]]))])
        )
    )
    assert (row["clean_text"], row[f"n_{rule}_lines"], row["kept"]) == (
        "\n".join(valid_lines),
        3,
        True,
    )


def make_wrapped_text(seed, width):
    return textwrap.fill(
        " ".join(random_sentence((seed, index), 8 + 5 * index) for index in range(6)),
        width,
    )


def test_preserves_hard_wrapped_prose(spark):
    docs = [
        (
            width,
            f"{make_wrapped_text(1, width)}\n\n{make_wrapped_text(2, width)}\n{make_wrapped_text(3, width)}",
        )
        for width in range(40, 121, 8)
    ]
    docs.append((0, make_wrapped_text(4, 72).replace("\n", "\r\n")))
    cleaned_df = clean_lines(frame(spark, docs)).select("doc_id", "clean_text", "kept")
    assert_rows_equal(cleaned_df, [(*doc, True) for doc in docs])


def test_removes_fragments_adjacent_to_wrapped_prose(spark):
    body = make_wrapped_text(1, 72)
    keywords = textwrap.wrap(random_sentence("keywords", 200).rstrip("."), 72)[:-1]
    cases = [
        (f"A longer heading that has no end to it\n{body}", body),
        (f"{body}\n{keywords[0]}\n{keywords[1]}", body),
        (f"Buy now.\n{body}", f"Buy now.\n{body}"),
        (f"{body}\n{keywords[0]}\nAll rights reserved.", body),
        (f"{keywords[0]}\n\n{body}", f"\n{body}"),
        ("\n".join([*keywords, "Buy now."]), "Buy now."),
    ]
    docs_df = frame(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    ).coalesce(1)
    assert_rows_equal(
        clean_lines(docs_df).select("doc_id", "clean_text"),
        [(doc_id, expected) for doc_id, (_, expected) in enumerate(cases)],
    )


def test_removes_multilingual_and_custom_notices(spark):
    body = random_sentence(1, 60)
    notices = (
        "Alle Rechte vorbehalten.\nTOUS DROITS RÉSERVÉS.\nEste sitio utiliza cookies."
    )
    docs_df = frame(spark, [(1, f"{body}\n{notices}\nSponsored post.")])
    assert_rows_equal(
        clean_lines(docs_df).select("clean_text"), [(f"{body}\nSponsored post.",)]
    )
    for phrases, remaining_text in [
        (("sponsored post",), notices),
        ((), f"{notices}\nSponsored post."),
    ]:
        cleaned_df = clean_lines(docs_df, QualityRules(notice_phrases=phrases))
        assert_rows_equal(
            cleaned_df.select("clean_text"), [(f"{body}\n{remaining_text}",)]
        )


def test_rejects_document_when_too_much_text_is_removed(spark):
    menu = " | ".join(random_sentence("menu", 90).split())
    [row] = records(
        clean_lines(frame(spark, [(1, f"{random_sentence(1, 60)}\n{menu}")]))
    )
    assert (row["base_failed"], row["kept"], row["clean_text"]) == (
        False,
        False,
        random_sentence(1, 60),
    )
    assert 0.5 < row["lost_share"] < 0.75


def test_filter_results_match_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_table(data_dir, "labels").to_pylist()
    }
    labelled_rows = [
        row
        for row in records(quality_filter_results(spark, data_dir))
        if row["doc_id"] in labels
    ]
    matches = [
        row["kept"] == labels[row["doc_id"]]
        for row in labelled_rows
        if row["n_words"] >= 50
    ]
    assert sum(matches) >= 0.99 * len(matches)


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark):
    filtered_df = clean_lines(frame(spark, [(1, "a")])).where("kept")
    assert get_physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_handles_empty_input(spark):
    assert records(clean_lines(frame(spark, []))) == []
