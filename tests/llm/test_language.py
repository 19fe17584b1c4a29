"""Test character n-gram models against a reference, and language ID on held-out texts and unknown languages."""

import math
import zlib
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pyarrow as pa
import pytest

from rooftree.llm import language
from rooftree.llm.language import ALPHABET_SIZE, DISCOUNT, LanguageIdentifier
from rooftree.llm.queries import document_languages
from tests.llm.corpus import (
    frame,
    make_edge_case_documents,
    random_sentence,
    records,
    read_sample_table,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
# Alphabets for two synthetic languages.
LETTERS_BY_LANGUAGE = {"aa": "aaabeeklm", "uu": "uuuooéstm"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (random_sentence(seed, 60, letters), lang)
        for lang, letters in LETTERS_BY_LANGUAGE.items()
        for seed in range(80)
    ]
    return with_conflicting_columns(
        frame(
            spark,
            [*rows, rows[0], (None, "aa"), ("12", "nn"), ("zzz", None)],
            LABELLED_SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def identifier(labelled):
    return LanguageIdentifier.fit(labelled)


def reference_kneser_ney_model(texts, order):
    """Fit an interpolated Kneser-Ney model and return a function that computes a text's cross-entropy.

    Texts must consist of lower-case words separated by single spaces.
    """

    def extract_ngrams(text):
        return [
            f"{' ' * (order - 1)}{text} "[start : start + order]
            for start in range(len(text) + 1)
        ]

    counts = {order: Counter(ngram for text in texts for ngram in extract_ngrams(text))}
    counts_by_context = defaultdict(list)
    for n in range(order, 0, -1):
        counts[n - 1] = Counter(ngram[1:] for ngram in counts[n])
        for ngram, count in counts[n].items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / ALPHABET_SIZE
        context_counts = counts_by_context[ngram[:-1]]
        discounted_count = max(counts[len(ngram)][ngram] - DISCOUNT, 0)
        backoff_prob = probability(ngram[1:])
        return (
            (discounted_count + DISCOUNT * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return lambda text: np.mean(
        [-math.log2(probability(ngram)) for ngram in extract_ngrams(text)]
    )


def test_cross_entropy_matches_interpolated_kneser_ney(spark):
    fitted = LanguageIdentifier.fit(
        frame(spark, [("Abra, cad 7 abra!", "x"), (" a\nbar", "x")], LABELLED_SCHEMA),
        order=3,
    )
    entropies, lengths = fitted.models.cross_entropies(pa.array(["BARBARA?  zab", "?"]))
    expected = reference_kneser_ney_model(["abra cad abra", "a bar"], 3)("barbara zab")
    assert entropies[0, 0] == pytest.approx(expected) and lengths.tolist() == [12, 0]


def test_query_matches_reference_models_fitted_on_training_split(spark, tmp_path):
    # Three synthetic languages that are hard to distinguish.
    letters = {"aa": "aabekl", "ee": "abeekl", "kk": "abekkl", None: "abekl"}
    docs = [
        (n, random_sentence(n, 1 + n % 7, letters[lang])[:-1], lang)
        for n, lang in zip(range(400), cycle(letters))
    ]
    frame(spark, docs, "doc_id long, text string, lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    train_docs = [doc for doc in docs if zlib.crc32(b"%d" % doc[0]) % 5]
    models = {
        lang: reference_kneser_ney_model(
            [doc[1] for doc in train_docs if doc[2] == lang], 4
        )
        for lang in filter(None, letters)
    }
    predictions = records(document_languages(spark, str(tmp_path)).orderBy("doc_id"))
    for row, (_, text, _) in zip(predictions, docs, strict=True):
        cross_entropy, lang = min((model(text), lang) for lang, model in models.items())
        assert (row["lang_pred"], row["cross_entropy"]) == (
            lang,
            pytest.approx(cross_entropy),
        )


def test_cross_entropy_is_independent_of_batch_size(identifier, monkeypatch):
    texts = pa.array(
        [random_sentence(1, 3), random_sentence(2, 500), "", random_sentence(3, 40)]
    )
    expected, _ = identifier.models.cross_entropies(texts)
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 97)
    assert identifier.models.cross_entropies(texts)[0] == pytest.approx(expected)


def test_accepts_known_languages_and_rejects_unknown(spark, identifier):
    mixed_text = f"{random_sentence('start', 300, LETTERS_BY_LANGUAGE['aa'])} {random_sentence('rest', 3000, LETTERS_BY_LANGUAGE['uu'])}"
    texts = [
        random_sentence("new", 30, LETTERS_BY_LANGUAGE["aa"]).upper(),
        mixed_text,
        random_sentence(1, 30, "жзклмн"),
        random_sentence(1, 30, "qwxzjv"),
    ]
    predictions = records(
        identifier.identify(frame(spark, enumerate(texts))).orderBy("doc_id")
    )
    assert [row["lang_pred"] for row in predictions[:2]] == ["aa", "uu"]
    assert [(row["rejected"], round(row["score"])) for row in predictions] == [
        (False, 1),
        (False, 1),
        (True, 0),
        (True, 0),
    ]


def test_handles_edge_cases(spark, identifier):
    docs = [*make_edge_case_documents(), (300, "\u0301 ²")]
    predictions = records(
        identifier.identify(with_conflicting_columns(frame(spark, docs)))
    )
    assert len(predictions) == len(docs)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in LETTERS_BY_LANGUAGE and 0 <= row["score"] <= 1
        else:
            assert (
                row["lang_pred"],
                row["score"],
                row["cross_entropy"],
                row["rejected"],
            ) == ("und", 0, None, True)


def test_model_size_respects_max_grams(labelled):
    pruned = LanguageIdentifier.fit(labelled, max_grams=400)
    assert (
        200
        < sum(
            len(level.grams.keys)
            for levels in pruned.models.levels.values()
            for level in levels
        )
        <= 400
    )
    texts = pa.array(
        [
            random_sentence("new", 30, letters)
            for letters in LETTERS_BY_LANGUAGE.values()
        ]
    )
    assert list(pruned.classify(texts)["lang_pred"]) == list(LETTERS_BY_LANGUAGE)


def test_does_not_prune_when_within_max_grams(labelled, identifier):
    def count_ngrams(fitted):
        return [
            len(level.grams.keys)
            for levels in fitted.models.levels.values()
            for level in levels
        ]

    assert count_ngrams(
        LanguageIdentifier.fit(labelled, max_grams=sum(count_ngrams(identifier)))
    ) == count_ngrams(identifier)


def test_pruned_probability_mass_is_added_to_backoff_weight(spark):
    text = "ab " * 20 + " ".join(f"a{letter}" for letter in "cdefghijkl")
    fitted = LanguageIdentifier.fit(
        frame(spark, [(text, "x")], LABELLED_SCHEMA), order=2, max_grams=6
    )
    bigram_level = fitted.models.levels["x"][1]
    bigram = np.array([[ord("a"), ord("b")]], np.uint32)
    assert bigram_level.grams.get(language._hash_rows(bigram), 0.0) == pytest.approx(
        (20 - DISCOUNT) / 30
    )
    assert bigram_level.contexts.get(
        language._hash_rows(bigram[:, :1]), 1.0
    ) == pytest.approx((10 + DISCOUNT) / 30)


def test_breaks_ties_by_language_order(spark):
    train_df = frame(spark, [("same", "b"), ("same", "a")], LABELLED_SCHEMA)
    predictions = LanguageIdentifier.fit(train_df).classify(pa.array(["same"]))
    assert (predictions["lang_pred"][0], predictions["score"][0]) == (
        "a",
        pytest.approx(0.5),
    )


def test_predicts_undetermined_when_training_set_is_empty(spark):
    empty_model = LanguageIdentifier.fit(frame(spark, [], LABELLED_SCHEMA))
    assert records(empty_model.identify(frame(spark, []))) == []
    predictions = records(
        empty_model.identify(frame(spark, [(1, "words"), (2, None)])).orderBy("doc_id")
    )
    assert [
        (row["lang_pred"], row["score"], row["rejected"]) for row in predictions
    ] == [("und", 0, False), ("und", 0, True)]


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(data_dir).to_pylist()
    }
    predictions = records(document_languages(spark, data_dir))
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels}
    assert {row["doc_id"]: row["held_out"] for row in predictions} == held_out
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] and not row["rejected"]
        for row in predictions
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
