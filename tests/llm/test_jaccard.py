"""Test the Jaccard similarity join against brute-force and SQL references."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rooftree.llm.duckdb_sql import SIMILAR_DOCUMENTS_SQL
from rooftree.llm.jaccard import (
    SimilarityConfig,
    count_overlaps,
    drop_near_duplicates,
    cluster_similar_documents,
    find_similar_pairs,
)
from rooftree.llm.queries import near_duplicate_clusters
from rooftree.llm.ragged import RaggedArray
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import (
    apply_random_edits,
    frame,
    make_edge_case_documents,
    random_sentence,
    records,
    read_sample_table,
    with_conflicting_columns,
    split_words,
)


def shingles(text, n):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force(docs, n, threshold_pct):
    sets = [shingles(text, n) for _, text in docs]
    clusters = [{idx} for idx in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if sets[a] and 100 * (overlap := len(sets[a] & sets[b])) >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            for idx in (merged := clusters[a] | clusters[b]):
                clusters[idx] = merged
    for (doc_id, _), doc_shingles, cluster in zip(docs, sets, clusters):
        yield doc_id, len(doc_shingles), min(
            (docs[idx][0] for idx in cluster if docs[idx][0] is not None), default=None
        )


def assert_matches_brute_force(spark, docs, n, threshold_pct, **options):
    result_df = cluster_similar_documents(
        with_conflicting_columns(frame(spark, docs)),
        SimilarityConfig(n, threshold_pct),
        **options,
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_shingles", "component_id"),
        brute_force(docs, n, threshold_pct),
    )


@settings(max_examples=60)
@given(st.lists(st.sets(st.integers(0, 12)), min_size=1, max_size=30))
def test_count_overlaps_matches_set_intersection_sizes(sets):
    overlaps = count_overlaps(
        RaggedArray.from_rows([list(row) for row in sets], np.int64)
    )
    assert overlaps.tolist() == [[len(a & b) for b in sets] for a in sets]


def test_handles_edge_cases_transitive_matches_and_pairs_at_threshold(spark):
    words = random_sentence("chain", 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 7)]
    at_threshold = random_sentence("edge", 23).split()
    below_threshold = random_sentence("beyond", 23).split()
    pairs = [
        " ".join(part)
        for part in (
            at_threshold,
            at_threshold[:20],
            below_threshold,
            below_threshold[:19],
        )
    ]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "",
        "a b c d",
        "a b c d a b c d",
        random_sentence("no id", 80),
    ]
    assert_matches_brute_force(
        spark,
        [
            *make_edge_case_documents(),
            *enumerate([*reversed(chain), *pairs, *short_texts], 200),
        ],
        4,
        85,
    )


@pytest.mark.parametrize(("n", "percent"), [(1, 60), (3, 80)])
def test_splitting_large_blocks_into_bands_preserves_clusters(spark, n, percent):
    rng = random.Random(n)
    texts = [random_sentence("family", 60)]
    for seed in range(150):
        texts.append(
            apply_random_edits(
                rng.choice(texts), seed, rng.randint(0, 3) * (6 if n == 1 else 1)
            )
        )
    texts += [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(80)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), n, percent, band_rows=4)


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = list(
        dict.fromkeys(
            apply_random_edits(random_sentence(seed % 2, 50), seed, seed % 4)
            for seed in range(60)
        )
    )
    sets = [shingles(text, 2) for text in texts]
    scored_pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
    ]
    extra_docs = [(100, texts[3]), (None, texts[4]), (101, None)]
    pairs_df, members_df = find_similar_pairs(
        frame(spark, [*enumerate(texts), *extra_docs]),
        SimilarityConfig(2, 80),
        band_rows=4,
    )
    assert_rows_equal(pairs_df, [pair for pair in scored_pairs if pair[3] >= 0.8])
    assert_rows_equal(
        members_df, [*enumerate(range(len(texts))), (100, 3), (None, 4), (101, 101)]
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third = (random_sentence(seed, 200) for seed in range(3))
    docs = [
        (5, first),
        (3, apply_random_edits(first, 1, 1)),
        (None, first),
        (9, first),
        (7, second),
        (7, second),
        (7, third),
        (None, "alone"),
        (1, None),
        (2, " "),
        (2, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(frame(spark, docs))
    ).select("doc_id", "text")
    assert_rows_equal(
        deduplicated_df,
        [docs[1], (7, second), (7, third), (None, "alone"), (1, None), (2, " ")],
    )


def test_handles_empty_input(spark):
    assert records(cluster_similar_documents(frame(spark, []))) == []


def test_query_matches_duckdb_reference(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", read_sample_table(data_dir))
        expected = connection.sql(SIMILAR_DOCUMENTS_SQL).to_arrow_table()
    assert_rows_equal(
        near_duplicate_clusters(spark, data_dir), collect_sorted_rows(expected)
    )
