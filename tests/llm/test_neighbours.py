"""Test multiprobe LSH nearest-neighbour search against brute force."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from rooftree.llm.multiprobe import (
    HashFamily,
    compute_norm_bands,
    build_probe_sequence,
    tune_hash_family,
    tune_bands,
)
from rooftree.llm.neighbours import find_nearest_neighbours
from rooftree.llm.queries import nearest_embeddings
from tests.compare import assert_rows_equal
from tests.llm.corpus import frame, records, read_sample_table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def validate_and_compute_recall(result_df, vectors, k=20):
    """Validate scores, ordering and ranks, then return recall@k. IDs must be row indices into `vectors`."""
    rows_by_query, hits = defaultdict(list), []
    for row in records(result_df.orderBy("rank")):
        rows_by_query[row["query_id"]].append(row)
    assert sorted(rows_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in rows_by_query.items():
        scores = np.einsum(
            "ij,j->i", vectors.astype(float), vectors[query_id].astype(float)
        )
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        retrieved_ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert retrieved_ids == [
            vec_id for vec_id in exact_ranking if vec_id in retrieved_ids
        ]
        assert [row["score"] for row in rows] == pytest.approx(
            scores[retrieved_ids], rel=1e-12
        )
        hits += [vec_id in retrieved_ids for vec_id in exact_ranking[:k]]
    return np.mean(hits)


def make_clustered_vectors(n_vectors, n_clusters):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((n_clusters, 24))
    points = centres[
        rng.integers(n_clusters, size=n_vectors)
    ] + 0.1 * rng.standard_normal((n_vectors, 24))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_probes_each_adjacent_bucket_once_ordered_by_boundary_distance():
    perturbations = build_probe_sequence(3, 100)
    assert sorted(map(tuple, perturbations[:, :3] - perturbations[:, :2:-1])) == list(
        product((-1, 0, 1), repeat=3)
    )
    assert [np.flatnonzero(row).tolist() for row in perturbations[:4]] == [
        [],
        [0],
        [1],
        [0, 1],
    ]


def test_first_probe_is_query_bucket():
    vectors = make_clustered_vectors(50, 5)
    family = HashFamily.draw(24, radius=1.0, hashes=6, width=2.0)
    assert np.array_equal(
        family.probe_keys(3 * vectors)[:, :, 0], family.bucket_keys(vectors)
    )


def test_tuned_hash_tables_scan_small_fraction_of_clustered_data():
    vectors = make_clustered_vectors(4000, 100)
    neighbours = np.argsort(-vectors[:50] @ vectors.T)[:, 1:11].ravel()
    family = tune_hash_family(
        vectors[:50].repeat(10, axis=0),
        vectors[neighbours],
        vectors[::4],
        10**7,
        1.0,
        recall=0.95,
    )
    bucket_keys = family.bucket_keys(vectors)
    assert (
        np.mean(
            [
                np.isin(bucket_keys, probes).any(axis=1)
                for probes in family.probe_keys(vectors[50:80])
            ]
        )
        < 0.03
    )


@pytest.mark.parametrize(("long_rows", "factor"), [(1, 10), (5, 1.5), (40, 1000)])
def test_high_norm_outliers_do_not_inflate_candidate_set(long_rows, factor):
    vectors = make_clustered_vectors(4000, 100)
    vectors[-long_rows:] *= factor
    neighbours = np.argsort(-vectors[:200] @ vectors.T)[:, :20]
    bands = compute_norm_bands((norm, 1) for norm in np.linalg.norm(vectors, axis=1))
    index = tune_bands(
        vectors[:100].repeat(20, axis=0),
        vectors[neighbours[:100].ravel()],
        vectors[::4],
        bands,
        0.96,
    )
    bucket_keys = index.bucket_keys(vectors)
    is_candidate = np.array(
        [
            np.isin(bucket_keys, probes).any(axis=1)
            for probes in index.probe_keys(vectors[100:200])
        ]
    )
    assert is_candidate.mean() < 0.1 and index.measured_recall >= 0.96
    assert np.take_along_axis(is_candidate, neighbours[100:], axis=1).mean() >= 0.9


def test_tuning_meets_target_recall_in_worst_case():
    vectors = np.random.default_rng(3).standard_normal((1000, 24))
    family = tune_hash_family(
        vectors,
        -vectors,
        vectors,
        len(vectors),
        np.linalg.norm(vectors, axis=1).max(),
        recall=1.0,
    )
    assert (
        (family.probe_keys(vectors) == family.bucket_keys(-vectors)[:, :, None])
        .any(axis=(1, 2))
        .all()
    )


def test_query_meets_target_recall(spark, data_dir):
    table = read_sample_table(data_dir, "embeddings").sort_by("vec_id")
    assert (
        validate_and_compute_recall(
            nearest_embeddings(spark, data_dir),
            np.array(table["embedding"].to_pylist()),
        )
        >= 0.9
    )


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.standard_normal((3000, 16)) * rng.lognormal(0, 0.5, (3000, 1))
    ).astype(np.float32)
    vectors[::3] = 4 * vectors[1]
    vectors_df = frame(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        tuning_queries=60,
        cell_components=16 * 20,
    )
    assert validate_and_compute_recall(result_df, vectors) >= 0.9


def test_handles_edge_cases_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (3, [-1]),
        (4, [0, 1]),
        (4, [3, 1, 9]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0, -0.0]),
        (8, [1, None]),
        (9, [1, math.nan]),
        (20, [math.inf]),
        (None, [9]),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, [*valid_rows, *invalid_rows], VECTORS_SCHEMA)
    )
    result_df = find_nearest_neighbours(vectors_df, vectors_df.where("vec_id % 20 = 0"))
    assert_rows_equal(
        result_df, [(0, 1, 4, 3.0), (0, 2, 1, 2.0), (0, 3, 2, 2.0), (0, 4, 3, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    rows = frame(spark, rows, VECTORS_SCHEMA)
    assert records(find_nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))) == []
