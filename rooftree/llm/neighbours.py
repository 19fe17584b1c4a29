"""Approximate maximum inner product search using multi-probe LSH with exact reranking.

Buckets are hash-partitioned into *cells* by key. Each corpus row is shuffled once per table and each query once per
cell it probes, so shuffle size is linear in the input size. Each cell merges the candidates from all the buckets a
query probes there, scores them exactly, and emits only the top k. Skewed cells with too many rows or queries are
split into tiles, so buckets are never truncated.

The number of hashes and probes is tuned against a brute-force search on a bounded sample of the queries.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.llm.multiprobe import TABLES, BandedIndex, compute_norm_bands, tune_bands
from rooftree.llm.ragged import RaggedArray, concat_ranges, run_offsets
from rooftree.llm.tasks import (
    Columns,
    iter_chunks,
    groups,
    rows_to_column_batches,
    map_batches,
    map_chunks,
    map_groups,
    written_steps,
)
from rooftree.operators.joins import join_lookup
from rooftree.runtime import materialise, create_local_df, written

TUNING_QUERIES = 256
TUNING_ROWS = 2048
# Target number of vector components per cell. A tile holds at most twice this on each side (corpus and query).
CELL_COMPONENTS = 1 << 20

_QUERY_BATCH_SIZE = 128
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_TOP_K_SCHEMA = "query_id long, ids array<long>, scores array<double>"
# The norm histogram uses log-scale bins 2% wide; about 70,000 bins cover the full range of doubles.
_NORM_BIN_RATIO = 1.02

log = logging.getLogger(__name__)


def find_nearest_neighbours(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tuning_queries: int = TUNING_QUERIES,
    cell_components: int = CELL_COMPONENTS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top `k` corpus rows by inner product: `query_id`, `rank`, `vec_id`, `score`.

    Scores are exact, in double precision. Ties are broken by the smaller id, and a row with the query's own id is
    excluded. `recall` is the target recall; the achieved recall is measured on at most `tuning_queries` queries and
    logged. A query whose buckets hold fewer than `k` rows falls back to brute-force search.

    Corpus rows and queries are dropped if their id is null, or their vector is null, all zeros, or has a null or
    non-finite component. Both inputs are deduplicated by id, keeping the greatest vector. Shorter vectors are
    zero-padded. Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = corpus_df.sparkSession
    with written_steps(spark):
        corpus_df, queries_df = (
            written(_get_valid_vectors(df, id_col, vector_col))
            for df in (corpus_df, queries_df)
        )
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        norms_df = corpus_df.select(F.greatest(norm, F.lit(1e-150)).alias("length"))
        histogram_df = norms_df.groupBy(F.rint(F.log(_NORM_BIN_RATIO, "length"))).agg(
            F.max("length"), F.count("*")
        )
        bands = compute_norm_bands(row[1:] for row in histogram_df.collect())
        dimension = corpus_df.union(queries_df).agg(F.max(F.size("vector"))).first()[0]

        query_sample_df = written(_sample(queries_df, tuning_queries))
        true_pairs = (
            _explode_top_k(
                _brute_force_search(
                    corpus_df, query_sample_df, dimension, k, cell_components
                )
            )
            .join(
                query_sample_df.selectExpr("id as query_id", "vector as query"),
                "query_id",
            )
            .join(corpus_df.selectExpr("id as vec_id", "vector as neighbour"), "vec_id")
            .toArrow()
        )
        if not len(true_pairs):
            return create_local_df(spark, [], StructType.fromDDL(_RESULT_SCHEMA))
        tuning_vectors = (
            true_pairs["query"],
            true_pairs["neighbour"],
            _sample(corpus_df, TUNING_ROWS).toArrow()["vector"],
        )
        index = tune_bands(
            *(
                _to_matrix(vectors.combine_chunks(), dimension)
                for vectors in tuning_vectors
            ),
            bands,
            recall,
        )
        log.info(
            "%d band(s) of length found %.3f of %d true neighbours",
            len(bands),
            index.measured_recall,
            len(true_pairs),
        )

        cell_count = -(-sum(bands.values()) * TABLES * dimension // cell_components)
        assign_cells = partial(
            _partition_into_cells,
            spark.sparkContext.broadcast(index),
            dimension,
            cell_count,
        )
        top_k_df = _search_cells(
            assign_cells(corpus_df, probing=False),
            assign_cells(queries_df, probing=True),
            dimension,
            k,
            cell_components,
        )
        top_k_df = written(top_k_df.where(F.size("ids") == k))
        fallback_queries_df = written(
            queries_df.join(top_k_df.selectExpr("query_id as id"), "id", "left_anti")
        )
        if not fallback_queries_df.isEmpty():
            top_k_df = top_k_df.union(
                _brute_force_search(
                    corpus_df, fallback_queries_df, dimension, k, cell_components
                )
            )
        return materialise(_explode_top_k(top_k_df))


def _get_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    if dict(df.dtypes)["vector"] != "array<float>":
        df = df.withColumn("vector", F.col("vector").cast("array<double>"))
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_df = df.where(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return (
        valid_df.groupBy("id")
        .agg(F.max("vector").alias("vector"))
        .select("vector", "id")
    )


def _sample(df: DataFrame, count: int) -> DataFrame:
    return df.orderBy(F.xxhash64("id")).limit(count)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    vectors = RaggedArray.from_list(vectors)
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.lengths[:, None]] = vectors.values
    return matrix


def _explode_top_k(top_k_df: DataFrame) -> DataFrame:
    exploded_df = top_k_df.select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "found")
    )
    return exploded_df.selectExpr(
        "query_id", "place + 1 as rank", "found.ids as vec_id", "found.scores as score"
    )


def _brute_force_search(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    dimension: int | None,
    k: int,
    cell_components: int,
) -> DataFrame:
    """Compute the exact top k by assigning all rows and queries to a single bucket."""
    single_bucket = {
        "cell": F.lit(0).cast("long"),
        "keys": F.array(F.lit(0).cast("long")),
    }
    return _search_cells(
        corpus_df.withColumns(single_bucket),
        queries_df.withColumns(single_bucket),
        dimension or 1,
        k,
        cell_components,
    )


def _partition_into_cells(
    index: Broadcast[BandedIndex],
    dimension: int,
    cell_count: int,
    df: DataFrame,
    probing: bool,
) -> DataFrame:
    schema = f"id long, vector {dict(df.dtypes)['vector']}, cells array<struct<cell: long, keys: array<long>>>"
    hashed_df = map_chunks(
        df,
        partial(_hash_batch_to_cells, index, dimension, cell_count, probing),
        schema,
        256 * dimension,
    )
    return written(hashed_df).select("vector", "id", F.inline("cells"))


def _hash_batch_to_cells(
    index: Broadcast[BandedIndex],
    dimension: int,
    cell_count: int,
    probing: bool,
    batch: pa.RecordBatch,
) -> Columns:
    """Compute each vector's bucket keys (or probe keys, if `probing`) and group them by cell."""
    vectors = _to_matrix(batch["vector"], dimension)
    keys = (
        index.value.probe_keys(vectors) if probing else index.value.bucket_keys(vectors)
    )
    keys = np.take_along_axis(
        keys, (keys % cell_count).argsort(axis=1, kind="stable"), axis=1
    )
    cells = keys % cell_count
    cell_offsets = run_offsets(
        (cells + cell_count * np.arange(len(batch))[:, None]).ravel()
    )
    keys_by_cell = pa.record_batch(
        {
            "cell": cells.flat[cell_offsets[:-1]],
            "keys": RaggedArray(keys.ravel(), cell_offsets).to_list(),
        }
    )
    row_offsets = cell_offsets.searchsorted(np.arange(len(batch) + 1) * keys.shape[1])
    keys_by_cell = pa.ListArray.from_arrays(row_offsets, keys_by_cell.to_struct_array())
    return {"id": batch["id"], "vector": batch["vector"], "cells": keys_by_cell}


def _search_cells(
    corpus_df: DataFrame,
    queries_df: DataFrame,
    dimension: int,
    k: int,
    cell_components: int,
) -> DataFrame:
    """Return each query's top k among the corpus rows that share one of its `keys` in the same `cell`."""
    combined_df = corpus_df.withColumn("asks", F.lit(False)).unionByName(
        queries_df.withColumn("asks", F.lit(True))
    )
    is_query = F.col("asks")

    def count_splits(condition: Column) -> Column:
        return F.ceil(F.count_if(condition) * dimension / (2 * cell_components))

    splits_df = combined_df.groupBy("cell").agg(
        count_splits(~is_query).alias("row_parts"),
        count_splits(is_query).alias("query_parts"),
    )
    tiled_df = (
        join_lookup(
            combined_df,
            written(splits_df.where("row_parts > 0 and query_parts > 0")),
            ["cell"],
            "inner",
        )
        .withColumn(
            "own", F.expr("pmod(xxhash64(id), if(asks, query_parts, row_parts))")
        )
        .withColumn(
            "other",
            F.explode(F.expr("sequence(0, if(asks, row_parts, query_parts) - 1)")),
        )
        .withColumn(
            "tile", F.expr("xxhash64(cell, if(asks, other, own), if(asks, own, other))")
        )
        .select("tile", "asks", "id", "vector", "keys")
    )

    def search_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tile in tiles:
            yield from rows_to_column_batches(_search_tile(tile, dimension, k))

    partial_top_k_df = map_groups(tiled_df, "tile", search_tiles, _TOP_K_SCHEMA).select(
        "ids", "scores", "query_id"
    )
    sorted_df = partial_top_k_df.repartition("query_id").sortWithinPartitions(
        "query_id"
    )
    return map_batches(
        sorted_df,
        lambda batches: rows_to_column_batches(_merge_top_k(batches, k)),
        _TOP_K_SCHEMA,
    )


def _best(query_id: int, ids: np.ndarray, scores: np.ndarray, k: int) -> dict[str, Any]:
    """Select the top `k` by score. `ids` must be distinct and ascending, so that ties go to the smaller id."""
    if len(ids) > k:
        top_indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        ids = ids[top_indices]
        scores = scores[top_indices]
    order = np.argsort(-scores, kind="stable")[:k]
    return {"query_id": query_id, "ids": ids[order], "scores": scores[order]}


def _search_tile(
    tile: pa.RecordBatch, dimension: int, k: int
) -> Iterator[dict[str, Any]]:
    ids = tile["id"].to_numpy()
    vectors = _to_matrix(tile["vector"], dimension)
    keys = RaggedArray.from_list(tile["keys"])
    is_query = tile["asks"].to_numpy(zero_copy_only=False)
    corpus_indices = np.flatnonzero(~is_query)
    corpus_indices = corpus_indices[ids[corpus_indices].argsort()]
    corpus_ids = ids[corpus_indices]
    corpus_vectors = vectors[corpus_indices]
    corpus_keys = keys.take(corpus_indices)
    key_order = corpus_keys.values.argsort()
    sorted_keys = corpus_keys.values[key_order]
    key_row_indices = corpus_keys.owners[key_order]

    def get_candidate_mask(query_index: int) -> np.ndarray:
        starts = sorted_keys.searchsorted(keys[query_index])
        mask = np.zeros(len(corpus_indices), bool)
        mask[
            key_row_indices[
                concat_ranges(
                    starts,
                    sorted_keys.searchsorted(keys[query_index], "right") - starts,
                )
            ]
        ] = True
        return mask & (corpus_ids != ids[query_index])

    # Score candidates with one matrix multiplication per query batch. Its rounding error varies by row, so candidates
    # within the error bound of the top k are rescored in a fixed summation order, making equal vectors tie exactly.
    error_bounds = (
        4
        * dimension
        * np.finfo(float).eps
        * np.abs(vectors).max()
        * np.abs(vectors).sum(axis=1)
    )
    for query_batch in map(list, batched(np.flatnonzero(is_query), _QUERY_BATCH_SIZE)):
        masks = np.array(
            [get_candidate_mask(query_index) for query_index in query_batch]
        )
        pool = np.flatnonzero(masks.any(axis=0))
        for query_index, pool_mask, approx_scores in zip(
            query_batch,
            masks.take(pool, axis=1),
            vectors[query_batch] @ corpus_vectors[pool].T,
        ):
            candidates = np.flatnonzero(pool_mask)
            if len(candidates) > k:
                approx_scores = approx_scores[candidates]
                candidates = candidates[
                    approx_scores
                    >= np.partition(approx_scores, -k)[-k] - error_bounds[query_index]
                ]
            if len(candidates):
                scores = np.einsum(
                    "ij,j->i", corpus_vectors[pool[candidates]], vectors[query_index]
                )
                yield _best(ids[query_index], corpus_ids[pool[candidates]], scores, k)


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[dict[str, Any]]:
    """Merge partial results, sorted by query id, into one per query. Only the running top k is kept in memory."""
    top_k = None
    for chunk in iter_chunks(batches):
        for partial_results in groups([chunk], "query_id"):
            query_id = partial_results["query_id"][0].as_py()
            ids, scores = (
                partial_results[name].flatten().to_numpy() for name in ("ids", "scores")
            )
            if top_k and top_k["query_id"] == query_id:
                ids = np.append(ids, top_k["ids"])
                scores = np.append(scores, top_k["scores"])
            elif top_k:
                yield top_k
            ids, first_indices = np.unique(ids, return_index=True)
            top_k = _best(query_id, ids, scores[first_indices], k)
    if top_k:
        yield top_k
