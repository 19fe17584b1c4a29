"""Exact Jaccard similarity self-join on word n-grams, as a blocked product of the incidence matrix and its transpose.

Each matrix *row* is a distinct text and each *column* is the 64-bit hash of an n-gram (shingle), so an entry of the
product is the overlap of two rows. Bounds derived from the set sizes prune almost all of the product:

1. Prefix filtering: a row can only match if enough of its lowest hashes occur in other rows. This removes most rows.
2. Blocking: columns that occur in only one row contribute no overlap and are dropped. Matching rows must share one
   of their rarest columns, so each such column assigns its rows to one *block*, keyed by their minimum row id.
3. Each block is multiplied by itself. Large blocks are split into *bands*, and each band is first compared with
   itself and the block's most typical row. This connects a cluster of near-duplicates in linear work.
4. Only rows that are still disconnected from the typical row are compared with every band of their block.

The result is exact: every skipped pair either fails a bound or is already connected. `find_similar_pairs` returns
the individual pairs, so it has to compare all bands of a block with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.documents import digest, row_key, sanitise_text
from rooftree.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from rooftree.llm.tasks import (
    Columns,
    rows_to_column_batches,
    map_chunks,
    map_groups,
    temp_column_name,
    written_steps,
)
from rooftree.llm.words import find_words, hash_ngrams, hash_words
from rooftree.operators.graph import symmetrize_edges, connected_components
from rooftree.operators.joins import join_lookup
from rooftree.runtime import materialise, written

BAND_ROWS = 256
BAND_ENTRIES = 1 << 19

# The prefix filter extends the minimum required prefix by 1/N of the row's remaining columns.
_PREFILTER_DIVISOR = 12
# Columns that occur in more rows than this are multiplied as dense panels.
_SPARSE_COLUMN_ROWS = 8
_PANEL_COLUMNS = 2048
_TILES_PER_BATCH = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts match if their `n`-word shingle sets have a Jaccard similarity of `percent` or more."""

    n: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self.percent <= 100:
            raise ValueError("n must be at least 1, and percent from 1 to 100")

    def least_overlap(self, size: Any) -> Any:
        """Return the minimum overlap a set of this size needs to match, which is also the minimum size of a match."""
        return -(-size * self.percent // 100)

    def reaches(self, overlap: Any, size: Any, other_size: Any) -> Any:
        """Return whether two sets with the given sizes and overlap meet the similarity threshold."""
        return overlap * (100 + self.percent) >= self.percent * (size + other_size)


class SimilarPairs(NamedTuple):
    """The `pairs` of matching texts, and the `members` mapping from each document to its text's representative."""

    pairs: DataFrame
    members: DataFrame


def cluster_similar_documents(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    band_rows: int = BAND_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add `n_shingles`, the shingle set size, and `component_id`, the minimum id in the document's connected component.

    Word comparison is case-insensitive for ASCII letters only. A text with fewer than `n` words has one shingle. A null
    or wordless text has no shingles and matches nothing, so its component is its own id. Rows with null or duplicate
    ids are matched by text like any other row; `component_id` is null only if every id in the component is null.
    Texts are never truncated, existing columns with the output names are overwritten, and empty input produces empty
    output. `band_rows` only controls how the work is partitioned and does not affect the result.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    keyed_docs = docs.withColumn(key_col, digest(sanitise_text(text)))
    components = _assign_components(docs, similarity, band_rows, doc_id, text)
    components = components.select(
        F.col("digest").alias(key_col),
        F.struct("size", "component_id").alias(result_col),
    )
    output_columns = {
        "n_shingles": F.coalesce(F.col(result_col)["size"], F.lit(0)),
        "component_id": F.coalesce(
            F.col(result_col)["component_id"], F.col(doc_id).cast("long")
        ),
    }
    return (
        join_lookup(keyed_docs, components, [key_col])
        .withColumns(output_columns)
        .drop(key_col, result_col)
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    band_rows: int = BAND_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> SimilarPairs:
    """Return all matching pairs of distinct texts, representing each text by its minimum document id.

    `pairs` has `left_id`, `right_id` (>= `left_id`), `overlap` and `jaccard`; `members` maps each row's `doc_id` to
    its `representative_id`. Exact duplicates share a representative and are not reported as pairs. Edge cases are
    handled as in `cluster_similar_documents`, which is much cheaper for large clusters of near-duplicates.
    """
    texts = _prepare_texts(docs, doc_id, text)
    with written_steps(docs.sparkSession):
        rows, matrix = _build_rows_and_matrix(texts, similarity)
        rows = materialise(rows)
        tile_members = _assign_tiles(
            _get_block_members(matrix, band_rows), _assign_band("bands"), F.col("bands")
        )
        edges = _compute_tile_edges(
            tile_members.withColumn("label", F.col("row")),
            matrix,
            partial(_find_all_edges, similarity),
        ).distinct()
        for endpoint in ("label", "linked"):
            edges = join_lookup(
                edges,
                rows.selectExpr(
                    f"row as {endpoint}", f"struct(doc_id, size) as {endpoint}_text"
                ),
                [endpoint],
            )
        left = F.least("label_text", "linked_text")
        right = F.greatest("label_text", "linked_text")
        jaccard = F.col("overlap") / (left["size"] + right["size"] - F.col("overlap"))
        pairs = edges.select(left["doc_id"], right["doc_id"], "overlap", jaccard)
        pairs = materialise(pairs.toDF("left_id", "right_id", "overlap", "jaccard"))
    members = join_lookup(
        texts.drop("text"), rows.selectExpr("digest", "doc_id as least_id"), ["digest"]
    )
    return SimilarPairs(
        pairs,
        members.selectExpr("doc_id", "coalesce(least_id, doc_id) as representative_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    band_rows: int = BAND_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) from each cluster found by `cluster_similar_documents`.

    Wordless texts belong to no cluster and are kept. Rows with the same id and text are deduplicated.
    """
    key_col = temp_column_name()
    components = _assign_components(docs, similarity, band_rows, doc_id, text)
    representative_key = F.min_by(
        row_key(F.col("doc_id"), F.col("digest")),
        F.struct(F.isnull("doc_id"), "doc_id", "digest"),
    )
    wordless_texts = _prepare_texts(docs, doc_id, text).where(
        ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    keys_to_keep = (
        components.groupBy("component")
        .agg(representative_key.alias(key_col))
        .select(key_col)
        .union(
            wordless_texts.select(row_key(F.col("doc_id"), F.col("digest"))).distinct()
        )
    )
    keyed_docs = docs.withColumn(
        key_col, row_key(F.col(doc_id).cast("long"), digest(sanitise_text(text)))
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(keys_to_keep, key_col, "left_semi")
        .drop(key_col)
    )


def _prepare_texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    texts = docs.select(
        sanitise_text(text).alias("text"), F.col(doc_id).cast("long").alias("doc_id")
    )
    return texts.withColumn("digest", digest(F.col("text")))


def _build_rows_and_matrix(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts with words (`digest`, minimum `doc_id`, `size`, `row`) and the shared shingle matrix."""
    rows = written(_build_prefix_rows(texts, similarity))
    return rows.drop("lowest", "needed"), written(
        _build_shared_shingle_matrix(
            texts, written(_prefilter_candidates(rows)), similarity
        )
    )


def _assign_components(
    docs: DataFrame,
    similarity: SimilarityConfig,
    band_rows: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return each distinct text with its `component` and that component's minimum document id, `component_id`."""
    with written_steps(docs.sparkSession):
        rows, matrix = _build_rows_and_matrix(
            _prepare_texts(docs, doc_id, text), similarity
        )
        rows = join_lookup(
            rows, _cluster_matrix_rows(matrix, similarity, band_rows), ["row"]
        )
        rows = rows.withColumn("component", F.coalesce("component", "row"))
        component_ids = rows.groupBy("component").agg(
            F.min("doc_id").alias("component_id")
        )
        return materialise(join_lookup(rows, component_ids, ["component"], "inner"))


def _build_shingle_sets(texts: pa.Array, n: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order."""
    text_bytes = RaggedArray.from_binary(texts)
    shingles = hash_ngrams(hash_words(text_bytes, find_words(text_bytes)), n)
    shingles = RaggedArray(shingles.values.view(np.int64), shingles.offsets)
    for row in shingles:
        row.sort()
    is_first = np.zeros(len(shingles.values) + 1, bool)
    is_first[run_offsets(shingles.values)] = is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def _build_prefix_rows(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text with its prefix (`lowest`) and how many hashes any match's prefix shares (`needed`).

    If two sorted sets share `overlap` elements, the first m of them are within each set's first size - overlap + m.
    """

    def compute_prefixes(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = _build_shingle_sets(chunk["text"], similarity.n)
        min_overlaps = similarity.least_overlap(shingle_sets.lengths)
        prefix_lengths = (
            shingle_sets.lengths - min_overlaps - (-min_overlaps // _PREFILTER_DIVISOR)
        )
        return {
            "digest": chunk["digest"],
            "doc_id": chunk["doc_id"],
            "size": shingle_sets.lengths,
            "needed": -(-similarity.least_overlap(min_overlaps) // _PREFILTER_DIVISOR),
            "lowest": RaggedArray(
                shingle_sets.values[
                    concat_ranges(shingle_sets.offsets[:-1], prefix_lengths)
                ],
                lengths_to_offsets(prefix_lengths),
            ).to_list(),
        }

    return (
        map_chunks(
            texts,
            compute_prefixes,
            "digest binary, doc_id long, size long, needed long, lowest array<long>",
        )
        .where("size > 0")
        .groupBy("digest", "size", "needed")
        .agg(F.min("doc_id").alias("doc_id"), F.first("lowest").alias("lowest"))
        .withColumn("row", F.monotonically_increasing_id())
    )


def _prefilter_candidates(rows: DataFrame) -> DataFrame:
    """Return the rows that pass the prefix filter, each with the join `key` of one document that has its text."""
    column_stats = rows.select("row", F.explode("lowest").alias("column")).groupBy(
        "column"
    )
    column_stats = column_stats.agg(
        F.count("*").alias("rows"), F.min("row").alias("row")
    )
    unshared_counts = column_stats.where("rows = 1").groupBy("row").count()
    max_unshared = F.size("lowest") - F.col("needed")
    rows = rows.select(
        "row",
        row_key(F.col("doc_id"), F.col("digest")).alias("key"),
        max_unshared.alias("spare"),
    )
    return (
        join_lookup(rows, unshared_counts, ["row"])
        .where("coalesce(count, 0) <= spare")
        .select("key", "row")
    )


def _build_shared_shingle_matrix(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate rows that can still match, with their shared `columns` and assigned `blocks`."""

    def compute_shingles(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = _build_shingle_sets(chunk["text"], similarity.n)
        return {
            "row": chunk["row"],
            "size": shingle_sets.lengths,
            "columns": shingle_sets.to_list(),
        }

    keyed_texts = texts.select(
        "text", row_key(F.col("doc_id"), F.col("digest")).alias("key")
    )
    candidate_texts = (
        keyed_texts.dropDuplicates(["key"])
        .join(candidates, "key")
        .select("text", "row")
    )
    shingle_sets = written(
        map_chunks(
            candidate_texts, compute_shingles, "row long, size int, columns array<long>"
        )
    )
    entries = shingle_sets.select("row", "size", F.explode("columns").alias("column"))
    column_stats = entries.groupBy("column").agg(
        F.count("*").alias("rows"),
        F.min("row").alias("block"),
        F.min("size").alias("least_size"),
    )
    return map_groups(
        join_lookup(entries, column_stats.where("rows > 1"), ["column"], "inner"),
        "row",
        lambda groups: rows_to_column_batches(
            filter(None, map(partial(_assign_row_to_blocks, similarity), groups))
        ),
        "row long, size long, typicality double, n_columns int, columns binary, blocks array<long>",
    )


def _assign_row_to_blocks(
    similarity: SimilarityConfig, entries: pa.RecordBatch
) -> dict[str, Any] | None:
    """Assign a row to the block of every column that could be the rarest one it shares with a matching row."""
    size = entries["size"][0].as_py()
    n_shared = len(entries)
    if n_shared < similarity.least_overlap(size):
        return None
    columns = entries["column"].to_numpy()
    frequencies = entries["rows"].to_numpy()
    rarity_order = np.lexsort((columns, frequencies))
    min_match_sizes = np.maximum(
        entries["least_size"].to_numpy()[rarity_order],
        np.int64(similarity.least_overlap(size)),
    )
    can_match = similarity.reaches(
        n_shared - np.arange(n_shared), size, min_match_sizes
    )
    if not can_match.any():
        return None
    return {
        "row": entries["row"][0].as_py(),
        "size": size,
        "typicality": frequencies.sum() / size,
        "n_columns": n_shared,
        "columns": columns.tobytes(),
        "blocks": np.unique(entries["block"].to_numpy()[rarity_order[can_match]]),
    }


def _band_count(condition: Column, band_rows: int) -> Column:
    n_entries = F.sum(F.when(condition, F.col("n_columns")))
    return F.ceil(
        F.greatest(F.count_if(condition) / band_rows, n_entries / BAND_ENTRIES)
    )


def _assign_band(band_count_col: str) -> Column:
    return F.pmod(F.xxhash64("row"), F.col(band_count_col))


def _get_block_members(matrix: DataFrame, band_rows: int) -> DataFrame:
    """Return each `row` of each multi-row `block`, with the block's number of `bands` and its `typical` row."""
    members = matrix.select(
        "row", "typicality", "n_columns", F.explode("blocks").alias("block")
    )
    block_stats = members.groupBy("block").agg(
        F.count("*").alias("rows"),
        _band_count(F.lit(True), band_rows).alias("bands"),
        F.max_by("row", F.struct("typicality", "row")).alias("typical"),
    )
    return join_lookup(members, block_stats.where("rows > 1"), ["block"], "inner")


def _assign_tiles(members: DataFrame, band: Column, n_other_bands: Column) -> DataFrame:
    """Replicate each member into one `tile` per pairing of its band with the block's first `n_other_bands` bands."""
    band_pairs = members.withColumn("band", band).withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_other_bands - 1))
    )
    return band_pairs.withColumn(
        "tile",
        F.xxhash64("block", F.least("band", "other"), F.greatest("band", "other")),
    )


def _compute_tile_edges(
    tile_members: DataFrame,
    matrix: DataFrame,
    find_edges: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Apply `find_edges` to each `tile` and return one row per edge, with its two labels and their `overlap`."""

    def process_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for edge_arrays in batched(map(find_edges, tiles), _TILES_PER_BATCH):
            yield dict(
                zip(("label", "linked", "overlap"), np.concatenate(edge_arrays, axis=1))
            )

    tile_rows = join_lookup(
        tile_members.select("tile", "row", "label"),
        matrix.select("row", "size", "columns"),
        ["row"],
        "inner",
    )
    return written(
        map_groups(
            tile_rows, "tile", process_tiles, "label long, linked long, overlap long"
        )
    )


def _cluster_matrix_rows(
    matrix: DataFrame, similarity: SimilarityConfig, band_rows: int
) -> DataFrame:
    """Return the connected `component` of each `row` that has at least one match."""
    find_edges = partial(_find_spanning_edges, similarity)
    members = written(_get_block_members(matrix, band_rows))
    all_bands = F.sequence(F.lit(0), F.col("bands") - 1)
    assigned_bands = F.when(F.col("row") == F.col("typical"), all_bands).otherwise(
        F.array(_assign_band("bands"))
    )
    tile_members = members.withColumn("band", F.explode(assigned_bands))
    tile_members = tile_members.selectExpr(
        "xxhash64(block, band) as tile", "row", "row as label"
    )
    components = _components_from_edges(
        _compute_tile_edges(tile_members, matrix, find_edges).drop("overlap")
    )

    large_blocks = members.where("bands > 1")
    if large_blocks.isEmpty():
        return components
    large_blocks = join_lookup(large_blocks, components, ["row"]).withColumn(
        "label", F.coalesce("component", "row")
    )
    main_labels = large_blocks.where("row = typical").selectExpr(
        "block", "label as main"
    )
    large_blocks = written(join_lookup(large_blocks, main_labels, ["block"], "inner"))
    is_disconnected = F.col("label") != F.col("main")
    if large_blocks.where(is_disconnected).isEmpty():
        return components

    band_counts = large_blocks.groupBy("block").agg(
        _band_count(is_disconnected, band_rows).alias("apart_bands"),
        _band_count(~is_disconnected, band_rows).alias("main_bands"),
    )
    band = F.when(is_disconnected, _assign_band("apart_bands")).otherwise(
        F.col("apart_bands") + _assign_band("main_bands")
    )
    n_other_bands = F.col("apart_bands") + F.when(
        is_disconnected, F.col("main_bands")
    ).otherwise(0)
    tile_members = _assign_tiles(
        join_lookup(
            large_blocks, band_counts.where("apart_bands > 0"), ["block"], "inner"
        ),
        band,
        n_other_bands,
    )
    extra_edges = _compute_tile_edges(tile_members, matrix, find_edges).drop("overlap")
    return (
        components
        if extra_edges.isEmpty()
        else _components_from_edges(extra_edges.union(components))
    )


def _components_from_edges(edges: DataFrame) -> DataFrame:
    edges = symmetrize_edges(edges)
    return connected_components(edges.select("node").distinct(), edges).selectExpr(
        "node as row", "component"
    )


def _compute_tile_overlaps(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise overlaps of a tile's rows and a mask of the pairs that meet the similarity threshold."""
    sizes = tile["size"].to_numpy()
    overlaps = count_overlaps(RaggedArray.from_binary(tile["columns"], np.int64))
    return overlaps, similarity.reaches(overlaps, sizes[:, None], sizes)


def _find_all_edges(similarity: SimilarityConfig, tile: pa.RecordBatch) -> np.ndarray:
    labels, (overlaps, is_match) = tile["label"].to_numpy(), _compute_tile_overlaps(
        similarity, tile
    )
    left, right = np.nonzero(is_match & (labels[:, None] < labels))
    return np.stack([labels[left], labels[right], overlaps[left, right]])


def _find_spanning_edges(
    similarity: SimilarityConfig, tile: pa.RecordBatch
) -> np.ndarray:
    """Return at most one edge per row, preserving the label connectivity of the tile's full edge set."""
    labels, (overlaps, is_match) = tile["label"].to_numpy(), _compute_tile_overlaps(
        similarity, tile
    )
    roots = np.arange(len(labels))
    while (
        (min_roots := np.where(is_match, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    rows = np.flatnonzero(labels != labels[roots])
    return np.stack([labels[rows], labels[roots[rows]], overlaps[rows, roots[rows]]])


def count_overlaps(rows: RaggedArray) -> np.ndarray:
    """Count pairwise row overlaps by multiplying a sparse incidence matrix by its transpose."""
    column_order = rows.values.argsort()
    columns = RaggedArray(
        rows.owners[column_order], run_offsets(rows.values[column_order])
    )
    n_rows, frequencies = len(rows), columns.lengths
    overlaps = np.zeros((n_rows, n_rows), np.int64)

    for frequency in range(2, min(n_rows, _SPARSE_COLUMN_ROWS) + 1):
        row_indices = columns.values[
            columns.offsets[:-1][frequencies == frequency, None] + np.arange(frequency)
        ]
        flat_indices = row_indices[:, :, None] * n_rows + row_indices[:, None, :]
        overlaps += np.bincount(
            flat_indices.ravel(), minlength=n_rows * n_rows
        ).reshape(n_rows, n_rows)

    dense_columns = np.flatnonzero(frequencies > _SPARSE_COLUMN_ROWS)
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel_columns = columns.take(dense_columns[start : start + _PANEL_COLUMNS])
        panel = np.zeros((n_rows, len(panel_columns)), np.float32)
        panel[panel_columns.values, panel_columns.owners] = 1
        overlaps += (panel @ panel.T).astype(np.int64)
    np.fill_diagonal(overlaps, rows.lengths)
    return overlaps
