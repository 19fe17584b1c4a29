"""Bin packing of documents into training sequences by linear grouping (Fernandez de la Vega and Lueker, 1981).

1. Sort the large pieces, split them into groups of equal cardinality, and round each length up to its group's maximum.
2. Find the best mix of configurations for this small set of sizes.
3. Assign actual pieces to the rounded slots. The last slot in a sequence may take the longest piece that still fits,
   filling the gap left by rounding. This is skipped if it would increase the number of sequences.
4. Place the small pieces and any remaining large ones using best-fit decreasing.

Pieces of equal length are interchangeable, so the plan is computed from the length histogram and expressed as runs of
pieces and sequences. Its size is bounded by the sequence length, regardless of corpus size. Spark ranks the pieces
by length, and each piece's placement is looked up in the plan by rank.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from functools import partial
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.configurations import choose_configurations
from rooftree.llm.documents import sanitise_text
from rooftree.llm.ragged import RaggedArray, concat_ranges
from rooftree.llm.tasks import (
    Columns,
    map_chunks,
    temp_column_name,
    with_computed_columns,
)
from rooftree.llm.tokenizing import TEXT_CHUNK_SIZE, DocumentTokenizer
from rooftree.operators.keys import assign_consecutive_keys
from rooftree.runtime import written

SIZE_GROUPS = 512
# A piece is large if its length exceeds this fraction of the sequence capacity.
LARGE_PIECE_RATIO = 1 / 4


class Run(NamedTuple):
    """Equal-length pieces starting at `first_rank`, placed in consecutive sequences, `abreast` in each at `offset`."""

    first_rank: int
    first_sequence: int
    offset: int
    abreast: int
    length: int
    by_configuration: bool


def tokenise_and_split(
    docs_df: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents and split those longer than `capacity` tokens into full-length pieces and a remainder.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`, and `ids` as
    little-endian uint32. Every row is treated as a document, even if its id is null or duplicated. Null or empty
    text yields one piece containing only the end-of-document token, and there is no limit on pieces per document.
    All other columns are dropped, regardless of name. Empty input returns an empty DataFrame.
    """
    texts_df = docs_df.select(
        sanitise_text(text_col).alias("text"),
        F.col(id_col).cast("long").alias("doc_id"),
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(
        texts_df, partial(_split_batch, tokenizer, capacity), schema, TEXT_CHUNK_SIZE
    )


def _split_batch(
    tokenizer: DocumentTokenizer, capacity: int, batch: pa.RecordBatch
) -> Columns:
    token_ids = tokenizer.encode(batch["text"])
    piece_counts = -(-token_ids.lengths // capacity)
    doc_indices = np.repeat(np.arange(len(token_ids)), piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    pieces = RaggedArray(
        token_ids.values.astype("<u4"),
        np.append(
            token_ids.offsets[doc_indices] + piece_indices * capacity,
            token_ids.offsets[-1],
        ),
    )
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": pieces.lengths,
        "ids": pieces.to_binary(),
    }


def pack_pieces(
    pieces_df: DataFrame, capacity: int, size_groups: int = SIZE_GROUPS
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and an `offset` in that sequence, with no gaps between pieces.

    `pieces_df` must have `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises `ValueError`.
    Pieces of equal length are placed in `doc_id`, `piece` order, and duplicate rows are placed separately.
    Existing `sequence_id` and `offset` columns are overwritten. Empty input returns an empty DataFrame. The pieces
    are materialised once; only three of their columns are sorted.
    """
    row_id_col = temp_column_name()
    pieces_df = written(
        pieces_df.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    runs = np.array(plan_packing(histogram, capacity, size_groups), np.int64).reshape(
        -1, len(Run._fields)
    )
    broadcast_plan = pieces_df.sparkSession.sparkContext.broadcast(runs)
    sort_cols = ["length", "doc_id", "piece", row_id_col]
    ranked_df = assign_consecutive_keys(
        pieces_df.select(sort_cols), "rank", sort_cols, after=-1
    )

    def get_placements(ranks: pa.Array) -> Columns:
        return lookup_placements(broadcast_plan.value, ranks.to_numpy())

    placements_df = with_computed_columns(
        ranked_df, [F.col("rank")], get_placements, "sequence_id long, offset long"
    )
    return pieces_df.join(
        placements_df.select(row_id_col, "sequence_id", "offset"), row_id_col
    ).drop(row_id_col)


def build_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per `sequence_id`, with concatenated `ids`, `doc_ids` and `lengths`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def lookup_placements(runs: np.ndarray, ranks: np.ndarray) -> Columns:
    """Look up the `sequence_id` and `offset` for each piece rank in a packing plan."""
    run = Run(*runs[runs[:, 0].searchsorted(ranks, "right") - 1].T)
    sequence_index, slot_index = np.divmod(ranks - run.first_rank, run.abreast)
    return {
        "sequence_id": run.first_sequence + sequence_index,
        "offset": run.offset + slot_index * run.length,
    }


def plan_packing(
    histogram: Mapping[int, int], capacity: int, size_groups: int = SIZE_GROUPS
) -> list[Run]:
    """Return a packing plan for a length histogram, as runs in rank order. Ranks are zero-based, shortest first."""
    ranking = _LengthRanking(histogram)
    max_small_length = int(LARGE_PIECE_RATIO * capacity)
    large_ranks = range(
        ranking.count_up_to(max_small_length), ranking.count_up_to(capacity - 1)
    )
    groups = _linear_groups(ranking, large_ranks, size_groups)
    sizes = np.array([ranking.length_at(group[-1]) for group in groups], np.int64)
    configurations = choose_configurations(
        sizes, np.array(list(map(len, groups))), capacity
    )
    slot_layouts = sorted(
        (sorted(sizes[configuration].tolist(), reverse=True), count)
        for configuration, count in configurations
    )

    def build_plan(fill_gaps: bool) -> _PackingPlan:
        plan = _PackingPlan(ranking, capacity, fill_gaps)
        for slot_sizes, count in reversed(slot_layouts):
            plan.substitute(slot_sizes, count, max_small_length)
        plan.best_fit()
        return plan

    return sorted(
        min(map(build_plan, (True, False)), key=lambda plan: plan.sequence_count).runs
    )


def _linear_groups(
    ranking: _LengthRanking, ranks: range, group_count: int
) -> list[range]:
    """Split `ranks` into groups of equal cardinality, merging adjacent groups with the same maximum length."""
    stops = {
        ranks.start + len(ranks) * group // group_count
        for group in range(group_count + 1)
    } - {ranks.start}
    stop_by_size = {ranking.length_at(stop - 1): stop for stop in sorted(stops)}
    return [
        range(start, stop)
        for start, stop in pairwise([ranks.start, *stop_by_size.values()])
    ]


class _LengthRanking:
    """Ranks of all pieces by ascending length, derived from the length histogram alone."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self._lengths = sorted(histogram)
        self._first_ranks = list(
            accumulate((histogram[length] for length in self._lengths), initial=0)
        )

    def count_up_to(self, length: int) -> int:
        return self._first_ranks[bisect_right(self._lengths, length)]

    def length_at(self, rank: int) -> int:
        return self._lengths[bisect_right(self._first_ranks, rank) - 1]

    def ranks_by_length(self) -> dict[int, range]:
        return dict(
            zip(self._lengths, map(range, self._first_ranks, self._first_ranks[1:]))
        )


class _PackingPlan:
    """Packing state: the runs placed so far, unplaced ranks by length, and open sequences by free space."""

    def __init__(self, ranking: _LengthRanking, capacity: int, fill_gaps: bool) -> None:
        self.runs: list[Run] = []
        self.sequence_count = 0
        self._capacity = capacity
        self._closes_slivers = fill_gaps
        self._waiting = ranking.ranks_by_length()
        self._lengths = [length for length, ranks in self._waiting.items() if ranks]
        self._open: dict[int, list[range]] = {}
        self._rooms: list[int] = []

    def substitute(
        self, slot_sizes: list[int], count: int, max_small_length: int
    ) -> None:
        """Open and fill up to `count` sequences of one configuration, given as its slot sizes in descending order."""
        while count and (lengths := self._pieces_for(slot_sizes, max_small_length)):
            repeat_count = min(
                count,
                *(
                    len(self._waiting[length]) // lengths.count(length)
                    for length in lengths
                ),
            )
            sequences = self._new_sequences(repeat_count)
            for offset, length in zip(accumulate(lengths, initial=0), lengths):
                self.runs.append(
                    Run(
                        self._draw(length, repeat_count),
                        sequences.start,
                        offset,
                        1,
                        length,
                        True,
                    )
                )
            self._offer(sequences, self._capacity - sum(lengths))
            count -= repeat_count

    def best_fit(self) -> None:
        """Place each remaining piece, longest first, in the sequence with the least free space that fits it."""
        while self._lengths:
            length = self._lengths[-1]
            unplaced_count = len(self._waiting[length])
            best_fit_index = bisect_left(self._rooms, length)
            free_space = (
                self._rooms[best_fit_index]
                if best_fit_index < len(self._rooms)
                else self._capacity
            )
            pieces_per_sequence = min(free_space // length, unplaced_count)
            sequences = self._take(free_space, unplaced_count // pieces_per_sequence)
            first_rank = self._draw(length, len(sequences) * pieces_per_sequence)
            self.runs.append(
                Run(
                    first_rank,
                    sequences.start,
                    self._capacity - free_space,
                    pieces_per_sequence,
                    length,
                    False,
                )
            )
            self._offer(sequences, free_space - pieces_per_sequence * length)

    def _pieces_for(self, slot_sizes: list[int], max_small_length: int) -> list[int]:
        """Return the longest unplaced large-piece length that fits each slot. The last may use all remaining space."""
        lengths: list[int] = []
        for slot_number, size in enumerate(slot_sizes, 1):
            max_length = (
                self._capacity - sum(lengths)
                if self._closes_slivers and 1 < slot_number == len(slot_sizes)
                else size
            )
            candidates = self._lengths[
                bisect_right(self._lengths, max_small_length) : bisect_right(
                    self._lengths, max_length
                )
            ]
            available = (
                length
                for length in reversed(candidates)
                if len(self._waiting[length]) > lengths.count(length)
            )
            lengths += islice(available, 1)
        return lengths

    def _draw(self, length: int, count: int) -> int:
        """Remove `count` unplaced pieces of the given length and return the rank of the first."""
        ranks = self._waiting[length]
        self._waiting[length] = ranks[count:]
        if count == len(ranks):
            self._lengths.remove(length)
        return ranks.start

    def _new_sequences(self, count: int) -> range:
        self.sequence_count += count
        return range(self.sequence_count - count, self.sequence_count)

    def _offer(self, sequences: range, free_space: int) -> None:
        if sequences and free_space:
            if free_space not in self._open:
                insort(self._rooms, free_space)
            self._open.setdefault(free_space, []).append(sequences)

    def _take(self, free_space: int, max_count: int) -> range:
        if free_space == self._capacity:
            return self._new_sequences(max_count)
        sequences = self._open[free_space].pop()
        self._offer(sequences[max_count:], free_space)
        if not self._open[free_space]:
            del self._open[free_space]
            self._rooms.remove(free_space)
        return sequences[:max_count]
