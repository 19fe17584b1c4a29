"""Join hashed word n-grams (seeds) to their earlier occurrences in a corpus.

A *position* packs a text's number and a word's offset in that text into one integer, so earlier words sort first.
A *run* is a triple: a position, an earlier source position, and the number of matching words from there on.

A seed with few occurrences is *rare*, and each occurrence is paired with all earlier ones. Occurrences of a *common*
seed are only flagged as common. Where repeated seeds are dense enough to form a passage, the common seeds are looked up
again: each of them, and every window of `min_words` words, is linked to its first occurrence. This resolves most
duplicates directly. `common_passages` matches the remaining common seeds against all their other occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.chaining import PassageRules
from rooftree.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from rooftree.llm.routing import (
    LOW_BITS,
    PACKED_BATCH_SCHEMA,
    PairPartitioner,
    unpack_entries,
)
from rooftree.llm.tasks import Columns, map_chunks, map_groups
from rooftree.llm.words import hash_windows, mix64, sliding_minimum
from rooftree.runtime import written

# A Spark string is under 2 GiB, so it has at most 2**30 words. All positions in a text map to the same group.
POSITION_BITS = LOW_BITS
POSITION_MASK = (1 << POSITION_BITS) - 1

# Join seeds in multiple passes to limit peak disk usage.
_NUM_PASSES = 2
_CHUNK_BYTES = 1 << 21


def find_seed_runs(
    texts_df: DataFrame, rules: PassageRules, partitioner: PairPartitioner
) -> DataFrame:
    """Find the matching runs between texts, given each text's `number` and hashed `words`.

    Decode the result with `extract_runs` and `extract_first_occurrences`. All rows for a text share one `group`.
    """

    def find_rare_runs(part: int) -> DataFrame:
        seeds_df = map_chunks(
            texts_df.select("words", "number"),
            partial(_emit_seeds, rules, partitioner, part),
            PACKED_BATCH_SCHEMA,
            _CHUNK_BYTES,
        )
        pairs_df = partitioner.receive(
            seeds_df,
            partial(_pair_seed_occurrences, rules, partitioner),
            partial(scatter_common, rules),
        )
        return written(
            partitioner.receive(pairs_df, partial(_pairs_to_runs, rules.seed_words))
        )

    runs_df = reduce(DataFrame.union, map(find_rare_runs, range(_NUM_PASSES)))
    runs_and_words_df = union_all_by_name(
        runs_df, add_group_column(texts_df.select("number", "words"), partitioner)
    )
    schema = f"{PACKED_BATCH_SCHEMA}, length int, is_local boolean"
    keys_df = written(
        map_groups(
            runs_and_words_df,
            "group",
            partial(_emit_common_keys, rules, partitioner),
            schema,
        )
    )

    def find_common_runs(key_words: int, run_length: int) -> DataFrame:
        packed_df = keys_df.where(F.col("length") == key_words)
        global_links_df = partitioner.receive(
            packed_df.where("not is_local"), partial(_link_to_global_first, partitioner)
        )
        local_links_df = packed_df.where("is_local").selectExpr(
            "group", "entries as links"
        )
        links_df = union_all_by_name(
            partitioner.receive(global_links_df, partial(_pairs_to_runs, 1)),
            local_links_df,
        )
        return map_groups(
            links_df, "group", partial(_resolve_links, run_length), PACKED_BATCH_SCHEMA
        )

    first_occurrences_df = find_common_runs(rules.seed_words, 1).withColumnRenamed(
        "entries", "firsts"
    )
    return union_all_by_name(
        runs_df,
        written(
            union_all_by_name(
                first_occurrences_df, find_common_runs(rules.min_words, rules.min_words)
            )
        ),
    )


def extract_runs(
    group: pa.RecordBatch, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return a group's maximal runs and its sorted spans of common seeds, encoded as runs that are their own source."""
    common_runs = unpack_entries(group, 3, "firsts") + (0, 0, rules.seed_words - 1)
    runs = merge_adjacent_runs(
        np.concatenate(
            [unpack_entries(group, 3), _filter_likely_duplicates(common_runs, rules)]
        )
    )
    return runs[runs[:, 0] > runs[:, 1]], runs[runs[:, 0] == runs[:, 1]]


def _filter_likely_duplicates(runs: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Keep long runs between texts that share most of a passage. Boilerplate is cheaper to handle in `common_passages`."""
    runs = runs[runs[:, 2] - rules.seed_words + 1 >= rules.shared_seeds]
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0] >> POSITION_BITS))]
    lengths_by_pair = RaggedArray(
        runs[:, 2],
        np.union1d(
            *(run_offsets(positions >> POSITION_BITS) for positions in runs.T[:2])
        ),
    )
    return runs[
        (lengths_by_pair.sums() >= rules.shortest_source).repeat(
            lengths_by_pair.lengths
        )
    ]


def extract_first_occurrences(group: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions of candidate common seeds, and the first candidate occurrence of each.

    An occurrence is a candidate if it may be part of a passage or its source.
    """
    return _runs_to_pairs(unpack_entries(group, 3, "firsts"))


def find_candidate_regions(
    runs: np.ndarray, starts: np.ndarray, stops: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the common-seed spans that may be in a passage or its source, and the bounds it could reach.

    An edit invalidates at most `seed_words` seeds, and all other seeds must appear in `runs`.
    """
    if not len(starts):
        return np.zeros(0, bool), starts, stops
    overlap = rules.seed_words - 1
    max_miss_rate = rules.seed_words * (1 - rules.min_identity)
    min_seeds = rules.min_words - overlap
    max_seeds = rules.longest + rules.most_edits - overlap
    repeat_positions, _ = _runs_to_pairs(
        merge_adjacent_runs(runs[:, [0, 0, 2]] - (0, 0, overlap))
    )

    # Compress coordinates: concatenate the texts and skip regions far from any repeated seed.
    compressed = np.cumsum(
        np.minimum(np.diff(repeat_positions, prepend=-2 * max_seeds), 2 * max_seeds)
    )
    # Prefix sum of repeated seeds in excess of the density a passage requires, in hundredths of a seed.
    size = int(compressed[-1]) + 2 * max_seeds
    min_surplus = -math.ceil(100 * overlap * max_miss_rate - 1e-9)
    surplus = np.full(
        size,
        -math.floor(100 * (1 - max_miss_rate) + 1e-9),
        np.min_scalar_type(-200 * size),
    )
    surplus[compressed + 1] += 100
    surplus = surplus.cumsum(dtype=surplus.dtype)
    window_max = -sliding_minimum(-surplus, max_seeds - min_seeds + 1)
    window_min = sliding_minimum(surplus, max_seeds - min_seeds + 1)
    valid_starts = np.append(
        np.flatnonzero(window_max[min_seeds:] - surplus[:-max_seeds] >= min_surplus),
        size,
    )
    valid_stops = np.append(
        0,
        np.flatnonzero(surplus[max_seeds:] - window_min[:-min_seeds] >= min_surplus)
        + max_seeds,
    )

    shifts = (repeat_positions - compressed)[
        repeat_positions.searchsorted(starts, "right") - 1
    ]
    lower_bounds = (
        valid_starts[valid_starts.searchsorted(starts - shifts - max_seeds, "right")]
        + shifts
    )
    upper_bounds = (
        valid_stops[valid_stops.searchsorted(stops - overlap - shifts + max_seeds) - 1]
        + shifts
    )
    is_dense = (lower_bounds < stops - overlap) & (upper_bounds > starts)
    return (
        is_dense,
        np.clip(lower_bounds, starts & ~POSITION_MASK, starts),
        np.maximum(upper_bounds + overlap, stops),
    )


def count_nearby_common_seeds(
    common_spans: np.ndarray, starts: np.ndarray, stops: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Count the seeds of `common_spans` that lie within `min_words` of each range from `starts` to `stops`."""
    positions = concat_ranges(
        common_spans[:, 0], common_spans[:, 2] - rules.seed_words + 1
    )
    return positions.searchsorted(stops + rules.min_words) - positions.searchsorted(
        starts - rules.min_words
    )


def add_group_column(df: DataFrame, partitioner: PairPartitioner) -> DataFrame:
    """Add the `group` partition key, derived from each row's text `number`."""
    return df.withColumn("group", F.col("number") % partitioner.groups)


def union_all_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def locate_texts(
    group: pa.RecordBatch, positions: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the group's rows with non-null `words`, and the index of the row that contains each position."""
    texts = group.filter(group["words"].is_valid())
    text_ids = texts["number"].to_numpy()
    order = text_ids.argsort()
    return texts, order[text_ids.searchsorted(positions >> POSITION_BITS, sorter=order)]


def _hash_word_windows(
    words: RaggedArray, start_positions: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash key and position of every window of `length` words. Rows begin at `start_positions`."""
    counts = np.maximum(words.lengths - length + 1, 0)
    hashes = hash_windows(mix64(words.values.astype(np.uint64)), length)
    return mix64(hashes[concat_ranges(words.offsets[:-1], counts)]).view(
        np.int64
    ), concat_ranges(start_positions, counts)


def _emit_seeds(
    rules: PassageRules, partitioner: PairPartitioner, part: int, chunk: pa.RecordBatch
) -> Columns:
    """Emit the (key, position) pairs of the seeds that belong to pass `part`."""
    text_ids = chunk["number"].to_numpy()
    keys, positions = _hash_word_windows(
        RaggedArray.from_binary(chunk["words"], "<u4"),
        text_ids << POSITION_BITS,
        rules.seed_words,
    )
    selected = np.flatnonzero(keys % _NUM_PASSES == part)
    sender = int(mix64(text_ids[:1].astype(np.uint64))[0]) % partitioner.groups
    return partitioner.send(
        scatter_common(
            rules, np.column_stack([keys[selected], positions[selected]]), sender
        ),
        sender,
    )


def _group_occurrences(keys: np.ndarray, threshold: int) -> RaggedArray:
    """Return one row of indices for each key that occurs more than `threshold` times."""
    sorted_keys = np.sort(keys)
    repeated_keys = np.unique(
        sorted_keys[threshold:][sorted_keys[threshold:] == sorted_keys[:-threshold]]
    )
    indices = np.flatnonzero(
        pc.is_in(pa.array(keys), pa.array(repeated_keys)).to_numpy(zero_copy_only=False)
    )
    indices = indices[keys[indices].argsort()]
    return RaggedArray(indices, run_offsets(keys[indices]))


def scatter_common(rules: PassageRules, seeds: np.ndarray, group: int) -> np.ndarray:
    """Limit skew by forwarding only enough occurrences of a hot key to prove that it is common.

    The excess occurrences are rekeyed to stay in the sender's `group` and flagged with a negative position, so no group
    receives every occurrence of a hot key.
    """
    if rules.max_holders is None:
        return seeds
    occurrences = _group_occurrences(seeds[:, 0], rules.max_holders + 1)
    excess = occurrences.values[
        concat_ranges(0, occurrences.lengths) > rules.max_holders
    ]
    seeds = seeds.copy()
    seeds[excess, 0], seeds[excess, 1] = group << LOW_BITS, np.minimum(
        seeds[excess, 1], ~seeds[excess, 1]
    )
    return seeds


def _pair_seed_occurrences(
    rules: PassageRules, partitioner: PairPartitioner, seeds: np.ndarray, group: int
) -> Columns:
    """Pair each occurrence of a rare seed with every earlier one, and each occurrence of a common seed with itself.

    The first occurrence of a rare seed is paired with the last, only to record that the seed repeats.
    """
    is_flagged = seeds[:, 1] < 0
    keys, positions = seeds[~is_flagged].T
    occurrences = _group_occurrences(keys, 1)
    positions, counts, key_offsets = (
        positions[occurrences.values],
        occurrences.lengths,
        occurrences.offsets[:-1],
    )
    is_rare = counts <= (rules.max_holders or np.inf)
    common_positions = np.concatenate(
        [positions[~is_rare.repeat(counts)], ~seeds[is_flagged, 1]]
    )
    first_positions, last_positions = (
        ufunc.reduceat(positions, key_offsets)[is_rare]
        for ufunc in (np.minimum, np.maximum)
    )

    pair_counts = concat_ranges(0, counts) * is_rare.repeat(counts)
    left = positions.repeat(pair_counts)
    right = positions[concat_ranges(key_offsets.repeat(counts), pair_counts)]
    targets = np.concatenate(
        [np.maximum(left, right), common_positions, first_positions]
    )
    sources = np.concatenate(
        [np.minimum(left, right), common_positions, last_positions]
    )
    return partitioner.send(np.column_stack([targets, sources]), group)


def _pairs_to_runs(length: int, pairs: np.ndarray, group: int) -> Columns:
    return {
        "group": [group],
        "entries": [merge_adjacent_runs(np.insert(pairs, 2, length, axis=1)).tobytes()],
    }


def _runs_to_pairs(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand non-overlapping runs into sorted positions and their corresponding source positions."""
    starts, sources, lengths = runs[runs[:, 0].argsort()].T
    return concat_ranges(starts, lengths), concat_ranges(sources, lengths)


def merge_adjacent_runs(runs: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent runs on the same diagonal. The result is sorted by diagonal, then position."""
    starts, sources, lengths = runs.take(
        np.lexsort((runs[:, 0], runs[:, 0] - runs[:, 1])), axis=0
    ).T
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts - sources) != 0) | (
        np.diff(starts >> POSITION_BITS) != 0
    )
    # Shift each (diagonal, text) into its own range, so that a single running maximum handles all of them.
    shifted_starts = (np.cumsum(is_boundary[:-1]) << POSITION_BITS + 1) + (
        starts & POSITION_MASK
    )
    max_stops = np.maximum.accumulate(shifted_starts + lengths)
    is_boundary[1:-1] = shifted_starts[1:] > max_stops[:-1]
    return np.column_stack(
        [
            starts[is_boundary[:-1]],
            sources[is_boundary[:-1]],
            max_stops[is_boundary[1:]] - shifted_starts[is_boundary[:-1]],
        ]
    )


def _emit_common_keys(
    rules: PassageRules, partitioner: PairPartitioner, groups: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit the keys of common-seed spans in dense regions.

    Only the first occurrence of a key in each group is shuffled by key; the others are linked to it locally.
    """
    for group in groups:
        group_id = group["group"][0].as_py()
        runs = unpack_entries(group, 3)
        starts, _, lengths = merge_adjacent_runs(runs[runs[:, 0] == runs[:, 1]]).T
        is_dense, _, _ = find_candidate_regions(runs, starts, starts + lengths, rules)
        starts = starts[is_dense]
        lengths = lengths[is_dense]
        texts, text_indices = locate_texts(group, starts)
        words = RaggedArray.from_binary(texts["words"], "<u4")
        word_indices = concat_ranges(
            words.offsets[text_indices] + (starts & POSITION_MASK), lengths
        )
        words = RaggedArray(words.values[word_indices], lengths_to_offsets(lengths))

        for length in {rules.seed_words, rules.min_words}:
            keys, positions = _hash_word_windows(words, starts, length)
            first_positions = _min_position_per_key(keys, positions)
            is_first = first_positions == positions
            packed_keys = partitioner.send(
                np.column_stack([keys[is_first], positions[is_first]]), group_id
            )
            # Long windows overlap, so only a sample of the known repeats needs a link.
            is_linked = is_first.copy()
            is_linked[~is_first] = length == rules.seed_words or _sample_positions(
                positions[~is_first], rules
            )
            local_links = _pairs_to_runs(
                1,
                np.column_stack([positions[is_linked], first_positions[is_linked]]),
                group_id,
            )
            for columns in (packed_keys, local_links):
                num_rows = len(columns["group"])
                yield {
                    **columns,
                    "length": [length] * num_rows,
                    "is_local": [columns is local_links] * num_rows,
                }


def _min_position_per_key(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return, for each occurrence, the minimum position of its key."""
    order = keys.argsort()
    offsets = run_offsets(keys[order])
    min_positions = np.empty_like(positions)
    min_positions[order] = np.minimum.reduceat(positions[order], offsets[:-1]).repeat(
        np.diff(offsets)
    )
    return min_positions


def _sample_positions(positions: np.ndarray, rules: PassageRules) -> np.ndarray:
    """Return a mask selecting both ends of each consecutive range, and enough between that every passage has several."""
    is_sampled = (positions & POSITION_MASK) % max(rules.min_words // 4, 1) == 0
    offsets = run_offsets(positions - np.arange(len(positions)))
    is_sampled[offsets[:-1]] = is_sampled[offsets[1:] - 1] = True
    return is_sampled


def _link_to_global_first(
    partitioner: PairPartitioner, holders: np.ndarray, group: int
) -> Columns:
    """Pair each group's first occurrence of a key with the global first occurrence, where the two differ."""
    pairs = np.column_stack([holders[:, 1], _min_position_per_key(*holders.T)])
    return partitioner.send(pairs.compress(pairs[:, 0] > pairs[:, 1], axis=0), group)


def _resolve_links(length: int, groups: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Resolve each linked occurrence through its group's first occurrence to the global first, and yield the runs."""
    for group in groups:
        positions, first_positions = _runs_to_pairs(unpack_entries(group, 3, "links"))
        local_firsts, global_firsts = (
            np.append(column, np.iinfo(np.int64).max)
            for column in _runs_to_pairs(unpack_entries(group, 3))
        )
        indices = local_firsts.searchsorted(first_positions)
        first_positions = np.where(
            local_firsts[indices] == first_positions,
            global_firsts[indices],
            first_positions,
        )
        yield _pairs_to_runs(
            length,
            np.column_stack([positions, first_positions]),
            group["group"][0].as_py(),
        )
