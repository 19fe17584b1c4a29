"""Match common seeds against all their earlier occurrences without materialising a row per pair.

A common seed is identified by the position of its first occurrence. Seeds from 64 adjacent positions form a *family*,
so the seeds of a boilerplate phrase are shuffled together. A *phrase* is a run of consecutive seeds of one family in
one text. It is a query (`asks`) if its seeds contain words that no passage removes yet. Each query phrase, and each
phrase containing a seed that a later query needs, is grouped by family along with its context words. A large family is
hash-partitioned into parts, and each pair of parts is compared in one *tile*.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.chaining import PassageRules
from rooftree.llm.phrase_tiles import PASSAGE_ROW_SCHEMA, search_tiles
from rooftree.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from rooftree.llm.routing import PairPartitioner, unpack_entries
from rooftree.llm.seeding import (
    POSITION_BITS,
    POSITION_MASK,
    extract_first_occurrences,
    add_group_column,
    merge_adjacent_runs,
    union_all_by_name,
    find_candidate_regions,
    locate_texts,
)
from rooftree.llm.tasks import Columns, map_groups
from rooftree.operators.joins import join_lookup
from rooftree.runtime import written

TILE_WORDS = 1 << 23

# A phrase's `seeds` column is a bitmask with one bit per seed in its family.
_SEEDS_PER_FAMILY = 64
_SEEDS_PER_PHRASE = 128
_PHRASE_BATCH_SIZE = 2048
_PHRASE_BASE_SCHEMA = "family long, asks boolean, place long, length int, before int"
_PHRASES_SCHEMA = f"{_PHRASE_BASE_SCHEMA}, after int, seeds long"
_PHRASE_CONTEXT_SCHEMA = (
    f"{_PHRASE_BASE_SCHEMA}, parts int, doc_id long, words binary, kept binary"
)


def find_common_passages(
    texts: DataFrame,
    runs: DataFrame,
    known_passages: DataFrame,
    rules: PassageRules,
    router: PairPartitioner,
    tile_words: int,
) -> DataFrame:
    """Find passages, keyed by text `number`, that contain common seeds not covered by `known_passages`."""
    removed_spans = add_group_column(
        known_passages.select("number", "start", "stop"), router
    )
    phrases = written(
        map_groups(
            union_all_by_name(runs, removed_spans),
            "group",
            partial(_find_candidate_phrases, rules),
            _PHRASES_SCHEMA,
        )
    )
    queried_seeds = (
        phrases.where("asks")
        .groupBy("family")
        .agg(F.bit_or("seeds").alias("asked"), F.max("place").alias("until"))
    )
    candidates = written(
        join_lookup(phrases, queried_seeds, ["family"], "inner").where(
            "(seeds & asked) != 0 and place <= until"
        )
    )

    num_parts = F.greatest(
        F.ceil(F.expr("sum(before + 2 * length + after)") * 2 / tile_words), F.lit(2)
    )
    candidates = join_lookup(
        candidates,
        candidates.groupBy("family").agg(num_parts.cast("int").alias("parts")),
        ["family"],
        "inner",
    )
    candidates = candidates.drop("seeds", "asked", "until").withColumn(
        "number", F.shiftright("place", POSITION_BITS)
    )
    words = add_group_column(texts.select("number", "name.doc_id", "words"), router)
    contexts = map_groups(
        union_all_by_name(add_group_column(candidates, router), words, removed_spans),
        "group",
        _extract_phrase_contexts,
        _PHRASE_CONTEXT_SCHEMA,
    )

    replicated = contexts.selectExpr(
        "*",
        "pmod(xxhash64(place), parts) as own",
        "explode(sequence(0L, parts - 1)) as other",
    )
    tile_key = F.xxhash64("family", F.least("own", "other"), F.greatest("own", "other"))
    tiles = (
        replicated.where("own != other")
        .withColumn("tile", tile_key)
        .drop("family", "parts", "own", "other")
    )
    return map_groups(tiles, "tile", partial(search_tiles, rules), PASSAGE_ROW_SCHEMA)


def _get_removed_spans(group: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions and the lengths of the word spans already marked for removal in a group."""
    rows = group.select(["number", "start", "stop"]).filter(group["start"].is_valid())
    text_numbers, starts, stops = (column.to_numpy() for column in rows.columns)
    positions = (text_numbers << POSITION_BITS) + starts
    positions, _, lengths = merge_adjacent_runs(
        np.column_stack([positions, positions, stops - starts])
    ).T
    return positions, lengths


def _find_candidate_phrases(
    rules: PassageRules, groups: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the phrases that may belong to a passage or its source.

    `before` and `after` count the surrounding words that may belong to it too.
    """
    for group in groups:
        positions, first_positions = extract_first_occurrences(group)
        removed_starts, removed_lengths = _get_removed_spans(group)
        removed_until = np.append(0, removed_starts + removed_lengths)[
            removed_starts.searchsorted(positions, "right")
        ]
        is_query = (removed_until < positions + rules.seed_words) & (
            positions - first_positions >= rules.shortest_source
        )

        families = first_positions // _SEEDS_PER_FAMILY
        phrase_keys = (
            positions - np.arange(len(positions)),
            positions // _SEEDS_PER_PHRASE,
            families,
            is_query,
        )
        offsets = reduce(np.union1d, map(run_offsets, phrase_keys))
        first_indices = offsets[:-1]
        starts = positions[first_indices]
        stops = positions[offsets[1:] - 1] + rules.seed_words
        runs = unpack_entries(group, 3)
        is_candidate, region_starts, region_stops = find_candidate_regions(
            runs, starts, stops, rules
        )
        # Seeds that only recur later can be part of a source, but not of a repeated passage.
        may_repeat, _, _ = find_candidate_regions(
            runs[runs[:, 0] >= runs[:, 1]], starts, stops, rules
        )
        columns = {
            "family": families[first_indices],
            "seeds": np.bitwise_or.reduceat(
                1 << first_positions % _SEEDS_PER_FAMILY, first_indices
            ),
            "asks": is_query[first_indices] & may_repeat,
            "place": starts,
            "length": stops - starts,
            "before": starts - region_starts,
            "after": region_stops - stops,
        }
        yield {name: values[is_candidate] for name, values in columns.items()}


def _extract_phrase_contexts(groups: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield each phrase's context `words` and a `kept` mask of those not yet removed.

    The words run backwards from the phrase's last word, then forwards from its first word.
    """
    for group in groups:
        phrases = group.filter(group["place"].is_valid())
        positions, lengths, before, after = (
            phrases[name].to_numpy() for name in ("place", "length", "before", "after")
        )
        removed_starts, removed_lengths = _get_removed_spans(group)
        texts, text_indices = locate_texts(group, np.append(positions, removed_starts))
        text_indices, removed_text_indices = np.split(text_indices, [len(positions)])
        words = RaggedArray.from_binary(texts["words"], "<u4")
        keep_mask = np.ones(len(words.values), np.uint8)
        keep_mask[
            concat_ranges(
                words.offsets[removed_text_indices] + (removed_starts & POSITION_MASK),
                removed_lengths,
            )
        ] = 0

        starts = words.offsets[text_indices] + (positions & POSITION_MASK)
        range_lengths = np.column_stack(
            [
                lengths + before,
                np.minimum(lengths + after, words.offsets[text_indices + 1] - starts),
            ]
        )
        # An ascending range from a negated position gives descending indices after `np.abs`.
        range_starts = np.column_stack([1 - starts - lengths, starts])
        for batch_start in range(0, len(positions), _PHRASE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _PHRASE_BATCH_SIZE)
            word_indices = np.abs(
                concat_ranges(
                    range_starts[batch_slice].ravel(),
                    range_lengths[batch_slice].ravel(),
                )
            )
            offsets = lengths_to_offsets(range_lengths[batch_slice].sum(axis=1))
            yield {
                **{
                    name: phrases[name][batch_slice]
                    for name in ("family", "parts", "asks", "place", "length", "before")
                },
                "doc_id": texts["doc_id"].take(text_indices[batch_slice]),
                "words": RaggedArray(words.values[word_indices], offsets).to_binary(),
                "kept": RaggedArray(keep_mask[word_indices], offsets).to_binary(),
            }
