"""Remove near-duplicate passages using seed-chain-align.

1. Identical texts are deduplicated: only the first is searched, and the others count as full repeats of it.
2. Every word n-gram is a seed, short enough that each passage shares several with its source. Seeds are joined to
   their earlier occurrences, and adjacent matches are merged into runs.
3. The runs between two texts are chained, most similar source first. A chain is dropped if it has too few seeds for a
   passage, or if its words are already guaranteed to be removed.
4. The remaining chains are aligned word by word against the source blocks they need. Each block is extracted once,
   however many documents request it. Exact repeats need no alignment.
5. Up to this point, a common seed has been matched only to its first occurrence. If any of its words would be kept,
   it is now matched to all the other occurrences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.chaining import (
    Passage,
    PassageRules,
    Run,
    align_chain,
    split_at_unbridgeable_gaps,
    chain_runs,
    find_guaranteed_passages,
)
from rooftree.llm.common_passages import TILE_WORDS, find_common_passages
from rooftree.llm.documents import digest, sanitise_text
from rooftree.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from rooftree.llm.routing import FAN_OUT, PairPartitioner
from rooftree.llm.seeding import (
    POSITION_BITS,
    POSITION_MASK,
    count_nearby_common_seeds,
    find_seed_runs,
    extract_runs,
)
from rooftree.llm.spans import Spans
from rooftree.llm.tasks import (
    Columns,
    rows_to_column_batches,
    map_chunks,
    map_groups,
    temp_column_name,
    with_computed_columns,
    written_steps,
)
from rooftree.llm.words import find_words, hash_words
from rooftree.operators.dedup import first_per_key
from rooftree.operators.joins import join_lookup
from rooftree.operators.keys import assign_consecutive_keys
from rooftree.runtime import materialise, written

BLOCK_WORDS = 128
GROUP_WORDS = 1 << 18
MAX_GROUP_WORDS = 1 << 21

# Texts are keyed by id and digest. The digest distinguishes different texts whose ids are equal or null.
_TEXT_KEY_SCHEMA = "name struct<doc_id: long, digest: binary>"
_CHAINS_SCHEMA = "target long, source long, runs binary, sure binary, first_block int, last_block int"
_PASSAGES_SCHEMA = "passages array<struct<start: long, stop: long, source_id: long, source_start: long, identity: double>>"
# A single matching seed is usually a coincidence.
_MIN_SEED_MATCHES = 2


def remove_fuzzy_passages(
    docs: DataFrame,
    rules: PassageRules = PassageRules(),
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    group_words: int | None = None,
    fan_out: int = FAN_OUT,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Remove near-duplicates of passages that occur in a document with a lower id, or earlier in the same document.

    The first occurrence is kept. Word comparison ignores ASCII case. Adds `n_words`, `n_removed_words`, `clean_text`,
    and `passages` (`start` and `stop` word offsets, `source_id`, `source_start` and `identity`). Existing columns with
    these names are replaced, and all others are preserved.

    Null ids sort first, and texts with the same id are ordered by digest. Duplicate rows count as one document and get
    the same result. Null text is treated as empty, texts shorter than `min_words` are unchanged, and long texts are
    searched in full. Empty input gives an empty result. `group_words`, `fan_out` and `tile_words` control the
    partitioning.
    """
    key_col = temp_column_name()
    passages_col = temp_column_name()
    content = sanitise_text(text)
    keyed_docs = docs.withColumn(
        key_col,
        F.struct(
            F.col(doc_id).cast("long").alias("doc_id"), digest(content).alias("digest")
        ),
    )
    with written_steps(docs.sparkSession):
        texts, duplicate_passages = _split_exact_duplicates(
            keyed_docs.select(content.alias("text"), F.col(key_col).alias("name")),
            rules,
        )
        router = build_router(
            texts.agg(F.sum("n_words")).first()[0] or 0, group_words, fan_out
        )
        runs = find_seed_runs(texts, rules, router)
        chains = written(
            map_groups(runs, "group", partial(_build_chains, rules), _CHAINS_SCHEMA)
        )
        chained_passages = map_chunks(
            _with_source_blocks(chains, texts),
            partial(_align_passages, rules),
            f"number long, {_PASSAGES_SCHEMA}",
        )
        chained_passages = written(
            chained_passages.selectExpr("number", "inline(passages)")
        )
        common_passages = written(
            find_common_passages(
                texts, runs, chained_passages, rules, router, tile_words
            )
        )
        passages = materialise(
            _group_passages_by_text(
                chained_passages.unionByName(common_passages), texts
            )
            .union(duplicate_passages)
            .toDF(key_col, passages_col)
        )
    schema = (
        f"n_words long, n_removed_words long, {_PASSAGES_SCHEMA}, clean_text string"
    )
    return with_computed_columns(
        join_lookup(keyed_docs, passages, [key_col]),
        [content, F.col(passages_col)],
        _remove_passage_spans,
        schema,
    ).drop(key_col, passages_col)


def build_router(
    total_words: int, group_words: int | None = None, fan_out: int = FAN_OUT
) -> PairPartitioner:
    """Build a partitioner sized for a corpus of `total_words` words.

    By default, groups grow up to `MAX_GROUP_WORDS` before all seeds need a second shuffle.
    """
    if group_words:
        return PairPartitioner(total_words // group_words + 1, fan_out)
    return PairPartitioner(
        max(
            min(total_words // GROUP_WORDS + 1, fan_out),
            total_words // MAX_GROUP_WORDS + 1,
        ),
        fan_out,
    )


def _split_exact_duplicates(
    texts: DataFrame, rules: PassageRules
) -> tuple[DataFrame, DataFrame]:
    """Return each text's first occurrence (`name`, `number`, hashed `words`) and the `passages` of its duplicates.

    Texts too short to be the source of a passage are excluded from both.
    """
    text_keys = written(texts.select("name.*").distinct())
    first_keys = first_per_key(text_keys, ["digest"], ["doc_id"]).select(
        F.struct("doc_id", "digest").alias("name")
    )
    hashed = map_chunks(
        texts, _hash_words, f"{_TEXT_KEY_SCHEMA}, n_words long, words binary"
    )
    hashed = first_per_key(
        hashed.where(F.col("n_words") >= rules.shortest_source), ["name"], ["name"]
    )
    originals = written(
        hashed.join(assign_consecutive_keys(first_keys, "number", ["name"]), "name")
    )

    sources = originals.where(F.col("n_words") >= rules.min_words).select(
        "name.*", "n_words"
    )
    duplicates = join_lookup(
        text_keys, sources.withColumnRenamed("doc_id", "source_id"), ["digest"], "inner"
    )
    full_passage_expr = "array(struct(0L as start, n_words as stop, source_id, 0L as source_start, 1D as identity)) as passages"
    return originals, duplicates.where("not doc_id <=> source_id").selectExpr(
        "struct(doc_id, digest) as name", full_passage_expr
    )


def _hash_words(chunk: pa.RecordBatch) -> Columns:
    texts = RaggedArray.from_binary(chunk["text"])
    word_hashes = hash_words(texts, find_words(texts))
    truncated_hashes = RaggedArray(
        word_hashes.values.astype("<u4"), word_hashes.offsets
    )
    return {
        "name": chunk["name"],
        "n_words": word_hashes.lengths,
        "words": truncated_hashes.to_binary(),
    }


def _build_chains(
    rules: PassageRules, groups: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    candidates_by_target = (
        entry
        for group in groups
        for entry in groupby(
            _candidates(rules, group), key=lambda candidate: candidate[0]
        )
    )
    return rows_to_column_batches(
        (
            row
            for target, candidates in candidates_by_target
            for row in _build_chains_for_text(rules, target, candidates)
        ),
        4096,
    )


def _may_contain_passage(
    rules: PassageRules, match_count: Any, nearby_common_count: Any
) -> Any:
    """Check whether enough seeds match, counting nearby common seeds as potential matches. Also accepts arrays."""
    return (match_count >= min(_MIN_SEED_MATCHES, rules.shared_seeds)) & (
        match_count + nearby_common_count >= rules.shared_seeds
    )


def _candidates(
    rules: PassageRules, group: pa.RecordBatch
) -> Iterator[tuple[int, int, list[list[int]]]]:
    """Yield (target, source, run rows) for each text's candidate sources, most similar first.

    Each row holds the `Run` fields, the run's start and stop extended over adjoining common-seed spans, its seed match
    count, and the number of nearby common seeds.
    """
    runs, common_spans = extract_runs(group, rules)
    # Text that repeats each word several times matches itself shifted by one word, but duplicates no earlier passage.
    runs = runs[
        (runs[:, 0] - runs[:, 1] >= rules.shortest_source)
        | (runs[:, 2] >= rules.min_words)
    ]
    starts, source_starts, lengths = runs[
        np.lexsort((runs[:, 1], runs[:, 0] >> POSITION_BITS))
    ].T
    stops = starts + lengths
    common_starts = common_spans[:, 0]
    common_stops = common_spans[:, 0] + common_spans[:, 2]
    extended_starts = np.minimum(
        starts,
        np.append(common_starts, np.iinfo(np.int64).max)[
            common_stops.searchsorted(starts)
        ],
    )
    extended_stops = np.maximum(
        stops, np.append(0, common_stops)[common_starts.searchsorted(stops, "right")]
    )
    # Even a single seed counts if it may be the end of an exact repeat whose other seeds are common.
    match_counts = np.maximum(
        lengths - rules.seed_words + 1,
        _MIN_SEED_MATCHES * (extended_stops - extended_starts >= rules.min_words),
    )
    positions = (
        np.stack(
            [
                starts,
                stops,
                source_starts,
                source_starts + lengths,
                extended_starts,
                extended_stops,
            ]
        )
        & POSITION_MASK
    )
    run_rows = np.column_stack(
        [
            *positions,
            match_counts,
            count_nearby_common_seeds(common_spans, starts, stops, rules),
        ]
    )

    targets = starts >> POSITION_BITS
    sources = source_starts >> POSITION_BITS
    offsets = np.union1d(run_offsets(targets), run_offsets(sources))
    match_totals, nearby_totals = (
        RaggedArray(column, offsets).sums() for column in run_rows.T[-2:]
    )
    pair_indices = np.flatnonzero(
        _may_contain_passage(rules, match_totals, nearby_totals)
    )
    pair_indices = pair_indices[
        np.lexsort((-match_totals[pair_indices], targets[offsets[pair_indices]]))
    ]
    row_starts = offsets[pair_indices]
    row_stops = offsets[pair_indices + 1]
    for target, source, row_start, row_stop in np.column_stack(
        [targets[row_starts], sources[row_starts], row_starts, row_stops]
    ).tolist():
        yield target, source, run_rows[row_start:row_stop].tolist()


class _Coverage:
    """Tracks which words of one text are guaranteed to be removed."""

    def __init__(self) -> None:
        self._marks = bytearray()

    def holds(self, start: int, stop: int) -> bool:
        return stop <= len(self._marks) and self._marks.find(0, start, stop) < 0

    def grows_by(self, passage: tuple) -> bool:
        """Mark a passage's (start, stop) range as covered and return whether it added any new words."""
        start, stop = passage[:2]
        is_new = not self.holds(start, stop)
        self._marks += bytes(max(stop - len(self._marks), 0))
        self._marks[start:stop] = b"\1" * (stop - start)
        return is_new


def _build_chains_for_text(
    rules: PassageRules,
    target: int,
    candidates: Iterator[tuple[int, int, list[list[int]]]],
) -> Iterator[dict[str, Any]]:
    """Yield each source's guaranteed passages (`sure`) and chains of `runs` to align for one text.

    Those that cannot remove any additional words are skipped.
    """
    coverage = _Coverage()
    guaranteed_passages = defaultdict(list)
    chains = []
    for _, source, run_rows in candidates:
        if all(coverage.holds(run[4], run[5]) for run in run_rows):
            continue
        run_stats = {Run(*row[:4]): row[4:] for row in run_rows}
        for chain in (
            subchain
            for full_chain in chain_runs(list(run_stats), rules)
            for subchain in split_at_unbridgeable_gaps(full_chain, rules)
        ):
            extended_starts, extended_stops, match_counts, nearby_counts = zip(
                *map(run_stats.get, chain)
            )
            if not _may_contain_passage(
                rules, sum(match_counts), sum(nearby_counts)
            ) or all(map(coverage.holds, extended_starts, extended_stops)):
                continue
            guaranteed_passages[source] += filter(
                coverage.grows_by, find_guaranteed_passages(chain, rules)
            )
            chains.append((source, chain, extended_starts[0], extended_stops[0]))

    def build_row(
        source: int, runs: bytes | None, start: int, stop: int
    ) -> dict[str, Any]:
        return {
            "target": target,
            "source": source,
            "runs": runs,
            "sure": np.array(guaranteed_passages.pop(source, []), "<i4").tobytes(),
            "first_block": max(start - rules.reach, 0) // BLOCK_WORDS,
            "last_block": (stop + rules.reach) // BLOCK_WORDS,
        }

    for source, chain, extended_start, extended_stop in chains:
        reachable_span = max(extended_start, chain[0].start - rules.reach), min(
            extended_stop, chain[0].stop + rules.reach
        )
        if len(chain) > 1 or not coverage.holds(*reachable_span):
            yield build_row(
                source,
                np.array(chain, "<i4").tobytes(),
                chain[0].source_start,
                chain[-1].source_stop,
            )
    yield from (
        build_row(source, None, 0, 0)
        for source in list(guaranteed_passages)
        if guaranteed_passages[source]
    )


def _with_source_blocks(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per `name` with the text's `words`, its `chains` and the source `blocks` needed to align them."""
    sources = texts.withColumnRenamed("number", "source")
    block_index = F.explode(F.sequence("first_block", "last_block"))
    block_requests = chains.where("runs is not null").select(
        "target", "source", block_index.alias("block")
    )
    requests_by_source = block_requests.groupBy("source").agg(
        F.collect_set("block").alias("blocks")
    )
    requests_by_source = sources.join(requests_by_source, "source").select(
        "words", "source", "blocks"
    )
    blocks = written(
        map_chunks(requests_by_source, _blocks, "source long, block int, words binary")
    )
    target_blocks = join_lookup(
        block_requests.distinct(), blocks, ["source", "block"], "inner"
    )
    chain_struct = F.struct(
        "source", "source_id", "runs", "sure", "first_block", "last_block"
    )
    alignment_inputs = (
        join_lookup(
            chains,
            sources.select("source", F.col("name.doc_id").alias("source_id")),
            ["source"],
            "inner",
        )
        .select("target", chain_struct.alias("chain"))
        .unionByName(
            target_blocks.select(
                "target", F.struct("source", "block", "words").alias("block")
            ),
            allowMissingColumns=True,
        )
        .groupBy(F.col("target").alias("number"))
        .agg(
            F.sort_array(F.collect_list("chain")).alias("chains"),
            F.collect_list("block").alias("blocks"),
        )
    )
    return texts.join(alignment_inputs, "number").select(
        "words", "number", "name", "chains", "blocks"
    )


def _blocks(chunk: pa.RecordBatch) -> Columns:
    words = RaggedArray.from_binary(chunk["words"], "<u4")
    requested_blocks = RaggedArray.from_list(chunk["blocks"])
    row_indices = requested_blocks.owners
    starts = words.offsets[row_indices] + requested_blocks.values * BLOCK_WORDS
    lengths = np.clip(words.offsets[row_indices + 1] - starts, 0, BLOCK_WORDS)
    blocks = RaggedArray(
        words.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    return {
        "source": chunk["source"].take(row_indices),
        "block": requested_blocks.values,
        "words": blocks.to_binary(),
    }


def _align_passages(rules: PassageRules, chunk: pa.RecordBatch) -> Columns:
    return {
        "number": chunk["number"],
        "passages": [
            _align_passages_for_text(rules, text) for text in chunk.to_pylist()
        ],
    }


def _align_passages_for_text(rules: PassageRules, text: dict[str, Any]) -> list[tuple]:
    words = np.frombuffer(text["words"], "<u4").tolist()
    passage_rows = []
    blocks = {
        (block["source"], block["block"]): block["words"] for block in text["blocks"]
    }
    for chain in text["chains"]:
        passages = [
            Passage(*row)
            for row in np.frombuffer(chain["sure"], "<i4").reshape(-1, 4).tolist()
        ]
        if chain["runs"] is not None:
            block_indices, source_offset = (
                range(chain["first_block"], chain["last_block"] + 1),
                chain["first_block"] * BLOCK_WORDS,
            )
            source_words = np.frombuffer(
                b"".join(
                    blocks[chain["source"], block_index]
                    for block_index in block_indices
                ),
                "<u4",
            ).tolist()
            runs = np.frombuffer(chain["runs"], "<i4").reshape(-1, 4) - (
                0,
                0,
                source_offset,
                source_offset,
            )
            self_match_offset = (
                source_offset if chain["source"] == text["number"] else None
            )
            aligned = align_chain(
                list(map(Run._make, runs.tolist())),
                words,
                source_words,
                rules,
                self_match_offset,
            )
            passages += [
                passage._replace(source_start=passage.source_start + source_offset)
                for passage in aligned
            ]
        passage_rows += [
            (
                passage.start,
                passage.stop,
                chain["source_id"],
                passage.source_start,
                passage.identity,
            )
            for passage in passages
        ]
    return _drop_redundant_passages(passage_rows)


def _drop_redundant_passages(passages: list[tuple]) -> list[tuple]:
    """Select one text's passages longest first, drop those that cover no new words, and sort the rest by position."""
    ranked = sorted(
        passages, key=lambda passage: (passage[0] - passage[1], -passage[-1])
    )
    return sorted(filter(_Coverage().grows_by, ranked))


def _group_passages_by_text(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `name` and non-redundant `passages` of each text that has at least one passage."""
    passages_agg = F.sort_array(
        F.collect_set(F.struct(*passages.drop("number").columns))
    ).alias("passages")
    passages_by_text = (
        passages.groupBy("number")
        .agg(passages_agg)
        .join(texts.select("number", "name"), "number")
    )
    return map_chunks(
        passages_by_text.select("passages", "name"),
        _drop_redundant_in_batch,
        f"{_TEXT_KEY_SCHEMA}, {_PASSAGES_SCHEMA}",
        1 << 16,
    )


def _drop_redundant_in_batch(chunk: pa.RecordBatch) -> Columns:
    passage_lists = (
        [tuple(passage.values()) for passage in passages]
        for passages in chunk["passages"].to_pylist()
    )
    return {
        "name": chunk["name"],
        "passages": list(map(_drop_redundant_passages, passage_lists)),
    }


def _remove_passage_spans(content: pa.Array, passages: pa.Array) -> Columns:
    texts = RaggedArray.from_binary(content)
    flat_passages = passages.flatten()
    words = find_words(texts)
    passage_counts = passages.value_lengths().fill_null(0).to_numpy()
    row_indices = np.arange(len(texts)).repeat(passage_counts)
    word_spans = Spans(
        row_indices,
        flat_passages.field("start").to_numpy(),
        flat_passages.field("stop").to_numpy(),
    ).merged()

    row_indices, starts, stops = word_spans
    word_offsets = words.offsets[row_indices]
    byte_offsets = texts.offsets[row_indices]
    byte_starts = words.starts[word_offsets + starts]
    byte_stops = words.stops[word_offsets + stops - 1]
    byte_spans = Spans(
        row_indices, byte_starts - byte_offsets, byte_stops - byte_offsets
    )
    return {
        "n_words": np.diff(words.offsets),
        "n_removed_words": RaggedArray(
            stops - starts, word_spans.offsets(len(texts))
        ).sums(),
        "passages": pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(passage_counts), pa.int32()), flat_passages
        ),
        "clean_text": byte_spans.cut_from(texts).to_binary(),
    }
