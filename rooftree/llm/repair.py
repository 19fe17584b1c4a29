"""Repair conversations so that user and assistant turns alternate, using minimum-cost edits and an audit trail.

Spark detects each turn's fault and splits conversations into pages. Only one digit per turn goes to the block tables.
A multi-page conversation is never collected in one place: each page is summarised as a transition table, the summaries
are composed in a tree reduction, and each page's boundary state is propagated back down the tree.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.block_tables import (
    TURNS_PER_BLOCK,
    END,
    FINAL,
    ROLE_INITIALS,
    NEW_ROLES,
    START,
    TRUNCATED,
    UNUSABLE,
    TransitionTable,
    block_tables,
)
from rooftree.llm.conversations import apply_in_turn_order, normalise_turns
from rooftree.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from rooftree.llm.tasks import Columns, with_computed_columns, written_steps
from rooftree.operators.joins import join_lookup
from rooftree.operators.ordered import OrderedGroups, lead_value, position, lag_value
from rooftree.runtime import materialise, written

TURNS_PER_PAGE = 256
FAULT_TYPES = ("blank", "duplicate", "truncated")
METRIC_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Whitespace characters, sentence terminators, and valid role transitions as pairs of role initials.
_WHITESPACE = " \t\n\x0b\x0c\r"
_SENTENCE_TERMINATORS = (".", "!", "?")
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")


@dataclass(frozen=True)
class RepairedConversations:
    """Repair output. `pages` has one row per `conv_id` and zero-based `page`; `is_last` flags the final page.

    `audit` encodes a page's edits in order, by initial: Keep, Rerole, Delete and Insert. `turns` holds the resulting
    `turn`, `role` and `text`; an inserted turn has no number and no text. See `report` for the `METRIC_COLUMNS`.
    """

    pages: DataFrame

    def turns(self) -> DataFrame:
        """Return one row per repaired turn. `page` and `place` give the order within the conversation."""
        turns_df = self.pages.select(
            "conv_id", "page", F.posexplode("turns").alias("place", "repaired")
        )
        return turns_df.select("conv_id", "page", "place", "repaired.*")

    def report(self, *extra_aggs: Column) -> DataFrame:
        """Aggregate quality metrics, repair `cost` and any `extra_aggs` over the pages of each conversation.

        The metrics count skipped turn numbers (`gaps`, null on 64-bit overflow), turns with each of the `FAULT_TYPES`,
        and invalid role transitions between adjacent turns (`illegal`).
        """
        gaps = F.when(F.every(F.col("gaps").isNotNull()), F.try_sum("gaps")).alias(
            "gaps"
        )
        return self.pages.groupBy("conv_id").agg(
            gaps, *(F.sum(name).alias(name) for name in METRIC_COLUMNS[1:]), *extra_aggs
        )


def repair_conversations(
    turns_df: DataFrame, page_turns: int = TURNS_PER_PAGE
) -> RepairedConversations:
    """Repair a DataFrame of `conv_id`, `turn`, `role` and `text`. Other columns are ignored, whatever their names.

    A repaired conversation is either empty or has user/assistant pairs after at most one system turn. Roles are matched
    by their first letter. Each turn gets the first fault that applies: *blank* if it has only whitespace, *duplicate*
    if its role and text appeared earlier, or *truncated* if it lacks a sentence terminator. Blank and duplicate turns
    are always deleted, and keeping a truncated turn costs extra. Ties in cost go to the alphabetically first audit.

    A null role or text is treated as empty, and texts are read in full at any length. Null turn numbers sort first and
    ties are ordered by role and text, so a repeated row is a duplicate. Rows with a null `conv_id` form one
    conversation. Empty input yields no pages. `page_turns` only affects how the work is partitioned, never the repair.
    """
    if page_turns < 1 or page_turns % TURNS_PER_BLOCK:
        raise ValueError(f"page_turns must be a positive multiple of {TURNS_PER_BLOCK}")

    def build_repaired_turn(source_index: Column, role_index: Column) -> Column:
        turn = F.get("turns", source_index)
        return F.struct(
            turn["turn"].alias("turn"),
            F.coalesce(
                F.get(F.array(*map(F.lit, NEW_ROLES)), role_index), turn["role"]
            ).alias("role"),
            F.coalesce(turn["text"], F.lit("")).alias("text"),
        )

    with written_steps(turns_df.sparkSession):
        normalised_df = normalise_turns(turns_df).withColumn(
            "initial", F.substring("role", 1, 1)
        )
        pages_df = apply_in_turn_order(
            normalised_df,
            ["role", "text"],
            lambda ordered: _paginate_turns(_detect_faults(ordered), page_turns),
        )
        pages_df = _add_boundary_states(
            written(pages_df), "symbols", _summarise_symbols, page_turns
        )
        schema = "audit string, cost long, sources array<int>, roles array<int>"
        edits_df = with_computed_columns(
            pages_df,
            [F.col("symbols"), F.col("vector"), F.col("state")],
            _trace_edits,
            schema,
        )
        repaired_turns = F.zip_with("sources", "roles", build_repaired_turn).alias(
            "turns"
        )
        result_df = materialise(
            edits_df.select(
                "conv_id", "page", "is_last", *METRIC_COLUMNS, "audit", repaired_turns
            )
        )
    return RepairedConversations(result_df)


def _detect_faults(ordered: OrderedGroups) -> DataFrame:
    """Add each turn's `position`, `fault` and `symbol`, and the previous turn's number and role initial as `before`."""
    numbered_df = ordered.scan(
        position=position(),
        before=lag_value(F.struct("turn", "initial")),
        goes_on=lead_value(F.lit(True)),
    ).frame()
    if ordered.is_split:
        content_groups = OrderedGroups.of(
            written(numbered_df), ["conv_id", "content"], ["position"]
        )
    else:
        content_groups = OrderedGroups.bounded(
            numbered_df, ["conv_id", "content"], ["position"]
        )

    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = (
        F.when(last_char == "", "blank")
        .when(F.col("sighting") > 1, "duplicate")
        .when(~last_char.isin(*_SENTENCE_TERMINATORS), "truncated")
    )
    role_code = F.array_position(F.lit(list(ROLE_INITIALS)), F.col("initial"))
    symbol = (
        F.when(F.isnull("fault"), role_code)
        .when(F.col("fault") == "truncated", role_code + TRUNCATED)
        .otherwise(UNUSABLE)
    )
    return (
        content_groups.scan(sighting=position())
        .frame()
        .withColumn("fault", fault)
        .withColumn("symbol", symbol)
    )


def _paginate_turns(turns_df: DataFrame, page_turns: int) -> DataFrame:
    """Group turns into pages, with per-page metrics and a `symbols` digit string padded to whole blocks."""
    gap_size = F.greatest(
        F.col("turn").cast("decimal(20)") - F.col("before.turn") - 1, F.lit(0)
    )
    pages_df = turns_df.groupBy(
        "conv_id", F.expr(f"(position - 1) div {page_turns}").alias("page")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("position", "symbol", "turn", "role", "text"))
        ).alias("turns"),
        F.bool_or(F.isnull("goes_on")).alias("is_last"),
        F.sum(gap_size).try_cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULT_TYPES),
        F.count_if(
            ~F.concat("before.initial", "initial").isin(*_VALID_ROLE_TRANSITIONS)
        ).alias("illegal"),
    )
    padding = F.when(
        F.col("is_last"),
        F.repeat(F.lit(str(END)), TURNS_PER_BLOCK - F.size("turns") % TURNS_PER_BLOCK),
    )
    return pages_df.withColumn(
        "symbols", F.concat_ws("", F.col("turns.symbol").cast("array<string>"), padding)
    )


def _add_boundary_states(
    pages_df: DataFrame,
    content_col: str,
    summarise: Callable[[pa.Array], Columns],
    fan_in: int,
) -> DataFrame:
    """Add the `vector` after each page and the `state` before it.

    Recursively groups the summaries of `fan_in` pages into a parent page until one page covers the conversation.
    """
    is_single_page = (F.col("page") == 0) & F.col("is_last")
    single_page_df = pages_df.where(is_single_page).withColumns(
        {"vector": F.lit(FINAL), "state": F.lit(START)}
    )
    multi_page_df = pages_df.where(~is_single_page)
    if multi_page_df.isEmpty():
        return single_page_df

    summaries_df = with_computed_columns(
        multi_page_df, [F.col(content_col)], summarise, "summary binary"
    )
    parents_df = summaries_df.groupBy(
        "conv_id", F.expr(f"page div {fan_in}").alias("page")
    ).agg(
        F.sort_array(F.collect_list(F.struct("page", "summary")))["summary"].alias(
            "summaries"
        ),
        F.bool_or("is_last").alias("is_last"),
    )
    parents_df = _add_boundary_states(
        written(parents_df), "summaries", _compose_summaries, fan_in
    )
    input_cols = [F.col("summaries"), F.col("vector"), F.col("state")]
    states_df = with_computed_columns(
        parents_df,
        input_cols,
        _propagate_boundary_states,
        "vector array<int>, state array<int>",
    )
    states_df = states_df.selectExpr(
        "conv_id", "page", "posexplode(arrays_zip(vector, state)) as (place, around)"
    )
    states_df = states_df.selectExpr(
        "conv_id", f"page * {fan_in} + place as page", "around.*"
    )
    return single_page_df.unionByName(
        join_lookup(multi_page_df, written(states_df), ["conv_id", "page"])
    )


def _symbols(digits: pa.Array) -> RaggedArray:
    characters = RaggedArray.from_binary(digits)
    return RaggedArray(characters.values - ord("0"), characters.offsets)


def _stack_summaries(summaries: pa.Array) -> tuple[TransitionTable, RaggedArray]:
    """Deserialise a chunk's summaries into one stacked table, and return it with each row's indices into it."""
    offsets = lengths_to_offsets(summaries.value_lengths().to_numpy())
    stacked = block_tables().from_bytes(
        RaggedArray.from_binary(summaries.flatten()).values
    )
    return stacked, RaggedArray(np.arange(offsets[-1]), offsets)


def _summarise_symbols(digits: pa.Array) -> Columns:
    return {
        "summary": [
            table.tobytes()
            for table in block_tables().summarise(_symbols(digits)).table
        ]
    }


def _compose_summaries(summaries: pa.Array) -> Columns:
    stacked, indices = _stack_summaries(summaries)
    return {"summary": [table.tobytes() for table in stacked.composed(indices).table]}


def _propagate_boundary_states(
    summaries: pa.Array, vectors: pa.Array, states: pa.Array
) -> Columns:
    stacked, indices = _stack_summaries(summaries)
    vectors_after, states_before = stacked.expanded(
        indices, vectors.to_numpy(), states.to_numpy()
    )
    return {
        "vector": RaggedArray(vectors_after, indices.offsets).to_list(),
        "state": RaggedArray(states_before, indices.offsets).to_list(),
    }


def _trace_edits(digits: pa.Array, vectors: pa.Array, states: pa.Array) -> Columns:
    """Return each page's edits and cost, and each output turn's index in the page (-1 if inserted) and new role."""
    edits, roles, costs = block_tables().trace(
        _symbols(digits), vectors.to_numpy(), states.to_numpy()
    )
    has_source = edits.values != ord("I")
    in_output = edits.values != ord("D")
    source_indices = np.full(len(edits.values), -1)
    source_indices[has_source] = concat_ranges(0, edits.count(has_source))
    return {
        "audit": edits.to_binary(),
        "cost": costs,
        "sources": RaggedArray(source_indices, edits.offsets)
        .where(in_output)
        .to_list(),
        "roles": roles.where(in_output).to_list(),
    }
