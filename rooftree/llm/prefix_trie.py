"""Build a prefix trie over conversation turns and compute the tokens saved by caching each shared prefix.

No conversation or subtree is ever collected in one place, and the number of steps is independent of the trie's depth:

1. Each node is keyed by a 128-bit hash of its turns. The key is a running XOR of (turn, depth) hashes, so even a single
   very long conversation is hashed in parallel.
2. An Euler tour enters and exits every node once. Each arc's successor is its neighbour in one node's adjacency list,
   which holds the arc entering the node followed by the arcs exiting its children.
3. The tour is list-ranked. A subtree lies between its root's two arcs, so its totals are differences of prefix sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rooftree.llm.conversations import apply_in_turn_order, normalise_turns
from rooftree.llm.list_ranking import BLOCK_ITEMS, rank_list
from rooftree.llm.tasks import written_steps
from rooftree.operators.dedup import deduplicate_by_id
from rooftree.operators.joins import join_lookup, new_records
from rooftree.operators.ordered import (
    OrderedGroups,
    WindowScan,
    lead_value,
    group_first,
    group_size,
    position,
)
from rooftree.runtime import materialise, written

ROOT_NODE_ID = bytes(16)

_HASH_HALVES = ("high", "low")
_ENTER, _EXIT = b"\0", b"\1"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one row in `nodes` per distinct turn prefix. A node's *members* are the conversations with that prefix.

    | Column | Meaning |
    | --- | --- |
    | `node`, `parent` | Keys of the node and its parent; the root is `ROOT_NODE_ID` and has no parent |
    | `conv_id`, `parent_conv_id` | Minimum member id of each; together with `depth`, this also identifies a node |
    | `depth`, `content`, `tokens` | Number of turns, and the digest and size of the last turn |
    | `n_convs`, `n_children` | Number of members and of direct children |
    | `n_leaves` | Number of leaves in the subtree, including the node itself if it is a leaf |
    | `saved_tokens` | Tokens that members after the first need not recompute, summed over the subtree |
    | `entered_at`, `left_at` | Entry and exit positions in the Euler tour; all descendants lie between the two |

    `ends` maps each `conv_id` to its terminal `node`.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    def nodes_with_text(self) -> DataFrame:
        """Return the nodes joined with the `role` and `text` of their last turn. Both are null for the root."""
        return join_lookup(
            self.nodes,
            deduplicate_by_id(self.turns.select("content", "role", "text"), "content"),
            ["content"],
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    block_items: int = BLOCK_ITEMS,
) -> PrefixTrie:
    """Build the trie from `conv_id`, `turn`, `role` and `text`. Other columns are ignored, regardless of their names.

    `tokens` is an expression over `role` and `text` giving a turn's size. It defaults to the UTF-8 byte length of the
    full text. A `conv_id` in `conversations` that has no turns ends at the root.

    A null role or text is treated as empty, and a null size as 0. Null turn numbers sort first, ties are broken by a
    digest of role and text, and a duplicate row counts as an additional turn. Rows with a null `conv_id` form a single
    conversation, which counts as a member but is never the minimum id. With no conversations there are no nodes, not
    even a root. Texts of any length are hashed map-side and never shuffled.
    """
    normalised_turns = normalise_turns(turns)
    token_count = F.coalesce(
        (F.octet_length("text") if tokens is None else tokens).cast("long"), F.lit(0)
    )
    with written_steps(turns.sparkSession):
        digests = normalised_turns.select(
            "conv_id", "turn", "content", token_count.alias("tokens")
        )
        visits = written(apply_in_turn_order(digests, ["content"], _build_node_visits))
        visits = visits.unionByName(
            _build_root_visits(visits, conversations), allowMissingColumns=True
        )
        nodes = written(
            visits.groupBy("node", "parent", "depth", "content", "tokens").agg(
                F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
            )
        )
        tour = rank_list(
            written(_build_euler_tour(nodes)),
            ["arcs", "leaves", "savings"],
            ["conv_id", "depth"],
            block_items,
        )
        nodes = materialise(nodes.join(_aggregate_subtrees(tour), "node"))
        return PrefixTrie(
            nodes,
            materialise(visits.where("is_last").select("conv_id", "node")),
            normalised_turns,
        )


def _running_xor(value: Column) -> WindowScan:
    return WindowScan(
        within=lambda row_window: F.bit_xor(value).over(
            row_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=lambda order: F.bit_xor(value),
        across=lambda summary, range_window: F.bit_xor(summary).over(
            range_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda within, across: within.bitwiseXOR(F.coalesce(across, F.lit(0))),
    )


def _build_node_visits(turns: OrderedGroups) -> DataFrame:
    """Return, for each turn, the `node` its conversation reaches at that turn and that node's `parent`."""

    def to_node_key(halves: list[Column]) -> Column:
        return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in halves)))

    turn_hashes = {
        half: F.xxhash64(F.lit(half), "depth", "content") for half in _HASH_HALVES
    }
    numbered = turns.scan(depth=position(), goes_on=lead_value(F.lit(True)))
    hashed = numbered.scan(
        **{half: _running_xor(turn_hashes[half]) for half in _HASH_HALVES}
    ).frame()
    return hashed.select(
        "conv_id",
        "depth",
        "content",
        "tokens",
        to_node_key([F.col(half) for half in _HASH_HALVES]).alias("node"),
        to_node_key(
            [F.col(half).bitwiseXOR(turn_hashes[half]) for half in _HASH_HALVES]
        ).alias("parent"),
        F.isnull("goes_on").alias("is_last"),
    )


def _build_root_visits(visits: DataFrame, conversations: DataFrame | None) -> DataFrame:
    members = visits.where("depth = 1").select("conv_id", F.lit(False).alias("is_last"))
    if conversations is not None:
        empty_conversations = new_records(
            conversations.select(F.col("conv_id").cast("long")).distinct(),
            members,
            ["conv_id"],
        )
        members = members.union(empty_conversations.select("conv_id", F.lit(True)))
    return members.withColumns(
        {"node": F.lit(ROOT_NODE_ID), "depth": F.lit(0), "tokens": F.lit(0)}
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the Euler tour as a linked list. An arc into node `at` links to its next child, or else to its exit arc."""
    common_cols = ["node", "conv_id", "depth"]
    entry_arcs = nodes.selectExpr(
        *common_cols,
        "node as at",
        "false as is_exit",
        "(n_convs - 1) * tokens as savings",
    )
    exit_arcs = nodes.selectExpr(*common_cols, "parent", "true", "0")
    adjacency_lists = OrderedGroups.of(
        entry_arcs.union(exit_arcs), ["at"], ["is_exit", "conv_id"]
    )
    arcs = adjacency_lists.scan(
        child=lead_value("node"), at_conv_id=group_first("conv_id"), degree=group_size()
    ).frame()
    is_exit = F.col("is_exit")
    return arcs.select(
        F.concat("node", F.when(is_exit, F.lit(_EXIT)).otherwise(F.lit(_ENTER))).alias(
            "item"
        ),
        F.coalesce(
            F.concat("child", F.lit(_ENTER)), F.concat("at", F.lit(_EXIT))
        ).alias("next"),
        "conv_id",
        "depth",
        F.when(is_exit & F.col("at").isNotNull(), F.col("at_conv_id")).alias(
            "parent_conv_id"
        ),
        F.when(~is_exit, F.col("degree") - 1).alias("n_children"),
        F.lit(1).alias("arcs"),
        (~is_exit & F.isnull("child")).cast("int").alias("leaves"),
        "savings",
    )


def _aggregate_subtrees(tour: DataFrame) -> DataFrame:
    sign = F.when(F.substring("item", -1, 1) == F.lit(_EXIT), 1).otherwise(-1)
    return tour.groupBy(F.substring("item", 1, len(ROOT_NODE_ID)).alias("node")).agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        F.max("n_children").alias("n_children"),
        F.sum(sign * F.col("leaves_before")).alias("n_leaves"),
        F.sum(sign * F.col("savings_before")).alias("saved_tokens"),
        F.min("arcs_before").alias("entered_at"),
        F.max("arcs_before").alias("left_at"),
    )
