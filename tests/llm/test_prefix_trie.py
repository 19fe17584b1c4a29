"""Test list ranking against a sequential traversal, and the trie against a dictionary of all prefixes."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from rooftree.llm.list_ranking import rank_list
from rooftree.llm.prefix_trie import ROOT_NODE_ID, build_trie
from rooftree.llm.queries import trie_nodes
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    frame,
    random_sentence,
    records,
    with_conflicting_columns,
)
from tests.llm.dialogues import (
    TURNS_SCHEMA,
    group_by_conversation,
    random_turns,
    reference_trie_nodes,
)


def assert_matches_reference_trie(spark, rows, turnless=()):
    conv_ids_df = frame(spark, [(conv_id,) for conv_id in turnless], "conv_id long")
    actual_df = trie_nodes(
        with_conflicting_columns(frame(spark, rows, TURNS_SCHEMA)), conv_ids_df
    )
    assert_rows_equal(
        actual_df, reference_trie_nodes(group_by_conversation(rows, turnless))
    )


def test_ranks_shuffled_list_over_multiple_iterations(spark):
    rng = random.Random(1)
    item_ids = [str(number).encode() for number in rng.sample(range(10**6), 600)]
    weights = [rng.randrange(-5, 100) for _ in item_ids]
    items_df = frame(
        spark,
        zip(item_ids, [*item_ids[1:], None], weights),
        "item binary, next binary, weight long",
    )
    ranked_df = rank_list(items_df, ["weight"], near=["item"], block_items=100)
    assert_rows_equal(
        ranked_df.select("item", "weight_before"),
        zip(item_ids, accumulate(weights, initial=0)),
    )


def test_trie_matches_hand_computed_example(spark):
    # Synthetic chat turns.
    conversations = {
        1: ["Hi", "Hello", "Bye"],
        2: ["Hi", "Hello"],
        3: ["Hi", "Yes?"],
        4: ["Héj"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    trie = build_trie(
        frame(spark, rows, TURNS_SCHEMA), frame(spark, [(9,), (1,)], "conv_id long")
    )
    columns = "text conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens entered_at left_at".split()
    expected = [
        (None, 1, 0, None, 5, 2, 3, 9, 0, 11),
        ("Hi", 1, 1, 1, 3, 2, 2, 9, 1, 8),
        ("Hello", 1, 2, 1, 2, 1, 1, 5, 2, 5),
        ("Bye", 1, 3, 1, 1, 0, 1, 0, 3, 4),
        ("Yes?", 3, 2, 1, 1, 0, 1, 0, 6, 7),
        ("Héj", 4, 1, 1, 1, 0, 1, 0, 9, 10),
    ]
    assert_rows_equal(trie.nodes_with_text().select(*columns), expected)
    depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").select(
        "conv_id", "depth"
    )
    assert_rows_equal(depths_df, [(1, 3), (2, 2), (3, 2), (4, 1), (9, 0)])


def test_supports_custom_token_counts_and_small_blocks(spark):
    rows = random_turns(2, 60, 5, ["user"], ["a b", "c d e"])
    trie = build_trie(
        frame(spark, rows, TURNS_SCHEMA), tokens=2 * F.length("text"), block_items=16
    )
    expected_root = next(
        row for row in reference_trie_nodes(group_by_conversation(rows)) if row[1] == 0
    )
    actual_df = trie.nodes.where(F.col("node") == F.lit(ROOT_NODE_ID)).select(
        "n_leaves", "saved_tokens"
    )
    assert_rows_equal(actual_df, [(expected_root[5], 2 * expected_root[6])])


def test_edge_cases_and_frequent_branching_match_reference(spark):
    rows = random_turns(3, 300, 7, ["user", None, ""], ["yes", "nö", None])
    rows += [
        (10**7 + index, 0, "user", text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, random_sentence(1, 60_000)] * 2)
    ]
    rows += [
        (5, None, "user", "first"),
        (5, -3, "us", "eryes"),
        (5, 7, "user", "yes"),
        (5, 7, "user", "yes"),
    ]
    rows += [
        (None, 0, "user", "yes"),
        (None, 1, "user", "no id"),
        (2**63 - 1, 0, "a", "b"),
        (-(2**63), 0, "a", "b"),
    ]
    assert_matches_reference_trie(spark, rows, turnless=[-(10**8), 5, 6, 6])


def test_splits_skewed_keys_from_long_conversations_wide_nodes_and_duplicates(
    spark, split_keys
):
    rows = [
        (conv_id, turn, "user", f"line {turn % 7}")
        for conv_id in (1, 2)
        for turn in range(100 * conv_id)
    ]
    rows += [(conv_id, 0, "system", "shared") for conv_id in range(10, 400_000, 4000)]
    rows += [(conv_id, 1, "user", str(conv_id)) for conv_id in range(10, 200_000, 4000)]
    assert_matches_reference_trie(spark, [*rows, *[(3, 0, "user", "again")] * 40])


def test_breaks_turn_number_ties_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 4, "user", "y"),
        (2, 4, "user", "x"),
    ]
    assert_rows_equal(
        build_trie(frame(spark, rows, TURNS_SCHEMA)).nodes.select("depth", "n_convs"),
        [(0, 2), (1, 2), (2, 2)],
    )


def test_handles_empty_input(spark):
    trie = build_trie(frame(spark, [], TURNS_SCHEMA))
    assert records(trie.nodes) == records(trie.ends) == []
