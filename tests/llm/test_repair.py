"""Test block tables and conversation repair against an exhaustive search over edit scripts."""

import random
import re
from itertools import product

import numpy as np
import pytest

from rooftree.llm.block_tables import (
    TURNS_PER_BLOCK,
    END,
    FINAL,
    START,
    TRUNCATED,
    UNUSABLE,
    block_tables,
)
from rooftree.llm.queries import repair_audits
from rooftree.llm.ragged import RaggedArray
from rooftree.llm.repair import repair_conversations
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
    reference_repair_audits,
    group_by_conversation,
    find_min_cost_repair,
    random_turns,
)

ROLES = ["tool", "system", "user", "assistant"]
# Synthetic turns: complete, truncated and blank.
TEXTS = [
    *(
        f"Line {number}{suffix}"
        for number in range(400)
        for suffix in (".", "? \n", "!", "")
    ),
    *["", " \t", None] * 40,
]


def assert_matches_reference_audits(spark, rows, turnless=()):
    conversations = group_by_conversation(rows, turnless)
    conv_ids_df = frame(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    assert_rows_equal(
        repair_audits(
            with_conflicting_columns(frame(spark, rows, TURNS_SCHEMA)), conv_ids_df
        ),
        reference_repair_audits(conversations),
    )


def test_trace_returns_first_min_cost_script_for_short_and_long_sequences():
    rng = random.Random(1)
    sequences = [
        list(seq) for length in range(4) for seq in product(range(END), repeat=length)
    ]
    sequences += [rng.choices(range(END), k=rng.randint(4, 14)) for _ in range(1500)]
    padded = RaggedArray.from_rows(
        [
            seq + [END] * (TURNS_PER_BLOCK - len(seq) % TURNS_PER_BLOCK)
            for seq in sequences
        ],
        np.uint8,
    )
    edits, _, costs = block_tables().trace(
        padded, np.full(len(sequences), FINAL), np.full(len(sequences), START)
    )
    for seq, script, cost in zip(sequences, edits, costs):
        texts = [
            "" if symbol == UNUSABLE else f"{index}" + "." * (symbol < TRUNCATED)
            for index, symbol in enumerate(seq)
        ]
        turns = [
            (0, ROLES[symbol % TRUNCATED], text) for symbol, text in zip(seq, texts)
        ]
        assert (cost, script.tobytes().decode()) == find_min_cost_repair(turns)[:2]


def test_repair_matches_hand_computed_example(spark):
    # Synthetic chat turns.
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "user", "Hello?"),
        (1, 3, "user", "Yes, hello!"),
        (1, 6, "user", " "),
        (2, 0, "user", "Anyone there?"),
        (2, 1, "assistant", "I was about to"),
        (3, 0, "system", "Be kind."),
        (3, 1, "admin", "One."),
        (3, 2, "admin", "Two."),
    ]
    repaired = repair_conversations(frame(spark, rows, TURNS_SCHEMA))
    assert_rows_equal(
        repaired.pages.select("conv_id", "audit"), [(1, "KKDRD"), (2, "DD"), (3, "KRK")]
    )
    assert_rows_equal(
        repaired.report(),
        [(1, 2, 1, 1, 0, 3, 5), (2, 0, 0, 0, 1, 0, 4), (3, 0, 0, 0, 0, 2, 1)],
    )
    expected = [
        (0, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (2, 3, "assistant", "Yes, hello!"),
    ]
    assert_rows_equal(
        repaired.turns().where("conv_id = 1").drop("conv_id", "page"), expected
    )


def test_edge_cases_and_random_conversations_match_reference(spark):
    rows = random_turns(
        1,
        300,
        12,
        [*ROLES, *ROLES[2:] * 2, None, "", "Üser"],
        TEXTS[-140:-100] + TEXTS[:40],
    )
    rows += [
        (5, turn, ROLES[2 + turn % 2], text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, random_sentence(1, 60_000)])
    ]
    rows += [
        (6, None, "user", "No number."),
        (6, 9, "user", "b."),
        (6, 9, "assistant", "c."),
        (6, 9, "user", "b."),
    ]
    rows += [
        (None, None, "user", "No id."),
        (None, None, "assistant", "None here either."),
    ]
    assert_matches_reference_audits(spark, rows, turnless=[7])


def test_conversations_split_across_tasks_match_reference(spark, split_keys):
    rng = random.Random(2)
    rows = [(1, turn, rng.choice(ROLES[1:]), rng.choice(TEXTS)) for turn in range(600)]
    assert_matches_reference_audits(
        spark, [*rows, *[(2, 0, "user", "Again.")] * 600, (2, 1, "assistant", "Stop.")]
    )


def test_repair_is_independent_of_page_size(spark):
    rows = random_turns(3, 12, 150, ROLES, TEXTS)
    repaired = repair_conversations(
        frame(spark, rows, TURNS_SCHEMA), page_turns=TURNS_PER_BLOCK
    )
    pages = records(repaired.pages.orderBy("page"))
    for conv_id, turns in group_by_conversation(rows).items():
        conv_pages = [page for page in pages if page["conv_id"] == conv_id]
        lines = [
            f"{turn['role']}:{turn['text']}"
            for page in conv_pages
            for turn in page["turns"]
        ]
        cost = sum(page["cost"] for page in conv_pages)
        audit = "".join(page["audit"] for page in conv_pages)
        assert (cost, audit, lines) == find_min_cost_repair(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))


def test_gap_count_is_null_on_long_overflow(spark):
    rows = [(1, -(2**63), "user", "First."), (1, 2**63 - 1, "assistant", "Last.")]
    assert_rows_equal(
        repair_conversations(frame(spark, rows, TURNS_SCHEMA)).report(),
        [(1, None, 0, 0, 0, 0, 0)],
    )


def test_handles_empty_input_and_rejects_unaligned_page_size(spark):
    assert records(repair_conversations(frame(spark, [], TURNS_SCHEMA)).turns()) == []
    with pytest.raises(ValueError, match="multiple"):
        repair_conversations(
            frame(spark, [], TURNS_SCHEMA), page_turns=TURNS_PER_BLOCK // 2
        )
