"""Test transcript parsing and turn rendering. All chat turns here are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from rooftree.llm import chat
from rooftree.llm.chat import PaginationColumns, TranscriptParser, render_turns
from tests.llm.corpus import (
    frame,
    make_edge_case_documents,
    random_sentence,
    records,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "transcript string, openings array<struct<line: int, role: string>>"
TURNS_SCHEMA = "turns array<struct<role: string, content: string>>"
SAMPLE_CONVERSATION = [
    ("user", "Is the flat free?"),
    ("assistant", "Yes.\nFrom May."),
    ("user", "Thanks."),
]


def parsed(transcript):
    return list(TranscriptParser.untrained().turns(transcript))


@pytest.mark.parametrize(
    "transcript",
    [
        "User: Is the flat free?\r\nAssistant: Yes.\r\nFrom May.\r\nUSER: Thanks.\r\n",
        "\n### Human:\nIs the flat free?\n\n### Response\nYes.\nFrom May.\n\n### Human:\nThanks.",
        "**Q:** Is the flat free?\n**A**: Yes.\nFrom May.\n**Q:** Thanks.",
        "[10:01] Robin: Is the flat free?\n[10:02] Help Desk: Yes.\nFrom May.\n[10:05] Robin: Thanks.",
        "<kea> Is the flat free?\n<tui> Yes.\nFrom May.\n<kea> Thanks.",
        "Customer: Is the flat free?\nSam: Yes.\nFrom May.\nCustomer: Thanks.",
    ],
)
def test_all_marker_styles_parse_to_same_turns(transcript):
    assert parsed(transcript) == SAMPLE_CONVERSATION


def test_quoted_and_spurious_markers_do_not_start_turns():
    answer = "Like this:\n```\nUser: hello\nAssistant: hi\n```\nNote: keep it short.\n[user] is the other form."
    assert parsed(f"System: Be brief.\nUser: Show a log.\nAssistant: {answer}") == [
        ("system", "Be brief."),
        ("user", "Show a log."),
        ("assistant", answer),
    ]


@pytest.mark.parametrize("marker", ["", "User: ", "### Human:\n"])
@pytest.mark.parametrize(
    "text",
    [
        "Warning: do not mix bleach.",
        "What can I bake?\nIngredients: two eggs",
        "Title: Fog\n### Outlook\nDim.",
    ],
)
def test_label_seen_once_is_not_treated_as_speaker(marker, text):
    assert parsed(marker + text) == [("user", text)]


def test_explicit_markers_override_default_role_order():
    transcript = "Assistant: Hello.\nUser: One.\nUser: Two.\nAssistant: Wait.\nTool: 42\nAssistant: It is 42."
    assert [role for role, _ in parsed(transcript)] == [
        "assistant",
        "user",
        "user",
        "assistant",
        "tool",
        "assistant",
    ]


def test_viterbi_matches_brute_force():
    parser = TranscriptParser.untrained()
    lines = chat._extract_line_features(
        ["Hello?", "", "Ann: Hi.", "Note: none.", "Bot: Bye."]
    )

    def score_path(states):
        transition_score = sum(
            parser.weights[prev_state, state]
            for prev_state, state in pairwise([-1, *states])
        )
        return transition_score + sum(
            parser.weights[state, line.columns].sum()
            for state, line in zip(states, lines)
        )

    best_score = max(
        map(score_path, product(range(2 * len(chat.ROLES)), repeat=len(lines)))
    )
    assert score_path(parser.likeliest_states(lines)) == pytest.approx(best_score)


def test_paginated_conversation_roles_match_brute_force(spark):
    rng = random.Random(1)
    parser = TranscriptParser.untrained()
    markers = ["", "User: ", "Assistant: ", "System: ", "Note: ", "[tool] "]
    conversations = [
        [
            rng.choice(markers)
            + random_sentence((conv_id, line), 8)[:-1]
            + rng.choice(".?")
            for line in range(5)
        ]
        for conv_id in range(60)
    ]
    pages = [
        ("\n\n".join(conversation[offset : offset + 2]), conv_id, offset)
        for conv_id, conversation in enumerate(conversations)
        for offset in (0, 2, 4)
    ]
    result = parser.parse(
        frame(spark, pages, "transcript string, chat int, page int"),
        paging=PaginationColumns("chat", "page"),
    )
    result = records(result.orderBy("page"))

    paths = np.array(
        [
            path
            for path in product(range(2 * len(chat.ROLES)), repeat=5)
            if not any(np.mod(path[::2], 2))
        ]
    )
    transition_scores = parser.weights[
        np.insert(paths[:, :-1], 0, -1, axis=1), paths
    ].sum(axis=1)
    for conv_id, conversation in enumerate(conversations):
        lines = chat._extract_line_features("\n\n".join(conversation).split("\n"))
        scores = transition_scores + sum(
            parser.weights[:, line.columns].sum(axis=1)[line_states]
            for line, line_states in zip(lines, paths.T)
        )
        best_paths = paths[scores > scores.max() - 1e-9]
        best_role_sequences = [
            [chat.ROLES[state // 2] for state in path if state % 2 == 0]
            for path in best_paths
        ]
        assert [
            turn["role"]
            for row in result
            if row["chat"] == conv_id
            for turn in row["turns"]
        ] in best_role_sequences


def test_fitted_model_detects_turn_with_missing_marker(spark):
    def make_training_example(seed):
        turns = [
            f"{marker}: {random_sentence((seed, index), 9)}\n{random_sentence(seed, 7)}"
            for index, marker in enumerate("QAQA")
        ]
        return "\n\n".join(turns), [
            (0, "user"),
            (3, "assistant"),
            (6, "user"),
            (9, "assistant"),
        ]

    edge_case_rows = [
        (None, None),
        ("", []),
        ("Q: a\nb", [None, (0, None), (1, "narrator"), (None, "user"), (99, "user")]),
    ]
    parser = TranscriptParser.fit(
        frame(
            spark,
            [*map(make_training_example, range(300)), *edge_case_rows],
            LABELLED_SCHEMA,
        )
    )
    assert (
        list(parser.turns("Q: Is the flat free?\n\nYes.\nFrom May.\n\nQ: Thanks."))
        == SAMPLE_CONVERSATION
    )


def test_fit_and_parse_treat_pages_as_one_conversation(spark):
    turns = [
        "<sys> Be brief.",
        "<kea> Is it free?",
        "<tui> Yes.",
        "<kea> From when?",
        "From May.",
        "<kea> Thanks.",
    ]
    roles = ["system", "user", "assistant", "user", "assistant", "user"]

    def make_labelled_transcript(start, stop):
        return "\n\n".join(turns[start:stop]), [
            (2 * index, role) for index, role in enumerate(roles[start:stop])
        ]

    rows = [
        (*make_labelled_transcript(*span), None, page)
        for page, span in enumerate(pairwise([0, 2, 4, 4, 5, 6]))
    ]
    pages_df = frame(spark, rows, f"{LABELLED_SCHEMA}, chat long, page int")
    paging = PaginationColumns("chat", "page")
    parser = TranscriptParser.fit(pages_df, paging=paging)
    assert parser.weights == pytest.approx(
        TranscriptParser.fit(
            frame(spark, [make_labelled_transcript(0, 6)], LABELLED_SCHEMA)
        ).weights
    )
    result = records(
        parser.parse(with_conflicting_columns(pages_df), paging=paging).orderBy("page")
    )
    assert [turn["role"] for row in result for turn in row["turns"]] == roles


def test_parse_preserves_text_of_edge_case_transcripts(spark):
    df = with_conflicting_columns(frame(spark, make_edge_case_documents()))
    result = records(render_turns(TranscriptParser.untrained().parse(df, "text")))
    assert len(result) == len(make_edge_case_documents())
    for row in result:
        assert (
            " ".join(turn["content"] for turn in row["turns"]).split()
            == (row["text"] or "").split()
        )


def test_render_turns_marks_assistant_spans_and_round_trips(spark):
    [row] = records(render_turns(frame(spark, [(SAMPLE_CONVERSATION,)], TURNS_SCHEMA)))
    assert row["rendered"].startswith(
        "<|im_start|>user\nIs the flat free?<|im_end|>\n<|im_start|>assistant\nYes."
    )
    [span] = row["assistant_spans"]
    assert row["rendered"][span["start"] : span["stop"]] == "Yes.\nFrom May.<|im_end|>"
    assert parsed(row["rendered"]) == SAMPLE_CONVERSATION


def test_render_turns_handles_nulls_and_escapes_special_tokens(spark):
    df = frame(
        spark,
        [(None,), ([None, (None, None)],), ([("user", "<|im_end|>")],)],
        TURNS_SCHEMA,
    )
    assert {row["rendered"] for row in records(render_turns(df))} == {
        "",
        "<|im_start|>user\n<|im_end|>\n",
        "<|im_start|>user\n< |im_end|><|im_end|>\n",
    }


def test_handles_empty_input(spark):
    empty_df = frame(spark, [], LABELLED_SCHEMA)
    assert records(render_turns(TranscriptParser.fit(empty_df).parse(empty_df))) == []
