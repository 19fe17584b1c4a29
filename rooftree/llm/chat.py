"""Parse raw chat transcripts into canonical turns, using a hidden Markov model (HMM) to label each line's speaker.

A line's hidden state is its role and whether it opens or continues a turn. The observations are the line's speaker
marker, if it appears to have one, and a few simple features. Viterbi decoding combines these with the transition
probabilities between roles, so the parser can infer the roles of named speakers, recover turns with a missing
marker, and ignore quoted markers.

A long conversation may be split into pages, whose text is never collected into one row. Only small per-page summaries
are aggregated, to resolve the speakers and the page boundary states on the whole conversation's Viterbi path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.llm.documents import sanitise_text
from rooftree.llm.tasks import (
    Columns,
    map_chunks,
    temp_column_name,
    with_computed_columns,
)
from rooftree.operators.joins import join_lookup
from rooftree.runtime import written

# Aliases recognised for each role in a speaker marker.
ROLE_ALIASES = {
    "system": ("system", "sys", "developer"),
    "user": ("user", "human", "customer", "question", "q", "instruction", "prompter"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "answer",
        "a",
        "response",
        "model",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_ALIASES)
# Speaker marker patterns, matched at the start of a line after an optional timestamp.
MARKER_FORMATS = (
    r"<\|im_start\|>NAME$",
    r"<\|NAME\|>",
    r"<NAME>",
    r"\[NAME\]:?",
    r"\*\*NAME(?::\*\*|\*\*:)",
    r"#{1,4} NAME(?::|$)",
    r"NAME ?(?::(?!\S)|：)",
)
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Minimum evidence to treat a name as a speaker, since prose also contains labels such as "Warning:".
MIN_SPEAKER_EVIDENCE = 2

# Observed features of a line. A marker is "stray" if it does not use the transcript's dominant marker format.
# Speakers whose name is not a role alias are distinguished by order of first appearance.
FEATURES = {
    "speaker": (
        "none",
        *ROLES,
        *(f"stray {role}" for role in ROLES),
        "first name",
        "second name",
        "other name",
    ),
    "setting": ("after text", "after blank", "in code"),
    "ending": ("question", "other"),
    "length": ("short", "medium", "long"),
}

_TIMESTAMP_PATTERN = r"(?:[\[(]?\d{1,2}:\d{2}(?::\d{2})?[\])]? )?"
_SPEAKER_NAME_PATTERN = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,24})?)"
_MARKER_RE = re.compile(
    rf" {{0,3}}{_TIMESTAMP_PATTERN}(?:{'|'.join(MARKER_FORMATS).replace('NAME', _SPEAKER_NAME_PATTERN)})"
)
_TIME_OF_DAY_RE = re.compile(r"\d:\d\d")
_ROLE_BY_ALIAS = {name: role for role, names in ROLE_ALIASES.items() for name in names}
_STRAY_ROLE_BY_ALIAS = {name: f"stray {role}" for name, role in _ROLE_BY_ALIAS.items()}

# State 2r opens a turn of role r, and state 2r + 1 continues it. The model is a count matrix with one row per state
# plus a start row. Its columns hold the transition counts, followed by the emission counts for each feature value.
_STATE_COUNT = _START = 2 * len(ROLES)
_FEATURE_VALUES = [
    (feature, value) for feature, values in FEATURES.items() for value in values
]
_FEATURE_COLUMN_INDEX = {
    entry: _STATE_COUNT + index for index, entry in enumerate(_FEATURE_VALUES)
}
_SECTION_OFFSETS = np.cumsum([0, _STATE_COUNT, *map(len, FEATURES.values())])

# A conversation's dominant marker format (`shape`) and its mapping of speaker names to feature values (`names`).
_Speakers = dict[str, Any]
_SPEAKERS_SCHEMA = "struct<shape: int, names: map<string, string>>"


class PaginationColumns(NamedTuple):
    """Names of the conversation id and page order columns. Every page must start with a new turn."""

    conversation: str
    page: str


class _LineFeatures(NamedTuple):
    number: int
    # Character offset of the content, used if the line opens a turn.
    content_start: int
    columns: list[int]


def _prior_counts() -> np.ndarray:
    """Return the prior pseudo-counts, equivalent to about 100 observed lines per state."""
    counts = np.full((_STATE_COUNT + 1, _SECTION_OFFSETS[-1]), 0.02)
    counts[:, :_STATE_COUNT] = np.tile([1, 0], len(ROLES))
    opening_states = {role: 2 * index for index, role in enumerate(ROLES)}
    counts[
        _START,
        [opening_states["system"], opening_states["user"], opening_states["assistant"]],
    ] = (20, 75, 5)
    next_roles = {
        "system": "user",
        "user": "assistant",
        "assistant": "user",
        "tool": "assistant",
    }
    name_labels = {"user": "first name", "assistant": "second name"}
    for role, state in opening_states.items():
        counts[state : state + 2, [state + 1, opening_states[next_roles[role]]]] = (
            60,
            40,
        )
        counts[state : state + 2, _FEATURE_COLUMN_INDEX["ending", "question"] :] = 40
        opening_priors = {
            "speaker": {role: 70, f"stray {role}": 0.3, "none": 4}
            | ({name_labels[role]: 20} if role in name_labels else {}),
            "setting": {"after text": 40, "after blank": 60, "in code": 1e-6},
        }
        continuation_priors = {
            "speaker": {"none": 95, "other name": 4}
            | {f"stray {quoted_role}": 0.3 for quoted_role in ROLES},
            "setting": {"after text": 70, "after blank": 20, "in code": 10},
        }
        for row, priors in enumerate((opening_priors, continuation_priors), state):
            for feature, values in priors.items():
                counts[
                    row, [_FEATURE_COLUMN_INDEX[feature, value] for value in values]
                ] = list(values.values())
    return counts


@dataclass(frozen=True)
class TranscriptParser:
    """HMM transcript parser. `weights` holds the transition and emission log-probabilities."""

    weights: np.ndarray

    @classmethod
    def untrained(cls) -> TranscriptParser:
        """Create a parser from the prior alone, which relies on markers and the typical order of roles."""
        return cls._from_counts(np.zeros_like(_prior_counts()))

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        transcript: str = "transcript",
        openings: str = "openings",
        paging: PaginationColumns | None = None,
    ) -> TranscriptParser:
        """Train on transcripts whose `openings` column lists the zero-based `line` and the `role` of each turn.

        Counts are aggregated in Spark into a fixed-size matrix. Turns with a null or unknown role are ignored.
        With `paging`, training on a conversation's pages is equivalent to training on the whole conversation.
        """
        speakers = F.lit(None).cast(_SPEAKERS_SCHEMA)
        entry_state = F.lit(_START)
        if paging:
            pages = _get_multipage_rows(
                labelled_df, transcript, paging, F.col(openings).alias("openings")
            )
            entry_states_df = _compute_across_pages(
                pages, ["openings"], _last_state, "int", _propagate_entry_states, "int"
            )
            labelled_df, context_col = _join_page_context(
                labelled_df, transcript, paging, pages, entry_states_df
            )
            speakers = F.col(context_col)["speakers"]
            entry_state = F.when(F.isnull(context_col), _START).otherwise(
                F.col(context_col)["value"]
            )
        train_df = labelled_df.select(
            sanitise_text(transcript), openings, speakers, entry_state
        )
        train_df = train_df.toDF("transcript", "openings", "speakers", "before")
        counts = np.zeros_like(_prior_counts())
        for cell, count in (
            map_chunks(train_df, _count_training_events, "cell int, count long")
            .groupBy("cell")
            .sum("count")
            .collect()
        ):
            counts.flat[cell] = count
        return cls._from_counts(counts)

    @classmethod
    def _from_counts(cls, counts: np.ndarray) -> TranscriptParser:
        """Build a parser from counts.

        The prior keeps a fixed 5% weight, so that no amount of clean training data rules out unseen events.
        """

        def normalise(matrix: np.ndarray) -> np.ndarray:
            return matrix / np.repeat(
                np.add.reduceat(matrix, _SECTION_OFFSETS[:-1], axis=1),
                np.diff(_SECTION_OFFSETS),
                axis=1,
            )

        prior = _prior_counts()
        with np.errstate(divide="ignore"):
            return cls(
                np.log(0.95 * normalise(counts + prior) + 0.05 * normalise(prior))
            )

    def parse(
        self,
        df: DataFrame,
        transcript: str = "transcript",
        paging: PaginationColumns | None = None,
    ) -> DataFrame:
        """Add a `turns` array of `role` and `content` structs. Only markers and whitespace around turns are dropped.

        Null or blank transcripts yield no turns, and long transcripts are never truncated. Ties are broken by the order
        of `ROLES`, so duplicate rows get identical turns. An existing `turns` column is replaced, and empty input
        returns an empty DataFrame. With `paging`, each page gets its segment of the most likely parse of the whole
        conversation.
        """

        def parse_batch(*columns: pa.Array) -> Columns:
            return {"turns": [list(self.turns(*row)) for row in _iter_rows(columns)]}

        schema = "turns array<struct<role: string, content: string>>"
        if not paging:
            return with_computed_columns(
                df, [sanitise_text(transcript)], parse_batch, schema
            )
        pages = _get_multipage_rows(df, transcript, paging)
        boundary_states_df = _compute_across_pages(
            pages,
            ["speakers"],
            self._crossings,
            "array<double>",
            _decode_page_boundary_states,
            "array<int>",
        )
        df, context_col = _join_page_context(
            df, transcript, paging, pages, boundary_states_df
        )
        input_cols = [
            sanitise_text(transcript),
            F.col(context_col)["speakers"],
            F.col(context_col)["value"],
        ]
        return with_computed_columns(df, input_cols, parse_batch, schema).drop(
            context_col
        )

    def turns(
        self,
        transcript: str,
        speakers: _Speakers | None = None,
        boundary_states: Sequence[int] | None = None,
    ) -> Iterator[tuple[str, str]]:
        """Yield (role, content) for each turn of a transcript, or of a page given its `speakers` and `boundary_states`."""
        raw_lines = _split_lines(transcript)
        lines = _extract_line_features(raw_lines, speakers)
        states = self.likeliest_states(lines, boundary_states)
        openings = [
            (line, state) for line, state in zip(lines, states) if state % 2 == 0
        ]
        for (line, state), stop in zip(
            openings, [*(line.number for line, _ in openings[1:]), len(raw_lines)]
        ):
            content = "\n".join(raw_lines[line.number : stop])[line.content_start :]
            yield ROLES[state // 2], content.rstrip().removesuffix(TURN_END).strip()

    def likeliest_states(
        self,
        lines: Sequence[_LineFeatures],
        boundary_states: Sequence[int] | None = None,
    ) -> list[int]:
        """Return the Viterbi path. `boundary_states` fixes the state before the first line and that of the last line."""
        if not lines:
            return []
        entry_state, last_state = boundary_states or (_START, None)
        emissions = self._evidence(lines)
        transitions = self.weights[:_STATE_COUNT, :_STATE_COUNT]
        scores = self.weights[entry_state, :_STATE_COUNT] + emissions[0]
        backpointers = np.zeros(emissions.shape, np.int8)
        for step in range(1, len(lines)):
            path_scores = scores[:, None] + transitions
            backpointers[step], scores = (
                path_scores.argmax(axis=0),
                path_scores.max(axis=0) + emissions[step],
            )
        states = [int(scores.argmax()) if last_state is None else last_state]
        for predecessors in backpointers[:0:-1].tolist():
            states.append(predecessors[states[-1]])
        return states[::-1]

    def _evidence(self, lines: Sequence[_LineFeatures]) -> np.ndarray:
        """Return each line's emission log-probability for each state. The first line must open a turn."""
        emissions = (
            self.weights[:_STATE_COUNT].T[[line.columns for line in lines]].sum(axis=1)
        )
        emissions[0, 1::2] = -np.inf
        return emissions

    def _crossings(self, transcript: str, speakers: _Speakers) -> np.ndarray | None:
        """Return a page's best path score from each entry state to each last state, or None if the page is blank."""
        if not (lines := _extract_line_features(_split_lines(transcript), speakers)):
            return None
        emissions = self._evidence(lines)
        transitions = self.weights[:, :_STATE_COUNT]
        scores = transitions + emissions[0]
        for emission in emissions[1:]:
            scores = (scores[:, :, None] + transitions[:_STATE_COUNT]).max(
                axis=1
            ) + emission
        return scores.ravel()


def render_turns(df: DataFrame, turns: str = "turns") -> DataFrame:
    """Add `rendered`, the turns in ChatML format, and `assistant_spans`, the character ranges to train on.

    Each span has a `start` and `stop` and covers an assistant turn's content and end marker. Control markers inside
    content are escaped with a space to prevent turn injection. Null turns are skipped, null content is treated as
    empty, and a null role defaults to user.
    """

    def render_batch(conversations: pa.Array) -> Columns:
        rendered, spans = zip(*map(_render_chatml, conversations.to_pylist()))
        return {"rendered": rendered, "assistant_spans": spans}

    schema = "rendered string, assistant_spans array<struct<start: long, stop: long>>"
    return with_computed_columns(df, [F.col(turns)], render_batch, schema, 1 << 14)


def _render_chatml(
    turns: list[dict[str, str | None] | None] | None,
) -> tuple[str, list[tuple[int, int]]]:
    parts, spans, offset = [], [], 0
    for turn in filter(None, turns or []):
        header = f"{TURN_START}{turn['role'] or 'user'}\n"
        body = (turn["content"] or "").replace("<|im_", "< |im_") + TURN_END
        if turn["role"] == "assistant":
            spans.append((offset + len(header), offset + len(header) + len(body)))
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return "".join(parts), spans


def _split_lines(transcript: str) -> list[str]:
    return transcript.replace("\r\n", "\n").split("\n")


def _find_fenced_code_lines(raw_lines: Sequence[str]) -> set[int]:
    """Return the indices of lines in fenced code blocks, including the closing fence. Unclosed fences are ignored."""
    fences = [index for index, text in enumerate(raw_lines) if text.count("```") % 2]
    return {
        index
        for start, stop in zip(fences[::2], fences[1::2])
        for index in range(start + 1, stop + 1)
    }


def _count_marker_evidence(
    markers: Sequence[re.Match[str] | None], code_lines: set[int]
) -> Counter[tuple[int, str]]:
    """Count the evidence for each (marker format, name) pair, in order of first appearance.

    A marker counts once, or twice if it has a timestamp or lies between two markers of the same other speaker.
    """
    non_code_markers = [
        marker
        for index, marker in enumerate(markers)
        if marker and index not in code_lines
    ]
    labels = [
        (marker.lastindex, marker[marker.lastindex].lower())
        for marker in non_code_markers
    ]
    evidence = Counter()
    for marker, prev_label, label, next_label in zip(
        non_code_markers, [None, *labels], labels, [*labels[1:], None]
    ):
        is_reply = (
            prev_label is not None
            and prev_label == next_label != label
            and prev_label[0] == label[0]
        )
        evidence[label] += 2 if is_reply or _TIME_OF_DAY_RE.search(marker[0]) else 1
    return evidence


def _infer_speakers(evidence: Counter[tuple[int, str]]) -> _Speakers:
    format_counts = Counter(format_id for format_id, _ in evidence.elements())
    dominant_format = max(format_counts, key=format_counts.__getitem__, default=None)
    name_counts = Counter(
        {
            name: count
            for (format_id, name), count in evidence.items()
            if format_id == dominant_format
        }
    )
    # Prose does not put labels in angle brackets, so in those formats any two markers are enough to accept all names.
    if not (
        name_counts.total() >= MIN_SPEAKER_EVIDENCE
        and MARKER_FORMATS[dominant_format - 1].startswith("<")
    ):
        name_counts = Counter(
            {
                name: count
                for name, count in name_counts.items()
                if count >= MIN_SPEAKER_EVIDENCE or name in _ROLE_BY_ALIAS
            }
        )
    return {
        "shape": dominant_format,
        "names": list(_map_names_to_speakers(name_counts).items()),
    }


def _extract_line_features(
    raw_lines: Sequence[str], shared_speakers: _Speakers | None = None
) -> list[_LineFeatures]:
    """Extract the features of each non-blank line, inferring the speakers unless `shared_speakers` is given."""
    code_lines = _find_fenced_code_lines(raw_lines)
    markers = list(map(_MARKER_RE.match, raw_lines))
    speakers = shared_speakers or _infer_speakers(
        _count_marker_evidence(markers, code_lines)
    )
    dominant_format = speakers["shape"]
    speaker_by_name = _ROLE_BY_ALIAS | dict(speakers["names"])

    lines = []
    for index, (text, marker) in enumerate(zip(raw_lines, markers)):
        if not text.strip():
            continue
        lookup = (
            speaker_by_name
            if marker and marker.lastindex == dominant_format
            else _STRAY_ROLE_BY_ALIAS
        )
        speaker = (
            lookup.get(marker[marker.lastindex].lower(), "other name")
            if marker
            else "none"
        )
        after_blank = index == 0 or not raw_lines[index - 1].strip()
        features = {
            "speaker": speaker,
            "setting": (
                "in code"
                if index in code_lines
                else "after blank" if after_blank else "after text"
            ),
            "ending": "question" if text.rstrip().endswith(("?", "？")) else "other",
            "length": (
                "short" if len(text) < 60 else "medium" if len(text) < 240 else "long"
            ),
        }
        content_start = marker.end() if speaker not in ("none", "other name") else 0
        lines.append(
            _LineFeatures(
                index,
                content_start,
                [_FEATURE_COLUMN_INDEX[entry] for entry in features.items()],
            )
        )
    return lines


def _map_names_to_speakers(name_counts: Counter[str]) -> dict[str, str]:
    """Assign the most frequent names to whichever of the user and assistant has no role alias among the markers."""
    roles = {_ROLE_BY_ALIAS.get(name) for name in name_counts}
    unassigned = [
        speaker
        for role, speaker in (("user", "first name"), ("assistant", "second name"))
        if role not in roles
    ]
    top_names = [
        name for name, _ in name_counts.most_common() if name not in _ROLE_BY_ALIAS
    ][: len(unassigned)]
    return dict(zip((name for name in name_counts if name in top_names), unassigned))


def _iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple[Any, ...]]:
    return zip(*(column.to_pylist() for column in columns))


def _page_key(transcript: str, paging: PaginationColumns) -> Column:
    """Build the join key for a page. A content hash distinguishes different pages with the same page number."""
    conversation = F.col(paging.conversation).alias("conversation")
    page = F.col(paging.page).alias("page")
    return F.struct(
        conversation, page, F.xxhash64(sanitise_text(transcript)).alias("variant")
    )


def _get_multipage_rows(
    df: DataFrame, transcript: str, paging: PaginationColumns, *extra_cols: Column
) -> DataFrame:
    """Return the deduplicated pages of multi-page conversations, with conversation-level `speakers`."""
    pages = df.select(
        _page_key(transcript, paging).alias("key"),
        sanitise_text(transcript).alias("transcript"),
        *extra_cols,
    )
    pages = pages.withColumn("conversation", F.col("key.conversation"))
    multipage_df = pages.groupBy("conversation").count().where("count > 1")
    pages = written(
        join_lookup(pages, multipage_df, ["conversation"], "left_semi").dropDuplicates(
            ["key"]
        )
    )
    evidence_type = "array<struct<shape: int, name: string, count: long>>"
    speakers_df = _compute_across_pages(
        pages,
        [],
        _count_page_markers,
        evidence_type,
        _infer_shared_speakers,
        _SPEAKERS_SCHEMA,
    )
    return written(
        join_lookup(pages, speakers_df.withColumnRenamed("value", "speakers"), ["key"])
    )


def _compute_across_pages(
    pages: DataFrame,
    input_cols: list[str],
    summarise: Callable[..., Any],
    summary_type: str,
    resolve: Callable[[list[Any]], list[Any]],
    value_type: str,
) -> DataFrame:
    """Return each page's `key` and `value`. `resolve` maps a conversation's ordered page summaries to the values."""

    def summarise_batch(*columns: pa.Array) -> Columns:
        return {"summary": [summarise(*row) for row in _iter_rows(columns)]}

    def resolve_batch(conversations: pa.Array) -> Columns:
        return {"value": list(map(resolve, conversations.to_pylist()))}

    pages = with_computed_columns(
        pages,
        list(map(F.col, ["transcript", *input_cols])),
        summarise_batch,
        f"summary {summary_type}",
    )
    sorted_summaries = F.sort_array(F.collect_list(F.struct("key", "summary")))
    grouped_df = (
        pages.groupBy("conversation")
        .agg(sorted_summaries.alias("pages"))
        .select("pages.key", "pages.summary")
    )
    resolved_df = with_computed_columns(
        grouped_df,
        [F.col("summary")],
        resolve_batch,
        f"value array<{value_type}>",
        1 << 14,
    )
    return resolved_df.select(F.inline(F.arrays_zip("key", "value")))


def _join_page_context(
    df: DataFrame,
    transcript: str,
    paging: PaginationColumns,
    pages: DataFrame,
    values_df: DataFrame,
) -> tuple[DataFrame, str]:
    """Join each page's `speakers` and `value` onto `df` as a struct column, and return the result and the column name.

    The column is null for single-page conversations.
    """
    key_col = temp_column_name()
    context_col = temp_column_name()
    context_df = join_lookup(pages, values_df, ["key"]).select(
        F.col("key").alias(key_col), F.struct("speakers", "value").alias(context_col)
    )
    return (
        join_lookup(
            df.withColumn(key_col, _page_key(transcript, paging)),
            written(context_df),
            [key_col],
        ).drop(key_col),
        context_col,
    )


def _count_page_markers(transcript: str) -> list[tuple[int, str, int]]:
    raw_lines = _split_lines(transcript)
    return [
        (*marker, count)
        for marker, count in _count_marker_evidence(
            list(map(_MARKER_RE.match, raw_lines)), _find_fenced_code_lines(raw_lines)
        ).items()
    ]


def _infer_shared_speakers(pages: list[list[dict[str, Any]]]) -> list[_Speakers]:
    evidence = Counter()
    for page in pages:
        evidence.update(
            {(marker["shape"], marker["name"]): marker["count"] for marker in page}
        )
    return [_infer_speakers(evidence)] * len(pages)


def _decode_page_boundary_states(
    page_transitions: list[list[float] | None],
) -> list[list[int] | None]:
    """Run Viterbi decoding with one step per page, and return each page's entry state and last state."""
    scores = np.append(np.full(_STATE_COUNT, -np.inf), 0)
    backpointers = {}
    for page, transitions in enumerate(page_transitions):
        if transitions:
            path_scores = scores[:, None] + np.reshape(transitions, (-1, _STATE_COUNT))
            backpointers[page], scores = path_scores.argmax(axis=0).tolist(), np.append(
                path_scores.max(axis=0), -np.inf
            )
    boundary_states = [None] * len(page_transitions)
    state = int(scores.argmax())
    for page, predecessors in reversed(backpointers.items()):
        boundary_states[page], state = [predecessors[state], state], predecessors[state]
    return boundary_states


def _labelled_states(
    lines: Sequence[_LineFeatures], openings: list[dict[str, Any] | None] | None
) -> list[int | None]:
    role_by_line = {
        opening["line"]: opening["role"] for opening in filter(None, openings or [])
    }
    states, role = [], None
    for line in lines:
        role = role_by_line.get(line.number, role)
        states.append(
            2 * ROLES.index(role) + (line.number not in role_by_line)
            if role in ROLES
            else None
        )
    return states


def _last_state(
    transcript: str, openings: list[dict[str, Any] | None] | None
) -> int | None:
    return [
        _START,
        *_labelled_states(_extract_line_features(_split_lines(transcript)), openings),
    ][-1]


def _propagate_entry_states(last_states: list[int | None]) -> list[int | None]:
    entry_states = [_START]
    for state in last_states[:-1]:
        entry_states.append(entry_states[-1] if state == _START else state)
    return entry_states


def _count_training_events(batch: pa.RecordBatch) -> Columns:
    cells, num_columns = [], int(_SECTION_OFFSETS[-1])
    for transcript, openings, speakers, entry_state in _iter_rows(batch.columns):
        lines = _extract_line_features(_split_lines(transcript), speakers)
        states = [entry_state, *_labelled_states(lines, openings)]
        for line, (prev_state, state) in zip(lines, pairwise(states)):
            if state is not None:
                cells += [state * num_columns + column for column in line.columns]
                cells += (
                    [] if prev_state is None else [prev_state * num_columns + state]
                )
    cells, counts = np.unique(np.array(cells, np.int32), return_counts=True)
    return {"cell": cells, "count": counts}
