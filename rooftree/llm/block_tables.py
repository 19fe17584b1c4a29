"""Compute minimum-cost edit scripts that make conversation roles alternate, using the Method of Four Russians.

A valid conversation is either empty or has at most one system turn followed by user/assistant turn pairs. A
four-state automaton recognises this pattern. A *cost vector* holds, for each state, the cost of repairing all turns
from a given position onward. After subtracting the minimum entry there are only 21 distinct vectors, so the
transition for every block of turns and every vector is precomputed.

Vectors are propagated backward through the blocks by table lookup, and each block is then expanded backward into
per-turn vectors. With the remaining cost known at every position, choosing the first minimum-cost step at each turn
gives the lexicographically smallest script, so ties are broken exactly as they would be without blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np

from rooftree.llm.ragged import RaggedArray

TURNS_PER_BLOCK = 4

EDIT_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATION_COST = 5
# The role an edit assigns to its turn: None for Delete and Keep, otherwise the next expected role.
NEW_ROLES = (None, "user", "assistant")

# A turn's symbol is the 1-based index of its role's initial here (0 for other roles), plus `TRUNCATED` if truncated.
ROLE_INITIALS = "sua"
TRUNCATED = 4
# `UNUSABLE` marks a turn that must be deleted. `END` follows the last turn and pads the final block.
UNUSABLE, END = 8, 9

START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = _STATES = range(4)
# ID of the cost vector at the end of a conversation.
FINAL = 0

_SYMBOLS = range(END + 1)
_NEXT_STATE = {
    (START, "s"): _AFTER_SYSTEM,
    (START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}


class _EditStep(NamedTuple):
    """Zero or more insertions followed by the edit to one turn. `roles` holds one `NEW_ROLES` index per edit."""

    state: int
    edits: str = ""
    roles: tuple[int, ...] = ()
    cost: int = 0

    def then(self, edit: str, state: int, role: int = 0, penalty: int = 0) -> _EditStep:
        return _EditStep(
            state,
            self.edits + edit,
            (*self.roles, role),
            self.cost + EDIT_COSTS[edit] + penalty,
        )

    def then_due_role(self, edit: str, penalty: int = 0) -> _EditStep:
        role = "assistant" if self.state == _AFTER_USER else "user"
        return self.then(
            edit, _NEXT_STATE[self.state, role[0]], NEW_ROLES.index(role), penalty
        )


def _enumerate_edit_steps(symbol: int, state: int) -> Iterator[_EditStep]:
    """Yield the candidate edit steps that consume one symbol.

    At most two consecutive insertions are tried, because a third would return to the state reached by the first.
    """
    prefix = _EditStep(state)
    for _ in range(3):
        if symbol == END and prefix.state in (START, _AFTER_ASSISTANT):
            yield prefix
            return
        if symbol != END:
            yield prefix.then("D", prefix.state)
        if symbol < UNUSABLE:
            initial = f"?{ROLE_INITIALS}"[symbol % TRUNCATED]
            penalty = TRUNCATION_COST * (symbol >= TRUNCATED)
            if (prefix.state, initial) in _NEXT_STATE:
                yield prefix.then(
                    "K", _NEXT_STATE[prefix.state, initial], penalty=penalty
                )
            yield prefix.then_due_role("R", penalty)
        prefix = prefix.then_due_role("I")


class TransitionTable(NamedTuple):
    """Transitions for segments of turns (single turns, blocks or pages). Segments and vectors have integer IDs.

    Given the cost vector after a segment, `table[segment, vector]` holds the repair's exit state for each entry
    state, followed by the cost vector before the segment.
    """

    table: np.ndarray

    def composed(self, rows: RaggedArray) -> TransitionTable:
        """Compose the transitions of each row's segments into the transition of one longer segment."""
        result = np.empty((len(rows), *self.table.shape[1:]), self.table.dtype)
        result[..., :-1], result[..., -1] = _STATES, np.arange(self.table.shape[1])
        for row_idx, value_idx in reversed(_indices_by_position(rows)):
            suffix = result[row_idx]
            combined = self.table[rows.values[value_idx, None], suffix[..., -1]]
            combined[..., :-1] = np.take_along_axis(suffix, combined[..., :-1], axis=-1)
            result[row_idx] = combined
        return TransitionTable(result)

    def expanded(
        self, rows: RaggedArray, vectors: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's exit vector and entry state, given the exit vector and entry state of each row."""
        vectors = vectors.copy()
        states = states.copy()
        position_indices = _indices_by_position(rows)
        exit_vectors, entry_states = np.empty((2, len(rows.values)), np.int32)
        for row_idx, value_idx in reversed(position_indices):
            exit_vectors[value_idx] = vectors[row_idx]
            vectors[row_idx] = self.table[
                rows.values[value_idx], exit_vectors[value_idx], -1
            ]
        for row_idx, value_idx in position_indices:
            entry_states[value_idx] = states[row_idx]
            states[row_idx] = self.table[
                rows.values[value_idx], exit_vectors[value_idx], entry_states[value_idx]
            ]
        return exit_vectors, entry_states


def _indices_by_position(rows: RaggedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each position, return the indices of the rows with a value there and those values' flat indices."""
    lengths = rows.lengths
    rows_by_position = (
        np.flatnonzero(lengths > position) for position in range(lengths.max(initial=0))
    )
    return [
        (row_idx, rows.offsets[row_idx] + position)
        for position, row_idx in enumerate(rows_by_position)
    ]


class EditScripts(NamedTuple):
    """One edit script per row: the edits as ASCII initials, their `NEW_ROLES` indices and the total cost."""

    edits: RaggedArray
    roles: RaggedArray
    costs: np.ndarray


class BlockTables:
    """Precomputed transitions for all symbols and blocks. Row lengths must be multiples of `TURNS_PER_BLOCK`."""

    def __init__(self) -> None:
        candidates = {
            key: list(_enumerate_edit_steps(*key)) for key in product(_SYMBOLS, _STATES)
        }
        self.vectors = [tuple(candidates[END, state][0].cost for state in _STATES)]
        transitions, steps = [], []
        # The list doubles as a worklist: it grows during iteration until no symbol produces a new vector.
        for exit_vector in self.vectors:
            for symbol in _SYMBOLS:
                best_steps = [
                    min(
                        candidates[symbol, state],
                        key=lambda step: (
                            step.cost + exit_vector[step.state],
                            step.edits,
                        ),
                    )
                    for state in _STATES
                ]
                costs = [
                    step.cost + exit_vector[step.state] * (symbol != END)
                    for step in best_steps
                ]
                entry_vector = tuple(cost - min(costs) for cost in costs)
                if entry_vector not in self.vectors:
                    self.vectors.append(entry_vector)
                transitions.append(
                    [
                        *(step.state for step in best_steps),
                        self.vectors.index(entry_vector),
                    ]
                )
                steps += best_steps

        by_vector = np.array(transitions, np.uint8).reshape(
            len(self.vectors), len(_SYMBOLS), -1
        )
        self._symbols = TransitionTable(by_vector.swapaxes(0, 1))
        self._block_symbols = RaggedArray.from_rows(
            list(product(_SYMBOLS, repeat=TURNS_PER_BLOCK)), np.uint8
        )
        self._blocks = self._symbols.composed(self._block_symbols)
        self._edits = RaggedArray.from_rows(
            [step.edits.encode() for step in steps], np.uint8
        )
        self._roles = RaggedArray.from_rows([step.roles for step in steps], np.int32)
        self._costs = np.array([step.cost for step in steps])

    def summarise(self, symbols: RaggedArray) -> TransitionTable:
        """Return the composed transitions for each row."""
        return self._blocks.composed(_encode_blocks(symbols))

    def from_bytes(self, data: np.ndarray) -> TransitionTable:
        """Deserialise transitions from a flat array of concatenated tables."""
        return TransitionTable(data.reshape(-1, *self._blocks.table.shape[1:]))

    def trace(
        self, symbols: RaggedArray, vectors: np.ndarray, states: np.ndarray
    ) -> EditScripts:
        """Reconstruct each row's edit script from its exit vector and entry state."""
        blocks = _encode_blocks(symbols)
        block_bounds = self._blocks.expanded(blocks, vectors, states)
        exit_vectors, entry_states = self._symbols.expanded(
            self._block_symbols.take(blocks.values), *block_bounds
        )
        step_ids = (exit_vectors * len(_SYMBOLS) + symbols.values) * len(
            _STATES
        ) + entry_states
        edits, roles = (
            column.take(step_ids).joined(symbols.offsets)
            for column in (self._edits, self._roles)
        )
        return EditScripts(
            edits, roles, RaggedArray(self._costs[step_ids], symbols.offsets).sums()
        )


def _encode_blocks(symbols: RaggedArray) -> RaggedArray:
    block_ids = np.ravel_multi_index(
        symbols.values.reshape(-1, TURNS_PER_BLOCK).T, [len(_SYMBOLS)] * TURNS_PER_BLOCK
    )
    return RaggedArray(block_ids, symbols.offsets // TURNS_PER_BLOCK)


@cache
def block_tables() -> BlockTables:
    """Return the lookup tables, which are built once per worker and cached."""
    return BlockTables()
