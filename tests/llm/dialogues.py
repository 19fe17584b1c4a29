"""Small synthetic conversations and pure Python reference implementations of the conversation operators."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def random_turns(
    seed, num_conversations: int, max_turns: int, roles, texts
) -> list[tuple]:
    """Generate conversations of 1 to `max_turns` turns. Small role and text pools make duplicates common."""
    rng = random.Random(seed)
    return [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in rng.sample(range(-(10**6), 10**6), num_conversations)
        for turn in range(rng.randint(1, max_turns))
    ]


def group_by_conversation(rows, conv_ids=()) -> dict:
    """Group rows into sorted (turn, role, text) lists by conversation. Null roles and texts become empty strings."""
    grouped = {conv_id: [] for conv_id in conv_ids}
    for conv_id, turn, role, text in rows:
        grouped.setdefault(conv_id, []).append((turn, role or "", text or ""))
    for turns in grouped.values():
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, *turn[1:]))
    return grouped


def reference_trie_nodes(conversations: dict) -> list[tuple]:
    """Compute the expected `trie_nodes` rows by indexing every prefix in a dictionary."""
    ids_by_prefix = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in conversations.items():
        messages = tuple(turn[1:] for turn in turns)
        terminal_ids[messages] += [conv_id] * (conv_id is not None)
        for depth in range(len(messages) + 1):
            ids_by_prefix[messages[:depth]].append(conv_id)
    for prefix in filter(None, ids_by_prefix):
        children[prefix[:-1]].append(prefix)

    def get_min_conv_id(prefix):
        return min(
            (conv_id for conv_id in ids_by_prefix[prefix] if conv_id is not None),
            default=None,
        )

    leaf_counts, bytes_saved, rows = {}, {}, []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        child_prefixes, count = children[prefix], len(ids_by_prefix[prefix])
        leaf_counts[prefix] = sum(leaf_counts[child] for child in child_prefixes) or 1
        bytes_saved[prefix] = sum(bytes_saved[child] for child in child_prefixes) + (
            count - 1
        ) * len(prefix and prefix[-1][1].encode())
        parent_id = get_min_conv_id(prefix[:-1]) if prefix else None
        terminal_digest = sha256(",".join(map(str, sorted(terminal_ids[prefix]))))
        rows.append(
            (
                get_min_conv_id(prefix),
                len(prefix),
                parent_id,
                count,
                len(child_prefixes),
                leaf_counts[prefix],
                bytes_saved[prefix],
                terminal_digest,
            )
        )
    return rows


def find_turn_violations(turns) -> list[str | None]:
    """Return the first violation for each turn, or None for a valid turn."""
    seen, violations = set(), []
    for _, role, text in turns:
        non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not non_whitespace or (role, text) in seen:
            violations.append("duplicate" if non_whitespace else "blank")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_min_cost_repair(turns) -> tuple[int, str, list[str]]:
    """Return the best repair's cost, edit script and lines, searching scripts by cost, then lexicographically."""
    violations = find_turn_violations(turns)
    queue = [(0, "", 0, "", [])]
    best = None
    visited = {}
    while queue and (best is None or queue[0][0] == best[0]):
        cost, script, position, role_initials, lines = heapq.heappop(queue)
        if not re.fullmatch("s?(ua)*u?", role_initials):
            continue
        # Prune this script if another reached the same state at lower cost or with a smaller first differing letter.
        prior_visits = visited.setdefault((position, role_initials[-1:]), [])
        if any(
            prior_cost < cost or not script.startswith(prior_script)
            for prior_cost, prior_script in prior_visits
        ):
            continue
        prior_visits.append((cost, script))
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            best = min(filter(None, [best, (cost, script, lines)]))
        transitions = [("I", 5, 0, role, "") for role in ("user", "assistant")]
        if position < len(turns):
            (_, original_role, text), truncation_penalty = turns[position], 5 * (
                violations[position] == "truncated"
            )
            heapq.heappush(
                queue, (cost + 2, script + "D", position + 1, role_initials, lines)
            )
            if violations[position] in (None, "truncated"):
                transitions.append(("K", truncation_penalty, 1, original_role, text))
                transitions += [
                    ("R", 1 + truncation_penalty, 1, role, text)
                    for role in ("user", "assistant")
                ]
        for edit, edit_cost, turns_consumed, role, text in transitions:
            next_state = (
                cost + edit_cost,
                script + edit,
                position + turns_consumed,
                role_initials + (role[:1] or "?"),
                [*lines, f"{role}:{text}"],
            )
            heapq.heappush(queue, next_state)
    return best


def reference_repair_audits(conversations: dict) -> list[tuple]:
    """Compute the expected `repair_audits` rows."""
    rows = []
    for conv_id, turns in conversations.items():
        turn_numbers, violations = {turn[0] for turn in turns} - {
            None
        }, find_turn_violations(turns)
        num_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        num_invalid_transitions = sum(
            left[1][:1] + right[1][:1] not in ("su", "ua", "au")
            for left, right in pairwise(turns)
        )
        cost, script, lines = find_min_cost_repair(turns)
        violation_counts = [
            violations.count(violation)
            for violation in ("blank", "duplicate", "truncated")
        ]
        rows.append(
            (
                conv_id,
                num_missing_turns,
                *violation_counts,
                num_invalid_transitions,
                cost,
                script,
                sha256("\n".join(lines)),
            )
        )
    return rows
