"""Collinear chaining of matching word runs between two texts, and word-level alignment along a chain."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, count, islice, pairwise, product
from typing import NamedTuple

# An extension of one end of a passage: (words added in the text, words added in the source, edits).
Extension = tuple[int, int, int]
# Inclusive indices of the first and last run in a slice of a chain.
ChainSlice = tuple[int, int]

_NO_CHAIN = (-math.inf, -1)
# Stop extending after this many consecutive edits without a score improvement.
_MAX_EDITS_WITHOUT_GAIN = 4


class Run(NamedTuple):
    """An exact match between words `[start, stop)` of a text and `[source_start, source_stop)` of its source."""

    start: int
    stop: int
    source_start: int
    source_stop: int


class Passage(NamedTuple):
    """Words `[start, stop)` of a text, which align to the source at `source_start` with `edits` edits."""

    start: int
    stop: int
    source_start: int
    edits: int

    @property
    def identity(self) -> float:
        """Alignment identity: one minus the number of edits per word."""
        return 1 - self.edits / (self.stop - self.start)


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and search settings for duplicate passages. A passage starts and ends with a matching word.

    Every n-gram of `seed_words` words is a seed, and a passage shares at least `shared_seeds` seeds with its source.
    A seed with at most `max_holders` occurrences is joined to all of them directly. More frequent seeds are compared
    in tiles, where the surrounding words prune most candidate pairs. Setting `max_holders` to None joins all seeds
    directly, which is quadratic in the frequency of the most common seed.
    """

    min_words: int = 50
    # One minus the maximum fraction of a passage's words that may be substituted, inserted or deleted.
    min_identity: float = 0.8
    max_holders: int | None = 8
    # Penalty per word between two runs, in either text. Each matching word adds 1 to the chain's score.
    gap_cost: float = 0.04

    def allowed_edits(self, num_words: int) -> int:
        """Return the maximum number of edits allowed in a passage of `num_words` words."""
        return math.floor(num_words * (1 - self.min_identity) + 1e-9)

    def counts(self, passage: Passage) -> bool:
        """Return whether a passage meets the length and identity thresholds."""
        length = passage.stop - passage.start
        return length >= self.min_words and passage.edits <= self.allowed_edits(length)

    @cached_property
    def seed_words(self) -> int:
        """Seed length: the longest exact match guaranteed in every passage, however its edits are distributed."""
        return max(
            min(
                num_words // (self.allowed_edits(num_words) + 1)
                for num_words in self._shortest_lengths
            ),
            1,
        )

    @cached_property
    def shared_seeds(self) -> int:
        """Minimum number of seeds a passage shares with its source."""
        return self._shared_runs(self.seed_words)

    @cached_property
    def shared_pairs(self) -> int:
        """Minimum number of word bigrams a passage shares with its source."""
        return self._shared_runs(2)

    @cached_property
    def small_gap(self) -> int:
        """Number of edits allowed in a minimum-length passage."""
        return self.allowed_edits(self.min_words)

    @cached_property
    def reach(self) -> int:
        """Context words read on each side of a chain: the maximum source length of a minimum-length passage."""
        return self.min_words + self.small_gap

    @cached_property
    def shortest_source(self) -> int:
        """Minimum source length in words. Within one text, an edited passage starts at least this far after its source."""
        return self.min_words - self.small_gap

    @cached_property
    def longest(self) -> int:
        """Length above which a passage always contains a shorter one: split at a matching word, one half is valid."""
        return max(
            math.floor(2 * (self.min_words - 1) / self.min_identity + 1e-9),
            self.min_words,
        )

    @cached_property
    def most_edits(self) -> int:
        """Number of edits allowed in a passage of length `longest`."""
        return self.allowed_edits(self.longest)

    def _shared_runs(self, ngram_size: int) -> int:
        return min(
            num_words - ngram_size + 1 - ngram_size * self.allowed_edits(num_words)
            for num_words in self._shortest_lengths
        )

    @property
    def _shortest_lengths(self) -> range:
        return range(self.min_words, 2 * self.min_words + 1)


class _FenwickTree:
    """Fenwick tree for prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int) -> None:
        self._nodes = [_NO_CHAIN] * (size + 1)

    def offer(self, rank: int, entry: tuple[float, int]) -> None:
        nodes, node = self._nodes, rank + 1
        while node < len(nodes) and nodes[node] < entry:
            nodes[node] = entry
            node += node & -node

    def best_below(self, rank: int) -> tuple[float, int]:
        best = _NO_CHAIN
        while rank:
            if self._nodes[rank] > best:
                best = self._nodes[rank]
            rank &= rank - 1
        return best


def chain_runs(runs: Sequence[Run], rules: PassageRules) -> list[list[Run]]:
    """Group runs into disjoint collinear chains, highest score first. Runs may overlap by less than the seed length.

    The gap cost separates into a term for the gap's end minus a term for its start, so a Fenwick tree keyed by
    source position finds each run's best predecessor without scanning every candidate.
    """
    runs, seed_length = sorted(runs), rules.seed_words
    source_stops = sorted({run.source_stop for run in runs})
    pending = sorted(range(len(runs)), key=lambda index: -runs[index].stop)
    tree = _FenwickTree(len(source_stops))
    scores, predecessors = [], []
    for start, stop, source_start, _ in runs:
        while (finished_run := runs[pending[-1]]).stop < start + seed_length:
            prefix_score = scores[pending[-1]] + rules.gap_cost * (
                finished_run.stop + finished_run.source_stop
            )
            tree.offer(
                bisect_left(source_stops, finished_run.source_stop),
                (prefix_score, pending.pop()),
            )
        prefix_score, predecessor = tree.best_below(
            bisect_left(source_stops, source_start + seed_length)
        )
        prefix_score -= rules.gap_cost * (start + source_start)
        scores.append(stop - start + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else -1)

    chains, visited = [], {-1}
    for index in sorted(range(len(runs)), key=scores.__getitem__, reverse=True):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(runs[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def split_at_unbridgeable_gaps(
    chain: list[Run], rules: PassageRules
) -> list[list[Run]]:
    """Split a chain at each gap too wide for the edit budget of all its matching words combined."""
    num_matched = sum(run.stop - run.start for run in chain)
    return _split_chain(
        chain,
        rules.reach + rules.allowed_edits(math.ceil(num_matched / rules.min_identity)),
    )


def _split_chain(chain: list[Run], max_gap: int) -> list[list[Run]]:
    split_points = [
        index for index, width in enumerate(_gap_widths(chain), 1) if width > max_gap
    ]
    return [
        chain[start:stop] for start, stop in pairwise([0, *split_points, len(chain)])
    ]


def _gap_widths(chain: Sequence[Run]) -> list[int]:
    return [
        max(right.start - left.stop, right.source_start - left.source_stop)
        for left, right in pairwise(chain)
    ]


def _without_overlaps(chain: Sequence[Run]) -> list[Run]:
    runs = [chain[0]]
    for left, (start, stop, source_start, source_stop) in pairwise(chain):
        overlap = max(left.stop - start, left.source_stop - source_start, 0)
        runs.append(Run(start + overlap, stop, source_start + overlap, source_stop))
    return runs


def find_guaranteed_passages(
    chain: Sequence[Run], rules: PassageRules
) -> Iterator[Passage]:
    """Yield passages that are valid even if no word in any gap matches, such as exact duplicates. No text is needed."""
    for runs in _split_chain(_without_overlaps(chain), rules.small_gap):
        if runs[-1].stop - runs[0].start >= rules.min_words:
            yield from _select_best_slices(runs, _gap_widths(runs), rules).values()


def _select_best_slices(
    runs: Sequence[Run], gap_edits: Sequence[int], rules: PassageRules
) -> dict[ChainSlice, Passage]:
    """Return the slices of a chain that are valid passages without extension, in chain order.

    Slices are merged across gaps, smallest gap first. A large gap contains original text, so a passage spans it only
    if doing so adds at least as many matching words as edits.
    """
    cumulative_edits = [0, *accumulate(gap_edits)]

    def build_passage(first: int, last: int) -> Passage:
        edits = cumulative_edits[last] - cumulative_edits[first]
        return Passage(
            runs[first].start, runs[last].stop, runs[first].source_start, edits
        )

    first_indices = list(range(len(runs)))
    last_indices = list(range(len(runs)))
    scores = [
        (run.stop - run.start) * (run.stop - run.start >= rules.min_words)
        for run in runs
    ]
    slices = [[(index, index)] if score else [] for index, score in enumerate(scores)]
    for gap in sorted(range(len(gap_edits)), key=gap_edits.__getitem__):
        first, last = first_indices[gap], last_indices[gap + 1]
        first_indices[last], last_indices[first] = first, last
        slices[first] += slices[gap + 1]
        scores[first] += scores[gap + 1]
        merged = build_passage(first, last)
        score = merged.stop - merged.start - 2 * merged.edits
        if (
            gap_edits[gap] <= rules.small_gap or score >= scores[first]
        ) and rules.counts(merged):
            slices[first], scores[first] = [(first, last)], score
    return {chain_slice: build_passage(*chain_slice) for chain_slice in slices[0]}


def align_chain(
    chain: Sequence[Run],
    words: list[int],
    source: list[int],
    rules: PassageRules,
    source_offset: int | None = None,
) -> Iterator[Passage]:
    """Yield the passages along a chain, using the exact edit distance of each gap.

    Each segment between valid slices is extended into a passage if possible, or else split at its costliest gap.
    If `source` is a slice of the same text, `source_offset` gives its start, so that no word is aligned with itself.
    """

    def get_band_width(run: Run) -> float:
        return (
            math.inf
            if source_offset is None
            else run.start - run.source_start - source_offset - 1
        )

    runs = _without_overlaps(chain)
    gap_edits = [
        edit_distance(
            words[left.stop : right.start],
            source[left.source_stop : right.source_start],
        )
        for left, right in pairwise(runs)
    ]
    boundaries = {
        index
        for first, last in _select_best_slices(runs, gap_edits, rules)
        for index in (first, last + 1)
    }
    slices = [
        (first, stop - 1)
        for first, stop in pairwise(sorted({0, *boundaries, len(runs)}))
    ]
    while slices:
        first, last = slices.pop()
        head = runs[first]
        tail = runs[last]
        edits = sum(gap_edits[first:last])
        if passage := _extend_passage(
            head,
            tail,
            edits,
            (words, source),
            rules,
            min(get_band_width(head), get_band_width(tail)),
        ):
            yield passage
        elif edits:
            worst_gap = max(
                range(first, last),
                key=lambda gap: (gap_edits[gap], -abs(2 * gap - first - last)),
            )
            slices += [(first, worst_gap), (worst_gap + 1, last)]


def _extend_passage(
    head: Run,
    tail: Run,
    edits: int,
    texts: tuple[list[int], list[int]],
    rules: PassageRules,
    band_width: float,
) -> Passage | None:
    """Extend the span from `head` to `tail` into a valid passage, or return None if there is none.

    The best-scoring extension at each end is tried first. If the result is not valid, fall back to the valid
    extension with the fewest edits.
    """
    length = tail.stop - head.start
    if edits > rules.allowed_edits(length + 2 * rules.reach):
        return None
    before = [
        text[max(pos - rules.reach, 0) : pos][::-1]
        for text, pos in zip(texts, (head.start, head.source_start))
    ]
    after = [
        text[pos : pos + rules.reach]
        for text, pos in zip(texts, (tail.stop, tail.source_stop))
    ]
    if (
        length < rules.shared_pairs
        and length + 1 + _count_shared_bigrams(*before) + _count_shared_bigrams(*after)
        < rules.shared_pairs
    ):
        return None

    def extend(backward: Extension, forward: Extension) -> Passage:
        return Passage(
            head.start - backward[0],
            tail.stop + forward[0],
            head.source_start - backward[1],
            backward[2] + edits + forward[2],
        )

    passage = extend(
        _find_best_extension(*before, rules, band_width),
        _find_best_extension(*after, rules, band_width),
    )
    if rules.counts(passage):
        return passage
    candidates = (
        extend(*pair)
        for pair in product(
            _iter_extensions(*before, rules, band_width),
            _iter_extensions(*after, rules, band_width),
        )
    )
    return min(
        filter(rules.counts, candidates),
        key=lambda p: (p.edits, p.start - p.stop),
        default=None,
    )


def _count_shared_bigrams(left: list[int], right: list[int]) -> int:
    return sum(map(set(pairwise(right)).__contains__, pairwise(left)))


def edit_distance(left: list[int], right: list[int]) -> int:
    """Return the word-level Levenshtein distance, using the bit-vector algorithm of Myers (1999)."""
    if left == right:
        return 0
    match_masks = dict.fromkeys(right, 0)
    for index, word in enumerate(left):
        if word in match_masks:
            match_masks[word] |= 1 << index
    # vp and vn flag the rows of the current DP column with a vertical delta of +1 and -1.
    # hp and hn do the same for horizontal deltas, and d0 flags a diagonal delta of 0.
    vp = mask = (1 << len(left)) - 1
    vn = 0
    for eq in map(match_masks.get, right):
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp, vn = (hn | ~(d0 | hp)) & mask, hp & d0 & mask
    return len(right) + vp.bit_count() - vn.bit_count()


def _wavefronts(
    left: list[int], right: list[int], band_width: float
) -> Iterator[dict[int, int]]:
    """For 0, 1, 2, ... edits, yield the furthest offset in `left` on each diagonal within the band (Ukkonen, 1985)."""
    prev_front = {0: -1}
    for edits in count():
        front = {}
        for diagonal in range(
            -min(edits, len(left), band_width), min(edits, len(right), band_width) + 1
        ):
            pos = max(
                prev_front.get(diagonal, -2) + 1,
                prev_front.get(diagonal + 1, -2) + 1,
                prev_front.get(diagonal - 1, -1),
            )
            end = min(len(left), len(right) - diagonal)
            while pos < end and left[pos] == right[pos + diagonal]:
                pos += 1
            front[diagonal] = min(pos, end)
        yield front
        prev_front = front


def _find_best_extension(
    left: list[int], right: list[int], rules: PassageRules, band_width: float
) -> Extension:
    """Return the prefix lengths and edit count of the best-scoring prefix alignment.

    An edit is accepted only if it adds enough aligned words to offset its cost at `min_identity`.
    """
    best, best_score = (0, 0, 0), 0.0
    for edits, front in enumerate(_wavefronts(left, right, band_width)):
        diagonal = max(front, key=front.__getitem__)
        score = front[diagonal] * (1 - rules.min_identity) - edits
        if score > best_score or not edits:
            best = (front[diagonal], front[diagonal] + diagonal, edits)
            best_score = score
        if front[diagonal] == len(left) or edits - best[2] >= _MAX_EDITS_WITHOUT_GAIN:
            break
    return best


def _iter_extensions(
    left: list[int], right: list[int], rules: PassageRules, band_width: float
) -> Iterator[Extension]:
    """Yield increasingly long prefix alignments that end in a matching word, each with its minimum edit count."""
    longest = -1
    max_edits = rules.allowed_edits(rules.reach)
    for edits, front in enumerate(
        islice(_wavefronts(left, right, band_width), max_edits + 1)
    ):
        for diagonal, pos in front.items():
            lower_bound = max(longest, -diagonal, 0) if edits else -1
            while (
                edits
                and pos > lower_bound
                and left[pos - 1] != right[pos - 1 + diagonal]
            ):
                pos -= 1
            if pos > lower_bound:
                longest = pos
                yield pos, pos + diagonal, edits
