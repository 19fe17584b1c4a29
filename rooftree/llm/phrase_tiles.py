"""Find near-duplicate passages within a tile, where a phrase shares a seed with an earlier phrase.

Each phrase has two *sides*: the phrase plus its left context, reversed, and the phrase plus its right context.
The search filters and then verifies. Each step discards only pairs that cannot have a matching passage:

1. Candidate generation: select enough of the rarest bigrams in a phrase's context as *probes* that every passage
   contains two of them. Unigram probes are used instead when cheaper, and count twice. Candidates are the earlier
   phrases that contain two probes on the corresponding sides.
2. Overlap filter: drop a candidate if too many of the phrase's words are missing from its corresponding side.
3. Alignment: extend the remaining candidates outwards from each run of shared seeds, until the phrase is covered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from rooftree.llm.chaining import PassageRules
from rooftree.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from rooftree.llm.seeding import POSITION_BITS, POSITION_MASK, merge_adjacent_runs
from rooftree.llm.tasks import Columns
from rooftree.llm.words import GOLDEN_GAMMA, mix64

PASSAGE_ROW_SCHEMA = "number long, start long, stop long, source_id long, source_start long, identity double"

# A posting packs a hash of (tile, side, n-gram) into the high bits and the phrase's row index into the low bits.
_ROW_BITS = 24
_ROW_MASK = (1 << _ROW_BITS) - 1
# Approximate number of values processed per slice.
_CELLS_PER_SLICE = 1 << 20
_PHRASES_PER_BATCH = 4096
# Approximate number of candidates per phrase in the first round, and the growth factor for each later round.
_WAVE_SIZE = 16
# Verifying one candidate costs about as much as counting this many probe hits.
_HOLDERS_PER_CANDIDATE = 16
_WORDS_PER_STEP = 16
_UNREACHABLE = -(1 << 28)


def search_tiles(
    rules: PassageRules, tiles: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield the passages found in the tiles as `PASSAGE_ROW_SCHEMA` columns. Small tiles are batched together."""
    buffered_tiles, num_phrases = [], 0
    for tile in tiles:
        buffered_tiles.append(tile)
        num_phrases += len(tile)
        if num_phrases >= _PHRASES_PER_BATCH:
            yield from _PhraseTiles(pa.concat_batches(buffered_tiles), rules).passages()
            buffered_tiles, num_phrases = [], 0
    if buffered_tiles:
        yield from _PhraseTiles(pa.concat_batches(buffered_tiles), rules).passages()


def _slice_by_weight(weights: np.ndarray) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(weights)[:-1] // _CELLS_PER_SLICE).tolist()
        )
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorts the input in place."""
    values.sort()
    return values[np.append(True, values[1:] != values[:-1])[: len(values)]]


def _find_duplicates(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values that occur more than once."""
    values = np.sort(values)
    return _sorted_unique(values[1:][values[1:] == values[:-1]])


def _side_indices(rows: np.ndarray) -> np.ndarray:
    """Return the indices of both sides of each phrase."""
    return (2 * rows[:, None] + (0, 1)).ravel()


class _PhraseTiles:
    """An inverted index over a batch of phrases, sorted by tile and position.

    An `ends` matrix has one column per side. Row `e` holds the number of words of that side reachable with `e` edits.
    """

    def __init__(self, phrases: pa.RecordBatch, rules: PassageRules) -> None:
        phrases = phrases.sort_by([("tile", "ascending"), ("place", "ascending")])
        self.rules = rules
        self.doc_ids = phrases["doc_id"]
        self.places = phrases["place"].to_numpy()
        self.lengths = phrases["length"].to_numpy()
        self.asking = np.flatnonzero(phrases["asks"].to_numpy(zero_copy_only=False))
        tile_offsets = run_offsets(phrases["tile"].to_numpy())
        self.tile_starts = tile_offsets[:-1].repeat(np.diff(tile_offsets))

        words = RaggedArray.from_binary(phrases["words"], "<u4")
        left_lengths = self.lengths + phrases["before"].to_numpy()
        self.sides = RaggedArray(
            words.values,
            lengths_to_offsets(
                np.column_stack([left_lengths, words.lengths - left_lengths]).ravel()
            ),
        )
        self.kept_before = np.cumsum(
            np.append(np.uint8(0), RaggedArray.from_binary(phrases["kept"]).values),
            dtype=np.int32,
        )
        self.weights = words.lengths + (rules.most_edits + 1) ** 2 // 2
        # Per-phrase bitmask of the words not yet covered by a passage.
        self.untaken = np.array(
            [(1 << length) - 1 for length in self.lengths.tolist()], object
        )

        rows = np.arange(len(phrases))
        postings = np.empty((2, len(words.values)), np.int64)
        for batch in _slice_by_weight(self.weights):
            for ngram_size in (1, 2):
                span = slice(words.offsets[batch.start], words.offsets[batch.stop])
                postings[ngram_size - 1, span] = self._postings(
                    rows[batch], ngram_size
                ).values
        self.index = _sorted_unique(postings.ravel())

    def passages(self) -> Iterator[Columns]:
        """Yield each passage that covers at least one new word of its phrase, trying earlier sources first."""
        for batch in _slice_by_weight(self.weights[self.asking]):
            for rows, sources in self._candidates(self.asking[batch]):
                for chunk in _slice_by_weight(self.weights[rows]):
                    has_overlap = self._shares_enough(rows[chunk], sources[chunk])
                    yield from self._aligned(
                        rows[chunk][has_overlap], sources[chunk][has_overlap]
                    )
        long_rows = self.asking[
            self.lengths[self.asking]
            >= self.rules.shortest_source + self.rules.seed_words
        ]
        yield from self._aligned(long_rows, long_rows)

    def _postings(self, rows: np.ndarray, ngram_size: int) -> RaggedArray:
        """Return the posting of the n-gram ending at each word. Each side's first posting is a per-tile sentinel."""
        side_ids = _side_indices(rows)
        sides = self.sides.take(side_ids)
        ngrams = sides.values.astype(np.uint64)
        if ngram_size == 2:
            ngrams[1:] |= ngrams[:-1] << 32
        ngrams[sides.offsets[:-1]] = 0
        ngrams += mix64(_side_indices(self.tile_starts[rows]).astype(np.uint64)).repeat(
            sides.lengths
        )
        ngrams *= GOLDEN_GAMMA
        return RaggedArray(
            ngrams.view(np.int64) & ~_ROW_MASK | (side_ids // 2).repeat(sides.lengths),
            sides.offsets,
        )

    def _look_up(
        self, postings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort postings by hash for sequential index access. Return the order, sorted postings and insertion points."""
        order = np.sort(postings & ~_ROW_MASK | np.arange(len(postings))) & _ROW_MASK
        postings = postings[order]
        return order, postings, self.index.searchsorted(postings)

    def _probes(
        self, rows: np.ndarray, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe postings and each phrase's estimated cost, measured in candidates."""
        postings = self._postings(rows, ngram_size)
        order, sorted_postings, positions = self._look_up(postings.values)
        matched = np.flatnonzero(
            (self.index[positions - 1] ^ sorted_postings) >> _ROW_BITS == 0
        )
        counts = np.zeros(len(order), np.int32)
        counts[order[matched]] = positions[matched] - self.index.searchsorted(
            sorted_postings[matched] & ~_ROW_MASK
        )
        sentinels = postings.offsets[:-1:2]
        num_earlier = counts[sentinels]
        counts[concat_ranges(postings.offsets[:-1], self.lengths[rows].repeat(2))] = (
            np.iinfo(np.int32).max
        )

        thresholds = np.full(len(rows), -1, np.int32)
        pending = np.arange(len(rows))
        threshold = 0
        frequencies = RaggedArray(counts, postings.offsets)
        while len(pending):
            can_match = self._may_count(
                rows[pending],
                RaggedArray(frequencies.values <= threshold, frequencies.offsets),
                ngram_size,
            )
            thresholds[pending[~can_match]] = threshold
            remaining = np.flatnonzero(can_match & (num_earlier[pending] > threshold))
            pending = pending[remaining]
            frequencies = frequencies.take(_side_indices(remaining))
            threshold = 3 * threshold + 1

        selected = np.flatnonzero(
            (counts > 0) & (counts <= thresholds.repeat(2).repeat(postings.lengths))
        )
        _, first_indices, copies = np.unique(
            postings.values[selected], return_index=True, return_counts=True
        )
        selected = selected[first_indices]
        copies = np.where((copies > 1) | (ngram_size == 1), 2, 1)
        phrase_indices = sentinels.searchsorted(selected, "right") - 1
        costs = np.bincount(
            phrase_indices,
            counts[selected] / np.where(copies > 1, 1, _HOLDERS_PER_CANDIDATE),
            len(rows),
        )
        use_full_scan = (thresholds < 0) | (costs >= num_earlier)
        selected = np.append(
            selected.repeat(copies * ~use_full_scan[phrase_indices]),
            sentinels[use_full_scan].repeat(2),
        )
        return postings.values[selected], np.where(use_full_scan, num_earlier, costs)

    def _candidates(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (phrase, earlier phrase) pairs that match on probes, in rounds that skip fully covered phrases."""
        probes, costs = self._probes(rows, 2)
        if len(expensive := np.flatnonzero(costs > _WAVE_SIZE)):
            unigram_probes, unigram_costs = self._probes(rows[expensive], 1)
            use_unigrams = np.zeros(len(self.places), bool)
            use_unigrams[rows[expensive]] = unigram_costs < costs[expensive]
            probes = np.append(
                probes[~use_unigrams[probes & _ROW_MASK]],
                unigram_probes[use_unigrams[unigram_probes & _ROW_MASK]],
            )
            costs[expensive] = np.minimum(costs[expensive], unigram_costs)

        probes = probes[(probes & _ROW_MASK).argsort()]
        starts = self.index.searchsorted(probes & ~_ROW_MASK)
        budget = _WAVE_SIZE
        while len(probes):
            probe_rows = probes & _ROW_MASK
            deferred_fraction = 1 - budget / np.maximum(
                costs[rows.searchsorted(probe_rows)], budget
            )
            num_deferred = (
                (probe_rows - self.tile_starts[probe_rows]) * deferred_fraction
            ).astype(np.int64)
            stops = self.index.searchsorted(probes - num_deferred)
            hits = RaggedArray(stops - starts, run_offsets(probe_rows))
            for batch in _slice_by_weight(hits.sums()):
                span = slice(hits.offsets[batch.start], hits.offsets[batch.stop])
                sources = (
                    self.index[concat_ranges(starts[span], hits.values[span])]
                    & _ROW_MASK
                )
                pairs = _find_duplicates(
                    probe_rows[span].repeat(hits.values[span]) << _ROW_BITS | sources
                )
                yield pairs >> _ROW_BITS, pairs & _ROW_MASK
            is_active = (num_deferred > 0) & (self.untaken[probe_rows] != 0)
            probes = probes[is_active]
            starts = stops[is_active]
            budget = budget * _WAVE_SIZE

    def _shares_enough(self, rows: np.ndarray, sources: np.ndarray) -> np.ndarray:
        postings = self._postings(rows, 1)
        lookup_keys = postings.values + (sources - rows).repeat(2).repeat(
            postings.lengths
        )
        runs = run_offsets(lookup_keys)
        order, sorted_keys, positions = self._look_up(lookup_keys[runs[:-1]])
        is_missing = np.empty(len(order), bool)
        is_missing[order] = self.index.take(positions, mode="clip") != sorted_keys
        is_missing = is_missing.repeat(np.diff(runs))
        is_missing[
            concat_ranges(postings.offsets[:-1], self.lengths[rows].repeat(2))
        ] = False
        return self._may_count(rows, RaggedArray(is_missing, postings.offsets), 1)

    def _may_count(
        self, rows: np.ndarray, is_missing: RaggedArray, ngram_size: int
    ) -> np.ndarray:
        """Check whether each phrase could match a source missing the flagged words, or all but one flagged bigram."""
        misses = np.append(np.flatnonzero(is_missing.values), len(is_missing.values))
        starts = is_missing.offsets[:-1]
        allowed_misses = ngram_size * np.arange(self.rules.most_edits + 1)[:, None] + (
            ngram_size == 2
        )
        ends = np.minimum(
            misses.take(misses.searchsorted(starts) + allowed_misses, mode="clip")
            - starts,
            is_missing.lengths,
        )
        if ngram_size == 1:
            # A passage must end on a matching word.
            ends[1:][np.diff(ends, axis=0) <= 1] = _UNREACHABLE
        return self._counting(rows, ends)[0].any(axis=0)

    def _counting(
        self, rows: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the validity, length and edit count of every combination of left and right ends for each phrase.

        As in chaining, a passage with more than `small_gap` edits must add as many matching words as it has edits.
        """

        def sum_sides(matrix: np.ndarray, overlap: np.ndarray | int) -> np.ndarray:
            left = (matrix[:, ::2] - overlap).astype(np.int32)
            right = matrix[:, 1::2].astype(np.int32)
            return (left[:, None] + right).reshape(len(matrix) ** 2, -1)

        rules = self.rules
        starts = self.sides.offsets[_side_indices(rows)]
        kept_counts = (
            self.kept_before[starts + np.maximum(ends, 0)] - self.kept_before[starts]
        )
        gains = sum_sides(
            kept_counts,
            self.kept_before[starts[::2] + self.lengths[rows]]
            - self.kept_before[starts[::2]],
        )
        lengths = sum_sides(ends, self.lengths[rows])
        edits = sum_sides(np.arange(len(ends)).repeat(2).reshape(-1, 2), 0)
        allowed_edits = [
            rules.allowed_edits(length) for length in range(lengths.max(initial=0) + 1)
        ]
        min_length = np.maximum(
            np.searchsorted(allowed_edits, edits), rules.min_words
        ).astype(np.int32)
        min_gain = np.minimum(2 * edits, min_length) * (edits > rules.small_gap)
        return (lengths >= min_length) & (gains >= min_gain), lengths, edits

    def _aligned(self, rows: np.ndarray, sources: np.ndarray) -> Iterator[Columns]:
        """Yield the passages anchored at the middle seed of each run shared by a phrase and its source."""
        rules, words = self.rules, self.sides.values
        num_seeds, num_source_seeds = (
            self.lengths[indices] - rules.seed_words + 1 for indices in (rows, sources)
        )
        num_cells = num_seeds * num_source_seeds * (self.untaken[rows] != 0)
        for batch in _slice_by_weight(4 * num_cells):
            pairs = np.arange(batch.start, batch.stop).repeat(num_cells[batch])
            seed_pos, source_seed_pos = np.divmod(
                concat_ranges(0, num_cells[batch]), num_source_seeds[pairs]
            )
            seed_pos += self.sides.offsets[2 * rows + 1][pairs]
            source_seed_pos += self.sides.offsets[2 * sources + 1][pairs]
            for offset in range(rules.seed_words):
                is_match = words[seed_pos + offset] == words[source_seed_pos + offset]
                seed_pos = seed_pos[is_match]
                source_seed_pos = source_seed_pos[is_match]
            runs = merge_adjacent_runs(
                np.column_stack([seed_pos, source_seed_pos, np.ones_like(seed_pos)])
            )

            midpoints = runs[:, :2] + runs[:, 2:] // 2
            sides = self.sides.offsets.searchsorted(midpoints, "right") - 1
            phrases = sides // 2
            positions = midpoints - self.sides.offsets[sides]
            distances = np.subtract(*(self.places[phrases] + positions).T)
            anchors = np.column_stack([phrases, positions, distances])[
                distances >= rules.shortest_source
            ]
            anchors = anchors[np.lexsort(anchors.T[::-1])]
            for chunk in _slice_by_weight(self.weights[anchors[:, 0]]):
                yield self._through(*anchors[chunk].T)

    def _through(
        self,
        rows: np.ndarray,
        sources: np.ndarray,
        seed_pos: np.ndarray,
        source_seed_pos: np.ndarray,
        distances: np.ndarray,
    ) -> Columns:
        """Extend each seed, at `seed_pos` in a phrase and `source_seed_pos` in its source, to its best passage, if any."""
        seed_stops = (
            np.column_stack(
                [self.lengths[phrases] - seeds, seeds + self.rules.seed_words]
            ).ravel()
            for phrases, seeds in ((rows, seed_pos), (sources, source_seed_pos))
        )
        self_match_shifts = np.column_stack([-distances, distances]).ravel()
        ends, source_ends = self._ends(
            _side_indices(rows), _side_indices(sources), *seed_stops, self_match_shifts
        )
        is_valid, lengths, edits = self._counting(rows, ends)
        matched = np.flatnonzero(is_valid.any(axis=0))
        scores = np.round(
            lengths[:, matched] * (1 - self.rules.min_identity) - edits, 6
        )
        best = np.where(is_valid[:, matched], scores, -np.inf).argmax(axis=0)

        rows, sources, lengths, edits = (
            rows[matched],
            sources[matched],
            lengths[best, matched],
            edits[best, 0],
        )
        starts = self.lengths[rows] - ends[best // len(ends), 2 * matched]
        source_starts = (
            self.lengths[sources] - source_ends[best // len(ends), 2 * matched]
        )
        is_new = np.fromiter(
            map(
                self._takes, rows.tolist(), starts.tolist(), (starts + lengths).tolist()
            ),
            bool,
        )
        packed_positions = (self.places[rows] + starts)[is_new]
        return {
            "number": packed_positions >> POSITION_BITS,
            "start": packed_positions & POSITION_MASK,
            "stop": (packed_positions & POSITION_MASK) + lengths[is_new],
            "source_id": self.doc_ids.take(sources[is_new]),
            "source_start": (self.places[sources] + source_starts)[is_new]
            & POSITION_MASK,
            "identity": (1 - edits / lengths)[is_new],
        }

    def _takes(self, row: int, start: int, stop: int) -> bool:
        """Mark a range of a phrase's words as covered, and return whether any of them was previously uncovered."""
        newly_covered = self.untaken[row] & (1 << stop) - (1 << max(start, 0))
        self.untaken[row] ^= newly_covered
        return newly_covered > 0

    def _ends(
        self,
        sides: np.ndarray,
        sources: np.ndarray,
        cursor: np.ndarray,
        source_cursor: np.ndarray,
        self_match_shifts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute `ends` for sides and their sources by banded edit distance, given that they match up to the cursors.

        At its `self_match_shifts` diagonal a text would align with itself, so matches there or beyond are disallowed.
        """
        band = self.rules.most_edits
        words = self.sides.values
        offsets = self.sides.offsets
        width = 2 * band + 1
        shifts = np.arange(-band, band + 1)[:, None]
        cost_cap = np.min_scalar_type(2 * band + 2).type(band + 1)
        diagonals = np.arange(width, dtype=np.min_scalar_type((band + 2) * width))[
            :, None
        ]
        ends, source_ends = np.full((2, band + 2, len(sides)), _UNREACHABLE)
        ends[0], source_ends[0] = cursor, source_cursor

        active = np.arange(len(sides))
        costs = (
            np.where(shifts < 0, cost_cap, shifts)
            .astype(cost_cap.dtype)
            .repeat(len(active), axis=1)
        )
        while len(active):
            positions = (
                offsets[sides[active]] + cursor + np.arange(_WORDS_PER_STEP)[:, None]
            )
            source_positions = (
                offsets[sources[active]]
                + source_cursor
                + np.arange(-band, band + _WORDS_PER_STEP)[:, None]
            )
            text = words.take(positions, mode="clip")
            source = words.take(source_positions, mode="clip")
            past_end = positions >= offsets[sides[active] + 1]
            source_past_end = source_positions >= offsets[sources[active] + 1]
            is_self_match = shifts / self_match_shifts[active] >= 1
            for step in range(_WORDS_PER_STEP):
                mismatch = (
                    (source[step : step + width] != text[step])
                    | source_past_end[step : step + width]
                    | is_self_match
                )
                mismatch = mismatch.view(np.uint8)
                match_costs = np.maximum(costs, mismatch * cost_cap).astype(
                    diagonals.dtype
                )
                edits, diagonal = np.divmod(
                    (match_costs * width + diagonals).min(axis=0), width
                )
                edits[past_end[step]] = cost_cap
                cursor = cursor + 1
                source_cursor = source_cursor + 1
                ends[edits, active], source_ends[edits, active] = (
                    cursor,
                    source_cursor + diagonal - band,
                )

                insertion_costs = costs[1:] + 1
                costs = np.minimum(costs + mismatch, cost_cap)
                np.minimum(costs[:-1], insertion_costs, out=costs[:-1])
                for deletions in (1 << bit for bit in range(band.bit_length())):
                    np.minimum(
                        costs[deletions:],
                        costs[:-deletions] + deletions,
                        out=costs[deletions:],
                    )
            is_active = (costs.min(axis=0) < cost_cap) & ~past_end[-1]
            active = active[is_active]
            cursor = cursor[is_active]
            source_cursor = source_cursor[is_active]
            costs = costs.compress(is_active, axis=1)
        return ends[:-1], source_ends[:-1]
