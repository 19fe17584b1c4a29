"""Merge byte spans and remove them from a chunk of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rooftree.llm.ragged import RaggedArray, lengths_to_offsets


class Spans(NamedTuple):
    """Half-open spans `[start, stop)`, each relative to the text whose index is given in `owners`."""

    owners: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def merged(self) -> Spans:
        """Merge overlapping or adjacent spans. The result is sorted by text, then start."""
        order = np.lexsort((self.starts, self.owners))
        text_indices = self.owners[order].astype(np.int64)
        starts = (text_indices << 32) + self.starts[order]
        max_stops = np.maximum.accumulate((text_indices << 32) + self.stops[order])
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = starts[1:] > max_stops[:-1]
        return Spans(
            text_indices[is_boundary[:-1]],
            starts[is_boundary[:-1]] & 0xFFFFFFFF,
            max_stops[is_boundary[1:]] & 0xFFFFFFFF,
        )

    def whole_characters(self, texts: RaggedArray) -> Spans:
        """Expand each span to UTF-8 character boundaries, then merge the spans."""
        data = np.append(texts.values, np.uint8(0))
        text_offsets = texts.offsets[self.owners]
        starts, stops = self.starts, self.stops
        for _ in range(3):
            starts = starts - (data[text_offsets + starts] & 0xC0 == 0x80)
            stops = stops + (data[text_offsets + stops] & 0xC0 == 0x80)
        return Spans(self.owners, starts, stops).merged()

    def offsets(self, text_count: int) -> np.ndarray:
        """Return the offsets that group the spans by text. The spans must already be merged."""
        return self.owners.searchsorted(np.arange(text_count + 1))

    def cut_from(self, texts: RaggedArray) -> RaggedArray:
        """Return the texts with the spans removed. The spans must already be merged."""
        boundaries = (
            texts.offsets[self.owners] + np.stack([self.starts, self.stops])
        ).ravel("F")
        lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_lengths = RaggedArray(
            self.stops - self.starts, self.offsets(len(texts))
        ).sums()
        return RaggedArray(
            texts.values[keep_mask], lengths_to_offsets(texts.lengths - removed_lengths)
        )

    def to_list(self, text_count: int) -> pa.Array:
        """Convert to one Arrow list of (`start`, `stop`) structs per text. The spans must already be merged."""
        spans = pa.StructArray.from_arrays([self.starts, self.stops], ["start", "stop"])
        return pa.ListArray.from_arrays(self.offsets(text_count), spans)
