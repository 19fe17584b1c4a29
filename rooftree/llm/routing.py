"""Shuffle billions of small entries as packed arrays, since per-row overhead would far exceed the size of an entry.

An entry is a few integers, partitioned into groups by the high bits of the first one. A sender emits one row per
destination group. To keep these rows few and large on any cluster, no sender writes to more than `fan_out` groups.
With more groups than that, the shuffle takes several hops, each of which sets one base-`fan_out` digit of the group ID.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rooftree.llm.ragged import RaggedArray, run_offsets
from rooftree.llm.tasks import Columns, map_groups

FAN_OUT = 1024
# The number of low bits in an entry's first integer that are ignored for partitioning.
LOW_BITS = 30
PACKED_BATCH_SCHEMA = "group long, entries binary"

EntryTransform = Callable[[np.ndarray, int], np.ndarray]


@dataclass(frozen=True)
class PairPartitioner:
    """Partitions integer pairs into `groups` groups."""

    groups: int
    fan_out: int = FAN_OUT

    @property
    def _strides(self) -> list[int]:
        """The place value of the group ID digit that each hop sets."""
        strides = [1]
        while strides[0] * self.fan_out < self.groups:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def send(self, pairs: np.ndarray, sender: int, hop: int = 0) -> Columns:
        """Pack pairs into `PACKED_BATCH_SCHEMA` rows for one hop.

        Group ID digits that are not yet set come from `sender`, so senders should differ to avoid skew.
        """
        stride = self._strides[hop]
        buckets = ((pairs[:, 0] >> LOW_BITS) % self.groups // stride).astype(
            np.min_scalar_type(self.groups)
        )
        order = buckets.argsort(kind="stable")
        offsets = run_offsets(buckets[order])
        return {
            "group": buckets[order[offsets[:-1]]].astype(np.int64) * stride
            + sender % stride,
            "entries": RaggedArray(
                pairs.take(order, axis=0).ravel(), 2 * offsets
            ).to_binary(),
        }

    def receive(
        self,
        packed_df: DataFrame,
        func: Callable[[np.ndarray, int], Columns],
        hop_transform: EntryTransform | None = None,
    ) -> DataFrame:
        """Finish the shuffle and apply `func` to each group's pairs and ID, producing `PACKED_BATCH_SCHEMA` rows.

        If given, `hop_transform` is applied at each intermediate hop.
        """
        for hop in range(1, len(self._strides)):
            packed_df = map_groups(
                packed_df,
                "group",
                partial(_apply_to_groups, partial(self._relay, hop_transform, hop)),
                PACKED_BATCH_SCHEMA,
            )
        return map_groups(
            packed_df, "group", partial(_apply_to_groups, func), PACKED_BATCH_SCHEMA
        )

    def _relay(
        self,
        transform: EntryTransform | None,
        hop: int,
        pairs: np.ndarray,
        group_id: int,
    ) -> Columns:
        return self.send(
            transform(pairs, min(group_id, self.groups - 1)) if transform else pairs,
            group_id,
            hop,
        )


def unpack_entries(
    batch: pa.RecordBatch, width: int, column: str = "entries"
) -> np.ndarray:
    """Unpack a binary column into a 2D array with `width` integers per entry."""
    return RaggedArray.from_binary(batch[column], np.int64).values.reshape(-1, width)


def _apply_to_groups(
    func: Callable[[np.ndarray, int], Columns], groups: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    return (
        func(unpack_entries(group, 2), group["group"][0].as_py()) for group in groups
    )
