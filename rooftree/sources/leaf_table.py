"""Store flattened documents with a typed column for every leaf field, regardless of the number of fields.

Tables with ten thousand columns perform poorly, and one long array can flatten to that many. Leaf fields are therefore
vertically partitioned into *column groups*: a main table and overflow tables `<name>_2`, `<name>_3`, etc. that share
its key. An overflow table stores only rows that have one of its fields. High-index array elements always go to overflow
tables, reserving the main table for regular fields. A leaf field never moves to another group.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from rooftree.operators.columns import columns_matching
from rooftree.operators.flatten import (
    discover_columns,
    leaf_of,
    filter_leaves,
    pivot_leaves,
)
from rooftree.runtime import run_in_parallel
from rooftree.sources.store import Draft, Release

GROUP_LEAVES = 1000
MAIN_LIST_SLOTS = 32


@dataclass(frozen=True)
class LeafTable:
    """The column group tables for one set of documents. `key` uniquely identifies a row and includes `partition_by`."""

    name: str
    key: Sequence[str]
    partition_by: Sequence[str] = ()

    def groups(self, release: Release) -> list[str]:
        """Return the column group table names, starting with the main table."""
        return list(takewhile(release.__contains__, map(self._group_name, count())))

    def append(
        self, draft: Draft, leaves_df: DataFrame, declared_types: Mapping[str, DataType]
    ) -> None:
        """Append rows that have a `leaves` column. New fields and types add columns without rewriting existing files.

        Fields in `declared_types` are stored in the main table with those types, regardless of the data.
        """
        self._write(draft, leaves_df, declared_types, keep_empty=False)

    def replace(
        self, draft: Draft, leaves_df: DataFrame, declared_types: Mapping[str, DataType]
    ) -> None:
        """Overwrite all column groups with these rows, creating columns even for all-null leaf fields."""
        draft.restore(self.groups(draft), draft.store.release(0))
        self._write(draft, leaves_df, declared_types, keep_empty=True)

    def read(self, release: Release, leaf_pattern: str = "(?s).*") -> DataFrame:
        """Read the main table and left join each overflow table that has a field matching `leaf_pattern`."""
        df = release.read(self.name)
        for group in self.groups(release)[1:]:
            if columns_matching(
                map(leaf_of, release.schema(group).names[len(self.key) :]), leaf_pattern
            ):
                df = df.join(release.read(group), list(self.key), "left")
        return df

    def _group_name(self, group_index: int) -> str:
        return f"{self.name}_{group_index + 1}" if group_index else self.name

    def _write(
        self,
        draft: Draft,
        leaves_df: DataFrame,
        declared_types: Mapping[str, DataType],
        keep_empty: bool,
    ) -> None:
        input_columns = set(leaves_df.columns)
        schemas = map(draft.schema, self.groups(draft))
        existing_groups = [
            {
                field.name: field.dataType
                for field in schema
                if field.name not in input_columns
            }
            for schema in schemas
        ]
        known_types = {
            **declared_types,
            **{
                name: data_type
                for group in existing_groups
                for name, data_type in group.items()
            },
        }
        column_types = discover_columns(leaves_df, known_types, keep_empty=keep_empty)
        groups = [set(map(leaf_of, group)) for group in existing_groups] or [
            set(declared_types)
        ]
        _assign_leaves_to_groups(
            set(map(leaf_of, column_types)).difference(*groups), groups
        )

        def write_group(group_index: int) -> None:
            group_types = {
                name: data_type
                for name, data_type in column_types.items()
                if leaf_of(name) in groups[group_index]
            }
            group_df = (
                filter_leaves(
                    leaves_df.select(*self.key, "leaves"), groups[group_index]
                )
                if group_index
                else leaves_df
            )
            if not (group_index and group_df.isEmpty()):
                draft.append(
                    self._group_name(group_index),
                    pivot_leaves(group_df, group_types),
                    self.partition_by,
                )

        run_in_parallel(
            draft.store.spark,
            *(partial(write_group, group_index) for group_index in range(len(groups))),
        )


def _assign_leaves_to_groups(new_leaves: set[str], groups: list[set[str]]) -> None:
    """Assign new leaf fields to `groups` in place.

    Fields go to the main group unless it is full or their array index is `MAIN_LIST_SLOTS` or higher.
    The rest go to the last overflow group, with new groups created as needed.
    """

    def get_max_array_index(leaf: str) -> int:
        return max(map(int, re.findall(r"(?<=_)[0-9]{1,18}(?![^_])", leaf)), default=0)

    for leaf in sorted(new_leaves, key=lambda leaf: (get_max_array_index(leaf), leaf)):
        if (
            get_max_array_index(leaf) < MAIN_LIST_SLOTS
            and len(groups[0]) < GROUP_LEAVES
        ):
            groups[0].add(leaf)
        elif len(groups) > 1 and len(groups[-1]) < GROUP_LEAVES:
            groups[-1].add(leaf)
        else:
            groups.append({leaf})
