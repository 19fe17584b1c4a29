"""Partitioned tables that let a job rewrite only the partitions it changes.

The job assigns each row a partition, co-locating rows that change together. It later selects partitions to rewrite by
content rather than by name, so partition boundaries may differ between runs. The partition column is hidden from readers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.operators.versions import is_current
from rooftree.sources.store import Draft

PARTITION_COLUMN = "table_part"
# Partition name prefixes for history tables.
OPEN, CLOSED = "open", "closed"


@dataclass(frozen=True)
class PartitionedTable:
    """A table in a draft. If adopted or written unpartitioned, it is treated as fully affected until it is partitioned."""

    draft: Draft
    name: str

    @property
    def is_parted(self) -> bool:
        """Whether the table exists and all its files are in its own partition directories."""
        table_root = f"{self.draft.store.root}/{self.name}/"
        partition_checks = (
            path.startswith(table_root) and f"/{PARTITION_COLUMN}=" in path
            for path in self._folders()
        )
        return self.name in self.draft and all(partition_checks)

    def parts(self, prefix: str = "") -> set[str]:
        """Return the partition names that start with `prefix`. The prefix is ignored unless `is_parted` is true."""
        names = (
            set(self.draft.partitions(self.name)) if self.name in self.draft else set()
        )
        return (
            {name for name in names if name.startswith(prefix)}
            if self.is_parted
            else names
        )

    def holding(
        self, filter_rows: Callable[[DataFrame], DataFrame], prefix: str = ""
    ) -> set[str]:
        """Return the partitions in `parts(prefix)` where `filter_rows` matches a row, reading only the columns it uses."""
        partitions = self.parts(prefix)
        if not (partitions and self.is_parted):
            return partitions
        return {
            partition
            for (partition,) in filter_rows(self.read(partitions))
            .select(PARTITION_COLUMN)
            .distinct()
            .collect()
        }

    def read(
        self, partitions: Collection[str], fallback_schema: StructType | None = None
    ) -> DataFrame:
        """Read the given partitions, with each row's partition name in `PARTITION_COLUMN`."""
        if not self.is_parted:
            return self.draft.read(self.name, fallback_schema).withColumn(
                PARTITION_COLUMN, F.lit("whole")
            )
        return self._read(
            [path for path in self._folders() if path.rpartition("=")[2] in partitions]
        )

    def replace(self, partitions: Collection[str], rows: DataFrame) -> DataFrame:
        """Replace the data that `read(partitions)` returns with `rows`, and return the rows as stored.

        `rows` must include `PARTITION_COLUMN`.
        """
        existing_paths = set(self._folders())
        self.draft.replace_partitions(
            self.name,
            rows,
            PARTITION_COLUMN,
            partitions if self.is_parted else self.parts(),
        )
        self.draft.narrow(self.name, rows.drop(PARTITION_COLUMN).columns)
        return self._read(
            [path for path in self._folders() if path not in existing_paths]
        )

    def _folders(self) -> list[str]:
        return self.draft.folders(self.name) if self.name in self.draft else []

    def _read(self, paths: list[str]) -> DataFrame:
        file_path = F.col("_metadata.file_path") if paths else F.lit("")
        partition_name = F.substring_index(
            F.substring_index(file_path, f"/{PARTITION_COLUMN}=", -1), "/", 1
        )
        return self.draft.read_folders(self.name, paths).withColumn(
            PARTITION_COLUMN, partition_name
        )


def closed_partition_name(draft: Draft) -> Column:
    """Return the partition name for the closed history versions that this job writes."""
    return F.lit(f"{CLOSED}{draft.number}")


def history_partition_name(draft: Draft) -> Column:
    """Return a partition name that separates current versions from those this job closes, which never change again."""
    return F.when(is_current(), OPEN).otherwise(closed_partition_name(draft))


def cluster_by_key(rows: DataFrame, sort_columns: Collection[str]) -> DataFrame:
    """Range-partition and sort rows so that each file covers one key range, enabling data skipping on key filters."""
    return rows.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def assign_range_partitions(
    rows: DataFrame,
    sort_columns: Collection[str],
    estimated_row_count: int,
    prefix: Column,
) -> DataFrame:
    """Range-partition and sort rows, setting `PARTITION_COLUMN` to `<prefix>-<range index>`.

    Partition count and size both grow with the square root of `estimated_row_count`: 4 partitions for 10,000 rows,
    and about 3,125 for ten billion.
    """
    repartitioned_df = rows.repartitionByRange(
        math.isqrt(estimated_row_count) // 32 + 1, *sort_columns
    )
    return repartitioned_df.withColumn(
        PARTITION_COLUMN, F.concat_ws("-", prefix, F.spark_partition_id())
    ).sortWithinPartitions(PARTITION_COLUMN, *sort_columns)
