"""Deterministic surrogate keys. They depend only on the data, so a retried task assigns the same keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.operators.joins import join_lookup
from rooftree.runtime import materialise, create_local_df
from rooftree.schemas import BIGINT, build_schema

NUM_KEY_BUCKETS = 65_536
_POSITION_BITS = 33


def max_key(table: DataFrame, key: str) -> int:
    """Return the largest key in use, or 0 for an empty table."""
    return table.agg(F.max(key)).first()[0] or 0


def assign_keys(
    df: DataFrame, key: str, natural_key: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign unique surrogate keys greater than `after` to rows that are unique by `natural_key`. Keys may have gaps.

    Rows are hashed into buckets that are numbered independently and interleaved: bucket 7 gets the offsets 7,
    7 + `NUM_KEY_BUCKETS` and so on. This takes one shuffle and no global sort.
    """
    bucketed_df = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*natural_key), F.lit(NUM_KEY_BUCKETS))
    )
    index_in_bucket = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*natural_key))
        .cast("bigint")
        - 1
    )
    return bucketed_df.withColumn(
        key, index_in_bucket * NUM_KEY_BUCKETS + F.col("_lane") + (after + 1)
    ).drop("_lane")


def reuse_or_assign_keys(
    df: DataFrame, existing_df: DataFrame, key: str, natural_key: Sequence[str]
) -> DataFrame:
    """Reuse the surrogate key of each `natural_key` found in `existing_df`, and assign higher keys to new rows."""
    joined_df = join_lookup(df, existing_df.select(*natural_key, key), natural_key)
    new_df = assign_keys(
        joined_df.where(F.isnull(key)).drop(key),
        key,
        natural_key,
        max_key(existing_df, key),
    )
    return joined_df.dropna(subset=key).unionByName(new_df)


def assign_consecutive_keys(
    df: DataFrame, key: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive keys starting at `after` + 1, sorted by `order_by`, which must have no ties.

    Each range partition numbers its own rows, which are then offset by the row count of the preceding
    partitions. The partitioned data is checkpointed so that both steps see the same partitions.
    """
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The id has the partition id in its upper bits and the row's position within the partition in its lower bits.
    position = F.col("_slot")
    numbered_df = materialise(
        partitioned_df.withColumn("_slot", F.monotonically_increasing_id())
    ).withColumns(
        {
            "_range": F.shiftright(position, _POSITION_BITS),
            "_slot": position % (1 << _POSITION_BITS),
        }
    )
    partition_sizes = dict(sorted(numbered_df.groupBy("_range").count().collect()))
    first_keys = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=after + 1)
    )
    offsets = create_local_df(
        df.sparkSession, first_keys, build_schema(_range=BIGINT, _first_key=BIGINT)
    )
    # There is only one offset per partition, so the table is small enough to broadcast.
    keyed_df = numbered_df.join(F.broadcast(offsets), "_range").withColumn(
        key, F.col("_first_key") + position
    )
    return keyed_df.drop("_range", "_slot", "_first_key")
