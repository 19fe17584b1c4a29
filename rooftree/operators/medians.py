"""Exact medians for groups of any size.

Spark's built-in `median` buffers all of a group's values in the memory of a single task. This module
counts each distinct value first, then locates the median using the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.operators.ordered import OrderedGroups, group_aggregate, running_sum
from rooftree.runtime import materialise


def summarise(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each key's `row_count`, plus the `value_count`, `mean` and `median` of its non-null values.

    For an even number of values, the median is the mean of the middle two.
    """
    return summarise_counts(df.groupBy(*keys, value_col).count(), keys, value_col)


def summarise_counts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `summarise` statistics from input pre-aggregated to one `count` per key and value."""
    numeric_value = F.col(value_col).cast("double")
    weight = F.when(numeric_value.isNotNull(), F.col("count")).otherwise(0)
    groups = OrderedGroups.of(materialise(counts_df), keys, [value_col])
    cumulative_df = groups.scan(
        so_far=running_sum(weight), total=group_aggregate(F.sum, weight)
    ).frame()
    contains_midpoint = F.col("total").between(
        2 * (F.col("so_far") - weight), 2 * F.col("so_far")
    )
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("row_count"),
        F.sum(weight).alias("value_count"),
        F.try_divide(F.sum(numeric_value * weight), F.sum(weight)).alias("mean"),
        F.avg(F.when(contains_midpoint, numeric_value)).alias("median"),
    )
