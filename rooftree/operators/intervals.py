"""Point-in-time joins against intervals that may overlap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.operators.joins import join_lookup
from rooftree.operators.ordered import OrderedGroups, find_skewed_keys, preceding_max

MAX_INTERVALS_COMPARED = 256
# Added to timestamps to make them positive, so that their bit patterns sort in numeric order.
_TIME_OFFSET = 1 << 62


def as_of_join(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    start: Column,
    end: Column,
    values: Sequence[str],
    max_compared: int = MAX_INTERVALS_COMPARED,
) -> DataFrame:
    """Add to each row the `values` of its key's interval with `start` <= `at` < `end`, or nulls if none matches.

    Timestamps are integers. If several intervals match, the one with the greatest `values` is used, so
    the first value column acts as the priority. Keys with at most `max_compared` intervals use a range
    join; skewed keys with more use an interval tree, whose cost grows linearly.
    """
    timestamped_df = df.withColumn("_at", at.cast("bigint"))
    query_points = timestamped_df.select(*keys, "_at").distinct()
    valid_intervals = intervals.select(
        *keys,
        start.cast("bigint").alias("_start"),
        end.cast("bigint").alias("_end"),
        F.struct(*values).alias("_found"),
    ).where(F.col("_start") < F.col("_end"))

    skewed_keys = find_skewed_keys(valid_intervals, keys, max_compared)
    if skewed_keys.isEmpty():
        candidates = _match_by_range_join(query_points, valid_intervals, keys)
    else:
        range_matches = _match_by_range_join(
            query_points,
            join_lookup(valid_intervals, skewed_keys, keys, "left_anti"),
            keys,
        )
        candidates = range_matches.unionByName(
            _match_by_interval_tree(
                query_points,
                join_lookup(valid_intervals, skewed_keys, keys, "left_semi"),
                keys,
            )
        )
    best_matches = candidates.groupBy(*keys, "_at").agg(F.max("_found").alias("_found"))
    return (
        join_lookup(timestamped_df, best_matches, [*keys, "_at"])
        .select("*", "_found.*")
        .drop("_at", "_found")
    )


def _match_by_range_join(
    query_points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    in_interval = (F.col("_start") <= F.col("_at")) & (F.col("_at") < F.col("_end"))
    return (
        join_lookup(query_points, intervals, keys, "inner")
        .where(in_interval)
        .select(*keys, "_at", "_found")
    )


def _match_by_interval_tree(
    query_points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Match query points against a centred interval tree using a single sort.

    An interval's level is the highest bit in which its first and last timestamps differ. That bit splits
    the interval in two: one half runs from the first timestamp to the end of an even block at that
    level, the other from the start of the next (odd) block to the last timestamp. When even blocks are
    scanned forwards and odd blocks backwards, a half covers every point after it in its block, so the best
    match is a running maximum. Each point is looked up once per level in use, at most 63 times.
    """
    first_time = F.col("_start") + _TIME_OFFSET
    last_time = F.col("_end") + (_TIME_OFFSET - 1)
    level = F.length(F.bin(first_time.bitwiseXOR(last_time))) - 1
    endpoints = intervals.select(
        *keys,
        "_found",
        level.alias("_level"),
        F.explode(F.array(first_time, last_time)).alias("_time"),
    )
    lookups = join_lookup(
        query_points, endpoints.select(*keys, "_level").distinct(), keys, "inner"
    )
    events = (
        endpoints.groupBy(*keys, "_level", "_time")
        .agg(F.max("_found").alias("_found"))
        .unionByName(
            lookups.withColumn("_time", F.col("_at") + _TIME_OFFSET),
            allowMissingColumns=True,
        )
        .withColumn("_block", F.expr("shiftright(_time, _level)"))
        .withColumn(
            "_step",
            F.when(F.col("_block") % 2 == 0, F.col("_time")).otherwise(-F.col("_time")),
        )
        .withColumn("_is_lookup", F.col("_found").isNull())
    )
    ordered_events = OrderedGroups.of(
        events, [*keys, "_level", "_block"], ["_step", "_is_lookup"]
    )
    matches = (
        ordered_events.scan(_best=preceding_max("_found")).frame().where("_is_lookup")
    )
    return matches.select(*keys, "_at", F.col("_best").alias("_found"))
