"""Helpers for conversation tables, which have one row per turn: `conv_id`, `turn`, `role` and `text`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.llm.documents import digest, sanitise_text
from rooftree.operators.dedup import number_duplicates
from rooftree.operators.joins import join_lookup
from rooftree.operators.ordered import (
    DEFAULT_MAX_ROWS,
    MAX_ROWS_SETTING,
    OrderedGroups,
    find_skewed_keys,
)
from rooftree.runtime import written


def normalise_turns(turns: DataFrame) -> DataFrame:
    """Select the four turn columns, fill null roles and texts with "", and add `content`, a digest of role and text."""
    normalised = turns.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        sanitise_text("role").alias("role"),
        sanitise_text("text").alias("text"),
    )
    return normalised.withColumn(
        "content", digest(F.concat_ws(":", F.length("role"), "role", "text"))
    )


def apply_in_turn_order(
    turns: DataFrame,
    tie_breakers: Sequence[str],
    compute: Callable[[OrderedGroups], DataFrame],
) -> DataFrame:
    """Apply `compute` to each conversation's rows, ordered by `turn` (nulls first) and then by `tie_breakers`.

    `tie_breakers` must distinguish non-identical rows. Conversations too long for one task are processed separately and
    range-partitioned, even if they consist of duplicates of one row, so only they incur the extra shuffles.
    """
    key_cols = ["conv_id"]
    order_cols = ["turn", *tie_breakers]
    skewed_keys = find_skewed_keys(
        turns,
        key_cols,
        int(turns.sparkSession.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS))),
    )
    if skewed_keys.isEmpty():
        return compute(OrderedGroups.bounded(turns, key_cols, order_cols))
    skewed_keys = written(skewed_keys)
    regular_turns, skewed_turns = (
        join_lookup(turns, skewed_keys, key_cols, how)
        for how in ("left_anti", "left_semi")
    )
    regular_result = compute(OrderedGroups.bounded(regular_turns, key_cols, order_cols))
    skewed_result = compute(
        OrderedGroups.of(
            written(number_duplicates(skewed_turns, "copy_no")),
            key_cols,
            [*order_cols, "copy_no"],
        )
    )
    return regular_result.union(skewed_result.select(regular_result.columns))
