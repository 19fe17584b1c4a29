"""Unpivot numbered columns and explode numeric ranges into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.text import quoted

RANGE_BLOCK_SIZE = 65_536


def melt(
    df: DataFrame, keep: Sequence[str], value_cols: Sequence[str], value_name: str
) -> DataFrame:
    """Unpivot the string columns in `value_cols` into one row per non-null value."""
    values_sql = ", ".join(map(quoted, value_cols)) or "string(null)"
    melted_df = df.select(
        *keep, F.explode(F.expr(f"array({values_sql})")).alias(value_name)
    )
    return melted_df.where(F.col(value_name).isNotNull())


def unpivot_slots(
    df: DataFrame, keep: Sequence[str], slots: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Unpivot each row into one row per `slot`, numbered from 0.

    Each slot maps output names to its source string columns. Flattened tables only have columns for
    slots that have ever been populated, so a missing column is read as null.
    """
    existing_cols = {name.lower() for name in df.columns}

    def build_struct_sql(index: int, slot: Mapping[str, str]) -> str:
        fields = (
            f"{quoted(source) if source.lower() in existing_cols else 'string(null)'} as {quoted(name)}"
            for name, source in slot.items()
        )
        return f"struct({index} as slot, {', '.join(fields)})"

    structs_sql = ", ".join(
        build_struct_sql(index, slot) for index, slot in enumerate(slots)
    )
    return df.selectExpr(*map(quoted, keep), f"inline(array({structs_sql}))")


def explode_range(df: DataFrame, count: Column, output_col: str) -> DataFrame:
    """Repeat each row `count` times, at least once, with a 1-based index in `output_col`.

    Large ranges are split into blocks and repartitioned across tasks, so they are never held as a single array.
    """
    blocks_df = df.withColumn(
        "_block", F.explode(F.sequence(F.lit(1), count, F.lit(RANGE_BLOCK_SIZE)))
    )
    indices = F.sequence(
        "_block", F.least(count, F.col("_block") + (RANGE_BLOCK_SIZE - 1))
    )
    return (
        blocks_df.repartition(*blocks_df.columns)
        .withColumn(output_col, F.explode(indices))
        .drop("_block")
    )


def explode_flags(df: DataFrame, output_col: str, **conditions: Column) -> DataFrame:
    """Return one row per condition that an input row matches, with the condition's name in `output_col`."""
    matched_labels = F.array(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
    return df.withColumn(output_col, F.explode(matched_labels)).where(
        F.col(output_col).isNotNull()
    )
