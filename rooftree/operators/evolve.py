"""Schema evolution for existing rows. Any number of changes runs as a single projection."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rooftree.operators.columns import cast_columns

SchemaChange = Callable[[DataFrame], DataFrame]


class SchemaChangeError(ValueError):
    """Raised when a change is incompatible with the table's schema, which Spark would silently accept."""


def _validate_columns(
    df: DataFrame, has: str | None = None, lacks: str | None = None
) -> DataFrame:
    if has is not None and has not in df.columns:
        raise SchemaChangeError(f"The table has no column {has}")
    if lacks in df.columns:
        raise SchemaChangeError(f"The table already has a column {lacks}")
    return df


def add_column(name: str, data_type: DataType, default: Any = None) -> SchemaChange:
    """Add a column set to `default` in every row."""
    return lambda df: _validate_columns(df, lacks=name).withColumn(
        name, F.lit(default).cast(data_type)
    )


def drop_column(name: str) -> SchemaChange:
    """Drop a column and its values."""
    return lambda df: _validate_columns(df, has=name).drop(name)


def rename_column(old_name: str, new_name: str) -> SchemaChange:
    """Rename a column."""
    return lambda df: _validate_columns(
        df, has=old_name, lacks=new_name
    ).withColumnRenamed(old_name, new_name)


def fill_nulls(name: str, default: Any) -> SchemaChange:
    """Replace nulls with `default`, as needed when making a column non-nullable."""
    return lambda df: _validate_columns(df, has=name).fillna({name: default})


def change_column_type(name: str, data_type: DataType) -> SchemaChange:
    """Cast a column to a new type. Fractions round half away from zero; values that cannot be cast become null."""
    return lambda df: cast_columns(_validate_columns(df, has=name), {name: data_type})


def evolve_schema(df: DataFrame, changes: Iterable[SchemaChange]) -> DataFrame:
    """Apply schema changes in order."""
    for change in changes:
        df = change(df)
    return df
