"""Helpers for selecting, adding and casting columns."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rooftree.functions.text import quoted
from rooftree.functions.values import cast_for_storage, needs_conversion
from rooftree.schemas import get_column_types


def select_columns(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Select columns by exact name, using a single JVM call rather than several per column."""
    return df.selectExpr(*map(quoted, column_names))


def columns_matching(column_names: Iterable[str], pattern: str) -> list[str]:
    """Return the column names that fully match a regular expression, ignoring case."""
    return [name for name in column_names if re.fullmatch(pattern, name, re.IGNORECASE)]


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed documents, so that they are evaluated only once per row.

    With a plain `withColumn`, predicate pushdown copies the expression into every filter that references
    the column. Filters on the output of a generator such as `explode` are not pushed down.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, F.explode(F.array(expr)))
    return df


def cast_columns(df: DataFrame, target_types: Mapping[str, DataType]) -> DataFrame:
    """Cast columns to their storage types. Fractions are rounded; NaN, invalid and out-of-range values become null."""
    source_types = get_column_types(df.schema)
    return df.withColumns(
        {
            name: cast_for_storage(F.col(quoted(name)), source_types[name], target_type)
            for name, target_type in target_types.items()
            if needs_conversion(source_types[name], target_type)
        }
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the columns of `schema` cast to their types. Missing ones are filled with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *map(quoted, keep),
        *(
            f"cast({quoted(name) if name in existing_cols else 'null'} as {data_type.simpleString()}) as {quoted(name)}"
            for name, data_type in get_column_types(schema).items()
        ),
    )
