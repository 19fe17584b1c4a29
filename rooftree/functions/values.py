"""Casting and comparison helpers for columns of any type."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rooftree.functions.text import quoted

_FLOAT_TYPES = (DoubleType, FloatType)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however many times `func` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def needs_conversion(source_type: DataType, target_type: DataType) -> bool:
    """Check whether `cast_for_storage` can change any value when casting between these types."""
    return source_type != target_type or isinstance(source_type, _FLOAT_TYPES)


def cast_for_storage(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a source value to its storage type.

    Fractional values cast to an integer type are rounded half away from zero, whereas a plain cast would truncate.
    NaN, malformed and overflowing values become null.
    """
    if isinstance(source_type, _FLOAT_TYPES):
        value = F.nanvl(value, F.lit(None))
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        value = F.round(value)
    return (
        value
        if source_type == target_type
        else value.try_cast(target_type.simpleString())
    )


def _canonical_sql(field: StructField) -> str:
    """Build SQL that normalises a column so that its string forms are equal if and only if its values are."""
    name = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        return f"unix_micros({name})"
    if isinstance(field.dataType, TimestampNTZType):
        return f"string({name})"
    # Adding zero normalises -0.0 to 0.0.
    return f"{name} + 0" if isinstance(field.dataType, _FLOAT_TYPES) else name


def to_canonical_strings(schema: StructType, columns: Sequence[str]) -> Column:
    """Serialise columns of any type to an array of strings that are equal if and only if the values are."""
    elements_sql = ", ".join(
        f"string({_canonical_sql(schema[name])})" for name in columns
    )
    return F.expr(f"array({elements_sql})")


def row_digest(schema: StructType, columns: Sequence[str]) -> Column:
    """Compute a SHA-256 hash of the columns, so wide rows can be compared without shuffling them.

    Null equals null and NaN equals NaN. Each value is hashed with its position, so ('a', null)
    and (null, 'a') differ.
    """
    fields_sql = ", ".join(
        f"'{position}', {_canonical_sql(schema[name])}"
        for position, name in enumerate(columns)
    )
    return F.expr(f"unhex(sha2(to_json(named_struct({fields_sql})), 256))")
