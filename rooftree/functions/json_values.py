"""Strictly typed accessors for JSON stored as a variant.

A field of the wrong type is read as null without affecting other fields. Types are not coerced: the string '3'
is not a number, and the number 3 is not a string.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rooftree.functions.values import let

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_document(text: Column | str, spark: SparkSession | None = None) -> Column:
    """Parse a string containing exactly one JSON object or array into a variant. Return null for anything else.

    If an object has duplicate keys, the last value is used. Spark only supports this through a session config,
    which this function enables on `spark` (by default, the active session).
    """
    (spark or SparkSession.active()).conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    # The parser ignores trailing content after the first value. To detect it, wrap the input in an array and require
    # the next element to be a sentinel that the input cannot contain: its own hash.
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    return F.when(F.regexp_like(text, F.lit(r"\A\s*+[\[{]")), let(wrapped, unwrap))


def is_object(value: Column) -> Column:
    """Check whether a variant is a JSON object."""
    return value.try_cast("struct<>").isNotNull()


def json_kind(type_name: Column) -> Column:
    """Map a `schema_of_variant` result to 'string', 'number', 'boolean' or 'null'. Arrays and objects map to null."""
    return (
        F.when(type_name == "STRING", "string")
        .when(
            type_name.isin("BIGINT", "DOUBLE") | type_name.startswith("DECIMAL"),
            "number",
        )
        .when(type_name == "BOOLEAN", "boolean")
        .when(type_name == "VOID", "null")
    )


def _get_field(document: Column | str, path: str) -> Column:
    return F.try_variant_get(document, f"$.{path}", "variant")


def cast_if_type(value: Column, type_name: str) -> Column:
    """Cast a variant to `type_name` ('BIGINT', 'STRING' or 'BOOLEAN') if it holds that type, else return null."""
    return F.when(F.schema_of_variant(value) == type_name, value.try_cast(type_name))


def _get_typed_field(document: Column | str, path: str, type_name: str) -> Column:
    return cast_if_type(_get_field(document, path), type_name)


def integer_field(document: Column | str, path: str) -> Column:
    """Return the integer at a dotted path."""
    return _get_typed_field(document, path, "BIGINT")


def number_field(document: Column | str, path: str) -> Column:
    """Return the number at a dotted path as a double."""
    value = _get_field(document, path)
    return F.when(
        json_kind(F.schema_of_variant(value)) == "number", value.try_cast("double")
    )


def text_field(document: Column | str, path: str) -> Column:
    """Return the string at a dotted path."""
    return _get_typed_field(document, path, "STRING")


def boolean_field(document: Column | str, path: str) -> Column:
    """Return the boolean at a dotted path."""
    return _get_typed_field(document, path, "BOOLEAN")


def get_array_field(document: Column | str, path: str) -> Column:
    """Return the JSON array at a dotted path as an array of variants."""
    return F.try_variant_get(document, f"$.{path}", "array<variant>")
