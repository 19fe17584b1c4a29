"""Column expressions shared by all operators on document tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitise_text(text_col: str) -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 bytes with replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(text_col).cast("string")), F.lit(""))


def digest(content: Column) -> Column:
    """Return the SHA-256 of a string or binary column, truncated to 128 bits."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def row_key(doc_id: Column, text_digest: Column) -> Column:
    """Build a non-null key that distributes duplicate texts evenly and is equal only for the same id and text."""
    return digest(
        F.concat(
            text_digest, F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
        )
    )
