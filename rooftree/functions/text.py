"""Free-text cleaning functions. Null input always produces null output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def trim_whitespace(text: Column | str) -> Column:
    """Strip Unicode whitespace, non-breaking spaces and the separators U+001C to U+001F from both ends."""
    # The lookbehind ensures each interior whitespace run is tried only once, so matching stays linear on long strings.
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|{_WHITESPACE_PATTERN}(?<!{_WHITESPACE_PATTERN}{{2}}){_WHITESPACE_PATTERN}*+\z",
        "",
    )


def fix_inner_quotes(text: Column | str) -> Column:
    """Replace a double quote between two word characters with an apostrophe."""
    return F.regexp_replace(
        text, rf'({_WORD_CHAR_PATTERN})"(?={_WORD_CHAR_PATTERN})', "$1'"
    )


def placeholder_to_null(text: Column | str, placeholder: str = "-") -> Column:
    """Replace strings that equal the placeholder with null."""
    return F.nullif(text, F.lit(placeholder))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return placeholder_to_null(text, "")


def strip_non_ascii(text: Column | str) -> Column:
    """Remove all non-ASCII characters."""
    return F.regexp_replace(text, r"[^\p{ASCII}]+", "")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
