"""Parsing, formatting and validation of numeric values from source data."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.values import let


def is_integer_string(text: Column) -> Column:
    """Check whether a string is an optional sign followed by 1 to 18 digits, which always fits in a bigint."""
    return text.rlike(r"\A[+-]?[0-9]{1,18}\z")


def is_plain_decimal(text: Column) -> Column:
    """Check whether a string is an optional sign followed by digits with at most one decimal point.

    A cast is too lenient for this check: it also accepts '5d', 'NaN' and padded strings.
    """
    return text.rlike(r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z")


def parse_plain_decimal(text: Column) -> Column:
    """Parse a plain decimal string as a double. Return null for anything else."""
    return F.when(is_plain_decimal(text), text.try_cast("double"))


def format_shortest_decimal(number: Column) -> Column:
    """Format a double as the shortest plain decimal string that round-trips, e.g. '12', '12.5' or '0.00001'."""

    def to_plain_notation(scientific: Column) -> Column:
        digits = F.rtrim(
            F.translate(F.substring_index(scientific, "e", 1), "-.", ""), F.lit("0")
        )
        point_pos = F.substring_index(scientific, "e", -1).cast("int") + 1
        unsigned = (
            F.when(
                point_pos <= 0,
                F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits),
            )
            .when(point_pos >= F.length(digits), F.rpad(digits, point_pos, "0"))
            .otherwise(F.overlay(digits, F.lit("."), point_pos + 1, 0))
        )
        return F.concat_ws("", F.when(number < 0, "-"), unsigned)

    # 17 significant digits are always enough to round-trip a double.
    candidates = [
        F.format_string(f"%.{precision}e", number) for precision in (0, 14, 15, 16)
    ]
    shortest = F.coalesce(
        *(F.when(text.cast("double") == number, text) for text in candidates)
    )
    return F.when(is_finite(number), let(shortest, to_plain_notation)).otherwise(
        number.cast("string")
    )


def extract_dollar_amount(text: Column) -> Column:
    """Extract the amount directly after the first '$' (the lower bound of a range), or null if there is none."""
    digits = F.regexp_extract(text, r"\A[^$]*+\$([0-9,]+)", 1)
    return F.translate(digits, ",", "").try_cast("double")


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number.cast("double")) < math.inf


def positive_or_null(number: Column) -> Column:
    """Return the number if it is finite and positive, else null."""
    return F.when((number > 0) & is_finite(number), number)
