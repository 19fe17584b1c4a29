"""Helpers for run timestamps, validity bounds and the feed's '/Date(...)/' format.

Hours, days and labels are computed in UTC regardless of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

END_OF_TIME = datetime(2099, 12, 31, tzinfo=UTC)

# Durations in microseconds.
SECOND = 1_000_000
HOUR = 3600 * SECOND
DAY = 24 * HOUR

WEEKS_PER_YEAR = 52

_WRAPPED_DATE_PATTERN = r"\A/Date\((-?[0-9]+)(?:[+-][0-9]+)?\)/\z"
# Bounds of the years 1 to 9999, in epoch milliseconds.
_MIN_EPOCH_MILLIS = -62_135_596_800_000
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def end_of_time() -> Column:
    """Return the sentinel `valid_to` value for an open-ended version."""
    return F.lit(END_OF_TIME)


def as_utc(timestamp: datetime | None) -> datetime | None:
    """Convert a collected timestamp, which PySpark returns in the system's local time, to timezone-aware UTC."""
    return timestamp and timestamp.astimezone(UTC)


def micros_to_units(micros: Column, unit: int) -> Column:
    """Convert microseconds to whole time units, rounding down."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def units_between(start: Column | str, end: Column | str, unit: int) -> Column:
    """Return the number of whole time units from `start` to `end`, rounded down."""
    return micros_to_units(F.unix_micros(end) - F.unix_micros(start), unit)


def floor_time(timestamp: Column | str, unit: int) -> Column:
    """Truncate a timestamp to the `SECOND`, `HOUR` or `DAY`."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        micros_to_units(F.unix_micros(timestamp), DAY).cast("int")
    )


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing a timestamp."""
    return F.trunc(utc_date(timestamp), "week")


def run_label(timestamp: Column | str) -> Column:
    """A run time as a folder name, such as '2024-07-01 00_05_07'."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.translate(utc_ntz.cast("string"), ":", "_")


def extract_date_payload(text: Column | str) -> Column:
    """Extract the substring between the first '(' and the next ')', as in '/Date(...)/', or null if there is none."""
    pattern = r"\(([^)]*)\)"
    return F.when(
        F.regexp_like(text, F.lit(pattern)), F.regexp_extract(text, pattern, 1)
    )


def decode_wrapped_date(text: Column | str) -> Column:
    """Parse '/Date(milliseconds)/' as a timestamp, ignoring any UTC offset. Return null for invalid input."""
    millis = F.regexp_extract(text, _WRAPPED_DATE_PATTERN, 1).try_cast("bigint")
    return F.when(
        millis.between(_MIN_EPOCH_MILLIS, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis)
    )
