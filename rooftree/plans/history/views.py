"""Views over the listing history. None of them assumes that the history is consistent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.times import HOUR, as_utc, end_of_time, units_between
from rooftree.operators.dedup import first_per_key
from rooftree.operators.intervals import as_of_join
from rooftree.operators.ordered import (
    OrderedGroups,
    preceding_max,
    group_first,
    group_size,
    position,
    lag_value,
)
from rooftree.operators.versions import is_current

LISTING_KEY = "id_listing_tm"
VERSION_KEY = "id_rental_listing"
RENT_COLUMN = "rent_per_week"
VERSION_ORDER = ["valid_from", VERSION_KEY]


def live_listings(history: DataFrame) -> DataFrame:
    """Return the latest current row of each listing that has one."""
    return first_per_key(
        history.where(is_current()), [LISTING_KEY], [F.desc(VERSION_KEY)]
    )


def get_first_versions(history: DataFrame) -> DataFrame:
    """Return the earliest version of each listing."""
    return first_per_key(history, [LISTING_KEY], VERSION_ORDER)


def get_valid_from_range(history: DataFrame) -> tuple[datetime | None, datetime | None]:
    """Return the minimum and maximum `valid_from`."""
    earliest, latest = history.agg(F.min("valid_from"), F.max("valid_from")).first()
    return as_utc(earliest), as_utc(latest)


def max_valid_from(history: DataFrame) -> Column:
    """Return the maximum `valid_from` as a literal, for use as the history's current time."""
    return F.lit(get_valid_from_range(history)[1]).cast("timestamp")


def group_versions_by_listing(history: DataFrame) -> OrderedGroups:
    """Group versions by listing, sorted by `VERSION_ORDER`."""
    return OrderedGroups.of(history, [LISTING_KEY], VERSION_ORDER)


def number_versions(history: DataFrame) -> DataFrame:
    """Return each version's keys, sequence number, version count, previous version id and validity interval."""
    numbered = group_versions_by_listing(
        history.select(VERSION_KEY, LISTING_KEY, "valid_from", "valid_to")
    ).scan(
        version_no=position(),
        version_count=group_size(),
        previous_id=lag_value(VERSION_KEY),
    )
    return numbered.frame().selectExpr(
        VERSION_KEY,
        LISTING_KEY,
        "int(version_no) as version_no",
        "int(version_count) as version_count",
        "previous_id",
        "valid_from",
        "valid_to",
    )


def join_versions_as_of(
    events: DataFrame, history: DataFrame, timestamp_column: str, columns: Sequence[str]
) -> DataFrame:
    """Add the `version_id` and `columns` of the listing version that is valid at each event's timestamp.

    If versions overlap, the latest is used. If no version is valid, the added columns are null.
    """
    return as_of_join(
        events,
        history.withColumnRenamed(VERSION_KEY, "version_id"),
        [LISTING_KEY],
        at=F.unix_micros(timestamp_column),
        start=F.unix_micros("valid_from"),
        end=F.unix_micros("valid_to"),
        values=["version_id", *columns],
    )


def get_market_periods(history: DataFrame) -> DataFrame:
    """Merge each listing's overlapping or adjacent versions into continuous periods on the market."""
    nonempty_versions = history.where("valid_to > valid_from").select(
        LISTING_KEY, *VERSION_ORDER, "valid_to", RENT_COLUMN
    )
    end_values = F.struct(
        F.greatest("valid_to", "listed_until").alias("until"), RENT_COLUMN
    )
    periods = (
        group_versions_by_listing(nonempty_versions)
        .scan(listed_until=preceding_max("valid_to"))
        .stretches(F.col("valid_from") <= F.col("listed_until"), end_values)
        .scan(spell_no=position())
    )
    period_end = F.col("stretch_end.until")
    return periods.frame().select(
        LISTING_KEY,
        F.col("spell_no").cast("int"),
        F.col("valid_from").alias("started_at"),
        F.when(period_end < end_of_time(), period_end).alias("ended_at"),
        F.col("stretch_rows").alias("versions"),
        F.col(RENT_COLUMN).alias("first_rent"),
        F.col("stretch_end")[RENT_COLUMN].alias("last_rent"),
        units_between("listed_until", "valid_from", HOUR).alias("hours_away"),
    )


def get_rent_changes(history: DataFrame) -> DataFrame:
    """Return every rent change of each listing, with how long the previous rent was in effect."""
    rent = F.col(RENT_COLUMN)
    priced = history.where(rent > 0).select(LISTING_KEY, *VERSION_ORDER, rent)
    changes = (
        group_versions_by_listing(priced)
        .scan(old_rent=lag_value(rent))
        .where(~rent.eqNullSafe(F.col("old_rent")))
        .scan(
            price_no=position(),
            old_since=lag_value("valid_from"),
            first_rent=group_first(rent),
        )
        .where(F.col("price_no") > 1)
    )
    return changes.frame().select(
        LISTING_KEY,
        (F.col("price_no") - 1).cast("int").alias("change_no"),
        F.col("valid_from").alias("changed_at"),
        "old_rent",
        rent.alias("new_rent"),
        units_between("old_since", "valid_from", HOUR).alias("hours_at_old_rent"),
        (rent / F.col("first_rent")).alias("ratio_to_first"),
    )
