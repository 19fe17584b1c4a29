"""Detect and repair integrity violations in the listing history.

`repair`, `compact` and `close_lapsed` return the full history with all its columns; `rewrite_history`
applies one of them and publishes the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.times import end_of_time
from rooftree.functions.values import row_digest
from rooftree.operators.ordered import (
    OrderedGroups,
    preceding_max,
    lead_value,
    group_aggregate,
    lag_value,
)
from rooftree.operators.reshape import explode_flags
from rooftree.operators.versions import close_current_versions, is_current
from rooftree.plans.history.views import (
    LISTING_KEY,
    VERSION_KEY,
    VERSION_ORDER,
    max_valid_from,
    group_versions_by_listing,
)
from rooftree.plans.warehouse.ledger import HISTORY_TABLE
from rooftree.schemas import LISTING_ATTRIBUTES
from rooftree.sources.store import TableStore


def find_defects(history: DataFrame) -> DataFrame:
    """Return one row for each SCD Type 2 invariant that a version violates."""
    start = F.col("valid_from")
    end = F.col("valid_to")
    has_duration = F.col("lasts")
    intervals = history.select(
        VERSION_KEY, LISTING_KEY, "is_current", start, end, (start < end).alias("lasts")
    )
    # Zero-length and inverted intervals sort first, so the lead of a positive-length interval skips them.
    windowed = OrderedGroups.of(
        intervals, [LISTING_KEY], ["lasts", *VERSION_ORDER]
    ).scan(
        newest_current=group_aggregate(F.max, F.when(is_current(), F.col(VERSION_KEY))),
        covered_until=preceding_max(F.when(has_duration, end)),
        next_start=lead_value(start),
    )
    defects = explode_flags(
        windowed.frame(),
        "defect",
        extra_current=is_current() & (F.col(VERSION_KEY) < F.col("newest_current")),
        unclosed=~is_current() & (end == end_of_time()),
        ended_current=is_current() & (end != end_of_time()),
        bad_flag=F.expr("is_current is null or is_current not in (0, 1)"),
        zero_length=end == start,
        inverted=end < start,
        overlap=has_duration
        & ((F.col("covered_until") > start) | (F.col("next_start") < end)),
    )
    return defects.select(VERSION_KEY, "defect", LISTING_KEY)


def repair(history: DataFrame) -> DataFrame:
    """Cap each version's `valid_to` at the next `valid_from`, and allow only a listing's last version to be current.

    Adds `was_repaired`, and `end_unknown` for a listing that is closed but has no recorded end time.
    """
    with_next_start = (
        group_versions_by_listing(history)
        .scan(next_start=lead_value("valid_from"))
        .frame()
    )
    is_last = F.isnull("next_start")
    current_flag = (is_last & is_current()).cast("smallint")
    end = F.least("valid_to", "next_start")
    return with_next_start.withColumns(
        {
            "is_current": current_flag,
            "valid_to": end,
            "was_repaired": ~current_flag.eqNullSafe(F.col("is_current"))
            | (end != F.col("valid_to")),
            "end_unknown": is_last & ~is_current() & (end == end_of_time()),
        }
    ).drop("next_start")


def compact(history: DataFrame) -> DataFrame:
    """Merge contiguous versions with identical attributes. Adds `merged_rows`."""
    with_digest = history.withColumn(
        "digest", row_digest(history.schema, LISTING_ATTRIBUTES.names)
    )
    continues_previous = F.expr(
        "before.valid_to = valid_from and before.digest = digest"
    )
    islands = (
        group_versions_by_listing(with_digest)
        .scan(before=lag_value(F.struct("valid_to", "digest")))
        .stretches(continues_previous, closing=F.struct("valid_to", "is_current"))
        .frame()
    )
    merged = islands.withColumns(
        {name: F.col("stretch_end")[name] for name in ("valid_to", "is_current")}
    )
    return merged.withColumnRenamed("stretch_rows", "merged_rows").drop(
        "digest", "before", "stretch_end"
    )


def close_lapsed(history: DataFrame) -> DataFrame:
    """Close the listings whose advertised end date has passed. Adds `was_updated`."""
    as_of_time = max_valid_from(history)
    expired_keys = history.where(
        is_current() & (F.col("end_date") < as_of_time)
    ).select(LISTING_KEY)
    updated = close_current_versions(
        history.withColumn("was_updated", is_current()), expired_keys, as_of_time
    )
    return updated.withColumn("was_updated", F.col("was_updated") & ~is_current())


def rewrite_history(
    store: TableStore, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the history and publish it atomically; on failure, readers still see the existing table.

    Returns the rows as written, including the audit columns added by `transform`.
    """
    draft = store.draft()
    existing = draft.read(HISTORY_TABLE)
    draft.replace(HISTORY_TABLE, transform(existing))
    annotated = draft.read(HISTORY_TABLE)
    draft.narrow(HISTORY_TABLE, existing.columns)
    draft.publish()
    return annotated
