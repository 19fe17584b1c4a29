"""SCD Type 2 histories: one row per version, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

The input consists of *observations*: at most one row per natural key and run. Any number of runs can be
merged in a single pass, with the same result as merging them sequentially. Validity timestamps are
truncated to the hour, so two runs within the same hour can produce a zero-length version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.times import HOUR, end_of_time, floor_time
from rooftree.functions.values import row_digest
from rooftree.operators.calendar import RunCalendar
from rooftree.operators.columns import conform_to_schema
from rooftree.operators.joins import join_lookup, bloom_prefilter, missing_records
from rooftree.operators.keys import assign_keys
from rooftree.operators.merge import update_by_keys, update_where
from rooftree.operators.ordered import (
    OrderedGroups,
    lead_value,
    group_aggregate,
    position,
    lag_value,
)
from rooftree.runtime import written
from rooftree.schemas import RUN_COLUMN

# Above this many keys a broadcast join is unlikely, so a second scan is cheaper than shuffling closed versions.
FEW_CLOSINGS = 1 << 19


class ExpiryPolicy(StrEnum):
    """How to handle a key that is missing from a snapshot."""

    CLOSE = "close"
    FLAG = "flag"
    KEEP = "keep"


@dataclass(frozen=True)
class HistoryLayout:
    """The key columns of a history table, and the tracked columns whose changes create a new version."""

    surrogate_key: str
    natural_key: Sequence[str]
    tracked: Sequence[str]


@dataclass(frozen=True)
class MergedHistory:
    """Result of a merge: the updated `rows`, and per-run counts of `opened` and `closed` versions in `changes`."""

    rows: DataFrame
    changes: DataFrame


def is_current() -> Column:
    """Return a null-safe predicate that matches current versions."""
    return F.col("is_current").eqNullSafe(1)


def add_validity_columns(
    versions_df: DataFrame, ended_by: Column | None = None
) -> DataFrame:
    """Add SCD Type 2 audit columns. Each version opens at its own run and closes at the run `ended_by`, if any."""
    ended_by = F.lit(None).cast("timestamp") if ended_by is None else ended_by
    valid_from = floor_time(RUN_COLUMN, HOUR)
    return versions_df.withColumns(
        {
            "is_current": ended_by.isNull().cast("smallint"),
            "valid_from": valid_from,
            "valid_to": F.coalesce(floor_time(ended_by, HOUR), end_of_time()),
            "row_insert_date": valid_from,
        }
    )


def _find_islands(digests_df: DataFrame, key: Sequence[str]) -> OrderedGroups:
    """Return the first observation of each island of consecutive runs with the same `_digest`.

    `stretch_end` is the first run after the island. Each key has at most one row per run, so groups stay small.
    """
    groups = OrderedGroups.bounded(digests_df, key, [RUN_COLUMN])
    lagged_groups = groups.scan(
        _due_run=lag_value("next_run"), _due_digest=lag_value("_digest")
    )
    continues_island = (F.col("_due_run") == F.col(RUN_COLUMN)) & (
        F.col("_due_digest") == F.col("_digest")
    )
    return lagged_groups.stretches(continues_island, closing="next_run")


def build_history(
    observations_df: DataFrame, calendar: RunCalendar, layout: HistoryLayout
) -> DataFrame:
    """Build a history from scratch from the observations, with `version_no` starting at 1."""
    digests_df = observations_df.withColumn(
        "_digest", row_digest(observations_df.schema, layout.tracked)
    )
    versions_df = (
        _find_islands(calendar.with_next_run(digests_df), layout.natural_key)
        .scan(version_no=position())
        .frame()
    )
    with_validity_df = add_validity_columns(
        versions_df, F.col("stretch_end")
    ).withColumn("version_no", F.col("version_no").cast("int"))
    history_df = with_validity_df.drop(
        "_digest", "_due_run", "_due_digest", "next_run", "stretch_rows", "stretch_end"
    )
    return assign_keys(
        history_df, layout.surrogate_key, [*layout.natural_key, RUN_COLUMN]
    )


def merge_history(
    history_df: DataFrame,
    observations_df: DataFrame,
    calendar: RunCalendar,
    layout: HistoryLayout,
    last_key: int,
) -> MergedHistory:
    """Merge new runs into `history_df`, which only needs to contain the current rows.

    The runs must be later than everything in `history_df`. An observation that matches one of its key's current
    rows changes nothing. Otherwise, all of the key's current rows are closed and a new version is opened. A key
    that is missing from a run is closed, and gets a new version if it reappears.

    Change detection and surrogate key assignment use only keys and digests. If the change set is small, no wide
    rows are shuffled. Otherwise, the current rows are shuffled once, and the observations are prefiltered so
    that few besides those that open a version are shuffled.
    """
    key = list(layout.natural_key)
    current_df = history_df.where(is_current())
    events_df = written(
        _compute_version_changes(current_df, observations_df, calendar, layout)
    )

    closures_df = events_df.where(F.col(RUN_COLUMN).isNull()).select(*key, "ended_by")
    updated_df = _apply_closures(history_df, closures_df, key)
    observation_key = [*key, RUN_COLUMN]
    inserts_df = events_df.where(F.col(RUN_COLUMN).isNotNull()).select(
        *observation_key, "ended_by"
    )
    keyed_df = assign_keys(inserts_df, layout.surrogate_key, observation_key, last_key)
    candidates_df = bloom_prefilter(
        observations_df.drop(layout.surrogate_key), inserts_df, observation_key
    )
    new_versions_df = add_validity_columns(
        join_lookup(candidates_df, keyed_df, observation_key, "inner"),
        F.col("ended_by"),
    )

    event_counts_df = events_df.selectExpr(
        f"stack(2, {RUN_COLUMN}, 1L, 0L, ended_by, 0L, rows) as ({RUN_COLUMN}, opened, closed)"
    )
    changes_df = (
        event_counts_df.dropna(subset=RUN_COLUMN)
        .groupBy(RUN_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in ("opened", "closed")))
    )
    return MergedHistory(
        updated_df.unionByName(conform_to_schema(new_versions_df, history_df.schema)),
        changes_df,
    )


def _apply_closures(
    history_df: DataFrame, closures_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Close the current versions of the keys in `closures_df` at `ended_by`, truncated to the hour."""

    def close_versions(df: DataFrame) -> DataFrame:
        should_close = is_current() & F.isnotnull("ended_by")
        assignments = _closing_values(floor_time("ended_by", HOUR))
        return update_where(
            join_lookup(df, closures_df, key), should_close, assignments
        ).drop("ended_by")

    if closures_df.count() <= FEW_CLOSINGS:
        return close_versions(history_df)
    return close_versions(history_df.where(is_current())).unionByName(
        history_df.where(~is_current())
    )


def _compute_version_changes(
    current_df: DataFrame,
    observations_df: DataFrame,
    calendar: RunCalendar,
    layout: HistoryLayout,
) -> DataFrame:
    """Return one event per version to open and one, with a null run, per key to close.

    Each event has the number of affected `rows` and the run `ended_by` that closes them, if any.
    """
    key = list(layout.natural_key)
    # Stored rows are only counted, so a key can have any number of them.
    stored_counts_df = calendar.with_first_run(
        current_df.groupBy(*key).agg(F.count("*").alias("stored_rows"))
    )
    timeline_df = _collapse_observations(
        current_df, observations_df, calendar, layout
    ).unionByName(
        stored_counts_df.withColumnRenamed("first_run", "stretch_end"),
        allowMissingColumns=True,
    )

    # Stored rows stay current until the first run that matches none of them or is missing their key.
    run = F.col(RUN_COLUMN)
    island_end = F.col("stretch_end")
    stored_until = F.col("stored_until")
    invalidated_by = F.when(F.col("stored_rows") == 0, run).when(
        ~island_end.eqNullSafe(F.col("next_start")), island_end
    )
    with_next_start = OrderedGroups.bounded(timeline_df, key, [RUN_COLUMN]).scan(
        next_start=lead_value(RUN_COLUMN)
    )
    islands = with_next_start.scan(stored_until=group_aggregate(F.min, invalidated_by))
    is_closure = run.isNull() & (F.col("stored_rows") > 0) & stored_until.isNotNull()
    events_df = islands.frame().where(is_closure | (run >= stored_until))
    return events_df.select(
        *key,
        run,
        F.nvl2(run, F.lit(1), "stored_rows").alias("rows"),
        F.nvl2(run, island_end, stored_until).alias("ended_by"),
    )


def _collapse_observations(
    current_df: DataFrame,
    observations_df: DataFrame,
    calendar: RunCalendar,
    layout: HistoryLayout,
) -> DataFrame:
    """Collapse identical observations in consecutive runs into one row per island.

    Each row has the island's first run, its `stretch_end` and the number of matching `stored_rows`. Observations
    are collapsed in the first aggregation, so later steps process one row per change rather than one per run.
    """
    key = list(layout.natural_key)
    digest = row_digest(current_df.schema, layout.tracked).alias("_digest")
    observed_runs = F.sort_array(
        F.collect_list(
            F.when(F.isnotnull(RUN_COLUMN), F.struct(RUN_COLUMN, "next_run"))
        )
    )
    states_df = (
        calendar.with_next_run(observations_df.select(*key, digest, RUN_COLUMN))
        .unionByName(current_df.select(*key, digest), allowMissingColumns=True)
        .groupBy(*key, "_digest")
        .agg(
            observed_runs.alias("_seen"),
            F.count_if(F.isnull(RUN_COLUMN)).alias("stored_rows"),
        )
    )
    starts_sql = f"filter(_seen, (own, i) -> (get(_seen, i - 1).next_run = own.{RUN_COLUMN}) is not true).{RUN_COLUMN}"
    ends_sql = f"filter(_seen, (own, i) -> (get(_seen, i + 1).{RUN_COLUMN} = own.next_run) is not true).next_run"
    island_bounds = F.inline(F.expr(f"arrays_zip({starts_sql}, {ends_sql})"))
    return states_df.select(
        *key, "stored_rows", island_bounds.alias(RUN_COLUMN, "stretch_end")
    )


def _closing_values(valid_to: Column) -> dict[str, Column]:
    return {"is_current": F.lit(0), "valid_to": valid_to}


def close_current_versions(
    history_df: DataFrame, keys_df: DataFrame, valid_to: Column
) -> DataFrame:
    """Close the current versions of the keys in `keys_df`."""
    return update_by_keys(history_df, keys_df, _closing_values(valid_to), is_current())


def expire_missing(
    history_df: DataFrame,
    snapshot_df: DataFrame,
    natural_key: Sequence[str],
    run: Column,
    policy: ExpiryPolicy,
) -> DataFrame:
    """Apply an expiry policy to the keys that are missing from a snapshot.

    CLOSE closes their current rows at the run's hour. FLAG marks all their rows as non-current and
    open-ended, which overwrites earlier close times. KEEP leaves them unchanged, as required for partial batches.
    """
    if policy == ExpiryPolicy.KEEP:
        return history_df
    missing_keys_df = missing_records(
        history_df.select(*natural_key), snapshot_df, natural_key
    )
    if policy == ExpiryPolicy.CLOSE:
        return close_current_versions(
            history_df, missing_keys_df, floor_time(run, HOUR)
        )
    return update_by_keys(history_df, missing_keys_df, _closing_values(end_of_time()))
