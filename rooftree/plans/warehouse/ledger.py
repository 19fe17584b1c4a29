"""Load ledger with row counts per run and table, and the integrity checks that run before a load is published."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftree.functions.times import as_utc
from rooftree.operators.calendar import MAX_RUNS
from rooftree.operators.constraints import breaks_any, not_null
from rooftree.runtime import collect_bounded, create_local_df
from rooftree.schemas import (
    BIGINT,
    RUN_COLUMN,
    STRING,
    TABLE_SCHEMAS,
    TIMESTAMP,
    build_schema,
)
from rooftree.sources.store import Draft, Release

LEDGER_TABLE = "load_ledger"
HISTORY_TABLE = "rental_listings"

# Non-nullable columns, in addition to each table's surrogate key.
REQUIRED_COLUMNS = {
    "rental_listings": [
        "id_listing_tm",
        "id_suburb_tm",
        "valid_from",
        "valid_to",
        "row_insert_date",
    ],
    "agency": ["id_agency_tm", "row_insert_date"],
    "rental_agent": ["fullname", "row_insert_date"],
    "rental_photo": ["id_rental_listing", "photo_url", "row_insert_date"],
}
_CHANGE_TYPES = ("inserted", "updated", "deleted")


class IntegrityError(RuntimeError):
    """Raised when a load's output violates the warehouse constraints and must not be published."""


class LedgerEntry(NamedTuple):
    """Row counts for one run and table. Only the history table has `current_rows`; rebuilt runs have no counts."""

    job_run_datetime: datetime
    table_name: str
    rows_before: int | None = None
    inserted: int | None = None
    updated: int | None = None
    deleted: int | None = None
    rows_after: int | None = None
    current_rows: int | None = None


class TableStats(NamedTuple):
    """Statistics for all or part of a table. `distinct_keys` and `incomplete` are only computed for validation."""

    rows: int = 0
    current_rows: int = 0
    last_key: int = 0
    distinct_keys: int = 0
    incomplete: int = 0


LEDGER_SCHEMA = build_schema(
    job_run_datetime=TIMESTAMP,
    table_name=STRING,
    **dict.fromkeys(LedgerEntry._fields[2:], BIGINT),
)


def get_loaded_runs(
    release: Release, tables: Sequence[str]
) -> dict[str, set[datetime]]:
    """Return the runs already loaded into each table."""
    runs: dict[str, set[datetime]] = {table: set() for table in tables}
    if LEDGER_TABLE in release:
        entries_df = (
            release.read(LEDGER_TABLE)
            .where(F.col("table_name").isin(*tables))
            .select("table_name", RUN_COLUMN)
        )
        for table, run in collect_bounded(
            entries_df, len(tables) * MAX_RUNS, "ledger entries"
        ):
            runs[table].add(as_utc(run))
    return runs


def record_progress(draft: Draft, table: str, run: datetime, built_on: int) -> None:
    """Record a table's last loaded run and the number of the base release this job read the table from."""
    draft.notes[f"loads of {table}"] = {
        "last_run": run.isoformat(),
        "built_on": built_on,
    }


def last_run(release: Release, table: str) -> datetime | None:
    """Return the latest run loaded into a table, if any."""
    progress = release.notes.get(f"loads of {table}")
    return progress and datetime.fromisoformat(progress["last_run"])


def find_release_before(release: Release, table: str, run: datetime) -> Release:
    """Walk back from `release` to the latest release in which the table has no run later than `run`."""
    while (last_run(release, table) or run) > run:
        release = release.store.release(release.notes[f"loads of {table}"]["built_on"])
    return release


def note_rebuild(draft: Draft, runs: Sequence[datetime]) -> None:
    """Record that the history was rebuilt from scratch from exactly these runs. Other tables keep their entries."""
    entries_df = create_local_df(
        draft.store.spark,
        [LedgerEntry(run, HISTORY_TABLE) for run in runs],
        LEDGER_SCHEMA,
    )
    draft.replace(
        LEDGER_TABLE,
        draft.read(LEDGER_TABLE, LEDGER_SCHEMA)
        .where(F.col("table_name") != HISTORY_TABLE)
        .union(entries_df),
    )
    draft.notes.pop(f"loads of {HISTORY_TABLE}", None)
    if runs:
        record_progress(draft, HISTORY_TABLE, runs[-1], built_on=0)


def _folders(release: Release, table: str) -> set[str]:
    return set(release.folders(table)) if table in release else set()


def _compute_fingerprint(release: Release, table: str) -> str:
    return hashlib.sha256(
        "\n".join(sorted(_folders(release, table))).encode()
    ).hexdigest()


def _get_cached_stats(release: Release, table: str) -> TableStats | None:
    """Return the stats validated by the last load, or None if they are missing or another job changed the table."""
    fingerprint, *stats = release.notes.get(f"totals of {table}", [None])
    return (
        TableStats(*stats)
        if fingerprint == _compute_fingerprint(release, table)
        else None
    )


def _compute_stats(
    subsets: Sequence[tuple[Release, str, set[str]]], *, checked: bool = False
) -> list[TableStats]:
    """Compute stats for each (release, table, folders) subset in a single Spark job."""

    def aggregate_subset(
        index: int, release: Release, table: str, folders: set[str]
    ) -> DataFrame:
        key = TABLE_SCHEMAS[table].names[0]
        df = release.read_folders(table, sorted(folders))
        current_rows = F.expr(
            "count_if(is_current = 1)" if table == HISTORY_TABLE else "0L"
        )
        measures = [F.count("*").alias("rows"), current_rows.alias("current_rows")]
        last_key = F.coalesce(F.max(key), F.lit(0))
        if not checked:
            return df.agg(F.lit(index), *measures, last_key)
        # Count distinct keys with one bitmap per block of 64, so adjacent keys are shuffled as a single row.
        constraints = [not_null(name) for name in (key, *REQUIRED_COLUMNS[table])]
        blocks_df = df.groupBy(F.shiftright(key, 6)).agg(
            *measures,
            F.max(key).alias(key),
            F.expr(f"bit_count(bit_or(shiftleft(1L, int({key} & 63)))) as keys"),
            F.count_if(breaks_any(constraints)).alias("incomplete"),
        )
        sums = [
            F.coalesce(F.sum(name), F.lit(0))
            for name in ("rows", "current_rows", "keys", "incomplete")
        ]
        return blocks_df.agg(F.lit(index), *sums[:2], last_key, *sums[2:])

    stats_dfs = [
        aggregate_subset(index, *subset)
        for index, subset in enumerate(subsets)
        if subset[-1]
    ]
    counts_by_index = (
        {
            index: counts
            for index, *counts in reduce(DataFrame.union, stats_dfs).collect()
        }
        if stats_dfs
        else {}
    )
    return [
        TableStats(*counts_by_index.get(index, ())) for index in range(len(subsets))
    ]


def get_table_stats(base_releases: Mapping[str, Release]) -> dict[str, TableStats]:
    """Return the stats of each table in its base release, scanning only tables without valid cached stats."""
    cached_stats = {
        table: _get_cached_stats(base, table) for table, base in base_releases.items()
    }
    uncached_tables = [table for table, stats in cached_stats.items() if stats is None]
    computed_stats = _compute_stats(
        [
            (base_releases[table], table, _folders(base_releases[table], table))
            for table in uncached_tables
        ]
    )
    return cached_stats | dict(zip(uncached_tables, computed_stats))


def compute_draft_stats(
    draft: Draft, base_releases: Mapping[str, Release]
) -> dict[str, TableStats]:
    """Compute validation stats for each table in a draft. Retained folders validated earlier are not rescanned."""
    validated_folders = {
        table: _folders(base, table) if _get_cached_stats(base, table) else set()
        for table, base in base_releases.items()
    }
    added_stats = _compute_stats(
        [
            (draft, table, _folders(draft, table) - validated_folders[table])
            for table in base_releases
        ],
        checked=True,
    )
    dropped_stats = _compute_stats(
        [
            (base, table, validated_folders[table] - _folders(draft, table))
            for table, base in base_releases.items()
        ]
    )

    def merge_stats(
        previous: TableStats, dropped: TableStats, added: TableStats
    ) -> TableStats:
        retained_count = previous.rows - dropped.rows
        return TableStats(
            rows=retained_count + added.rows,
            current_rows=previous.current_rows
            - dropped.current_rows
            + added.current_rows,
            last_key=max(previous.last_key, added.last_key),
            distinct_keys=retained_count + added.distinct_keys,
            incomplete=added.incomplete,
        )

    previous_stats = (
        _get_cached_stats(base, table) or TableStats()
        for table, base in base_releases.items()
    )
    return dict(
        zip(base_releases, map(merge_stats, previous_stats, dropped_stats, added_stats))
    )


def cache_stats(draft: Draft, checked: Mapping[str, TableStats]) -> None:
    """Cache validated stats for the next load."""
    for table, stats in checked.items():
        draft.notes[f"totals of {table}"] = [_compute_fingerprint(draft, table), *stats]


def build_ledger_entries(
    changes: Mapping[str, DataFrame],
    runs: Mapping[str, Sequence[datetime]],
    stats_before: Mapping[str, TableStats],
) -> list[LedgerEntry]:
    """Aggregate the changes reported by the loads into one ledger entry per table and run."""
    tagged_dfs = [
        df.withColumn("table_name", F.lit(table)) for table, df in changes.items()
    ]
    changes_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    sums = [
        F.expr(f"coalesce(sum({name}), 0)" if name in changes_df.columns else "0L")
        for name in _CHANGE_TYPES
    ]
    totals = collect_bounded(
        changes_df.groupBy("table_name", RUN_COLUMN).agg(*sums),
        sum(map(len, runs.values())),
        "entries",
    )
    change_counts = {(table, as_utc(run)): counts for table, run, *counts in totals}

    entries = []
    for table in changes:
        row_count = stats_before[table].rows
        current_count = (
            stats_before[table].current_rows if table == HISTORY_TABLE else None
        )
        for run in runs[table]:
            inserted, updated, deleted = change_counts.get((table, run), (0, 0, 0))
            if table == HISTORY_TABLE:
                current_count += inserted - updated
            entries.append(
                LedgerEntry(
                    run,
                    table,
                    row_count,
                    inserted,
                    updated,
                    deleted,
                    row_count + inserted - deleted,
                    current_count,
                )
            )
            row_count = entries[-1].rows_after
    return entries


def verify_integrity(
    entries: Iterable[LedgerEntry], stats_after: Mapping[str, TableStats]
) -> None:
    """Raise `IntegrityError` on duplicate keys, nulls in required columns or row counts that differ from the ledger."""
    violations = []
    for table, entry in {entry.table_name: entry for entry in entries}.items():
        stats = stats_after[table]
        if stats.incomplete:
            violations.append(
                f"{table} has {stats.incomplete} rows that lack a required value"
            )
        if stats.distinct_keys != stats.rows:
            violations.append(
                f"{table} has {stats.rows} rows but {stats.distinct_keys} keys"
            )
        if (stats.rows, stats.current_rows) != (
            entry.rows_after,
            entry.current_rows or 0,
        ):
            violations.append(
                f"{table} has {stats.rows} rows, which its changes don't account for: {entry}"
            )
    if violations:
        raise IntegrityError("; ".join(violations))


def summarise_ledger_by_run(ledger_df: DataFrame) -> DataFrame:
    """Return one row per run with the number of versions opened and closed and each table's resulting row count."""

    def get_table_metric(table: str, column: str) -> Column:
        return F.max(F.when(F.col("table_name") == table, F.col(column)))

    return ledger_df.groupBy(RUN_COLUMN).agg(
        get_table_metric(HISTORY_TABLE, "inserted").alias("opened"),
        get_table_metric(HISTORY_TABLE, "updated").alias("closed"),
        get_table_metric(HISTORY_TABLE, "rows_after").alias("history_rows"),
        get_table_metric(HISTORY_TABLE, "current_rows").alias("current_rows"),
        get_table_metric("agency", "rows_after").alias("agency_rows"),
        get_table_metric("rental_agent", "rows_after").alias("agent_rows"),
        get_table_metric("rental_photo", "rows_after").alias("photo_rows"),
    )
