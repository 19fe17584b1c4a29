"""Rebuild the listing history from archived snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rooftree.functions.values import row_digest
from rooftree.operators.calendar import RunCalendar, list_runs
from rooftree.operators.dedup import deduplicate_by_id, first_per_key
from rooftree.operators.mapping import Control, TableMapping
from rooftree.operators.versions import build_history
from rooftree.plans.warehouse.ledger import HISTORY_TABLE, note_rebuild
from rooftree.plans.warehouse.loads import build_history_layout
from rooftree.plans.warehouse.snapshots import REQUIRED_IDS, get_loadable_runs
from rooftree.runtime import run_in_parallel, scratch_space, written
from rooftree.schemas import RENTAL_LISTINGS, RUN_COLUMN
from rooftree.sources.store import TableStore

COMPARED_COLUMNS = (
    "id_listing_tm",
    "title",
    "rent_per_week",
    "is_current",
    "valid_from",
    "valid_to",
)


def rebuilt_versions(
    staging: DataFrame,
    mapping: TableMapping,
    calendar: RunCalendar,
    history: StructType = RENTAL_LISTINGS,
) -> DataFrame:
    """Return the history that loading every staged run would produce, with `version_no`.

    Nearly all archived rows are unchanged from the previous run, so change detection uses only row hashes.
    The full columns are then joined back only for the rows that start a version.
    """
    layout = build_history_layout(mapping, history)
    snapshot_key = [*layout.natural_key, RUN_COLUMN]
    mapped = mapping.project(
        staging.dropna(subset=REQUIRED_IDS), history, keep=["row_id", RUN_COLUMN]
    )
    digests = mapped.select(
        *snapshot_key,
        "row_id",
        row_digest(mapped.schema, layout.tracked).alias("content"),
    )
    versions = build_history(
        first_per_key(digests, snapshot_key, ["row_id"]),
        calendar,
        replace(layout, tracked=["content"]),
    )
    full_versions = mapped.join(
        written(versions.drop(*snapshot_key, "content")), "row_id"
    )
    return deduplicate_by_id(full_versions, "row_id").drop("row_id", RUN_COLUMN)


def backfill(staging: DataFrame, control: Control, store: TableStore) -> DataFrame:
    """Overwrite the history with the output of `rebuilt_versions` and return those versions.

    The ledger records the runs for the history table only. A later `catch_up` therefore loads them into the other
    tables and applies any late-arriving run in the correct order.
    """
    runs = get_loadable_runs(staging)
    draft = store.draft()
    schema = draft.read(HISTORY_TABLE, RENTAL_LISTINGS).schema
    build_versions = partial(
        rebuilt_versions,
        staging,
        control[HISTORY_TABLE],
        RunCalendar.of(store.spark, runs),
        schema,
    )
    with scratch_space(store.spark):
        run_in_parallel(
            store.spark,
            lambda: draft.replace(HISTORY_TABLE, build_versions()),
            partial(note_rebuild, draft, runs),
        )
    numbered_versions = draft.read(HISTORY_TABLE)
    draft.narrow(HISTORY_TABLE, schema.names)
    draft.publish()
    return numbered_versions


def filter_on_time_rows(staging: DataFrame) -> DataFrame:
    """Return the staging rows that landed no later than the start of the next run."""
    calendar = RunCalendar.of(staging.sparkSession, list_runs(staging))
    return (
        calendar.with_next_run(staging)
        .where("next_run is null or landed_at <= next_run")
        .drop("next_run")
    )


def correct_history(
    staging: DataFrame,
    control: Control,
    store: TableStore,
    compared_columns: Sequence[str] = COMPARED_COLUMNS,
) -> DataFrame:
    """Rebuild the history to include late-arriving rows and return the versions to 'retract' and to 'add'.

    Versions are compared on `compared_columns` with EXCEPT ALL semantics, so duplicates count separately.
    """
    provisional = store.read(HISTORY_TABLE).select(
        *compared_columns, F.lit(-1).alias("surplus")
    )
    corrected = backfill(staging, control, store).select(
        *compared_columns, F.lit(1).alias("surplus")
    )
    differences = (
        provisional.union(corrected)
        .groupBy(*compared_columns)
        .agg(F.sum("surplus").cast("int").alias("surplus"))
    )
    correction = F.when(F.col("surplus") > 0, "add").otherwise("retract")
    return differences.select(
        F.explode(F.array_repeat(correction, F.abs("surplus"))).alias("correction"),
        *compared_columns,
    )
