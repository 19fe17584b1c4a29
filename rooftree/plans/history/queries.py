"""History query entry points that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rooftree.operators.columns import select_columns
from rooftree.operators.mapping import Control
from rooftree.plans.history.rebuild import (
    backfill,
    correct_history,
    filter_on_time_rows,
)
from rooftree.plans.history.upkeep import (
    close_lapsed,
    compact,
    find_defects,
    repair,
    rewrite_history,
)
from rooftree.plans.history.views import (
    LISTING_KEY,
    VERSION_KEY,
    get_market_periods,
    number_versions,
    get_rent_changes,
    join_versions_as_of,
)
from rooftree.plans.warehouse.ledger import HISTORY_TABLE
from rooftree.schemas import LISTING_ATTRIBUTES
from rooftree.sources.data_folder import read_table, read_tables, create_scratch_store

_VALIDITY_COLUMNS = ["is_current", "valid_from", "valid_to"]


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history from all snapshots in one batch, matching the result of incremental hourly loads."""
    staging, control_map = read_tables(spark, data_dir, "rental_staging", "control_map")
    history = backfill(
        staging, Control.read(control_map), create_scratch_store(spark, data_dir)
    )
    return select_columns(
        history, [*LISTING_ATTRIBUTES.names, "version_no", *_VALIDITY_COLUMNS]
    )


def late_snapshot_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions retracted and added when late-arriving rows are applied to a history of on-time rows."""
    staging, control_map = read_tables(spark, data_dir, "rental_staging", "control_map")
    control = Control.read(control_map)
    store = create_scratch_store(spark, data_dir)
    backfill(filter_on_time_rows(staging), control, store)
    return correct_history(staging, control, store)


def history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate current rows and overlapping, unclosed, zero-length or inverted validity intervals."""
    return find_defects(read_table(spark, data_dir, HISTORY_TABLE))


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after repairing duplicate current rows and lost end timestamps."""
    repaired = rewrite_history(
        create_scratch_store(spark, data_dir, HISTORY_TABLE), repair
    )
    return repaired.select(
        VERSION_KEY, LISTING_KEY, *_VALIDITY_COLUMNS, "was_repaired", "end_unknown"
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after merging contiguous versions with identical attributes."""
    compacted = rewrite_history(
        create_scratch_store(spark, data_dir, HISTORY_TABLE), compact
    )
    return compacted.select(
        VERSION_KEY,
        LISTING_KEY,
        "title",
        "rent_per_week",
        *_VALIDITY_COLUMNS,
        "merged_rows",
    )


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after closing listings whose advertised end date has passed."""
    updated = rewrite_history(
        create_scratch_store(spark, data_dir, HISTORY_TABLE), close_lapsed
    )
    return updated.select(VERSION_KEY, LISTING_KEY, *_VALIDITY_COLUMNS, "was_updated")


def version_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the narrow `rental_history` table, which numbers each listing's versions."""
    draft = create_scratch_store(spark, data_dir, HISTORY_TABLE).draft()
    draft.replace("rental_history", number_versions(draft.read(HISTORY_TABLE)))
    return draft.publish().read("rental_history")


def history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each photo to the listing version that was valid as of the photo's insert time."""
    photos, history = read_tables(spark, data_dir, "rental_photo", HISTORY_TABLE)
    photo_events = photos.selectExpr(
        "id_rental_photo",
        f"id_rental_listing as {LISTING_KEY}",
        "row_insert_date as as_of_time",
    )
    return join_versions_as_of(
        photo_events, history, "as_of_time", ["valid_from", "rent_per_week", "title"]
    )


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's continuous periods on the market, showing withdrawals and relistings."""
    return get_market_periods(read_table(spark, data_dir, HISTORY_TABLE))


def rent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rent increase and decrease in the history."""
    return get_rent_changes(read_table(spark, data_dir, HISTORY_TABLE))
