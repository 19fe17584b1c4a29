"""Entry points that run the data quality checks on the tables in a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rooftree.functions.text import strip_non_ascii
from rooftree.operators.mapping import Control
from rooftree.operators.versions import HistoryLayout
from rooftree.plans.quality import changes
from rooftree.plans.quality.integrity import count_conversion_losses, find_orphan_keys
from rooftree.plans.quality.staging import (
    clean_text,
    build_delivery_report,
    build_landing_delay_report,
    validate_staging,
)
from rooftree.plans.warehouse.loads import build_history_layout
from rooftree.plans.warehouse.snapshots import (
    get_earliest_run,
    get_latest_run,
    filter_by_runs,
    build_snapshots,
)
from rooftree.sources.data_folder import read_table, read_tables, create_scratch_store


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staging violations of the warehouse's not-null, length, sign, range and unique key constraints."""
    return validate_staging(
        read_table(spark, data_dir, "rental_staging"),
        create_scratch_store(spark, data_dir),
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys in the warehouse tables."""
    return find_orphan_keys(partial(read_table, spark, data_dir))


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the listing mapping with the actual file schemas and count lossy type conversions."""
    staging, history = read_tables(
        spark, data_dir, "rental_staging", "rental_listings", as_declared=False
    )
    mapping = Control.read(read_table(spark, data_dir, "control_map"))[
        "rental_listings"
    ]
    return count_conversion_losses(staging, mapping, history.schema)


def clean_listing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the free-text columns of each distinct staging row and add an ASCII-only title."""
    columns = ["title", "address", "idealtenant", "parking"]
    text_df = (
        read_table(spark, data_dir, "rental_staging")
        .select("row_id", *columns)
        .distinct()
    )
    return clean_text(text_df, columns).withColumn(
        "title_ascii", strip_non_ascii("title")
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per run and listing, with counts that reveal duplicates and conflicts from pagination."""
    return build_delivery_report(
        read_table(spark, data_dir, "rental_staging"),
        ["title", "rentperweek", "parking"],
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returned, changed, unchanged and missing listings between consecutive runs."""
    return changes.count_run_changes(read_table(spark, data_dir, "rental_staging"))


def changed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings in the earliest snapshot that have no identical current row, with the columns that differ."""
    return changes.preview_changes(*_prepare_next_load(spark, data_dir))


def column_mismatch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values in the earliest snapshot that have no match in the current rows."""
    return changes.profile_mismatches(*_prepare_next_load(spark, data_dir))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing delays per run, which indicate how long a load should wait for late-arriving rows."""
    return build_landing_delay_report(read_table(spark, data_dir, "rental_staging"))


def agency_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of the agency attributes that loading the earliest run would overwrite."""
    staging, control_map, agencies = read_tables(
        spark, data_dir, "rental_staging", "control_map", "agency"
    )
    snapshot = build_snapshots(filter_by_runs(staging, get_earliest_run(staging)))
    return changes.preview_overwrites(
        snapshot, agencies, Control.read(control_map)["agency"]
    )


def withdrawn_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored photos that their listings no longer include in the latest run."""
    staging, control_map, photos = read_tables(
        spark, data_dir, "rental_staging", "control_map", "rental_photo"
    )
    snapshot = build_snapshots(filter_by_runs(staging, get_latest_run(staging)))
    return changes.find_withdrawn_photos(
        snapshot, photos, Control.read(control_map)["rental_photo"]
    )


def _prepare_next_load(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, HistoryLayout]:
    staging, control_map, history = read_tables(
        spark, data_dir, "rental_staging", "control_map", "rental_listings"
    )
    mapping = Control.read(control_map)["rental_listings"]
    snapshot = build_snapshots(filter_by_runs(staging, get_earliest_run(staging)))
    return (
        mapping.project(snapshot, history.schema),
        history,
        build_history_layout(mapping, history.schema),
    )
