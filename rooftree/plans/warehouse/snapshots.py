"""Build per-run snapshots from the staging table.

A run is the set of staging rows with the same `job_run_datetime`. Its snapshot drops rows with
null required IDs, then deduplicates by listing, keeping the first row extracted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.times import as_utc, run_label
from rooftree.operators.calendar import list_runs
from rooftree.operators.dedup import first_per_key, materialize_first_per_key
from rooftree.schemas import RUN_COLUMN

LISTING_ID = "listingid"
REQUIRED_IDS = [LISTING_ID, "suburbid"]


def get_earliest_run(staging_df: DataFrame) -> datetime | None:
    """Return the earliest run timestamp, or None if staging is empty."""
    return as_utc(staging_df.agg(F.min(RUN_COLUMN)).first()[0])


def get_latest_run(staging_df: DataFrame) -> datetime | None:
    """Return the latest run timestamp, or None if staging is empty."""
    return as_utc(staging_df.agg(F.max(RUN_COLUMN)).first()[0])


def filter_by_runs(staging_df: DataFrame, *runs: datetime | None) -> DataFrame:
    """Filter staging to the given runs, with partition pruning if it is partitioned by `run_label`."""
    filtered_df = staging_df.where(F.col(RUN_COLUMN).isin(*runs))
    if "run_label" in staging_df.columns:
        filtered_df = filtered_df.where(
            F.col("run_label").isin(*(run_label(F.lit(run)) for run in runs))
        )
    return filtered_df


def get_loadable_runs(staging_df: DataFrame) -> list[datetime]:
    """Return the runs that have a non-empty snapshot."""
    return list_runs(staging_df.dropna(subset=REQUIRED_IDS))


def run_manifests(staging_df: DataFrame) -> DataFrame:
    """Build the row-count manifests that an extraction writes for its completed runs."""
    return staging_df.groupBy(RUN_COLUMN).agg(
        F.count_distinct("row_id").alias("extracted_rows")
    )


def build_snapshots(staging_df: DataFrame) -> DataFrame:
    """Build the snapshot of every run in `staging_df`."""
    return first_per_key(
        staging_df.dropna(subset=REQUIRED_IDS), [RUN_COLUMN, LISTING_ID], ["row_id"]
    )


def materialise_snapshots(staging_df: DataFrame) -> DataFrame:
    """Materialise the same rows as `build_snapshots`, for jobs that read them more than once."""
    return materialize_first_per_key(
        staging_df.dropna(subset=REQUIRED_IDS), [RUN_COLUMN, LISTING_ID], ["row_id"]
    )


def get_rejected_rows(staging_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows that are missing a required ID, each with a rejection `reason`."""
    reason = F.coalesce(
        *(F.when(F.isnull(name), f"missing_{name}") for name in REQUIRED_IDS)
    )
    return first_per_key(
        staging_df.withColumn("reason", reason).dropna(subset="reason"),
        [RUN_COLUMN, "row_id"],
        ["row_id"],
    )
