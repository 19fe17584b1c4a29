"""Validate and clean staging rows before they are loaded."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.functions.text import (
    fix_inner_quotes,
    placeholder_to_null,
    trim_whitespace,
)
from rooftree.functions.times import SECOND, units_between
from rooftree.functions.values import row_digest
from rooftree.operators import constraints
from rooftree.operators.calendar import RunCalendar, list_runs
from rooftree.operators.dedup import deduplicate_by_id, flag_duplicates
from rooftree.operators.joins import join_lookup
from rooftree.operators.medians import summarise_counts
from rooftree.plans.warehouse.snapshots import LISTING_ID, REQUIRED_IDS
from rooftree.runtime import materialise, run_in_parallel
from rooftree.schemas import (
    INGESTION_METADATA_COLUMNS,
    LISTING_FIELDS,
    RUN_COLUMN,
    SMALLINT,
    STRING,
)
from rooftree.sources.store import TableStore

MAX_TEXT_LENGTH = 255
# Source columns exempt from the length check: they are stored as unbounded text or converted on load.
_UNBOUNDED_TEXT_COLUMNS = {
    "amenities",
    "idealtenant",
    "parking",
    "startdate",
    "enddate",
    "notedate",
}

_ROW_RULES = (
    *map(constraints.not_null, REQUIRED_IDS),
    *map(constraints.non_negative, ("bedrooms", "bathrooms")),
    *(
        constraints.smallint_range(field.leaf)
        for field in LISTING_FIELDS
        if field.column_type == SMALLINT
    ),
    *(
        constraints.max_length(field.leaf, MAX_TEXT_LENGTH)
        for field in LISTING_FIELDS
        if field.leaf_type == STRING and field.leaf not in _UNBOUNDED_TEXT_COLUMNS
    ),
)
STAGING_RULES = (
    *_ROW_RULES,
    constraints.Rule("unique_key", LISTING_ID, "row_id > first_row_id"),
)


def with_content_hash(staging: DataFrame) -> DataFrame:
    """Add `digest`, a hash of each row's content columns that ignores ingestion metadata."""
    content_columns = [
        name
        for name in staging.columns
        if name not in (*INGESTION_METADATA_COLUMNS, "run_label")
    ]
    return staging.withColumn("digest", row_digest(staging.schema, content_columns))


def validate_staging(staging: DataFrame, store: TableStore) -> DataFrame:
    """Validate the distinct staging rows against `STAGING_RULES` and return one row per violation.

    Publishes `screened_sound` (valid rows), `screened_quarantine` (invalid rows with their `violations`)
    and `violation_counts`. Valid rows are written directly from the scan; only potentially invalid rows
    are shuffled with all their columns.
    """
    row_id_ranges = (
        staging.dropna(subset=LISTING_ID)
        .groupBy(RUN_COLUMN, LISTING_ID)
        .agg(
            F.min("row_id").alias("first_row_id"), F.max("row_id").alias("last_row_id")
        )
    )
    duplicate_keys = row_id_ranges.where("last_row_id > first_row_id").drop(
        "last_row_id"
    )
    flagged_df = staging.withColumn("_lacks_id", F.isnull("row_id"))
    flagged_df = flag_duplicates(
        flagged_df, [RUN_COLUMN, LISTING_ID, "_lacks_id"], ["row_id"], "_is_surplus"
    ).drop("_lacks_id")
    # Any extra row for a listing in a run is a unique key violation or an exact duplicate, so it is never valid.
    is_suspect = F.col("_is_surplus") | constraints.breaks_any(_ROW_RULES)
    valid_df, suspect_df = (
        flagged_df.where(condition).drop("_is_surplus")
        for condition in (~is_suspect, is_suspect)
    )
    invalid_df = join_lookup(
        suspect_df, duplicate_keys, [RUN_COLUMN, LISTING_ID]
    ).where(constraints.breaks_any(STAGING_RULES))
    invalid_df = invalid_df.withColumn(
        "violations", constraints.violations(STAGING_RULES)
    ).drop("first_row_id")

    draft = store.draft()

    def write_quarantine() -> DataFrame:
        draft.replace("screened_quarantine", deduplicate_by_id(invalid_df, "row_id"))
        violations_df = draft.read("screened_quarantine").select(
            "row_id", F.inline("violations"), RUN_COLUMN
        )
        draft.replace(
            "violation_counts",
            constraints.count_violations(violations_df, STAGING_RULES),
        )
        return violations_df

    violations_df, _ = run_in_parallel(
        store.spark,
        write_quarantine,
        partial(draft.replace, "screened_sound", valid_df),
    )
    draft.publish()
    return violations_df


def build_delivery_report(staging: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `columns` from the first row per run and listing, with delivery, extraction and content variant counts."""
    grouped = (
        with_content_hash(staging)
        .groupBy(RUN_COLUMN, LISTING_ID)
        .agg(
            F.min_by(F.struct("row_id", *columns), "row_id").alias("first"),
            F.count("*").alias("deliveries"),
            F.count_distinct("row_id").alias("extractions"),
            F.count_distinct("digest").alias("variants"),
        )
    )
    return grouped.select(
        RUN_COLUMN, LISTING_ID, "first.*", "deliveries", "extractions", "variants"
    )


def build_landing_delay_report(staging: DataFrame) -> DataFrame:
    """Summarise the landing delays of each run's distinct rows and count those that landed after the next run began."""
    calendar = RunCalendar.of(staging.sparkSession, list_runs(staging))
    arrival_counts = materialise(
        staging.select("row_id", RUN_COLUMN, "landed_at")
        .distinct()
        .groupBy(RUN_COLUMN, "landed_at")
        .count()
    )
    delay = units_between(RUN_COLUMN, "landed_at", SECOND)
    late_arrival_stats = (
        calendar.with_next_run(arrival_counts)
        .groupBy(RUN_COLUMN)
        .agg(
            F.expr("sum(if(landed_at > next_run, count, 0)) as late_rows"),
            F.max(delay).alias("longest_seconds"),
        )
    )
    delay_counts = arrival_counts.groupBy(RUN_COLUMN, delay.alias("seconds")).agg(
        F.sum("count").alias("count")
    )
    report = summarise_counts(delay_counts, [RUN_COLUMN], "seconds").join(
        late_arrival_stats, RUN_COLUMN
    )
    return report.selectExpr(
        RUN_COLUMN,
        "row_count as staged_rows",
        "late_rows",
        "median as median_seconds",
        "longest_seconds",
    )


def clean_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim free-text columns, fix stray inner quotes and replace the `-` placeholder with null."""
    cleaned_df = df.withColumns(
        {name: fix_inner_quotes(trim_whitespace(name)) for name in columns}
    )
    return cleaned_df.withColumns({name: placeholder_to_null(name) for name in columns})
